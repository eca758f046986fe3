"""Forecast labels are computed once per hour, without exploding events into every overlapping window."""

from __future__ import annotations

import re

from nephra.plans import icu, queries
from nephra.rules import ICU_RULES


def test_only_features_are_exploded_into_windows(spark, awkward_dir, capsys):
    queries.icu_forecast_samples(spark, awkward_dir).explain()
    assert (
        len(re.findall(r"Generate .*hours_into_window", capsys.readouterr().out)) == 1
    )


def test_labels_use_only_future_events_across_gaps_and_duplicate_hours(spark):
    # Synthetic (stay_id, hour_no, aki_event) rows.
    observations = [
        (1, 100, 0),
        (1, 101, 1),
        (1, 101, 1),
        (1, 102, 0),
        (1, 126, 1),
        (1, 151, 0),
        (1, 300, 0),
        (2, 110, 0),
    ]
    expected = {}
    for stay_id, hour, event in observations:
        for earlier_hour in range(hour - ICU_RULES.label_hours, hour):
            expected[stay_id, earlier_hour] = max(
                event, expected.get((stay_id, earlier_hour), 0)
            )
    labels = icu._compute_forward_labels(
        spark.createDataFrame(
            observations, "stay_id long, hour_no long, aki_event int"
        ),
        ICU_RULES,
    )
    assert sorted(map(tuple, labels.collect())) == sorted(
        (*key, label) for key, label in expected.items()
    )
