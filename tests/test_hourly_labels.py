"""Each hour's recent-AKI flag and training label are computed in a single window pass over the stay."""

from __future__ import annotations

import random
import re

import pytest

from nephra.plans import icu
from nephra.rules import ICU_RULES, LABEL


@pytest.fixture(scope="module")
def hours():
    # Synthetic stays with gaps close to the label window length and hours with null urine output.
    rng, rows = random.Random(0), []
    for stay_id in range(20):
        hour = 1000
        for _ in range(3 * stay_id + 1):
            hour += rng.choice(
                [
                    1,
                    1,
                    1,
                    2,
                    ICU_RULES.label_hours - 1,
                    ICU_RULES.label_hours,
                    ICU_RULES.label_hours + 1,
                ]
            )
            event = rng.choice([None, 0, 0, 1])
            rows += [(stay_id, hour, None if event is None else 50.0, event)] * (
                1 + stay_id % 2
            )
    return rows


@pytest.fixture
def labelled(spark, hours):
    return icu.with_labels(
        spark.createDataFrame(
            hours, "stay_id long, hour_no long, hourly_uo double, aki_event int"
        )
    )


def test_label_plan_has_one_window_operator(labelled, capsys):
    labelled.explain("formatted")
    assert len(re.findall(r"\) Window\n", capsys.readouterr().out)) == 1


def test_label_is_recent_aki_flag_of_next_observed_hour(hours, labelled):
    def compute_recent_aki(stay_id: int, hour: int) -> int:
        return int(
            any(
                row_stay_id == stay_id
                and event
                and 0 <= hour - row_hour < ICU_RULES.label_hours
                for row_stay_id, row_hour, _, event in hours
            )
        )

    expected = []
    for i, (stay_id, hour, volume, event) in enumerate(hours):
        later_flags = (
            compute_recent_aki(row_stay_id, row_hour)
            for row_stay_id, row_hour, row_volume, _ in hours[i + 1 :]
            if row_stay_id == stay_id and row_volume
        )
        expected.append(
            (
                stay_id,
                hour,
                volume,
                event,
                compute_recent_aki(stay_id, hour) if volume else None,
                next(later_flags, None),
            )
        )
    assert sorted(map(tuple, labelled.collect()), key=repr) == sorted(
        expected, key=repr
    )
