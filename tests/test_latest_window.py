"""A stay's latest features are aggregated over a single window, regardless of the length of the stay."""

from __future__ import annotations

from nephra.operators.hourly import hour_start
from nephra.plans import icu
from tests.support import assert_same_rows


def test_latest_window_is_aggregated_without_exploding_hours(spark, capsys):
    # Two synthetic stays. Urine output continues after the last chart event, and one vital sign is first recorded inside the last window.
    late_vital, *other_vitals = icu.vital_names()
    chart_conditions = {name: "id < 120" for name in other_vitals} | {
        late_vital: "id < 120 AND (id % 2 = 0 OR id > 100)"
    }
    rates = spark.range(130).selectExpr(
        "id % 2 AS stay_id",
        "17750000 + id div 2 AS hour_no",
        "double(id) AS hourly_uo",
        "id / 80 AS uo_rate",
        *(
            f"IF({condition}, id + 1, NULL) AS {name}_n"
            for name, condition in chart_conditions.items()
        ),
        *(
            f"IF({condition}, double(id * id), NULL) AS {name}_total"
            for name, condition in chart_conditions.items()
        ),
    )
    latest = icu.compute_latest_features(rates)
    expected = icu.compute_window_features(rates).filter("hour_no = 17750036")
    assert latest.count() == 2
    assert_same_rows(
        latest, expected.select("stay_id", hour_start(), *icu.feature_names())
    )
    latest.explain()
    assert "Generate" not in capsys.readouterr().out
