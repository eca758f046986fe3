"""Tests for the ICU dataset, using three synthetic stays with hand-computed expected results."""

from __future__ import annotations

from dataclasses import replace

import pytest

from nephra.plans import icu, queries
from nephra.rules import ICU_RULES, LABEL, Item
from nephra.sources.tables import ICU_TABLES, read_tables
from tests.support import at, collect_rows, write_tables


@pytest.fixture(scope="module")
def unit(tmp_path_factory):
    stays = [(100, 1, 2.0), (200, 2, 1.99), (300, 3, 3.0)]
    weights = [(100, 70.0), (100, 90.0), (100, None), (200, 80.0), (300, None)]
    urine_outputs = [
        (0.2, "50"),
        (0.8, "30"),
        (1, "0"),
        (2.5, "___"),
        (6, "16"),
        (31, "160"),
    ]
    chart_events = [
        (220045, 0.3, 80.0),
        (220045, 1, 301.0),
        (220045, 3, 100.0),
        (220045, 24, 300.0),
        (220210, 0.3, 70.0),
        (220210, 6.5, 20.0),
        (220179, 3, 120.0),
        (220181, 5.25, 70.0),
        (220277, 2, 98.0),
    ]
    return write_tables(
        tmp_path_factory.mktemp("unit"),
        icustays=[
            dict(stay_id=stay_id, subject_id=subject_id, los=days)
            for stay_id, subject_id, days in stays
        ],
        inputevents=[
            dict(stay_id=stay_id, patientweight=weight) for stay_id, weight in weights
        ],
        outputevents=[
            dict(stay_id=stay_id, itemid=226901, charttime=at(hours), value=raw_value)
            for stay_id, *_ in stays
            for hours, raw_value in urine_outputs
        ],
        chartevents=[
            dict(stay_id=stay_id, itemid=item_id, charttime=at(hours), valuenum=value)
            for stay_id, *_ in stays
            for item_id, hours, value in chart_events
        ],
    )


def test_oliguria_uses_observed_hours_only(spark, unit):
    events = queries.oliguria_aki_events(spark, unit).filter("stay_id = 100")
    assert collect_rows(events, "charttime", "uo_rate", "uo_avg_6h", "aki_event") == [
        (at(0), 1.0, 1.0, 0),
        (at(1), 0.0, 0.5, 0),
        (at(6), 0.2, 0.1, 1),
        (at(31), 2.0, 2.0, 0),
    ]


def test_vital_feature_is_null_before_first_reading(spark, unit):
    assert collect_rows(
        queries.icu_samples(spark, unit),
        "stay_id",
        "charttime",
        *icu.feature_names(),
        LABEL,
    ) == [
        (100, at(0), 90, 20, None, None, 0.4, 0.52915, 0),
        (100, at(1), 200, 20, None, None, 0.1, 0.141421, 1),
        (100, at(2), 200, 20, None, None, 0.2, None, 0),
        (100, at(3), 200, 20, 120, None, 0.2, None, 0),
        (100, at(4), 300, 20, None, None, 0.2, None, 0),
        (100, at(5), 300, 20, None, 70, 0.2, None, 0),
        (100, at(6), 300, 20, None, None, 0.2, None, 0),
    ]


def test_forecast_samples_are_timestamped_after_their_readings(spark, unit):
    samples = collect_rows(
        queries.icu_forecast_samples(spark, unit), "charttime", "forward_label"
    )
    assert samples == [(at(hour), 0) for hour in range(24, 31)]


def test_samples_apply_custom_rules(spark, unit):
    rules = replace(ICU_RULES, min_stay_days=1.0, vitals=(Item(220277, "spo2"),))
    samples = icu.samples(*read_tables(spark, unit, *ICU_TABLES), rules)
    assert collect_rows(samples, "stay_id", "charttime", "spo2") == [
        (100, at(2), 98.0),
        (200, at(2), 98.0),
    ]
