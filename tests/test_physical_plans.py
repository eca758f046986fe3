"""Test physical plan properties that query results on small tables cannot verify."""

from __future__ import annotations

import re

import pytest

from nephra.plans import queries

EVENT_LEVEL_QUERIES = [
    queries.hospital_samples,
    queries.hospital_forward_labels,
    queries.as_known_lab_features,
    queries.next_creatinine_asof,
    queries.preadmission_lab_summary,
    queries.lab_item_features_wide,
    queries.rolling_vital_features,
]
HOURLY_QUERIES = [
    queries.icu_samples,
    queries.icu_forecast_samples,
    queries.hourly_fluid_balance,
]


def get_physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("query", EVENT_LEVEL_QUERIES + HOURLY_QUERIES)
def test_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, tiny_dir, capsys, query
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Pandas",
        get_physical_plan(query(spark, tiny_dir), capsys),
    )


@pytest.mark.parametrize("query", EVENT_LEVEL_QUERIES)
def test_event_windows_are_partitioned_by_block(spark, tiny_dir, capsys, query):
    window_specs = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe",
        get_physical_plan(query(spark, tiny_dir), capsys),
    )
    assert window_specs
    assert all(re.search(r"_block|_w\d", partitioning) for partitioning in window_specs)


def test_chartevents_is_scanned_once_with_filter_pushdown_and_column_pruning(
    spark, tiny_dir, capsys
):
    scans = re.findall(
        r"chartevents\.parquet\]\n(.*)\n(.*)",
        get_physical_plan(queries.icu_samples(spark, tiny_dir), capsys),
    )
    ((filters, columns),) = scans
    assert "In(itemid" in filters
    assert re.findall(r"(\w+):\w", columns) == [
        "stay_id",
        "charttime",
        "itemid",
        "valuenum",
    ]


def test_hospital_samples_limit_scans_and_shuffles_and_join_cohort_before_windowing(
    spark, tiny_dir, capsys
):
    plan = get_physical_plan(queries.hospital_samples(spark, tiny_dir), capsys)
    assert len(re.findall(r"labevents\.parquet\]", plan)) <= 3
    shuffles = re.findall(r"\) Exchange\nInput (.*)\nArguments: (.*)", plan)
    assert 0 < len(shuffles) <= 10
    (window_input_columns,) = (
        columns for columns, keys in shuffles if "_block_span" in keys
    )
    assert "baseline_scr" in window_input_columns


def test_sparse_vital_readings_are_shuffled_once(spark, tiny_dir, capsys):
    assert (
        len(
            re.findall(
                r"\) Exchange\n",
                get_physical_plan(
                    queries.rolling_vital_features(spark, tiny_dir), capsys
                ),
            )
        )
        == 1
    )


def test_patient_split_does_not_shuffle_rows(spark, tiny_dir, capsys):
    assert "Exchange" not in get_physical_plan(
        queries.patient_split(spark, tiny_dir), capsys
    )
