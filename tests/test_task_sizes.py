"""Test that partition counts scale with input size without changing query results."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from nephra.plans import queries, sql
from nephra.sources.tables import read_table, table_path
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def many(spark) -> int:
    """Return a partition count above the session's default parallelism and shuffle partition count."""
    return 2 * max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def test_icu_window_partitions_scale_with_chartevents_size(
    spark, awkward_dir, many, monkeypatch
):
    chart_bytes = Path(table_path(awkward_dir, "chartevents")).stat().st_size
    monkeypatch.setattr(
        "nephra.operators.hourly._INPUT_BYTES_PER_TASK", chart_bytes // many
    )
    samples_df = queries.icu_samples(spark, awkward_dir)
    assert samples_df.rdd.getNumPartitions() >= many
    assert_same_rows(samples_df, run_sql(sql.ICU_SAMPLES, awkward_dir))


def test_hospital_window_partitions_scale_with_labevents_size(
    spark, awkward_dir, many, monkeypatch, capsys
):
    lab_bytes = Path(table_path(awkward_dir, "labevents")).stat().st_size
    monkeypatch.setattr(
        "nephra.operators.hourly._INPUT_BYTES_PER_TASK", lab_bytes // many
    )
    samples_df = queries.hospital_samples(spark, awkward_dir)
    samples_df.explain()
    (n_partitions,) = re.findall(
        r"_block_span#\w+, (\d+)\), REPARTITION", capsys.readouterr().out
    )
    assert int(n_partitions) >= many
    assert_same_rows(samples_df, run_sql(sql.HOSPITAL_SAMPLES, awkward_dir))
