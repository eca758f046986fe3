"""Tests that the quantile sample for bin edges is selected from a bounded number of candidate rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql.functions import xxhash64

from nephra.learning import matrix
from nephra.rules import LABEL


def test_quantile_sample_sorts_only_rows_with_low_hash_keys(spark, monkeypatch):
    samples_df = spark.range(5000).selectExpr(
        "double(id) AS x", f"int(id % 2) AS {LABEL}"
    )
    expected_sample = np.array(
        [row.x for row in samples_df.orderBy(xxhash64("x")).take(100)]
    )
    order_by = type(samples_df).orderBy
    sorted_row_counts = []
    monkeypatch.setattr(matrix, "_QUANTILE_ROWS", 100)
    monkeypatch.setattr(
        type(samples_df),
        "orderBy",
        lambda df, key: sorted_row_counts.append(df.count()) or order_by(df, key),
    )
    with matrix.training_set(samples_df) as train:
        assert train.bins == matrix.Bins.from_sample([expected_sample], matrix.MAX_BINS)
    assert 100 <= sum(sorted_row_counts) < 300


def test_quantile_sample_is_complete_with_skewed_keys(spark, monkeypatch):
    monkeypatch.setattr(matrix, "_QUANTILE_ROWS", 100)
    distinct_df = spark.range(5000).selectExpr("id AS row_key", "id AS x")
    assert matrix._quantile_sample(distinct_df, ["x"], 5000)["x"].to_pylist() == list(
        range(100)
    )
