"""Test that training samples are checkpointed to Parquet, so each step reads only the columns it needs."""

from __future__ import annotations

import re

from nephra import session
from nephra.learning.queries import load_split_samples
from nephra.operators.splits import with_split
from nephra.plans.queries import icu_samples
from tests.support import assert_same_rows


def test_reading_split_assignments_prunes_feature_columns(spark, tiny_dir, capsys):
    samples_df = load_split_samples(spark, tiny_dir, "icu")
    samples_df.select("subject_id", "split").explain("formatted")
    assert re.findall(r"ReadSchema: (.*)", capsys.readouterr().out) == [
        "struct<subject_id:bigint>"
    ]
    assert_same_rows(samples_df, with_split(icu_samples(spark, tiny_dir)))


def test_parquet_checkpoint_preserves_special_values_duplicates_and_empty_tables(spark):
    values = [None, float("nan"), float("inf"), -0.0, 0.1, 0.1]
    df = spark.createDataFrame([(value,) for value in values], "x double")
    assert sorted(
        repr(row.x) for row in session.checkpoint_to_parquet(df, "x").collect()
    ) == sorted(map(repr, values))
    empty_df = session.checkpoint_to_parquet(df.limit(0), "x")
    assert (empty_df.schema, empty_df.count()) == (df.schema, 0)
