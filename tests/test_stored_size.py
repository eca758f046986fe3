"""Test the on-disk size of a keyed table."""

from __future__ import annotations

from nephra.sources.keyed_table import KeyedTable
from tests.support import assert_same_rows


def test_sorted_keys_compress_to_under_two_bytes_each(spark, tmp_path):
    keys_df = spark.range(50_000).selectExpr(
        "1000000000000 + 10 * id + pmod(hash(id), 10) AS result_id"
    )
    table = KeyedTable(spark, str(tmp_path), ["result_id"], buckets=2)
    table.replace(0, keys_df)
    assert_same_rows(table.read(), keys_df)
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 2 * 50_000
