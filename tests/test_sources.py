from __future__ import annotations

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from nephra import session
from nephra.sources import deliveries, files
from nephra.sources.keyed_table import KeyedTable
from nephra.sources.tables import SCHEMAS
from tests.support import at, collect_rows

# Synthetic strings covering edge cases that commonly break CSV parsers.
EDGE_CASE_TEXTS = [
    "05855",
    " N186 ",
    "NaN",
    "NULL",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "ends in \\",
    '\\"',
    "two\nlines",
    "dos\r\nlines",
    "#first",
    "ろみ ≥2",
    "x" * 100_000,
]


def test_line_validation_reports_first_matching_rejection_reason(spark):
    # Synthetic records, most of them intentionally malformed.
    expected_reasons = {
        "1,2,,4,2150-01-10 00:00:00,,": None,
        '"1","2","","4","2150-01-10 00:00:00","1e2","a,""b"""': None,
        '1,2,3,4,2150-01-10 00:00:00,1,"' + 'long "" ' * 50_000 + '"': None,
        "": "shape",
        "1,2,3,4,2150-01-10 00:00:00,1": "shape",
        '1,2,3,4,2150-01-10 00:00:00,1,"open': "shape",
        '1,2,3,4,2150-01-10 00:00:00,1,mid"dle': "shape",
        '1,2,3,4,2150-01-10 00:00:00,1,"a"b': "shape",
        ",".join(deliveries.RESULT_COLUMNS): "id",
        " 1,2,3,4,never,x,": "id",
        "1,2,３,4,2150-01-10 00:00:00,1,": "id",
        "1,2,3,4,2150-02-29 00:00:00,x,": "time",
        "1,2,3,4,2150-01-10 24:00:00,1,": "time",
        "1,2,3,4,2150-01-10 23:59:60,1,": "time",
        "1,2,3,4,2150-1-10 00:00:00,1,": "time",
        "1,2,3,4,2150-01-10 00:00:00,1e999,": "number",
    }
    csv_lines = [",".join(deliveries.RESULT_COLUMNS), *expected_reasons]
    lines_df = spark.createDataFrame(
        [(1, n, at(), line) for n, line in enumerate(csv_lines, 1)],
        SCHEMAS["lab_csv_lines"],
    )
    parsed_rows = (
        deliveries.parse_and_validate_lines(lines_df).orderBy("line_no").collect()
    )
    assert [row.reason for row in parsed_rows] == list(expected_reasons.values())
    assert (
        parsed_rows[1].hadm_id,
        parsed_rows[1].valuenum,
        parsed_rows[1].comments,
    ) == (None, 100.0, 'a,"b"')


@pytest.fixture
def pairs(spark):
    return lambda **values: spark.createDataFrame(
        list(values.items()), "key string, value int"
    )


@pytest.mark.parametrize("max_changes", [1, 16])
def test_keyed_table_merge_upserts_and_deletes(spark, tmp_path, pairs, max_changes):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes)
    assert table.version() is None
    table.merge(0, pairs(a=1, b=1, c=1))
    table.merge(1, pairs(b=2, d=2), deletes=pairs(a=0, b=0))
    table.merge(2, pairs(a=3, b=None), deletes=pairs(d=0))
    assert dict(table.read().collect()) == dict(a=3, b=None, c=1)
    assert dict(table.read(as_of=1).collect()) == dict(b=2, c=1, d=2)
    assert dict(table.read(only=pairs(a=0, c=0, d=0).select("key")).collect()) == dict(
        a=3, c=1
    )
    assert collect_rows(table.changed_keys(0, 2), "key") == [("a",), ("b",), ("d",)]


def test_single_key_upsert_reads_and_rewrites_only_its_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=1, buckets=8)
    keys_df = spark.range(400).toDF("key")
    table.merge(0, keys_df.selectExpr("key", "0 AS value"))
    for version in (1, 2, 3):
        table.merge(
            version, keys_df.filter("key = 7").selectExpr("key", f"{version} AS value")
        )
    (bucket,) = {path.name for path in tmp_path.glob("*-c*/key_bucket=*")}
    assert (tmp_path / "0000000002-compacted" / bucket).exists()
    result_df = table.read(only=spark.createDataFrame([(7,)], "key int"))
    assert result_df.collect() == [(7, 3)]
    assert {path.split("/")[-2] for path in result_df.inputFiles()} == {bucket}
    assert dict(table.read().collect()) == dict.fromkeys(range(400), 0) | {7: 3}
    assert table.read(only=keys_df.limit(0)).collect() == []


def test_keyed_table_ignores_failed_write_and_allows_retry(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.merge(0, pairs(a=1))
    with pytest.raises(Exception, match="stopped"):
        table.merge(
            1, pairs(a=2).selectExpr("key", "int(raise_error('stopped')) AS value")
        )
    assert dict(table.read().collect()) == dict(a=1)
    table.merge(1, pairs(b=2))
    table.merge(1, pairs(c=3))
    assert dict(table.read().collect()) == dict(a=1, c=3)
    with pytest.raises(ValueError, match="already past"):
        table.merge(0, pairs(a=9))


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir, second_dir = (
        session.create_scratch_dir(spark, "test") for _ in range(2)
    )
    assert first_dir != second_dir
    assert first_dir.startswith(session.get_shared_dir(spark))
    with pytest.raises(FileExistsError):
        files.create_temporary_folder(spark, first_dir)


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
