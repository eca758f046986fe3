"""Shared test helpers for building small tables, querying DuckDB views and comparing rows in any order."""

from __future__ import annotations

import csv
import gzip
import os
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from nephra.sources.tables import (
    HOSPITAL_TABLES,
    ICU_TABLES,
    SCHEMAS,
    column_types,
    table_path,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}

START = datetime(2150, 1, 10)


def at(hours: float = 0, **more: float) -> datetime:
    """Return a timestamp offset from midnight on the synthetic patients' admission date."""
    return START + timedelta(hours=hours, **more)


def scale_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the input table's schema, filling omitted columns with nulls."""
    schema = pa.schema(
        (name, ARROW_TYPES[data_type])
        for name, data_type in column_types(table).items()
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table to the directory as Parquet; unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            table_path(str(folder), table),
        )
    return str(folder)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(statement).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort rows by non-float columns first, so that rounding errors do not change the order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in fields
            if not pa.types.is_list(field.type)
        ]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        left = actual[name].combine_chunks()
        right = expected[name].combine_chunks()
        if pa.types.is_list(left.type):
            assert left.value_lengths().equals(right.value_lengths()), name
            left, right = left.flatten(), right.flatten()
        assert left.type == right.type, name
        assert left.is_null().equals(right.is_null()), name
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.drop_null(), right.drop_null(), rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert left.equals(right), name


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, rounding doubles to six decimal places."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in rows
    ]


def write_csv(
    path: Path, header: list[str], rows: list[list], line_ending: str = "\n"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as stream:
        csv.writer(stream, lineterminator=line_ending).writerows([header, *rows])


def export_raw(data_dir: str, raw_dir: Path) -> str:
    """Export each source table as a single gzipped CSV file, with reversed column order and an extra column."""
    for subdir, tables in (("hosp", HOSPITAL_TABLES), ("icu", ICU_TABLES)):
        for table in tables:
            arrow_table = pq.read_table(table_path(data_dir, table))
            rows = [["x", *reversed(row.values())] for row in arrow_table.to_pylist()]
            write_csv(
                raw_dir / subdir / f"{table}.csv.gz",
                ["extra", *reversed(arrow_table.column_names)],
                rows,
            )
    return str(raw_dir)


def pairwise_auroc(outcomes, scores) -> float | None:
    """Compute AUROC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    outcomes = np.asarray(outcomes)
    scores = np.asarray(scores)
    positives = scores[outcomes == 1]
    negatives = np.sort(scores[outcomes == 0])
    if not len(positives) or not len(negatives):
        return None
    doubled_concordant_counts = np.searchsorted(
        negatives, positives, "left"
    ) + np.searchsorted(negatives, positives, "right")
    return doubled_concordant_counts.sum() / 2 / len(positives) / len(negatives)


def reference_average_precision(outcomes, scores) -> float:
    """Compute average precision as the mean precision using each positive's score as the threshold."""
    outcomes, scores = np.asarray(outcomes), np.asarray(scores)
    return float(
        np.mean([outcomes[scores >= score].mean() for score in scores[outcomes == 1]])
    )
