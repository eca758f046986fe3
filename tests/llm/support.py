"""Helpers for building small test corpora. All text, languages and insults are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from nephra.sources.tables import table_path

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

SYLLABLES = {
    "aa": "ka lo mi ta ne su ra wo".split(),
    "bb": "sch ung ver keit ein zu lich üb".split(),
    "cc": "eau oi que tré çon lè aux ien".split(),
}
INSULTS = ("grobnik", "fplazz", "dunderhax")

# Characters on which tokenizers tend to differ: wide spaces, case pairs, combining marks, contractions, emoji.
EDGE_CASE_FRAGMENTS = (
    *" \t\n\r\x0b\x1c\x85\xa0  　​\x00.,!?;:'<|>-=19aeZßéÉİΣς̸́字😀",
    *(
        "'s",
        "'LL",
        "  ",
        "the",
        " and",
        "ΟΔΟΣ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ),
)


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def insert_insults(rng: random.Random, text: str, count: int) -> str:
    words = text.split()
    for _ in range(count):
        words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_arrow_table(table: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table].names, row)) for row in rows], SCHEMAS[table]
    )


def make_dataframe(
    spark: SparkSession, table: str, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows)).repartition(
        num_partitions
    )


def write_corpus(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all corpus tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            table_path(str(data_dir), table),
        )
    return str(data_dir)


def stored(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(statement).to_arrow_table()
