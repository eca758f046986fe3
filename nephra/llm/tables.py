"""Read corpus tables from a data directory and resolve tokenizer paths."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from nephra.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the following tables, including any additional columns.

    - ``documents``: doc_id, text, lang
    - ``labels``: doc_id, toxic
    - ``pages``: page_id, url, html
    - ``embeddings``: vec_id, embedding
    """
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return os.path.join(tokenizer_dir, filename)
