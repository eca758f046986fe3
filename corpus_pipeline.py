"""Corpus pipeline: filter toxic and unknown-language documents, deduplicate, then pack into training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nephra.llm import jaccard_join, language, queries, toxicity
from nephra.llm.tables import read_corpus_table
from nephra.session import create_scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop toxic documents. Null and empty texts are kept."""
    return toxicity.drop_toxic_documents(
        docs, queries.train_toxicity_model(docs, sf_dir)
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the documents and drop those it rejects, such as null and empty texts."""
    return language.drop_rejected(docs, queries.train_language_identifier(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per cluster of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null text is treated as empty."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing plan.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back by the next stage.
    The filtering stages preserve all columns regardless of name, and empty input produces empty output.
    """
    scratch_dir = create_scratch_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
