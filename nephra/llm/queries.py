"""Queries that apply the corpus operators to the tables in a data directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    char_length,
    col,
    concat_ws,
    crc32,
    floor,
    greatest,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from nephra.llm import (
    bpe,
    graph_index,
    jaccard_join,
    knn_join,
    language,
    packing,
    toxicity,
)
from nephra.llm.license_templates import BASE_PHRASES
from nephra.llm.licenses import scan_licenses
from nephra.llm.main_text import extract_main_text
from nephra.llm.tables import read_corpus_table, tokenizer_path
from nephra.llm.vectors import is_finite

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS, END_OF_DOCUMENT = 2048, 0


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _is_language_holdout() -> Column:
    return _in_fold(2, 4)


def _is_toxicity_holdout() -> Column:
    return _in_fold(1, 3)


def train_language_identifier(docs: DataFrame) -> language.LanguageIdentifier:
    """Train on three quarters of the documents, holding out the rest for evaluation."""
    return language.fit_languages(docs.filter(~_is_language_holdout()))


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train on two thirds of the labels, holding out the rest for evaluation."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(docs, labels.filter(~_is_toxicity_holdout()))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign document pieces to sequences. Token ids are replaced with a checksum to avoid shuffling them."""
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    pieces = packing.split_documents(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base phrase positions, licence labels and score (the fraction of words matched)."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        (col("n_matched") / greatest("n_words", lit(1))).alias("score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the documents held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return language.identify_languages(docs, train_language_identifier(docs)).select(
        "doc_id",
        _is_language_holdout().alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th vector, quantising components to steps of 1/256."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite(col("embedding"))
    )
    quantised = vectors.withColumn(
        "embedding", transform("embedding", lambda x: floor(256 * x.cast("double")))
    )
    return knn_join.exact_knn_join(
        quantised.filter("vec_id % 50 = 0"), quantised, 5, knn_join.INNER_PRODUCT
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", char_length("text").cast("long").alias("n_chars")
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbours for every 100th vector, using a graph index of all vectors."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return graph_index.search_index(
        graph_index.build_index(vectors), vectors.filter("vec_id % 100 = 0"), 10
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute checksums of each document's token ids and decoded text, for comparing tokenised corpora."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, tokenizer_path(WORD_TOKENIZER, tokenizer_dir)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag the documents whose labels were held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the plan for packing all documents into training sequences."""
    return build_packing_plan(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking those whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard_join.cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
