from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from nephra.llm import queries
from nephra.llm.language import drop_rejected, fit_languages, identify_languages
from tests.llm.support import (
    SYLLABLES,
    make_dataframe,
    generate_text,
    stored,
    write_corpus,
)


@pytest.fixture(scope="module")
def lessons(spark):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 100
    return make_dataframe(
        spark,
        "documents",
        [(1, generate_text(rng, rng.randint(5, 80), lang), lang) for lang in languages],
    )


@pytest.fixture(scope="module")
def identifier(lessons):
    return fit_languages(lessons)


def identify(spark, identifier, texts):
    return (
        identify_languages(
            make_dataframe(spark, "documents", list(enumerate(texts))), identifier
        )
        .orderBy("doc_id")
        .collect()
    )


def reference_cross_entropy(lessons: list[str], text: str, order: int) -> float:
    def extract_ngrams(line: str) -> list[str]:
        padded = " " * (order - 1) + line + " "
        return [padded[i : i + order] for i in range(len(line) + 1)]

    counts = {
        order: Counter(
            ngram
            for training_text in lessons
            for ngram in extract_ngrams(training_text)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 2.0**-17
        ngram_counts = counts[len(ngram)]
        successor_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        count_of_counts = Counter(ngram_counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return -sum(math.log2(probability(ngram)) for ngram in extract_ngrams(text)) / len(
        extract_ngrams(text)
    )


def test_cross_entropy_matches_interpolated_kneser_ney(spark):
    rng = random.Random(3)
    training_texts = [generate_text(rng, 12, "bb") for _ in range(20)]
    texts = [generate_text(rng, 9, lang) for lang in SYLLABLES]
    fitted = fit_languages(
        make_dataframe(
            spark, "documents", [(0, text, "bb") for text in training_texts]
        ),
        order=3,
    )
    noisy_texts = [f"{text.upper().replace(' ', ', 12 ')}!" for text in texts]
    expected = [reference_cross_entropy(training_texts, text, 3) for text in texts]
    assert [
        row.cross_entropy for row in identify(spark, fitted, texts + noisy_texts)
    ] == pytest.approx(expected * 2)


def test_held_out_documents_are_identified_and_accepted(spark, data_dir):
    expected_langs = {
        row["doc_id"]: row["lang"] for row in stored(data_dir, "documents")
    }
    rows = queries.document_languages(spark, data_dir).collect()
    assert len(rows) == len(expected_langs)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(
        row.lang_pred == expected_langs[row.doc_id] and not row.rejected
        for row in held_out
    ) >= 0.98 * len(held_out)


def test_unknown_languages_and_texts_without_letters_are_rejected(spark, identifier):
    rng = random.Random(4)
    # The last text switches language after a long prefix.
    known = [
        generate_text(rng, 30, "cc"),
        generate_text(rng, 20_000, "aa") + " " + generate_text(rng, 200_000, "bb"),
    ]
    unknown = ["xqj zzvv pfy " * 9, "это совсем другой язык"]
    non_alphabetic = [None, "", "12 -- 3!", "́"]
    rows = identify(spark, identifier, known + unknown + non_alphabetic)
    assert [(row.lang_pred, row.rejected) for row in rows[:2]] == [
        ("cc", False),
        ("bb", True),
    ]
    assert all(row.rejected and row.lang_pred in SYLLABLES for row in rows[2:4])
    assert [
        (row.lang_pred, row.score, row.cross_entropy, row.rejected) for row in rows[4:]
    ] == [("und", 0, None, True)] * 4


def test_pruned_model_respects_max_grams_and_identifies_languages(spark, lessons):
    pruned = fit_languages(lessons, max_grams=900)
    assert sum(len(model.grams) for model in pruned.models) <= 900
    texts = [generate_text(random.Random(5), 20, lang) for lang in SYLLABLES]
    assert [row.lang_pred for row in identify(spark, pruned, texts)] == list(SYLLABLES)


def test_ties_break_alphabetically_and_training_ignores_nulls(spark):
    rows = [
        (1, "same words", "zz"),
        (2, "same words", "yy"),
        (3, "other", None),
        (None, None, "xx"),
        (5, "", "xx"),
    ]
    (row,) = identify(
        spark, fit_languages(make_dataframe(spark, "documents", rows)), ["same"]
    )
    assert (row.lang_pred, row.score) == ("yy", 0.5)


def test_handles_duplicate_rows_column_collisions_and_empty_tables(
    spark, identifier, tmp_path
):
    text = generate_text(random.Random(6), 30)
    docs = make_dataframe(
        spark, "documents", [(1, text), (1, text), (2, None)]
    ).withColumn("rejected", lit("mine"))
    assert [
        (row.doc_id, row.rejected) for row in drop_rejected(docs, identifier).collect()
    ] == [(1, "mine")] * 2
    assert sorted(
        row.rejected for row in identify_languages(docs, identifier).collect()
    ) == [False, False, True]
    assert queries.document_languages(spark, write_corpus(tmp_path)).collect() == []
    assert identify(spark, fit_languages(docs.limit(0)), [text])[0].lang_pred == "und"
