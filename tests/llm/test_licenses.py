from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import lit

from nephra.llm import queries
from nephra.llm.license_templates import BASE_PHRASES
from nephra.llm.licenses import TemplateAutomaton, scan_licenses
from tests.llm.support import make_dataframe, stored, write_corpus


def reference_match_summary(text: str | None) -> tuple:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    phrases = [(label, phrase.encode().split()) for label, phrase in BASE_PHRASES]
    matches = [
        (i, label)
        for i in range(len(words))
        for label, phrase in phrases
        if words[i : i + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def find_match_spans(
    spark, markup: str, texts: list[str]
) -> list[list[tuple[int, int]]]:
    rows = (
        scan_licenses(
            make_dataframe(spark, "documents", list(enumerate(texts))), [("x", markup)]
        )
        .orderBy("doc_id")
        .collect()
    )
    return [[(match.start, match.end) for match in row.matches] for row in rows]


def test_base_phrases_match_brute_force_search(spark, data_dir, tmp_path):
    edge_cases = [
        None,
        "",
        " .",
        "cc",
        "by",
        "CC-BY cc_by ccby",
        "cc\xa0by",
        "ÀLL rights reserved",
        "x " * 300_000 + "cc by",
    ]
    for corpus_dir in (
        data_dir,
        write_corpus(
            tmp_path, documents=[*enumerate(edge_cases), (None, "All Rights\nReserved")]
        ),
    ):
        report = {
            row.doc_id: row
            for row in queries.license_report(spark, corpus_dir).collect()
        }
        assert {doc_id: row[1:6] for doc_id, row in report.items()} == {
            row["doc_id"]: reference_match_summary(row["text"])
            for row in stored(corpus_dir, "documents")
        }
        for row in report.values():
            assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
            assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_notices_get_license_specific_labels(spark, tmp_path):
    labels_by_notice = {
        "Released under the MIT License.": "mit",
        "Released near the MIT License.": "",
        "Licensed under the Apache License, Version 2.0.": "apache-2.0",
        "Apache Licence 2.1": "",
        "Licensed under CC BY-NC-SA 4.0": "cc-by,cc-by-nc,cc-by-sa",
        "the GNU General Public License as published by the Free Software Foundation; either version 2": "gpl,gpl-2.0",
    }
    report = queries.license_report(
        spark, write_corpus(tmp_path, documents=list(enumerate(labels_by_notice)))
    )
    rows = report.orderBy("doc_id").collect()
    assert [row.labels for row in rows] == list(labels_by_notice.values())
    assert rows[0].score == 1


def test_automaton_matches_equivalent_regex(spark):
    markup = (
        "<<beginOptional>>a <<beginOptional>>b<<endOptional>><<endOptional>> c <<var;name=gap;words=1-3>> d "
        "<<var;name=end;match=a b|c|>>"
    )
    pattern = re.compile("(ab?)?c.{1,3}d(ab|c|)")
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcd", k=rng.randint(0, 25))) for _ in range(300)]
    expected = []
    for text in texts:
        spans = [
            (i, j)
            for i in range(len(text))
            for j in range(i, len(text) + 1)
            if pattern.fullmatch(text, i, j)
        ]
        expected.append(
            [(i, j) for i, j in spans if sum(a <= i and j <= b for a, b in spans) == 1]
        )
    assert any(expected)
    assert (
        find_match_spans(spark, markup, [" ".join(text) for text in texts]) == expected
    )


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<beginOptional>>a",
        "a<<endOptional>>",
        "<<beginOptional>>a<<endOptional>>",
        "<<var;words=1-2>> a",
        "<<b>>",
    ],
)
def test_invalid_templates_are_rejected(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton(markup)


def test_handles_duplicate_rows_column_collisions_and_empty_tables(spark, tmp_path):
    docs = make_dataframe(spark, "documents", [(1, "cc by")] * 2).withColumns(
        {"matches": lit(7), "_": lit("kept")}
    )
    assert [(len(row.matches), row["_"]) for row in scan_licenses(docs).collect()] == [
        (1, "kept")
    ] * 2
    assert queries.license_report(spark, write_corpus(tmp_path)).collect() == []
