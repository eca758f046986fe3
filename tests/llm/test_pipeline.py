from __future__ import annotations

import random

from pyspark.sql.functions import lit

import corpus_pipeline
from nephra.llm.tables import read_corpus_table
from tests.llm.support import SYLLABLES, generate_text, insert_insults, write_corpus


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(19)
    clean = [
        (n, generate_text(rng, 100, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 60)
    ]
    toxic = [
        (1000 + n, insert_insults(rng, generate_text(rng, 60, lang), 4), lang)
        for n, _, lang in clean[:90]
    ]
    unknown_language = [
        (2000, None, None),
        (2001, "", "aa"),
        (2002, "12 34", "aa"),
        (2003, "это другой язык " * 9, None),
    ]
    duplicates = [(3000, *clean[0][1:]), (3001, clean[1][1] + " zu", None), clean[2]]
    long_doc = (500, generate_text(rng, 30_000), "aa")
    labels = [(row[0], int(row[0] >= 1000)) for row in clean[:150] + toxic[:75]] + [
        (2000, None)
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[*clean, long_doc, *toxic, *unknown_language, *duplicates],
        labels=labels,
    )

    colliding_columns = {
        name: lit("mine")
        for name in ("score", "rejected", "toxic", "component_id", "length")
    }
    docs_df = read_corpus_table(spark, corpus_dir, "documents").withColumns(
        colliding_columns
    )
    for (name, stage), expected_dropped in zip(
        corpus_pipeline.STAGES, (toxic, unknown_language, duplicates)
    ):
        stage(spark, docs_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        filtered_df = spark.read.parquet(f"{corpus_dir}/{name}")
        assert filtered_df.columns == docs_df.columns
        assert sorted(
            row.doc_id for row in docs_df.exceptAll(filtered_df).collect()
        ) == sorted(row[0] for row in expected_dropped), name
        docs_df = filtered_df

    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert sorted(row.doc_id for row in packed_df.filter("piece = 0").collect()) == [
        *range(180),
        500,
    ]


def test_empty_corpus_returns_empty_packing_plan(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.collect() == []
