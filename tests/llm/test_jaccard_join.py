from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql.functions import lit

from nephra.llm import jaccard_join, queries, shingles
from nephra.llm.components import connected_components
from nephra.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from nephra.llm.sql import NEAR_DUPLICATES
from tests.llm.support import make_dataframe, run_sql, write_corpus
from tests.support import assert_same_rows


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(
    texts: list[str], width: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = []
    for words in map(str.split, texts):
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), cluster_id)
        for doc_id, cluster_id in find_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


def generate_near_duplicates(seed: int, max_base_words: int) -> list[str]:
    """Generate synthetic texts: edit chains, a large group of near-duplicates, and texts with a long common prefix."""
    rng = random.Random(seed)

    def sample_words(count: int) -> list[str]:
        return [f"w{rng.randrange(400)}" for _ in range(count)]

    def apply_random_edits(text: list[str], num_edits: int) -> list[str]:
        text = list(text)
        for _ in range(num_edits):
            position = rng.randint(0, len(text))
            text[position : position + rng.randint(0, 2)] = sample_words(
                rng.randint(0, 2)
            )
        return text

    texts, base_text, common_prefix = (
        [sample_words(rng.randint(0, max_base_words)) for _ in range(40)],
        sample_words(max_base_words),
        sample_words(max_base_words // 2),
    )
    for _ in range(200):
        texts.append(apply_random_edits(rng.choice(texts), rng.randint(0, 3)))
    texts += [apply_random_edits(base_text, rng.randint(0, 4)) for _ in range(200)]
    texts += [
        common_prefix + sample_words(rng.randint(0, max_base_words // 3))
        for _ in range(60)
    ]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize(
    ("width", "percent", "longest", "block_sets"),
    [(5, 75, 90, 8), (1, 75, 20, 4), (2, 50, 14, 256)],
)
def test_clusters_match_brute_force(
    spark, monkeypatch, width, percent, longest, block_sets
):
    monkeypatch.setattr(shingles, "_BUCKET_TOKENS", 3000)
    monkeypatch.setattr(jaccard_join, "_MATRIX_CELLS", 500)
    texts = generate_near_duplicates(width, longest)
    docs = make_dataframe(spark, "documents", list(enumerate(texts)))
    clusters = cluster_near_duplicates(
        docs, width=width, threshold=percent / 100, block_sets=block_sets
    )
    assert sorted(map(tuple, clusters.collect())) == brute_force_clusters(
        texts, width, percent
    )


def test_near_duplicates_match_reference_sql(spark, data_dir, tmp_path):
    long_text = " ".join(f"w{n}" for n in range(4000))
    edge_cases = [
        None,
        "",
        " \n",
        "a b",
        "A\tB",
        "a\xa0b",
        "É",
        "é",
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6",
    ]
    edge_cases += [long_text, f"{long_text} end"]
    for corpus_dir in (
        data_dir,
        write_corpus(tmp_path, documents=list(enumerate(edge_cases, start=-3))),
    ):
        assert_same_rows(
            queries.near_duplicates(spark, corpus_dir),
            run_sql(NEAR_DUPLICATES, corpus_dir),
        )


def test_counts_singleton_tokens_with_one_token_shuffle(spark, capsys, monkeypatch):
    monkeypatch.setattr(shingles, "_BUCKET_TOKENS", 2)
    texts = spark.createDataFrame(
        [(1, "a b c"), (2, "c d"), (3, "c d"), (4, "")], "id long, text string"
    )
    set_metadata = shingles.describe_sets(texts, 1)
    singleton_counts = shingles.count_singleton_tokens(texts, set_metadata, 1)
    singleton_counts.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert set_metadata.join(singleton_counts, ["batch", "slot"]).filter(
        "private > 0"
    ).select("id", "private").collect() == [(1, 2)]


def test_connected_components_merge_across_tasks(spark):
    rng = random.Random(18)
    path = rng.sample(range(1000), 120)
    edges = [
        *itertools.pairwise(path),
        *((2000, n) for n in range(1900, 1960)),
        (3000, 3001),
        (3001, 3000),
        (5, 5),
    ]
    components = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=40
    )
    nodes = {node for edge in edges[:-1] for node in edge}
    assert dict(map(tuple, components.collect())) == find_connected_components(
        nodes, edges[:-1]
    )


def test_deduplication_keeps_one_row_per_cluster_on_edge_cases(spark):
    words = [f"w{n}" for n in range(200_000)]
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (None, "a b"),
        (3, None),
        (4, None),
        (5, "x"),
        (5, "y"),
        (6, "y"),
    ]
    rows += [
        (7, " ".join(words)),
        (8, " ".join(words[:150_000])),
        (9, " ".join(words[50_010:])),
    ]
    colliding_cols = {
        name: lit("mine") for name in ("id", "size", "count", "component_id", "row")
    }
    docs = make_dataframe(spark, "documents", rows).withColumns(colliding_cols)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated.collect()) == [
        0,
        1,
        3,
        4,
        5,
        7,
        8,
        9,
    ]


def test_empty_table_has_no_clusters(spark, tmp_path):
    assert queries.near_duplicates(spark, write_corpus(tmp_path)).collect() == []
