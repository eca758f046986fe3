from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from nephra.llm import knn_join, queries
from nephra.llm.graph_index import build_index, recall, search_index
from nephra.llm.knn_join import EUCLIDEAN, INNER_PRODUCT, exact_knn_join
from nephra.llm.pruned_graph import NO_NODE, robust_prune
from nephra.llm.sql import TOP_INNER_PRODUCTS
from tests.llm.support import make_dataframe, run_sql, stored, write_corpus
from tests.support import assert_same_rows

INVALID_VECTOR_ROWS = [
    (100, None),
    (200, [1.0, None]),
    (300, [math.nan, 1.0]),
    (400, [1.0, -math.inf]),
    (None, [1.0, 1.0]),
]


def embeddings(spark, vectors: np.ndarray):
    return make_dataframe(spark, "embeddings", list(enumerate(vectors.tolist())))


def brute_force_knn(
    vectors: np.ndarray, step: int, k: int, metric: str = EUCLIDEAN
) -> list[tuple]:
    vectors = vectors.astype(np.float32).astype(float)
    rows = []
    for query in range(0, len(vectors), step):
        scores = (
            np.linalg.norm(vectors - vectors[query], axis=1)
            if metric == EUCLIDEAN
            else vectors @ vectors[query]
        )
        order = np.argsort(scores if metric == EUCLIDEAN else -scores, kind="stable")
        top_k = enumerate(order[order != query][:k], start=1)
        rows += [
            (query, rank, neighbour, pytest.approx(scores[neighbour], abs=1e-12))
            for rank, neighbour in top_k
        ]
    return rows


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def generate_clustered_vectors(count: int) -> np.ndarray:
    """Generate well-separated integer clusters with many ties; about a third of the rows duplicate one vector."""
    rng = np.random.default_rng(7)
    vectors = rng.integers(-500, 500, (12, 4))[
        rng.integers(12, size=count)
    ] + rng.integers(-2, 3, (count, 4))
    vectors[rng.random(count) < 1 / 3] = vectors[1]
    return vectors


@pytest.mark.parametrize("metric", [EUCLIDEAN, INNER_PRODUCT])
def test_exact_knn_join_matches_brute_force_across_tiles(spark, metric):
    vectors = generate_clustered_vectors(900)
    vectors[0] = 0
    vectors_df = embeddings(spark, vectors)
    result_df = exact_knn_join(
        vectors_df.filter("vec_id % 3 = 0"), vectors_df, 5, metric, tile_values=160
    )
    assert collect_sorted(result_df) == brute_force_knn(vectors, 3, 5, metric)


def test_exact_knn_join_prunes_comparisons_on_clustered_data(spark, monkeypatch):
    comparisons = spark.sparkContext.accumulator(0)
    original_solve = knn_join._solve

    def solve_and_count(query_batch, candidate_batch, *args):
        comparisons.add(len(query_batch) * len(candidate_batch))
        return original_solve(query_batch, candidate_batch, *args)

    monkeypatch.setattr(knn_join, "_solve", solve_and_count)
    vectors_df = embeddings(spark, generate_clustered_vectors(900))
    assert (
        len(exact_knn_join(vectors_df, vectors_df, 3, tile_values=200).collect())
        == 2700
    )
    assert 0 < comparisons.value < 0.5 * 900**2


def test_top_inner_products_match_reference_sql(spark, data_dir, tmp_path):
    edge_case_rows = [
        (0, [0.0, 0.0]),
        (50, [-0.001, 0.5]),
        (3, [1e4, -2.0]),
        (2, [0.5, 0.5]),
        (1, [0.5, 0.5]),
        *INVALID_VECTOR_ROWS[:4],
    ]
    for corpus_dir in (data_dir, write_corpus(tmp_path, embeddings=edge_case_rows)):
        assert_same_rows(
            queries.top_inner_products(spark, corpus_dir),
            run_sql(TOP_INNER_PRODUCTS, corpus_dir),
        )


def test_large_integer_products_are_exact(spark):
    large_int = 2**31 + 1
    vectors_df = spark.createDataFrame(
        [(0, [large_int, 1]), (1, [large_int, 0]), (2, [large_int, 1])],
        "vec_id long, embedding array<long>",
    )
    result_df = exact_knn_join(
        vectors_df.filter("vec_id = 0"), vectors_df, 5, INNER_PRODUCT
    )
    assert collect_sorted(result_df) == [
        (0, 1, 2, large_int**2 + 1),
        (0, 2, 1, large_int**2),
    ]


def test_pruning_prefers_diverse_edges_and_relaxes_with_alpha():
    points = np.array([[0, 0], [1, 0], [1.1, 0], [0, 3], [20, 0]], np.float32)
    node = np.array([0])
    candidates = np.array([[4, 3, 2, 1, 0, NO_NODE]])
    assert robust_prune(points, node, candidates, 4, 1.0).tolist() == [
        [1, 3, NO_NODE, NO_NODE]
    ]
    assert robust_prune(points, node, candidates, 4, 1.2).tolist() == [
        [1, 3, 4, NO_NODE]
    ]


def test_graph_index_contains_every_row_and_has_high_recall(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(3000, 48))
    vectors[1:1000:2] = vectors[1]
    vectors[2:1000:2] = vectors[2] + rng.normal(0, 0.01, (499, 48))
    vectors_df = embeddings(spark, vectors)
    index_df = build_index(vectors_df, shard_rows=1500)
    queries_df = vectors_df.filter("vec_id % 15 = 0")
    assert sorted(row[0] for row in index_df.select(explode("ids")).collect()) == list(
        range(3000)
    )
    assert (
        recall(
            search_index(index_df, queries_df, 10, lane_rows=80),
            exact_knn_join(queries_df, vectors_df, 10),
        )
        >= 0.97
    )


def test_approximate_neighbours_have_exact_distances(spark, data_dir):
    rows = sorted(stored(data_dir, "embeddings"), key=lambda row: row["vec_id"])
    expected = brute_force_knn(np.array([row["embedding"] for row in rows]), 100, 10)
    assert collect_sorted(queries.approximate_neighbours(spark, data_dir)) == expected


def test_handles_malformed_vectors_duplicates_and_column_collisions(spark):
    rows = [
        (0, [3.0, 4.0]),
        (0, [3.0, 4.0]),
        (2, [3.0]),
        (1, [3.0, 0.0]),
        (1, [3.0, 0.0]),
        (7, []),
        *INVALID_VECTOR_ROWS,
    ]
    vectors_df = make_dataframe(spark, "embeddings", rows).withColumns(
        {name: lit("x") for name in ("id", "vector", "cell", "rank")}
    )
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    expected = [(0, 1, 1, 4.0), (0, 2, 2, 4.0)]
    assert (
        collect_sorted(search_index(build_index(vectors_df), queries_df, 10))
        == expected
    )
    assert collect_sorted(exact_knn_join(queries_df, vectors_df, 10)) == [
        *expected,
        (0, 3, 7, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_when_queries_or_candidates_are_empty(spark, tmp_path, rows):
    corpus_dir = write_corpus(tmp_path, embeddings=rows)
    for query in (queries.top_inner_products, queries.approximate_neighbours):
        result_df = query(spark, corpus_dir)
        assert (result_df.columns, result_df.collect()) == (
            ["query_id", "rank", "vec_id", "score"],
            [],
        )
