"""Approximate nearest neighbours: vectors are dealt into shards, each with its own pruned graph to search.

Shards are chosen by a hash of the id, so they are equally full whatever the vectors are. The index is a plain
table with one row per node, which can be stored and searched again later.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    exists,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from nephra.llm.arrays import list_array, mix64, lengths_to_offsets, concat_ranges
from nephra.llm.pruned_graph import NO_NODE, beam_search, build_graph
from nephra.llm.vectors import as_matrix, top_k_per_query, select_valid_vectors
from nephra.session import checkpoint

_INDEX_SCHEMA = "shard long, node long, ids array<long>, vector array<double>, neighbours array<int>"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 256


def _filter_nonzero_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    return checkpoint(
        select_valid_vectors(
            rows.filter(exists(vector, lambda component: component != 0)), key, vector
        )
    )


def _build_shard(rows: pa.Table, degree: int, width: int, alpha: float) -> pa.Table:
    """Equal vectors share a node, and the hash of a node's smallest id fixes its place."""
    rows = rows.sort_by("id")
    ids = rows["id"].to_numpy()
    vectors, first, copy_of = np.unique(
        as_matrix(rows["vector"]).astype(float),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    order = np.argsort(mix64(ids[first]))
    vectors = vectors[order]
    node_of = np.argsort(order)[copy_of.ravel()]
    centred = vectors - np.median(vectors, axis=0)
    graph = build_graph(
        (centred / (np.abs(centred).max() or 1)).astype(np.float32),
        degree,
        width,
        alpha,
    )
    nodes = np.arange(len(vectors) + 1)
    return pa.table(
        {
            "shard": pa.repeat(rows["shard"][0], len(vectors)),
            "node": nodes[:-1],
            "ids": list_array(
                ids[np.argsort(node_of, kind="stable")],
                lengths_to_offsets(np.bincount(node_of)),
            ),
            "vector": list_array(vectors.ravel(), nodes * vectors.shape[1]),
            "neighbours": list_array(graph.ravel(), nodes * graph.shape[1]),
        }
    )


def build_index(
    data: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    shard_rows: int = 5000,
    degree: int = 32,
    width: int = 40,
    alpha: float = 1.2,
) -> DataFrame:
    """Index every usable row, in shards of about ``shard_rows``.

    Each new node searches the graph with a beam of ``width``, and keeps up to ``degree`` of the nodes on its way,
    pruned with the relaxation ``alpha``. Rows with a null id, a null or zero vector, or a null or non-finite
    component are left out, and a repeated id counts once. Shorter vectors are padded with zeros. Other columns are
    ignored, and an empty table gives an empty index.
    """
    vectors = _filter_nonzero_vectors(data, key, vector)
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    sharded = vectors.withColumn("shard", pmod(xxhash64("id"), lit(shards)))
    # Shards are small but slow to build, so they must not be merged into fewer tasks by their size.
    grouped = sharded.repartition(4 * shards, "shard").groupBy("shard")
    return checkpoint(
        grouped.applyInArrow(
            lambda rows: _build_shard(rows, degree, width, alpha), _INDEX_SCHEMA
        )
    )


def _search_shard(
    queries: pa.Table, nodes: pa.Table, k: int, width: int, skip_own: bool
) -> pa.Table:
    if not len(queries) or not len(nodes):
        return _RESULT_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    vectors = as_matrix(nodes["vector"], as_matrix(queries["vector"]).shape[1])
    targets = as_matrix(queries["vector"], vectors.shape[1]).astype(float)
    query_ids = queries["id"].to_numpy()
    graph = as_matrix(nodes["neighbours"])
    members = nodes["ids"].combine_chunks()
    ids = members.values.to_numpy()
    id_offsets = members.offsets.to_numpy()
    found = []
    for start in range(0, len(targets), _QUERY_BATCH_SIZE):
        beams, _ = beam_search(
            vectors, graph, targets[start : start + _QUERY_BATCH_SIZE], width
        )
        for query, beam in enumerate(beams, start):
            beam = beam[beam != NO_NODE]
            # A node's ids ascend, and ties go to the smaller id, so no more than k + 1 of them can matter.
            copies = np.minimum(id_offsets[beam + 1] - id_offsets[beam], k + 1)
            near = ids[concat_ranges(id_offsets[beam], copies)]
            scores = np.repeat(
                np.sqrt(np.square(vectors[beam] - targets[query]).sum(axis=1)), copies
            )
            best = np.lexsort((near, scores))
            best = (best[near[best] != query_ids[query]] if skip_own else best)[:k]
            found.append(
                (np.full(len(best), query_ids[query]), near[best], scores[best])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*found)], schema=_RESULT_SCHEMA
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    width: int = 64,
    skip_own: bool = True,
    lane_rows: int = 20_000,
) -> DataFrame:
    """The ``k`` nearest rows that beams of ``width`` find in any shard: query_id, rank, vec_id, score.

    The score is the exact Euclidean distance, in double precision; ties go to the smaller id. With fewer than
    ``k`` indexed rows, all are returned. With ``skip_own`` a query never finds the row of its own id. A task holds
    one shard and about ``lane_rows`` queries. Queries are cleaned as rows are by ``build_index``, and if there are
    none, or the index is empty, so is the result.
    """
    asked = _filter_nonzero_vectors(queries, key, vector)
    lanes = max(1, math.ceil(asked.count() / lane_rows))
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    zero = lit(0).cast("long")
    asked = asked.select(
        "*",
        explode(sequence(zero, lit(last_shard))).alias("shard"),
        pmod(xxhash64("id"), lit(lanes)).alias("lane"),
    )
    offered = index.withColumn("lane", explode(sequence(zero, lit(lanes - 1))))
    found = (
        asked.groupBy("shard", "lane")
        .cogroup(offered.groupBy("shard", "lane"))
        .applyInArrow(
            lambda lane, shard: _search_shard(
                lane, shard, k, max(width, k + 1), skip_own
            ),
            "query_id long, vec_id long, score double",
        )
    )
    return top_k_per_query(found, k, highest=False)


def recall(found: DataFrame, exact: DataFrame) -> float:
    """The share of the ``exact`` neighbours that are among those ``found``; 1 if there are none."""
    hits = exact.join(
        found.select("query_id", "vec_id", lit(1.0).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(coalesce(avg(coalesce("hit", lit(0.0))), lit(1.0))).first()[0]
