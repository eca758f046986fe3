"""Connected components by recursive graph contraction: contract each partition locally, then merge with joins."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from nephra.operators.joins import join_lookup
from nephra.session import checkpoint


def label_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 of an in-memory graph with the smallest node in their component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each id to the smallest id in its component, preserving connectivity."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    return ids, ids[label_local_components(len(ids), *endpoints.reshape(2, -1))]


def _contract_partition_edges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield pa.record_batch(
            list(to_star_edges(edges["low"].to_numpy(), edges["high"].to_numpy())),
            ["id", "root"],
        )


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest reachable id) for every id with an edge to another id.

    The two-column edge list is range-partitioned into about ``links_per_task`` edges per task, which also splits
    the edges of high-degree nodes. Each partition is contracted to star graphs. Where stars from different
    partitions share a node, their roots are connected, and the resulting smaller graph is solved recursively.
    """
    canonical_edges = edges.select(
        least(*edges.columns).alias("low"), greatest(*edges.columns).alias("high")
    )
    canonical_edges = checkpoint(canonical_edges.filter("low < high").distinct())
    num_partitions = math.ceil(canonical_edges.count() / links_per_task)
    if not num_partitions:
        return canonical_edges.toDF("id", "component").limit(0)
    star_edges = checkpoint(
        canonical_edges.repartitionByRange(num_partitions, "low", "high").mapInArrow(
            _contract_partition_edges, "id long, root long"
        )
    )
    min_roots = star_edges.groupBy("id").agg(F.min("root").alias("lowest"))
    root_components = connected_components(
        join_lookup(star_edges, min_roots, ["id"]).select("root", "lowest"),
        links_per_task,
    )
    return join_lookup(
        min_roots, root_components.withColumnRenamed("id", "lowest"), ["lowest"], "left"
    ).select("id", coalesce("component", "lowest").alias("component"))
