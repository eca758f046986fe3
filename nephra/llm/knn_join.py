"""Exact top-k search as a Voronoi kNN join, based on Lu, Shen, Chen and Ooi (VLDB 2012).

1. Pivots partition the space into cells. Each query and data vector is assigned the cell of its nearest pivot and a
   radius, its distance to that pivot.
2. Per-cell statistics give an upper bound on the k-th neighbour distance of any query in a cell.
3. Neighbouring query cells are grouped into bands. Using the triangle inequality, a data vector is replicated only
   to the bands for which it could lie within that bound.
4. Each band is searched in tiles of a bounded number of queries and data vectors, and the results are merged.

The choice of pivots affects only how much is pruned, never the result. If the data has no clusters, nothing can be
pruned and the join degrades to a tiled brute-force search.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    count_if,
    explode,
    hypot,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from nephra.llm.arrays import lengths_to_offsets, struct_array
from nephra.llm.tasks import share, with_struct_fields
from nephra.llm.vectors import (
    as_matrix,
    top_k_per_query,
    squared_distances,
    squared_norms,
    select_valid_vectors,
)
from nephra.session import checkpoint

EUCLIDEAN = "euclidean"
INNER_PRODUCT = "inner_product"

# Bounds the size of everything that is collected or broadcast: at most one route per pair of pivots.
_MAX_PIVOTS = 1024
_SAMPLE_PER_PIVOT = 8
_QUERIES_AT_ONCE = 128
# Tolerance added to bounds, as a fraction of the largest norm. Rounding error from matrix products is far smaller.
_SLACK = 1e-5
_LONG_RANGE = (-(2**63), 2**63 - 1)


@dataclass(frozen=True)
class _MetricSpace:
    """Maps vectors into the unit ball so that the best score corresponds to the smallest distance.

    For inner products, data vectors are augmented with one extra component that gives them unit norm.
    """

    metric: str
    dimensions: int
    largest_norm: float
    pivots: np.ndarray | None = None

    def points(self, vectors: np.ndarray, are_queries: bool) -> np.ndarray:
        points = vectors / self.largest_norm
        if self.metric == EUCLIDEAN:
            return points
        sq_norms = squared_norms(points)[:, None]
        if are_queries:
            return np.hstack(
                [
                    points / np.sqrt(np.where(sq_norms > 0, sq_norms, 1)),
                    np.zeros_like(sq_norms),
                ]
            )
        return np.hstack([points, np.sqrt(np.maximum(1 - sq_norms, 0))])

    def to_pivots(self, points: np.ndarray) -> np.ndarray:
        return np.sqrt(squared_distances(points, self.pivots))

    def exact_scores(self, query: np.ndarray, data: np.ndarray) -> np.ndarray:
        if self.metric == EUCLIDEAN:
            return np.sqrt(np.square(data - query.astype(float)).sum(axis=1))
        if query.dtype == data.dtype == np.int64 and self.largest_norm >= 2**31:
            return np.clip(
                data.astype(object) @ query.astype(object), *_LONG_RANGE
            ).astype(np.int64)
        return (data * query).sum(axis=1)


def _fit_pivots(space: _MetricSpace, data: DataFrame, num_rows: int) -> _MetricSpace:
    """Fit pivots by running a few k-means iterations on a sample of the data."""
    num_pivots = min(_MAX_PIVOTS, math.isqrt(num_rows))
    sample = (
        data.orderBy(xxhash64("id")).limit(num_pivots * _SAMPLE_PER_PIVOT).toArrow()
    )
    points = space.points(
        as_matrix(sample["vector"], space.dimensions), are_queries=False
    )
    pivots = points[:num_pivots]
    for _ in range(5):
        cells = squared_distances(points, pivots).argmin(axis=1)
        pivots = np.stack(
            [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return replace(space, pivots=pivots)


def _assign_cells(
    vectors_df: DataFrame, space: _MetricSpace, are_queries: bool
) -> DataFrame:
    space_bc = share(vectors_df.sparkSession, space)

    def find_nearest_pivot(batch: pa.Array) -> pa.Array:
        distances = space_bc.value.to_pivots(
            space_bc.value.points(
                as_matrix(batch, space_bc.value.dimensions), are_queries
            )
        )
        return struct_array(cell=distances.argmin(axis=1), radius=distances.min(axis=1))

    return with_struct_fields(
        vectors_df,
        arrow_udf(find_nearest_pivot, "cell long, radius double").asNondeterministic()(
            "vector"
        ),
    )


def _summarize_data_cells(
    data: DataFrame, num_cells: int, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vector count, maximum radius and ``k`` smallest radii of each cell."""
    radii_df = checkpoint(data.select("cell", "radius"))
    ranked_df = radii_df.withColumn(
        "rank", row_number().over(Window.partitionBy("cell").orderBy("radius"))
    )
    innermost = np.full((num_cells, k), np.inf)
    for row in ranked_df.filter(col("rank") <= k).collect():
        innermost[row.cell, row.rank - 1] = row.radius
    return *_compute_cell_extents(radii_df, num_cells), innermost


def _compute_cell_extents(
    vectors_df: DataFrame, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(num_cells, np.int64)
    max_radii = np.full(num_cells, -np.inf)
    for cell, count, radius in (
        vectors_df.groupBy("cell").agg(F.count("*"), F.max("radius")).collect()
    ):
        counts[cell], max_radii[cell] = count, radius
    return counts, max_radii


def _min_candidate_radii(
    pivot_distances: np.ndarray, spread: np.ndarray | float, innermost: np.ndarray
) -> np.ndarray:
    """Return the minimum radius of a candidate neighbour for each query ball (rows) and data cell (columns).

    A query ball is defined by its centre's ``pivot_distances`` and its radius ``spread``. ``innermost`` holds the
    k smallest radii of each data cell.
    """
    k = innermost.shape[1]
    upper_bounds = (
        (distances[:, None] + innermost).ravel() for distances in pivot_distances
    )
    knn_bounds = (
        np.array([np.partition(bounds, k - 1)[k - 1] for bounds in upper_bounds])
        + spread
    )
    return pivot_distances - (knn_bounds + spread)[:, None] - _SLACK


def _group_cells_into_bands(
    pivot_distances: np.ndarray, counts: np.ndarray, rows_per_band: int
) -> list[np.ndarray]:
    """Order non-empty query cells by greedy nearest neighbour and split them into bands of about ``rows_per_band``."""
    unvisited = np.flatnonzero(counts).tolist()
    path = [unvisited.pop()]
    while unvisited:
        path.append(unvisited.pop(int(pivot_distances[path[-1], unvisited].argmin())))
    band_ids = lengths_to_offsets(counts[path])[:-1] // rows_per_band
    return [np.array(path)[band_ids == band] for band in np.unique(band_ids)]


def _solve(
    queries: pa.Table,
    data: pa.Table,
    space: _MetricSpace,
    innermost: np.ndarray,
    k: int,
    skip_own: bool,
) -> pa.Table:
    """Return each query's top ``k`` in a tile, selecting candidates by approximate distance and reranking exactly."""
    queries, data = queries.sort_by("cell"), data.sort_by("id")
    query_vectors, data_vectors = (
        as_matrix(table["vector"], space.dimensions) for table in (queries, data)
    )
    query_ids = queries["id"].to_numpy()
    data_ids = data["id"].to_numpy()
    data_points = space.points(data_vectors, are_queries=False)
    results = [
        (
            query_ids[:0],
            data_ids[:0],
            space.exact_scores(query_vectors[:0].sum(axis=0), data_vectors[:0]),
        )
    ]
    for start in range(0, len(query_vectors), _QUERIES_AT_ONCE):
        query_points = space.points(
            query_vectors[start : start + _QUERIES_AT_ONCE], are_queries=True
        )
        min_radii = _min_candidate_radii(
            space.to_pivots(query_points), 0.0, innermost
        ).min(axis=0)
        candidates = np.flatnonzero(
            data["radius"].to_numpy() >= min_radii[data["cell"].to_numpy()]
        )
        if not len(candidates):
            continue
        kth = min(innermost.shape[1], len(candidates)) - 1
        for query_idx, approx_sq_distances in enumerate(
            squared_distances(query_points, data_points[candidates]), start
        ):
            rows = candidates[
                approx_sq_distances
                <= np.partition(approx_sq_distances, kth)[kth] + _SLACK**2
            ]
            if skip_own:
                rows = rows[data_ids[rows] != query_ids[query_idx]]
            scores = space.exact_scores(query_vectors[query_idx], data_vectors[rows])
            top_k = (
                np.lexsort((rows, scores))
                if space.metric == EUCLIDEAN
                else np.lexsort((-rows, scores))[::-1]
            )[:k]
            results.append(
                (
                    np.full(len(top_k), query_ids[query_idx]),
                    data_ids[rows[top_k]],
                    scores[top_k],
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        names=["query_id", "vec_id", "score"],
    )


def _explode_range(count: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(count) - 1))


def exact_knn_join(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    metric: str = EUCLIDEAN,
    key: str = "vec_id",
    vector: str = "embedding",
    skip_own: bool = True,
    tile_values: int = 1 << 20,
) -> DataFrame:
    """Return up to ``k`` exact nearest neighbours of each query as (query_id, rank, vec_id, score).

    The score is the Euclidean distance (ascending) or the inner product (descending); ties are broken by the smaller
    id. Inner products of integer vectors are exact longs, clamped to the long range. ``skip_own`` excludes the data
    row with the same id as the query. Each side of a tile holds about ``tile_values`` vector components, regardless
    of skew across cells.

    Rows with a null id, a null vector or a null or non-finite component are dropped, and ids are deduplicated.
    Shorter vectors are zero-padded. Other columns are ignored. If either input is empty, the result is empty.
    """
    if metric not in (EUCLIDEAN, INNER_PRODUCT) or k < 1:
        raise ValueError(
            f"k must be positive and the metric {EUCLIDEAN!r} or {INNER_PRODUCT!r}"
        )
    spark = data.sparkSession
    queries, data = (
        checkpoint(select_valid_vectors(df, key, vector)) for df in (queries, data)
    )
    combined_df = data.withColumn("is_data", lit(True)).unionByName(
        queries.withColumn("is_data", lit(False))
    )
    has_integer_scores = (
        metric == INNER_PRODUCT
        and dict(combined_df.dtypes)["vector"] == "array<bigint>"
    )
    schema = f"query_id long, vec_id long, score {'long' if has_integer_scores else 'double'}"
    norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
    num_data_rows, total_rows, dimensions, largest_norm = combined_df.agg(
        count_if("is_data"), F.count("*"), F.max(size("vector")), F.max(norm)
    ).first()
    if not 0 < num_data_rows < total_rows:
        return top_k_per_query(spark.createDataFrame([], schema), k, highest=False)

    space = _fit_pivots(
        _MetricSpace(metric, max(dimensions, 1), largest_norm or 1.0),
        data,
        num_data_rows,
    )
    queries, data = _assign_cells(queries, space, are_queries=True), _assign_cells(
        data, space, are_queries=False
    )
    query_counts, query_radii = _compute_cell_extents(queries, len(space.pivots))
    data_counts, data_radii, innermost = _summarize_data_cells(
        data, len(space.pivots), k + skip_own
    )

    tile_rows = max(1, tile_values // space.dimensions)
    pivot_distances = space.to_pivots(space.pivots)
    query_routes, data_routes = [], []
    for band, query_cells in enumerate(
        _group_cells_into_bands(pivot_distances, query_counts, tile_rows)
    ):
        min_radii = _min_candidate_radii(
            pivot_distances[query_cells], query_radii[query_cells], innermost
        ).min(axis=0)
        candidate_cells = np.flatnonzero((data_counts > 0) & (data_radii >= min_radii))
        num_lanes, num_blocks = (
            math.ceil(counts.sum() / tile_rows)
            for counts in (query_counts[query_cells], data_counts[candidate_cells])
        )
        query_routes += [
            (int(cell), 0.0, band, num_lanes, num_blocks) for cell in query_cells
        ]
        data_routes += [
            (int(cell), float(min_radii[cell]), band, num_lanes, num_blocks)
            for cell in candidate_cells
        ]

    def group_by_tile(df: DataFrame, routes: list[tuple], lane: Column, block: Column):
        routes_df = spark.createDataFrame(
            routes, "cell long, least_radius double, band long, lanes long, blocks long"
        )
        return (
            df.join(broadcast(routes_df), "cell")
            .filter(col("radius") >= col("least_radius"))
            .select(*df.columns, "band", lane.alias("lane"), block.alias("block"))
            .groupBy("band", "lane", "block")
        )

    index_bc = share(spark, (space, innermost))
    tiles = group_by_tile(
        queries, query_routes, pmod(xxhash64("id"), "lanes"), _explode_range("blocks")
    ).cogroup(
        group_by_tile(
            data, data_routes, _explode_range("lanes"), pmod(xxhash64("id"), "blocks")
        )
    )
    tile_results_df = tiles.applyInArrow(
        lambda tile_queries, tile_data: _solve(
            tile_queries, tile_data, *index_bc.value, k, skip_own
        ),
        schema,
    )
    return top_k_per_query(tile_results_df, k, highest=metric == INNER_PRODUCT)
