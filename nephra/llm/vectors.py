"""Shared utilities for exact and approximate vector search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, forall, row_number
from pyspark.sql.types import IntegralType

from nephra.llm.arrays import lengths_to_offsets, concat_ranges, offsets_to_row_indices


def select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Return one row per ``id`` with its ``vector``, cast to longs for integer components and to doubles otherwise.

    Rows with a null id, a null vector or a null or non-finite component are dropped. The rest are deduplicated by id,
    keeping the greatest vector.
    """
    vectors_df = df.select(
        col(key).cast("long").alias("id"), col(vector).alias("vector")
    )
    is_integral = isinstance(
        vectors_df.schema["vector"].dataType.elementType, IntegralType
    )
    return (
        vectors_df.filter(col("id").isNotNull() & is_finite(col("vector")))
        .groupBy("id")
        .agg(
            F.max("vector")
            .cast("array<long>" if is_integral else "array<double>")
            .alias("vector")
        )
    )


def is_finite(vector: Column) -> Column:
    # NaN sorts above infinity, so it fails the comparison too.
    return forall(
        vector, lambda component: F.abs(component.cast("double")) < float("inf")
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int = 1) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to the larger of the longest vector and ``dimensions``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    dimensions = max(dimensions, int(lengths.max(initial=0)))
    if len(values) == len(lengths) * dimensions:
        return values.reshape(-1, dimensions)
    matrix = np.zeros((len(lengths), dimensions), values.dtype)
    matrix[
        offsets_to_row_indices(lengths_to_offsets(lengths)), concat_ranges(0, lengths)
    ] = values
    return matrix


def squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", points, points)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product. Rounding error scales with the squared norms."""
    distances = left @ right.swapaxes(-1, -2)
    distances *= -2
    distances += squared_norms(left)[..., :, None]
    distances += squared_norms(right)[..., None, :]
    return np.maximum(distances, 0, out=distances)


def top_k_per_query(candidates_df: DataFrame, k: int, highest: bool) -> DataFrame:
    """Merge partial results into the top ``k`` per query. Spark applies the limit in each task before the shuffle."""
    window = Window.partitionBy("query_id").orderBy(
        desc("score") if highest else asc("score"), "vec_id"
    )
    ranked_df = candidates_df.withColumn("rank", row_number().over(window))
    return ranked_df.filter(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
