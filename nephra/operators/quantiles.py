"""Exact order statistics of groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr

from nephra.operators.blocks import (
    RunningAggregate,
    assign_range_blocks,
    with_running_aggregates,
)


def get_median_candidates(
    df: DataFrame, keys: Sequence[str], value_col: str, margin: int = 0
) -> DataFrame:
    """Return each key's middle one or two non-null values, plus ``margin`` more on either side.

    There is one row per distinct value, and ``copies`` counts its occurrences within that range.
    ``functions.median`` collects a group's distinct values in one buffer. This ranks them in blocks instead.
    """
    counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("tied"))
    )
    rank_aggs = {
        "last_rank": RunningAggregate("sum", "tied"),
        "n": RunningAggregate("sum", "tied", "all"),
    }
    return (
        with_running_aggregates(
            assign_range_blocks(counts_df, [*keys, value_col]),
            keys,
            [value_col],
            rank_aggs,
        )
        .withColumn("trimmed", expr(f"(n - 1) div 2 - {margin}"))
        .selectExpr(
            *keys,
            value_col,
            "least(last_rank, n - trimmed) - greatest(last_rank - tied, trimmed) AS copies",
        )
        .filter("copies > 0")
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median of each key's non-null values, averaging the middle two if the count is even."""
    return (
        get_median_candidates(df, keys, value_col)
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )
