"""Skew-resistant window operations on series of any length.

A window partitioned by key alone processes a whole series in one task. These operators split each series into
consecutive *blocks* instead. Windows run within a block, and only boundary rows or block totals are exchanged
between the blocks of a series.

Blocks are assigned either by fixed time intervals, which is lazy and suits time series, or by sampled range
partitioning, which balances any distribution of values.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence, spark_partition_id

from nephra.functions.clock import DAY, MICROSECOND, to_time_bucket
from nephra.session import cached, checkpoint

BLOCK, SPAN = "_block", "_block_span"

# This many narrow rows fit easily in the memory of one task.
BLOCK_ROWS = 200_000

_FRAMES = {
    "before": "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    "through": "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW",
    "all": "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
}


def assign_time_blocks(
    df: DataFrame, keys: Sequence[str], time: str, length: timedelta = DAY
) -> DataFrame:
    """Partition each series into blocks of fixed duration."""
    # Without the explicit shuffle, Spark would keep an earlier partitioning by key alone.
    return df.withColumn(BLOCK, to_time_bucket(time, length)).repartition(*keys, BLOCK)


def assign_range_blocks(
    df: DataFrame, order: Sequence[str], num_blocks: int | None = None
) -> DataFrame:
    """Range-partition rows into blocks of similar size, numbered in ascending ``order``; list the keys first.

    The result is checkpointed because every consumer must see the same sampled boundaries. Spark chooses
    ``num_blocks`` if it is omitted.
    """
    partitioned_df = (
        df.repartitionByRange(num_blocks, *order)
        if num_blocks
        else df.repartitionByRange(*order)
    )
    return checkpoint(partitioned_df.withColumn(BLOCK, spark_partition_id()))


def assign_bounded_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Assign range blocks of up to about ``BLOCK_ROWS`` rows, for in-memory operations that cannot spill."""
    with cached(df):
        num_blocks = max(
            math.ceil(df.count() / BLOCK_ROWS),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        return assign_range_blocks(df, order, num_blocks)


def assign_overlapping_spans(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    lookback: timedelta,
    num_partitions: int | None = None,
) -> DataFrame:
    """Partition each series into time spans, each including copies of the rows up to ``lookback`` before it.

    Any chain of frames whose combined lookback is at most ``lookback`` can then run within a ``SPAN`` with no further
    shuffle. :func:`spans_to_blocks` drops the copies afterwards. Spark chooses ``num_partitions`` if it is omitted.
    """
    length = 2 * lookback
    spans = sequence(
        to_time_bucket(time, length), expr(f"_reached div {length // MICROSECOND}")
    )
    spans_df = (
        df.withColumn("_reached", to_time_bucket(time) + lookback // MICROSECOND)
        .withColumn(SPAN, explode(spans))
        .withColumn("_is_lent", col(SPAN) > to_time_bucket(time, length))
        .drop("_reached")
    )
    return (
        spans_df.repartition(num_partitions, *keys, SPAN)
        if num_partitions
        else spans_df.repartition(*keys, SPAN)
    )


def spans_to_blocks(spans_df: DataFrame) -> DataFrame:
    return (
        spans_df.filter("NOT _is_lent").drop("_is_lent").withColumnRenamed(SPAN, BLOCK)
    )


def _block_partition_clause(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join([*keys, BLOCK])}"


def _boundary_partition_clause(keys: Sequence[str]) -> str:
    """Return a clause that partitions boundary rows (``_edge``) by series, and all other rows by series and block."""
    return f"PARTITION BY {', '.join(keys)}, IF(_edge, NULL, {BLOCK})"


def with_next_row(
    blocked_df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    name: str,
) -> DataFrame:
    """Add the struct ``name`` with the ``columns`` of the series' next row, or null. ``order`` must have no ties."""
    next_row = f"lead(struct({', '.join(columns)}))"
    block_window = f"{_block_partition_clause(keys)} ORDER BY {order}"
    return (
        blocked_df.selectExpr(
            "*",
            f"{next_row} OVER ({block_window}) AS _next",
            f"lag(true) OVER ({block_window}) AS _follows",
        )
        .withColumn("_edge", expr("_next IS NULL OR _follows IS NULL"))
        .withColumn(
            name,
            expr(
                f"coalesce(_next, {next_row} OVER ({_boundary_partition_clause(keys)} ORDER BY {order}))"
            ),
        )
        .selectExpr(f"* EXCEPT ({BLOCK}, _next, _follows, _edge)")
    )


def backward_fill(
    blocked_df: DataFrame, keys: Sequence[str], order: str, column: str, keep: str
) -> DataFrame:
    """Fill each null in ``column`` with the first non-null value at or after it, and return the rows marked ``keep``.

    Ties in ``order`` resolve to the smallest value. Each block is filled independently; its earliest row then
    looks up the first non-null value in later blocks, which fills the block's remaining nulls.
    """
    last_non_null = f"last({column}) IGNORE NULLS"
    block_window = f"{_block_partition_clause(keys)} ORDER BY {order} DESC, {column} DESC NULLS LAST"
    later_blocks_window = (
        f"{_boundary_partition_clause(keys)} ORDER BY {BLOCK} DESC {_FRAMES['before']}"
    )
    fill_exprs = {
        column: expr(f"{last_non_null} OVER ({block_window} {_FRAMES['through']})"),
        "_edge": expr(f"lead(true) OVER ({block_window}) IS NULL"),
    }
    return (
        blocked_df.withColumns(fill_exprs)
        .filter(f"{keep} OR _edge")
        .withColumn(
            "_inherited",
            expr(f"IF(_edge, {last_non_null} OVER ({later_blocks_window}), NULL)"),
        )
        .withColumn(
            column,
            expr(
                f"coalesce({column}, first(_inherited) IGNORE NULLS OVER ({_block_partition_clause(keys)}))"
            ),
        )
        .filter(keep)
        .selectExpr(f"* EXCEPT ({BLOCK}, {keep}, _edge, _inherited)")
    )


def with_second_non_null(
    blocked_df: DataFrame,
    keys: Sequence[str],
    order: str,
    column: str,
    is_double: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the second non-null ``column`` value at or after each row. ``order`` must have no ties.

    A value counts twice in rows where ``is_double`` is true. As in :func:`backward_fill`, only the earliest
    row of each block is exchanged across blocks, to look up the first two non-null values in later blocks.
    """

    def last_non_null(expression: str, window: str, frame: str) -> Column:
        return expr(f"last({expression}) IGNORE NULLS OVER ({window} {_FRAMES[frame]})")

    block_window = f"{_block_partition_clause(keys)} ORDER BY {order} DESC"
    boundary_window = f"{_boundary_partition_clause(keys)} ORDER BY {BLOCK} DESC"
    resolved_second = "IF(_first IS NULL, NULL, coalesce(_second, _later_first))"
    return (
        blocked_df.withColumn("_first", last_non_null(column, block_window, "through"))
        .withColumn("_after", last_non_null(column, block_window, "before"))
        .withColumn("_edge", expr(f"lead(true) OVER ({block_window}) IS NULL"))
        .withColumn(
            "_own",
            expr(
                f"CASE WHEN {is_double} THEN {column} WHEN {column} IS NOT NULL THEN _after END"
            ),
        )
        .withColumn("_second", last_non_null("_own", block_window, "through"))
        .withColumn("_later_first", last_non_null("_first", boundary_window, "before"))
        .withColumn(
            "_later_second", last_non_null(resolved_second, boundary_window, "before")
        )
        .withColumn(
            "_later",
            expr(
                "IF(_edge, struct(_later_first AS first, _later_second AS second), NULL)"
            ),
        )
        .withColumn(
            "_later",
            expr(f"first(_later) IGNORE NULLS OVER ({_block_partition_clause(keys)})"),
        )
        .withColumn(
            name,
            expr("coalesce(_second, IF(_first IS NULL, _later.second, _later.first))"),
        )
        .select(
            *(col_name for col_name in blocked_df.columns if col_name != BLOCK), name
        )
    )


class RunningAggregate(NamedTuple):
    """An aggregate of ``column`` over a series: through the current row, before it, or over all rows."""

    function: Literal["sum", "min", "max"]
    column: str
    scope: Literal["through", "before", "all"] = "through"


def with_running_aggregates(
    blocked_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    descending: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add running aggregates to the output of :func:`assign_range_blocks`.

    Each block is prefixed with a carry row holding the aggregate of all preceding blocks, so a window within
    the block yields the values for the whole series. Spark chooses ``num_partitions`` if it is omitted.
    """
    direction = "DESC" if descending else "ASC"
    series_window = f"PARTITION BY {', '.join(keys)} ORDER BY {BLOCK} {direction}"
    block_window = f"{_block_partition_clause(keys)} ORDER BY _leading DESC, {', '.join(f'{column} {direction}' for column in order)}"

    block_aggs = []
    carry_exprs = {}
    running_exprs = {}
    for name, (function, _, scope) in aggregates.items():
        block_aggs.append(expr(f"{function}({name}) AS {name}"))
        if scope == "all":
            carry_exprs[name] = expr(
                f"{function}({name}) OVER ({series_window} {_FRAMES['all']})"
            )
            running_exprs[name] = expr(
                f"first({name}) OVER ({block_window} {_FRAMES['through']})"
            )
        else:
            carry_exprs[name] = expr(
                f"{function}({name}) OVER ({series_window} {_FRAMES['before']})"
            )
            running_exprs[name] = expr(
                f"{function}({name}) OVER ({block_window} {_FRAMES[scope]})"
            )

    df = blocked_df.withColumns(
        {name: col(aggregate.column) for name, aggregate in aggregates.items()}
    )
    carry_df = (
        df.groupBy(*keys, BLOCK)
        .agg(lit(True).alias("_leading"), *block_aggs)
        .withColumns(carry_exprs)
    )
    df = df.unionByName(carry_df, allowMissingColumns=True)
    return (
        (df.repartition(num_partitions, *keys, BLOCK) if num_partitions else df)
        .withColumns(running_exprs)
        .filter(col("_leading").isNull())
        .drop("_leading", BLOCK)
    )
