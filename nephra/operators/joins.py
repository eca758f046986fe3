"""Skew-resistant joins that avoid a per-key Cartesian product."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, struct

from nephra.operators.blocks import backward_fill, assign_time_blocks
from nephra.operators.frames import Measure, with_trailing_aggregates

IS_LEFT = "_is_left"

# A million keys of a few fixed-width columns take tens of megabytes on each executor.
_BROADCAST_KEYS = 1_000_000


def union_join_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union both sides by name, flagging left rows in ``IS_LEFT`` and filling missing columns with null."""
    return left.withColumn(IS_LEFT, lit(True)).unionByName(
        right.withColumn(IS_LEFT, lit(False)), allowMissingColumns=True
    )


def join_asof_forward(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time_col: str, name: str
) -> DataFrame:
    """Forward as-of join: add the first matching right row at or after each left row as the struct ``name``.

    There is no time tolerance, and the struct is null if nothing matches. Ties on time are broken by
    comparing the right rows column by column and taking the smallest.
    """
    value_cols = [column for column in right.columns if column not in (*keys, time_col)]
    combined_df = union_join_sides(
        left, right.select(*keys, time_col, struct(time_col, *value_cols).alias(name))
    )
    return backward_fill(
        assign_time_blocks(combined_df, keys, time_col),
        keys,
        time_col,
        name,
        keep=IS_LEFT,
    )


def join_lookback(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    period: timedelta,
    measures: Mapping[str, Measure],
    include_start: bool = False,
) -> DataFrame:
    """Aggregating interval join: add ``measures`` over the matching right rows in (time - period, time]."""
    windowed_df = with_trailing_aggregates(
        union_join_sides(left, right), keys, time_col, period, measures, include_start
    )
    return windowed_df.filter(IS_LEFT).select(*left.columns, *measures)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` (one row per key) so that adaptive query execution can split a hot key.

    Spark only optimizes a skewed join if no other operator relies on its shuffles, which is not the case when either
    side, or the next step, is partitioned by the same keys. Adding a redundant join key prevents that reuse.
    """
    routed_df, routed_lookup_df = (
        side.withColumn("_route", F.hash(*keys)) for side in (df, lookup_df)
    )
    return routed_df.join(routed_lookup_df, [*keys, "_route"], how).drop("_route")


def can_broadcast(keys: DataFrame) -> bool:
    """Count ``keys`` and return whether it is small enough to broadcast."""
    return keys.count() <= _BROADCAST_KEYS


def build_key_filter(
    keys_df: DataFrame, count: int | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a transformation that semi-joins its input to ``keys_df``, a cached or checkpointed table of ids.

    Key sets within the broadcast limit are broadcast to avoid a shuffle; larger ones use a shuffle join.
    The keys are counted here unless the caller provides ``count``.
    """
    should_broadcast = (
        can_broadcast(keys_df) if count is None else count <= _BROADCAST_KEYS
    )
    filter_df = broadcast(keys_df) if should_broadcast else keys_df
    return lambda df: df.join(filter_df, keys_df.columns, "left_semi").select(
        *df.columns
    )


def keep_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return build_key_filter(keys_df)(df)
