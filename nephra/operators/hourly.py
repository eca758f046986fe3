"""Time series aggregated to one row per clock hour.

Aggregation starts map-side and leaves at most 8,784 rows per series per year, regardless of the number of
readings. Window functions over hourly rows can therefore be partitioned by the series key alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql.functions import col, expr, window

from nephra.functions.clock import HOUR, time_bucket_start, to_time_bucket
from nephra.sources import files

HOUR_NO = "hour_no"
OFFSET = "hours_into_window"

# Sorting and windowing the hourly rows from this much Parquet input takes a few hundred megabytes per task.
_INPUT_BYTES_PER_TASK = 8 * 2**20


def aggregate_hourly(
    df: DataFrame, key: str, time_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate rows by series key and clock hour, storing the hour index in ``HOUR_NO``."""
    # A tumbling window is much cheaper than calendar arithmetic, so compute the hour index after aggregating.
    return (
        df.withColumn("_hour", window(time_col, "1 hour")["start"])
        .groupBy(key, "_hour")
        .agg(to_time_bucket("_hour", HOUR).alias(HOUR_NO), *aggregates)
        .drop("_hour")
    )


def estimate_window_partitions(df: DataFrame) -> int | None:
    """Estimate the partition count for window functions over ``df`` from the size of its input files.

    Spark sizes tasks by compressed shuffle bytes, which expand roughly 40x during sorting and windowing.
    Returns None if one partition per core is enough, or if ``df`` has no input files.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(
        sum(files.size(spark, unquote(uri)) for uri in df.inputFiles())
        / _INPUT_BYTES_PER_TASK
    )
    return (
        num_partitions
        if num_partitions > spark.sparkContext.defaultParallelism
        else None
    )


def hour_start(name: str = "charttime") -> Column:
    return time_bucket_start(HOUR_NO, HOUR).alias(name)


def in_order(key: str) -> WindowSpec:
    return Window.partitionBy(key).orderBy(HOUR_NO)


def trailing_hours_window(key: str, hours: int) -> WindowSpec:
    """Return a window spec covering ``hours`` clock hours, up to and including the current row's hour."""
    return in_order(key).rangeBetween(1 - hours, 0)


def explode_hopping_windows(df: DataFrame, hours: int) -> DataFrame:
    """Explode each row into every hopping window (length ``hours``, one-hour hop) containing its ``HOUR_NO``.

    ``HOUR_NO`` becomes the window's start hour, and ``OFFSET`` is the row's offset from it in hours.
    """
    exploded_df = df.withColumn(OFFSET, expr(f"explode(sequence(0, {hours - 1}))"))
    return exploded_df.withColumn(HOUR_NO, expr(f"{HOUR_NO} - {OFFSET}"))


def _assign_single_window(df: DataFrame, hours: int, start_col: str) -> DataFrame:
    """Like :func:`explode_hopping_windows`, but only for the window whose start hour is in ``start_col``."""
    windowed_df = df.withColumns(
        {OFFSET: col(HOUR_NO) - col(start_col), HOUR_NO: col(start_col)}
    )
    return windowed_df.filter(col(OFFSET).between(0, hours - 1))


def group_by_hopping_window(
    hourly_df: DataFrame,
    key: str,
    hours: int,
    signals: Sequence[Sequence[str]],
    start_col: str | None = None,
) -> GroupedData:
    """Group hourly rows by key and hopping window, excluding windows that start before the series does.

    Each entry in ``signals`` lists the columns of one signal; its first column is non-null in hours with a
    reading. A signal's columns are set to null in windows that start before its first reading.
    Rows are exploded after the shuffle by key and aggregated in the same task, so the copies are never shuffled.
    To compute only one window per key, pass the column holding its start hour as ``start_col``.
    """
    first_hour_exprs = {
        f"_first_{indicator_col}": expr(
            f"min(IF({indicator_col} IS NULL, NULL, {HOUR_NO})) OVER (PARTITION BY {key})"
        )
        for indicator_col, *_ in signals
    }
    masked_exprs = {
        column: expr(f"IF({HOUR_NO} >= _first_{columns[0]}, {column}, NULL)")
        for columns in signals
        for column in columns
    }
    df = hourly_df.withColumns(first_hour_exprs)
    windowed_df = (
        _assign_single_window(df, hours, start_col)
        if start_col
        else explode_hopping_windows(df, hours)
    )
    valid_df = windowed_df.filter(
        " OR ".join(
            f"{HOUR_NO} >= {first_hour_col}" for first_hour_col in first_hour_exprs
        )
    )
    return valid_df.withColumns(masked_exprs).groupBy(key, HOUR_NO)
