"""Exact aggregates over sliding time frames, in linear time and without processing a whole series in one task.

Spark re-aggregates a sliding frame for every row, which is quadratic on a dense monitor feed. This module splits
time into blocks as long as the frame. A frame then covers a prefix of its own block (its *near* half) and a
suffix of the neighbouring block (its *far* half). Each row is replicated to both blocks it can contribute to,
each half is computed as a running aggregate, and the two halves are merged.

Pre-aggregate the input to one row per key and time. A task then processes at most the distinct timestamps in two
frames of one series, regardless of the series' row count. For feeds so dense that even this is too much,
:func:`summarize_trailing_window` uses blocks shorter than the frame.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_set, expr, lit, log2, shiftright

from nephra.functions.clock import MICROSECOND, to_time_bucket
from nephra.functions.moments import Aggregate, Moments, moment_agg_exprs
from nephra.operators import blocks
from nephra.operators.blocks import BLOCK, SPAN
from nephra.session import checkpoint

Measure = Callable[[Aggregate, Aggregate], str]
"""Builds the SQL expression for a frame's value from aggregates over its near and far halves."""


def lowest(column: str) -> Measure:
    return lambda near, far: f"least({near('min', column)}, {far('min', column)})"


def maximum(column: str) -> Measure:
    """Return a measure for the maximum. For a struct whose first field is the time, this is the latest entry."""
    return lambda near, far: f"greatest({near('max', column)}, {far('max', column)})"


def total(column: str) -> Measure:
    """Return a measure for the sum, which is 0 for a frame without values."""
    return (
        lambda near, far: f"zeroifnull({near('sum', column)}) + zeroifnull({far('sum', column)})"
    )


def mean(sum_col: str = "total", count_col: str = "n") -> Measure:
    """Return a measure for the mean, computed from pre-aggregated sums and counts."""
    return (
        lambda near, far: f"try_divide({total(sum_col)(near, far)}, {total(count_col)(near, far)})"
    )


def std() -> Measure:
    """Return a measure for the sample standard deviation, computed from the ``moments.moment_agg_exprs`` columns."""
    return lambda near, far: Moments.pool(near).merge(Moments.pool(far)).std


def summary() -> dict[str, Measure]:
    """Return measures for the ``moments.moment_agg_exprs`` columns over a frame, so frames can be merged further."""

    def build_measure(name: str) -> Measure:
        return (
            lambda near, far: Moments.pool(near)
            .merge(Moments.pool(far))
            .summary_sql()[name]
        )

    return {field.name: build_measure(field.name) for field in fields(Moments)}


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    period: timedelta,
    measures: Mapping[str, Measure],
    include_start: bool = False,
    keep_blocks: bool = False,
) -> DataFrame:
    """Add ``measures`` over each row's trailing frame (time - period, time].

    ``include_start`` makes the lower bound inclusive. ``keep_blocks`` leaves the result partitioned into time blocks,
    so a downstream block operator can skip its first shuffle. No shuffle is needed if ``keys`` includes ``SPAN``.
    """
    aggregated_df = _aggregate_over_frames(
        df,
        keys,
        to_time_bucket(time),
        period,
        measures,
        near_closed=True,
        far_closed=include_start,
    )
    return aggregated_df if keep_blocks else aggregated_df.drop(BLOCK)


def with_leading_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    period: timedelta,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Add ``measures`` over each row's leading frame (time, time + period]."""
    return _aggregate_over_frames(
        df,
        keys,
        -to_time_bucket(time),
        period,
        measures,
        near_closed=False,
        far_closed=True,
    ).drop(BLOCK)


def summarize_trailing_window(
    readings: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    period: timedelta,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Return one row per key and time, with ``measures`` of the summarised ``value`` over (time - period, time].

    Readings are first counted per series and period. Most series are sparse and need just one shuffle. Those with
    more than ``BLOCK_ROWS`` rows in a period are pre-aggregated by time and split into blocks shorter than the frame.
    """
    dense_keys_df = checkpoint(
        readings.groupBy(*keys, to_time_bucket(time, period))
        .count()
        .filter(col("count") > blocks.BLOCK_ROWS)
        .groupBy(*keys)
        .agg(
            ceil(log2(F.max("count") / blocks.BLOCK_ROWS))
            .cast("int")
            .alias("_halvings")
        )
    )

    def aggregate_in_full_blocks(df: DataFrame) -> DataFrame:
        row_moments = Moments(
            f"bigint({value} IS NOT NULL)", value, "0D", value, value
        ).as_summary()
        aggregated_df = with_trailing_aggregates(
            df.select(*keys, time, *row_moments),
            keys,
            time,
            period,
            measures,
            keep_blocks=True,
        )
        return aggregated_df.dropDuplicates([*keys, BLOCK, time]).select(
            *keys, time, *measures
        )

    if dense_keys_df.isEmpty():
        return aggregate_in_full_blocks(readings)
    dense_moments_df = (
        readings.join(dense_keys_df, list(keys))
        .groupBy(*keys, "_halvings", time)
        .agg(*moment_agg_exprs(value))
    )
    sparse_df = readings.join(dense_keys_df, list(keys), "left_anti")
    return aggregate_in_full_blocks(sparse_df).union(
        _aggregate_in_sub_blocks(dense_moments_df, keys, time, period, measures)
    )


def _aggregate_in_sub_blocks(
    moments_df: DataFrame,
    keys: Sequence[str],
    time: str,
    period: timedelta,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Aggregate frames using blocks whose length is ``period`` halved ``_halvings`` times.

    The far half of a frame is then a suffix of the block one period earlier. Each full block in between is added to
    the near half as one pre-aggregated row.
    """
    length = period // MICROSECOND
    max_halvings = (length & -length).bit_length() - 1
    blocked_df = moments_df.withColumn("_position", to_time_bucket(time)).selectExpr(
        "*",
        f"shiftright({length}L, least(_halvings, {max_halvings})) AS _length",
        "pmod(_position, _length) AS _offset",
        f"_position - _offset AS {BLOCK}",
    )
    block_summaries_df = (
        blocked_df.groupBy(*keys, BLOCK, "_length")
        .agg(*Moments.pool().as_summary())
        .withColumn("_ahead", expr(f"explode(sequence(_length, {length}L, _length))"))
        .filter(col("_ahead") < length)
        .withColumns(
            {
                BLOCK: col(BLOCK) + col("_ahead"),
                "_offset": lit(-1),
                "_is_copy": lit(False),
            }
        )
    )
    replicated_df = blocked_df.selectExpr(
        "*", "explode(array(false, true)) AS _is_copy"
    ).withColumn(BLOCK, expr(f"{BLOCK} + IF(_is_copy, {length}, 0)"))
    combined_df = replicated_df.unionByName(
        block_summaries_df, allowMissingColumns=True
    ).repartition(*keys, BLOCK)
    return (
        _merge_half_frames(combined_df, keys, [*keys, time], measures, True, False)
        .filter(col(time).isNotNull())
        .drop(BLOCK)
    )


def aggregate_covering_intervals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time: str,
    max_duration: timedelta,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Compute partial ``measures`` over the key's intervals [``opens``, ``closes``) that contain each distinct point.

    The caller merges each point's partial aggregates; a point far from any interval has none. No interval may
    exceed ``max_duration``.

    To avoid a range join, time is split into blocks of 1, 2, 4, ... microseconds. At the coarsest scale that splits
    an interval, it is a suffix of one block and a prefix of the next, so running aggregates can handle both pieces.
    A point is replicated only to the scales used by nearby intervals.
    """
    max_scale = (max_duration // MICROSECOND).bit_length()
    endpoints_df = checkpoint(
        intervals.filter("opens < closes")
        .withColumns(
            {"_first": to_time_bucket("opens"), "_last": to_time_bucket("closes") - 1}
        )
        .selectExpr(
            "*", f"least(length(bin(_first ^ _last)) - 1, {max_scale}) AS _scale"
        )
        .selectExpr(
            "*",
            "explode(IF(_first = _last, array(false), array(false, true))) AS _is_copy",
        )
        .selectExpr(
            "* EXCEPT (opens, closes, _first, _last)",
            "IF(_is_copy, _last, _first) AS _offset",
        )
    )
    region = shiftright("_offset", max_scale).alias("_region")
    scales_df = endpoints_df.groupBy(*keys, region).agg(
        collect_set("_scale").alias("_scales")
    )
    point_scales_df = (
        points.withColumn("_offset", to_time_bucket(time))
        .select("*", region)
        .join(scales_df, [*keys, "_region"])
        .selectExpr(
            *points.columns,
            "_offset",
            "explode(_scales) AS _scale",
            "false AS _is_copy",
        )
    )
    combined_df = endpoints_df.unionByName(
        point_scales_df, allowMissingColumns=True
    ).withColumn(BLOCK, expr("shiftright(_offset, _scale)"))
    merged_df = _merge_half_frames(
        combined_df,
        [*keys, "_scale"],
        points.columns,
        measures,
        near_closed=True,
        far_closed=True,
    )
    return merged_df.filter(col(time).isNotNull()).drop(BLOCK)


class _HalfFrameAggregates:
    """Collects and deduplicates the running aggregate expressions that measures need for one half of a frame."""

    def __init__(
        self,
        name: str,
        keys: Sequence[str],
        direction: str,
        closed: bool,
        member: str = "true",
    ) -> None:
        self._name, self._member = name, member
        self._window = (
            f"PARTITION BY {', '.join([*keys, BLOCK])} ORDER BY _offset {direction} "
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND {'CURRENT ROW' if closed else '1 PRECEDING'}"
        )
        self._columns: dict[str, str] = {}

    def __call__(self, function: str, *arguments: str) -> str:
        inputs = ", ".join(
            f"IF({self._member}, {argument}, NULL)" for argument in arguments
        )
        return self._columns.setdefault(
            f"{function}({inputs})", f"_{self._name}{len(self._columns)}"
        )

    def expressions(self) -> list[str]:
        return [
            f"{call} OVER ({self._window}) AS {column}"
            for call, column in self._columns.items()
        ]


def _aggregate_over_frames(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    period: timedelta,
    measures: Mapping[str, Measure],
    near_closed: bool,
    far_closed: bool,
) -> DataFrame:
    length = period // MICROSECOND
    if length <= 0:
        raise ValueError(f"a frame must have a positive length, got {period}")
    replicated_df = (
        df.withColumn("_position", position)
        .selectExpr(
            "*",
            f"pmod(_position, {length}) AS _offset",
            "explode(array(false, true)) AS _is_copy",
        )
        .withColumn(BLOCK, expr(f"_position - _offset + IF(_is_copy, {length}, 0)"))
    )
    if SPAN not in keys:
        replicated_df = replicated_df.repartition(*keys, BLOCK)
    return _merge_half_frames(
        replicated_df, keys, df.columns, measures, near_closed, far_closed
    )


def _merge_half_frames(
    blocked_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    measures: Mapping[str, Measure],
    near_closed: bool,
    far_closed: bool,
) -> DataFrame:
    """Compute ``measures`` over a block's original rows up to each ``_offset`` and its copied rows from there on."""
    near = _HalfFrameAggregates("near", keys, "ASC", near_closed)
    far = _HalfFrameAggregates("far", keys, "DESC", far_closed, member="_is_copy")
    output_exprs = {name: name for name in columns}
    output_exprs |= {
        name: f"{measure(near, far)} AS {name}" for name, measure in measures.items()
    }
    return (
        blocked_df.selectExpr("*", *far.expressions())
        .filter("NOT _is_copy")
        .selectExpr("*", *near.expressions())
        .selectExpr(*output_exprs.values(), BLOCK)
    )
