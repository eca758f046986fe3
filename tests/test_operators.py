"""Test the block-partitioned operators against brute-force reference results."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from nephra.functions import clock
from nephra.functions.moments import moment_agg_exprs
from nephra.operators import blocks, frames, joins
from nephra.operators.blocks import (
    BLOCK,
    RunningAggregate,
    assign_range_blocks,
    assign_time_blocks,
    with_next_row,
    with_running_aggregates,
)
from nephra.operators.quantiles import exact_median, get_median_candidates
from nephra.operators.splits import SplitRatios, with_fold, with_split
from nephra.plans.queries import patient_split
from tests.support import at, collect_rows

SERIES_SCHEMA = "key int, time timestamp_ntz, value double"
PERIOD = timedelta(hours=5)


def generate_series(seed: int, count: int = 250) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            rng.choice([1, 1, 2, None]),
            at(
                rng.choice([0, 0, 500]) + rng.randrange(80),
                microseconds=rng.choice([-1, 0, 0, 1]),
            ),
            rng.choice([None, 0.1, 0.1, rng.uniform(-9, 9)]),
        )
        for _ in range(count)
    ]


def filter_values(series, key, time_predicate) -> list[float]:
    return [
        value
        for row_key, time, value in series
        if row_key == key and time_predicate(time) and value is not None
    ]


@pytest.mark.parametrize("include_start", [False, True])
def test_trailing_statistics(spark, include_start):
    series = generate_series(1)
    moments_df = (
        spark.createDataFrame(series, SERIES_SCHEMA)
        .groupBy("key", "time")
        .agg(*moment_agg_exprs("value"))
    )
    aggregates = dict(
        size=frames.total("n"),
        least=frames.lowest("low"),
        mean=frames.mean(),
        std=frames.std(),
    )
    result = frames.with_trailing_aggregates(
        moments_df, ["key"], "time", PERIOD, aggregates, include_start
    ).collect()
    assert len(result) == len({row[:2] for row in series})
    for row in result:
        start = (
            row.time - PERIOD + (timedelta() if include_start else clock.MICROSECOND)
        )
        values = filter_values(series, row.key, lambda time: start <= time <= row.time)
        assert (row.size, row.least) == (len(values), min(values, default=None))
        assert row.mean == (pytest.approx(statistics.mean(values)) if values else None)
        assert row.std == (
            pytest.approx(statistics.stdev(values), abs=0, rel=1e-9)
            if len(values) > 1
            else None
        )


def test_leading_window_excludes_ties_and_includes_upper_bound(spark):
    series = generate_series(2)
    aggregates = {"ahead": frames.total("value")}
    for row in frames.with_leading_aggregates(
        spark.createDataFrame(series, SERIES_SCHEMA),
        ["key"],
        "time",
        PERIOD,
        aggregates,
    ).collect():
        values = filter_values(
            series, row.key, lambda time: row.time < time <= row.time + PERIOD
        )
        assert row.ahead == pytest.approx(sum(values))


def test_std_is_stable_with_large_values_and_outlier_outside_window(spark):
    values = [1e9 + step / 8 for step in (1, 2, 2, 5, 3, 1)]
    series = [
        (1, at(-5), 1e15),
        *((1, at(i // 2), value) for i, value in enumerate(values)),
    ]
    moments_df = (
        spark.createDataFrame(series, SERIES_SCHEMA)
        .groupBy("key", "time")
        .agg(*moment_agg_exprs("value"))
    )
    last_row = (
        frames.with_trailing_aggregates(
            moments_df, ["key"], "time", PERIOD, {"std": frames.std()}
        )
        .orderBy(desc("time"))
        .first()
    )
    assert last_row.std == pytest.approx(statistics.stdev(values), rel=1e-5)


def test_window_requires_positive_length(spark):
    with pytest.raises(ValueError, match="positive length"):
        frames.with_trailing_aggregates(
            spark.createDataFrame([], SERIES_SCHEMA), ["key"], "time", timedelta(), {}
        )


def test_forward_asof_join_matches_across_empty_blocks(spark):
    left = generate_series(3)
    right = [
        row for row in generate_series(4, count=30) * 2 + left[:5] if row[2] is not None
    ]
    input_dfs = (spark.createDataFrame(rows, SERIES_SCHEMA) for rows in (left, right))
    joined = joins.join_asof_forward(*input_dfs, ["key"], "time", "match").collect()
    assert Counter(tuple(row[:3]) for row in joined) == Counter(left)
    for row in joined:
        candidates = [
            (time, value)
            for key, time, value in right
            if key == row.key and time >= row.time
        ]
        assert row.match == min(candidates, default=None)


def test_with_next_row_skips_empty_blocks(spark):
    key_times = {row[:2] for row in generate_series(5, count=40)}
    blocked_df = assign_time_blocks(
        spark.createDataFrame(list(key_times), "key int, time timestamp_ntz"),
        ["key"],
        "time",
    )
    for row in with_next_row(blocked_df, ["key"], "time", ["time"], "next").collect():
        assert row.next == min(
            ((time,) for key, time in key_times if key == row.key and time > row.time),
            default=None,
        )


def test_running_aggregates_split_skewed_key_across_blocks(spark):
    blocked_df = assign_range_blocks(
        spark.range(1, 401).selectExpr("int(id > 390) AS key", "id"), ["key", "id"]
    )
    assert blocked_df.where("key = 0").select(BLOCK).distinct().count() > 2
    aggregates = {
        "so_far": RunningAggregate("sum", "id"),
        "before": RunningAggregate("max", "id", "before"),
        "top": RunningAggregate("max", "id", "all"),
    }
    expected = [
        (
            row_id,
            sum(range(first, row_id + 1)),
            row_id - 1 if row_id > first else None,
            last,
        )
        for first, last in ((1, 390), (391, 400))
        for row_id in range(first, last + 1)
    ]
    assert (
        collect_rows(
            with_running_aggregates(blocked_df, ["key"], ["id"], aggregates),
            "id",
            *aggregates,
        )
        == expected
    )


def test_exact_median(spark):
    groups = {
        1: [5.0],
        2: [1.0, 4.0],
        3: [1.0, 1.0, 1.0, 9.0],
        4: [-2.0, -2.0, 3.0, 3.0],
        5: [3.0, 1.0, 2.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = exact_median(
        spark.createDataFrame(rows, "key int, value double"), ["key"], "value", "median"
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_median_candidates_are_trimmed_symmetrically(spark):
    df = spark.createDataFrame(
        [(1, value) for value in (1, 2, 2, 2, 3, 4, 4, 9)] + [(2, 7)], ["key", "value"]
    )
    candidates = collect_rows(
        get_median_candidates(df, ["key"], "value", margin=1), "key", "value", "copies"
    )
    assert candidates == [(1, 2, 2), (1, 3, 1), (1, 4, 1), (2, 7, 1)]


def test_keep_keys_broadcasts_only_within_threshold(spark, monkeypatch):
    df, keys_df = spark.range(100), spark.range(10)
    for threshold, expect_broadcast in ((10, True), (9, False)):
        monkeypatch.setattr(joins, "_BROADCAST_KEYS", threshold)
        filtered_df = joins.keep_keys(df, keys_df)
        assert (
            "strategy=broadcast"
            in filtered_df._jdf.queryExecution().optimizedPlan().toString()
        ) == expect_broadcast
        assert filtered_df.count() == 10


@pytest.mark.parametrize(
    "time", [datetime(2150, 3, 8, 2, 45), datetime(1969, 12, 31, 23, 59, 59, 999999)]
)
def test_hour_buckets_ignore_session_time_zone(spark, time):
    bucketed_df = spark.createDataFrame([(time,)], "time timestamp_ntz").withColumn(
        "n", clock.to_time_bucket("time", clock.HOUR)
    )
    assert bucketed_df.select(clock.time_bucket_start("n", clock.HOUR)).first()[
        0
    ] == time.replace(minute=0, second=0, microsecond=0)


@pytest.mark.parametrize(
    ("patients", "sizes"),
    [
        (3, (1, 1, 1)),
        (20, (14, 3, 3)),
        (100, (69, 16, 15)),
        (31_450, (22_014, 4_718, 4_718)),
    ],
)
def test_split_sizes(spark, patients, sizes):
    counts = dict(
        with_split(spark.range(patients).toDF("subject_id"))
        .groupBy("split")
        .count()
        .collect()
    )
    assert (counts["train"], counts["tune"], counts["test"]) == sizes


def test_split_depends_only_on_seed_and_patients(spark):
    patients_df = spark.range(300).toDF("subject_id")
    skewed_df = patients_df.union(spark.range(5000).selectExpr("id % 7")).repartition(5)
    assignments = set(with_split(patients_df).collect())
    assert set(with_split(skewed_df).collect()) == assignments
    assert set(with_split(patients_df, seed=1).collect()) != assignments
    assert (
        100
        < statistics.mean(
            subject_id for subject_id, split in assignments if split == "test"
        )
        < 200
    )


def test_patient_split_preserves_rows_and_assigns_one_split_per_patient(
    spark, awkward_dir
):
    split_pdf = patient_split(spark, awkward_dir).toPandas()
    assert split_pdf.labevent_id.nunique() == len(split_pdf) == 1500
    assert (split_pdf.groupby("subject_id").split.nunique() == 1).all()


def test_split_rejects_too_few_patients_and_invalid_ratios(spark):
    with pytest.raises(ValueError, match="too few"):
        with_split(spark.range(2).toDF("subject_id"))
    with pytest.raises(ValueError, match="sum to 1"):
        SplitRatios(0.7, 0.2, 0.2)


def test_fold_sizes_differ_by_at_most_one_patient(spark):
    counts_df = with_fold(spark.range(103).toDF("subject_id")).groupBy("fold").count()
    assert dict(counts_df.collect()) == {0: 21, 1: 21, 2: 21, 3: 20, 4: 20}


def test_trailing_window_splits_dense_day_of_one_key_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 60)
    rng = random.Random(5)
    dense_rows = [
        (1, at(minutes=rng.randrange(0, 1440, 3)), rng.choice([None, 1.0, 2.5, 7.0]))
        for _ in range(900)
    ]
    rows = [
        *dense_rows,
        *(
            (key, at(hours), 4.0)
            for key in (1, 2)
            for hours in (-3, 24, 25.5, 47.95, 60)
        ),
    ]
    aggregates = {
        "count": frames.total("n"),
        "top": frames.maximum("high"),
        "spread": frames.std(),
    }
    result = frames.summarize_trailing_window(
        spark.createDataFrame(rows, SERIES_SCHEMA),
        ["key"],
        "time",
        "value",
        clock.DAY,
        aggregates,
    )
    result = result.withColumn("task", spark_partition_id()).collect()

    assert sorted(row[:2] for row in result) == sorted({row[:2] for row in rows})
    for key, time, count, max_value, std, _ in result:
        values = [
            v
            for k, t, v in rows
            if k == key and time - clock.DAY < t <= time and v is not None
        ]
        assert (count, max_value) == (len(values), max(values, default=None))
        assert std == (pytest.approx(statistics.stdev(values)) if count > 1 else None)
    assert (
        len({row.task for row in result if row.key == 1 and at(0) <= row.time < at(24)})
        > 2
    )


def test_aggregate_covering_intervals_handles_varying_lengths(spark):
    rng = random.Random(6)

    def generate_timestamp() -> datetime:
        return at(
            rng.randrange(0, 30),
            microseconds=rng.choice([-1, 0, 0, 1, 2, 500, 70_000_000]),
        )

    lengths = (
        [timedelta(microseconds=n) for n in (0, 1, 2, 3, 1000)]
        + [timedelta(hours=n) for n in (1, 2)]
        + [PERIOD]
    )
    starts = [generate_timestamp() for _ in range(400)]
    intervals = [
        (rng.randint(1, 2), start, start + rng.choice(lengths), n)
        for n, start in enumerate(starts)
    ]
    points = list({(rng.randint(1, 3), generate_timestamp()) for _ in range(300)})
    partial_sums_df = frames.aggregate_covering_intervals(
        spark.createDataFrame(points, "key int, time timestamp_ntz"),
        spark.createDataFrame(
            intervals, "key int, opens timestamp_ntz, closes timestamp_ntz, number int"
        ),
        ["key"],
        "time",
        PERIOD,
        {"number": frames.total("number")},
    )
    totals = {
        (key, time): total
        for key, time, total in partial_sums_df.groupBy("key", "time")
        .sum("number")
        .collect()
    }
    for key, time in points:
        assert totals.get((key, time), 0) == sum(
            n for k, start, end, n in intervals if k == key and start <= time < end
        )


def test_bounded_blocks_limit_rows_per_block(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 200)
    sizes = [
        size
        for _, size in blocks.assign_bounded_blocks(spark.range(8000), ["id"])
        .groupBy(BLOCK)
        .count()
        .collect()
    ]
    assert sum(sizes) == 8000 and max(sizes) < 300
