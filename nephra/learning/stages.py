"""Compute a model's exact AUROC and average precision at multiple boosting rounds.

Shuffling one row per sample and round would cost far more than training itself. Instead, each task pre-aggregates
sample counts by score and emits them as packed sorted runs, one per round and score range. Each run also carries the
task's sample counts above that range, so that every range can be evaluated independently.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from nephra.learning.histograms import coalesce_batches, downcast_unsigned
from nephra.learning.matrix import choose_num_partitions
from nephra.learning.model import BoostedModel, feature_matrix, iter_staged_margins
from nephra.operators.splits import SEED
from nephra.session import register_module_by_value

register_module_by_value(__name__)

# Approximate number of rows a task sorts at a time, and target number of rows per score range.
_RUN_ROWS, _RANGE_ROWS = 500_000, 1_000_000
_SAMPLES_PER_RANGE = 100

_MARGIN = "_margin"
_RUN_SCHEMA = (
    "scoring int, score_range int, scores binary, counts binary, above array<bigint>"
)
_PARTIAL_SUMS_SCHEMA = "scoring int, n_positive bigint, n_negative bigint, pairs double, precisions decimal(38, 0)"


def _sum_counts_by_score(
    scores: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct scores in descending order, with the positive and negative counts summed per score.

    The input consists of a few descending runs, so the stable sort only has to merge them.
    """
    order = np.argsort(-scores, kind="stable")
    scores = scores.take(order)
    starts = np.flatnonzero(np.diff(scores, prepend=np.inf) != 0)
    return scores.take(starts), np.add.reduceat(
        counts.take(order, axis=1), starts, axis=1, dtype=np.int64
    )


def _make_presorter(
    counts: np.ndarray,
) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Return a function that sorts these samples' scores into three descending runs, with matching counts.

    Most rows represent a single positive or a single negative. Their scores can be sorted without tracking row
    indices, which is several times faster than an argsort.
    """
    is_singleton = counts.sum(axis=0) == 1
    singleton_rows = [
        np.flatnonzero(is_singleton & (class_counts == 1)) for class_counts in counts
    ]
    other_rows = np.flatnonzero(~is_singleton)
    singleton_counts = counts.take(np.concatenate(singleton_rows), axis=1)

    def presort(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = other_rows.take(np.argsort(-scores.take(other_rows)))
        runs = [
            *(np.sort(scores.take(rows))[::-1] for rows in singleton_rows),
            scores.take(order),
        ]
        return np.concatenate(runs), np.concatenate(
            [singleton_counts, counts.take(order, axis=1)], axis=1
        )

    return presort


def _build_sorted_runs(
    scores: np.ndarray, counts: np.ndarray, bounds: np.ndarray
) -> dict[str, pa.Array]:
    """Aggregate counts by score and split them into score ranges at the descending ``bounds``."""
    scores, counts = _sum_counts_by_score(scores, counts)
    split_indices = np.searchsorted(-scores, -bounds)
    parts = np.split(counts, split_indices, axis=1)
    totals = np.array([part.sum(axis=1) for part in parts])
    return {
        "score_range": pa.array(range(len(parts)), pa.int32()),
        "scores": pa.array(
            [part.tobytes() for part in np.split(scores, split_indices)]
        ),
        "counts": pa.array([downcast_unsigned(part).tobytes() for part in parts]),
        "above": pa.array((totals.cumsum(axis=0) - totals).tolist()),
    }


def _exact_sum(terms: np.ndarray) -> int:
    """Sum in fixed-point units of 2^-64, so equal rankings tie exactly regardless of partitioning."""
    total = 0
    for _ in range(3):
        integer_parts = np.floor(terms)
        total = (total << 32) + int(integer_parts.astype(np.int64).sum())
        terms = (terms - integer_parts) * 2.0**32
    return total


def _compute_range_sums(runs: pa.Table) -> pa.Table:
    """Merge the runs of one round and range into partial sums of the metrics in ``ranking.compute_ranking_metrics``."""
    scores = [np.empty(0)]
    counts = [np.empty((2, 0), np.uint8)]
    for run in runs.select(["scores", "counts"]).to_pylist():
        if run["scores"]:
            scores.append(np.frombuffer(run["scores"]))
            itemsize = len(run["counts"]) // (2 * len(scores[-1]))
            counts.append(np.frombuffer(run["counts"], f"u{itemsize}").reshape(2, -1))
    _, counts = _sum_counts_by_score(
        np.concatenate(scores), np.concatenate(counts, axis=1)
    )
    positives, negatives = counts
    tp, fp = counts.cumsum(axis=1) + np.sum(runs["above"].to_pylist(), axis=0)[:, None]
    sums = {
        "n_positive": [positives.sum()],
        "n_negative": [negatives.sum()],
        "pairs": [(negatives * (tp - positives / 2)).sum()],
        "precisions": pa.array(
            [_exact_sum(positives * (tp / np.maximum(tp + fp, 1)))],
            pa.decimal128(38, 0),
        ),
    }
    group_key = runs.drop_columns(["score_range", "scores", "counts", "above"]).slice(
        0, 1
    )
    return pa.table(dict(zip(group_key.column_names, group_key.columns)) | sums)


def with_margin(df: DataFrame, model: BoostedModel, n_applied: int) -> DataFrame:
    """Add or update the full model's log-odds, reusing the stored margin of the first ``n_applied`` trees, if any."""
    trees = model.trees[n_applied:]

    @arrow_udf("double")
    def update_margin(*columns: pa.Array) -> pa.Array:
        return pa.array(
            next(
                iter_staged_margins(
                    trees,
                    feature_matrix(columns[1:]),
                    [len(trees)],
                    columns[0].to_numpy(),
                )
            )
        )

    return df.withColumn(
        _MARGIN, update_margin(_initial_margin(n_applied), *model.feature_values(df))
    )


def _initial_margin(n_applied: int) -> Column:
    return col(_MARGIN) if n_applied else lit(0.0)


def ranking_metrics_by_stage(
    model: BoostedModel,
    aggregated_df: DataFrame,
    stages: Sequence[int],
    keys: Sequence[str],
    n_rows: int,
    n_applied: int,
) -> DataFrame:
    """Compute the same metrics as ``ranking.compute_ranking_metrics``, per key and ``n_trees``.

    ``aggregated_df`` is the output of ``matrix.aggregate_duplicate_samples`` and has ``n_rows`` rows.
    ``n_applied`` is the number of trees that :func:`with_margin` has already accumulated in its margin column.
    """
    trees = model.trees[n_applied : stages[-1]]
    features = list(model.features)
    base_margin = _initial_margin(n_applied).alias(_MARGIN)
    relative_stages = [stage - n_applied for stage in stages]
    df = aggregated_df.select(
        *keys,
        "positives",
        "negatives",
        base_margin,
        *model.feature_values(aggregated_df),
    )

    def predict_stages(table: pa.Table) -> Iterator[np.ndarray]:
        matrix = feature_matrix(table.select(features).columns)
        margins = iter_staged_margins(
            trees, matrix, relative_stages, table[_MARGIN].to_numpy()
        )
        return (1 / (1 + np.exp(-margin)) for margin in margins)

    return ranking_metrics_by_scoring(
        df, predict_stages, stages, keys, n_rows
    ).withColumnRenamed("scoring", "n_trees")


def ranking_metrics_by_scoring(
    df: DataFrame,
    score_fn: Callable[[pa.Table], Iterable[np.ndarray]],
    scoring_ids: Sequence[int],
    keys: Sequence[str],
    n_rows: int,
) -> DataFrame:
    """Compute the same metrics as ``ranking.compute_ranking_metrics``, per key and ``scoring``.

    ``df`` has ``n_rows`` rows with ``positives`` and ``negatives`` counts. ``score_fn`` takes an Arrow table of
    those rows and yields one score array per entry in ``scoring_ids``.
    """
    spark, keys = df.sparkSession, list(keys)

    def split_by_key(table: pa.Table) -> list[pa.Table]:
        if not keys:
            return [table]
        indexed = table.select(keys).append_column(
            "_row", pa.array(np.arange(len(table)))
        )
        return [
            table.take(indices.values)
            for indices in indexed.group_by(keys).aggregate([("_row", "list")])[
                "_row_list"
            ]
        ]

    n_ranges, bounds_by_scoring = math.ceil(n_rows / _RANGE_ROWS), [np.empty(0)] * len(
        scoring_ids
    )
    if n_ranges > 1 and len(
        sampled := df.sample(min(1.0, _SAMPLES_PER_RANGE / _RANGE_ROWS), SEED).toArrow()
    ):
        bounds_by_scoring = [
            np.quantile(scores, np.arange(n_ranges - 1, 0, -1) / n_ranges)
            for scores in score_fn(sampled)
        ]

    def emit_sorted_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in (
            group
            for chunk in coalesce_batches(batches, _RUN_ROWS)
            for group in split_by_key(chunk)
        ):
            presort = _make_presorter(
                downcast_unsigned(
                    np.array(
                        [table[name].to_numpy() for name in ("positives", "negatives")]
                    )
                )
            )
            for scoring_id, scores, bounds in zip(
                scoring_ids, score_fn(table), bounds_by_scoring
            ):
                group_key = {key: table[key][0] for key in keys} | {
                    "scoring": pa.scalar(scoring_id, pa.int32())
                }
                key_arrays = {
                    name: pa.repeat(value, len(bounds) + 1)
                    for name, value in group_key.items()
                }
                yield pa.record_batch(
                    key_arrays | _build_sorted_runs(*presort(scores), bounds)
                )

    key_schema = "".join(
        f"`{name}` {dtype}, " for name, dtype in df.dtypes[: len(keys)]
    )
    n_partitions = choose_num_partitions(spark, n_rows * len(scoring_ids))
    group_cols = [*keys, "scoring"]
    return (
        df.coalesce(n_partitions)
        .mapInArrow(emit_sorted_runs, key_schema + _RUN_SCHEMA)
        .repartition(n_partitions, *group_cols, "score_range")
        .groupBy(*group_cols, "score_range")
        .applyInArrow(_compute_range_sums, key_schema + _PARTIAL_SUMS_SCHEMA)
        .groupBy(*group_cols)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_positive", "n_negative", "pairs", "precisions")
            )
        )
        .selectExpr(
            "* EXCEPT (pairs, precisions)",
            "try_divide(pairs, double(n_positive) * n_negative) AS auroc",
            "try_divide(double(precisions) / pow(2, 64), n_positive) AS average_precision",
        )
    )
