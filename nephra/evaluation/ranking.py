"""Ranking metrics: ROC and precision-recall curves and the areas under them.

Metrics use counts per distinct score, range-partitioned into blocks to avoid sorting a model's scores in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, lit, zeroifnull

from nephra.evaluation.scores import outcome_counts, score_counts
from nephra.operators.blocks import (
    RunningAggregate,
    assign_range_blocks,
    with_running_aggregates,
)
from nephra.operators.joins import keep_keys
from nephra.session import checkpoint

_CUMULATIVE_COUNTS = {
    "tp": RunningAggregate("sum", "positives"),
    "fp": RunningAggregate("sum", "negatives"),
}
_CLASS_SIZES = {
    "n_positive": RunningAggregate("sum", "positives", "all"),
    "n_negative": RunningAggregate("sum", "negatives", "all"),
}


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], **extra_aggs: RunningAggregate
) -> DataFrame:
    """Add ``tp`` and ``fp``, the positives and negatives at or above each score, to ``score_counts``."""
    blocked_counts = assign_range_blocks(counts, [*keys, "probability"])
    return with_running_aggregates(
        blocked_counts,
        keys,
        ["probability"],
        _CUMULATIVE_COUNTS | extra_aggs,
        descending=True,
    )


def _pair_fraction(pair_count_sql: str) -> Column:
    """Return an aggregate dividing the summed pair count by all (positive, negative) pairs; null with one class."""
    return expr(
        f"try_divide(sum({pair_count_sql}), double(sum(positives)) * sum(negatives))"
    )


def auroc(plus: str = "0") -> Column:
    """Return the AUROC aggregate over :func:`with_cumulative_counts` output: the fraction of concordant pairs.

    Ties count as half. ``plus`` is a SQL expression that corrects the pair count for rows covering a range of scores.
    """
    return _pair_fraction(f"negatives * (tp - positives / 2) + {plus}")


def average_precision() -> Column:
    """Return the non-interpolated average precision aggregate over :func:`with_cumulative_counts` output.

    Terms are summed as decimals so that identical rankings give identical values and early stopping detects ties.
    """
    return expr(
        "try_divide(double(sum(CAST(positives * (tp / (tp + fp)) AS decimal(38, 20)))), sum(positives))"
    )


def class_size_agg_exprs() -> list[Column]:
    return [
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
    ]


def compute_ranking_metrics(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute class sizes, ``auroc`` and ``average_precision`` per group from ``score_counts``."""
    metrics = [auroc().alias("auroc"), average_precision().alias("average_precision")]
    return (
        with_cumulative_counts(counts, keys)
        .groupBy(*keys)
        .agg(*class_size_agg_exprs(), *metrics)
    )


def compute_roc_pr_curves(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute every point on the ROC and precision-recall curves from ``score_counts``."""
    return with_cumulative_counts(counts, keys, **_CLASS_SIZES).selectExpr(
        *keys,
        "probability AS threshold",
        "tp",
        "fp",
        "try_divide(tp, n_positive) AS recall_score",
        "try_divide(fp, n_negative) AS false_positive_rate",
        "tp / (tp + fp) AS precision_score",
    )


def estimate_auroc_with_bounds(
    scores: DataFrame, keys: Sequence[str], max_width: float = 0.005, bins: int = 8192
) -> DataFrame:
    """Estimate the AUROC with guaranteed lower and upper bounds at most ``max_width`` apart.

    One pass counts the classes in a fixed number of score bins, so the shuffle is minimal. Only pairs within a bin
    containing different scores contribute error. Groups whose bounds are too wide fall back to the exact AUROC.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy(desc("bin"))
    estimates = checkpoint(
        scores.groupBy(*keys, floor(col("probability") * bins).alias("bin"))
        .agg(
            *outcome_counts(),
            (F.min("probability") < F.max("probability")).alias("is_mixed"),
        )
        .withColumn("tp", F.sum("positives").over(cumulative_window))
        .groupBy(*keys)
        .agg(
            *class_size_agg_exprs(),
            auroc().alias("auroc"),
            _pair_fraction("IF(is_mixed, positives / 2 * negatives, 0)").alias("doubt"),
        )
    )
    is_within_tolerance = zeroifnull("doubt") < 0.499 * max_width
    fallback_keys = estimates.filter(~is_within_tolerance).select(*keys)
    if not fallback_keys.isEmpty():
        exact_metrics = compute_ranking_metrics(
            score_counts(keep_keys(scores, fallback_keys), keys), keys
        ).withColumn("doubt", lit(0.0))
        estimates = estimates.filter(is_within_tolerance).unionByName(
            exact_metrics.select(*estimates.columns)
        )
    # Widen the bounds by a small epsilon to allow for floating-point rounding.
    return estimates.selectExpr(
        *keys,
        "n_positive",
        "n_negative",
        "auroc AS approx_auroc",
        "auroc - least(doubt + 1e-12, auroc) AS auroc_low",
        "auroc + least(doubt + 1e-12, 1 - auroc) AS auroc_high",
    )
