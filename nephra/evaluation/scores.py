"""Helpers for scored outcomes: rows with a ``probability`` and a 0/1 ``outcome``.

The metrics in this package take these rows and the ``keys`` to group by, such as a model name or a fold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from nephra.rules import DECISION_THRESHOLD


def is_scored() -> Column:
    return col("probability").between(0.0, 1.0)


def is_evaluable() -> Column:
    return is_scored() & col("outcome").isin(0, 1)


def filter_evaluable(scores: DataFrame) -> DataFrame:
    """Return the rows that have both a valid probability and a known outcome."""
    return scores.filter(is_evaluable())


def is_alert(threshold: float = DECISION_THRESHOLD) -> Column:
    return col("probability") >= threshold


def with_decision(
    scores: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add ``predicted``: 1 at or above the threshold, 0 below it, null without a score."""
    return scores.withColumn("predicted", is_alert(threshold).cast("int"))


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count a group's ``positives`` and ``negatives``."""
    return [
        count_if(col("outcome") == 1).alias("positives"),
        count_if(col("outcome") == 0).alias("negatives"),
    ]


def score_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct probability."""
    return scores.groupBy(*keys, "probability").agg(*outcome_counts())
