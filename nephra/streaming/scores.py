"""Streaming job that monitors the score log of deployed models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nephra.evaluation.monitoring import MODEL_KEYS, aggregate_daily_activity
from nephra.streaming.job import StreamJob


class ScoreMonitor(StreamJob):
    """Track each model's daily volume, alerts and errors. Spark's state store holds one row per model and day."""

    feeds = ["risk_scores"]
    keys = [*MODEL_KEYS, "score_date"]
    buckets = 1

    def prepare(self, scores: DataFrame) -> DataFrame:
        return aggregate_daily_activity(scores)
