"""Simulate alert suppression: each sent alert starts a cooldown for its model and admission.

Whether a trigger is sent depends on all earlier triggers, so a naive solution loops over each admission. This module
uses pointer jumping instead: each trigger points to the next one that would be sent, and the pointers are doubled
until the chain from the first trigger is resolved. This takes log2(longest chain) iterations, and no task has to
hold an entire admission.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit

from nephra.evaluation.monitoring import MODEL_KEYS
from nephra.evaluation.scores import is_alert, is_scored
from nephra.functions.clock import DAY, interval, to_time_bucket
from nephra.operators.joins import join_asof_forward, join_lookup
from nephra.rules import DECISION_THRESHOLD
from nephra.session import checkpoint

_SERIES_KEYS = [*MODEL_KEYS, "hadm_id"]
_TRIGGER_KEYS = [*_SERIES_KEYS, "scored_at"]


def _select_sent_alerts(triggers: DataFrame, cooldown: timedelta) -> DataFrame:
    """Return the unsuppressed triggers, numbered by ``alert_no``."""
    cooldown_end = (col("scored_at") + interval(cooldown)).alias("scored_at")
    cooldown_windows = triggers.select(
        *_SERIES_KEYS, cooldown_end, col("scored_at").alias("own_time")
    )
    pointers = checkpoint(
        join_asof_forward(
            cooldown_windows,
            triggers.select(*_TRIGGER_KEYS),
            _SERIES_KEYS,
            "scored_at",
            "next",
        )
        .filter("next IS NOT NULL")
        .selectExpr(*_SERIES_KEYS, "own_time AS scored_at", "next.scored_at AS landing")
    )
    sent_alerts = triggers.groupBy(*_SERIES_KEYS).agg(
        F.min("scored_at").alias("scored_at"), lit(1).alias("alert_no")
    )
    stride = 1
    while not pointers.isEmpty():
        next_alerts = sent_alerts.join(pointers, _TRIGGER_KEYS).selectExpr(
            *_SERIES_KEYS, "landing", f"alert_no + {stride}"
        )
        sent_alerts = checkpoint(sent_alerts.union(next_alerts))
        first_hops = pointers.selectExpr(
            *_SERIES_KEYS, "scored_at AS own_time", "landing AS scored_at"
        )
        pointers = checkpoint(
            join_lookup(first_hops, pointers, _TRIGGER_KEYS).selectExpr(
                *_SERIES_KEYS, "own_time AS scored_at", "landing"
            )
        )
        stride *= 2
    return sent_alerts


def replay_alerts(
    scores: DataFrame, cooldown: timedelta = DAY, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return one row per sent alert: the first trigger, then each trigger at least ``cooldown`` after the last alert.

    Each alert aggregates the triggers in its cooldown window. ``n_silenced`` counts their distinct timestamps after
    the alert. ``confirmed`` is true if any outcome is positive, false if all known outcomes are negative, and null
    if none is known.
    """
    triggers = checkpoint(
        scores.filter(is_scored() & is_alert(threshold))
        .groupBy(*_TRIGGER_KEYS)
        .agg(
            F.max("probability").alias("peak"),
            expr("max(IF(outcome IN (0, 1), outcome = 1, NULL)) AS confirmed"),
        )
    )
    # A cooldown window spans at most two consecutive time buckets of the same length, so the bucket can be a join key.
    time_bucket = to_time_bucket("scored_at", cooldown)
    alerts = _select_sent_alerts(triggers, cooldown).select(
        *_SERIES_KEYS,
        "alert_no",
        expr("scored_at AS alert_time"),
        explode(array(time_bucket, time_bucket + 1)).alias("period"),
    )
    scored_at = col("scored_at")
    alert_time = col("alert_time")
    return (
        join_lookup(
            triggers.withColumn("period", time_bucket),
            alerts,
            [*_SERIES_KEYS, "period"],
        )
        .filter(
            (scored_at >= alert_time) & (scored_at < alert_time + interval(cooldown))
        )
        .groupBy(*_SERIES_KEYS, "alert_no", "alert_time")
        .agg(
            (count("*") - 1).alias("n_silenced"),
            F.max("peak").alias("peak_probability"),
            F.max("confirmed").alias("confirmed"),
        )
    )
