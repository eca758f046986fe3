"""Monitoring for production models: subgroup performance, alert lead times and daily activity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    try_divide,
    when,
    year,
)

from nephra.evaluation import decisions, ranking
from nephra.evaluation.scores import is_alert, is_scored, filter_evaluable, score_counts
from nephra.functions import clinical
from nephra.functions.clock import DAY, elapsed, interval
from nephra.operators.joins import join_lookup
from nephra.rules import DECISION_THRESHOLD

MODEL_KEYS = ["model_name"]


def evaluate_by_subgroup(
    scores: DataFrame, patients: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute each model's AUROC, recall and false-positive rate by gender, by age band and by year."""
    age = clinical.age_at("scored_at")
    age_band = (
        when(age < 45, "under 45")
        .when(age < 65, "45-64")
        .when(age >= 65, "65+")
        .otherwise("unknown")
    )
    subgroups = map_from_arrays(
        lit(["gender", "age", "year"]),
        array(clinical.gender_group(), age_band, year("scored_at").cast("string")),
    )
    keys = [*MODEL_KEYS, "group_kind", "subgroup"]
    subgroup_scores = join_lookup(
        filter_evaluable(scores), patients, ["subject_id"]
    ).select("*", explode(subgroups).alias(*keys[1:]))
    rate_exprs = {
        name: try_divide(
            F.sum(when(is_alert(threshold), col(count_col)).otherwise(0)),
            F.sum(count_col),
        )
        for name, count_col in (
            ("recall_score", "positives"),
            ("false_positive_rate", "negatives"),
        )
    }
    return (
        ranking.with_cumulative_counts(score_counts(subgroup_scores, keys), keys)
        .groupBy(*keys)
        .agg(
            *ranking.class_size_agg_exprs(),
            ranking.auroc().alias("auroc"),
            *(expr.alias(name) for name, expr in rate_exprs.items()),
        )
    )


def compute_lead_times(
    scores: DataFrame,
    onsets: DataFrame,
    lookback: timedelta = DAY,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute alert count and lead time per model and scored admission, within ``lookback`` before ``onset_time``."""
    alert_time = col("alert_time")
    onset = col("onset_time")
    alert_time_in_window = when(
        (alert_time >= onset - interval(lookback)) & (alert_time < onset), alert_time
    )
    alerts = scores.select(
        *MODEL_KEYS,
        "hadm_id",
        when(is_alert(threshold), col("scored_at")).alias("alert_time"),
    )
    return (
        join_lookup(alerts.distinct(), onsets, ["hadm_id"])
        .groupBy(*MODEL_KEYS, "hadm_id", "onset_time")
        .agg(
            count(alert_time_in_window).alias("n_alerts"),
            F.min(alert_time_in_window).alias("first_alert_time"),
        )
        .withColumn("lead_hours", elapsed("first_alert_time", "onset_time"))
    )


def aggregate_daily_activity(
    scores: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Aggregate volume, alerts and errors per model and day. Uses one aggregation, so ``scores`` may be a stream."""
    return (
        scores.groupBy(*MODEL_KEYS, col("scored_at").cast("date").alias("score_date"))
        .agg(
            count("*").alias("n_rows"),
            (count("*") - count_if(is_scored())).alias("n_unscored"),
            avg(when(is_scored(), col("probability"))).alias("mean_probability"),
            count_if(is_scored() & is_alert(threshold)).alias("n_alerts"),
            *decisions.confusion_agg_exprs(threshold),
        )
        .select(
            *MODEL_KEYS,
            "score_date",
            "n_rows",
            "n_unscored",
            "mean_probability",
            "n_alerts",
            "tp",
            "fp",
            "fn",
            "tn",
        )
    )
