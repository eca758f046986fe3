"""Evaluation queries over the logged risk scores. Each takes a Spark session and a directory of typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, year

from nephra.evaluation import (
    bootstrap,
    calibration,
    decisions,
    monitoring,
    ranking,
    suppression,
)
from nephra.evaluation.monitoring import MODEL_KEYS
from nephra.evaluation.scores import filter_evaluable, score_counts, with_decision
from nephra.plans.queries import load_creatinine_events
from nephra.reports.injury import get_creatinine_onsets
from nephra.sources.tables import read_table


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_scores")


def _load_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_counts(filter_evaluable(_read_scores(spark, data_dir)), MODEL_KEYS)


def score_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged score with its binary prediction."""
    return with_decision(_read_scores(spark, data_dir))


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUROC and average precision."""
    return ranking.compute_ranking_metrics(
        _load_score_counts(spark, data_dir), MODEL_KEYS
    )


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point on each model's ROC and precision-recall curves."""
    return ranking.compute_roc_pr_curves(
        _load_score_counts(spark, data_dir), MODEL_KEYS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and count the rows that could not be evaluated."""
    return decisions.compute_confusion_matrix(_read_scores(spark, data_dir), MODEL_KEYS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall and F1, their macro and weighted averages, and accuracy."""
    return decisions.build_classification_report(
        confusion_matrix(spark, data_dir), MODEL_KEYS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model at thresholds from 0% to 100%, flagging the best F1."""
    return decisions.sweep_thresholds(_read_scores(spark, data_dir), MODEL_KEYS)


def decision_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's net benefit with the alert-all and alert-none baselines at each threshold."""
    return decisions.net_benefit(threshold_sweep(spark, data_dir), MODEL_KEYS)


def subgroup_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model by gender, age and year to find subgroups where it underperforms."""
    return monitoring.evaluate_by_subgroup(
        _read_scores(spark, data_dir), read_table(spark, data_dir, "patients")
    )


def alert_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's alert lead time in hours before an admission's first creatinine event."""
    return monitoring.compute_lead_times(
        _read_scores(spark, data_dir),
        get_creatinine_onsets(load_creatinine_events(spark, data_dir)),
    )


def alert_suppression_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that would be sent with a 24-hour suppression window per model and admission."""
    return suppression.replay_alerts(_read_scores(spark, data_dir))


def auroc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUROC per year and overall in one cheap pass, with guaranteed bounds."""
    years = explode(array(year("scored_at").cast("string"), lit("all")))
    scores = filter_evaluable(_read_scores(spark, data_dir)).withColumn(
        "score_year", years
    )
    return ranking.estimate_auroc_with_bounds(scores, [*MODEL_KEYS, "score_year"])


def auroc_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUROC with a 95% confidence interval from a patient-level bootstrap."""
    return bootstrap.auroc_interval(
        filter_evaluable(_read_scores(spark, data_dir)), MODEL_KEYS
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each model's isotonic mapping from score to observed risk, since class weights inflate the raw scores."""
    return calibration.fit_isotonic(_load_score_counts(spark, data_dir), MODEL_KEYS)
