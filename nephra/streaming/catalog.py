"""Registry of streaming jobs and a factory that supplies their static lookup tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from nephra.plans.queries import hospital_cohort
from nephra.plans.steps import stay_weights
from nephra.streaming.bedside import IcuRiskScores, OliguriaAlerts, VitalWindows
from nephra.streaming.job import StreamJob
from nephra.streaming.labs import CreatinineAlerts, LabDeliveries, LabFeatures
from nephra.streaming.scores import ScoreMonitor

STREAMS = {
    "lab_deliveries": LabDeliveries,
    "creatinine_alerts": CreatinineAlerts,
    "lab_features": LabFeatures,
    "oliguria_alerts": OliguriaAlerts,
    "vital_windows": VitalWindows,
    "icu_risk_scores": IcuRiskScores,
    "score_monitor": ScoreMonitor,
}


def create_stream_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str,
    model_path: str | None = None,
) -> StreamJob:
    """Create the named job in ``output_dir``, loading the cohort or body weights from ``data_dir`` as needed."""
    job_class = STREAMS[name]
    if job_class is CreatinineAlerts:
        return CreatinineAlerts(spark, output_dir, hospital_cohort(spark, data_dir))
    if job_class is OliguriaAlerts:
        return OliguriaAlerts(spark, output_dir, stay_weights(spark, data_dir))
    if job_class is IcuRiskScores:
        if model_path is None:
            raise ValueError(f"{name} needs a saved model")
        return IcuRiskScores(
            spark, output_dir, stay_weights(spark, data_dir), model_path
        )
    return job_class(spark, output_dir)
