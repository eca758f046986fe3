"""Batch job entry points. Each reads a directory of typed tables and returns the output it wrote.

If ``output_dir`` is omitted, a job writes to shared scratch space that lasts until the application ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nephra.evaluation.scores import with_decision
from nephra.jobs import lab_updates
from nephra.jobs.backfill import IcuBackfill
from nephra.jobs.worklist import build_daily_worklists
from nephra.learning.boosting import TreeParams
from nephra.learning.fitting import TrainingConfig
from nephra.learning.matrix import build_weighted_matrix
from nephra.learning.model import BoostedModel
from nephra.operators.splits import with_split
from nephra.plans import hospital
from nephra.plans.catalog import DATASETS
from nephra.rules import LABEL
from nephra.session import checkpoint, create_scratch_dir
from nephra.sources.deliveries import RESULT_COLUMNS
from nephra.sources.tables import (
    HOSPITAL_TABLES,
    read_table,
    read_tables,
    write_table,
    table_path,
)


def _ingest(
    spark: SparkSession, data_dir: str, folder: str | None
) -> tuple[DataFrame, DataFrame]:
    return lab_updates.ingest_delivery(
        read_table(spark, data_dir, "lab_csv_lines"),
        folder or create_scratch_dir(spark, "deliveries"),
    )


def lab_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the delivered lab lines that pass validation, as typed rows."""
    accepted, _ = _ingest(spark, data_dir, output_dir)
    return accepted.drop("received_at")


def lab_csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the delivered lab lines that fail validation, each with its rejection reason."""
    _, quarantined = _ingest(spark, data_dir, output_dir)
    return quarantined


def lab_delivery_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the lab table after upserting the delivered corrections and new results."""
    labs = lab_updates.results_table(
        spark, f"{output_dir or create_scratch_dir(spark, 'lab-merge')}/labs"
    )
    lab_updates.initialize_labs(labs, read_table(spark, data_dir, "labevents"))
    lab_updates.upsert_deliveries(labs, read_table(spark, data_dir, "lab_csv_lines"))
    return labs.read().select(*RESULT_COLUMNS, "origin")


def hospital_dataset_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the hospital dataset after rebuilding the samples of patients affected by the lab deliveries."""
    return lab_updates.update_hospital_dataset(
        spark, data_dir, output_dir or create_scratch_dir(spark, "hosp-refresh")
    )


def icu_dataset_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the ICU dataset by year, simulating an interruption and a rerun, and return it.

    The backfill stops after its first year, resumes, and then rebuilds that year. No step should lose rows.
    """
    backfill = IcuBackfill(
        spark, data_dir, output_dir or create_scratch_dir(spark, "icu-years")
    )
    first_year = backfill.resume(max_years=1)
    backfill.resume()
    backfill.build(first_year)
    return backfill.read()
