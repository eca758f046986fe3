"""Ingest incremental lab deliveries, upsert them into the lab table, and refresh the hospital dataset."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from nephra.functions import clinical
from nephra.operators.joins import keep_keys
from nephra.plans import hospital
from nephra.rules import HOSPITAL_RULES, HospitalRules
from nephra.session import cached, checkpoint
from nephra.sources import deliveries
from nephra.sources.deliveries import RESULT_COLUMNS
from nephra.sources.keyed_table import KeyedTable
from nephra.sources.tables import read_table, read_tables

# The lab result columns required to build samples.
_COPIED = ("subject_id", *hospital.LAB_COLUMNS)


def ingest_delivery(lines: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write a delivery's accepted records and quarantined lines, and return both as read back from storage."""
    outputs = []
    with cached(deliveries.parse_and_validate_lines(lines)) as validated_lines:
        for name, df in (
            ("accepted", deliveries.accepted(validated_lines)),
            ("quarantine", deliveries.rejected(validated_lines)),
        ):
            df.write.mode("overwrite").parquet(f"{folder}/{name}")
            outputs.append(
                lines.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
            )
    return outputs[0], outputs[1]


def results_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the lab table, which has one row per result."""
    return KeyedTable(spark, folder, ["labevent_id"])


def samples_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the hospital samples table, bucketed by admission."""
    return KeyedTable(spark, folder, ["hadm_id", "labevent_id"])


def initialize_labs(table: KeyedTable, labs: DataFrame) -> None:
    """Initialize the lab table from a full export, with null delivery metadata and ``origin`` set to ``'kept'``."""
    null_delivery_cols = (
        "CAST(NULL AS timestamp_ntz) AS received_at",
        "bigint(NULL) AS file_id",
        "bigint(NULL) AS line_no",
    )
    table.replace(
        table.next_version(),
        labs.selectExpr(*RESULT_COLUMNS, *null_delivery_cols, "'kept' AS origin"),
    )


def upsert_deliveries(table: KeyedTable, lines: DataFrame) -> None:
    """Upsert the latest delivered version of each result into the lab table.

    Each row stores its delivery metadata, so the upsert is idempotent and files can be applied in any order.
    ``origin`` is set to ``'updated'`` for results in the initial export and ``'inserted'`` for all others.
    """
    changes = checkpoint(
        deliveries.get_latest_versions(
            deliveries.accepted(deliveries.parse_and_validate_lines(lines))
        )
    )
    existing = table.read(only=changes.select("labevent_id"))
    origin = expr(
        "IF(any(origin IN ('kept', 'updated')), 'updated', 'inserted') AS origin"
    )
    merged = deliveries.get_latest_versions(
        existing.unionByName(changes, allowMissingColumns=True), origin
    )
    table.merge(table.next_version(), merged)


def refresh_samples(
    samples: KeyedTable,
    labs: KeyedTable,
    patients: DataFrame,
    admissions: DataFrame,
    diagnoses: DataFrame,
    rules: HospitalRules = HOSPITAL_RULES,
) -> None:
    """Incrementally refresh the hospital samples from the lab table, rebuilding only the affected patients.

    The samples share the version number of the labs they were built from, so an interrupted or completed
    refresh is safe to rerun. The first call builds all samples.

    The lab table is bucketed by result, so two narrow projections are stored with the samples: creatinine results by
    patient, for baselines, and inpatient results by admission. A refresh reads only the affected buckets of each.
    """
    labs_version = labs.version()
    samples_version = samples.version()
    if samples_version == labs_version:
        return
    by_patient, by_admission = (
        replace(
            samples, folder=f"{samples.folder}/labs-by-{key}", keys=[key, "labevent_id"]
        )
        for key in ("subject_id", "hadm_id")
    )

    def update_projections(
        new_labs: DataFrame, old_labs: DataFrame | None = None
    ) -> None:
        for projection, predicate in (
            (by_patient, clinical.is_item([rules.creatinine])),
            (by_admission, "hadm_id IS NOT NULL"),
        ):
            df = new_labs.filter(predicate).select(*_COPIED)
            if old_labs is None:
                projection.replace(labs_version, df)
            else:
                projection.merge(
                    labs_version,
                    df,
                    deletes=old_labs.filter(predicate),
                    onto=samples_version,
                )

    if samples_version is None:
        update_projections(labs.read(labs_version))
        # The projections co-locate the results of each panel, so they are partially aggregated before the shuffle.
        cohort = hospital.cohort(
            patients, admissions, diagnoses, by_patient.read(), rules
        )
        samples.replace(
            labs_version,
            hospital.build_cohort_samples(cohort, by_admission.read(), rules),
        )
        return

    changed_keys = checkpoint(labs.changed_keys(samples_version, labs_version))
    old_labs, new_labs = (
        checkpoint(labs.read(as_of, only=changed_keys).select(*_COPIED))
        for as_of in (samples_version, labs_version)
    )
    update_projections(new_labs, old_labs)
    # A result affects the baselines of its own patient and the features of the patient on its admission.
    lab_foreign_keys = old_labs.unionByName(new_labs).select("subject_id", "hadm_id")
    referenced_admissions = admissions.join(
        lab_foreign_keys.select("hadm_id").distinct(), "hadm_id", "left_semi"
    )
    affected_patients = checkpoint(
        lab_foreign_keys.select("subject_id")
        .union(referenced_admissions.select("subject_id"))
        .distinct()
    )

    affected_admissions = checkpoint(keep_keys(admissions, affected_patients))
    cohort = hospital.cohort(
        patients,
        affected_admissions,
        diagnoses,
        by_patient.read(only=affected_patients),
        rules,
    )
    affected_labs = checkpoint(
        by_admission.read(only=affected_admissions.select("hadm_id"))
    )
    stale_rows = affected_labs.unionByName(
        hospital.filter_inpatient_labs(old_labs).select(*affected_labs.columns)
    )
    samples.merge(
        labs_version,
        hospital.build_cohort_samples(cohort, affected_labs, rules),
        deletes=stale_rows,
    )


def update_hospital_dataset(
    spark: SparkSession, data_dir: str, folder: str
) -> DataFrame:
    """Apply the deliveries in ``data_dir`` to the labs and samples stored in ``folder``, and return the samples.

    On the first run, both are initialized from the tables in ``data_dir`` before the deliveries are applied.
    """
    labs = results_table(spark, f"{folder}/labs")
    samples = samples_table(spark, f"{folder}/samples")
    source_tables = read_tables(
        spark, data_dir, "patients", "admissions", "diagnoses_icd"
    )
    if labs.version() is None:
        initialize_labs(labs, read_table(spark, data_dir, "labevents"))
    refresh_samples(samples, labs, *source_tables)
    upsert_deliveries(labs, read_table(spark, data_dir, "lab_csv_lines"))
    refresh_samples(samples, labs, *source_tables)
    return samples.read()
