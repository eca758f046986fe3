"""Report entry points. Each takes a SparkSession and a directory of typed tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nephra.operators.splits import with_split
from nephra.plans import hospital
from nephra.plans.catalog import DATASETS, Dataset
from nephra.plans.queries import (
    hospital_cohort,
    load_creatinine_events,
    load_urine_rates,
    oliguria_aki_events,
)
from nephra.reports import datasets, injury, labels, quality
from nephra.rules import LABEL
from nephra.session import checkpoint, run_in_parallel, union_all
from nephra.sources.tables import HOSPITAL_TABLES, ICU_TABLES, read_table, read_tables


def _union_dataset_reports(
    spark: SparkSession, report: Callable[[Dataset], DataFrame]
) -> DataFrame:
    return union_all(run_in_parallel(spark, report, DATASETS.values()))


def _load_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.union_measurements(
        *read_tables(spark, data_dir, "labevents", "chartevents")
    )


def _load_creatinine_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital.aggregate_creatinine_instants(
        read_table(spark, data_dir, "labevents")
    )


def _load_cohort_and_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    cohort = checkpoint(hospital_cohort(spark, data_dir))
    return cohort, hospital.flag_creatinine_events(
        cohort, _load_creatinine_instants(spark, data_dir)
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize patients, samples and class balance for the train, tune and test splits of both datasets."""

    def build_report(dataset: Dataset) -> DataFrame:
        samples = checkpoint(dataset.build(spark, data_dir).select("subject_id", LABEL))
        return datasets.count_by_split(dataset.name, with_split(samples))

    return datasets.with_dataset_totals(_union_dataset_reports(spark, build_report))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples, episodes and patients per label in both datasets."""

    def build_report(dataset: Dataset) -> DataFrame:
        return datasets.count_by_label(
            dataset.name, dataset.build(spark, data_dir), dataset.episode
        )

    return datasets.with_label_shares(_union_dataset_reports(spark, build_report))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and null counts by label for every model feature in both datasets."""
    return _union_dataset_reports(
        spark,
        lambda dataset: datasets.compute_feature_statistics(
            dataset.name, dataset.build(spark, data_dir), col(LABEL)
        ),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year drift for every model feature in both datasets."""
    return _union_dataset_reports(
        spark,
        lambda dataset: datasets.compute_feature_drift(
            dataset.name, dataset.build(spark, data_dir)
        ),
    )


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the episodes and patients remaining after each selection rule of both datasets."""
    attrition_builders = {
        "hosp": datasets.hospital_attrition,
        "icu": datasets.icu_attrition,
    }
    return _union_dataset_reports(
        spark,
        lambda dataset: attrition_builders[dataset.name](
            *read_tables(spark, data_dir, *dataset.tables)
        ),
    )


def label_horizon_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the training labels of both datasets with observed outcomes in the next 24 hours."""
    return labels.audit_hospital_labels(
        load_creatinine_events(spark, data_dir)
    ).unionByName(labels.audit_icu_labels(load_urine_rates(spark, data_dir)))


def source_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count foreign key violations, inconsistent timestamps and duplicate rows in the source tables."""
    return quality.check_source_integrity(
        {
            name: read_table(spark, data_dir, name)
            for name in (*HOSPITAL_TABLES, *ICU_TABLES)
        }
    )


def measurement_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize null, masked and late-arriving values and the valid value range per lab and chart item."""
    return quality.summarize_measurement_quality(_load_measurements(spark, data_dir))


def item_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles for every lab and chart item, to help set outlier thresholds."""
    return quality.estimate_value_quantiles(_load_measurements(spark, data_dir))


def item_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of admissions or stays with each item, to guide feature selection."""
    return quality.estimate_episode_coverage(_load_measurements(spark, data_dir))


def aki_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize creatinine AKI events into episodes with onset, peak and recovery."""
    return injury.sessionize_events(load_creatinine_events(spark, data_dir))


def aki_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the worst KDIGO creatinine stage per admission, and when each stage was first reached."""
    return injury.compute_creatinine_stages(load_creatinine_events(spark, data_dir))


def oliguria_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the worst KDIGO urine stage per stay, and when each stage was first reached."""
    return injury.compute_urine_stages(load_urine_rates(spark, data_dir))


def aki_incidence_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AKI incidence and median hours to onset by age band and gender, with subtotals."""
    return injury.incidence(*_load_cohort_and_events(spark, data_dir))


def aki_definition_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each long ICU stay by which AKI criteria it meets: creatinine, urine, both or neither."""
    stays = read_table(spark, data_dir, "icustays")
    return injury.compare_aki_definitions(
        stays,
        *_load_cohort_and_events(spark, data_dir),
        oliguria_aki_events(spark, data_dir),
    )


def creatinine_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count creatinine AKI events for 18 combinations of window, rise threshold and ratio threshold."""
    return injury.compute_creatinine_sensitivity(
        hospital_cohort(spark, data_dir), _load_creatinine_instants(spark, data_dir)
    )


def oliguria_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count oliguria events with and without drain output, requiring one, three or six observed hours."""
    return injury.compute_oliguria_sensitivity(
        *read_tables(spark, data_dir, "outputevents", "inputevents")
    )
