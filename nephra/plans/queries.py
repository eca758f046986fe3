"""Queries for the datasets and their main stages. Each takes a SparkSession and a directory of typed tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nephra.operators.hourly import hour_start
from nephra.operators.splits import with_split
from nephra.plans import as_known, features, hospital, icu
from nephra.plans.hospital import INSTANT_KEYS
from nephra.plans.icu import STAY_KEY
from nephra.rules import CREATININE, HOSPITAL_RULES, LABEL
from nephra.sources.tables import HOSPITAL_TABLES, ICU_TABLES, read_table, read_tables


def load_creatinine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cohort's creatinine AKI flags per admission and timestamp, used by the per-result tables and reports."""
    instants = hospital.aggregate_creatinine_instants(
        read_table(spark, data_dir, "labevents")
    )
    return hospital.flag_creatinine_events(hospital_cohort(spark, data_dir), instants)


def load_urine_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load urine rates for the observed hours of all stays with a weight, keyed by hour number instead of timestamp."""
    return icu.compute_urine_rates(
        *read_tables(spark, data_dir, "outputevents", "inputevents")
    )


def _join_to_creatinine_results(
    spark: SparkSession, data_dir: str, instants: DataFrame
) -> DataFrame:
    return hospital.join_instants_to_results(
        hospital.filter_creatinine_results(read_table(spark, data_dir, "labevents")),
        instants,
    )


def baseline_creatinine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission's baseline: the prior week's minimum creatinine, falling back to the first after admission."""
    baselines = hospital.with_baseline(
        *read_tables(spark, data_dir, "admissions", "labevents")
    )
    return baselines.select("hadm_id", "subject_id", "baseline_scr", "baseline_source")


def hospital_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adult admissions with a valid baseline creatinine and no end-stage kidney disease."""
    return hospital.cohort(*read_tables(spark, data_dir, *HOSPITAL_TABLES))


def clean_lab_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lab results, with implausible creatinine values set to null and flagged."""
    return hospital.clean_labs(read_table(spark, data_dir, "labevents")).select(
        "labevent_id",
        "subject_id",
        "hadm_id",
        "itemid",
        "charttime",
        "valuenum",
        "was_masked",
    )


def creatinine_aki_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each cohort creatinine result that is at least 0.3 above its 48-hour minimum or 1.5 times the baseline."""
    return _join_to_creatinine_results(
        spark, data_dir, load_creatinine_events(spark, data_dir)
    ).select(
        "labevent_id",
        *INSTANT_KEYS,
        col("recent_low").alias("min_scr_48h"),
        "curr_scr",
        "baseline_scr",
        "aki_event",
    )


def hospital_aki_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cohort creatinine result by whether an AKI event occurs in the 24 hours up to the next result."""
    instants = hospital.with_recent_aki(load_creatinine_events(spark, data_dir))
    label = hospital.training_label(col("labevent_id") == col("last.labevent_id"))
    return _join_to_creatinine_results(spark, data_dir, instants).select(
        "labevent_id", *INSTANT_KEYS, "recent_aki", label
    )


def hospital_forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cohort creatinine result using the measurements in the 24 hours strictly after it."""
    instants = hospital.with_forward_labels(load_creatinine_events(spark, data_dir))
    return _join_to_creatinine_results(spark, data_dir, instants).select(
        "labevent_id", *INSTANT_KEYS, "n_ahead", "forward_label", "next_event_time"
    )


def rolling_lab_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inpatient lab result with its admission's trailing 24-hour statistics, pooled across all items."""
    labs = read_table(spark, data_dir, "labevents")
    return hospital.join_instants_to_results(labs, hospital.lab_features(labs)).select(
        "labevent_id", *INSTANT_KEYS, *hospital.LAB_FEATURES
    )


def as_known_lab_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time trailing 24-hour statistics for each inpatient lab result, using only results stored by then."""
    labs = read_table(spark, data_dir, "labevents")
    return hospital.join_instants_to_results(labs, as_known.lab_features(labs)).select(
        "labevent_id", *INSTANT_KEYS, "n_known", "n_pending", *hospital.LAB_FEATURES
    )


def next_creatinine_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each inpatient lab result to its admission's next creatinine result and add the gap in hours."""
    return features.join_next_creatinine(read_table(spark, data_dir, "labevents"))


def hospital_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled hospital dataset, with one sample per lab result."""
    return hospital.samples(*read_tables(spark, data_dir, *HOSPITAL_TABLES))


def hospital_creatinine_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hospital dataset with creatinine-only features to avoid mixing units."""
    rules = replace(HOSPITAL_RULES, feature_items=(CREATININE.code,))
    return hospital.samples(*read_tables(spark, data_dir, *HOSPITAL_TABLES), rules)


def icu_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ICU stays of at least two days, with their mean recorded weight."""
    return icu.cohort(*read_tables(spark, data_dir, "icustays", "inputevents"))


def clean_chart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all chart events, with vital sign names added and implausible heart and respiratory rates set to null."""
    return icu.clean_charts(read_table(spark, data_dir, "chartevents")).select(
        STAY_KEY,
        "charttime",
        "itemid",
        "item_name",
        "valuenum",
        "valueuom",
        "was_masked",
    )


def typed_output_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fluid output events, with ``value`` parsed into a numeric ``volume`` where possible."""
    outputs = icu.parse_output_volumes(read_table(spark, data_dir, "outputevents"))
    return outputs.select(STAY_KEY, "charttime", "itemid", "value", "volume")


def hourly_urine_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and per-kilogram fluid output for each stay and observed hour."""
    return load_urine_rates(spark, data_dir).select(
        STAY_KEY, hour_start(), "hourly_uo", "weight", "uo_rate"
    )


def oliguria_aki_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each observed hour whose trailing six-hour mean urine rate is below 0.5 mL/kg/h."""
    return icu.with_oliguria(load_urine_rates(spark, data_dir)).select(
        STAY_KEY, hour_start(), "uo_rate", col("uo_avg").alias("uo_avg_6h"), "aki_event"
    )


def icu_aki_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each observed hour by whether an AKI event occurs in the 24 hours up to the next observed hour."""
    labels = icu.with_labels(icu.with_oliguria(load_urine_rates(spark, data_dir)))
    return labels.select(STAY_KEY, hour_start(), "recent_aki", LABEL)


def vitals_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means of the four vital signs over the 24-hour window starting at each hour of a stay."""
    windows = icu.vital_windows(
        icu.aggregate_hourly_vitals(read_table(spark, data_dir, "chartevents"))
    )
    return windows.select(STAY_KEY, hour_start(), *icu.vital_names())


def urine_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the urine rate's mean and standard deviation over the 24-hour window starting at each hour of a stay."""
    return icu.compute_urine_features(load_urine_rates(spark, data_dir)).select(
        STAY_KEY, hour_start(), *icu.URINE_FEATURES
    )


def icu_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled ICU dataset, with one sample per long stay and hour."""
    return icu.samples(*read_tables(spark, data_dir, *ICU_TABLES))


def icu_forecast_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ICU forecasting samples, with features from the previous 24 hours and a label from the next 24."""
    return icu.build_forecast_samples(*read_tables(spark, data_dir, *ICU_TABLES))


def patient_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split lab results 70/15/15 into train, tune and test sets, assigning each patient to a single set."""
    return with_split(
        read_table(spark, data_dir, "labevents").select("labevent_id", "subject_id")
    )


def preadmission_lab_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, minimum, maximum and latest value of each lab item in the week before each admission."""
    return features.summarize_preadmission_labs(
        *read_tables(spark, data_dir, "admissions", "labevents")
    )


def lab_item_features_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour mean and latest value of creatinine, potassium and urea in wide format."""
    return features.compute_item_features(read_table(spark, data_dir, "labevents"))


def rolling_vital_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour statistics for each vital sign at every reading, without lookahead."""
    return features.compute_rolling_vitals(read_table(spark, data_dir, "chartevents"))


def icu_samples_with_creatinine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich ICU samples with the latest creatinine from the previous 48 hours and the admission's baseline."""
    return features.with_latest_creatinine(
        icu_samples(spark, data_dir),
        *read_tables(spark, data_dir, "icustays", "admissions", "labevents"),
    ).select(
        STAY_KEY,
        "charttime",
        LABEL,
        "latest_scr",
        "latest_scr_time",
        "baseline_scr",
        "scr_ratio",
    )


def hourly_fluid_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fluid intake and output per stay and hour, with running totals."""
    return features.compute_fluid_balance(
        *read_tables(spark, data_dir, "outputevents", "inputevents")
    )
