"""Intermediate tables of the dataset pipelines, with one function per step.

Use these to debug a missing admission or trace a value to its source without running
the full pipeline. Each function takes a SparkSession and a directory of typed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nephra.functions import clinical
from nephra.functions.clock import interval
from nephra.operators import frames
from nephra.operators.blocks import assign_time_blocks, with_next_row
from nephra.operators.hourly import hour_start
from nephra.operators.joins import keep_keys
from nephra.plans import hospital, icu
from nephra.plans.catalog import feature_columns
from nephra.plans.hospital import ADMISSION_KEYS, INSTANT_KEYS
from nephra.plans.icu import STAY_KEY
from nephra.plans.queries import icu_samples, load_creatinine_events, load_urine_rates
from nephra.rules import HOSPITAL_RULES, LABEL
from nephra.session import checkpoint
from nephra.sources.tables import read_table, read_tables

_RESULT = ("labevent_id", "subject_id", "hadm_id", "itemid", "charttime", "valuenum")


def lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the lab columns used by the hospital dataset and flag results linked to an admission."""
    labs = read_table(spark, data_dir, "labevents")
    return labs.select(*_RESULT, col("hadm_id").isNotNull().alias("is_inpatient"))


def creatinine_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all creatinine results without masking, as used to compute the baseline."""
    return hospital.filter_creatinine_results(
        read_table(spark, data_dir, "labevents")
    ).select(*_RESULT)


def inpatient_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lab results that are linked to an admission and eligible to become samples."""
    return hospital.filter_inpatient_labs(
        read_table(spark, data_dir, "labevents")
    ).select(*_RESULT)


def end_stage_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diagnoses that exclude a patient from the hospital cohort."""
    return hospital.filter_end_stage_diagnoses(
        read_table(spark, data_dir, "diagnoses_icd")
    )


def end_stage_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs of patients excluded for end-stage kidney disease."""
    return end_stage_diagnoses(spark, data_dir).select("subject_id").distinct()


def end_stage_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lab results dropped from the dataset by the end-stage kidney disease exclusion."""
    excluded_patients = checkpoint(end_stage_patients(spark, data_dir))
    return keep_keys(
        read_table(spark, data_dir, "labevents"), excluded_patients
    ).select(*_RESULT)


def admissions_without_end_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions of patients who were never diagnosed with end-stage kidney disease."""
    eligible_admissions = hospital.exclude_end_stage_patients(
        *read_tables(spark, data_dir, "admissions", "diagnoses_icd")
    )
    return eligible_admissions.select("hadm_id", "subject_id", "admittime")


def admission_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions that have a matching patient record, with gender and age at admission."""
    return hospital.with_demographics(
        *read_tables(spark, data_dir, "admissions", "patients")
    )


def adult_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions where the patient was at least 18 years old."""
    return admission_demographics(spark, data_dir).filter(hospital.is_adult())


def encoded_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's recorded gender and the binary encoding used by the model."""
    patients = read_table(spark, data_dir, "patients")
    return patients.select(
        "subject_id", "gender", clinical.flag(clinical.is_male()).alias("is_male")
    )


def baseline_lookbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline lookback window for each admission."""
    lookback_start = col("admittime") - interval(HOSPITAL_RULES.baseline_lookback)
    return read_table(spark, data_dir, "admissions").select(
        "hadm_id", lookback_start.alias("lookback_start"), "admittime"
    )


def baseline_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every admission with both baseline candidates (null if missing) and the selected baseline."""
    return hospital.with_baseline_candidates(
        *read_tables(spark, data_dir, "admissions", "labevents")
    ).selectExpr(
        "hadm_id",
        "subject_id",
        "prior_scr",
        "first_result.charttime AS first_time",
        "first_result.valuenum AS first_scr",
        "baseline_scr",
    )


def prior_creatinine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum creatinine in the week before each admission, omitting admissions without one."""
    return (
        baseline_candidates(spark, data_dir)
        .filter("prior_scr IS NOT NULL")
        .select("hadm_id", "prior_scr")
    )


def first_creatinine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient's first creatinine at or after each admission, with no time limit, even if its value is null."""
    candidates = baseline_candidates(spark, data_dir)
    return candidates.filter("first_time IS NOT NULL").select(
        "hadm_id", "first_time", "first_scr"
    )


def _load_creatinine_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    instants = hospital.aggregate_creatinine_instants(
        read_table(spark, data_dir, "labevents")
    )
    return instants.withColumn("curr_scr", col("last.valuenum"))


def creatinine_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and 48-hour minimum creatinine per admission and timestamp, including non-cohort admissions."""
    instants = _load_creatinine_instants(spark, data_dir)
    aggregates = {"min_scr_48h": frames.lowest("low")}
    rolling_minimums = frames.with_trailing_aggregates(
        instants, ADMISSION_KEYS, "charttime", HOSPITAL_RULES.rise_window, aggregates
    )
    return rolling_minimums.select(*INSTANT_KEYS, *aggregates, "curr_scr")


def creatinine_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each creatinine timestamp and value with the admission's next one, which determines its label."""
    instants_with_blocks = assign_time_blocks(
        _load_creatinine_instants(spark, data_dir), ADMISSION_KEYS, "charttime"
    )
    return with_next_row(
        instants_with_blocks,
        ADMISSION_KEYS,
        "charttime",
        ["charttime", "curr_scr"],
        "next",
    ).selectExpr(
        *INSTANT_KEYS,
        "curr_scr",
        "next.charttime AS next_charttime",
        "next.curr_scr AS next_scr",
    )


def creatinine_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creatinine ratio to and difference from baseline for each cohort admission and timestamp."""
    return hospital.with_change_from_baseline(
        load_creatinine_events(spark, data_dir)
    ).select(*INSTANT_KEYS, "curr_scr", "baseline_scr", "scr_ratio", "scr_delta")


def long_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ICU stays of at least two days."""
    return read_table(spark, data_dir, "icustays").filter(icu.is_long_stay())


def stay_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean body weight for each stay with a recorded weight."""
    return icu.compute_stay_weights(read_table(spark, data_dir, "inputevents"))


def hourly_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fluid output per stay and clock hour, including stays without a weight."""
    return icu.aggregate_hourly_output(
        read_table(spark, data_dir, "outputevents")
    ).select(STAY_KEY, hour_start(), "hourly_uo")


def mean_urine_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed hour's trailing six-hour mean urine rate and the number of observed hours in that window."""
    return icu.with_oliguria(load_urine_rates(spark, data_dir)).select(
        STAY_KEY, hour_start(), col("uo_avg").alias("uo_avg_6h"), "n_hours"
    )


def vital_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings of the four vital signs, with item names added and implausible values masked."""
    readings = icu.select_vital_readings(read_table(spark, data_dir, "chartevents"))
    return readings.select(STAY_KEY, "charttime", "item_name", "valuenum")


def vital_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vital sign's mean and value count over 24-hour windows starting every hour, in long format."""
    return icu.unpivot_vitals(
        icu.vital_windows(
            icu.aggregate_hourly_vitals(read_table(spark, data_dir, "chartevents"))
        )
    )


def icu_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stay hours that have both vital sign and urine features, before labelling and cohort filtering."""
    charts, outputs, inputs = read_tables(
        spark, data_dir, "chartevents", "outputevents", "inputevents"
    )
    rates = icu.with_urine_rate(
        icu.aggregate_stay_hours(charts, outputs), icu.compute_stay_weights(inputs)
    )
    return icu.compute_window_features(rates).select(
        STAY_KEY, hour_start(), *icu.feature_names()
    )


def icu_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ICU model's feature and label columns, without IDs or timestamps."""
    samples = icu_samples(spark, data_dir)
    return samples.select(*feature_columns(samples.columns), LABEL)
