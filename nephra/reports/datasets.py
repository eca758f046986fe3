"""Reports on the labelled datasets: class balance, split sizes, feature statistics and attrition."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lag,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    year,
    zeroifnull,
)

from nephra.functions import clinical
from nephra.operators.joins import join_lookup
from nephra.plans import hospital, icu
from nephra.plans.catalog import feature_columns
from nephra.plans.icu import STAY_KEY
from nephra.rules import HOSPITAL_RULES, ICU_RULES, LABEL, HospitalRules, IcuRules
from nephra.session import checkpoint


def _with_dataset_name(dataset_name: str, report: DataFrame) -> DataFrame:
    return report.select(lit(dataset_name).alias("dataset"), "*")


def _dataset_total(column: str) -> Column:
    """Sum a column per dataset. Each window partition holds only two or three report rows."""
    return F.sum(column).over(Window.partitionBy("dataset"))


def count_by_label(
    dataset_name: str, samples: DataFrame, episode_key: str
) -> DataFrame:
    """Count samples, distinct episodes and distinct patients per label."""
    # Each episode belongs to one patient, so pre-aggregating by episode leaves only one distinct count.
    counts = (
        samples.groupBy(LABEL, "subject_id", episode_key)
        .count()
        .groupBy(LABEL)
        .agg(
            F.sum("count").alias("n_samples"),
            count("*").alias("n_episodes"),
            count_distinct("subject_id").alias("n_patients"),
        )
    )
    return _with_dataset_name(dataset_name, counts)


def with_label_shares(counts: DataFrame) -> DataFrame:
    """Add each label's ``share`` of its dataset to the output of :func:`count_by_label`."""
    share = col("n_samples") / _dataset_total("n_samples")
    return counts.select(
        "dataset", LABEL, "n_samples", share.alias("share"), "n_episodes", "n_patients"
    )


def count_by_split(dataset_name: str, samples: DataFrame) -> DataFrame:
    """Return patient counts, sample counts and class balance per ``split``."""
    counts = samples.groupBy("split").agg(
        count_distinct("subject_id").alias("n_patients"),
        count("*").alias("n_samples"),
        count_if(col(LABEL) == 1).alias("n_positive"),
    )
    imbalance_ratio = expr("try_divide(n_samples - n_positive, n_positive)")
    return _with_dataset_name(dataset_name, counts).withColumn(
        "negatives_per_positive", imbalance_ratio
    )


def with_dataset_totals(counts: DataFrame) -> DataFrame:
    """Add dataset-level sample and positive totals to the output of :func:`count_by_split`."""
    return counts.withColumns(
        {
            "dataset_samples": _dataset_total("n_samples"),
            "dataset_positive": _dataset_total("n_positive"),
        }
    )


def compute_feature_statistics(
    dataset_name: str, samples: DataFrame, group_by: Column
) -> DataFrame:
    """Compute each feature's value and null counts, mean, standard deviation, min and max per ``group_by`` value.

    Features are aggregated in wide format, so only the small result is unpivoted to long format.
    """
    features = feature_columns(samples.columns)
    features_df = samples.select(group_by, *features)
    group_key = features_df.columns[0]

    def build_stats_struct(feature: str) -> Column:
        value = col(feature).cast("double")
        return struct(
            lit(feature).alias("feature"),
            group_key,
            count(value).alias("n_values"),
            count_if(value.isNull()).alias("n_null"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    stats_df = features_df.groupBy(group_key).agg(
        array(*map(build_stats_struct, features)).alias("features")
    )
    return _with_dataset_name(dataset_name, stats_df.select(inline("features")))


def compute_feature_drift(dataset_name: str, samples: DataFrame) -> DataFrame:
    """Compute each feature's yearly mean and null rate, and their change from the previous year with samples.

    ``mean_shift`` is the standardised mean difference; a magnitude above about 0.1 warrants a model review.
    """
    yearly_stats = compute_feature_statistics(
        dataset_name, samples, year("charttime").alias("sample_year")
    )
    feature_window = Window.partitionBy("feature").orderBy("sample_year")
    mean = col("mean_value")
    variance = F.pow("std_value", 2)
    null_rate = expr("n_null / (n_values + n_null)")
    pooled_std = sqrt((variance + lag(variance).over(feature_window)) / 2)
    return yearly_stats.select(
        "dataset",
        "feature",
        "sample_year",
        "n_values",
        "mean_value",
        null_rate.alias("missing_share"),
        try_divide(mean - lag(mean).over(feature_window), pooled_std).alias(
            "mean_shift"
        ),
        (null_rate - lag(null_rate).over(feature_window)).alias("missing_shift"),
    )


def _compute_attrition(
    dataset_name: str, episodes: DataFrame, steps: Mapping[str, Column]
) -> DataFrame:
    """Count the episodes and patients remaining after each cumulative filter step, in a single pass."""
    patient_aggs = []
    step_structs = []
    is_retained = lit(True)
    for step_no, (name, condition) in enumerate(
        {"all": lit(True), **steps}.items(), start=1
    ):
        is_retained &= condition
        current_count = col(f"step_{step_no}")
        previous_count = col(f"step_{max(step_no - 1, 1)}")
        patient_aggs.append(count_if(is_retained).alias(f"step_{step_no}"))
        step_structs.append(
            struct(
                lit(step_no).alias("step_no"),
                lit(name).alias("step_name"),
                zeroifnull(F.sum(current_count)).alias("n_episodes"),
                count_if(current_count > 0).alias("n_patients"),
                zeroifnull(F.sum(previous_count - current_count)).alias("n_dropped"),
            )
        )
    counts = (
        episodes.groupBy("subject_id")
        .agg(*patient_aggs)
        .agg(array(*step_structs).alias("report"))
    )
    return _with_dataset_name(dataset_name, counts.select(inline("report")))


def _with_match_flag(
    df: DataFrame, lookup_df: DataFrame, join_key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: true where the row's join key exists in ``lookup_df``, otherwise null."""
    return df.join(
        lookup_df.select(join_key, lit(True).alias(flag_col)).distinct(),
        join_key,
        "left",
    )


def hospital_attrition(
    patients: DataFrame,
    admissions: DataFrame,
    diagnoses: DataFrame,
    labs: DataFrame,
    rules: HospitalRules = HOSPITAL_RULES,
) -> DataFrame:
    """Count the admissions and patients remaining after each selection rule of the hospital dataset."""
    cohort = checkpoint(hospital.cohort(patients, admissions, diagnoses, labs, rules))
    flagged_patients = _with_match_flag(
        patients,
        hospital.filter_end_stage_diagnoses(diagnoses, rules),
        "subject_id",
        "is_end_stage",
    )
    episodes = join_lookup(
        admissions,
        flagged_patients.withColumn("is_known", lit(True)),
        hospital.PATIENT_KEYS,
        "left",
    )
    episodes = _with_match_flag(episodes, cohort, "hadm_id", "in_cohort")
    episodes = _with_match_flag(
        episodes,
        hospital.build_cohort_samples(cohort, labs, rules),
        "hadm_id",
        "has_samples",
    )
    steps = {
        "known_patient": col("is_known"),
        "adult": hospital.is_adult(rules),
        "no_end_stage": col("is_end_stage").isNull(),
        "valid_baseline": col("in_cohort"),
        "has_samples": col("has_samples"),
    }
    return _compute_attrition(
        "hosp", episodes.withColumn("age", clinical.age_at("admittime")), steps
    )


def icu_attrition(
    stays: DataFrame,
    charts: DataFrame,
    outputs: DataFrame,
    inputs: DataFrame,
    rules: IcuRules = ICU_RULES,
) -> DataFrame:
    """Count the stays and patients remaining after each selection rule of the ICU dataset."""
    hourly_df = checkpoint(icu.aggregate_stay_hours(charts, outputs, rules))
    lookups_by_flag = {
        "has_weight": icu.compute_stay_weights(inputs),
        "has_output": hourly_df.filter(icu.has_hourly_output()),
        "has_vitals": hourly_df.filter(icu.has_vital_readings(rules)),
        "has_samples": icu.cohort_samples(
            icu.cohort(stays, inputs, rules), hourly_df, rules
        ),
    }
    for name, lookup_df in lookups_by_flag.items():
        stays = _with_match_flag(stays, lookup_df, STAY_KEY, name)
    return _compute_attrition(
        "icu",
        stays,
        {
            "long_stay": icu.is_long_stay(rules),
            **{name: col(name) for name in lookups_by_flag},
        },
    )
