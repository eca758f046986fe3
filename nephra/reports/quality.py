"""Data quality reports on the raw tables: referential integrity, missing values, value ranges and coverage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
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
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    year,
    zeroifnull,
)

from nephra.functions import clinical
from nephra.functions.clock import DAY, interval
from nephra.rules import HOSPITAL_RULES, ICU_RULES, HospitalRules, IcuRules
from nephra.session import union_all

ITEM_KEYS = ["table_name", "itemid"]


def _count_by(df: DataFrame, *columns: Column | str) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("n"))


def _summarize_checks(counts: DataFrame, **failure_counts: Column) -> DataFrame:
    """Return total and failed row counts per check, from pre-aggregated input with the source row count in ``n``."""
    check_structs = [
        struct(
            lit(name).alias("check_name"),
            zeroifnull(F.sum("n")).alias("n_rows"),
            zeroifnull(F.sum(failure_count)).alias("n_failed"),
        )
        for name, failure_count in failure_counts.items()
    ]
    return counts.agg(array(*check_structs).alias("results")).select(inline("results"))


def _row_count_if(condition: str) -> Column:
    return when(expr(condition), col("n"))


def check_source_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count foreign key violations, inconsistent timestamps and duplicate rows in the eight source tables.

    Each checked table is scanned once and aggregated to counts before being joined to its parent table.
    """
    patients = tables["patients"].selectExpr("subject_id", "true AS is_known")
    admissions = tables["admissions"].withColumnRenamed("subject_id", "admitted_id")
    stays = tables["icustays"].select("stay_id", "intime", "outtime")

    def count_duplicates(table_name: str, *keys: str) -> DataFrame:
        return (
            _count_by(tables[table_name], *tables[table_name].columns)
            .groupBy(*keys)
            .agg(F.sum("n").alias("n"), F.sum(col("n") - 1).alias("repeats"))
            .join(stays, "stay_id", "left")
        )

    n_missing_patient = _row_count_if("is_known IS NULL")
    n_missing_admission = _row_count_if(
        "hadm_id IS NOT NULL AND NOT subject_id <=> admitted_id"
    )
    n_missing_stay = _row_count_if("intime IS NULL")
    input_counts = _count_by(
        tables["inputevents"], "stay_id", expr("endtime < starttime AS backwards")
    )
    reports = [
        _summarize_checks(
            _count_by(tables["admissions"], "subject_id").join(
                patients, "subject_id", "left"
            ),
            admission_patient=n_missing_patient,
        ),
        _summarize_checks(
            _count_by(tables["diagnoses_icd"], "subject_id").join(
                patients, "subject_id", "left"
            ),
            diagnosis_patient=n_missing_patient,
        ),
        _summarize_checks(
            _count_by(tables["labevents"], "hadm_id", "subject_id", "charttime").join(
                admissions, "hadm_id", "left"
            ),
            lab_admission=n_missing_admission,
            lab_time=_row_count_if("charttime < admittime OR charttime > dischtime"),
        ),
        _summarize_checks(
            _count_by(tables["icustays"], "hadm_id", "subject_id").join(
                admissions, "hadm_id", "left"
            ),
            stay_admission=n_missing_admission,
        ),
        _summarize_checks(
            count_duplicates("chartevents", "stay_id", "charttime"),
            chart_stay=n_missing_stay,
            chart_time=_row_count_if("charttime < intime OR charttime > outtime"),
            chart_repeat=col("repeats"),
        ),
        _summarize_checks(
            count_duplicates("outputevents", "stay_id"),
            output_stay=n_missing_stay,
            output_repeat=col("repeats"),
        ),
        _summarize_checks(
            input_counts.join(stays, "stay_id", "left"),
            input_stay=n_missing_stay,
            input_time=_row_count_if("backwards"),
        ),
    ]
    return union_all(reports)


def union_measurements(
    labs: DataFrame,
    charts: DataFrame,
    hospital_rules: HospitalRules = HOSPITAL_RULES,
    icu_rules: IcuRules = ICU_RULES,
) -> DataFrame:
    """Union lab and chart rows without masking values, with the admission or stay ID as ``episode``."""
    sources = (
        (labs, "labevents", "hadm_id", [hospital_rules.creatinine]),
        (charts, "chartevents", "stay_id", icu_rules.vitals),
    )
    lab_df, chart_df = (
        df.select(
            lit(table_name).alias("table_name"),
            "itemid",
            col(episode_key).alias("episode"),
            "charttime",
            "storetime",
            "valuenum",
            "valueuom",
            clinical.is_implausible(items).alias("is_implausible"),
        )
        for df, table_name, episode_key, items in sources
    )
    return lab_df.unionByName(chart_df)


def summarize_measurement_quality(
    measurements: DataFrame, late_threshold: timedelta = DAY
) -> DataFrame:
    """Summarize null, masked and late-arriving rows and the valid value range per item of :func:`union_measurements`."""
    valid_value = when(~col("is_implausible"), col("valuenum"))
    return measurements.groupBy(*ITEM_KEYS).agg(
        count("*").alias("n_rows"),
        count_if(col("valuenum").isNull()).alias("n_missing"),
        count_if("is_implausible").alias("n_masked"),
        count_if(col("storetime") - col("charttime") > interval(late_threshold)).alias(
            "n_late"
        ),
        count_distinct("valueuom").alias("n_units"),
        F.min(valid_value).alias("min_value"),
        avg(valid_value).alias("mean_value"),
        F.max(valid_value).alias("max_value"),
    )


def estimate_value_quantiles(
    measurements: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate percentiles per item of :func:`union_measurements`, with relative rank error at most 1 / ``accuracy``."""
    estimates = percentile_approx(
        "valuenum", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        measurements.filter(col("valuenum").isNotNull())
        .groupBy(*ITEM_KEYS)
        .agg(count("*").alias("n_values"), estimates.alias("estimates"))
        .selectExpr(
            *ITEM_KEYS,
            "n_values",
            *(
                f"estimates[{i}] AS p{percentile:02}"
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def estimate_episode_coverage(
    measurements: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct admissions or stays with a value per item of :func:`union_measurements`, by year and overall.

    Theta sketches are exact up to 2^``sketch_bits`` episodes and have a relative standard error of
    2^(-``sketch_bits`` / 2) above that. Their union depends only on the set of episodes, not on row order.
    """
    return (
        measurements.filter("valuenum IS NOT NULL AND episode IS NOT NULL")
        .groupBy(*ITEM_KEYS, year("charttime").alias("year"))
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_agg("episode", sketch_bits).alias("sketch"),
        )
        .selectExpr("*", "explode(array(string(year), 'all')) AS chart_year")
        .groupBy(*ITEM_KEYS, "chart_year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            theta_sketch_estimate(theta_union_agg("sketch", sketch_bits)).alias(
                "approx_episodes"
            ),
        )
    )
