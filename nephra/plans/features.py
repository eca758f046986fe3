"""Additional features that can be joined to either dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from nephra.functions import clinical
from nephra.functions.clock import HOUR, MICROSECOND, elapsed, interval, to_time_bucket
from nephra.functions.moments import moment_agg_exprs
from nephra.operators import frames, hourly
from nephra.operators.hourly import HOUR_NO
from nephra.operators.joins import join_lookback, join_asof_forward, join_lookup
from nephra.plans import hospital, icu
from nephra.plans.hospital import ADMISSION_KEYS, INSTANT_KEYS
from nephra.plans.icu import STAY_KEY
from nephra.rules import (
    CREATININE,
    HOSPITAL_RULES,
    ICU_RULES,
    POTASSIUM,
    UREA,
    HospitalRules,
    IcuRules,
    Item,
)
from nephra.session import checkpoint


def _last_result_with_time() -> Column:
    """Return an aggregate struct of an instant's timestamp and the value of its highest-id result."""
    return struct("charttime", max_by("valuenum", "labevent_id").alias("valuenum"))


def join_next_creatinine(
    labs: DataFrame, rules: HospitalRules = HOSPITAL_RULES
) -> DataFrame:
    """Join each inpatient result to its admission's first unmasked creatinine at or after it, adding ``wait_hours``."""
    results_df = hospital.filter_inpatient_labs(labs)
    creatinine_df = (
        hospital.filter_creatinine_results(results_df, rules)
        .groupBy(*INSTANT_KEYS)
        .agg(
            F.min("labevent_id").alias("labevent_id"),
            min_by("valuenum", "labevent_id").alias("valuenum"),
        )
    )
    matched_df = join_asof_forward(
        results_df.select(*INSTANT_KEYS).distinct(),
        creatinine_df,
        ADMISSION_KEYS,
        "charttime",
        "next",
    )
    return hospital.join_instants_to_results(results_df, matched_df).select(
        "labevent_id",
        *INSTANT_KEYS,
        *(
            col(f"next.{name}").alias(f"next_{name}")
            for name in ("labevent_id", "charttime", "valuenum")
        ),
        elapsed("charttime", "next.charttime").alias("wait_hours"),
    )


def summarize_preadmission_labs(
    admissions: DataFrame, labs: DataFrame, rules: HospitalRules = HOSPITAL_RULES
) -> DataFrame:
    """Compute the count, min, max and latest value per lab item over the lookback window before each admission."""
    lookback = rules.baseline_lookback
    series_keys = ["subject_id", "itemid"]

    # A lookback window fits within two consecutive time buckets of the same length, so the bucket can be a join key.
    bucket = to_time_bucket("admittime", lookback)
    admission_buckets_df = admissions.select(
        "hadm_id",
        "subject_id",
        "admittime",
        explode(array(bucket - 1, bucket)).alias("period"),
    )
    bounds_df = admission_buckets_df.groupBy("subject_id", "period").agg(
        (F.min("admittime") - interval(lookback)).alias("earliest"),
        F.max("admittime").alias("latest"),
    )
    results_df = labs.filter(col("valuenum").isNotNull()).withColumn(
        "period", to_time_bucket("charttime", lookback)
    )
    instants_df = checkpoint(
        join_lookup(results_df, bounds_df, ["subject_id", "period"])
        .filter("charttime BETWEEN earliest AND latest")
        .groupBy(*series_keys, "charttime")
        .agg(*moment_agg_exprs("valuenum"), _last_result_with_time().alias("result"))
    )
    item_buckets_df = instants_df.select(
        *series_keys, to_time_bucket("charttime", lookback).alias("period")
    ).distinct()
    admission_items_df = (
        admission_buckets_df.join(item_buckets_df, ["subject_id", "period"])
        .select("hadm_id", *series_keys, col("admittime").alias("charttime"))
        .distinct()
    )
    measures = {
        "n_results": frames.total("n"),
        "min_value": frames.lowest("low"),
        "max_value": frames.maximum("high"),
        "latest": frames.maximum("result"),
    }
    return (
        join_lookback(
            admission_items_df,
            instants_df,
            series_keys,
            "charttime",
            lookback,
            measures,
            include_start=True,
        )
        .filter("n_results > 0")
        .selectExpr(
            "hadm_id",
            "itemid",
            "n_results",
            "min_value",
            "max_value",
            "latest.charttime AS latest_time",
            "latest.valuenum AS latest_value",
        )
    )


def compute_item_features(
    labs: DataFrame,
    items: Sequence[Item] = (CREATININE, POTASSIUM, UREA),
    rules: HospitalRules = HOSPITAL_RULES,
) -> DataFrame:
    """Compute trailing ``<item>_mean`` and ``<item>_last`` at every instant at which any item was measured."""
    agg_exprs = []
    last_structs = {}
    measures = {}
    select_exprs = []
    for item in items:
        value = when(clinical.is_item([item]), col("valuenum"))
        count_col, sum_col, last_col = (
            f"{item.name}_{suffix}" for suffix in ("n", "total", "last")
        )
        agg_exprs += [
            count(value).alias(count_col),
            F.sum(value).alias(sum_col),
            max_by(value, when(value.isNotNull(), col("labevent_id"))).alias(last_col),
        ]
        last_structs[last_col] = expr(
            f"IF({count_col} > 0, struct(charttime, {last_col} AS valuenum), NULL)"
        )
        measures |= {
            f"{item.name}_mean": frames.mean(sum_col, count_col),
            last_col: frames.maximum(last_col),
        }
        select_exprs += [f"{item.name}_mean", f"{last_col}.valuenum AS {last_col}"]

    results_df = clinical.mask_implausible(
        hospital.filter_inpatient_labs(labs).filter(clinical.is_item(items)), items
    )
    instants_df = results_df.groupBy(*INSTANT_KEYS).agg(*agg_exprs)
    windowed_df = frames.with_trailing_aggregates(
        instants_df.withColumns(last_structs),
        ADMISSION_KEYS,
        "charttime",
        rules.feature_window,
        measures,
    )
    return windowed_df.selectExpr(*INSTANT_KEYS, *select_exprs)


def compute_rolling_vitals(charts: DataFrame, rules: IcuRules = ICU_RULES) -> DataFrame:
    """Compute statistics for each vital sign over the trailing feature window, at every time it was charted."""
    readings_df = icu.select_vital_readings(charts, rules)
    period = rules.feature_hours * HOUR
    measures = {
        "n_values": frames.total("n"),
        "mean_value": frames.mean(),
        "min_value": frames.lowest("low"),
        "max_value": frames.maximum("high"),
        "std_value": frames.std(),
    }
    windowed_df = frames.summarize_trailing_window(
        readings_df, [STAY_KEY, "itemid"], "charttime", "valuenum", period, measures
    )
    return windowed_df.select(
        STAY_KEY,
        clinical.item_name(rules.vitals).alias("item_name"),
        "charttime",
        *measures,
    )


def with_latest_creatinine(
    samples_df: DataFrame,
    stays: DataFrame,
    admissions: DataFrame,
    labs: DataFrame,
    rules: HospitalRules = HOSPITAL_RULES,
) -> DataFrame:
    """Add the patient's latest plausible creatinine and its ratio to baseline to each ICU sample.

    Only results within the trailing ``rules.rise_window`` are used. No samples are dropped.
    """
    instants_df = (
        hospital.clean_labs(hospital.filter_creatinine_results(labs, rules), rules)
        .filter(col("valuenum").isNotNull())
        .groupBy("subject_id", "charttime")
        .agg(_last_result_with_time().alias("result"))
    )
    baselines_df = hospital.with_baseline(admissions, labs, rules).join(
        stays.select(STAY_KEY, "hadm_id"), "hadm_id"
    )
    measures = {"latest": frames.maximum("result")}
    return (
        join_lookback(
            samples_df.join(
                baselines_df.select(STAY_KEY, "baseline_scr"), STAY_KEY, "left"
            ),
            instants_df,
            ["subject_id"],
            "charttime",
            rules.rise_window,
            measures,
        )
        .withColumns(
            {
                "latest_scr": col("latest.valuenum"),
                "latest_scr_time": col("latest.charttime"),
                "scr_ratio": try_divide("latest.valuenum", "baseline_scr"),
            }
        )
        .drop("latest")
    )


def compute_hourly_intake(inputs: DataFrame) -> DataFrame:
    """Prorate each infusion recorded in millilitres across the clock hours it overlaps.

    If the end time is not after the start time, the full amount is assigned to the start hour.
    """
    micros_per_hour = HOUR // MICROSECOND
    return (
        inputs.filter("amount IS NOT NULL AND lower(amountuom) = 'ml'")
        .select(
            STAY_KEY,
            "amount",
            to_time_bucket("starttime").alias("start"),
            greatest(to_time_bucket("endtime"), to_time_bucket("starttime") + 1).alias(
                "stop"
            ),
        )
        .selectExpr(
            "*",
            f"explode(sequence(start div {micros_per_hour}, (stop - 1) div {micros_per_hour})) AS {HOUR_NO}",
        )
        .withColumn(
            "overlap",
            expr(
                f"least(stop, ({HOUR_NO} + 1) * {micros_per_hour}) - greatest(start, {HOUR_NO} * {micros_per_hour})"
            ),
        )
        .selectExpr(
            STAY_KEY, HOUR_NO, "amount * (overlap / (stop - start)) AS intake_ml"
        )
    )


def compute_fluid_balance(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Compute fluid intake and output per stay and hour, with running totals."""
    hourly_output_df = icu.aggregate_hourly_output(outputs).withColumnRenamed(
        "hourly_uo", "output_ml"
    )
    volume_cols = ("intake_ml", "output_ml")
    running_window = hourly.in_order(STAY_KEY).rowsBetween(Window.unboundedPreceding, 0)
    return (
        compute_hourly_intake(inputs)
        .groupBy(*icu.STAY_HOUR_KEYS)
        .agg(F.sum("intake_ml").alias("intake_ml"))
        .join(hourly_output_df, icu.STAY_HOUR_KEYS, "full")
        .fillna(0.0, list(volume_cols))
        .select(
            STAY_KEY,
            hourly.hour_start(),
            *volume_cols,
            *(
                F.sum(name).over(running_window).alias(f"total_{name}")
                for name in volume_cols
            ),
        )
    )
