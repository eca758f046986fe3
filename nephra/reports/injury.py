"""Reports on acute kidney injury (AKI): episodes, incidence and sensitivity to the AKI definition.

``events`` is always the output of ``hospital.flag_creatinine_events``, with one row per admission and timestamp.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from nephra.functions import clinical
from nephra.functions.clock import HOUR, elapsed, interval, to_time_bucket
from nephra.operators import frames, hourly
from nephra.operators.joins import join_asof_forward, join_lookup
from nephra.operators.quantiles import exact_median
from nephra.plans import icu
from nephra.plans.hospital import ADMISSION_KEYS, INSTANT_KEYS
from nephra.plans.icu import STAY_KEY
from nephra.rules import ICU_RULES, URINE_ITEMS, IcuRules
from nephra.session import checkpoint


def get_creatinine_onsets(events: DataFrame) -> DataFrame:
    """Return the time of the first creatinine AKI event as ``onset_time``, for each admission that has one."""
    return (
        events.filter("aki_event = 1")
        .groupBy(*ADMISSION_KEYS)
        .agg(F.min("charttime").alias("onset_time"))
    )


def creatinine_alerts(events: DataFrame) -> DataFrame:
    """Return the first and last alert times, flagged result count and peak creatinine per admission with AKI."""
    return (
        events.filter("aki_event = 1")
        .groupBy(*ADMISSION_KEYS)
        .agg(
            F.min("charttime").alias("first_alert_time"),
            F.max("charttime").alias("last_alert_time"),
            F.sum("n_rows").alias("n_alerts"),
            F.max("curr_scr").alias("peak_scr"),
        )
    )


def _aggregate_worst_stage(staged_df: DataFrame, episode_key: str) -> DataFrame:
    """Return each episode's maximum ``stage`` and the first time it reached or exceeded each stage."""
    stage_time_aggs = (
        expr(f"min(IF(stage >= {level}, charttime, NULL)) AS stage_{level}_time")
        for level in (1, 2, 3)
    )
    return staged_df.groupBy(episode_key).agg(
        F.max("stage").alias("worst_stage"), *stage_time_aggs
    )


def compute_creatinine_stages(events: DataFrame) -> DataFrame:
    """Compute the worst KDIGO creatinine stage per admission with AKI, and when each stage was first reached.

    Every AKI event is at least stage 1. Stage 2 starts at 2x baseline, and stage 3 at 3x baseline or 4 mg/dL.
    """
    current = col("curr_scr")
    baseline = col("baseline_scr")
    stage = (
        when((current >= 3 * baseline) | (current >= 4), 3)
        .when(current >= 2 * baseline, 2)
        .otherwise(1)
    )
    return _aggregate_worst_stage(
        events.filter("aki_event = 1").withColumn("stage", stage), "hadm_id"
    )


def compute_urine_stages(rates: DataFrame, max_gap_hours: int = 2) -> DataFrame:
    """Compute the worst KDIGO urine stage per stay that has one, and the hour each stage was first reached.

    ``rates`` is the output of ``icu.compute_urine_rates``. Stage 1 requires 6 consecutive hours below 0.5 mL/kg/h,
    and stage 2 requires 12. Stage 3 requires 24 hours below 0.3 mL/kg/h, or 12 hours of anuria.
    Gaps of up to ``max_gap_hours`` without a reading count as low output if they lie between two low-output hours.
    A longer gap ends the run, as does any hour at or above the threshold.
    """
    stay_window = hourly.in_order(STAY_KEY)
    hour = col(hourly.HOUR_NO)
    rate = col("uo_rate")

    def count_consecutive_hours(is_low: Column) -> Column:
        continues_run = (
            hour - lag(when(is_low, hour)).over(stay_window) <= max_gap_hours + 1
        )
        run_start = F.max(when(continues_run, None).otherwise(hour)).over(stay_window)
        return when(is_low, hour - run_start + 1)

    low_hours, very_low_hours = (
        count_consecutive_hours(clinical.is_oliguric(rate, threshold))
        for threshold in (0.5, 0.3)
    )
    is_severe = (very_low_hours >= 24) | (
        count_consecutive_hours(clinical.is_anuric(rate)) >= 12
    )
    stage = when(is_severe, 3).when(low_hours >= 12, 2).when(low_hours >= 6, 1)
    staged_df = rates.select(STAY_KEY, hourly.hour_start(), stage.alias("stage"))
    return _aggregate_worst_stage(staged_df.filter("stage IS NOT NULL"), STAY_KEY)


def sessionize_events(
    events: DataFrame, max_gap: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Sessionize AKI events at most ``max_gap`` apart into episodes with onset, peak and recovery.

    Recovery is the first non-null, unflagged creatinine result after an episode and before the next one.
    """
    events = checkpoint(
        events.select(*INSTANT_KEYS, "n_rows", "curr_scr", "baseline_scr", "aki_event")
    )
    aki_events = events.filter("aki_event = 1").selectExpr(
        "hadm_id",
        "charttime AS onset_time",
        "charttime",
        "n_rows AS n_events",
        "curr_scr AS peak_scr",
        "curr_scr / baseline_scr AS peak_ratio",
    )
    episode_aggs = [
        F.min("onset_time").alias("onset_time"),
        F.sum("n_events").alias("n_events"),
        *(F.max(name).alias(name) for name in ("charttime", "peak_scr", "peak_ratio")),
    ]
    # Events in the same max_gap-wide time bucket share an episode, so pre-aggregate by bucket before the window.
    admission_window = Window.partitionBy(*ADMISSION_KEYS).orderBy("onset_time")
    continues_episode = col("onset_time") <= lag("charttime").over(
        admission_window
    ) + interval(max_gap)
    episodes = (
        aki_events.groupBy(*ADMISSION_KEYS, to_time_bucket("charttime", max_gap))
        .agg(*episode_aggs)
        .withColumn("is_new", 1 - clinical.flag(continues_episode))
        .withColumn("episode_no", F.sum("is_new").over(admission_window).cast("int"))
        .groupBy(*ADMISSION_KEYS, "episode_no")
        .agg(*episode_aggs)
        .withColumn("next_onset", lead("onset_time").over(admission_window))
    )
    normal_results = events.filter("aki_event = 0 AND curr_scr IS NOT NULL").select(
        *INSTANT_KEYS
    )
    return join_asof_forward(
        episodes, normal_results, ADMISSION_KEYS, "charttime", "normal"
    ).selectExpr(
        "hadm_id",
        "episode_no",
        "onset_time",
        "charttime AS last_event_time",
        "n_events",
        "peak_scr",
        "peak_ratio",
        "IF(next_onset IS NULL OR normal.charttime < next_onset, normal.charttime, NULL) AS recovery_time",
    )


def incidence(cohort: DataFrame, events: DataFrame) -> DataFrame:
    """Compute AKI incidence and median hours to onset in ``cohort`` by age band and gender, with subtotals."""
    group_keys = ["age_band", "gender_group"]
    age_band = (
        when(col("age") < 45, "18-44").when(col("age") < 65, "45-64").otherwise("65+")
    )
    outcomes = checkpoint(
        cohort.join(get_creatinine_onsets(events), ADMISSION_KEYS, "left").select(
            "subject_id",
            "age",
            "gender",
            elapsed("admittime", "onset_time").alias("onset_hours"),
        )
    )
    exploded_df = outcomes.withColumn(
        "age_band", explode(array(age_band, lit("all")))
    ).withColumn("gender_group", explode(array(clinical.gender_group(), lit("all"))))
    return (
        exploded_df.groupBy(*group_keys)
        .agg(
            count("*").alias("n_admissions"),
            count_distinct("subject_id").alias("n_patients"),
            count("onset_hours").alias("n_injured"),
        )
        .withColumn("incidence", col("n_injured") / col("n_admissions"))
        .join(
            exact_median(exploded_df, group_keys, "onset_hours", "median_onset_hours"),
            group_keys,
            "left",
        )
    )


def compare_aki_definitions(
    stays: DataFrame,
    cohort: DataFrame,
    events: DataFrame,
    urine_events: DataFrame,
    rules: IcuRules = ICU_RULES,
) -> DataFrame:
    """Compare creatinine-based and urine-based AKI onset times for each long ICU stay in ``cohort``.

    The creatinine onset is the admission's first AKI event during the stay.
    """
    long_stays = (
        stays.filter(icu.is_long_stay(rules))
        .join(cohort, ADMISSION_KEYS, "left_semi")
        .select(STAY_KEY, "hadm_id", col("intime").alias("charttime"), "outtime")
    )
    urine_onsets = (
        urine_events.filter("aki_event = 1")
        .groupBy(STAY_KEY)
        .agg(F.min("charttime").alias("urine_onset"))
    )
    has_creatinine_onset = col("creatinine_onset").isNotNull()
    has_urine_onset = col("urine_onset").isNotNull()
    agreement = (
        when(has_creatinine_onset & has_urine_onset, "both")
        .when(has_creatinine_onset, "creatinine_only")
        .when(has_urine_onset, "urine_only")
        .otherwise("neither")
    )
    return (
        join_asof_forward(
            long_stays,
            events.filter("aki_event = 1").select(*INSTANT_KEYS),
            ADMISSION_KEYS,
            "charttime",
            "event",
        )
        .withColumn(
            "creatinine_onset",
            expr("IF(event.charttime > outtime, NULL, event.charttime)"),
        )
        .join(urine_onsets, STAY_KEY, "left")
        .select(
            STAY_KEY,
            "hadm_id",
            "creatinine_onset",
            "urine_onset",
            agreement.alias("agreement"),
            elapsed("urine_onset", "creatinine_onset").alias("urine_lead_hours"),
        )
    )


def compute_creatinine_sensitivity(
    cohort: DataFrame,
    instants: DataFrame,
    window_hours: Sequence[int] = (24, 48, 168),
    rise_thresholds: Sequence[float] = (0.2, 0.3, 0.5),
    ratio_thresholds: Sequence[float] = (1.5, 2.0),
) -> DataFrame:
    """Count flagged results and admissions for every combination of window, rise threshold and ratio threshold."""

    def with_rolling_min(df: DataFrame, hours: int) -> DataFrame:
        return frames.with_trailing_aggregates(
            df,
            ADMISSION_KEYS,
            "charttime",
            hours * HOUR,
            {f"low_{hours}": frames.lowest("low")},
        )

    rolling_min_df = functools.reduce(
        with_rolling_min,
        window_hours,
        instants.withColumn("curr_scr", col("last.valuenum")),
    )
    variants = [
        (
            {"window_hours": hours, "min_rise": rise, "min_ratio": ratio},
            col("n_rows"),
            clinical.has_creatinine_rise(col(f"low_{hours}"), rise, ratio),
        )
        for hours, rise, ratio in itertools.product(
            window_hours, rise_thresholds, ratio_thresholds
        )
    ]
    return _count_by_rule_variant(
        join_lookup(rolling_min_df, cohort, ADMISSION_KEYS),
        "hadm_id",
        variants,
        "n_rows",
        "n_admissions",
    )


def compute_oliguria_sensitivity(
    outputs: DataFrame,
    inputs: DataFrame,
    urine_items: Sequence[int] = URINE_ITEMS,
    min_hours: Sequence[int] = (1, 3, 6),
    rules: IcuRules = ICU_RULES,
) -> DataFrame:
    """Count flagged hours and stays, with and without drain output, for each minimum number of observed hours."""
    volumes = {
        "all": col("volume"),
        "urine": when(col("itemid").isin(*urine_items), col("volume")),
    }
    trailing_window = hourly.trailing_hours_window(STAY_KEY, rules.oliguria_hours)
    window_cols, variants = {}, []
    for item_set in volumes:
        window_cols[f"{item_set}_rate"] = avg(
            try_divide(f"{item_set}_volume", "weight")
        ).over(trailing_window)
        window_cols[f"{item_set}_hours"] = count(f"{item_set}_volume").over(
            trailing_window
        )
        observed_flag = clinical.flag(col(f"{item_set}_volume").isNotNull())
        is_low = clinical.is_oliguric(col(f"{item_set}_rate"), rules.oliguria_rate)
        for required_hours in min_hours:
            is_event = is_low & (col(f"{item_set}_hours") >= required_hours)
            variants.append(
                (
                    {"item_set": item_set, "min_hours": required_hours},
                    observed_flag,
                    is_event,
                )
            )
    volume_aggs = [
        F.sum(volume).alias(f"{item_set}_volume")
        for item_set, volume in volumes.items()
    ]
    hourly_df = (
        hourly.aggregate_hourly(
            icu.parse_output_volumes(outputs), STAY_KEY, "charttime", *volume_aggs
        )
        .join(icu.compute_stay_weights(inputs), STAY_KEY)
        .withColumns(window_cols)
    )
    return _count_by_rule_variant(hourly_df, STAY_KEY, variants, "n_hours", "n_stays")


def _count_by_rule_variant(
    df: DataFrame,
    episode_key: str,
    variants: Sequence[tuple[Mapping[str, object], Column, Column]],
    observation_count_col: str,
    episode_count_col: str,
) -> DataFrame:
    """Count observations, events and flagged episodes per rule variant, in a single pass.

    Each variant is a tuple of (settings, observation count per row, event condition).
    """
    episode_aggs, variant_structs = [], []
    for index, (settings, n_observations, is_event) in enumerate(variants):
        evaluated_col = f"judged_{index}"
        flagged_col = f"flagged_{index}"
        episode_aggs += [
            F.sum(n_observations).alias(evaluated_col),
            F.sum(n_observations * clinical.flag(is_event)).alias(flagged_col),
        ]
        variant_structs.append(
            struct(
                *(lit(value).alias(name) for name, value in settings.items()),
                zeroifnull(F.sum(evaluated_col)).alias(observation_count_col),
                zeroifnull(F.sum(flagged_col)).alias("n_events"),
                count_if(col(flagged_col) > 0).alias(episode_count_col),
            )
        )
    return (
        df.groupBy(episode_key)
        .agg(*episode_aggs)
        .agg(array(*variant_structs).alias("report"))
        .select(inline("report"))
    )
