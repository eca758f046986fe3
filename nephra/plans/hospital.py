"""The hospital dataset: ward admissions, with acute kidney injury (AKI) defined by serum creatinine.

Results with the same admission and timestamp (a lab panel) have the same features and events. These are
therefore computed on *instants*, one row per admission and distinct timestamp, and joined back to the
individual results at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    try_divide,
    when,
)

from nephra.functions import clinical
from nephra.functions.clock import interval
from nephra.functions.moments import moment_agg_exprs
from nephra.operators import frames
from nephra.operators.blocks import (
    SPAN,
    backward_fill,
    assign_overlapping_spans,
    spans_to_blocks,
    with_next_row,
    with_second_non_null,
)
from nephra.operators.hourly import estimate_window_partitions
from nephra.operators.joins import IS_LEFT, union_join_sides, join_lookup
from nephra.rules import HOSPITAL_RULES, LABEL, HospitalRules

PATIENT_KEYS = ["subject_id"]
ADMISSION_KEYS = ["hadm_id"]
INSTANT_KEYS = ["hadm_id", "charttime"]

# The only inpatient lab columns needed after cohort selection.
LAB_COLUMNS = ("labevent_id", *INSTANT_KEYS, "itemid", "valuenum")

LAB_FEATURES = ("feat_mean", "feat_max", "feat_std", "curr_scr")
PATIENT_FEATURES = ("age", "gender", "baseline_scr", "scr_ratio", "scr_delta")
SAMPLE_COLUMNS = (
    "labevent_id",
    *INSTANT_KEYS,
    *LAB_FEATURES,
    LABEL,
    "subject_id",
    *PATIENT_FEATURES,
)


def clean_labs(labs: DataFrame, rules: HospitalRules = HOSPITAL_RULES) -> DataFrame:
    """Set implausible creatinine values to null and flag them in ``was_masked``. No rows are dropped."""
    return clinical.mask_implausible(labs, [rules.creatinine])


def filter_inpatient_labs(labs: DataFrame) -> DataFrame:
    return labs.filter("hadm_id IS NOT NULL")


def filter_creatinine_results(
    labs: DataFrame, rules: HospitalRules = HOSPITAL_RULES
) -> DataFrame:
    return labs.filter(clinical.is_item([rules.creatinine]))


def last_result(condition: str = "true") -> Column:
    """Return an aggregate of the id and value (even if null) of the highest-id result matching ``condition``."""
    matching_id = f"IF({condition}, labevent_id, NULL)"
    return expr(
        f"struct(max({matching_id}) AS labevent_id, max_by(valuenum, {matching_id}) AS valuenum)"
    )


def join_instants_to_results(labs: DataFrame, instants_df: DataFrame) -> DataFrame:
    """Join per-instant columns back to the individual lab results, dropping unmatched results."""
    return join_lookup(
        labs.select("labevent_id", *INSTANT_KEYS), instants_df, INSTANT_KEYS
    )


def with_baseline_candidates(
    admissions: DataFrame, labs: DataFrame, rules: HospitalRules = HOSPITAL_RULES
) -> DataFrame:
    """Add both baseline creatinine candidates and the selected value, ``baseline_scr``.

    ``prior_scr`` is the minimum creatinine in the lookback window before admission. If it is null, the baseline
    falls back to ``first_result``: the first creatinine at or after admission, with no time limit and even if
    null. Both use all of the patient's unmasked results, including outpatient results.
    """
    instants_df = (
        filter_creatinine_results(labs, rules)
        .groupBy(*PATIENT_KEYS, col("charttime").alias("admittime"))
        .agg(
            F.min("valuenum").alias("low"),
            min_by("valuenum", "labevent_id").alias("valuenum"),
        )
        .selectExpr(
            *PATIENT_KEYS,
            "admittime",
            "low",
            "struct(admittime AS charttime, valuenum) AS first_result",
        )
    )
    timeline_df = frames.with_trailing_aggregates(
        union_join_sides(admissions, instants_df),
        PATIENT_KEYS,
        "admittime",
        rules.baseline_lookback,
        {"prior_scr": frames.lowest("low")},
        include_start=True,
        keep_blocks=True,
    )
    return backward_fill(
        timeline_df, PATIENT_KEYS, "admittime", "first_result", keep=IS_LEFT
    ).selectExpr(
        "* EXCEPT (low)", "coalesce(prior_scr, first_result.valuenum) AS baseline_scr"
    )


def with_baseline(
    admissions: DataFrame, labs: DataFrame, rules: HospitalRules = HOSPITAL_RULES
) -> DataFrame:
    """Return admissions with a valid baseline creatinine, adding ``baseline_scr`` and ``baseline_source``.

    The range check runs after the baseline is selected, so an implausible prior value drops the admission.
    """
    return (
        with_baseline_candidates(admissions, labs, rules)
        .filter(clinical.in_range("baseline_scr", rules.baseline_range))
        .selectExpr(
            *admissions.columns,
            "baseline_scr",
            "IF(prior_scr IS NULL, 'first', 'prior') AS baseline_source",
        )
    )


def with_demographics(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Add gender and age at admission, dropping admissions with no matching patient."""
    return join_lookup(admissions, patients, PATIENT_KEYS).select(
        "hadm_id",
        "subject_id",
        "admittime",
        clinical.age_at("admittime").alias("age"),
        "gender",
    )


def is_adult(rules: HospitalRules = HOSPITAL_RULES) -> Column:
    return col("age") >= rules.adult_age


def filter_end_stage_diagnoses(
    diagnoses: DataFrame, rules: HospitalRules = HOSPITAL_RULES
) -> DataFrame:
    """Return end-stage kidney disease diagnoses. Codes are matched exactly, regardless of ICD version."""
    return diagnoses.filter(col("icd_code").isin(*rules.end_stage_codes))


def exclude_end_stage_patients(
    df: DataFrame, diagnoses: DataFrame, rules: HospitalRules = HOSPITAL_RULES
) -> DataFrame:
    """Remove all rows for patients ever diagnosed with end-stage kidney disease."""
    return join_lookup(
        df,
        filter_end_stage_diagnoses(diagnoses, rules).select(*PATIENT_KEYS).distinct(),
        PATIENT_KEYS,
        "left_anti",
    )


def cohort(
    patients: DataFrame,
    admissions: DataFrame,
    diagnoses: DataFrame,
    labs: DataFrame,
    rules: HospitalRules = HOSPITAL_RULES,
) -> DataFrame:
    """Select adult admissions with a valid baseline creatinine and no end-stage kidney disease."""
    adults_df = with_demographics(
        admissions, exclude_end_stage_patients(patients, diagnoses, rules)
    ).filter(is_adult(rules))
    return with_baseline(adults_df, labs, rules).select(
        "hadm_id", "subject_id", "admittime", "age", "gender", "baseline_scr"
    )


def aggregate_creatinine_instants(
    labs: DataFrame, rules: HospitalRules = HOSPITAL_RULES
) -> DataFrame:
    """Aggregate masked inpatient creatinine per instant into ``n_rows``, the minimum ``low`` and the ``last`` result."""
    return (
        clean_labs(filter_creatinine_results(filter_inpatient_labs(labs), rules), rules)
        .groupBy(*INSTANT_KEYS)
        .agg(
            count("*").alias("n_rows"),
            F.min("valuenum").alias("low"),
            last_result().alias("last"),
        )
    )


def flag_creatinine_events(
    cohort_df: DataFrame, instants_df: DataFrame, rules: HospitalRules = HOSPITAL_RULES
) -> DataFrame:
    """Flag AKI events in the creatinine instants of ``cohort_df``.

    Adds the cohort's columns, ``recent_low``, ``curr_scr`` and ``aki_event``.
    """
    rolling_min_df = frames.with_trailing_aggregates(
        instants_df,
        ADMISSION_KEYS,
        "charttime",
        rules.rise_window,
        {"recent_low": frames.lowest("low")},
    )
    is_aki = clinical.has_creatinine_rise(
        col("recent_low"), rules.min_rise, rules.min_ratio
    )
    return (
        join_lookup(rolling_min_df, cohort_df, ADMISSION_KEYS)
        .withColumn("curr_scr", col("last.valuenum"))
        .withColumn("aki_event", clinical.flag(is_aki))
    )


def with_recent_aki(
    events_df: DataFrame, rules: HospitalRules = HOSPITAL_RULES
) -> DataFrame:
    """Add ``recent_aki`` (any event in the trailing label window) and ``next`` (the next instant's time and flag).

    A result's training label is the ``recent_aki`` of the next *result*: ``next.recent_aki`` for the last
    result of an instant, and the instant's own ``recent_aki`` for its other results. The label can therefore
    reflect current and past events; :func:`with_forward_labels` uses only future events.
    """
    recent_aki_df = frames.with_trailing_aggregates(
        events_df,
        ADMISSION_KEYS,
        "charttime",
        rules.label_window,
        {"recent_aki": frames.maximum("aki_event")},
        keep_blocks=True,
    )
    return with_next_row(
        recent_aki_df, ADMISSION_KEYS, "charttime", ["charttime", "recent_aki"], "next"
    )


def training_label(is_last_of_instant: Column) -> Column:
    """Derive a result's label from the columns added by :func:`with_recent_aki`."""
    return (
        when(is_last_of_instant, col("next.recent_aki"))
        .otherwise(col("recent_aki"))
        .alias(LABEL)
    )


def with_forward_labels(
    events_df: DataFrame, rules: HospitalRules = HOSPITAL_RULES
) -> DataFrame:
    """Add ``n_ahead``, ``forward_label`` and ``next_event_time`` over a strictly forward-looking label window."""
    return frames.with_leading_aggregates(
        events_df,
        ADMISSION_KEYS,
        "charttime",
        rules.label_window,
        {
            "n_ahead": frames.total("n_rows"),
            "forward_label": frames.maximum("aki_event"),
            "next_event_time": frames.lowest("IF(aki_event = 1, charttime, NULL)"),
        },
    )


def _is_feature_item(rules: HospitalRules) -> Column:
    return (
        lit(True)
        if rules.feature_items is None
        else col("itemid").isin(*rules.feature_items)
    )


def _feature_measures() -> dict[str, frames.Measure]:
    return {
        "feat_mean": frames.mean(),
        "feat_max": frames.maximum("high"),
        "feat_std": frames.std(),
    }


def select_feature_results(
    labs: DataFrame, rules: HospitalRules = HOSPITAL_RULES
) -> DataFrame:
    """Return the inpatient results used to compute features, with implausible creatinine masked."""
    return clean_labs(
        filter_inpatient_labs(labs).filter(_is_feature_item(rules)), rules
    )


def aggregate_lab_panels(
    labs: DataFrame, rules: HospitalRules = HOSPITAL_RULES
) -> DataFrame:
    """Aggregate results per instant into ``n_rows``, the ``last`` result and mergeable summary statistics."""
    return (
        select_feature_results(labs, rules)
        .groupBy(*INSTANT_KEYS)
        .agg(
            count("*").alias("n_rows"),
            last_result().alias("last"),
            *moment_agg_exprs("valuenum"),
        )
    )


def lab_features(labs: DataFrame, rules: HospitalRules = HOSPITAL_RULES) -> DataFrame:
    """Compute the mean, max, standard deviation and latest value over each instant's trailing feature window.

    All items are pooled unless restricted by ``rules.feature_items``, so ``curr_scr`` is the latest
    result of any item, not necessarily creatinine.
    """
    measures = _feature_measures()
    windowed_df = frames.with_trailing_aggregates(
        aggregate_lab_panels(labs, rules),
        ADMISSION_KEYS,
        "charttime",
        rules.feature_window,
        measures,
    )
    return windowed_df.select(
        *INSTANT_KEYS, *measures, col("last.valuenum").alias("curr_scr")
    )


def with_change_from_baseline(df: DataFrame) -> DataFrame:
    current = col("curr_scr")
    baseline = col("baseline_scr")
    return df.withColumns(
        {"scr_ratio": try_divide(current, baseline), "scr_delta": current - baseline}
    )


def select_patient_features(cohort_df: DataFrame) -> DataFrame:
    """Select the static features of each cohort admission: age, gender and baseline creatinine."""
    gender = clinical.flag(clinical.is_male()).alias("gender")
    return cohort_df.select(
        *ADMISSION_KEYS, *PATIENT_KEYS, "age", gender, "baseline_scr"
    )


def _aggregate_panels_and_creatinine(
    labs: DataFrame, rules: HospitalRules
) -> DataFrame:
    """Aggregate feature items and creatinine per instant in a single pass over the results."""
    item_flags = {
        "is_feature": _is_feature_item(rules),
        "is_creatinine": clinical.is_item([rules.creatinine]),
    }
    return (
        clean_labs(filter_inpatient_labs(labs), rules)
        .withColumns(item_flags)
        .filter("is_feature OR is_creatinine")
        .groupBy(*INSTANT_KEYS)
        .agg(
            *moment_agg_exprs("IF(is_feature, valuenum, NULL)"),
            last_result("is_feature")["valuenum"].alias("last_feature"),
            count_if("is_creatinine").alias("n_creatinine"),
            expr("min(IF(is_creatinine, valuenum, NULL)) AS low_creatinine"),
            last_result("is_creatinine")["valuenum"].alias("curr_scr"),
        )
    )


def build_cohort_samples(
    cohort_df: DataFrame, labs: DataFrame, rules: HospitalRules = HOSPITAL_RULES
) -> DataFrame:
    """Build one labelled sample per lab result for the admissions in ``cohort_df``.

    A sample takes the label of the first creatinine result at or after it, i.e. the ``recent_aki`` of the second.
    Unlabelled samples are dropped. Features, events and labels share a single shuffle of the cohort's instants.
    """
    instants_df = join_lookup(
        _aggregate_panels_and_creatinine(labs, rules),
        select_patient_features(cohort_df),
        ADMISSION_KEYS,
    )
    max_lookback = max(rules.feature_window, rules.rise_window + rules.label_window)
    df = assign_overlapping_spans(
        instants_df,
        ADMISSION_KEYS,
        "charttime",
        max_lookback,
        estimate_window_partitions(labs),
    )
    span_keys = [*ADMISSION_KEYS, SPAN]
    df = frames.with_trailing_aggregates(
        df, span_keys, "charttime", rules.feature_window, _feature_measures()
    )
    df = frames.with_trailing_aggregates(
        df,
        span_keys,
        "charttime",
        rules.rise_window,
        {"recent_low": frames.lowest("low_creatinine")},
    )

    is_aki = clinical.has_creatinine_rise(
        col("recent_low"), rules.min_rise, rules.min_ratio
    )
    last_aki_time = F.max(when(is_aki, col("charttime"))).over(
        Window.partitionBy(*span_keys).orderBy("charttime")
    )
    recent_aki = clinical.flag(
        last_aki_time > col("charttime") - interval(rules.label_window)
    )
    df = spans_to_blocks(
        df.withColumn("recent_aki", when(col("n_creatinine") > 0, recent_aki))
    )
    labelled_df = (
        with_second_non_null(
            df,
            ADMISSION_KEYS,
            "charttime",
            "recent_aki",
            is_double="n_creatinine > 1",
            name=LABEL,
        )
        .filter(col(LABEL).isNotNull())
        .withColumn("curr_scr", col("last_feature"))
    )
    return with_change_from_baseline(
        join_instants_to_results(select_feature_results(labs, rules), labelled_df)
    ).select(*SAMPLE_COLUMNS)


def samples(
    patients: DataFrame,
    admissions: DataFrame,
    diagnoses: DataFrame,
    labs: DataFrame,
    rules: HospitalRules = HOSPITAL_RULES,
) -> DataFrame:
    """Build the full hospital dataset from its four source tables."""
    return build_cohort_samples(
        cohort(patients, admissions, diagnoses, labs, rules), labs, rules
    )
