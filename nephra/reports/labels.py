"""Audit of the mostly backward-looking training labels against observed future outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lead, lit, when

from nephra.functions.clinical import flag
from nephra.functions.clock import interval
from nephra.operators import hourly
from nephra.operators.hourly import HOUR_NO
from nephra.plans import hospital, icu
from nephra.rules import HOSPITAL_RULES, ICU_RULES, LABEL, HospitalRules, IcuRules


def audit_hospital_labels(
    events: DataFrame, rules: HospitalRules = HOSPITAL_RULES
) -> DataFrame:
    """Audit the labels of the creatinine results aggregated in the output of ``hospital.flag_creatinine_events``."""
    instants = hospital.with_recent_aki(
        hospital.with_forward_labels(events, rules), rules
    )
    # The last result at a timestamp is labelled from the next timestamp; earlier tied results use their own.
    is_last = col("is_last")
    has_long_gap = col("next.charttime") > col("charttime") + interval(
        rules.label_window
    )
    results = instants.withColumn("is_last", explode(lit([True, False]))).select(
        hospital.training_label(is_last),
        "forward_label",
        "recent_aki",
        when(is_last, 1).otherwise(col("n_rows") - 1).alias("n"),
        flag(is_last & has_long_gap).alias("long_gap"),
    )
    return _audit_labels("hosp", results.filter("n > 0"))


def audit_icu_labels(rates: DataFrame, rules: IcuRules = ICU_RULES) -> DataFrame:
    """Audit the labels of the observed hours returned by ``icu.compute_urine_rates``."""
    hours_to_next = lead(HOUR_NO).over(hourly.in_order(icu.STAY_KEY)) - col(HOUR_NO)
    labelled_df = icu.with_labels(icu.with_oliguria(rates, rules), rules).withColumns(
        {
            "forward_label": icu.max_event_in_horizon(rules),
            "n": lit(1),
            "long_gap": flag(hours_to_next > rules.label_hours),
        }
    )
    return _audit_labels("icu", labelled_df)


def _audit_labels(dataset_name: str, labelled_df: DataFrame) -> DataFrame:
    outcome = expr(
        "CASE forward_label WHEN 1 THEN 'event' WHEN 0 THEN 'no_event' ELSE 'unobserved' END"
    )
    return (
        labelled_df.filter(col(LABEL).isNotNull())
        .groupBy(lit(dataset_name).alias("dataset"), LABEL, outcome.alias("next_24h"))
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(col("n") * col("recent_aki")).alias("n_already_injured"),
            F.sum(col("n") * col("long_gap")).alias("n_long_gap"),
        )
    )
