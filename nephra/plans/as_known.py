"""Point-in-time correct lab features.

A result is measured at ``charttime`` but only becomes available at ``storetime``, sometimes days later. The
standard features ignore this delay and so leak future results. Here a result is valid from when it was stored
until it leaves the feature window, and a result without a ``storetime`` is never valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least, struct

from nephra.functions.clock import (
    DAY,
    MICROSECOND,
    interval,
    time_bucket_start,
    to_time_bucket,
)
from nephra.functions.moments import Moments, moment_agg_exprs
from nephra.operators import frames
from nephra.plans import hospital
from nephra.plans.hospital import ADMISSION_KEYS, INSTANT_KEYS
from nephra.rules import HOSPITAL_RULES, HospitalRules
from nephra.session import checkpoint


def _build_validity_intervals(labs: DataFrame, rules: HospitalRules) -> DataFrame:
    """Aggregate results by instant and validity interval [``opens``, ``closes``), which may be empty."""
    valid_to = col("charttime") + interval(rules.feature_window)
    valid_from = least(greatest("charttime", coalesce("storetime", valid_to)), valid_to)
    last_result = struct("charttime", hospital.last_result().alias("result"))
    return (
        hospital.select_feature_results(labs, rules)
        .groupBy(*INSTANT_KEYS, valid_from.alias("opens"))
        .agg(
            valid_to.alias("closes"),
            count("*").alias("n_known"),
            last_result.alias("last"),
            *moment_agg_exprs("valuenum"),
        )
    )


def _pooled_features() -> list[Column]:
    pooled = Moments.pool()
    return [
        F.sum("n_known").alias("n_known"),
        expr(pooled.mean).alias("feat_mean"),
        expr(pooled.high).alias("feat_max"),
        expr(pooled.std).alias("feat_std"),
        F.max("last")["result"]["valuenum"].alias("curr_scr"),
        F.max("last")["result"]["labevent_id"].alias("last_labevent_id"),
    ]


def lab_features(labs: DataFrame, rules: HospitalRules = HOSPITAL_RULES) -> DataFrame:
    """Compute per-instant features from the ``n_known`` available results in the window, and count pending ones."""
    validity_df = checkpoint(_build_validity_intervals(labs, rules))
    charted_df = validity_df.groupBy(*INSTANT_KEYS, "closes").agg(
        F.sum("n_known").alias("n_charted")
    )
    intervals_df = validity_df.drop("charttime").unionByName(
        charted_df.withColumnRenamed("charttime", "opens"), allowMissingColumns=True
    )
    count_measures = {name: frames.total(name) for name in ("n_known", "n_charted")}
    measures = {**count_measures, "last": frames.maximum("last"), **frames.summary()}
    return (
        frames.aggregate_covering_intervals(
            charted_df.select(*INSTANT_KEYS),
            intervals_df,
            ADMISSION_KEYS,
            "charttime",
            rules.feature_window,
            measures,
        )
        .groupBy(*INSTANT_KEYS)
        .agg(
            *_pooled_features(),
            (F.sum("n_charted") - F.sum("n_known")).alias("n_pending"),
        )
    )


def compute_midnight_features(
    labs: DataFrame, rules: HospitalRules = HOSPITAL_RULES
) -> DataFrame:
    """Compute each admission's features at every midnight (``list_time``) at which it has a valid result."""
    micros_per_day = DAY // MICROSECOND
    ceil_bounds = {
        bound: to_time_bucket(bound) + (micros_per_day - 1)
        for bound in ("opens", "closes")
    }
    return (
        _build_validity_intervals(labs, rules)
        .withColumns(ceil_bounds)
        .filter(f"opens div {micros_per_day} < closes div {micros_per_day}")
        .withColumn(
            "day_no",
            expr(
                f"explode(sequence(opens div {micros_per_day}, closes div {micros_per_day} - 1))"
            ),
        )
        .groupBy(time_bucket_start("day_no", DAY).alias("list_time"), *ADMISSION_KEYS)
        .agg(*_pooled_features())
    )
