"""Daily worklists for ward rounds: admissions ranked by kidney injury risk as of each midnight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from nephra.evaluation.scores import with_decision
from nephra.learning.model import BoostedModel
from nephra.operators.blocks import (
    RunningAggregate,
    assign_range_blocks,
    with_running_aggregates,
)
from nephra.operators.joins import join_lookup
from nephra.plans import as_known, hospital
from nephra.rules import HOSPITAL_RULES, HospitalRules


def build_daily_worklists(
    model: BoostedModel,
    cohort: DataFrame,
    labs: DataFrame,
    rules: HospitalRules = HOSPITAL_RULES,
) -> DataFrame:
    """Score and rank the admissions in ``cohort`` at each midnight, using only the labs stored by that time.

    An admission is included whenever it has a known result in the feature window. No label is required. Ties
    in probability are broken by ``hadm_id``.
    """
    features = join_lookup(
        as_known.compute_midnight_features(labs, rules),
        hospital.select_patient_features(cohort),
        hospital.ADMISSION_KEYS,
    )
    scored_df = with_decision(model.score(hospital.with_change_from_baseline(features)))
    order_cols = ["falling_risk", "hadm_id"]
    sortable_df = scored_df.withColumns(
        {"falling_risk": -col("probability"), "one": lit(1)}
    )
    blocked_df = assign_range_blocks(sortable_df, ["list_time", *order_cols])
    return with_running_aggregates(
        blocked_df,
        ["list_time"],
        order_cols,
        {"risk_rank": RunningAggregate("sum", "one")},
    ).select(
        "list_time",
        "hadm_id",
        "subject_id",
        "last_labevent_id",
        "n_known",
        *hospital.LAB_FEATURES,
        *hospital.PATIENT_FEATURES,
        "probability",
        "predicted",
        "risk_rank",
    )
