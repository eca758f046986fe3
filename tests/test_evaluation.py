from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from nephra.evaluation import (
    bootstrap,
    calibration,
    decisions,
    queries,
    ranking,
    sql,
    suppression,
)
from nephra.evaluation.scores import score_counts
from nephra.sources.tables import SCHEMAS
from tests.support import assert_same_rows, at, pairwise_auroc, collect_rows, run_sql

SCORES = [
    (1, 0.9),
    (0, 0.8),
    (1, 0.8),
    (1, 0.54),
    (0, 0.5),
    (0, 0.3),
    (1, 0.3),
    (0, 0.1),
]


def test_metrics_match_hand_computed_values(spark):
    scores = spark.createDataFrame(
        [("m", *row) for row in SCORES], "model string, outcome int, probability double"
    )
    metrics = ranking.compute_ranking_metrics(
        score_counts(scores, ["model"]), ["model"]
    ).first()
    assert metrics.auroc == 0.75
    assert metrics.average_precision == pytest.approx((1 + 2 / 3 + 3 / 4 + 4 / 7) / 4)
    assert decisions.compute_confusion_matrix(scores, ["model"]).first() == (
        "m",
        3,
        1,
        1,
        3,
        0,
    )


def test_net_benefit_matches_hand_computed_values(spark):
    scores = spark.createDataFrame(
        [("m", *row) for row in SCORES], "model string, outcome int, probability double"
    )
    curve = decisions.net_benefit(
        decisions.sweep_thresholds(
            scores.selectExpr("*", "1 AS subject_id"), ["model"]
        ),
        ["model"],
    )
    assert collect_rows(
        curve.where("threshold_pct IN (20, 52)"), *curve.columns[1:]
    ) == [
        (20, round((4 - 3 / 4) / 8, 6), (4 - 4 / 4) / 8, True),
        (52, round((3 - 52 / 48) / 8, 6), round((4 - 4 * 52 / 48) / 8, 6), True),
    ]
    assert not curve.where("threshold_pct = 75").first().is_useful


def test_suppressed_triggers_do_not_extend_suppression_window(spark):
    score_log = [
        (0, 0.6, 0),
        (23, 0.9, None),
        (23, 0.7, 1),
        (24, 0.54, None),
        (30, 0.5, 1),
        (47, 0.8, None),
        (49, 1.0, 0),
    ]
    rows = [
        ("m", 1, 1, at(hours), probability, outcome)
        for hours, probability, outcome in score_log
    ]
    alerts = suppression.replay_alerts(
        spark.createDataFrame(rows, SCHEMAS["risk_scores"])
    )
    expected = [
        (1, at(0), 1, 0.9, True),
        (2, at(24), 1, 0.8, None),
        (3, at(49), 0, 1.0, False),
    ]
    assert collect_rows(alerts, *alerts.columns[2:]) == expected


def test_classification_report_handles_large_counts(spark):
    confusion_matrix = spark.createDataFrame(
        [(6_088_002, 1_865_022, 716_111, 902_788)], list(decisions.CONFUSION_COLUMNS)
    )
    report_rows = decisions.build_classification_report(confusion_matrix, []).collect()
    assert {
        row.report_line: tuple(round(score, 4) for score in row[1:4])
        for row in report_rows
    } == {
        "no_aki": (0.8948, 0.7655, 0.8251),
        "aki": (0.3262, 0.5577, 0.4116),
        "macro_avg": (0.6105, 0.6616, 0.6183),
        "weighted_avg": (0.7986, 0.7303, 0.7552),
    }


def test_auroc_handles_pair_counts_beyond_64_bits(spark):
    rows = [("m", 0.9, 3 * 10**12, 10**12), ("m", 0.1, 10**12, 3 * 10**12)]
    counts = spark.createDataFrame(
        rows, "model string, probability double, positives bigint, negatives bigint"
    )
    assert ranking.compute_ranking_metrics(
        counts, ["model"]
    ).first().auroc == pytest.approx(0.75)


def assert_auroc_within_bounds(row, exact_auroc):
    if exact_auroc is None:
        assert row.approx_auroc is row.auroc_low is row.auroc_high is None
    else:
        assert (
            0
            <= row.auroc_low
            <= min(exact_auroc, row.approx_auroc)
            <= max(exact_auroc, row.approx_auroc)
            <= row.auroc_high
            <= 1
        )
        assert row.auroc_high - row.auroc_low <= 0.005


@pytest.mark.parametrize("folder", ["awkward_dir", "data_dir"])
def test_approximate_auroc_bounds_contain_exact_value(spark, request, folder):
    folder = request.getfixturevalue(folder)
    scores = run_sql(sql.EVALUABLE_SCORES, folder).to_pandas()
    years = scores.scored_at.dt.year.astype(str)
    groups = pd.concat(
        [scores.assign(score_year=years), scores.assign(score_year="all")]
    ).groupby(["model_name", "score_year"])
    rows = queries.auroc_approx(spark, folder).collect()
    assert len(rows) == len(groups)
    for row in rows:
        group = groups.get_group(row[:2])
        assert (row.n_positive, row.n_negative) == (
            group.outcome.sum(),
            (1 - group.outcome).sum(),
        )
        assert_auroc_within_bounds(
            row, pairwise_auroc(group.outcome, group.probability)
        )


def test_approximate_auroc_bounds_stay_tight_when_scores_fall_in_one_bin(spark):
    scores = spark.range(600).selectExpr(
        "IF(id % 2 = 0, 'crowded', 'spread') AS model",
        "IF(id % 2 = 0, 0.3D + id * 1e-12, id / 600) AS probability",
        "int(id > 400 OR id % 7 = 0) AS outcome",
    )
    exact_aurocs = {
        model: pairwise_auroc(rows.outcome, rows.probability)
        for model, rows in scores.toPandas().groupby("model")
    }
    rows = ranking.estimate_auroc_with_bounds(scores, ["model"]).collect()
    assert len(rows) == 2
    for row in rows:
        assert_auroc_within_bounds(row, exact_aurocs[row.model])


@pytest.mark.parametrize("decimals", [1, 6])
def test_bootstrap_interval_matches_brute_force_patient_resampling(spark, decimals):
    rng = np.random.default_rng(1)
    patients = np.repeat(np.arange(120), rng.integers(1, 25, 120))
    outcomes = (patients % 3 == 0).astype("int32")
    margins = (
        outcomes + rng.normal(size=120)[patients] + rng.normal(size=len(patients)) / 4
    )
    probabilities = np.round(1 / (1 + np.exp(-margins)), decimals)
    indices_by_patient = [np.flatnonzero(patients == patient) for patient in range(120)]
    resamples = (
        np.concatenate([indices_by_patient[p] for p in rng.integers(120, size=120)])
        for _ in range(3000)
    )
    low, high = np.percentile(
        [
            pairwise_auroc(outcomes[indices], probabilities[indices])
            for indices in resamples
        ],
        [2.5, 97.5],
    )

    scores_pdf = pd.DataFrame(
        dict(
            model="m", subject_id=patients, outcome=outcomes, probability=probabilities
        )
    )
    interval = bootstrap.auroc_interval(
        spark.createDataFrame(scores_pdf), ["model"]
    ).first()
    assert interval.n_patients == 120
    assert interval.auroc == pytest.approx(
        pairwise_auroc(outcomes, probabilities), abs=1e-12
    )
    assert (interval.ci_low, interval.ci_high) == pytest.approx(
        (low, high), abs=(high - low) / 8
    )
    assert (
        bootstrap.auroc_interval(
            spark.createDataFrame(scores_pdf[::-1]).repartition(3), ["model"]
        ).first()
        == interval
    )


def test_bootstrap_skips_models_with_one_class(spark, awkward_dir):
    intervals = queries.auroc_bootstrap_interval(spark, awkward_dir).where(
        "0 <= ci_low AND ci_low <= ci_high"
    )
    expected = run_sql(
        f"SELECT model_name, auroc FROM ({sql.RANKING_METRICS}) WHERE auroc IS NOT NULL",
        awkward_dir,
    )
    assert_same_rows(intervals.select("model_name", "auroc"), expected)


@pytest.mark.parametrize("blocks_per_merge", [2, 64])
def test_calibration_matches_isotonic_min_max_formula(
    spark, awkward_dir, monkeypatch, blocks_per_merge
):
    monkeypatch.setattr(calibration, "_BLOCKS_PER_MERGE", blocks_per_merge)
    calibrated = queries.score_calibration(spark, awkward_dir).toArrow()
    counts_sql = f"""SELECT model_name, probability, count(*) AS n_rows, sum(outcome)::BIGINT AS n_positive
                 FROM ({sql.EVALUABLE_SCORES}) GROUP BY ALL"""
    assert_same_rows(
        calibrated.drop_columns("calibrated"), run_sql(counts_sql, awkward_dir)
    )
    for _, curve in (
        calibrated.to_pandas().sort_values("probability").groupby("model_name")
    ):
        cum_rows, cum_positives = (
            np.concatenate([[0], curve[name].cumsum()])
            for name in ("n_rows", "n_positive")
        )
        for i, value in enumerate(curve.calibrated):
            positive_rates = (
                cum_positives[None, i + 1 :] - cum_positives[: i + 1, None]
            ) / (cum_rows[None, i + 1 :] - cum_rows[: i + 1, None])
            assert value == pytest.approx(positive_rates.min(axis=1).max())
