"""Tests for the model queries on the sample tables: completeness, no leakage between splits, and held-out AUROC."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from nephra import cli
from nephra.learning import queries
from nephra.learning.boosting import TreeParams
from nephra.learning.fitting import TrainingConfig
from nephra.plans import icu, sql
from nephra.rules import LABEL
from tests.support import assert_same_rows, pairwise_auroc, run_sql

ICU_SAMPLE_COLUMNS = ["stay_id", "charttime", "subject_id", LABEL]
SHORT_RECIPE = TrainingConfig(3, TreeParams(learning_rate=0.3, max_depth=5))


def compute_auroc(scored, condition: str) -> float:
    rows = scored.query(condition)
    return pairwise_auroc(rows[LABEL], rows.probability)


@pytest.fixture(scope="module")
def icu_samples(data_dir):
    return run_sql(sql.ICU_SAMPLES, data_dir)


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    return queries.boosted_trees_fit(spark, data_dir, recipe=SHORT_RECIPE).toArrow()


def test_boosted_trees_score_every_sample_and_generalise(fitted, icu_samples):
    assert_same_rows(
        fitted.select(ICU_SAMPLE_COLUMNS), icu_samples.select(ICU_SAMPLE_COLUMNS)
    )
    scored = fitted.to_pandas()
    assert scored.probability.between(0, 1).all()
    assert compute_auroc(scored, "split == 'train'") > 0.9
    assert compute_auroc(scored, "split != 'train'") > 0.75


def test_checkpoints_score_all_samples_and_last_matches_final_model(
    spark, data_dir, fitted
):
    scores = queries.checkpoint_scores(spark, data_dir, recipe=SHORT_RECIPE, every=1)
    assert dict(scores.groupBy("n_trees").count().collect()) == dict.fromkeys(
        (1, 2, 3), fitted.num_rows
    )
    assert_same_rows(scores.where("n_trees = 3").drop("n_trees"), fitted)


def test_resumed_fit_scores_match_final_model(spark, data_dir, fitted):
    scores = queries.refit_resume(
        spark, data_dir, recipe=SHORT_RECIPE, every=2
    ).toArrow()
    assert_same_rows(scores.select(fitted.column_names), fitted)
    assert scores["probability"].equals(scores["unbroken_probability"])
    assert [
        scores[name].unique().to_pylist() for name in ("resumed_from", "n_trees")
    ] == [[2], [3]]


def test_reloaded_hospital_model_produces_identical_scores(spark, data_dir):
    scored = queries.saved_model_scoring(
        spark, data_dir, recipe=SHORT_RECIPE
    ).toPandas()
    assert sorted(scored.labevent_id) == sorted(
        run_sql(sql.HOSPITAL_SAMPLES, data_dir)["labevent_id"].to_pylist()
    )
    assert (scored.probability == scored.fitted_probability).all()
    assert (scored.predicted == (scored.probability >= 0.54)).all()
    assert compute_auroc(scored, "split != 'train'") > 0.6


def test_tune_and_test_labels_do_not_leak_into_predictions(
    spark, data_dir, fitted, monkeypatch
):
    samples = queries.load_split_samples(spark, data_dir, "icu")
    flipped = samples.withColumn(
        LABEL, expr(f"IF(split = 'train', {LABEL}, 1 - {LABEL})")
    )
    monkeypatch.setattr(queries, "load_split_samples", lambda *_: flipped)
    assert_same_rows(
        queries.boosted_trees_fit(spark, data_dir, recipe=SHORT_RECIPE).drop(LABEL),
        fitted.drop_columns(LABEL),
    )


def test_tree_table_totals_match_sample_counts(spark, tiny_dir, tmp_path):
    options = f"--dataset hosp --rounds 2 --max-depth 3 --output-dir {tmp_path}/nodes"
    cli.main(["query", "model_tree_table", tiny_dir, *options.split()])
    nodes = pd.read_parquet(tmp_path / "nodes")
    labels = run_sql(sql.HOSPITAL_SAMPLES, tiny_dir)[LABEL].to_numpy()
    size_columns = ["n_rows", "n_positive", "cover"]
    roots = (
        nodes[nodes.node_no == 1]
        .set_index(["setting", "tree_no"])[size_columns]
        .sort_index()
    )
    assert len(roots) == 8 and nodes.node_no.max() < 16
    assert set(zip(roots.n_rows, roots.n_positive)) == {(len(labels), labels.sum())}
    assert (
        nodes[nodes.leaf_value.notna()]
        .groupby(["setting", "tree_no"])[size_columns]
        .sum()
        .equals(roots)
    )


def test_feature_contributions_reconstruct_scores(spark, data_dir, fitted):
    explanations = queries.score_explanations(
        spark, data_dir, recipe=SHORT_RECIPE
    ).groupBy("stay_id", "charttime")
    reconstructed = explanations.agg(
        expr("1 / (1 + exp(-max(base_log_odds) - sum(contribution))) AS probability")
    )
    assert_same_rows(reconstructed, fitted.select(reconstructed.columns))
