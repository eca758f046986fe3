"""Tests for gradient boosting on synthetic samples with a known signal."""

from __future__ import annotations

import itertools
import random
import statistics
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import array, expr

from nephra.learning import boosting, explanation, queries
from nephra.learning.boosting import Booster, TreeParams
from nephra.learning.fitting import (
    CheckpointedFit,
    TrainingConfig,
    ValidationConfig,
    fit,
    evaluate_stages,
)
from nephra.learning.matrix import (
    aggregate_duplicate_samples,
    training_set,
    build_weighted_matrix,
)
from nephra.learning.model import BoostedModel
from nephra.rules import LABEL
from tests.support import reference_average_precision, pairwise_auroc, collect_rows

SHALLOW_PARAMS = TreeParams(learning_rate=0.3, max_depth=3)
SUBSAMPLING_PARAMS = replace(SHALLOW_PARAMS, subsample=0.8, colsample_bytree=0.7)


def generate_synthetic_samples(spark, start_id: int, count: int):
    """Generate samples whose risk increases with ``signal`` and when ``gappy`` is null; ``noise`` is uninformative."""

    def uniform_expr(salt: int) -> str:
        return f"(pmod(xxhash64(id, {salt}), 1000) / 1000D)"

    return spark.range(start_id, start_id + count, numPartitions=2).selectExpr(
        "id div 10 AS subject_id",
        f"{uniform_expr(1)} AS signal",
        f"IF({uniform_expr(2)} < 0.2, NULL, {uniform_expr(3)}) AS gappy",
        f"{uniform_expr(4)} AS noise",
        f"int(signal + IF(gappy IS NULL, 0.3, 0) + {uniform_expr(5)} / 2 > 1.1) AS {LABEL}",
    )


@pytest.fixture(scope="module")
def samples(spark):
    return generate_synthetic_samples(spark, 0, 2000)


@pytest.fixture(scope="module")
def held_out(spark):
    return generate_synthetic_samples(spark, 10_000, 600)


@pytest.fixture(scope="module")
def train(samples):
    with training_set(samples) as prepared:
        yield prepared


@pytest.fixture(scope="module")
def model(train):
    return fit(train, SHALLOW_PARAMS, 4).model


def test_model_learns_signal_and_informative_missingness(model, held_out):
    scored = model.score(held_out).toPandas()
    assert pairwise_auroc(scored[LABEL], scored.probability) > 0.9
    assert (
        scored.probability[scored.gappy.isna()].mean()
        > scored.probability[scored.gappy.notna()].mean() + 0.1
    )


def test_weighted_loss_decreases_every_round(model, train, samples):
    loss = expr(
        f"-sum(IF({LABEL} = 1, {train.positive_weight} * ln(probability), ln(1 - probability))) AS loss"
    )
    losses = [
        loss
        for _, loss in sorted(
            model.score_stages(samples, range(5)).groupBy("n_trees").agg(loss).collect()
        )
    ]
    assert losses[0] == pytest.approx(2 * train.negatives * np.log(2))
    assert all(np.diff(losses) < 0)


def test_leaf_value_is_newton_step_of_weighted_loss(spark):
    rows = [(0.0, 0)] * 70 + [(0.0, 1)] * 5 + [(1.0, 0)] * 10 + [(1.0, 1)] * 15
    (tree,) = (
        TrainingConfig(1, TreeParams(learning_rate=0.5))
        .fit(spark.createDataFrame(rows, ["x", LABEL]))
        .trees
    )
    weighted_positive_rates = np.array([4 * 5 / (4 * 5 + 70), 4 * 15 / (4 * 15 + 10)])
    newton_steps = 0.5 * (weighted_positive_rates - 0.5) / 0.25
    assert tree.predict(np.array([[0.0], [1.0]])) == pytest.approx(
        newton_steps, abs=0.002
    )


def test_converted_tree_matches_mllib_predictions(train):
    inputs = [
        boosting._BinnedFeature(*pair) for pair in [(0, True), (1, True), (1, False)]
    ]
    vectors = train.rows.withColumn(
        "features", array_to_vector(array(*(expr(i.sql(train.bins)) for i in inputs)))
    )
    mllib_tree = DecisionTreeRegressor(labelCol="positives", maxDepth=9).fit(vectors)
    converted = boosting._convert_mllib_tree(
        mllib_tree, vectors.count(), inputs, train.bins, TreeParams(learning_rate=1.0)
    )
    expected = (
        mllib_tree.transform(vectors).select("signal", "gappy", "prediction").toPandas()
    )
    leaves = converted.leaves(expected[["signal", "gappy"]].to_numpy())
    assert [converted.value[leaf] for leaf in leaves] == list(expected.prediction)
    assert all(
        converted.cover[leaf] == count
        for leaf, count in zip(*np.unique(leaves, return_counts=True))
    )


def test_gamma_min_child_weight_and_max_bins_constrain_splits(samples):
    def fit_node_table(max_bins: int = 256, **params):
        fitted = TrainingConfig(2, TreeParams(max_depth=7, **params), max_bins).fit(
            samples
        )
        return explanation.build_node_table(fitted, samples).toPandas()

    baseline = fit_node_table()
    high_gamma = fit_node_table(gamma=5.0)
    high_child_weight = fit_node_table(min_child_weight=10)
    few_bins = fit_node_table(max_bins=4)
    assert baseline.gain.min() < 5 <= high_gamma.gain.min()
    assert 1 <= baseline.cover.min() < 10 <= high_child_weight.cover.min()
    assert (
        few_bins.groupby("feature").threshold.nunique().max()
        < 4
        < baseline.groupby("feature").threshold.nunique().min()
    )


def test_contributions_match_brute_force_shapley_values(model, samples):
    background = samples.select(*model.features).toPandas().to_numpy(float)

    def evaluate_coalition(tree, sample, coalition, node=0, rows=background) -> float:
        if tree.is_leaf(node):
            return tree.value[node]
        values = np.append(rows[:, tree.feature[node]], sample[tree.feature[node]])
        goes_left = np.where(
            np.isnan(values), tree.missing_left[node], values <= tree.threshold[node]
        )
        left_weight = (
            goes_left[-1] if tree.feature[node] in coalition else goes_left[:-1].mean()
        )
        branches = (
            (left_weight, tree.left[node], goes_left[:-1]),
            (1 - left_weight, tree.right[node], ~goes_left[:-1]),
        )
        return sum(
            weight * evaluate_coalition(tree, sample, coalition, child, rows[mask])
            for weight, child, mask in branches
        )

    explanations = explanation.explain(
        model, samples, samples.where("subject_id = 0")
    ).toPandas()
    assert explanations.gappy.isna().any()
    for _, rows in explanations.groupby("noise"):
        sample, expected = rows[list(model.features)].to_numpy(float)[0], np.zeros(3)
        for permutation in itertools.permutations(range(3)):
            coalition_values = [
                sum(
                    evaluate_coalition(tree, sample, permutation[:n])
                    for tree in model.trees
                )
                for n in range(4)
            ]
            expected[list(permutation)] += np.diff(coalition_values) / 6
        assert list(rows.contribution) == pytest.approx(list(expected), abs=1e-12)
        assert list(rows.base_log_odds) == pytest.approx([coalition_values[0]] * 3)


def test_fit_is_independent_of_row_order(model, samples):
    assert TrainingConfig(2, SHALLOW_PARAMS).fit(
        samples.orderBy("noise").repartition(3)
    ) == model.first(2)


def test_nan_and_infinity_are_treated_as_missing(model, samples):
    non_finite_samples = samples.withColumn(
        "gappy", expr("coalesce(gappy, double(IF(noise < 0.5, 'NaN', 'Infinity')))")
    )
    assert TrainingConfig(2, SHALLOW_PARAMS).fit(non_finite_samples) == model.first(2)
    assert collect_rows(model.score(non_finite_samples), "probability") == collect_rows(
        model.score(samples), "probability"
    )


def test_only_train_positives_are_weighted(spark):
    rows = [
        (1, None, 1, "train"),
        (2, 2.0, 0, "train"),
        (3, 3.0, 0, "train"),
        (4, 4.0, 1, "tune"),
    ]
    matrix = build_weighted_matrix(
        spark.createDataFrame(
            rows, f"subject_id int, x double, {LABEL} int, split string"
        )
    )
    expected = [(1, [None], 2.0), (2, [2.0], 1.0), (3, [3.0], 1.0), (4, [4.0], 1.0)]
    assert collect_rows(matrix, "subject_id", "features", "sample_weight") == expected


def test_saved_model_resolves_features_by_name(spark, tmp_path, model, held_out):
    path = str(tmp_path / "model.json")
    model.save(spark, path)
    loaded = BoostedModel.load(spark, path)
    assert loaded == model
    reordered = model.score(held_out, "before").select(
        "before", *reversed(held_out.columns)
    )
    assert loaded.score(reordered).where("NOT before <=> probability").isEmpty()
    with pytest.raises(ValueError, match="gappy"):
        loaded.score(held_out.drop("gappy"))
    with pytest.raises(FileNotFoundError):
        BoostedModel.load(spark, str(tmp_path / "other.json"))


@pytest.mark.parametrize("n_rows", [600, float("inf")])
def test_stage_metrics_match_truncated_model(model, held_out, monkeypatch, n_rows):
    monkeypatch.setattr("nephra.learning.fitting._STAGES_PER_PASS", 2)
    stage_metrics = evaluate_stages(
        model,
        aggregate_duplicate_samples(held_out, model.features),
        [1, 3, 4],
        n_rows=n_rows,
    ).collect()
    assert sorted(row.n_trees for row in stage_metrics) == [1, 3, 4]
    for row in stage_metrics:
        scored = model.first(row.n_trees).score(held_out).toPandas()
        assert row.auroc == pytest.approx(
            pairwise_auroc(scored[LABEL], scored.probability)
        )
        assert row.average_precision == pytest.approx(
            reference_average_precision(scored[LABEL], scored.probability)
        )


def test_resumed_fit_matches_uninterrupted_fit(tmp_path, train, samples, monkeypatch):
    uninterrupted_model = fit(train, SUBSAMPLING_PARAMS, 5).model
    interrupted_fit = CheckpointedFit(
        train, SUBSAMPLING_PARAMS, str(tmp_path), max_rounds=5, every=2
    )
    next(interrupted_fit.steps())
    # Write a truncated checkpoint to simulate an interrupted write.
    Path(interrupted_fit.path(4)).write_text(
        Path(interrupted_fit.path(2)).read_text()[:-20]
    )

    fitted_rounds = []
    original_next_tree = Booster._next_tree
    monkeypatch.setattr(
        Booster,
        "_next_tree",
        lambda self: fitted_rounds.append(len(self._trees)) or original_next_tree(self),
    )
    monkeypatch.setattr(boosting, "_ROUNDS_PER_REBASE", 2)
    with training_set(samples) as rebuilt_train:
        assert (
            replace(interrupted_fit, train=rebuilt_train).run().model
            == uninterrupted_model
        )
    assert fitted_rounds == [2, 3, 4]
    assert BoostedModel.load(
        samples.sparkSession, interrupted_fit.path(4)
    ) == uninterrupted_model.first(4)
    assert replace(interrupted_fit, params=TreeParams()).latest().rounds == 0


@pytest.mark.parametrize(
    ("curve", "best_round", "rounds"),
    [([0.5, 0.6, 0.6, 0.4, 0.9], 1, 4), ([0.1, 0.0, 0.2, 0.1, 0.3], 4, 5)],
)
def test_early_stopping_counts_patience_from_first_best_round(
    train, model, monkeypatch, curve, best_round, rounds
):
    monkeypatch.setattr(Booster, "_next_tree", lambda self: model.trees[0])
    monkeypatch.setattr(
        ValidationConfig,
        "scores",
        lambda self, ensemble, first: tuple(curve[first : len(ensemble.trees)]),
    )
    fitted = fit(
        train,
        SUBSAMPLING_PARAMS,
        len(curve),
        validation=ValidationConfig(train.rows, patience=2),
    )
    assert (fitted.model.best_round, fitted.rounds, fitted.tune_curve) == (
        best_round,
        rounds,
        tuple(curve[:rounds]),
    )


def reference_trial_results(curves, patience: int) -> list[tuple]:
    """Return the expected (state, last round, value) of each trial in a study under early stopping and median pruning."""
    completed_curves, results = [], []
    for trial_scores in curves:
        curve = []
        for score in trial_scores or []:
            if score is None or (
                curve and len(curve) - 1 - curve.index(max(curve)) == patience
            ):
                break
            curve.append(score)
        scores_by_round = (
            [other[r] for other in completed_curves if len(other) > r]
            for r in range(len(curve))
        )
        below_median_rounds = [
            r
            for r, scores in enumerate(scores_by_round)
            if scores and max(curve[: r + 1]) < statistics.median(scores)
        ]
        if not curve:
            results.append(("failed", None, None))
        elif len(completed_curves) >= 5 and below_median_rounds:
            results.append(("pruned", below_median_rounds[0], None))
        else:
            completed_curves.append(curve)
            results.append(("complete", len(curve) - 1, max(curve)))
    return results
