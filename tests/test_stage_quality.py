"""Test per-round evaluation metrics computed from packed score ranges."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from nephra.learning.fitting import (
    StagedEvaluator,
    TrainingConfig,
    ValidationConfig,
    fit,
    evaluate_stages,
)
from nephra.learning.matrix import aggregate_duplicate_samples, training_set
from nephra.learning.stages import _sum_counts_by_score, _make_presorter
from tests.test_learning import SHALLOW_PARAMS, generate_synthetic_samples


@pytest.fixture(scope="module")
def model(spark):
    return TrainingConfig(3, SHALLOW_PARAMS).fit(
        generate_synthetic_samples(spark, 0, 2000)
    )


def test_samples_are_not_exploded_per_round(spark, model, capsys):
    evaluate_stages(
        model,
        aggregate_duplicate_samples(
            generate_synthetic_samples(spark, 0, 600), model.features
        ),
        [1, 2, 3],
        n_rows=600,
    ).explain()
    assert "Generate" not in capsys.readouterr().out


def test_later_stages_reuse_cached_margins(spark, model, monkeypatch):
    distinct_df = aggregate_duplicate_samples(
        generate_synthetic_samples(spark, 5000, 600), model.features
    )
    expected = evaluate_stages(model, distinct_df, [3]).collect()
    monkeypatch.setattr("nephra.learning.fitting._TREES_PER_MARGINS", 2)
    evaluator = StagedEvaluator(distinct_df, 600)
    evaluator.measure(model, [2])
    assert (
        evaluator.measure(
            replace(model, trees=(None, None, model.trees[2])), [3]
        ).collect()
        == expected
    )


def test_fits_sharing_a_validation_set_cache_margins_independently(spark, monkeypatch):
    with training_set(generate_synthetic_samples(spark, 0, 2000)) as train:
        validation = ValidationConfig(
            aggregate_duplicate_samples(
                generate_synthetic_samples(spark, 5000, 600), train.features
            ),
            patience=1,
        )
        param_grid = [SHALLOW_PARAMS, replace(SHALLOW_PARAMS, max_depth=2)]
        expected = [
            fit(train, params, 4, validation=validation) for params in param_grid
        ]
        monkeypatch.setattr("nephra.learning.fitting._TREES_PER_MARGINS", 1)
        assert [
            fit(train, params, 4, validation=validation) for params in param_grid
        ] == expected


@pytest.mark.parametrize(
    "kinds", [[(1, 0), (0, 1), (2, 1), (0, 0), (255, 2)], [(0, 1)], [(3, 0)]]
)
def test_presorter_argsorts_only_rows_with_non_unit_counts(kinds, monkeypatch):
    rng = np.random.default_rng(0)
    original_argsort = np.argsort
    argsort_sizes = []
    scores = rng.integers(0, 40, 500) / 40
    counts = rng.choice(np.array(kinds, np.uint8), 500).T
    with monkeypatch.context() as patch:
        patch.setattr(
            np,
            "argsort",
            lambda values: argsort_sizes.append(len(values))
            or original_argsort(values),
        )
        presorted = _make_presorter(counts)(scores)
    distinct_scores, sums = _sum_counts_by_score(*presorted)
    assert argsort_sizes == [(counts.sum(axis=0) != 1).sum()]
    assert distinct_scores.tolist() == sorted(set(scores), reverse=True)
    assert sums.T.tolist() == [
        counts[:, scores == score].sum(axis=1).tolist() for score in distinct_scores
    ]
