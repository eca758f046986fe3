"""Test that feature contributions are computed once for samples with identical split decisions in a tree."""

from __future__ import annotations

import numpy as np
import pytest

from nephra.learning import explanation
from nephra.learning.model import fill_missing_with_extremes
from tests.test_deep_trees import generate_full_tree, generate_rows_with_nans


@pytest.mark.parametrize("depth", [0, 1, 4])
def test_deduplicates_equivalent_samples_without_changing_contributions(
    depth, monkeypatch
):
    rng = np.random.default_rng(depth)
    evaluated_counts = []
    tree = generate_full_tree(depth, rng)
    filled_features = fill_missing_with_extremes(generate_rows_with_nans(5000, rng))
    node_counts = np.array(
        [64 >> (node + 1).bit_length() for node in range(len(tree.value))]
    )
    explainer = explanation._TreeExplainer(tree, node_counts, 3)
    original_over_leaves = explainer._over_leaves
    monkeypatch.setattr(
        explainer,
        "_over_leaves",
        lambda decisions, n: evaluated_counts.append(n)
        or original_over_leaves(decisions, n),
    )
    shared_contributions = explainer.contributions(*filled_features)
    monkeypatch.setattr(explanation, "_MOST_SHARED_SPLITS", -1)
    np.testing.assert_array_equal(
        shared_contributions, explainer.contributions(*filled_features)
    )
    assert evaluated_counts[0] < 500 < evaluated_counts[1]
