"""Deep trees are scored level by level, and fits on the same samples reuse their binned rows."""

from __future__ import annotations

import numpy as np

from nephra.learning import matrix, queries
from nephra.learning.fitting import TrainingConfig
from nephra.learning.model import Tree, fill_missing_with_extremes
from tests.test_learning import SHALLOW_PARAMS


def generate_full_tree(depth: int, rng: np.random.Generator) -> Tree:
    """Build a full binary tree of the given depth with random splits on three features."""
    nodes = np.arange(2 ** (depth + 1) - 1)
    children = (
        np.where(nodes < len(nodes) // 2, 2 * nodes + offset, nodes)
        for offset in (1, 2)
    )
    thresholds, missing_directions, values = rng.normal(size=(3, len(nodes))).round(1)
    fields = (
        rng.integers(3, size=len(nodes)),
        thresholds,
        missing_directions > 0,
        *children,
        values,
    )
    return Tree(depth, *(field.tolist() for field in fields))


def generate_rows_with_nans(count: int, rng: np.random.Generator) -> np.ndarray:
    return np.where(
        rng.random((count, 3)) < 0.2, np.nan, rng.normal(size=(count, 3)).round(1)
    )


def test_deep_tree_traversal_avoids_a_column_read_per_split():
    rng, column_reads = np.random.default_rng(3), []
    tree = generate_full_tree(9, rng)
    rows = generate_rows_with_nans(500, rng)

    class ReadTrackingArray(np.ndarray):
        def __getitem__(self, index):
            column_reads.append(index)
            return super().__getitem__(index)

    def find_leaf(row: np.ndarray, node: int = 0) -> int:
        while not tree.is_leaf(node):
            value = row[tree.feature[node]]
            goes_left = (
                tree.missing_left[node]
                if np.isnan(value)
                else value <= tree.threshold[node]
            )
            node = tree.left[node] if goes_left else tree.right[node]
        return node

    assert tree.descend(
        *(filled.view(ReadTrackingArray) for filled in fill_missing_with_extremes(rows))
    ).tolist() == list(map(find_leaf, rows))
    assert len(column_reads) <= tree.depth


def test_settings_with_same_bins_reuse_binned_rows(spark, tiny_dir, monkeypatch):
    requested_bins = []
    original_as_blocks = matrix.as_blocks
    monkeypatch.setattr(
        matrix,
        "as_blocks",
        lambda rows, bins: requested_bins.append(bins)
        or original_as_blocks(rows, bins),
    )
    nodes = queries.model_tree_table(
        spark, tiny_dir, recipe=TrainingConfig(1, SHALLOW_PARAMS)
    )
    assert nodes.filter("node_no = 1").count() == 4
    assert sorted(requested_bins) == [64, 256]
