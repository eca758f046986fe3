"""Model explainability: per-node tree statistics and per-sample Shapley values."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, lit, posexplode

from nephra.learning.model import (
    BoostedModel,
    Tree,
    feature_matrix,
    fill_missing_with_extremes,
)
from nephra.rules import LABEL
from nephra.session import register_module_by_value

register_module_by_value(__name__)

_NODE_COLUMNS = (
    "tree_no int, node_no int, feature string, threshold double, null_goes_left boolean, n_rows bigint, "
    "n_positive bigint, cover double, gain double, leaf_value double"
)

# Exact Shapley values use a lookup table over all feature subsets, which grows exponentially.
_MOST_FEATURES = 12

# Above this many splits per tree, too few samples in a batch share a split pattern for deduplication to help.
_MOST_SHARED_SPLITS = 16


def count_node_samples(model: BoostedModel, samples: DataFrame) -> list[np.ndarray]:
    """Return each tree's (samples, positives) counts by node. Each task emits one row per non-empty leaf."""
    trees = model.trees

    def count_leaf_samples(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_counts = [np.zeros((len(tree.value), 2), np.int64) for tree in trees]
        for batch in batches:
            values = fill_missing_with_extremes(feature_matrix(batch.columns[1:]))
            labels = batch.column(0).to_numpy()
            for tree, counts in zip(trees, partition_counts):
                counts += np.bincount(
                    2 * tree.descend(*values) + labels, minlength=counts.size
                ).reshape(-1, 2)
        for tree_no, counts in enumerate(partition_counts):
            nodes = np.flatnonzero(counts.any(axis=1))
            columns = [
                np.full_like(nodes, tree_no),
                nodes,
                counts[nodes].sum(axis=1),
                counts[nodes, 1],
            ]
            yield pa.record_batch(columns, ["tree", "node", "rows", "positives"])

    total_counts = [np.zeros((len(tree.value), 2), np.int64) for tree in trees]
    df = samples.select(
        LABEL, *(col(feature).cast("double") for feature in model.features)
    )
    leaves = df.mapInArrow(
        count_leaf_samples, "tree long, node long, rows long, positives long"
    ).groupBy("tree", "node")
    for tree_no, node, *sums in leaves.sum("rows", "positives").collect():
        total_counts[tree_no][node] = sums
    for tree, counts in zip(trees, total_counts):
        for node in reversed(range(len(counts))):
            if not tree.is_leaf(node):
                counts[node] = counts[tree.left[node]] + counts[tree.right[node]]
    return total_counts


def build_node_table(model: BoostedModel, samples: DataFrame) -> DataFrame:
    """Return one row per node with counts of the ``samples`` that reach it.

    The root is node 1, and node k has children 2k and 2k + 1.
    """
    rows = []
    for tree_no, (tree, counts) in enumerate(
        zip(model.trees, count_node_samples(model, samples))
    ):
        node_ids = {0: 1}
        for node, node_counts in enumerate(counts.tolist()):
            if tree.is_leaf(node):
                split = (None, None, None)
                gain_and_value = (None, tree.value[node])
            else:
                node_ids |= {
                    tree.left[node]: 2 * node_ids[node],
                    tree.right[node]: 2 * node_ids[node] + 1,
                }
                split = (
                    model.features[tree.feature[node]],
                    tree.threshold[node],
                    tree.missing_left[node],
                )
                gain_and_value = (tree.gain[node], None)
            rows.append(
                (
                    tree_no,
                    node_ids[node],
                    *split,
                    *node_counts,
                    tree.cover[node],
                    *gain_and_value,
                )
            )
    return samples.sparkSession.createDataFrame(rows, _NODE_COLUMNS)


class _TreeExplainer:
    """Computes exact Shapley values for one tree (Lundberg, Erion and Lee, 2018), leaf by leaf.

    A leaf's contribution to the value of a feature subset is a product with one factor per feature. For a feature in
    the subset, the factor indicates whether the sample satisfies that feature's splits on the path to the leaf.
    Otherwise it is the fraction of background rows that satisfy them. The Shapley values of this product are
    polynomial integrals, which Gaussian quadrature evaluates exactly.
    """

    def __init__(self, tree: Tree, counts: np.ndarray, n_features: int) -> None:
        self._tree = tree
        self._shares = np.ones((len(counts), n_features))
        for node in range(len(counts)):
            for child in (
                () if tree.is_leaf(node) else (tree.left[node], tree.right[node])
            ):
                self._shares[child] = self._shares[node]
                self._shares[child, tree.feature[node]] *= (
                    counts[child] / counts[node] if counts[node] else 0.5
                )
        leaves = list(filter(tree.is_leaf, range(len(counts))))
        self.mean = float(
            self._shares[leaves].prod(axis=1) @ np.asarray(tree.value)[leaves]
        )
        points, weights = np.polynomial.legendre.leggauss(math.ceil(n_features / 2))
        self._points = (points[:, None, None] + 1) / 2
        self._weights = weights / 2

    def contributions(
        self, missing_first: np.ndarray, missing_last: np.ndarray
    ) -> np.ndarray:
        """Return one row of Shapley values per sample, given the output of ``fill_missing_with_extremes``.

        Samples with the same split pattern are deduplicated and computed once.
        """
        tree, n_rows = self._tree, missing_first.shape[1]
        goes_left = {
            node: (missing_first if tree.missing_left[node] else missing_last)[
                tree.feature[node]
            ]
            <= threshold
            for node, threshold in enumerate(tree.threshold)
            if not tree.is_leaf(node)
        }
        if len(goes_left) > _MOST_SHARED_SPLITS:
            return self._over_leaves(goes_left, n_rows)
        patterns = np.zeros(n_rows, np.uint16)
        for mask in goes_left.values():
            patterns += patterns + mask
        row_lookup = np.full(2 ** len(goes_left), -1)
        row_lookup[patterns] = np.arange(n_rows)
        seen = np.flatnonzero(row_lookup >= 0)
        shap_values = self._over_leaves(
            {node: mask[row_lookup[seen]] for node, mask in goes_left.items()},
            len(seen),
        )
        row_lookup[seen] = np.arange(len(seen))
        return shap_values.take(row_lookup.take(patterns), axis=0)

    def _over_leaves(self, goes_left: dict[int, np.ndarray], n_rows: int) -> np.ndarray:
        tree = self._tree
        n_features = self._shares.shape[1]
        on_path = 1 - (np.arange(2**n_features)[:, None] >> np.arange(n_features) & 1)
        # Each stack entry holds a node and a per-sample bitmask of the features that fail a split on its path.
        result = np.zeros((n_rows, n_features))
        stack = [(0, np.zeros(n_rows, np.int16))]
        while stack:
            node, failed = stack.pop()
            if tree.is_leaf(node):
                deltas = on_path - self._shares[node]
                factors = self._shares[node] + self._points * deltas
                cofactors = factors.prod(axis=2, keepdims=True) / np.where(
                    factors > 0, factors, 1
                )
                result += (
                    tree.value[node]
                    * deltas
                    * np.tensordot(self._weights, cofactors, 1)
                ).take(failed, axis=0)
            else:
                left = goes_left[node]
                bit = np.int16(1 << tree.feature[node])
                stack += [
                    (tree.left[node], failed | bit * ~left),
                    (tree.right[node], failed | bit * left),
                ]
        return result


def explain(
    model: BoostedModel, background: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return one row per sample and ``feature``, with its ``feature_value`` and log-odds ``contribution``.

    A sample's contributions plus ``base_log_odds`` (the mean over ``background``) equal its log-odds. Splits on
    features outside a subset are averaged, weighted by the number of ``background`` rows in each branch.
    """
    if len(model.features) > _MOST_FEATURES:
        raise ValueError(
            f"exact explanations allow at most {_MOST_FEATURES} features, got {len(model.features)}"
        )
    trees_with_counts = zip(model.trees, count_node_samples(model, background))
    explainers = [
        _TreeExplainer(tree, counts[:, 0], len(model.features))
        for tree, counts in trees_with_counts
    ]

    @arrow_udf("array<double>")
    def compute_contributions(*columns: pa.Array) -> pa.Array:
        matrix = feature_matrix(columns)
        imputed = fill_missing_with_extremes(matrix)
        values = sum(
            (explainer.contributions(*imputed) for explainer in explainers),
            np.zeros(matrix.shape),
        )
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1, dtype=np.int32) * len(columns), values.ravel()
        )

    values = [col(feature).cast("double") for feature in model.features]
    return samples.select(
        "*", posexplode(compute_contributions(*values)).alias("_place", "contribution")
    ).select(
        *samples.columns,
        lit(list(model.features))[col("_place")].alias("feature"),
        array(*values)[col("_place")].alias("feature_value"),
        lit(math.fsum(explainer.mean for explainer in explainers)).alias(
            "base_log_odds"
        ),
        "contribution",
    )
