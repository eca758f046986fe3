"""Class-weighted gradient boosting with logistic loss, one regression tree per round.

``GBTClassifier`` runs all its rounds in one call. It does not support early stopping on a ranking metric, pruning,
warm starts or missing values. This module therefore implements the boosting loop, following LogitBoost
(Friedman, Hastie and Tibshirani, 2000): each round fits a tree to the Newton step of the loss, weighted by its Hessian.

Trees follow the same rules as ``DecisionTreeRegressor``, which would recount, resample and rebin all rows for every
tree. Here the bins and margins are cached, so each tree level costs one aggregation.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import DecisionTreeRegressionModel

from nephra.learning.growth import grow_levels, split_gain
from nephra.learning.histograms import (
    CURVATURE_GRID,
    Block,
    block_sums,
    newton_steps,
    node_sums,
    seed_hash,
    freeze_imports_for_gc,
)
from nephra.learning.matrix import Bins, TrainingSet, bin_column
from nephra.learning.model import BoostedModel, Tree
from nephra.operators.splits import SEED

# Reapplying a few trees is cheaper than recaching all rows, so margins are cached only after this many rounds.
_ROUNDS_PER_MARGINS = 4

# Each margin update extends the RDD lineage sent to every task. Checkpoint after this many rounds to truncate it.
_ROUNDS_PER_REBASE = 16

# Maximum number of (node, feature, bin) histogram cells per pass; wider levels take several passes.
_CELLS_PER_PASS = 2**19


@dataclass(frozen=True)
class TreeParams:
    """Boosting hyperparameters.

    ``subsample`` and ``colsample_bytree`` are the fractions of rows and features sampled for each tree.
    ``min_child_weight`` is the minimum Hessian sum in a leaf. ``gamma`` is the minimum split gain, measured as
    the reduction in the Hessian-weighted sum of squared errors of the Newton steps.
    """

    learning_rate: float = 0.15
    max_depth: int = 4
    min_child_weight: int = 1
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    gamma: float = 0.0


class _BinnedFeature(NamedTuple):
    """A binned input feature for the tree learner, with the direction of its missing values.

    Each round randomly orders missing values before or after all others. Any tree can isolate them with a split, and
    both directions are tried across rounds, at half the cost of including the feature twice.
    """

    feature: int
    missing_left: bool

    def missing_place(self, bins: Bins) -> int:
        """Return the zero-based position of missing values in the bin order."""
        return 0 if self.missing_left else len(bins.edges[self.feature]) + 1

    def sql(self, bins: Bins) -> str:
        """Return the SQL expression that encodes this feature for an MLlib tree."""
        return f"double(coalesce({bin_column(self.feature)}, {self.missing_place(bins) or -1}))"


@dataclass
class _Node:
    """A tree node: its weighted ``mean`` Newton step, ``cover`` (Hessian sum) and, if it has ``children``, its split."""

    mean: float
    cover: float
    source: _BinnedFeature | None = None
    last_left_bin: int = 0
    gain: float = 0.0
    children: tuple[_Node, ...] = ()

    def split(
        self,
        split_feature: _BinnedFeature,
        last_left_bin: int,
        left: _Node,
        right: _Node,
        params: TreeParams,
    ) -> bool:
        """Apply the split if it satisfies ``gamma`` and ``min_child_weight``, and return whether it was applied."""
        child_stats = (left.mean, left.cover), (right.mean, right.cover)
        gain = split_gain(
            self.cover, *child_stats, params.gamma, params.min_child_weight
        )
        if gain is None:
            return False
        self.source, self.last_left_bin, self.gain, self.children = (
            split_feature,
            last_left_bin,
            gain,
            (left, right),
        )
        return True


class Booster:
    """Adds trees to a model. Each round depends only on the samples, the settings and the previous trees.

    Use as a context manager to unpersist the cached RDD on exit.
    """

    def __init__(
        self,
        train: TrainingSet,
        params: TreeParams,
        seed: int = SEED,
        trees: Sequence[Tree] = (),
    ) -> None:
        self._train = train
        self._params = params
        self._seed = seed
        self._trees = list(trees)
        # The cached RDD, the number of trees included in its margins, and that number at the last checkpoint.
        self._rows = train.blocks
        self._n_applied = 0
        self._n_rebased = 0

    def __enter__(self) -> Booster:
        return self

    def __exit__(self, *exc_info) -> None:
        self._release(self._rows)

    def _release(self, rdd: RDD[Block]) -> None:
        if rdd is not self._train.blocks:
            rdd.unpersist()

    def grow_to(self, n_trees: int) -> BoostedModel:
        while len(self._trees) < n_trees:
            self._trees.append(self._next_tree())
        return BoostedModel(self._train.features, tuple(self._trees))

    def _next_tree(self) -> Tree:
        train, params = self._train, self._params
        rng = random.Random(f"{self._seed}/{len(self._trees)}")
        n_features = max(1, round(params.colsample_bytree * len(train.features)))
        binned_features = [
            _BinnedFeature(
                feature,
                missing_left=train.features[feature] not in train.incomplete
                or rng.random() < 0.5,
            )
            for feature in sorted(rng.sample(range(len(train.features)), n_features))
        ]
        previous_rdd = self._rows
        if len(self._trees) - self._n_applied >= min(
            _ROUNDS_PER_MARGINS, _ROUNDS_PER_REBASE
        ):
            self._store_margins()
        steps = self._newton_steps(rng.getrandbits(31))
        try:
            return _flatten_tree(
                _grow_tree(steps, binned_features, train.bins, params),
                train.bins,
                params,
            )
        finally:
            if previous_rdd is not self._rows:
                self._release(previous_rdd)

    def _store_margins(self) -> None:
        """Persist the rows with margins from all current trees. The next pass materializes the cache."""
        compute_margins = self._margins()
        self._rows = self._rows.map(
            lambda block: block | {"margin": compute_margins(block)}
        )
        self._rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._n_applied = len(self._trees)
        if self._n_applied - self._n_rebased >= _ROUNDS_PER_REBASE:
            self._rows.checkpoint()
            self._n_rebased = self._n_applied

    def _margins(self) -> Callable[[Block], np.ndarray]:
        """Return an executor-side function that computes up-to-date margins for a cached block."""
        binned_trees = [
            _to_binned_tree(tree, self._train.bins)
            for tree in self._trees[self._n_applied :]
        ]

        def compute_margins(block: Block) -> np.ndarray:
            bins = block["bins"]
            # Bins are unsigned, so subtracting 1 wraps the missing-value bin (0) around to the maximum value.
            missing_last = bins - 1
            margin = block.get("margin", np.zeros(bins.shape[1]))
            for tree in binned_trees:
                margin = margin + np.take(tree.value, tree.descend(bins, missing_last))
            return margin

        return compute_margins

    def _newton_steps(self, row_seed: int) -> RDD[Block]:
        """Subsample the rows for the next tree and compute their Newton steps."""
        subsample = self._params.subsample
        positive_weight = self._train.positive_weight
        seed = seed_hash(row_seed)
        compute_margins = self._margins()
        return self._rows.map(
            lambda block: newton_steps(
                block, compute_margins(block), positive_weight, subsample, seed
            )
        )


def _to_binned_tree(tree: Tree, bins: Bins) -> Tree:
    """Convert the tree's thresholds to bin indices, offset by one where missing values sort first."""
    bin_indices = map(bins.number, tree.feature, tree.threshold)
    return replace(
        tree,
        threshold=[
            bin_index + missing_left
            for bin_index, missing_left in zip(bin_indices, tree.missing_left)
        ],
    )


def _grow_tree(
    rdd: RDD[Block],
    binned_features: Sequence[_BinnedFeature],
    bins: Bins,
    params: TreeParams,
) -> _Node:
    """Grow a tree with one pass per level. A single partition has no histograms to merge, so it takes one pass in total."""
    n_bins = max(map(len, bins.edges)) + 2
    feature_specs = [
        (binned.feature, binned.missing_place(bins)) for binned in binned_features
    ]
    nodes_per_pass = max(1, _CELLS_PER_PASS // (len(binned_features) * n_bins))
    limits = nodes_per_pass, params.max_depth, params.gamma, params.min_child_weight

    def grow_in_partition(partition: Iterable[Block]) -> Iterator[tuple]:
        freeze_imports_for_gc()
        yield grow_levels(
            partial(block_sums, list(partition), feature_specs, n_bins), *limits
        )

    if rdd.getNumPartitions() == 1:
        ((node_stats, splits),) = rdd.mapPartitions(grow_in_partition).collect()
    else:
        rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            node_stats, splits = grow_levels(
                partial(node_sums, rdd, feature_specs, n_bins), *limits
            )
        finally:
            rdd.unpersist()
    nodes = {node_id: _Node(*stats) for node_id, stats in node_stats.items()}
    for node_id, (feature_index, last_left) in splits.items():
        children = nodes[2 * node_id], nodes[2 * node_id + 1]
        nodes[node_id].split(
            binned_features[feature_index],
            last_left - binned_features[feature_index].missing_left,
            *children,
            params,
        )
    return nodes[1]


def _flatten_tree(root: _Node, bins: Bins, params: TreeParams) -> Tree:
    """Flatten the nodes into parallel lists, converting bin indices to feature-value thresholds."""
    nodes: list[tuple] = []

    def add_subtree(node: _Node) -> tuple[int, int]:
        """Append the subtree to ``nodes`` and return its root index and depth."""
        node_index = len(nodes)
        nodes.append(
            (
                0,
                0.0,
                True,
                node_index,
                node_index,
                params.learning_rate * node.mean,
                node.cover,
                0.0,
            )
        )
        if not node.children:
            return node_index, 0
        (feature, missing_left), last_left_bin = node.source, node.last_left_bin
        (left, right), depths = zip(*map(add_subtree, node.children))
        if last_left_bin < 0:
            # Normalize missing vs. non-missing splits so that non-missing values always go left.
            left, right, missing_left, last_left_bin = right, left, False, bins.max_bins
        threshold = bins.upper_edge(feature, last_left_bin)
        nodes[node_index] = (
            feature,
            threshold,
            missing_left,
            left,
            right,
            0.0,
            node.cover,
            node.gain,
        )
        return node_index, 1 + max(depths)

    _, depth = add_subtree(root)
    return Tree(depth, *map(list, zip(*nodes)))


def _convert_mllib_tree(
    mllib_model: DecisionTreeRegressionModel,
    cover: float,
    binned_features: Sequence[_BinnedFeature],
    bins: Bins,
    params: TreeParams,
) -> Tree:
    """Convert an MLlib tree fitted on the same features to a :class:`Tree`, for comparison with this implementation.

    A node's prediction is the weighted mean of its two children's predictions, which determines each child's cover.
    """

    def copy_subtree(java_node, node: _Node) -> _Node:
        if java_node.getClass().getSimpleName() == "LeafNode":
            return node
        java_children = [java_node.leftChild(), java_node.rightChild()]
        split = java_node.split()
        means = [child.prediction() for child in java_children]
        if math.isclose(*means, abs_tol=1e-9):
            return node
        left_cover = (
            round(
                node.cover
                * (node.mean - means[1])
                / (means[0] - means[1])
                * CURVATURE_GRID
            )
            / CURVATURE_GRID
        )
        children = _Node(means[0], left_cover), _Node(means[1], node.cover - left_cover)
        if node.split(
            binned_features[split.featureIndex()],
            math.floor(split.threshold()),
            *children,
            params,
        ):
            node.children = tuple(map(copy_subtree, java_children, children))
        return node

    # PySpark has no wrapper for the model's ``rootNode``.
    root = mllib_model._java_obj.rootNode()
    return _flatten_tree(
        copy_subtree(root, _Node(root.prediction(), cover)), bins, params
    )
