"""A fitted gradient-boosted tree classifier, stored as plain data that can be scored, truncated, saved and loaded.

MLlib keeps each tree as a JVM object that takes several Spark jobs to save or load and one more projection
to score. With 1,500 trees and a checkpoint every 50 that is too slow, so the splits are kept in small arrays.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, exp, lit, posexplode

from nephra.session import register_module_by_value
from nephra.sources import files

register_module_by_value(__name__)

# Traversing one tree level for a row costs about as much as this many bytes of vectorised column comparisons.
_BYTES_PER_LEVEL = 100


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as parallel lists with one entry per node.

    Parents precede their children, and both child indices of a leaf point to the leaf itself.
    A row goes left if its ``feature`` is at most ``threshold``; ``missing_left`` sets the direction for missing values.
    ``cover`` is the node's Hessian sum at training time, and ``gain`` is its split gain.
    """

    depth: int
    feature: list[int]
    threshold: list[float]
    missing_left: list[bool]
    left: list[int]
    right: list[int]
    value: list[float]
    cover: list[float] = field(default_factory=list)
    gain: list[float] = field(default_factory=list)

    def is_leaf(self, node: int) -> bool:
        return self.left[node] == node

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        return np.asarray(self.value)[self.leaves(matrix)]

    def leaves(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of a feature matrix, where NaN marks missing values."""
        return self.descend(*fill_missing_with_extremes(matrix))

    def descend(
        self, missing_first: np.ndarray, missing_last: np.ndarray
    ) -> np.ndarray:
        """Return each row's leaf index, given feature-major arrays with missing values set to -inf and +inf.

        For small trees, comparing whole columns at every split is much faster than looking up each row's current node.
        """
        if (
            len(self.value) // 2 * (missing_first.itemsize + 3)
            > self.depth * _BYTES_PER_LEVEL
        ):
            return self._walk(missing_first, missing_last)
        index_type = np.min_scalar_type(-len(self.value)).type

        def evaluate_subtree(node: int) -> np.ndarray:
            if self.is_leaf(node):
                return index_type(node)
            values = (missing_first if self.missing_left[node] else missing_last)[
                self.feature[node]
            ]
            left = evaluate_subtree(self.left[node])
            right = evaluate_subtree(self.right[node])
            return right + (values <= self.threshold[node]).view(np.int8) * (
                left - right
            )

        return np.full(missing_first.shape[1], evaluate_subtree(0), np.intp)

    def _walk(self, missing_first: np.ndarray, missing_last: np.ndarray) -> np.ndarray:
        """Implement :meth:`descend` with one comparison per row and level, regardless of the number of splits."""
        n_features, n_rows = missing_first.shape
        values = np.concatenate([missing_first, missing_last]).ravel()
        row_indices = np.arange(n_rows)
        feature_offsets = (
            np.array(self.feature) + np.where(self.missing_left, 0, n_features)
        ) * n_rows
        thresholds = np.array(self.threshold)
        children = np.column_stack([self.right, self.left]).ravel()
        nodes = np.zeros(n_rows, np.intp)
        for _ in range(self.depth):
            goes_left = values.take(
                feature_offsets.take(nodes) + row_indices
            ) <= thresholds.take(nodes)
            nodes = children.take(2 * nodes + goes_left)
        return nodes


def fill_missing_with_extremes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two transposed copies of ``matrix`` for :meth:`Tree.descend`, with missing values set to -inf and +inf."""
    columns = np.ascontiguousarray(matrix.T)
    is_present = np.isfinite(columns)
    return np.where(is_present, columns, -np.inf), np.where(is_present, columns, np.inf)


def iter_staged_margins(
    trees: Sequence[Tree],
    matrix: np.ndarray,
    stages: Sequence[int],
    base_margin: np.ndarray | float = 0.0,
) -> Iterator[np.ndarray]:
    """Yield ``base_margin`` plus the log-odds from the first n trees, for each n in the ascending ``stages``."""
    columns = fill_missing_with_extremes(matrix)
    margin = np.full(len(matrix), base_margin)
    for start, stop in zip([0, *stages], stages):
        for tree in trees[start:stop]:
            margin = margin + np.take(tree.value, tree.descend(*columns))
        yield margin


def feature_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack Arrow columns of doubles into a matrix, converting nulls to NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


def staged_margins(
    trees: Sequence[Tree], features: Sequence[Column], stages: Sequence[int]
) -> Column:
    """Return an array column of the log-odds from the first n trees, for each n in the ascending ``stages``."""
    trees, stages = list(trees), list(stages)

    @arrow_udf("array<double>")
    def compute_margins(*columns: pa.Array) -> pa.Array:
        matrix = feature_matrix(columns)
        margins = list(iter_staged_margins(trees, matrix, stages))
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * len(stages)
        return pa.ListArray.from_arrays(offsets, np.column_stack(margins).ravel())

    return compute_margins(*features)


def logistic(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


@dataclass(frozen=True)
class BoostedModel:
    """A tree ensemble whose outputs sum to the log-odds of injury. Features are resolved by name, in any order.

    ``best_round`` is the zero-based round with the best score on the tune split. Scoring still uses all trees.
    """

    features: tuple[str, ...]
    trees: tuple[Tree, ...] = ()
    best_round: int | None = None

    def first(self, n_trees: int) -> BoostedModel:
        """Return the model truncated to its first ``n_trees`` trees."""
        return replace(self, trees=self.trees[:n_trees])

    def score(self, samples: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the predicted probability of label 1. Missing values are allowed; a missing column raises an error."""
        return samples.withColumn(
            output_col, logistic(self._margins(samples, [len(self.trees)])[0])
        )

    def score_stages(self, samples: DataFrame, stages: Sequence[int]) -> DataFrame:
        """Return one row per sample and stage, with ``n_trees`` and the ``probability`` after that many trees."""
        margins = posexplode(self._margins(samples, stages)).alias("_stage", "_margin")
        return samples.select("*", margins).select(
            *samples.columns,
            lit(list(stages))[col("_stage")].alias("n_trees"),
            logistic(col("_margin")).alias("probability"),
        )

    def feature_values(self, samples: DataFrame) -> list[Column]:
        """Check that ``samples`` has the model's feature columns and return them cast to double."""
        missing = [
            feature for feature in self.features if feature not in samples.columns
        ]
        if missing:
            raise ValueError(f"the model needs the feature columns {missing}")
        return [col(feature).cast("double") for feature in self.features]

    def _margins(self, samples: DataFrame, stages: Sequence[int]) -> Column:
        return staged_margins(
            self.trees[: stages[-1]], self.feature_values(samples), stages
        )

    def to_dict(self) -> dict[str, Any]:
        return vars(self) | {"trees": tuple(dict(vars(tree)) for tree in self.trees)}

    @classmethod
    def from_dict(cls, content: dict[str, Any]) -> BoostedModel:
        return cls(
            tuple(content["features"]),
            tuple(Tree(**tree) for tree in content["trees"]),
            content["best_round"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, self.to_dict(), indent=None)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        content = files.read_json(spark, path)
        if content is None:
            raise FileNotFoundError(f"no complete model at {path}")
        return cls.from_dict(content)
