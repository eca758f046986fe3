"""Training data preparation: features, labels and class-balancing weights."""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_if,
    least,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from nephra.learning.histograms import Block, as_blocks
from nephra.plans.catalog import feature_columns
from nephra.rules import LABEL
from nephra.session import checkpoint

MAX_BINS = 256

# Bin edges are the quantiles of this many distinct samples, chosen by hash.
_QUANTILE_ROWS = 100_000
_ABOVE_ALL_VALUES = float(np.finfo(float).max)

# Bounds on rows per partition. Below the minimum, task startup takes longer than the computation.
_LEAST_TASK_ROWS = 250_000
_MOST_TASK_ROWS = 4_000_000


def positive_weight(positives: int, negatives: int) -> float:
    """Return the positive class weight that gives both classes the same total weight."""
    if not positives or not negatives:
        raise ValueError(
            f"training needs both classes, got {positives} positive and {negatives} negative samples"
        )
    return negatives / positives


def class_balance(samples: DataFrame) -> DataFrame:
    """Return a single row with the counts of ``positives`` and ``negatives``."""
    return aggregate_duplicate_samples(samples, [])


def aggregate_duplicate_samples(
    samples: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Group samples by ``columns`` and count the ``positives`` and ``negatives`` in each group.

    A lab panel yields many identical samples, so this makes the hospital dataset several times smaller.
    """
    label = col(LABEL)
    return samples.groupBy(*columns).agg(
        count_if(label == 1).alias("positives"), count_if(label == 0).alias("negatives")
    )


def digest(distinct_df: DataFrame) -> Column:
    """Return an aggregate expression for an order-independent checksum of :func:`aggregate_duplicate_samples` rows."""
    return bit_xor(xxhash64(*distinct_df.columns))


def build_weighted_matrix(samples: DataFrame) -> DataFrame:
    """Replace the feature columns with a ``features`` array and add ``sample_weight``. Requires a ``split`` column.

    Missing values stay null. Positives in the train split get the class-balancing weight; all other rows get 1.
    """
    features = feature_columns(samples.columns)
    is_train = col("split") == "train"
    weight = positive_weight(*class_balance(samples.filter(is_train)).first())
    return samples.withColumns(
        {
            "features": array(*(col(feature).cast("double") for feature in features)),
            "sample_weight": when(is_train & (col(LABEL) == 1), weight).otherwise(1.0),
        }
    ).drop(*features)


def bin_column(feature: int) -> str:
    return f"bin_{feature}"


@dataclass(frozen=True)
class Bins:
    """Ascending upper bin edges per feature. Each feature also has an unbounded top bin and a missing-value bin."""

    max_bins: int
    edges: tuple[tuple[float, ...], ...]

    @classmethod
    def from_sample(cls, columns: Sequence[np.ndarray], max_bins: int) -> Bins:
        if not 3 <= max_bins < 2**15:
            raise ValueError(f"max_bins must be from 3 to 32767, got {max_bins}")
        edges = []
        for values in (column[np.isfinite(column)] for column in columns):
            bounds = np.unique(values)[:-1]
            if len(bounds) > max_bins - 2:
                bounds = np.unique(
                    np.quantile(
                        values,
                        np.arange(1, max_bins - 1) / (max_bins - 1),
                        method="lower",
                    )
                )
            edges.append(tuple(bounds.tolist()))
        return cls(max_bins, tuple(edges))

    def number(self, feature: int, value: float) -> int:
        return bisect.bisect_left(self.edges[feature], value)

    def upper_edge(self, feature: int, number: int) -> float:
        return (
            self.edges[feature][number]
            if number < len(self.edges[feature])
            else _ABOVE_ALL_VALUES
        )

    def assign(self, rows: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add each feature's :func:`bin_column`, which is null for null, NaN and infinite values."""
        bin_cols = [bin_column(feature) for feature in range(len(features))]
        # Bucketizer uses inclusive lower bounds and requires at least two buckets.
        lower_bounds = (
            np.nextafter(bounds, math.inf).tolist() for bounds in self.edges
        )
        splits = [
            [-math.inf, *bounds, _ABOVE_ALL_VALUES, math.inf] for bounds in lower_bounds
        ]
        bucketizer = Bucketizer(
            splitsArray=splits,
            inputCols=features,
            outputCols=bin_cols,
            handleInvalid="keep",
        )
        bin_exprs = {
            name: when(
                F.abs(feature) < math.inf,
                least(name, lit(len(bounds))).cast("smallint"),
            )
            for name, feature, bounds in zip(bin_cols, features, self.edges)
        }
        return bucketizer.transform(rows).withColumns(bin_exprs)


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed output of :func:`aggregate_duplicate_samples` and its metadata, reusable across fits.

    The rows are binned once for all rounds and cached as ``blocks``. ``incomplete`` names the features with missing
    values.
    """

    rows: DataFrame
    blocks: RDD[Block]
    features: tuple[str, ...]
    bins: Bins
    incomplete: frozenset[str]
    negatives: int
    positive_weight: float
    digest: int

    @property
    def identity(self) -> list[int]:
        """The fingerprint a checkpoint must match to resume on this training set."""
        return [self.digest, self.bins.max_bins]


def choose_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count: low for small tables, otherwise a multiple of the cores that caps partition size."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(
            math.ceil(rows / _LEAST_TASK_ROWS),
            cores * math.ceil(rows / cores / _MOST_TASK_ROWS),
        ),
    )


def _quantile_sample(
    distinct_df: DataFrame, features: Sequence[str], n_rows: int
) -> pa.Table:
    """Collect the features of the ``_QUANTILE_ROWS`` rows with the lowest ``row_key``, out of ``n_rows`` in total.

    Without a pre-filter, every partition would send that many rows to the final merge. The keys are hashes, so the
    cutoff can be estimated in advance. If too few rows fall below it, fall back to ranking all rows.
    """

    def collect_sample(df: DataFrame) -> pa.Table:
        return df.orderBy("row_key").limit(_QUANTILE_ROWS).select(*features).toArrow()

    n_candidates = _QUANTILE_ROWS + 8 * math.isqrt(_QUANTILE_ROWS)
    if n_rows > n_candidates:
        sample = collect_sample(
            distinct_df.filter(col("row_key") < 2**64 * n_candidates // n_rows - 2**63)
        )
        if len(sample) == _QUANTILE_ROWS:
            return sample
    return collect_sample(distinct_df)


@contextmanager
def training_set(samples: DataFrame, max_bins: int = MAX_BINS) -> Iterator[TrainingSet]:
    """Prepare stored or checkpointed samples for boosting. Raises ``ValueError`` if either class is missing."""
    features = tuple(feature_columns(samples.columns))
    distinct_df = checkpoint(
        aggregate_duplicate_samples(samples, features).withColumn(
            "row_key", xxhash64(*features)
        )
    )
    stats = distinct_df.agg(
        count("*").alias("n_rows"),
        zeroifnull(F.sum("positives")).alias("positives"),
        zeroifnull(F.sum("negatives")).alias("negatives"),
        digest(distinct_df).alias("digest"),
        array(*(count_if(F.abs(feature) < math.inf) for feature in features)).alias(
            "n_values"
        ),
    ).first()
    weight = positive_weight(stats.positives, stats.negatives)
    incomplete = frozenset(
        name for name, n in zip(features, stats.n_values) if n < stats.n_rows
    )
    sample = _quantile_sample(distinct_df, features, stats.n_rows)
    bins = Bins.from_sample(
        [column.cast("double").to_numpy() for column in sample.columns], max_bins
    )
    rows = bins.assign(distinct_df, features)
    binned_df = rows.select(
        "row_key", "positives", "negatives", *map(bin_column, range(len(features)))
    )
    labelled_df = binned_df.filter("positives + negatives > 0")
    partitioned_df = labelled_df.repartition(
        choose_num_partitions(rows.sparkSession, stats.n_rows), "row_key"
    )
    blocks = as_blocks(partitioned_df, max_bins).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        blocks.checkpoint()
        blocks.count()
        yield TrainingSet(
            rows,
            blocks,
            features,
            bins,
            incomplete,
            stats.negatives,
            weight,
            stats.digest,
        )
    finally:
        blocks.unpersist()
