"""Patient-level splits and folds with exact sizes.

Patients are ordered by a seeded, collision-free 64-bit hash of their id. Only the few hashes at the split
boundaries are collected. Each row is then assigned by comparing its hash to those boundaries, so the input
table itself is neither joined nor shuffled.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, shiftright, when, xxhash64, year

from nephra.operators.joins import join_lookup
from nephra.session import cached

SPLITS = ("train", "tune", "test")
SEED = 42

# Patients are counted in 2^12 hash-range buckets; only buckets containing a split boundary are sorted.
_BUCKET_BITS = 12


@dataclass(frozen=True)
class SplitRatios:
    """Fraction of patients (not rows) in each split."""

    train: float = 0.7
    tune: float = 0.15
    test: float = 0.15

    def __post_init__(self) -> None:
        ratios = (self.train, self.tune, self.test)
        if min(ratios) <= 0 or not math.isclose(sum(ratios), 1.0):
            raise ValueError(
                f"split ratios must be positive and sum to 1, got {ratios}"
            )

    def sizes(self, num_patients: int) -> tuple[int, int, int]:
        """Return the train, tune and test patient counts. Test is allocated first, then tune, each rounded up."""
        test_size = math.ceil(self.test * num_patients)
        tune_size = math.ceil(
            self.tune / (self.train + self.tune) * (num_patients - test_size)
        )
        return num_patients - test_size - tune_size, tune_size, test_size


DEFAULT_RATIOS = SplitRatios()


def with_split(
    df: DataFrame,
    ratios: SplitRatios = DEFAULT_RATIOS,
    seed: int = SEED,
    patient_col: str = "subject_id",
) -> DataFrame:
    """Add ``split`` (train, tune or test), determined only by the seed and the set of patients."""
    split_index = _build_split_index(df, patient_col, seed, ratios.sizes)
    return df.withColumn("split", lit(list(SPLITS))[split_index])


def with_fold(
    df: DataFrame, num_folds: int = 5, seed: int = SEED, patient_col: str = "subject_id"
) -> DataFrame:
    """Add a zero-based ``fold`` index. Fold sizes differ by at most one patient."""

    def get_fold_sizes(num_patients: int) -> list[int]:
        return [len(range(fold, num_patients, num_folds)) for fold in range(num_folds)]

    return df.withColumn(
        "fold", _build_split_index(df, patient_col, seed, get_fold_sizes)
    )


def _build_split_index(
    df: DataFrame,
    patient_col: str,
    seed: int,
    get_sizes: Callable[[int], Sequence[int]],
) -> Column:
    id_hash = xxhash64(lit(seed), col(patient_col).cast("bigint"))
    hashes_df = (
        df.select(id_hash.alias("draw"))
        .distinct()
        .withColumn("bucket", shiftright("draw", 64 - _BUCKET_BITS))
    )
    with cached(hashes_df):
        bucket_counts = sorted(hashes_df.groupBy("bucket").count().collect())
        bucket_offsets = [0, *itertools.accumulate(count for _, count in bucket_counts)]
        sizes = get_sizes(bucket_offsets[-1])
        if min(sizes) < 1:
            raise ValueError(
                f"{bucket_offsets[-1]} patients are too few to fill {len(sizes)} parts"
            )

        is_boundary, boundary_buckets = lit(False), []
        for rank in itertools.accumulate(sizes[:-1]):
            index = bisect.bisect_right(bucket_offsets, rank) - 1
            boundary_buckets.append(bucket_counts[index].bucket)
            is_boundary |= (col("bucket") == boundary_buckets[-1]) & (
                col("rank") == rank - bucket_offsets[index]
            )
        boundaries = (
            hashes_df.filter(col("bucket").isin(boundary_buckets))
            .withColumn(
                "rank",
                row_number().over(Window.partitionBy("bucket").orderBy("draw")) - 1,
            )
            .filter(is_boundary)
            .collect()
        )
    return sum(
        ((id_hash >= boundary.draw).cast("int") for boundary in boundaries), lit(0)
    )


def with_temporal_split(df: DataFrame) -> DataFrame:
    """Add ``split`` to a checkpointed DataFrame: test for the latest year, train for earlier years.

    Latest-year rows are marked ``returning`` instead if the patient also has train rows. Only latest-year rows
    are joined, so reading the train rows requires no shuffle.
    """
    is_train = year("charttime") < df.agg(year(F.max("charttime"))).first()[0]
    train_df = df.filter(is_train)
    latest_year_df = df.filter(~is_train.eqNullSafe(True))
    train_ids_df = train_df.select("subject_id", lit(True).alias("_seen")).distinct()
    split = when(col("_seen"), "returning").otherwise("test")
    holdout_df = join_lookup(
        latest_year_df, train_ids_df, ["subject_id"], "left"
    ).select(*df.columns, split.alias("split"))
    return train_df.select(*df.columns, lit("train").alias("split")).union(holdout_df)
