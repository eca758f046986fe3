"""Bootstrap confidence intervals for AUROC, resampled by patient because a patient's rows are not independent.

Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): each patient gets a Poisson(1) weight in each
resample. The weight is derived from a hash of the patient and resample IDs, so all tasks compute the
same weight without coordination and no rows are duplicated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, percentile, when, xxhash64

from nephra.evaluation import ranking
from nephra.evaluation.scores import outcome_counts
from nephra.operators.blocks import BLOCK, assign_bounded_blocks
from nephra.operators.splits import SEED
from nephra.session import register_module_by_value

register_module_by_value(__name__)

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])

# Resample 0 gives every patient a weight of 1, which yields the AUROC point estimate.
_ORIGINAL_SAMPLE_ID = 0

_SEGMENT_SCHEMA = "resample int, probability double, positives double, negatives double, surplus double"


def _poisson_weights(
    patient_hashes: np.ndarray, resample_id: int, seed: int
) -> np.ndarray:
    if resample_id == _ORIGINAL_SAMPLE_ID:
        return np.ones(len(patient_hashes))
    multiplier_a, multiplier_b = np.random.default_rng([seed, resample_id]).integers(
        2**64, size=2, dtype=np.uint64
    ) | np.uint64(1)
    mixed = patient_hashes.view(np.uint64) * multiplier_a
    mixed = (mixed ^ (mixed >> np.uint64(32))) * multiplier_b
    return np.searchsorted(_POISSON_CDF, mixed / 2.0**64)


def _summarize_score_block(
    block: pd.DataFrame, resamples: int, seed: int
) -> pd.DataFrame:
    """Aggregate a block of adjacent scores into at most three rows per resample.

    The minimum and maximum scores may tie with scores in other blocks, so they get their own rows. Interior scores
    collapse into one tied score; ``surplus`` is their concordant pair count minus the half credited for a tie.
    """
    scores, score_idx = np.unique(block["probability"].to_numpy(), return_inverse=True)
    hashes, patient_idx = np.unique(block["patient"].to_numpy(), return_inverse=True)
    segment_starts = np.unique([0, min(1, len(scores) - 1), len(scores) - 1])
    class_counts = [
        block[name].to_numpy(dtype=float) for name in ("positives", "negatives")
    ]
    rows = []
    for resample_id in range(resamples + 1):
        weights = _poisson_weights(hashes, resample_id, seed)[patient_idx]
        positives, negatives = (
            np.split(np.bincount(score_idx, weights * n), segment_starts[1:])
            for n in class_counts
        )
        for score, pos, neg in zip(scores[segment_starts], positives, negatives):
            pair_correction = (pos * (neg.cumsum() - (neg + neg.sum()) / 2)).sum()
            rows.append((resample_id, score, pos.sum(), neg.sum(), pair_correction))
    return pd.DataFrame(
        rows, columns=["resample", "probability", "positives", "negatives", "surplus"]
    )


def auroc_interval(
    scores: DataFrame,
    keys: Sequence[str],
    level: float = 0.95,
    resamples: int = 500,
    seed: int = SEED,
) -> DataFrame:
    """Return ``n_patients``, the exact ``auroc`` and its percentile interval for each group with both classes."""
    counts = scores.groupBy(
        *keys, "probability", xxhash64("subject_id").alias("patient")
    ).agg(*outcome_counts())
    blocked_counts = assign_bounded_blocks(counts, [*keys, "probability", "patient"])

    def summarize_block(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        return _summarize_score_block(block, resamples, seed).assign(
            **dict(zip(keys, key))
        )

    resample_keys = [*keys, "resample"]
    segments = (
        blocked_counts.groupBy(*keys, BLOCK)
        .applyInPandas(
            summarize_block, f"{scores.select(*keys).schema.toDDL()}, {_SEGMENT_SCHEMA}"
        )
        .groupBy(*resample_keys, "probability")
        .agg(
            *(F.sum(name).alias(name) for name in ("positives", "negatives", "surplus"))
        )
    )
    tail_prob = (1 - level) / 2
    intervals = (
        ranking.with_cumulative_counts(segments, resample_keys)
        .groupBy(*resample_keys)
        .agg(ranking.auroc(plus="surplus").alias("auroc"))
        .groupBy(*keys)
        .agg(
            F.max(when(col("resample") == _ORIGINAL_SAMPLE_ID, col("auroc"))).alias(
                "auroc"
            ),
            percentile(
                when(col("resample") != _ORIGINAL_SAMPLE_ID, col("auroc")),
                [tail_prob, 1 - tail_prob],
            ).alias("ends"),
        )
        .where(col("auroc").isNotNull())
    )
    patient_counts = blocked_counts.groupBy(*keys).agg(
        count_distinct("patient").alias("n_patients")
    )
    return patient_counts.join(intervals, list(keys)).selectExpr(
        *keys, "n_patients", "auroc", "ends[0] AS ci_low", "ends[1] AS ci_high"
    )
