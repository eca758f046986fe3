"""Isotonic calibration: the non-decreasing least-squares mapping from scores to observed risk.

The pool adjacent violators algorithm (PAVA) gives the same result in any merge order, so each block of adjacent
scores is pooled independently and the remaining pools are merged hierarchically. Pools have distinct positive
rates, so n rows produce fewer than 2 n^(2/3) pools, and about n^(1/3) in practice. By contrast, MLlib's
``IsotonicRegression`` fits one series at a time and runs its final pass on a single machine.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from nephra.operators.blocks import (
    BLOCK,
    RunningAggregate,
    assign_bounded_blocks,
    with_running_aggregates,
)
from nephra.session import checkpoint, register_module_by_value

register_module_by_value(__name__)

_BLOCKS_PER_MERGE = 64


def _pool_adjacent_violators(steps: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent steps until the positive rate is strictly increasing. Each pool is keyed by its lowest score."""
    steps = steps.sort_values("probability")
    pools: list[tuple[int, int, int]] = []
    for start_idx, (n_rows, n_positive) in enumerate(
        zip(steps["n_rows"].tolist(), steps["n_positive"].tolist())
    ):
        while pools and pools[-1][2] * n_rows >= n_positive * pools[-1][1]:
            start_idx, prev_n_rows, prev_n_positive = pools.pop()
            n_rows = n_rows + prev_n_rows
            n_positive = n_positive + prev_n_positive
        pools.append((start_idx, n_rows, n_positive))
    start_indices, n_rows, n_positive = map(list, zip(*pools))
    return steps.iloc[start_indices].assign(n_rows=n_rows, n_positive=n_positive)


def fit_isotonic(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``n_rows``, ``n_positive`` and the ``calibrated`` risk per distinct score, from ``score_counts``."""
    steps = assign_bounded_blocks(
        counts.selectExpr(
            *keys,
            "probability",
            "positives + negatives AS n_rows",
            "positives AS n_positive",
        ),
        [*keys, "probability"],
    )

    def merge_pools(pools: DataFrame, blocks_per_group: int) -> DataFrame:
        grouped = pools.withColumn("_span", expr(f"{BLOCK} div {blocks_per_group}"))
        return grouped.groupBy(*keys, "_span").applyInPandas(
            _pool_adjacent_violators, grouped.schema
        )

    pools, span = merge_pools(steps, 1), 1
    while span < steps.rdd.getNumPartitions():
        span *= _BLOCKS_PER_MERGE
        pools = merge_pools(pools, span)

    # Each pool's risk sorts just before its lowest score and risks are increasing, so a running max forward-fills it.
    risks = checkpoint(
        pools.selectExpr(
            *keys, BLOCK, "probability", "n_positive / n_rows AS calibrated"
        )
    )
    combined = steps.unionByName(risks, allowMissingColumns=True)
    return with_running_aggregates(
        combined,
        keys,
        ["probability", "n_rows"],
        {"calibrated": RunningAggregate("max", "calibrated")},
    ).where(col("n_rows").isNotNull())
