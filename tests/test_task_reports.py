"""Test that the task results of a boosting pass are compact and lossless."""

from __future__ import annotations

import pickle

import numpy as np
import pytest
from pyspark import RDD

from nephra.learning import histograms

LEVEL_ARGS = [(feature, 0) for feature in range(6)], 256, {1: (0, 127)}, [2, 3]


@pytest.fixture(scope="module")
def block():
    rng = np.random.default_rng(0)
    return {
        "bins": rng.integers(0, 256, (6, 20_000), np.uint8),
        "step": rng.integers(-1024, 1025, 20_000, np.int16),
        "curvature": rng.integers(1, 1000, 20_000, np.uint16),
    }


def test_task_result_size_is_bounded_per_nonempty_bin(spark, block, monkeypatch):
    original_collect, task_results = RDD.collect, []
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: task_results.extend(original_collect(rdd)) or task_results,
    )
    sums = histograms.node_sums(spark.sparkContext.parallelize([block], 1), *LEVEL_ARGS)
    assert np.array_equal(sums, histograms.block_sums([block], *LEVEL_ARGS))
    assert len(pickle.dumps(task_results)) < 14 * np.count_nonzero(sums[0])


@pytest.mark.parametrize("most_reports", [2, 64])
def test_task_results_aggregate_correctly_with_empty_partitions(
    spark, block, monkeypatch, most_reports
):
    monkeypatch.setattr(histograms, "_MOST_REPORTS", most_reports)
    sums = histograms.node_sums(
        spark.sparkContext.parallelize([block] * 3, 9), *LEVEL_ARGS
    )
    assert np.array_equal(sums, 3 * histograms.block_sums([block], *LEVEL_ARGS))
