"""Test that a histogram pass limits post-task garbage collection overhead on Python workers."""

from __future__ import annotations

import gc

import numpy as np

from nephra.learning.histograms import node_sums


def test_histogram_pass_excludes_loaded_modules_from_gc(spark):
    def generate_gc_probe_block(_):
        is_tracked = any(obj is np for obj in gc.get_objects())
        yield {
            "bins": np.ones((1, 1), np.uint8),
            "step": np.array([2]),
            "curvature": np.array([int(not is_tracked)]),
        }

    blocks_rdd = spark.sparkContext.parallelize(range(2), 2).mapPartitions(
        generate_gc_probe_block
    )
    assert node_sums(blocks_rdd, [(0, 0)], 2, {}, [1])[:, 0, 0, 1].tolist() == [2, 4, 8]
