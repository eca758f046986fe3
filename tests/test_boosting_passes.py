"""Tests for the cost of a boosting round and for tree parity with MLlib."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, xxhash64

from nephra.learning import boosting, histograms, matrix
from nephra.learning.boosting import TreeParams
from nephra.learning.fitting import TrainingConfig, fit
from nephra.learning.matrix import training_set
from nephra.rules import LABEL
from tests.test_learning import (
    SUBSAMPLING_PARAMS,
    SHALLOW_PARAMS,
    generate_synthetic_samples,
)


@pytest.fixture(scope="module")
def train(spark):
    with training_set(generate_synthetic_samples(spark, 0, 2000)) as dataset:
        yield dataset


def count_spark_jobs(spark, action: Callable[[], object]) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_round_runs_at_most_one_job_per_tree_level(spark, train):
    assert (
        0
        < count_spark_jobs(spark, lambda: fit(train, SHALLOW_PARAMS, 5))
        <= 5 * SHALLOW_PARAMS.max_depth
    )


@pytest.mark.parametrize(
    "params",
    [TreeParams(max_depth=9), TreeParams(max_depth=6, min_child_weight=5, gamma=2.0)],
)
def test_tree_matches_mllib_on_same_newton_steps(train, params):
    features = [
        boosting._BinnedFeature(*pair) for pair in [(0, True), (1, False), (1, True)]
    ]
    weight = train.positive_weight
    steps_df = train.rows.select(
        array_to_vector(
            array(*(expr(feature.sql(train.bins)) for feature in features))
        ).alias("features"),
        expr(f"positives * {weight!r}D + negatives AS weight"),
        expr("rint((0.5 - negatives / weight) * 1024) / 256 AS label"),
        expr("ceil(weight * 256) / 1024 AS curvature"),
    )
    cover = steps_df.agg(F.sum("curvature")).first()[0]
    mllib_params = {
        "maxDepth": params.max_depth,
        "minWeightFractionPerNode": params.min_child_weight / cover,
    }
    mllib_model = DecisionTreeRegressor(
        weightCol="curvature", maxBins=256, **mllib_params
    ).fit(steps_df)
    tree = boosting._grow_tree(
        boosting.Booster(train, params)._newton_steps(0), features, train.bins, params
    )
    expected = boosting._convert_mllib_tree(
        mllib_model, cover, features, train.bins, params
    )
    assert boosting._flatten_tree(tree, train.bins, params) == expected


def test_trees_are_independent_of_task_block_and_pass_sizes(spark, train, monkeypatch):
    expected = fit(train, SUBSAMPLING_PARAMS, 2).model
    monkeypatch.setattr(matrix, "_LEAST_TASK_ROWS", 250)
    monkeypatch.setattr(histograms, "_BLOCK_ROWS", 100)
    monkeypatch.setattr(histograms, "_MOST_REPORTS", 2)
    monkeypatch.setattr(boosting, "_CELLS_PER_PASS", 1)
    assert (
        TrainingConfig(2, SUBSAMPLING_PARAMS).fit(
            generate_synthetic_samples(spark, 0, 2000)
        )
        == expected
    )


@pytest.mark.parametrize("max_bins", [256, 300])
def test_missing_values_get_separate_margin_when_all_bins_are_used(spark, max_bins):
    samples_df = spark.range(2000).selectExpr(
        "IF(id < 1000, double(id), NULL) AS x", f"int(id >= 1000) AS {LABEL}"
    )
    for tree in TrainingConfig(3, SHALLOW_PARAMS, max_bins).fit(samples_df).trees:
        present_margin, missing_margin = tree.predict(np.array([[999.0], [np.nan]]))
        assert missing_margin == -present_margin > 0


def test_subsampling_hash_matches_spark_xxhash64(spark):
    rows = (
        spark.range(50)
        .selectExpr(
            "xxhash64(id) AS key", "xxhash64('7') AS seed", "xxhash64('7', key)"
        )
        .collect()
    )
    keys, seeds, expected = np.array(rows).T
    assert list(histograms._xxhash64(keys.astype(np.uint64), int(seeds[0]))) == list(
        expected
    )


@pytest.mark.parametrize("share", [1.0, 0.5])
def test_tree_level_reads_only_bins_and_steps_of_sampled_rows(train, share):
    blocks = (
        boosting.Booster(train, TreeParams(subsample=share))._newton_steps(0).collect()
    )
    n_bytes = sum(values.nbytes for block in blocks for values in block.values())
    assert 0 < n_bytes <= 1.1 * share * train.rows.count() * (len(train.features) + 6)


def test_trees_are_independent_of_margin_persistence_interval(train, monkeypatch):
    expected = fit(train, SUBSAMPLING_PARAMS, 10).model
    monkeypatch.setattr(boosting, "_ROUNDS_PER_MARGINS", 1)
    assert fit(train, SUBSAMPLING_PARAMS, 10).model == expected


def test_empty_subsample_leaves_scores_unchanged(train):
    assert [
        tree.value for tree in fit(train, TreeParams(subsample=1e-9), 1).model.trees
    ] == [[0.0]]


def test_single_task_training_runs_one_job_per_tree(spark, train):
    assert count_spark_jobs(spark, lambda: fit(train, TreeParams(max_depth=9), 3)) == 3


def test_single_and_multi_task_models_match_with_persisted_margins(
    spark, train, monkeypatch
):
    expected = fit(train, SUBSAMPLING_PARAMS, 10).model
    monkeypatch.setattr(matrix, "_LEAST_TASK_ROWS", 700)
    monkeypatch.setattr(boosting, "_ROUNDS_PER_REBASE", 8)
    assert (
        TrainingConfig(10, SUBSAMPLING_PARAMS).fit(
            generate_synthetic_samples(spark, 0, 2000)
        )
        == expected
    )


def test_subsampling_seed_is_hashed_without_sql_query(spark, train, monkeypatch):
    seeds = [2**31 // 10**exponent for exponent in range(11)]
    expected = (
        spark.range(1).select(*(xxhash64(lit(str(seed))) for seed in seeds)).first()
    )
    monkeypatch.setattr(
        type(spark), "sql", lambda *_: pytest.fail("a round ran a query")
    )
    assert fit(train, SUBSAMPLING_PARAMS, 2).rounds == 2
    assert tuple(map(histograms.seed_hash, seeds)) == expected


def test_task_code_is_not_reserialised_between_passes(train, monkeypatch):
    class Unpicklable:
        def __reduce__(self):
            raise AssertionError("the code was serialised again")

    level_args = (
        boosting.Booster(train, SHALLOW_PARAMS)._newton_steps(0),
        [(0, 0)],
        train.bins.max_bins,
        {},
        [1],
    )
    expected = histograms.node_sums(*level_args)
    monkeypatch.setattr(histograms, "block_sums", Unpicklable())
    assert expected.any() and np.array_equal(
        histograms.node_sums(*level_args), expected
    )


def test_root_histogram_skips_row_filtering(monkeypatch):
    rng = np.random.default_rng(0)
    features = [(0, 0), (1, 7)]
    block = {
        "bins": rng.integers(0, 8, (2, 500), np.uint8),
        "step": rng.integers(-1024, 1025, 500, np.int16),
        "curvature": rng.integers(0, 60_000, 500, np.uint16),
    }
    child_histograms = histograms.block_sums([block], features, 8, {1: (0, 3)}, [2, 3])
    monkeypatch.setattr(
        histograms,
        "_rows_at",
        lambda *_: pytest.fail("the root's rows were picked out"),
    )
    assert np.array_equal(
        histograms.block_sums([block], features, 8, {}, [1]),
        child_histograms.sum(axis=1, keepdims=True),
    )
