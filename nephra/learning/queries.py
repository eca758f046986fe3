"""Model training and tuning queries. Each takes a Spark session and a directory of typed tables.

``dataset`` is ``"hosp"`` or ``"icu"``. Hyperparameter searches take a ``Budget``; other fits take a ``TrainingConfig``.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nephra.evaluation.scores import with_decision
from nephra.learning import explanation
from nephra.learning.boosting import TreeParams
from nephra.learning.fitting import (
    FINAL_PATIENCE,
    CheckpointedFit,
    TrainingConfig,
    ValidationConfig,
    fit,
    evaluate_stages,
)
from nephra.learning.matrix import MAX_BINS, aggregate_duplicate_samples, training_set
from nephra.learning.model import BoostedModel
from nephra.operators.splits import SEED, with_split, with_temporal_split
from nephra.plans import icu
from nephra.plans.catalog import DATASETS
from nephra.rules import LABEL
from nephra.session import (
    cached,
    checkpoint,
    run_in_parallel,
    create_scratch_dir,
    checkpoint_to_parquet,
    union_all,
)
from nephra.sources.tables import ICU_TABLES, read_table, read_tables, write_table

_IS_TRAIN = "split = 'train'"
_IS_TUNE = "split = 'tune'"
_IS_TEST = "split = 'test'"


def load_split_samples(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Build a dataset, checkpoint it to avoid recomputation, and assign each sample a ``split``."""
    return with_split(
        checkpoint_to_parquet(DATASETS[dataset].build(spark, data_dir), "samples")
    )


def _sample_columns(dataset: str) -> list[str]:
    return [DATASETS[dataset].source, "charttime", "subject_id", LABEL]


def boosted_trees_fit(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "icu",
    recipe: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Fit class-weighted boosted trees on the train split and score every sample."""
    samples = load_split_samples(spark, data_dir, dataset)
    return (
        recipe.fit(samples.filter(_IS_TRAIN))
        .score(samples)
        .select(*_sample_columns(dataset), "split", "probability")
    )


def checkpoint_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: str = "icu",
    recipe: TrainingConfig = TrainingConfig(60),
    every: int = 20,
) -> DataFrame:
    """Train with checkpointing, then reload each checkpoint and score every sample with it."""
    samples = load_split_samples(spark, data_dir, dataset)
    checkpoint_dir = output_dir or create_scratch_dir(spark, "checkpoints")
    with training_set(samples.filter(_IS_TRAIN), recipe.max_bins) as train:
        trainer = CheckpointedFit(
            train, recipe.params, checkpoint_dir, recipe.rounds, every, recipe.seed
        )
        trainer.run()
    models = [
        BoostedModel.load(spark, trainer.path(n))
        for n in (*range(every, recipe.rounds, every), recipe.rounds)
    ]
    if any(model != models[-1].first(len(model.trees)) for model in models):
        raise ValueError(
            f"the checkpoints in {checkpoint_dir} do not all stem from one fit"
        )
    source_col, time_col, *other_cols = _sample_columns(dataset)
    return (
        models[-1]
        .score_stages(samples, [len(model.trees) for model in models])
        .select(source_col, time_col, "n_trees", *other_cols, "split", "probability")
    )


def refit_resume(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "icu",
    recipe: TrainingConfig = TrainingConfig(),
    every: int = 20,
) -> DataFrame:
    """Score every sample with both a resumed and an uninterrupted fit, to show that they agree.

    The resumed fit is stopped after its first checkpoint and restarted from the checkpoint files.
    """
    samples = load_split_samples(spark, data_dir, dataset)
    train_df = samples.filter(_IS_TRAIN)
    checkpoint_dir = create_scratch_dir(spark, "checkpoints")

    def fit_uninterrupted() -> BoostedModel:
        return recipe.fit(train_df)

    def fit_with_restart() -> tuple[int, BoostedModel]:
        with training_set(train_df, recipe.max_bins) as train:
            next(
                CheckpointedFit(
                    train,
                    recipe.params,
                    checkpoint_dir,
                    recipe.rounds,
                    every,
                    recipe.seed,
                ).steps()
            )
        with training_set(train_df, recipe.max_bins) as train:
            trainer = CheckpointedFit(
                train, recipe.params, checkpoint_dir, recipe.rounds, every, recipe.seed
            )
            return trainer.latest().rounds, trainer.run().model

    baseline_model, (resumed_from, resumed_model) = run_in_parallel(
        spark, lambda fn: fn(), [fit_uninterrupted, fit_with_restart]
    )
    return (
        baseline_model.score(resumed_model.score(samples), "unbroken_probability")
        .select(
            *_sample_columns(dataset), "split", "probability", "unbroken_probability"
        )
        .withColumns(
            {
                "resumed_from": lit(resumed_from),
                "n_trees": lit(len(resumed_model.trees)),
            }
        )
    )


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipe: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Score every hospital sample with a model both before and after a save/load round trip."""
    samples = load_split_samples(spark, data_dir, "hosp")
    model = recipe.fit(samples.filter(_IS_TRAIN))
    path = f"{output_dir or create_scratch_dir(spark, 'model')}/hosp_model.json"
    model.save(spark, path)
    scored_df = BoostedModel.load(spark, path).score(
        model.score(samples, "fitted_probability")
    )
    return with_decision(scored_df).select(
        "labevent_id",
        "subject_id",
        LABEL,
        "split",
        "probability",
        "fitted_probability",
        "predicted",
    )


def score_explanations(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "icu",
    recipe: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Return each feature's contribution to the predicted log-odds of every sample."""
    samples = load_split_samples(spark, data_dir, dataset)
    model = recipe.fit(samples.filter(_IS_TRAIN))
    return explanation.explain(
        model, samples.filter(_IS_TRAIN), model.score(samples)
    ).select(
        DATASETS[dataset].source,
        "charttime",
        "feature",
        "feature_value",
        LABEL,
        "split",
        "probability",
        "base_log_odds",
        "contribution",
    )


def model_tree_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: str = "icu",
    recipe: TrainingConfig = TrainingConfig(
        20, TreeParams(learning_rate=0.3, max_depth=9)
    ),
    gamma: float = 5.0,
    min_child_weight: int = 10,
    max_bins: int = MAX_BINS // 4,
) -> DataFrame:
    """Fit a baseline model and three variants on all samples, then write and return a table of their tree nodes.

    Each variant changes one of ``gamma``, ``min_child_weight`` and ``max_bins`` to show its effect on tree
    structure. Fits with the same ``max_bins`` share a binned training set.
    """
    samples = checkpoint(DATASETS[dataset].build(spark, data_dir))
    configs = {
        "base": recipe,
        "gamma": replace(recipe, params=replace(recipe.params, gamma=gamma)),
        "child": replace(
            recipe, params=replace(recipe.params, min_child_weight=min_child_weight)
        ),
        "bins": replace(recipe, max_bins=max_bins),
    }

    def fit_and_extract_nodes(name: str) -> DataFrame:
        config = configs[name]
        model = fit(
            training_sets[config.max_bins], config.params, config.rounds, config.seed
        ).model
        return explanation.build_node_table(model, samples).select(
            lit(name).alias("setting"), "*"
        )

    with ExitStack() as stack:
        training_sets = {
            bins: stack.enter_context(training_set(samples, bins))
            for bins in {recipe.max_bins, max_bins}
        }
        tables = run_in_parallel(spark, fit_and_extract_nodes, configs)
    return write_table(
        union_all(tables),
        output_dir or create_scratch_dir(spark, "trees"),
        f"{dataset}_tree_nodes",
    )


def _read_tuning_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tuning_trials")
