"""Model training with learning curves, early stopping and resumable checkpoints."""

from __future__ import annotations

import fnmatch
import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count

from nephra.learning.boosting import Booster, TreeParams
from nephra.learning.matrix import MAX_BINS, TrainingSet, digest, training_set
from nephra.learning.model import BoostedModel
from nephra.learning.stages import ranking_metrics_by_stage, with_margin
from nephra.operators.splits import SEED
from nephra.session import checkpoint, union_all
from nephra.sources import files

log = logging.getLogger(__name__)

FINAL_ROUNDS = 1500
FINAL_PATIENCE = 50
CHECKPOINT_ROUNDS = 50

# Limits shuffle size: each evaluated stage adds about ten bytes per distinct score.
_STAGES_PER_PASS = 50

# Checkpoint the rows with their margins once a pass would have to reapply this many earlier trees.
_TREES_PER_MARGINS = 150


class StagedEvaluator:
    """Evaluates successive stages of one model on the ``n_rows`` rows of ``matrix.aggregate_duplicate_samples``.

    Margins from earlier trees are checkpointed, so late stages cost no more than early ones.
    """

    def __init__(
        self, distinct_df: DataFrame, n_rows: int, keys: Sequence[str] = ()
    ) -> None:
        self._rows = distinct_df
        self._n_rows = n_rows
        self._keys = keys
        self._n_applied = 0

    def measure(self, model: BoostedModel, stages: Sequence[int]) -> DataFrame:
        """Return ``auroc`` and ``average_precision`` per key for each ``n_trees`` in the ascending ``stages``."""
        if len(stages) > _STAGES_PER_PASS:
            batches = (
                stages[start : start + _STAGES_PER_PASS]
                for start in range(0, len(stages), _STAGES_PER_PASS)
            )
            return union_all(
                checkpoint(self.measure(model, batch)) for batch in batches
            )
        if stages[0] - self._n_applied >= _TREES_PER_MARGINS:
            self._rows = checkpoint(
                with_margin(self._rows, model.first(stages[0]), self._n_applied)
            )
            self._n_applied = stages[0]
        return ranking_metrics_by_stage(
            model, self._rows, stages, self._keys, self._n_rows, self._n_applied
        )


def evaluate_stages(
    model: BoostedModel,
    eval_data: DataFrame | StagedEvaluator,
    stages: Sequence[int],
    keys: Sequence[str] = (),
    n_rows: float = math.inf,
) -> DataFrame:
    """Return ``auroc`` and ``average_precision`` per key for each ``n_trees`` in ``stages``.

    ``eval_data`` is the output of ``matrix.aggregate_duplicate_samples`` and is counted unless ``n_rows`` is given.
    To evaluate a model repeatedly during training, pass a :class:`StagedEvaluator` instead, which supplies its own
    keys and row count.
    """
    if isinstance(eval_data, StagedEvaluator):
        return eval_data.measure(model, stages)
    n_rows = int(n_rows) if math.isfinite(n_rows) else eval_data.count()
    return StagedEvaluator(eval_data, n_rows, keys).measure(model, stages)


@dataclass(frozen=True)
class ValidationConfig:
    """The tune split, from ``matrix.aggregate_duplicate_samples``, and the early stopping patience in rounds."""

    distinct: DataFrame
    patience: int = FINAL_PATIENCE
    meter: StagedEvaluator | None = None

    @cached_property
    def _facts(self) -> Row:
        return self.distinct.agg(
            digest(self.distinct).alias("digest"), count("*").alias("n_rows")
        ).first()

    @property
    def identity(self) -> list[int]:
        """The fingerprint a checkpoint must match to resume with this validation config."""
        return [self._facts.digest, self.patience]

    def for_one_fit(self) -> ValidationConfig:
        """Return a copy with a new evaluator in ``meter``, which holds state for a single fit."""
        return replace(self, meter=StagedEvaluator(self.distinct, self._facts.n_rows))

    def scores(self, model: BoostedModel, first_round: int) -> tuple[float, ...]:
        """Return the average precision for each round from ``first_round`` on, or 0 if the split has no positives."""
        stages = range(first_round + 1, len(model.trees) + 1)
        metrics = evaluate_stages(
            model, self.meter or self.distinct, stages, n_rows=self._facts.n_rows
        ).collect()
        if not metrics:
            raise ValueError("the tune split is empty")
        return tuple(
            row.average_precision or 0.0
            for row in sorted(metrics, key=lambda row: row.n_trees)
        )


@dataclass(frozen=True)
class FitResult:
    """A fitted model and, if validation was used, its per-round scores on the tune split."""

    model: BoostedModel
    tune_curve: tuple[float, ...] = ()

    @property
    def rounds(self) -> int:
        return len(self.model.trees)


def fit(
    train: TrainingSet,
    params: TreeParams,
    max_rounds: int,
    seed: int = SEED,
    validation: ValidationConfig | None = None,
    resume_from: FitResult | None = None,
    should_prune: Callable[[Sequence[float]], bool] | None = None,
) -> FitResult:
    """Train until the model has ``max_rounds`` trees, starting from ``resume_from`` if given.

    With ``validation``, training stops ``patience`` rounds after the best round, or when ``should_prune`` returns
    true for the learning curve so far. The callback runs each time the round count triples, and the rounds in
    between are evaluated in one pass.
    """
    resume_from = resume_from or FitResult(BoostedModel(train.features))
    with Booster(train, params, seed, resume_from.model.trees) as booster:
        return _continue_training(
            booster,
            resume_from,
            max_rounds,
            validation and validation.for_one_fit(),
            should_prune,
        )


def _continue_training(
    booster: Booster,
    result: FitResult,
    max_rounds: int,
    validation: ValidationConfig | None,
    should_prune: Callable[[Sequence[float]], bool] | None = None,
) -> FitResult:
    if validation is None:
        return FitResult(booster.grow_to(max_rounds))
    while True:
        stop_round = min(
            max_rounds, (result.model.best_round or 0) + validation.patience + 1
        )
        if result.rounds >= stop_round or (
            should_prune and should_prune(result.tune_curve)
        ):
            return result
        model = booster.grow_to(
            min(stop_round, max(1, 3 * result.rounds)) if should_prune else stop_round
        )
        curve = result.tune_curve + validation.scores(model, result.rounds)
        result = FitResult(replace(model, best_round=curve.index(max(curve))), curve)


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training a fixed number of rounds. The default round count suits the default learning rate."""

    rounds: int = 40
    params: TreeParams = TreeParams()
    max_bins: int = MAX_BINS
    seed: int = SEED

    def fit(self, samples: DataFrame) -> BoostedModel:
        with training_set(samples, self.max_bins) as train:
            return fit(train, self.params, self.rounds, self.seed).model


@dataclass(frozen=True)
class CheckpointedFit:
    """A long-running fit that checkpoints its model to ``folder`` at intervals of ``every`` rounds and at the end.

    On restart, it resumes from the latest checkpoint and produces the same trees as an uninterrupted run.
    Checkpoints that are partially written or come from different samples or settings are ignored.
    """

    train: TrainingSet
    params: TreeParams
    folder: str
    max_rounds: int = FINAL_ROUNDS
    every: int = CHECKPOINT_ROUNDS
    seed: int = SEED
    validation: ValidationConfig | None = None

    def path(self, rounds: int) -> str:
        """Return the path of a checkpoint file, readable by ``BoostedModel.load``."""
        return f"{self.folder}/round-{rounds:06}.json"

    def latest(self) -> FitResult:
        """Load the latest valid checkpoint, or return a result with zero rounds if there is none."""
        spark = self.train.rows.sparkSession
        for name in reversed(
            fnmatch.filter(files.children(spark, self.folder), "round-*.json")
        ):
            payload = files.read_json(spark, f"{self.folder}/{name}")
            if (
                payload
                and payload["origin"] == self._origin()
                and len(payload["trees"]) <= self.max_rounds
            ):
                return FitResult(
                    BoostedModel.from_dict(payload), tuple(payload["tune_curve"])
                )
        return FitResult(BoostedModel(self.train.features))

    def steps(self) -> Iterator[FitResult]:
        """Fit the remaining rounds, yielding each checkpoint once it is saved."""
        saved = self.latest()
        validation = self.validation and self.validation.for_one_fit()
        log.info("fitting from round %d", saved.rounds)
        with Booster(self.train, self.params, self.seed, saved.model.trees) as booster:
            while True:
                target_rounds = min(
                    self.max_rounds,
                    saved.rounds - saved.rounds % self.every + self.every,
                )
                result = _continue_training(booster, saved, target_rounds, validation)
                if result.rounds == saved.rounds:
                    return
                payload = {
                    **result.model.to_dict(),
                    "tune_curve": result.tune_curve,
                    "origin": self._origin(),
                }
                files.write_json(
                    self.train.rows.sparkSession,
                    self.path(result.rounds),
                    payload,
                    indent=None,
                )
                saved = result
                yield saved

    def run(self) -> FitResult:
        for _ in self.steps():
            pass
        return self.latest()

    def _origin(self) -> dict[str, Any]:
        return {
            "samples": self.train.identity,
            "features": list(self.train.features),
            "params": asdict(self.params),
            "seed": self.seed,
            "validation": self.validation and self.validation.identity,
        }
