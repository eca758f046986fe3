"""The command line: ``python -m nephra <command>``, or the same through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import fields, is_dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from nephra.evaluation import queries as evaluation_queries
from nephra.evaluation.scores import with_decision
from nephra.jobs import datasets, end_to_end, lab_updates, staging, training
from nephra.jobs import queries as job_queries
from nephra.jobs.backfill import IcuBackfill
from nephra.jobs.worklist import build_daily_worklists
from nephra.learning import queries as learning_queries
from nephra.learning.boosting import TreeParams
from nephra.learning.budget import FULL_BUDGET, Budget
from nephra.learning.model import BoostedModel
from nephra.operators.splits import SEED, SplitRatios
from nephra.plans import queries as plan_queries
from nephra.plans import steps
from nephra.plans.catalog import DATASETS
from nephra.reports import queries as report_queries
from nephra.rules import DECISION_THRESHOLD
from nephra.session import build_session
from nephra.sources.tables import read_table, write_table, stream_table
from nephra.streaming.catalog import STREAMS, create_stream_job

Command = Callable[[SparkSession, argparse.Namespace], None]


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every table that can be asked for by name."""
    return {
        name: function
        for module in (
            plan_queries,
            steps,
            report_queries,
            evaluation_queries,
            learning_queries,
            job_queries,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith(("_", "load_"))
    }


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert the raw CSV tables into typed Parquet tables."""
    staging.stage_tables(spark, args.raw_dir, args.data_dir, args.tables)


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a dataset and save its train, tune and test splits."""
    build = datasets.build_from_tables if args.staged else datasets.build_from_raw
    report = build(
        spark,
        args.dataset,
        args.input_dir,
        args.output_dir,
        SplitRatios(*args.ratios),
        args.seed,
    )
    print(json.dumps(report, indent=2))


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune, train, evaluate and save a model from saved splits."""
    budget = _apply_cli_overrides(FULL_BUDGET, args)
    report = training.train(
        spark, args.dataset, args.data_dir, args.output_dir, budget, args.seed
    )
    print(json.dumps(report, indent=2))


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Go from raw files to evaluated models, skipping stages that are finished."""
    ratios = SplitRatios(*args.ratios)
    end_to_end.run(
        spark,
        args.raw_dir,
        args.output_dir,
        args.datasets,
        ratios,
        _apply_cli_overrides(FULL_BUDGET, args),
        args.seed,
    )
    end_to_end.summary(spark, args.output_dir, args.datasets).show()


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a Parquet table of samples with a saved model."""
    scored = BoostedModel.load(spark, args.model).score(
        spark.read.parquet(args.samples)
    )
    with_decision(scored, args.threshold).write.parquet(args.output_dir)


def _worklist(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank each midnight's admissions with a saved hospital model, and write the lists."""
    admitted = plan_queries.hospital_cohort(spark, args.data_dir)
    labs = read_table(spark, args.data_dir, "labevents")
    write_table(
        build_daily_worklists(BoostedModel.load(spark, args.model), admitted, labs),
        args.output_dir,
        "worklists",
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the unfinished years of the intensive-care dataset, or redo some."""
    backfill = IcuBackfill(spark, args.data_dir, args.output_dir)
    print(
        json.dumps(
            {
                "built": (
                    backfill.build(args.redo)
                    if args.redo
                    else backfill.resume(args.max_years)
                )
            }
        )
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge lab deliveries into the stored labs and update the stored hospital dataset."""
    lab_updates.update_hospital_dataset(spark, args.data_dir, args.output_dir)


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a live table current from the Parquet files that arrive in <feed_dir>/<table>."""
    job = create_stream_job(
        spark, args.stream, args.data_dir, args.output_dir, args.model
    )
    feeds = (
        stream_table(spark, f"{args.feed_dir}/{table}", table) for table in job.feeds
    )
    job.start(*feeds, every=args.every).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a dataset, step or report, or write it as Parquet. Model options apply to the queries that fit models."""
    query = get_query_registry()[args.name]
    parameters = inspect.signature(query).parameters
    options = {
        name: _apply_cli_overrides(own.default, args)
        for name, own in parameters.items()
        if is_dataclass(own.default)
    }
    given = dict(
        dataset=args.dataset,
        seed=args.seed,
        every=args.checkpoint_every,
        budget=_apply_cli_overrides(FULL_BUDGET, args),
    )
    options |= {
        name: value
        for name, value in given.items()
        if name in parameters and value is not None
    }
    rows = query(spark, args.data_dir, **options)
    if args.output_dir:
        rows.write.parquet(args.output_dir)
    else:
        rows.show(truncate=False)


def _apply_cli_overrides(settings: Any, args: argparse.Namespace) -> Any:
    """A dataclass of settings, and those within it, with the values that the command line gives."""
    given = {
        name: value
        for name in vars(settings)
        if (value := getattr(args, name, None)) is not None
    }
    nested = {
        name: _apply_cli_overrides(value, args)
        for name, value in vars(settings).items()
        if is_dataclass(value)
    }
    return replace(settings, **given, **nested)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="nephra", description="Kidney-injury datasets and models on Spark."
    )
    commands = parser.add_subparsers(required=True)
    choices = {
        "dataset": list(DATASETS),
        "name": sorted(get_query_registry()),
        "stream": list(STREAMS),
    }

    def command(action: Command, *positionals: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for name in positionals:
            subparser.add_argument(
                name,
                choices=choices.get(name),
                metavar=name,
                help=", ".join(choices.get(name, ())),
            )
        return subparser

    stage = command(_stage, "raw_dir", "data_dir")
    stage.add_argument(
        "--tables", nargs="+", choices=staging.RAW_TABLES, default=staging.RAW_TABLES
    )
    build = command(_build, "dataset", "input_dir", "output_dir")
    build.add_argument(
        "--staged",
        action="store_true",
        help="the input holds staged tables rather than raw files",
    )
    train = command(_train, "dataset", "data_dir")
    train.add_argument(
        "--output-dir", help="where to save the results; by default beside the splits"
    )
    run = command(_run, "raw_dir", "output_dir")
    run.add_argument("--datasets", nargs="+", choices=DATASETS, default=list(DATASETS))
    score = command(_score, "model", "samples", "output_dir")
    score.add_argument("--threshold", type=float, default=DECISION_THRESHOLD)
    command(_refresh, "data_dir", "output_dir")
    follow = command(_follow, "stream", "data_dir", "feed_dir", "output_dir")
    follow.add_argument(
        "--every", help='an interval such as "1 minute"; without it, catch up and end'
    )
    follow.add_argument("--model", help="the saved model that icu_risk_scores uses")
    backfill = command(_backfill, "data_dir", "output_dir")
    backfill.add_argument("--max-years", type=int, help="stop after this many years")
    backfill.add_argument("--redo", nargs="+", type=int, metavar="YEAR")
    command(_worklist, "model", "data_dir", "output_dir")
    query = command(_query, "name", "data_dir")
    query.add_argument("--output-dir", help="a new folder to write all rows to")
    query.add_argument("--dataset", choices=DATASETS)
    query.add_argument(
        "--rounds", type=int, help="the length of a fit that no search precedes"
    )
    query.add_argument("--seed", type=int)
    for field in fields(TreeParams):
        query.add_argument(
            f"--{field.name.replace('_', '-')}", type=type(field.default)
        )

    for subparser in (build, run):
        subparser.add_argument(
            "--ratios",
            nargs=3,
            type=float,
            default=(),
            metavar=("TRAIN", "TUNE", "TEST"),
        )
    for subparser in (train, run, query):
        for field in fields(Budget):
            flag = f"--{field.name.replace('_', '-')}"
            subparser.add_argument(flag, type=int, help=f"default: {field.default}")
    for subparser in (build, train, run):
        subparser.add_argument("--seed", type=int, default=SEED)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("nephra").setLevel(logging.INFO)
    running = SparkSession.getActiveSession()
    with nullcontext(running) if running else build_session() as spark:
        args.action(spark, args)
