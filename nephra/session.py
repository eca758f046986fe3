"""Session defaults, shared scratch space and concurrent Spark jobs."""

from __future__ import annotations

import functools
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from nephra.sources import files

T = TypeVar("T")
R = TypeVar("R")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Static settings that can only be set at session startup.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One dataset build or a few boosting rounds generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that the cluster configuration or the caller can override.
_DEFAULT_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("nephra").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in _DEFAULT_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors (``spark.checkpoint.dir``) and ensure checkpoints use it.

    Only a local session may leave the checkpoint directory unset; it falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if shared_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="nephra-")
    shared_dir = files.qualify_path(spark, shared_dir)
    if not f"{checkpoint_dir}/".startswith(f"{shared_dir}/"):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique directory on shared storage that is deleted when the application exits."""
    scratch_dir = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    files.create_temporary_folder(spark, scratch_dir)
    return scratch_dir


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint(eager=True)


def checkpoint_to_parquet(frame: DataFrame, prefix: str) -> DataFrame:
    """Write ``frame`` to a scratch directory as Parquet and read it back.

    Prefer this to :func:`checkpoint` for large numeric tables that are read repeatedly. Spark's native checkpoints
    store each row as an uncompressed Java object, which every reader must deserialize in full.
    """
    spark = frame.sparkSession
    path = f"{create_scratch_dir(spark, prefix)}/rows"
    # Measurements have high cardinality, so dictionary encoding is not worth the lookup cost.
    frame.write.option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)


def iter_parallel_results(
    spark: SparkSession,
    func: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = 8,
) -> Iterator[R]:
    """Run Spark jobs concurrently, submitting them and yielding their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        yield from pool.map(inheritable_thread_target(spark)(func), items)


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = 8,
) -> list[R]:
    return list(iter_parallel_results(spark, func, items, max_workers))


def follow(spark: SparkSession, func: Callable[[T], None], items: Iterable[T]) -> None:
    """Process items sequentially on a background thread while the next item is being produced.

    An exception from ``func`` propagates only once the next item is available or ``items`` is exhausted.
    """
    with ThreadPoolExecutor(1) as pool:
        future = None
        for item in items:
            if future:
                future.result()
            future = pool.submit(inheritable_thread_target(spark)(func), item)
        if future:
            future.result()


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
