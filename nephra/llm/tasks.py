"""Execution helpers for the corpus operators: size-limited batches, model broadcasting and salting of skewed keys."""

from __future__ import annotations

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from nephra.llm.arrays import slice_by_size
from nephra.operators.joins import join_lookup

# Vectorised operations need tens of bytes of working memory per byte of text, plus a small per-row overhead.
_BATCH_BYTES = 1 << 20
_ROW_BYTES = 64

_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 8 << 20


def sanitize_text(column: str) -> Column:
    """Prepare text for the operators by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    return slice_by_size(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES, _BATCH_BYTES
    )


def iter_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches limited to about 1 MB of ``text`` and 16,384 rows. Individual texts are never split."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            yield batch[row_slice]
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS after a task or model fit, so that idle Python processes do not retain it."""
    pa.default_memory_pool().release_unused()
    # NumPy uses the C heap, which PyArrow never trims: every pool's ``release_unused`` acts on the default pool.
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB instead of Spark's default 64 MB, unless the session already sets a limit."""
    spark.conf.set(
        _TRANSFER_SETTING, spark.conf.get(_TRANSFER_SETTING, str(_TRANSFER_BYTES))
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: str
) -> Column:
    """Apply ``func`` to size-limited batches of whole texts. The other columns never leave the JVM."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts):
                yield func(texts[row_slice])
        release_memory()

    limit_arrow_batch_bytes(SparkSession.active())
    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(sanitize_text(column))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing any existing columns with the same names."""
    temp_col = "_" * (1 + max(map(len, df.columns)))
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


class _PickleByValue:
    """Serialises a value and its class definitions with cloudpickle. Unpickling returns the unwrapped value."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once and caches it across tasks.

    Also releases the memory used to build and pickle the model, which would otherwise be held until the session ends.
    """
    broadcast_model = spark.sparkContext.broadcast(_PickleByValue(model))
    release_memory()
    return broadcast_model


def salt_skewed_keys(
    df: DataFrame, keys: Sequence[str], target_weight: int, salt: Column, weight: Column
) -> DataFrame:
    """Hash each key's rows by ``salt`` into ``parts`` buckets, so that each ``part`` totals about ``target_weight``."""
    part_counts = df.groupBy(*keys).agg(
        ceil(F.sum(weight) / target_weight).alias("parts")
    )
    return join_lookup(df, part_counts, keys).withColumn(
        "part", pmod(xxhash64(salt), "parts")
    )
