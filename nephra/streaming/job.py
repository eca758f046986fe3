"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import ExitStack
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from nephra.session import cached
from nephra.sources.keyed_table import KeyedTable


class StreamJob(ABC):
    """Incrementally maintain a table in ``folder`` from a stream whose rows may arrive out of order.

    Results can arrive days late and must still be included, so there is no watermark. Per-episode (admission
    or stay) state is therefore kept in tables rather than in Spark's state store. Each micro-batch reads those
    tables as of the previous batch and writes under its own batch ID, which makes replay idempotent: a batch
    rerun after a restart overwrites its first attempt. The tables are bucketed by episode, so a batch reads
    and writes only the buckets of the affected episodes.
    """

    # Source tables, in the order the job expects them, and the key columns of the result table.
    feeds: ClassVar[Sequence[str]]
    keys: ClassVar[Sequence[str]]
    # Number of buckets per stored table; defaults to the number of shuffle partitions.
    buckets: ClassVar[int | None] = None
    # Whether all stored rows of an episode fit in a single task, e.g. with one row per hour.
    short_series: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.table = self._table("result", self.keys)
        self._held = ExitStack()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start(*streams).awaitTermination()

    def read(self) -> DataFrame:
        """Return the result table as of the last completed batch."""
        return self.table.read()

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame. If it aggregates, each batch contains only the updated groups."""

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_id, batch)

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with self._held:
            self.apply_batch(batch, batch_id)

    def _hold(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the batch ends."""
        return self._held.enter_context(cached(df))

    def _table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        folder = f"{self.folder}/{name}"
        return KeyedTable(
            self.spark,
            folder,
            keys,
            buckets=self.buckets,
            short_series=self.short_series,
        )

    def _with_history(
        self,
        state_table: KeyedTable,
        batch_aggregates: DataFrame,
        batch_id: int,
        agg_exprs: Sequence[Column],
    ) -> DataFrame:
        """Combine a batch's partial aggregates with the stored aggregates of the affected episodes.

        The result is cached, and ``is_changed`` flags the rows that the batch added or updated.
        """
        df = self._hold(batch_aggregates.withColumn("is_changed", lit(True)))
        if not state_table.existed_before(batch_id):
            return df
        stored_aggregates = state_table.read(
            as_of=batch_id - 1, only=df.select(state_table.keys[0]).distinct()
        )
        df = df.unionByName(stored_aggregates.withColumn("is_changed", lit(False)))
        if state_table.short_series:
            df = df.repartition(state_table.keys[0])
        return self._hold(
            df.groupBy(*state_table.keys).agg(
                *agg_exprs, F.max("is_changed").alias("is_changed")
            )
        )


def filter_changed_rows(df: DataFrame) -> DataFrame:
    """Return the changed rows that need to be upserted, without the ``is_changed`` flag."""
    return df.filter("is_changed").drop("is_changed")
