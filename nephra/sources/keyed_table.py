"""Merge-on-read upserts on plain Parquet directories, for jobs that must be idempotent.

Parquet files are immutable, and rewriting a large table for a small change is wasteful. Instead, rows are hash
bucketed by the first key column, each change set is written to its own versioned directory, and reads merge a
bucket's changes with its base data. Lookups, merges and compactions access only the affected buckets.

A directory is committed once it has a completion marker, which records the directories that make up each bucket at
that version. Rewriting the latest version replaces it. Cleanup of superseded directories is left to the storage
retention policy.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, row_number, xxhash64

from nephra.operators.joins import build_key_filter
from nephra.session import union_all
from nephra.sources import files

_FOLDER_NAME_PATTERN = re.compile(r"(\d{10})-(changes|compacted|full)")
_BUCKET_COLUMN = "key_bucket"

# Rows are sorted by key, so they benefit from the delta encoding in Parquet v2.
_FILE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class _Snapshot(NamedTuple):
    """Table state after a write. ``parts`` maps each active directory, oldest first, to its active buckets."""

    version: int
    schema: str
    buckets: int
    parts: dict[str, list[int]]


def _is_changes_folder(part: str) -> bool:
    return part.endswith("-changes")


@dataclass(frozen=True)
class KeyedTable:
    """A stored table with one row per key. A bucket is compacted once it has more than ``max_changes`` change sets.

    The number of ``buckets`` is fixed at each full write and defaults to ``spark.sql.shuffle.partitions``.
    Set ``short_series`` only if all rows sharing a value of the first key column fit in one task. Rows are then
    shuffled once, by that column alone, and in their stored order, which compresses much better.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    max_changes: int = 16
    buckets: int | None = None
    short_series: bool = False

    def version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return next((snapshot.version for snapshot in self._newest_first(None)), None)

    def existed_before(self, version: int) -> bool:
        return any(self._newest_first(version - 1))

    def next_version(self) -> int:
        latest = self.version()
        return 0 if latest is None else latest + 1

    def read(
        self, as_of: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of version ``as_of``.

        ``only`` filters on values of the first key column. The scan is then pruned to the buckets for those values
        and to the row groups that overlap their range.
        """
        snapshot = next(self._newest_first(as_of), None)
        if snapshot is None:
            raise FileNotFoundError(f"nothing has been stored in {self.folder}")
        if only is None:
            return self._overlay(
                snapshot, self._load(snapshot, range(snapshot.buckets))
            )
        key = col(self.keys[0]).cast(
            self._empty(snapshot).schema[self.keys[0]].dataType
        )
        bucket_ids, key_count, min_key, max_key = only.agg(
            collect_set(_hash_bucket(key, snapshot.buckets)),
            F.count("*"),
            F.min(key),
            F.max(key),
        ).first()
        key_filter = build_key_filter(only, key_count)
        in_range = key.between(min_key, max_key)
        part_dfs = {
            name: key_filter(df.filter(in_range))
            for name, df in self._load(snapshot, bucket_ids).items()
        }
        return self._overlay(snapshot, part_dfs)

    def changed_keys(self, from_version: int, to_version: int) -> DataFrame:
        """Return the keys that may have changed in the version range ``(from_version, to_version]``."""
        snapshots = itertools.takewhile(
            lambda snapshot: snapshot.version > from_version,
            self._newest_first(to_version),
        )
        # If a change set and a compaction share a version, the change set is yielded last, so deduplication keeps it.
        changed_dfs = []
        for snapshot in {snapshot.version: snapshot for snapshot in snapshots}.values():
            name, bucket_ids = list(snapshot.parts.items())[-1]
            if not _is_changes_folder(name):
                changed_dfs = [self.read(from_version), self.read(to_version)]
                break
            changed_dfs += [
                self._empty(snapshot),
                *self._load(
                    snapshot._replace(parts={name: bucket_ids}), bucket_ids
                ).values(),
            ]
        return union_all(df.select(*self.keys) for df in changed_dfs).distinct()

    def replace(self, version: int, df: DataFrame) -> None:
        """Replace the entire table with ``df``."""
        num_buckets = self.buckets or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._write(_Snapshot(version, df.schema.toDDL(), num_buckets, {}), "full", df)

    def merge(
        self,
        version: int,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        onto: int | None = None,
    ) -> None:
        """Apply ``upserts`` and delete the keys in ``deletes``. The upsert takes precedence if a key is in both.

        Changes apply to the previous version, or to version ``onto`` if given, discarding any intermediate versions.
        """
        base_snapshot = next(
            self._newest_first(version - 1 if onto is None else onto), None
        )
        if base_snapshot is None:
            self.replace(version, upserts)
            return
        changes_df = upserts.withColumn("_deleted", lit(False))
        if deletes is not None:
            tombstones_df = deletes.select(*self.keys, lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        snapshot = self._write(
            base_snapshot._replace(version=version), "changes", changes_df
        )

        change_counts = Counter(
            itertools.chain(
                *(
                    snapshot.parts[name]
                    for name in filter(_is_changes_folder, snapshot.parts)
                )
            )
        )
        if buckets_to_compact := {
            bucket
            for bucket, count in change_counts.items()
            if count > self.max_changes
        }:
            remaining_parts = {
                name: sorted(set(bucket_ids) - buckets_to_compact)
                for name, bucket_ids in snapshot.parts.items()
            }
            self._write(
                snapshot._replace(parts=remaining_parts),
                "compacted",
                self._overlay(snapshot, self._load(snapshot, buckets_to_compact)),
            )

    def _write(
        self, base_snapshot: _Snapshot, write_type: str, df: DataFrame
    ) -> _Snapshot:
        """Write ``df`` as a new directory on top of ``base_snapshot``, then commit and return the new snapshot."""
        if base_snapshot.version < (self.version() or 0):
            raise ValueError(
                f"{self.folder} is already past version {base_snapshot.version}"
            )
        name = f"{base_snapshot.version:010}-{write_type}"
        path = f"{self.folder}/{name}"
        files.mark_incomplete(self.spark, path)
        # Rebalancing coalesces small buckets into one task and splits skewed buckets across several.
        bucketed_df = df.withColumn(
            _BUCKET_COLUMN, _hash_bucket(col(self.keys[0]), base_snapshot.buckets)
        ).hint("rebalance", _BUCKET_COLUMN)
        writer = bucketed_df.sortWithinPartitions(
            _BUCKET_COLUMN, *self.keys
        ).write.partitionBy(_BUCKET_COLUMN)
        writer.mode("overwrite").options(
            partitionOverwriteMode="static", **_FILE_OPTIONS
        ).parquet(path)
        written_buckets = sorted(
            int(child.removeprefix(f"{_BUCKET_COLUMN}="))
            for child in files.children(self.spark, path)
        )
        snapshot = base_snapshot._replace(
            parts={
                part: bucket_ids
                for part, bucket_ids in base_snapshot.parts.items()
                if bucket_ids
            }
            | {name: written_buckets}
        )
        files.mark_complete(self.spark, path, layout=snapshot._asdict())
        return snapshot

    def _load(
        self, snapshot: _Snapshot, bucket_ids: Iterable[int]
    ) -> dict[str, DataFrame]:
        """Read the given buckets, returning one DataFrame for each directory that contains any of them."""
        part_dfs, bucket_ids = {}, set(bucket_ids)
        for name, active_buckets in snapshot.parts.items():
            if paths := [
                f"{self.folder}/{name}/{_BUCKET_COLUMN}={bucket}"
                for bucket in active_buckets
                if bucket in bucket_ids
            ]:
                schema = (
                    f"{snapshot.schema}, _deleted boolean"
                    if _is_changes_folder(name)
                    else snapshot.schema
                )
                part_dfs[name] = self.spark.read.schema(schema).parquet(*paths)
        return part_dfs

    def _empty(self, snapshot: _Snapshot) -> DataFrame:
        return self.spark.createDataFrame([], snapshot.schema).limit(0)

    def _overlay(
        self, snapshot: _Snapshot, part_dfs: dict[str, DataFrame]
    ) -> DataFrame:
        base_df = union_all(
            [df for name, df in part_dfs.items() if not _is_changes_folder(name)]
            or [self._empty(snapshot)]
        )
        change_sets = [df for name, df in part_dfs.items() if _is_changes_folder(name)]
        if not change_sets:
            return base_df
        changes_df = union_all(
            df.withColumn("_age", lit(-i)) for i, df in enumerate(change_sets)
        )
        if self.short_series:
            versioned_base_df = base_df.withColumns(
                {"_deleted": lit(False), "_age": lit(1)}
            )
            return self._current(
                changes_df.unionByName(versioned_base_df).repartition(self.keys[0])
            ).select(*base_df.columns)
        unchanged_df = base_df.join(changes_df, list(self.keys), "left_anti")
        return unchanged_df.select(*base_df.columns).unionByName(
            self._current(changes_df).select(*base_df.columns)
        )

    def _current(self, versions_df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy("_age", "_deleted")
        return versions_df.withColumn("_rank", row_number().over(newest_first)).filter(
            "_rank = 1 AND NOT _deleted"
        )

    def _newest_first(self, as_of: int | None) -> Iterator[_Snapshot]:
        """Yield committed snapshots, newest first. Within a version, the compaction precedes the change set."""
        for name in reversed(files.children(self.spark, self.folder)):
            match = _FOLDER_NAME_PATTERN.fullmatch(name)
            if match and (as_of is None or int(match[1]) <= as_of):
                if marker := files.read_completion_marker(
                    self.spark, f"{self.folder}/{name}"
                ):
                    yield _Snapshot(**marker["layout"])


def _hash_bucket(key: Column, num_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(num_buckets))
