"""Build word shingle sets and cheaply count singletons, the shingles that occur in only one document."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nephra.llm.arrays import (
    ASCII_WHITE_SPACE,
    binary_array,
    hash_strings,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_starts,
    sorted_distinct,
    split_words,
    string_bytes,
    window_hashes,
)
from nephra.llm.tasks import iter_text_batches

_BUCKET_TOKENS = 2_000_000
# Sentinel slot for a token that occurs in multiple texts of a batch. Batches have fewer rows than this.
_SEVERAL = 0xFFFF


class ShingleSets(NamedTuple):
    """Each text's distinct shingles, stored as a sorted row of 64-bit hashes called tokens."""

    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build the shingle sets. A text shorter than ``width`` words yields one shingle, or none if it has no words."""
        words = split_words(texts, ASCII_WHITE_SPACE)
        hashes = hash_strings(words.distinct)[words.codes]
        shingles = mix64(window_hashes(hashes, width)).view(np.int64)
        rows = []
        for start, end in pairwise(words.offsets.tolist()):
            if 0 < end - start < width:
                rows.append(
                    mix64(window_hashes(hashes[start:end], end - start)).view(np.int64)
                )
            else:
                rows.append(
                    sorted_distinct(shingles[start : max(start, end - width + 1)])
                )
        return cls(np.concatenate(rows), lengths_to_offsets([len(row) for row in rows]))

    @classmethod
    def unpack(cls, packed: pa.Array) -> ShingleSets:
        data, offsets = string_bytes(packed)
        return cls(data.view(np.int64), offsets // 8)

    def pack(self) -> pa.Array:
        return binary_array(self.tokens, self.offsets)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit fingerprint for each set."""
        sums = [
            row_sums(tokens, self.offsets)
            for tokens in (self.tokens.view(np.uint64), mix64(self.tokens))
        ]
        return binary_array(
            np.column_stack(sums).ravel(), 2 * np.arange(len(self.offsets))
        )

    def batch_name(self) -> int:
        """Return an order-sensitive hash of all the sets, used to identify the same batch across passes."""
        return int(
            mix64(hash_strings(self.fingerprints()) + mix64(np.arange(len(self.sizes))))
            .view(np.int64)
            .sum()
        )


def describe_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each (id, text) row's set ``size``, ``fingerprint``, ``batch`` id and ``slot`` (index in the batch)."""

    def describe_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            sets = ShingleSets.of_texts(batch["text"], width)
            keys = {
                "batch": np.full(len(batch), sets.batch_name()),
                "slot": np.arange(len(batch)),
            }
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "size": sets.sizes,
                    "fingerprint": sets.fingerprints(),
                    **keys,
                }
            )

    return texts.mapInArrow(
        describe_batches,
        "id long, size long, fingerprint binary, batch long, slot long",
    )


def _unpack_binary_column(
    column: pa.ChunkedArray, kind: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = string_bytes(column.combine_chunks())
    return data.view(kind), offsets // np.dtype(kind).itemsize


def _bucket_tokens(sets: ShingleSets, buckets: int) -> pa.RecordBatch:
    """Partition a batch's distinct tokens into buckets, storing each as a 32-bit truncated hash and its text's slot."""
    order = np.argsort(sets.tokens.view(np.uint64))
    tokens = sets.tokens.view(np.uint64)[order]
    slots = offsets_to_row_indices(sets.offsets).astype(np.uint16)[order]
    is_first = run_starts(tokens)
    slots[:-1][~is_first[1:]] = _SEVERAL
    tokens, slots = tokens[is_first], slots[is_first]
    bucket_ids = (
        (tokens >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    ).astype(np.int32)
    offsets = np.append(np.flatnonzero(run_starts(bucket_ids)), len(tokens))
    return pa.record_batch(
        {
            "bucket": bucket_ids[offsets[:-1]],
            "batch": np.full(len(offsets) - 1, sets.batch_name()),
            "tokens": binary_array(tokens.astype(np.uint32), offsets),
            "slots": binary_array(slots, offsets),
        }
    )


def _count_bucket_singletons(bucket: pa.Table) -> pa.Table:
    """Count the bucket's singleton tokens per batch and slot."""
    tokens, offsets = _unpack_binary_column(bucket["tokens"], np.uint32)
    slots, _ = _unpack_binary_column(bucket["slots"], np.uint16)
    order = np.argsort(tokens)
    is_first = run_starts(tokens[order])
    singletons = order[is_first & np.append(is_first[1:], True)]
    singletons = singletons[slots[singletons] != _SEVERAL]
    row_keys, counts = np.unique(
        offsets_to_row_indices(offsets)[singletons] << 16 | slots[singletons],
        return_counts=True,
    )
    offsets = np.searchsorted(row_keys >> 16, np.arange(len(bucket) + 1))
    # Counts nearly always fit in uint16, and capping them is safe because they are only lower bounds.
    slot_counts = np.column_stack(
        [row_keys & 0xFFFF, np.minimum(counts, 0xFFFF)]
    ).astype(np.uint16)
    return pa.table(
        {
            "batch": bucket["batch"],
            "tallies": binary_array(slot_counts.ravel(), 2 * offsets),
        }
    )


def _sum_singleton_counts(batch: pa.Table) -> pa.Table:
    slots, counts = (
        _unpack_binary_column(batch["tallies"], np.uint16)[0].reshape(-1, 2).T
    )
    singleton_counts = np.bincount(slots, counts).astype(np.int64)
    batch_ids = pa.repeat(batch["batch"][0], len(singleton_counts))
    return pa.table(
        {
            "batch": batch_ids,
            "slot": np.arange(len(singleton_counts)),
            "private": singleton_counts,
        }
    )


def count_singleton_tokens(
    texts: DataFrame, set_metadata: DataFrame, width: int
) -> DataFrame:
    """Compute ``private``, a lower bound on the singleton count, per ``batch`` and ``slot`` of ``set_metadata``.

    This is the only shuffle of every token in the corpus, so tokens are packed into six bytes each and deduplicated
    within each batch. Collisions between truncated hashes can only lower the bound. A batch whose boundaries differ
    from those in the ``describe_sets`` pass has a different id, so its rows get no counts.
    """
    buckets = max(
        1, math.ceil((set_metadata.agg(F.sum("size")).first()[0] or 0) / _BUCKET_TOKENS)
    )

    def partition_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            yield _bucket_tokens(ShingleSets.of_texts(batch["text"], width), buckets)

    return (
        texts.mapInArrow(
            partition_tokens, "bucket int, batch long, tokens binary, slots binary"
        )
        .repartitionById(buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(_count_bucket_singletons, "batch long, tallies binary")
        .groupBy("batch")
        .applyInArrow(_sum_singleton_counts, "batch long, slot long, private long")
    )
