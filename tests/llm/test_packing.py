from __future__ import annotations

import functools
import itertools
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from nephra.llm import queries
from nephra.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from nephra.llm.packing import assemble_sequences, split_documents, pack
from nephra.llm.tables import tokenizer_path
from tests.llm.support import make_dataframe, stored, write_corpus


@functools.cache
def fewest_bins(sizes: tuple[int, ...], capacity: int, room: int = 0) -> int:
    """Return the minimum bin count by brute force, applying next-fit to every item order."""
    bin_counts = []
    for index, size in enumerate(sizes):
        remaining = sizes[:index] + sizes[index + 1 :]
        needs_new_bin = size > room
        bin_counts.append(
            needs_new_bin
            + fewest_bins(
                remaining, capacity, (capacity if needs_new_bin else room) - size
            )
        )
    return min(bin_counts, default=0)


def count_sequences(rows, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_bin_completion_is_optimal_and_can_beat_best_fit():
    rng, n_improved = random.Random(17), 0
    for _ in range(1500):
        low, high = rng.choice([(1, 30), (5, 15), (7, 17)])
        sizes = sorted(rng.randint(low, high) for _ in range(rng.randint(1, 10)))
        bins = complete_bins(sizes, 30, steps=10**6)
        assert sorted(itertools.chain(*bins)) == sizes and max(map(sum, bins)) <= 30
        assert (
            bin_count_lower_bound(sizes, 30)
            <= len(bins)
            == fewest_bins(tuple(sizes), 30)
        )
        n_improved += len(bins) < len(best_fit_decreasing(sizes, 30))
    assert n_improved > 5


def test_zero_step_budget_falls_back_to_best_fit():
    sizes = [5, 4, 4, 3, 2, 2]
    assert (
        complete_bins(sizes, 10, steps=0)
        == best_fit_decreasing(sizes, 10)
        == [[5, 4], [4, 3, 2], [2]]
    )
    assert complete_bins(sizes, 10, steps=100) == [[5, 3, 2], [4, 4, 2]]


def test_packs_sample_documents_into_fewest_sequences_without_token_loss(
    spark, data_dir
):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    expected = []
    for doc in stored(data_dir, "documents"):
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        boundaries = [0, *reversed(range(len(ids), 0, -2048))]
        for piece, (start, end) in enumerate(itertools.pairwise(boundaries)):
            expected.append(
                (doc["doc_id"], piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    rows = queries.packed_sequences(spark, data_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert count_sequences(rows, 2048) == bin_count_lower_bound(
        [row.length for row in rows], 2048
    )


def test_sequences_preserve_token_ids_of_edge_case_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b c"),
        (4, " a" * 7),
        (4, " a" * 7),
        (5, " a" * 20_000),
    ]
    docs_df = make_dataframe(spark, "documents", rows).withColumn("length", lit("mine"))
    pieces_df = split_documents(
        docs_df, tokenizer_path(queries.BYTE_TOKENIZER), 8, end_id=9
    )
    assert [
        row.length
        for row in pieces_df.filter("doc_id = 5 AND piece < 2")
        .orderBy("piece")
        .collect()
    ] == [1, 8]
    sequences = [
        np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(pack(pieces_df, 8)).collect()
    ]
    assert sorted(map(len, sequences)) == [7] + [8] * 2502
    assert sorted(itertools.chain(*sequences)) == [9] * 6 + [64] + [257] * 20_014 + [
        269,
        275,
    ]


def test_shards_skewed_duplicates_and_packs_every_row(spark):
    rows = [(0, 7)] * 900 + [(n, 1 + n % 20) for n in range(1, 600)]
    colliding_columns = {
        name: lit("mine") for name in ("shard", "serial", "hash", "piece", "offset")
    }
    pieces_df = spark.createDataFrame(rows, "n int, length int").withColumns(
        colliding_columns
    )
    packed_rows = pack(pieces_df, 20, shard_pieces=200).collect()
    assert sorted((row.n, row.length, row.shard) for row in packed_rows) == sorted(
        (*row, "mine") for row in rows
    )
    assert count_sequences(packed_rows, 20) <= 450 + 320


def test_rejects_invalid_piece_lengths_and_accepts_empty_tables(spark, tmp_path):
    with pytest.raises(ValueError, match="3 pieces"):
        pack(spark.createDataFrame([(0,), (None,), (9,), (8,)], "length int"), 8)
    assert queries.packed_sequences(spark, write_corpus(tmp_path)).collect() == []
