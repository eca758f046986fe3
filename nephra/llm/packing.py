"""Pack documents into fixed-length training sequences, splitting only those longer than one sequence.

Pieces are hash-partitioned into shards, so each shard has a representative length distribution, and each shard is
packed with the bin completion algorithm. The sharding overhead is less than one partially filled sequence per shard.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from nephra.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    struct_array,
)
from nephra.llm.bin_completion import complete_bins
from nephra.llm.chunks import load_library_encoder
from nephra.llm.tasks import map_texts, share
from nephra.session import checkpoint

_PIECES_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"
_MIN_SEARCH_STEPS = 200_000


def _split_token_ids(
    ids: np.ndarray, offsets: np.ndarray, capacity: int, end_id: int
) -> pa.Array:
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    piece_idx = concat_ranges(0, piece_counts)
    ends = (
        np.repeat(doc_lengths - (piece_counts - 1) * capacity, piece_counts)
        + piece_idx * capacity
    )
    lengths = np.minimum(ends, capacity)
    pieces = struct_array(
        piece=piece_idx.astype(np.int32),
        start=ends - lengths,
        length=lengths,
        ids=binary_array(ids, lengths_to_offsets(lengths)),
    )
    return list_array(pieces, lengths_to_offsets(piece_counts))


def split_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Each output row has ``key_col``, ``piece``
    (zero-based index), ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian uint32). Null
    or empty text yields one piece containing only ``end_id``. Null keys are preserved, duplicate rows produce
    duplicate pieces, and other columns are dropped.
    """
    encoder = share(docs.sparkSession, load_library_encoder(tokenizer_file))
    pieces = map_texts(
        lambda texts: _split_token_ids(*encoder.value.encode(texts), capacity, end_id),
        _PIECES_SCHEMA,
        text_col,
    )
    return docs.select(key_col, pieces.alias("pieces")).select(
        key_col, inline("pieces")
    )


def _pack_shard(shard: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    shard = shard.sort_by(
        [("length", "ascending"), ("hash", "ascending"), ("serial", "ascending")]
    )
    max_steps = max(_MIN_SEARCH_STEPS, steps_per_piece * len(shard))
    bins = complete_bins(shard["length"].to_pylist(), capacity, max_steps)
    lengths = np.concatenate(bins)
    bin_offsets = lengths_to_offsets([len(sizes) for sizes in bins])
    bin_starts = bin_offsets[offsets_to_row_indices(bin_offsets)]
    bounds = lengths_to_offsets(lengths)
    # Assign the n-th shortest piece to the n-th shortest slot.
    packed = shard.take(np.argsort(np.argsort(lengths, kind="stable")))
    return pa.table(
        {
            "piece": packed["piece"],
            "sequence_id": packed["serial"].take(bin_starts),
            "offset": bounds[:-1] - bounds[bin_starts],
        }
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    shard_pieces: int = 16_000,
    steps_per_piece: int = 100,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, leaving no gaps and minimising the number of sequences.

    Raises ``ValueError`` if any ``length`` is null or not between 1 and ``capacity``. Existing ``sequence_id`` and
    ``offset`` columns are overwritten; all others are preserved. Duplicate rows are kept, and empty input gives empty
    output. Sequence ids are arbitrary numbers. Ties on length are broken by hash.

    The search in each shard stops when its packing is proven optimal, or after ``steps_per_piece`` steps per piece.
    It returns the best packing found, which is never worse than best-fit decreasing and always includes every piece.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # Row ids distinguish duplicate rows. Checkpoint them so that they are stable across task retries.
    indexed = checkpoint(
        pieces.select(
            struct("*").alias("piece"), monotonically_increasing_id().alias("serial")
        )
    ).withColumns(
        {
            "length": col("piece.length").cast("long"),
            "hash": xxhash64(col("piece").cast("string")),
        }
    )
    num_pieces, num_valid = indexed.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces have no length from 1 to {capacity}"
        )
    num_shards = max(1, math.ceil(num_pieces / shard_pieces))
    hash_shard, row_id_shard = (
        pmod(xxhash64(column), lit(num_shards)) for column in ("hash", "serial")
    )
    # Only heavily duplicated rows can cause skew. Redistribute the rows of skewed shards by row id.
    skewed = [
        row[0]
        for row in indexed.groupBy(hash_shard)
        .count()
        .filter(col("count") > 2 * shard_pieces)
        .collect()
    ]
    sharded = indexed.withColumn(
        "shard", when(hash_shard.isin(skewed), row_id_shard).otherwise(hash_shard)
    )
    schema = (
        StructType()
        .add("piece", pieces.schema)
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = sharded.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, capacity, steps_per_piece), schema
    )
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``offsets`` where attention should reset."""
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return grouped.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )
