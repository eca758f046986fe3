"""Exact token counts that are updated incrementally after edits, without re-encoding whole documents.

A document is split into short segments of whole pre-tokens. A segment tree over them sums token counts and character
counts, the latter to locate edits. An edit re-encodes the segments that it or its two neighbouring characters touch,
and updates their ancestor nodes. Trees are an ordinary column, so they can be stored alongside the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from nephra.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    struct_array,
)
from nephra.llm.chunks import ChunkEncoder, load_library_encoder
from nephra.llm.tasks import (
    limit_arrow_batch_bytes,
    map_texts,
    release_memory,
    share,
    iter_text_slices,
    sanitize_text,
    with_struct_fields,
)

EDITS_SCHEMA = "array<struct<start: long, deleted: long, inserted: string>>"
_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"

_CHUNKS_PER_SEGMENT = 12
# Rebuild the tree when an edited region has at least this many segments per leaf.
_REBALANCE_FACTOR = 4


class SegmentTree:
    """Segment tree of ``chars`` and ``tokens`` sums. Node 1 is the root; node i has children 2i and 2i + 1."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, segments: np.ndarray) -> SegmentTree:
        """Build a tree with one leaf per (characters, tokens) row, padded with empty leaves."""
        width = 1 << max(len(segments) - 1, 0).bit_length()
        sums = np.zeros((2 * width, 2), np.int32)
        sums[width : width + len(segments)] = segments
        while width > 1:
            sums[width // 2 : width] = (
                sums[width : 2 * width : 2] + sums[width + 1 : 2 * width : 2]
            )
            width //= 2
        return cls(*sums.T)

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing the character at ``position``, and that leaf's start offset."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + (left_chars := self.chars.item(node)):
                node, start = node + 1, start + left_chars
        return node, start

    def replace(self, first: int, last: int, segments: np.ndarray) -> None:
        """Distribute new segments evenly over leaves ``first`` to ``last`` and update their ancestors."""
        num_leaves = last + 1 - first
        if len(segments) >= _REBALANCE_FACTOR * num_leaves:
            leaves = np.column_stack([self.chars, self.tokens])
            leaves = np.vstack(
                [leaves[len(leaves) // 2 : first], segments, leaves[last + 1 :]]
            )
            rebuilt = SegmentTree.over(leaves[leaves[:, 0] > 0])
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        for sums, values in zip((self.chars, self.tokens), segments.T.tolist()):
            for leaf in range(num_leaves):
                sums[first + leaf] = sum(
                    values[
                        leaf
                        * len(values)
                        // num_leaves : (leaf + 1)
                        * len(values)
                        // num_leaves
                    ]
                )
            low, high = first, last
            while low > 1:
                low, high = low // 2, high // 2
                for node in range(low, high + 1):
                    sums[node] = sums.item(2 * node) + sums.item(2 * node + 1)


def _compute_segment_counts(texts: pa.Array, encoder: ChunkEncoder) -> list[np.ndarray]:
    """Return an array for each text, with one (characters, tokens) row per segment."""
    chunks = encoder.chunks(texts)
    sizes = np.column_stack(
        [pc.utf8_length(chunks.distinct.cast(pa.string())), np.diff(chunks.id_offsets)]
    )
    starts = np.flatnonzero(
        concat_ranges(0, np.diff(chunks.offsets)) % _CHUNKS_PER_SEGMENT == 0
    )
    segments = row_sums(
        sizes.take(chunks.codes, axis=0), np.append(starts, len(chunks.codes))
    )
    return [
        segments[start:end]
        for start, end in pairwise(np.searchsorted(starts, chunks.offsets).tolist())
    ]


def build_trees(texts: pa.Array, encoder: ChunkEncoder) -> list[SegmentTree]:
    return [
        SegmentTree.over(segments)
        for segments in _compute_segment_counts(texts, encoder)
    ]


def apply_edits_in_place(
    texts: list[str],
    trees: list[SegmentTree],
    edits: list[list[dict]],
    encoder: ChunkEncoder,
) -> None:
    """Apply each text's edits in order. The regions affected by every text's n-th edit are encoded in one batch."""
    rows = range(len(texts))
    for edit_index in range(max(map(len, edits), default=0)):
        rows = [row for row in rows if edit_index < len(edits[row])]
        leaf_ranges, regions = [], []
        for row in rows:
            text = texts[row]
            tree = trees[row]
            edit = edits[row][edit_index]
            start = min(max(edit["start"], 0), len(text))
            end = min(start + max(edit["deleted"] or 0, 0), len(text))
            inserted = edit["inserted"] or ""
            # Segment boundaries depend on the character on either side, so include the edit's two neighbours.
            first, region_start = tree.leaf_at(max(start - 1, 0))
            last, last_start = tree.leaf_at(max(min(end, len(text) - 1), 0))
            leaf_ranges.append((first, last))
            regions.append(
                text[region_start:start]
                + inserted
                + text[end : last_start + tree.chars.item(last)]
            )
            texts[row] = text[:start] + inserted + text[end:]
        for row, (first, last), segments in zip(
            rows,
            leaf_ranges,
            _compute_segment_counts(pa.array(regions, pa.string()), encoder),
        ):
            trees[row].replace(first, last, segments)


def _trees_to_columns(trees: list[SegmentTree]) -> dict:
    offsets = lengths_to_offsets([len(tree.chars) for tree in trees])
    chars = np.concatenate([tree.chars for tree in trees])
    tokens = np.concatenate([tree.tokens for tree in trees])
    return {
        "n_tokens": tokens[offsets[:-1] + 1].astype(np.int64),
        "tree": struct_array(
            chars=list_array(chars, offsets), tokens=list_array(tokens, offsets)
        ),
    }


def _trees_from_column(
    column: pa.Array, texts: pa.Array, encoder: ChunkEncoder
) -> list[SegmentTree]:
    """Deserialize the stored trees, rebuilding any that are missing or do not match their text's length."""
    chars, tokens = column.flatten()
    bounds = list(
        pairwise(
            lengths_to_offsets(chars.value_lengths().fill_null(0).to_numpy()).tolist()
        )
    )
    chars, tokens = (sums.flatten().to_numpy().copy() for sums in (chars, tokens))
    trees = [SegmentTree(chars[start:end], tokens[start:end]) for start, end in bounds]
    lengths = pc.utf8_length(texts).to_pylist()
    stale_rows = [
        row
        for row, tree in enumerate(trees)
        if tree.chars[1:2].tolist() != [lengths[row]]
    ]
    for row, tree in zip(
        stale_rows, build_trees(texts.take(pa.array(stale_rows, pa.int64())), encoder)
    ):
        trees[row] = tree
    return trees


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the exact count for the whole text, and the ``tree`` that ``apply_edits`` needs.

    Null and empty texts have 0 tokens. No shuffle is needed: duplicate rows are preserved, empty input gives empty
    output, and other columns pass through unless an added column of the same name replaces them.
    """
    encoder = share(docs.sparkSession, load_library_encoder(tokenizer_file))

    def count_batch(texts: pa.Array) -> pa.Array:
        return struct_array(**_trees_to_columns(build_trees(texts, encoder.value)))

    return with_struct_fields(
        docs, map_texts(count_batch, f"n_tokens long, tree {_TREE_SCHEMA}", text)
    )


def apply_edits(
    docs: DataFrame, tokenizer_file: str, text: str = "text", edits: str = "edits"
) -> DataFrame:
    """Apply each row's ``edits``, update its text, ``n_tokens`` and ``tree``, and add ``token_change``.

    ``docs`` is the output of ``count_tokens`` or of this function, with the same tokenizer. An edit is a struct
    (start, deleted, inserted): it replaces ``deleted`` characters at ``start``, a zero-based offset into the text
    after all preceding edits. Edits at the same position therefore apply in the order given.

    Ranges are clipped to the text. A null text or ``inserted`` is treated as empty, and a null ``deleted`` as 0.
    A null list, a null edit and an edit without a start are no-ops. If a row's tree is null or the tree column is
    missing, the text is counted first. Rows and other columns are handled as in ``count_tokens``.
    """
    encoder = share(docs.sparkSession, load_library_encoder(tokenizer_file))

    def edit_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch_texts, batch_trees, batch_edits in batches:
            for rows in iter_text_slices(batch_texts):
                texts = batch_texts[rows].to_pylist()
                trees = _trees_from_column(
                    batch_trees[rows], batch_texts[rows], encoder.value
                )
                previous_counts = [tree.tokens.item(1) for tree in trees]
                apply_edits_in_place(
                    texts,
                    trees,
                    [row_edits or [] for row_edits in batch_edits[rows].to_pylist()],
                    encoder.value,
                )
                columns = {
                    text: pa.array(texts, pa.string()),
                    **_trees_to_columns(trees),
                }
                yield struct_array(
                    **columns, token_change=columns["n_tokens"] - previous_counts
                )
        release_memory()

    limit_arrow_batch_bytes(docs.sparkSession)
    has_trees = dict(docs.dtypes).get("tree") == _TREE_SCHEMA.replace(" ", "")
    tree = col("tree") if has_trees else lit(None).cast(_TREE_SCHEMA)
    valid_edits = F.filter(
        col(edits).cast(EDITS_SCHEMA), lambda edit: edit["start"].isNotNull()
    )
    edit_udf = arrow_udf(
        edit_batches,
        f"`{text}` string, n_tokens long, tree {_TREE_SCHEMA}, token_change long",
    )
    return with_struct_fields(
        docs, edit_udf.asNondeterministic()(sanitize_text(text), tree, valid_edits)
    )
