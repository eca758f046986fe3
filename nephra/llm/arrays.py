"""Vectorised ragged-array, hashing and word-splitting utilities for Arrow batches, with no per-word Python loop.

A ragged array is a flat array of values plus ``offsets``: row i is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64) + _HASH_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` unsigned values along the first axis."""
    n_windows = max(len(values) - width + 1, 0)
    hashes = np.full((n_windows, *values.shape[1:]), width, np.uint64)
    for offset in range(width):
        hashes *= _HASH_MULTIPLIER
        hashes += values[offset : offset + n_windows]
    return hashes


def lengths_to_offsets(lengths) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows], axis=0)
    return sums


def take_rows(
    values: np.ndarray, offsets: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the selected rows."""
    lengths = offsets[row_indices + 1] - offsets[row_indices]
    return values[concat_ranges(offsets[row_indices], lengths)], lengths_to_offsets(
        lengths
    )


def lookup_sorted(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(query_keys.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == query_keys, indices, -1)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of non-null strings as a ragged array."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(
        strings.buffers()[1], np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(strings.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one byte string per row."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = string_bytes(strings)
    return mix64(
        row_sums(mix64(concat_ranges(0, np.diff(offsets)) << 8 | data), offsets)
    )


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts: a ragged array of ``codes`` indexing the ``distinct`` words."""

    codes: np.ndarray
    offsets: np.ndarray
    distinct: pa.Array


ASCII_WHITE_SPACE = string.whitespace.encode()
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def split_words(texts: pa.Array, separators: bytes) -> TokenizedWords:
    """Lowercase ASCII letters and split each text on the given ASCII separators."""
    data, offsets = string_bytes(texts)
    lowercased = data.tobytes().lower()
    is_word_byte = np.frombuffer(
        lowercased.translate(bytes(code not in separators for code in range(256))), bool
    )
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    word_bytes = np.frombuffer(lowercased.translate(None, separators), np.uint8)
    encoded = binary_array(
        word_bytes, lengths_to_offsets(ends + 1 - starts)
    ).dictionary_encode()
    return TokenizedWords(
        encoded.indices.to_numpy(), np.searchsorted(starts, offsets), encoded.dictionary
    )
