"""Chunked tokenisation: split texts at guaranteed token boundaries and encode each distinct chunk once."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from nephra.llm.arrays import binary_array, string_bytes, take_rows

# Unicode's White_Space characters.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Pre-tokenizer pattern for end-of-word BPE vocabularies. Byte-level tokenizers have a built-in pattern.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Lookup tables indexed by byte value. Non-ASCII whitespace is indexed by its last two UTF-8 bytes.
_IS_SPACE, _IS_PUNCTUATION, _IS_ALPHANUMERIC = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (string.whitespace, ".,!?;:", string.ascii_letters + string.digits)
)
_ENDS_WIDE_SPACE = np.isin(
    np.arange(1 << 16),
    [
        int.from_bytes(space.encode()[-2:], "big")
        for space in WHITE_SPACE
        if not space.isascii()
    ],
)

_LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_CACHE = pa.schema({"chunk": pa.binary(), "ids": pa.list_(pa.int32())})
_CACHE_BYTES = 20 << 20
# Encoding one chunk takes about as long as scanning this many cache entries.
_ENCODING_COST = 500


def _steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def read_tokenizer(path: str) -> str:
    """Read a ``tokenizer.json`` and validate that it is a BPE tokenizer whose ids are unaffected by chunking."""
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    spec = json.loads(tokenizer_json)
    pre_tokenizers = _steps(spec["pre_tokenizer"], "pretokenizers")
    byte_steps = [
        step
        for step in pre_tokenizers
        if step["type"] == "ByteLevel" and not step["add_prefix_space"]
    ]
    word_steps = [
        step
        for step in pre_tokenizers
        if step.get("pattern") == {"Regex": WORD_PATTERN} and step["invert"]
    ]
    added_tokens = spec["added_tokens"]
    added_offsets, _ = chunk_offsets(
        *string_bytes(
            pa.array([token["content"] for token in added_tokens], pa.string())
        )
    )
    if (
        spec["model"]["type"] != "BPE"
        or spec["model"].get("dropout")
        or any(
            step not in _LOCAL_NORMALISERS
            for step in _steps(spec["normalizer"], "normalizers")
        )
        or pre_tokenizers != word_steps + byte_steps
        or not (word_steps or any(step["use_regex"] for step in byte_steps))
        or any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word", "normalized")
        )
        or len(added_offsets) > len(added_tokens) + 1
    ):
        raise ValueError(
            f"{path} is not a byte-level or word-end BPE tokenizer of a supported kind"
        )
    return tokenizer_json


def chunk_offsets(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets of the chunks and each text's offset into those chunks.

    A chunk starts where ASCII whitespace follows non-whitespace, and where common punctuation follows an ASCII
    letter or digit. These positions are always pre-token boundaries, regardless of the surrounding text.
    """
    candidates = np.flatnonzero((_IS_SPACE | _IS_PUNCTUATION)[data[1:]]) + 1
    prev_byte = data[candidates - 1]
    prev_two_bytes = (
        data[np.maximum(candidates - 2, 0)].astype(np.uint16) << 8 | prev_byte
    )
    after_space = _IS_SPACE[prev_byte] | _ENDS_WIDE_SPACE[prev_two_bytes]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        _IS_SPACE[data[candidates]], ~after_space, _IS_ALPHANUMERIC[prev_byte]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return boundaries, np.searchsorted(boundaries, offsets)


class Chunks(NamedTuple):
    """Dictionary-encoded texts: ragged ``codes`` index the ``distinct`` chunks, whose token ids are also ragged."""

    codes: np.ndarray
    offsets: np.ndarray
    distinct: pa.Array
    ids: np.ndarray
    id_offsets: np.ndarray


class ChunkEncoder:
    """Encodes batches of texts with the given chunk-encoding function, caching recently used chunks."""

    def __init__(self, encode_chunks: Callable[[list[str]], Iterable[list[int]]]):
        self._encode_chunks = encode_chunks
        self._known = _CACHE.empty_table()

    def chunks(self, texts: pa.Array) -> Chunks:
        data, offsets = string_bytes(texts)
        boundaries, offsets = chunk_offsets(data, offsets)
        encoded = binary_array(data, boundaries).dictionary_encode()
        distinct = encoded.dictionary
        bypass_cache = len(distinct) * _ENCODING_COST < len(self._known)
        ids = self._afresh(distinct) if bypass_cache else self._through_cache(distinct)
        return Chunks(
            encoded.indices.to_numpy(),
            offsets,
            distinct,
            ids.values.to_numpy(),
            ids.offsets.to_numpy(),
        )

    def _afresh(self, distinct: pa.Array) -> pa.Array:
        return pa.array(
            self._encode_chunks(distinct.cast(pa.string()).to_pylist()), _CACHE.types[1]
        )

    def _through_cache(self, distinct: pa.Array) -> pa.Array:
        indices = pc.index_in(self._known["chunk"], distinct)
        hits = indices.drop_null().to_numpy()
        misses = np.setdiff1d(np.arange(len(distinct)), hits, assume_unique=True)
        new_ids = self._afresh(distinct.take(misses))
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(indices.is_valid()).chunks, new_ids]
        )
        ids = ids.take(np.argsort(np.concatenate([hits, misses])))

        cache = pa.concat_tables(
            [
                pa.table([distinct, ids], schema=_CACHE),
                self._known.filter(indices.is_null()),
            ]
        )
        self._known = cache[
            : len(cache) * _CACHE_BYTES // max(cache.nbytes, _CACHE_BYTES)
        ]
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each text as a ragged array."""
        chunks = self.chunks(texts)
        ids, id_offsets = take_rows(chunks.ids, chunks.id_offsets, chunks.codes)
        return ids, id_offsets[chunks.offsets]


def load_library_encoder(tokenizer_file: str) -> ChunkEncoder:
    """Load an encoder that matches ``tokenizers`` exactly, without adding special tokens, truncating or padding."""
    tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_file))
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_chunks(chunks: list[str]) -> Iterator[list[int]]:
        return (
            tokenizer.encode(chunk, add_special_tokens=False).ids for chunk in chunks
        )

    return ChunkEncoder(encode_chunks)
