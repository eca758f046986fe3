"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizer.json``.

This module implements merging and decoding. Unicode normalisation and pre-tokenization are delegated to the
``tokenizers`` package, whose character tables define them, so token ids match its output on every text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from nephra.llm.arrays import list_array, lengths_to_offsets, struct_array
from nephra.llm.chunks import ChunkEncoder, read_tokenizer
from nephra.llm.tasks import map_texts, share, with_struct_fields

_TOMBSTONE = -1
_UNSUPPORTED_OPTIONS = (
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def merge_symbols(
    symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply ``merges``, a map from a pair of ids to (rank, merged id): lowest rank first, then leftmost.

    The symbols form a doubly linked list, and a heap holds the candidate pairs. The heap uses lazy deletion:
    entries made stale by a change to a neighbour are skipped when popped. Runs in O(n log n).
    """
    n_symbols, get_rule = len(symbols), merges.get
    heap = [
        (rule, left)
        for left, rule in enumerate(map(get_rule, zip(symbols, symbols[1:])))
        if rule
    ]
    heapify(heap)
    # One sentinel terminates both ends of the linked list, since it is also at index -1.
    symbols = [*symbols, _TOMBSTONE]
    next_indices = list(range(1, n_symbols + 2))
    prev_indices = list(range(-1, n_symbols))
    while heap:
        rule, left = heappop(heap)
        right = next_indices[left]
        if get_rule((symbols[left], symbols[right])) is not rule:
            continue
        merged = symbols[left] = rule[1]
        symbols[right] = _TOMBSTONE
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        next_indices[left], prev_indices[next_index] = next_index, left
        if rule := get_rule((symbols[prev_index], merged)):
            heappush(heap, (rule, prev_index))
        if rule := get_rule((merged, symbols[next_index])):
            heappush(heap, (rule, left))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class MergeEncoder:
    """Encodes strings as token ids. Special tokens map directly to ids; other pre-tokens go through BPE merges."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        model = spec["model"]
        if any(model.get(option) for option in _UNSUPPORTED_OPTIONS):
            raise ValueError(
                f"BPE models with any of {', '.join(_UNSUPPORTED_OPTIONS)} are not supported"
            )
        self._normaliser = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = {
            (self._ids[left], self._ids[right]): (rank, self._ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_tokens = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

    def __call__(self, texts: list[str]) -> Iterator[list[int]]:
        return map(self._encode, texts)

    def _encode(self, text: str) -> list[int]:
        ids = []
        for segment in self._special.split(text):
            if segment in self._special_ids:
                ids.append(self._special_ids[segment])
                continue
            if self._normaliser is not None:
                segment = self._normaliser.normalize_str(segment)
            for word, _ in self._splitter.pre_tokenize_str(segment):
                symbols = map(self._ids.get, [*word[:-1], word[-1] + self._word_end])
                ids += merge_symbols(
                    [symbol for symbol in symbols if symbol is not None], self._merges
                )
        return ids


def _build_char_to_byte_map() -> dict[int, int]:
    """Map the placeholder code points of a byte-level vocabulary back to their bytes.

    Printable bytes represent themselves; the others are assigned consecutive code points from U+0100.
    """
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return dict(enumerate(unprintable, start=256))


class Decoder:
    """Decodes token ids to text by concatenating their vocabulary strings."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"the {spec['decoder']['type']} decoder is not supported")
        vocabulary = spec["model"]["vocab"]
        if spec["decoder"]:
            char_to_byte = _build_char_to_byte_map()
            id_to_bytes = {
                token_id: token.translate(char_to_byte).encode("latin-1")
                for token, token_id in vocabulary.items()
            }
        else:
            id_to_bytes = {
                token_id: token.encode() for token, token_id in vocabulary.items()
            }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._numbers = pa.array(id_to_bytes, pa.int64())
        self._strings = pa.array(id_to_bytes.values(), pa.binary())
        self._separator = b"" if spec["decoder"] else b" "

    def decode(self, ids: pa.Array) -> pa.Array:
        indices = pc.index_in(ids.flatten(), self._numbers)
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if indices.null_count:
            offsets = lengths_to_offsets(
                indices.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            list_array(self._strings.take(indices.drop_null()), offsets),
            self._separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def broadcast_encoder(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast a ``ChunkEncoder`` to the workers. The tokenizer file only needs to exist on the driver."""
    return share(spark, ChunkEncoder(MergeEncoder(read_tokenizer(tokenizer_file))))


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Add an ``ids`` column with the full text's token ids, without truncation, padding or added special tokens.

    Special-token strings within a text are encoded as those tokens. Null and empty texts produce no ids. No shuffle
    is needed: duplicate rows are preserved, empty input gives empty output, and other columns pass through, except
    that an existing ``ids`` column is replaced.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    return docs.withColumn(
        "ids",
        map_texts(
            lambda texts: list_array(*encoder.value.encode(texts)),
            "array<int>",
            text_col,
        ),
    )


def decode(df: DataFrame, tokenizer_file: str, ids_col: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids_col``, including special tokens.

    A byte-level tokenizer reconstructs the text, replacing invalid UTF-8 with U+FFFD. A tokenizer without a decoder
    produces space-separated tokens. Null and unknown ids are skipped, and a null array decodes to an empty string.
    Rows and other columns are handled as in ``encode``.
    """
    decoder = share(df.sparkSession, Decoder(read_tokenizer(tokenizer_file)))

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return decoder.value.decode(id_lists)

    return df.withColumn("decoded", arrow_udf(decode_batch, "string")(ids_col))


def round_trip(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Encode and then decode in a single Python UDF pass, to show how a tokenizer transforms each text."""
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    decoder = share(docs.sparkSession, Decoder(read_tokenizer(tokenizer_file)))

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = list_array(*encoder.value.encode(texts))
        return struct_array(ids=ids, decoded=decoder.value.decode(ids))

    return with_struct_fields(
        docs, map_texts(round_trip_batch, "ids array<int>, decoded string", text_col)
    )
