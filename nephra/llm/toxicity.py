"""Toxicity scoring with a recurrent network over overlapping sliding windows of text.

A text's score is the maximum over its windows. Labels are per document, so training starts on random windows and
then switches to each document's highest-scoring window. Embeddings are initialised from how strongly each word and
character n-gram is associated with toxic texts; without this prior, the network overfits a small labelled set.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from nephra.llm.arrays import (
    ASCII_NON_ALPHANUMERIC,
    TokenizedWords,
    lookup_sorted,
    hash_strings,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    slice_by_size,
    sorted_distinct,
    split_words,
    string_bytes,
    window_hashes,
)
from nephra.llm.recurrent import PADDING, Lexicon, BidirectionalRNN, Trainer, sigmoid
from nephra.llm.tasks import (
    map_texts,
    release_memory,
    share,
    iter_text_slices,
    sanitize_text,
)
from nephra.operators.joins import join_lookup
from nephra.session import cached

THRESHOLD = 0.7

_WINDOW_WORDS, _STRIDE = 64, 48
_GRAM_BYTES, _GRAM_ROWS = (4, 6, 8), 1 << 18
_MAX_WORDS = 100_000
_TRAINING_BATCH, _SCORING_BATCH = 64, 256
_WINDOWS_PER_LEXICON = 8192
_COUNTED_AT_ONCE = 1 << 18
_MINING_ROUNDS = 4
_WORD_DROPOUT = 0.25
# Scale of the toxicity prior in the initial embeddings, and the z-score required for a non-zero prior.
_HEAD_START, _DOUBT = 4.0, 3.0


class _SlidingWindows:
    """Word windows that cover every text: one per stride, with the last aligned to the end of the text."""

    def __init__(self, words: TokenizedWords):
        lengths = np.diff(words.offsets)
        max_starts = np.maximum(lengths - _WINDOW_WORDS, 0)
        counts = np.where(lengths > 0, 1 + -(-max_starts // _STRIDE), 0)
        self.offsets = lengths_to_offsets(counts)
        self.texts = offsets_to_row_indices(self.offsets)
        self._starts = words.offsets[self.texts] + np.minimum(
            _STRIDE * concat_ranges(0, counts), max_starts[self.texts]
        )
        self._words = words

    def take(self, indices: np.ndarray | slice) -> np.ndarray:
        positions = self._starts[indices] + np.arange(_WINDOW_WORDS)[:, None]
        in_bounds = positions < self._words.offsets[self.texts[indices] + 1]
        return np.where(
            in_bounds, self._words.codes.take(positions, mode="clip"), PADDING
        )

    def logits(self, network: BidirectionalRNN, lexicon: Lexicon) -> np.ndarray:
        logits = [np.zeros(0)]
        for chunk_start in range(0, len(self.texts), _WINDOWS_PER_LEXICON):
            chunk_lexicon, windows = lexicon.narrowed_to(
                self.take(slice(chunk_start, chunk_start + _WINDOWS_PER_LEXICON))
            )
            gate_inputs = network.gate_inputs(chunk_lexicon)
            for start in range(0, windows.shape[1], _SCORING_BATCH):
                logits.append(
                    network.logits(
                        gate_inputs, windows[:, start : start + _SCORING_BATCH]
                    )
                )
            del gate_inputs
        return np.concatenate(logits)


def _words(texts: pa.Array) -> TokenizedWords:
    return split_words(pc.utf8_lower(texts), ASCII_NON_ALPHANUMERIC)


def _build_lexicon(distinct_words: pa.Array, vocabulary: np.ndarray) -> Lexicon:
    """Map words to embedding rows. Out-of-vocabulary words use word row 0; n-grams include word boundary markers."""
    data, offsets = string_bytes(
        pc.binary_join_element_wise(b"<", distinct_words, b">", b"")
    )
    counts = np.maximum(np.diff(offsets)[:, None] - _GRAM_BYTES + 1, 0)
    ngrams = np.empty(counts.sum(), np.int32)
    starts = lengths_to_offsets(counts.ravel())[:-1].reshape(counts.shape)
    for width, count, start in zip(_GRAM_BYTES, counts.T, starts.T):
        hashes = mix64(window_hashes(data, width)[concat_ranges(offsets[:-1], count)])
        ngrams[concat_ranges(start, count)] = hashes & np.uint64(_GRAM_ROWS - 1)
    return Lexicon(
        lookup_sorted(vocabulary, hash_strings(distinct_words)) + 1,
        ngrams,
        lengths_to_offsets(counts.sum(axis=1)),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A network and its sorted vocabulary hashes (about 12 MB at most), or a constant fallback score."""

    network: BidirectionalRNN | None = None
    vocabulary: np.ndarray | None = None
    constant: float = 0.0

    def score(self, texts: pa.Array) -> np.ndarray:
        words = _words(texts)
        scores = np.zeros(len(texts))
        has_words = np.diff(words.offsets) > 0
        if self.network is None:
            return self.constant * has_words
        windows = _SlidingWindows(words)
        logits = windows.logits(
            self.network, _build_lexicon(words.distinct, self.vocabulary)
        )
        scores[has_words] = sigmoid(
            np.maximum.reduceat(logits, windows.offsets[:-1][has_words])
        )
        return scores


def _tokenize_in_batches(texts: pa.Array) -> TokenizedWords:
    """Split texts into words one batch at a time and merge the results."""
    batches = [_words(texts[rows]) for rows in iter_text_slices(texts)] or [
        _words(texts)
    ]
    merged = pa.concat_arrays([batch.distinct for batch in batches]).dictionary_encode()
    code_maps = np.split(
        merged.indices.to_numpy(), np.cumsum([len(batch.distinct) for batch in batches])
    )
    codes = np.concatenate(
        [code_map[batch.codes] for code_map, batch in zip(code_maps, batches)]
    )
    return TokenizedWords(
        codes,
        lengths_to_offsets(
            np.concatenate([np.diff(batch.offsets) for batch in batches])
        ),
        merged.dictionary,
    )


def _build_lexicon_in_batches(
    distinct_words: pa.Array, vocabulary: np.ndarray
) -> Lexicon:
    """Build a lexicon, hashing the words one batch at a time."""
    words, ngrams, offsets = zip(
        *(
            _build_lexicon(distinct_words[rows], vocabulary)
            for rows in iter_text_slices(distinct_words)
        )
    )
    return Lexicon(
        np.concatenate(words),
        np.concatenate(ngrams),
        lengths_to_offsets(np.concatenate([*map(np.diff, offsets)])),
    )


def _compute_document_frequencies(
    words: TokenizedWords, toxic: np.ndarray
) -> np.ndarray:
    """Count the clean texts (row 0) and toxic texts (row 1) that contain each distinct word."""
    num_words = len(words.distinct)
    counts = np.zeros((2, num_words), np.int64)
    for rows in slice_by_size(np.diff(words.offsets), _COUNTED_AT_ONCE):
        offsets = words.offsets[rows.start : rows.stop + 1]
        text_indices, codes = np.divmod(
            sorted_distinct(
                offsets_to_row_indices(offsets) * num_words
                + words.codes[offsets[0] : offsets[-1]]
            ),
            num_words,
        )
        for label in (0, 1):
            np.add.at(counts[label], codes[toxic[rows][text_indices] == label], 1)
    return counts


def _compute_ngram_frequencies(lexicon: Lexicon, doc_freqs: np.ndarray) -> np.ndarray:
    """For each row of the n-gram table, sum ``doc_freqs`` over the words that use it."""
    ngram_freqs = np.zeros((2, _GRAM_ROWS), np.int64)
    for rows in slice_by_size(np.diff(lexicon.gram_offsets), _COUNTED_AT_ONCE):
        offsets = lexicon.gram_offsets[rows.start : rows.stop + 1]
        for label in (0, 1):
            np.add.at(
                ngram_freqs[label],
                lexicon.grams[offsets[0] : offsets[-1]],
                np.repeat(doc_freqs[label, rows], np.diff(offsets)),
            )
    return ngram_freqs


def _build_vocabulary(distinct_words: pa.Array, doc_freqs: np.ndarray) -> np.ndarray:
    """Return the sorted hashes of the most frequent words that occur in at least three texts."""
    top_indices = np.argsort(-doc_freqs, kind="stable")[:_MAX_WORDS]
    return np.sort(
        hash_strings(distinct_words.take(top_indices[doc_freqs[top_indices] >= 3]))
    )


def _compute_toxicity_prior(
    row_indices: np.ndarray, frequencies: np.ndarray, num_rows: int
) -> np.ndarray:
    """Score each row of an embedding table from 0 to 1 by how overrepresented it is in toxic texts.

    ``frequencies`` holds the clean and toxic counts for each entry of ``row_indices``. A row's toxic proportion is
    estimated by the lower bound of its Wilson interval, so sampling noise alone leaves nearly all rows at 0.
    """
    clean, toxic = (
        np.bincount(row_indices, counts, num_rows) for counts in frequencies
    )
    total = clean + toxic
    base_rate = (toxic.sum() + 1) / (frequencies.sum() + 2)
    margin = _DOUBT * np.sqrt(toxic * clean / np.maximum(total, 1) + _DOUBT**2 / 4)
    lower_bound = (toxic + _DOUBT**2 / 2 - margin) / (total + _DOUBT**2)
    return np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)


def _initialize_network(
    lexicon: Lexicon, doc_freqs: np.ndarray, rng: np.random.Generator
) -> BidirectionalRNN:
    """Create an untrained network with the scaled toxicity prior in the first dimension of each embedding."""
    num_word_rows = lexicon.words.max() + 1
    network = BidirectionalRNN(num_word_rows, _GRAM_ROWS, rng)
    network.weights["words"][1:, 0] = (
        _HEAD_START
        * _compute_toxicity_prior(lexicon.words, doc_freqs, num_word_rows)[1:]
    )
    ngram_freqs = _compute_ngram_frequencies(lexicon, doc_freqs)
    network.weights["grams"][:, 0] = _HEAD_START * _compute_toxicity_prior(
        np.arange(_GRAM_ROWS), ngram_freqs, _GRAM_ROWS
    )
    return network


def train(texts: pa.Array, toxic: np.ndarray, steps: int, seed: int) -> ToxicityModel:
    """Fit a model to in-memory texts using class-balanced batches."""
    words = _tokenize_in_batches(texts)
    release_memory()
    class_indices = [
        np.flatnonzero((toxic == label) & (np.diff(words.offsets) > 0))
        for label in (0, 1)
    ]
    if not all(map(len, class_indices)):
        return ToxicityModel(constant=float(len(class_indices[1]) > 0))
    rng = np.random.default_rng(seed)
    doc_freqs = _compute_document_frequencies(words, toxic)
    windows = _SlidingWindows(words)
    vocabulary = _build_vocabulary(words.distinct, doc_freqs.sum(axis=0))
    lexicon = _build_lexicon_in_batches(words.distinct, vocabulary)
    network = _initialize_network(lexicon, doc_freqs, rng)
    release_memory()
    trainer, top_windows = Trainer(network), None
    for round_steps in np.array_split(np.arange(steps), _MINING_ROUNDS + 1):
        if len(round_steps) and round_steps[0]:
            top_windows = np.lexsort((windows.logits(network, lexicon), windows.texts))[
                windows.offsets[1:] - 1
            ]
        for step in round_steps:
            batch = np.concatenate(
                [rng.choice(indices, _TRAINING_BATCH // 2) for indices in class_indices]
            )
            window_indices = rng.integers(
                windows.offsets[batch], windows.offsets[batch + 1]
            )
            if top_windows is not None:
                # Every window of a clean text is a valid negative, so half of the clean examples keep a random window.
                window_indices[_TRAINING_BATCH // 4 :] = top_windows[
                    batch[_TRAINING_BATCH // 4 :]
                ]
            masked_lexicon = lexicon._replace(
                words=lexicon.words * (rng.random(len(lexicon.words)) >= _WORD_DROPOUT)
            )
            trainer.step(
                masked_lexicon,
                windows.take(window_indices),
                toxic[batch],
                pace=min(1.0, 2 * (1 - float(step) / steps)),
            )
    return ToxicityModel(network, vocabulary)


def _sample_training_texts(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample distinct, untruncated labelled texts in hash order. Each class gets up to half of both limits."""
    hashes_df = texts.select(
        "id", xxhash64("text").alias("hash"), octet_length("text").alias("bytes")
    )
    doc_labels_df = labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    distinct_df = (
        join_lookup(hashes_df, doc_labels_df, ["id"])
        .groupBy("hash", "bytes")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_rows = []
    with cached(distinct_df):
        for label in (0, 1):
            remaining_bytes = max_bytes // 2
            for row in (
                distinct_df.filter(col("toxic") == label)
                .orderBy("hash")
                .limit(max_rows // 2)
                .collect()
            ):
                if row.bytes <= remaining_bytes:
                    remaining_bytes -= row.bytes
                    sampled_rows.append(tuple(row))
    sample_keys_df = broadcast(
        texts.sparkSession.createDataFrame(
            sampled_rows, "hash long, bytes int, toxic int"
        )
    )
    keyed_df = texts.select(
        "text", xxhash64("text").alias("hash"), octet_length("text").alias("bytes")
    )
    return (
        keyed_df.join(sample_keys_df, ["hash", "bytes"])
        .distinct()
        .toArrow()
        .sort_by("hash")
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_rows: int = 4000,
    max_bytes: int = 12 << 20,
    steps: int = 400,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a sample of the documents that ``labels`` marks as 1 (toxic) or 0, joined on ``key``.

    The sample holds at most ``max_rows`` whole texts and ``max_bytes`` of text, and is the only data collected to
    the driver. It is selected by text hash, so the model does not depend on partitioning. Texts are deduplicated
    and treated as toxic if any of their labels is 1. Null keys and labels other than 0 and 1 are ignored, as are all
    other columns. With no toxic examples the model has a constant score of 0; with only toxic examples, 1.
    """
    texts = docs.select(col(key).alias("id"), sanitize_text(text).alias("text"))
    valid_labels_df = labels.select(
        col(key).alias("id"), col(label).cast("int").alias("toxic")
    ).filter("toxic IN (0, 1)")
    sample = _sample_training_texts(texts, valid_labels_df, max_rows, max_bytes)
    return train(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), steps, seed
    )


def _build_score_column(docs: DataFrame, model: ToxicityModel, text: str) -> Column:
    shared_model = share(docs.sparkSession, model)
    return map_texts(
        lambda texts: pa.array(shared_model.value.score(texts)), "double", text
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, from 0 to 1: the maximum over all windows of the text, without truncation.

    Null texts and texts without words score 0. No shuffle is needed: duplicate rows are preserved, empty input gives
    empty output, and other columns pass through. An existing ``score`` column is replaced.
    """
    return docs.withColumn("score", _build_score_column(docs, model, text))


def drop_toxic_documents(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return docs.filter(_build_score_column(docs, model, text) < threshold)
