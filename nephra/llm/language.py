"""Language identification using one interpolated Kneser-Ney character model per language.

Spark counts the character n-grams of every labelled text and derives the Kneser-Ney statistics. Each model is
stored as a pair of sorted hash arrays for lookup on the executors. A text is assigned the language with the lowest
cross-entropy (bits per character), and is rejected if that exceeds a threshold calibrated on held-out texts.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    broadcast,
    char_length,
    col,
    count,
    element_at,
    explode,
    floor,
    get,
    left,
    lit,
    log2,
    pmod,
    sqrt,
    substring,
    when,
    xxhash64,
)

from nephra.llm.arrays import (
    lookup_sorted,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_starts,
    struct_array,
    window_hashes,
)
from nephra.llm.tasks import (
    limit_arrow_batch_bytes,
    map_texts,
    share,
    iter_text_batches,
    sanitize_text,
    with_struct_fields,
)
from nephra.session import checkpoint, run_in_parallel

UNDETERMINED = "und"

_SPACE = ord(" ")
# Approximate number of Unicode letters; the models back off to a uniform distribution over them.
_ALPHABET_SIZE = 1 << 17
_CALIBRATION_FOLDS = 10
_SHARPNESS_GRID = (4.0, 2.0, 1.0, 0.5, 0.25, 0.125)
# Assumed fraction of wrong labels. Without it, a few mislabelled texts would flatten every probability.
_LABEL_NOISE = 0.01
# Floors on the cross-entropy variance (squared bits) and the rejection threshold (standard deviations), so that
# near-identical held-out texts do not make rejection too strict.
_MIN_VARIANCES = (0.01, 4.0)
_MIN_DEVIATIONS = 4.0
_MAX_COUNT_ROWS = 500_000


class NGrams(NamedTuple):
    """Dictionary-encoded n-grams, one ending at each character: ragged ``codes`` index the columns of ``distinct``."""

    codes: np.ndarray
    offsets: np.ndarray
    distinct: np.ndarray
    has_letter: np.ndarray


def extract_char_ngrams(texts: pa.Array, order: int) -> NGrams:
    """Extract space-padded n-grams, lower-casing letters and marks and collapsing other character runs to a space."""
    padded_texts = [f" {text} " for text in texts.to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in padded_texts])
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    alphabet = np.flatnonzero(np.bincount(code_points))
    char_map = np.full(alphabet[-1] + 1, _SPACE, np.uint32)
    is_letter = np.zeros(alphabet[-1] + 1, bool)
    for code_point in alphabet:
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            char_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    has_letter = np.logical_or.reduceat(is_letter[code_points], offsets[:-1])

    code_points = char_map[code_points]
    keep_mask = (code_points != _SPACE) | run_starts(code_points)
    keep_mask[0] = False
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    padded_offsets = lengths_to_offsets(lengths + order - 1)
    starts = concat_ranges(padded_offsets[:-1], lengths)
    padded = np.full(padded_offsets[-1], _SPACE, np.uint32)
    padded[order - 1 :][starts] = code_points[keep_mask]

    encoded = pa.array(window_hashes(padded, order)[starts]).dictionary_encode()
    codes = encoded.indices.to_numpy()
    distinct_starts = np.zeros(len(encoded.dictionary), np.int64)
    distinct_starts[codes] = starts
    return NGrams(
        codes,
        lengths_to_offsets(lengths),
        padded[distinct_starts + np.arange(order)[:, None]],
        has_letter,
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each n-gram, given as a column of code points."""
    return window_hashes(ngrams, len(ngrams))[0]


@dataclass(frozen=True)
class CharacterModel:
    """Interpolated character n-gram model for one language.

    P(c | context) = mass(context, c) + backoff(context) * P(c | context without its first character).

    ``grams`` and ``contexts`` are sorted hashes. The last entry of each value array is the default for a missing hash.
    """

    grams: np.ndarray
    masses: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def from_masses(cls, table: pa.Table, order: int) -> CharacterModel:
        ngrams, contexts, masses = [], [], []
        for length in range(1, order + 1):
            rows = table.filter(pc.equal(table["length"], length))
            code_points = np.frombuffer(
                "".join(rows["gram"].to_pylist()).encode("utf-32-le"), np.uint32
            )
            code_points = code_points.reshape(-1, length).T
            ngrams.append(_hash_ngrams(code_points))
            contexts.append(_hash_ngrams(code_points[:-1]))
            masses.append(rows["mass"].to_numpy())
        sort_indices = np.argsort(np.concatenate(ngrams))
        ngrams, contexts, masses = (
            np.concatenate(parts)[sort_indices] for parts in (ngrams, contexts, masses)
        )
        contexts, context_indices = np.unique(contexts, return_inverse=True)
        return cls(
            ngrams,
            np.append(masses, 0.0),
            contexts,
            np.append(1 - np.bincount(context_indices, masses), 1.0),
        )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return -log2 P(last character | preceding characters) for each n-gram, given as a column of code points."""
        probability = np.full(ngrams.shape[1], 1 / _ALPHABET_SIZE)
        for start in reversed(range(len(ngrams))):
            backoff = self.backoffs[
                lookup_sorted(self.contexts, _hash_ngrams(ngrams[start:-1]))
            ]
            probability = (
                self.masses[lookup_sorted(self.grams, _hash_ngrams(ngrams[start:]))]
                + backoff * probability
            )
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and their calibration parameters.

    Held-out texts of n characters have a median cross-entropy of ``usual_bits``, with a variance of
    ``variances[0] + variances[1] / n``. ``sharpness`` is the inverse temperature that converts a margin in bits,
    divided by the square root of n, into log-odds.
    """

    order: int
    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    usual_bits: np.ndarray
    variances: tuple[float, float] = _MIN_VARIANCES
    max_deviations: float = math.inf
    sharpness: float = 1.0

    def total_bits(self, ngrams: NGrams) -> np.ndarray:
        """Return the negative log-likelihood in bits of each text (rows) under each model (columns)."""
        bits_per_model = [
            row_sums(model.bits(ngrams.distinct)[ngrams.codes], ngrams.offsets)
            for model in self.models
        ]
        return np.column_stack(bits_per_model or [np.zeros(len(ngrams.has_letter))])

    def identify(self, texts: pa.Array, min_score: float) -> pa.Array:
        ngrams = extract_char_ngrams(texts, self.order)
        bits = self.total_bits(ngrams)
        lengths = np.maximum(np.diff(ngrams.offsets), 1)
        is_scorable = ngrams.has_letter & bool(self.languages)
        best_idx = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        margins = (min_bits[:, None] - bits) / np.sqrt(lengths)[:, None]
        score = np.where(
            is_scorable, 1 / np.exp2(self.sharpness * margins).sum(axis=1), 0.0
        )
        excess_entropy = min_bits / lengths - np.append(self.usual_bits, 0.0)[best_idx]
        is_outlier = excess_entropy > self.max_deviations * np.sqrt(
            self.variances[0] + self.variances[1] / lengths
        )
        return struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(
                np.where(is_scorable, best_idx, len(self.languages))
            ),
            score=score,
            cross_entropy=pa.array(min_bits / lengths, mask=~is_scorable),
            rejected=~is_scorable | is_outlier | (score < min_score),
        )


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield counts by language, held-out flag and n-gram, pre-aggregated within the task in a bounded buffer."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        keys = ["lang", "held_out", "gram"]
        sums = (
            pa.concat_tables(tables)
            .group_by(keys, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.select([*keys, "n_sum"]).rename_columns([*keys, "n"])

    buffer = []
    for batch in iter_text_batches(batches):
        for lang, held_out in set(
            zip(batch["lang"].to_pylist(), batch["held_out"].to_pylist())
        ):
            group_mask = pc.and_(
                pc.equal(batch["lang"], lang), pc.equal(batch["held_out"], held_out)
            )
            ngrams = extract_char_ngrams(batch["text"].filter(group_mask), order)
            ngram_strings = pa.array(
                np.ascontiguousarray(ngrams.distinct.T).view(f"<U{order}").ravel(),
                pa.string(),
            )
            labels = {
                "lang": pa.repeat(lang, len(ngram_strings)),
                "held_out": pa.repeat(held_out, len(ngram_strings)),
            }
            buffer.append(
                pa.table(
                    {**labels, "gram": ngram_strings, "n": np.bincount(ngrams.codes)}
                )
            )
        if sum(map(len, buffer)) > 2 * _MAX_COUNT_ROWS:
            buffer = [merge_counts(buffer)]
            if len(buffer[0]) > _MAX_COUNT_ROWS:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from merge_counts(buffer).to_batches()


def _estimate_models(
    counts_df: DataFrame, order: int, max_grams: int
) -> LanguageIdentifier:
    """Estimate uncalibrated models from the counts ``n`` of each language's highest-order n-grams."""
    suffixes = array(*(substring("gram", start, order) for start in range(1, order)))
    # Lower-order n-grams use continuation counts: the number of distinct preceding characters.
    continuations_df = (
        counts_df.select("lang", explode(suffixes).alias("longer"))
        .distinct()
        .groupBy("lang", substring("longer", 2, order).alias("gram"))
        .agg(count("*").alias("n"))
    )
    ngrams_df = checkpoint(
        counts_df.unionByName(continuations_df).withColumn(
            "length", char_length("gram")
        )
    )

    # Bucket counts on a log scale, so at most a few hundred rows per language are collected.
    count_bucket = floor(4 * log2("n") + 0.5).alias("level")
    histogram = ngrams_df.groupBy("lang", "length", count_bucket).count().toPandas()
    languages = tuple(sorted(set(histogram.lang)))
    params = []
    for (lang, length), rows in histogram.sort_values("level", ascending=False).groupby(
        ["lang", "length"]
    ):
        singletons, doubletons = (
            int(rows["count"][rows.level == bucket].sum()) for bucket in (0, 4)
        )
        pruned_buckets = rows.level[
            rows["count"].cumsum() > max_grams // (len(languages) * order)
        ]
        params.append(
            (
                lang,
                int(length),
                (singletons + 1) / (singletons + 2 * doubletons + 2),
                int(max(pruned_buckets, default=-1)),
            )
        )
    params = counts_df.sparkSession.createDataFrame(
        params, "lang string, length int, discount double, pruned int"
    )

    # Window partitions are bounded: a context has at most one row per letter of the alphabet.
    context_window = Window.partitionBy(
        "lang", "length", left("gram", col("length") - 1)
    )
    masses = (
        ngrams_df.withColumn("total", F.sum("n").over(context_window))
        .join(broadcast(params), ["lang", "length"])
        .where(count_bucket > col("pruned"))
        .select(
            "lang",
            "length",
            "gram",
            ((col("n") - col("discount")) / col("total")).alias("mass"),
        )
        .toArrow()
    )
    models = [
        CharacterModel.from_masses(masses.filter(pc.equal(masses["lang"], lang)), order)
        for lang in languages
    ]
    return LanguageIdentifier(
        order, languages, tuple(models), np.full(len(languages), np.inf)
    )


def _weighted_quantile(
    values: np.ndarray, weights: np.ndarray, quantile: float
) -> float:
    sort_indices = np.argsort(values)
    return float(
        values[sort_indices][
            np.searchsorted(np.cumsum(weights[sort_indices]), quantile * weights.sum())
        ]
    )


def _calibrate(
    identifier: LanguageIdentifier,
    train_identifier: LanguageIdentifier,
    held_out_df: DataFrame,
    false_rejection_rate: float,
) -> LanguageIdentifier:
    """Calibrate sharpness and rejection thresholds from a histogram of ``train_identifier``'s held-out scores."""
    identifier_bc = share(held_out_df.sparkSession, train_identifier)

    def score_texts(texts: pa.Array) -> pa.Array:
        ngrams = extract_char_ngrams(texts, identifier_bc.value.order)
        return struct_array(
            bits=identifier_bc.value.total_bits(ngrams).tolist(),
            length=np.diff(ngrams.offsets),
        )

    label_bits = get(
        "bits",
        array_position(lit(list(train_identifier.languages)), col("lang")).cast("int")
        - 1,
    )
    min_bits = array_min("bits")

    def log_loss(sharpness: float) -> Column:
        def odds(bits: Column) -> Column:
            return F.pow(2.0, sharpness * (min_bits - bits) / sqrt("length"))

        return -log2(
            _LABEL_NOISE
            + odds(label_bits)
            / aggregate("bits", lit(0.0), lambda acc, bits: acc + odds(bits))
        )

    histogram = (
        with_struct_fields(
            held_out_df,
            map_texts(score_texts, "bits array<double>, length long", "text"),
        )
        .where(col("lang").isin(*train_identifier.languages) & (col("length") > 0))
        .groupBy(
            element_at(
                lit(list(train_identifier.languages)),
                array_position("bits", min_bits).cast("int"),
            ).alias("lang"),
            F.pow(2.0, F.round(log2("length"))).alias("characters"),
            F.round(min_bits / col("length"), 2).alias("entropy"),
        )
        .agg(
            count("*").alias("texts"),
            array(*(F.sum(log_loss(s)) for s in _SHARPNESS_GRID)).alias("losses"),
        )
        .toPandas()
        .sort_values(["lang", "characters", "entropy"])
    )
    if histogram.empty:
        return identifier
    median_entropy = {
        lang: _weighted_quantile(rows.entropy.values, rows.texts.values, 0.5)
        for lang, rows in histogram.groupby("lang")
    }
    excess_entropy = (histogram.entropy - histogram.lang.map(median_entropy)).values
    weights = histogram.texts.values
    design_matrix = np.column_stack(
        [np.ones(len(histogram)), 1 / histogram.characters.values]
    )
    sqrt_weights = np.sqrt(weights)
    variances = np.maximum(
        np.linalg.lstsq(
            design_matrix * sqrt_weights[:, None],
            excess_entropy**2 * sqrt_weights,
            rcond=None,
        )[0],
        _MIN_VARIANCES,
    )
    z_threshold = _weighted_quantile(
        excess_entropy / np.sqrt(design_matrix @ variances),
        weights,
        1 - false_rejection_rate,
    )
    # Regularize towards a sharpness of 1; the penalty dominates only when there are few held-out texts.
    losses = np.stack(histogram.losses).sum(axis=0) + 2 * np.log2(_SHARPNESS_GRID) ** 2
    return replace(
        identifier,
        usual_bits=np.array(
            [median_entropy.get(lang, np.inf) for lang in identifier.languages]
        ),
        variances=tuple(variances),
        max_deviations=max(z_threshold, _MIN_DEVIATIONS),
        sharpness=_SHARPNESS_GRID[losses.argmin()],
    )


def fit_languages(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = 4,
    max_grams: int = 2_000_000,
    false_rejection_rate: float = 0.001,
) -> LanguageIdentifier:
    """Fit a language identifier on the full text of every row with a non-null ``lang_col``, including duplicates.

    All n-grams are counted. If there are more than ``max_grams``, which bounds the broadcast size at 32 bytes each,
    the rarest are pruned and their probability mass backs off to shorter contexts. For calibration, a second set of
    models is trained with 10% of the texts held out, and the threshold is set to reject at most about
    ``false_rejection_rate`` of those. A language with no held-out texts is never rejected on cross-entropy.

    Null texts and texts without letters are ignored. Empty input produces an identifier with no languages.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    limit_arrow_batch_bytes(docs.sparkSession)
    labelled_df = docs.where(col(lang_col).isNotNull()).select(
        sanitize_text(text_col).alias("text"),
        col(lang_col).cast("string").alias("lang"),
        (pmod(xxhash64(text_col), lit(_CALIBRATION_FOLDS)) == 0).alias("held_out"),
    )
    schema = "lang string, held_out boolean, gram string, n long"
    counts_df = checkpoint(
        labelled_df.mapInArrow(lambda batches: _count_ngrams(batches, order), schema)
        .groupBy("lang", "gram")
        .agg(
            F.sum("n").alias("overall"),
            F.sum(when(~col("held_out"), col("n"))).alias("held_in"),
        )
    )

    def estimate(count_col: str) -> LanguageIdentifier:
        return _estimate_models(
            counts_df.select("lang", "gram", col(count_col).alias("n")).dropna(),
            order,
            max_grams,
        )

    identifier, train_identifier = run_in_parallel(
        docs.sparkSession, estimate, ["overall", "held_in"]
    )
    if not train_identifier.languages:
        return identifier
    return _calibrate(
        identifier,
        train_identifier,
        labelled_df.where("held_out"),
        false_rejection_rate,
    )


def identify_languages(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    text_col: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, its ``cross_entropy`` in bits per character, and ``rejected``.

    A text is rejected if it is out of distribution or scores below ``min_score``; ``lang_pred`` still holds the
    closest language, with ties broken alphabetically. If a text is null or has no letters, or the identifier has no
    languages, the text is labelled ``und`` and rejected, with score 0 and a null cross-entropy.

    Texts are never truncated, and no shuffle is needed. Duplicate rows are preserved and empty input gives empty
    output. Other columns pass through unless an added column of the same name overwrites them.
    """
    return with_struct_fields(
        docs, _predict_language(docs, identifier, text_col, min_score)
    )


def drop_rejected(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    text_col: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, leaving the columns unchanged."""
    return docs.where(
        ~_predict_language(docs, identifier, text_col, min_score)["rejected"]
    )


def _predict_language(
    docs: DataFrame, identifier: LanguageIdentifier, text_col: str, min_score: float
) -> Column:
    identifier_bc = share(docs.sparkSession, identifier)
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return map_texts(
        lambda texts: identifier_bc.value.identify(texts, min_score), schema, text_col
    )
