from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from nephra.llm import queries, recurrent, toxicity
from nephra.llm.recurrent import PADDING, Lexicon, BidirectionalRNN
from nephra.llm.toxicity import (
    THRESHOLD,
    drop_toxic_documents,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    INSULTS,
    make_dataframe,
    generate_text,
    stored,
    insert_insults,
    write_corpus,
)
from tests.support import pairwise_auroc


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(12)
    docs = [
        (
            n,
            insert_insults(
                rng, generate_text(rng, rng.randint(5, 150)), 3 * (n % 4 == 0)
            ),
        )
        for n in range(400)
    ]
    return make_dataframe(spark, "documents", docs), make_dataframe(
        spark, "labels", [(n, int(n % 4 == 0)) for n in range(400)]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled, steps=150)


def scores(spark, model, texts) -> list[float]:
    rows = (
        score_toxicity(
            make_dataframe(spark, "documents", list(enumerate(texts))), model
        )
        .orderBy("doc_id")
        .collect()
    )
    return [row.score for row in rows]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(13)
    network = BidirectionalRNN(4, 6, rng)
    network.weights = {
        name: rng.normal(0, 0.4, values.shape)
        for name, values in network.weights.items()
    }
    lexicon = Lexicon(
        np.array([0, 3, 3]), np.array([1, 5, 5, 2]), np.array([0, 3, 3, 4])
    )
    windows = np.array([[0, 2], [1, 0], [2, PADDING], [0, PADDING]])
    labels = np.array([1, 0])

    def compute_loss() -> float:
        logits = network.logits(network.gate_inputs(lexicon), windows)
        return float(np.mean(np.logaddexp(0, logits) - labels * logits))

    for name, gradient in network.gradients(lexicon, windows, labels).items():
        original = network.weights[name]
        perturbation = rng.normal(0, 1e-6, original.shape)
        predicted_delta = (
            perturbation[gradient[0]] * gradient[1]
            if isinstance(gradient, tuple)
            else perturbation * gradient
        ).sum()
        losses = []
        for sign in (1, -1, 0):
            network.weights[name] = original + sign * perturbation
            losses.append(compute_loss())
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            predicted_delta, rel=1e-4
        ), name


@pytest.mark.parametrize("run", [1, 2, 3, 100])
def test_ngram_pooling_is_independent_of_batch_size(monkeypatch, run):
    monkeypatch.setattr(recurrent, "_GRAMS_AT_ONCE", run)
    rng = np.random.default_rng(20)
    word_ngrams = [[], [1, 5, 5], [], [], [2], [0, 1, 2, 3, 4], []]
    network = BidirectionalRNN(1, 6, rng)
    embeddings = network.weights["grams"] = rng.normal(
        0, 1, network.weights["grams"].shape
    )
    lexicon = Lexicon(
        np.zeros(7, int),
        np.array(sum(word_ngrams, [])),
        np.cumsum([0, *map(len, word_ngrams)]),
    )
    expected = [
        embeddings[ngrams].sum(axis=0) / max(len(ngrams), 1) ** 0.5
        for ngrams in word_ngrams
    ]
    assert network._embed(lexicon)[:, -embeddings.shape[1] :] == pytest.approx(
        np.array(expected)
    )


def test_classifies_held_out_documents_accurately(spark, data_dir):
    labels = {row["doc_id"]: row["toxic"] for row in stored(data_dir, "labels")}
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert len(rows) == len(stored(data_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        pairwise_auroc(
            [labels[row.doc_id] for row in held_out], [row.score for row in held_out]
        )
        >= 0.9
    )
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) >= 0.95


def test_detects_insult_at_any_position_in_long_text(spark, model):
    words = generate_text(random.Random(14), 30_000).split()
    insult = " ".join(INSULTS).upper()
    texts = [
        " ".join([*words[:position], insult, *words[position:]])
        for position in (0, 47, 63, 15_000, 30_000)
    ]
    *toxic, clean, null, empty, punctuation_only = scores(
        spark, model, [*texts, " ".join(words), None, "", "?!"]
    )
    assert min(toxic) >= THRESHOLD > clean
    assert null == empty == punctuation_only == 0


def test_character_ngrams_generalise_to_unseen_spellings(spark, model):
    text = generate_text(random.Random(15), 20)
    assert (
        scores(spark, model, [f"{text} {'s '.join(INSULTS)}s {text}"])[0] >= THRESHOLD
    )


def test_learns_from_small_training_set_without_overfitting():
    rng = random.Random(19)
    is_toxic = np.arange(480) % 8 == 0
    texts = pa.array(
        [
            insert_insults(rng, generate_text(rng, rng.randint(100, 400)), 4 * label)
            for label in is_toxic
        ]
    )
    flagged = (
        toxicity.train(texts[:80], is_toxic[:80].astype(int), steps=150, seed=0).score(
            texts[80:]
        )
        >= THRESHOLD
    )
    assert flagged[is_toxic[80:]].mean() >= 0.95
    assert flagged[~is_toxic[80:]].mean() <= 0.01


def test_toxicity_prior_is_nonzero_only_for_significant_associations():
    clean_counts = [0, 0, 900, 40, 0]
    toxic_counts = [30, 1, 100, 0, 0]
    significant_prior, *other_priors = toxicity._compute_toxicity_prior(
        np.arange(5), np.array([clean_counts, toxic_counts]), 5
    )
    assert 0.5 < significant_prior < 1
    assert other_priors == [0, 0, 0, 0]


def test_scores_very_long_words_and_words_without_ngrams(model):
    assert 0 <= model.score(pa.array(["ab" * 500_000]))[0] <= 1
    single_letter_model = toxicity.train(
        pa.array(["a b", "x b"] * 20), np.array([0, 1] * 20), steps=100, seed=0
    )
    assert list(single_letter_model.score(pa.array(["a b", "x b"])) >= THRESHOLD) == [
        False,
        True,
    ]


def test_training_sample_is_bounded_and_independent_of_partitioning(
    spark, labelled, monkeypatch
):
    docs_df, labels_df = labelled
    monkeypatch.setattr(
        toxicity,
        "train",
        lambda texts, labels, *_: list(zip(texts.to_pylist(), labels)),
    )
    sample = fit_toxicity(docs_df, labels_df, max_rows=40)
    assert len(sample) == 40 and sum(label for _, label in sample) == 20
    assert (
        fit_toxicity(
            docs_df.union(docs_df).repartition(5),
            labels_df.union(labels_df),
            max_rows=40,
        )
        == sample
    )
    assert (
        0
        < sum(len(text) for text, _ in fit_toxicity(docs_df, labels_df, max_bytes=5000))
        <= 5000
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0), ([(1, 0), (2, None), (None, 1)], 0), ([(1, 1), (1, 0)], 1)],
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs_df = make_dataframe(
        spark,
        "documents",
        [(1, "some text"), (2, "more text"), (None, "no id"), (3, None)],
    )
    assert scores(
        spark,
        fit_toxicity(docs_df, make_dataframe(spark, "labels", labels)),
        ["any text", None],
    ) == [score, 0]


def test_handles_duplicates_column_collisions_and_empty_tables(spark, model, tmp_path):
    text = generate_text(random.Random(16), 30)
    docs_df = make_dataframe(
        spark, "documents", [(1, text), (1, text), (2, " ".join(INSULTS))]
    ).withColumn("score", lit("mine"))
    assert [
        (row.doc_id, row.score)
        for row in drop_toxic_documents(docs_df, model).collect()
    ] == [(1, "mine")] * 2
    assert sorted(
        row.score >= THRESHOLD for row in score_toxicity(docs_df, model).collect()
    ) == [False, False, True]
    assert queries.toxicity_scores(spark, write_corpus(tmp_path)).collect() == []
