"""Tests that model training keeps peak memory low and releases unused memory."""

from __future__ import annotations

import platform
import random
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from nephra.llm import tasks, toxicity
from tests.llm.support import generate_text, insert_insults


def resident_megabytes() -> float:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


def generate_labelled_texts(n_texts: int, n_words: int) -> tuple[pa.Array, np.ndarray]:
    """Generate synthetic texts, alternating between clean and toxic, and their labels."""
    rng = random.Random(5)
    labels = np.arange(n_texts) % 2
    return (
        pa.array(
            [
                insert_insults(rng, generate_text(rng, n_words), 3 * int(label))
                for label in labels
            ]
        ),
        labels,
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only this C library can trim its heap"
)
def test_broadcasting_model_releases_unused_memory(spark):
    pa.default_memory_pool().release_unused()
    retained_arrays = [np.ones(4096) for _ in range(4000)][::100]
    rss_before = resident_megabytes()
    tasks.share(spark, retained_arrays)
    assert rss_before - resident_megabytes() > 80


def test_preprocessing_peak_memory_is_proportional_to_sample_size():
    texts, labels = generate_labelled_texts(200, 500)
    texts = pa.concat_arrays([texts] * 20)
    labels = np.tile(labels, 20)
    tracemalloc.start()
    try:
        toxicity.train(texts, labels, steps=0, seed=0)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 5 * texts.nbytes


def test_model_is_independent_of_preprocessing_batch_size(monkeypatch):
    texts, labels = generate_labelled_texts(60, 80)
    unbatched = toxicity.train(texts, labels, steps=5, seed=0)
    monkeypatch.setattr(tasks, "_BATCH_BYTES", 2000)
    monkeypatch.setattr(toxicity, "_COUNTED_AT_ONCE", 200)
    batched = toxicity.train(texts, labels, steps=5, seed=0)
    np.testing.assert_equal(
        (batched.vocabulary, batched.network.weights),
        (unbatched.vocabulary, unbatched.network.weights),
    )
