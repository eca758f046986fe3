"""Test that packed histogram sums are exact and accumulate each row once per input."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pytest

from nephra.learning import histograms

INPUTS, N_PLACES = [(0, 0), (1, 0)], 16


def generate_block(n_rows: int, max_curvature: int) -> histograms.Block:
    rng = np.random.default_rng(0)
    return {
        "bins": np.minimum(rng.geometric(0.4, (2, n_rows)), N_PLACES - 1).astype(
            np.uint8
        ),
        "step": rng.integers(-1024, 1025, n_rows, np.int16),
        "curvature": histograms.downcast_unsigned(
            rng.integers(1, max_curvature + 1, n_rows)
        ),
    }


def reference_histogram_sums(
    block: histograms.Block, row_mask: np.ndarray
) -> np.ndarray:
    terms = [
        block["curvature"].astype(np.int64) * block["step"].astype(np.int64) ** power
        for power in range(3)
    ]
    masks_by_input = [
        [row_mask & (bins == bin_index) for bin_index in range(N_PLACES)]
        for bins in block["bins"]
    ]
    return np.array(
        [
            [[term[mask].sum() for mask in bin_masks] for bin_masks in masks_by_input]
            for term in terms
        ]
    )


def test_each_row_is_accumulated_once_per_input(monkeypatch):
    block = generate_block(5000, 256)
    original_add_at = np.add.at
    update_counts = []
    monkeypatch.setattr(
        np,
        "add",
        SimpleNamespace(
            at=lambda *args: update_counts.append(len(args[1]))
            or original_add_at(*args)
        ),
    )
    histograms.block_sums([block], INPUTS, N_PLACES, {}, [1])
    assert sum(update_counts) == 5000 * len(INPUTS)


@pytest.mark.parametrize("most_curvature", [256, 20_000, 2**28])
def test_sums_are_exact_for_small_and_large_bin_weights(most_curvature):
    block = generate_block(5000, most_curvature)
    is_left = block["bins"][0] <= 2
    expected = np.stack(
        [
            reference_histogram_sums(block, is_left),
            reference_histogram_sums(block, ~is_left),
        ],
        axis=1,
    )
    assert np.array_equal(
        histograms.block_sums([block, block], INPUTS, N_PLACES, {1: (0, 2)}, [2, 3]),
        2 * expected,
    )


@pytest.mark.parametrize("step", [-1024, 1023, 1024])
@pytest.mark.parametrize("cover", [2**21 - 2, 2**21 - 1, 2**21, 2**21 + 1])
def test_sums_are_exact_at_packing_overflow_boundary(step, cover):
    block = {
        "bins": np.ones((2, 200), np.uint8),
        "step": np.full(200, step, np.int16),
        "curvature": np.array([1] * 199 + [cover - 199], np.uint32),
    }
    sums = histograms.block_sums([block], INPUTS, N_PLACES, {}, [1])
    assert np.array_equal(
        sums[:, 0], reference_histogram_sums(block, np.ones(200, bool))
    )
