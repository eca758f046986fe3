"""Histogram-based split finding and tree growth. Nodes are numbered as in ``histograms.block_sums``."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np

from nephra.learning.histograms import CURVATURE_GRID, STEP_GRID
from nephra.session import register_module_by_value

register_module_by_value(__name__)

# A node's (weighted mean Newton step, cover).
Totals = tuple[float, float]

# Maps each split node to (input index, last bin of the left child).
Splits = dict[int, tuple[int, int]]


def split_gain(
    cover: float, left: Totals, right: Totals, gamma: float, min_child_weight: int
) -> float | None:
    """Return the gain of splitting a node with this ``cover``, or None if ``gamma`` or ``min_child_weight`` is unmet."""
    (left_mean, left_cover), (right_mean, right_cover) = left, right
    gain = left_cover * right_cover / cover * (left_mean - right_mean) ** 2
    too_small = gain < gamma or min(left_cover, right_cover) < min_child_weight
    return (
        None if too_small or math.isclose(left_mean, right_mean, abs_tol=1e-9) else gain
    )


def grow_levels(
    build_histograms: Callable[[Splits, Sequence[int]], np.ndarray],
    batch_size: int,
    max_depth: int,
    gamma: float,
    min_child_weight: int,
) -> tuple[dict[int, Totals], Splits]:
    """Grow a tree level by level, calling ``build_histograms`` on up to ``batch_size`` nodes at a time.

    Uses histogram subtraction: only the child with less cover is aggregated, and its sibling's histogram is the
    difference from the parent's.
    """
    splits: Splits = {}
    sums = build_histograms(splits, [1])
    if not sums[0].any():
        return {1: (0.0, 0.0)}, splits
    totals = {1: _node_totals(sums[:, 0, 0])}
    is_nonempty = sums[0, 0] > 0
    nodes, pending = [1] if max_depth else [], []
    while nodes:
        for node_idx, input_idx, bin_idx in _find_best_splits(
            sums, totals[1][1], min_child_weight
        ):
            node, hist = nodes[node_idx], sums[:, node_idx]
            # Move the split to the middle of any adjacent run of bins that are empty for the whole tree.
            bin_idx += (int(is_nonempty[input_idx, bin_idx + 1 :].argmax()) + 1) // 2
            left = _node_totals(hist[:, input_idx, : bin_idx + 1])
            right = _node_totals(hist[:, input_idx, bin_idx + 1 :])
            if (
                split_gain(totals[node][1], left, right, gamma, min_child_weight)
                is not None
            ):
                splits[node], totals[2 * node], totals[2 * node + 1] = (
                    (input_idx, bin_idx),
                    left,
                    right,
                )
                if node.bit_length() < max_depth:
                    pending.append((2 * node + (right[1] < left[1]), hist))
        if not pending:
            break
        (smaller_children, parent_sums), pending = (
            zip(*sorted(pending[-batch_size:])),
            pending[:-batch_size],
        )
        child_sums = build_histograms(splits, smaller_children)
        sums = np.concatenate(
            [child_sums, np.stack(parent_sums, axis=1) - child_sums], axis=1
        )
        nodes = [*smaller_children, *(node ^ 1 for node in smaller_children)]
    return totals, splits


def _node_totals(sums: np.ndarray) -> Totals:
    cover, step_sum, _ = sums.sum(axis=1).tolist()
    return step_sum / cover / STEP_GRID, cover / CURVATURE_GRID


def _find_best_splits(
    sums: np.ndarray, cover: float, min_child_weight: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (node index, input index, last left bin) for each node from ``node_sums`` with a positive-gain split.

    The best split maximises the variance reduction of the steps, with ties going to the first candidate.
    ``cover`` is the cover of the root node.
    """

    def variance(moments: np.ndarray) -> np.ndarray:
        return (moments[2] - moments[1] * moments[1] / moments[0]) / moments[0]

    cumulative = sums.cumsum(axis=3)
    min_cover = min(min_child_weight / cover, 0.49) * cover * CURVATURE_GRID
    smaller_cover = np.minimum(cumulative[0], cumulative[0, :, :, -1:] - cumulative[0])
    valid_idx = np.flatnonzero((sums[0] > 0) & (smaller_cover >= max(min_cover, 1)))
    gains = np.zeros((sums.shape[1], sums[0, 0].size))
    left = cumulative.reshape(3, -1).take(valid_idx, axis=1)
    total = cumulative[:, :, 0, -1].take(valid_idx // gains.shape[1], axis=1)
    left, right, total = (
        left.astype(float),
        (total - left).astype(float),
        total.astype(float),
    )
    gains.put(
        valid_idx,
        variance(total)
        - left[0] / total[0] * variance(left)
        - right[0] / total[0] * variance(right),
    )
    for node_idx, best_idx in enumerate(gains.argmax(axis=1).tolist()):
        if gains[node_idx, best_idx] > 0:
            yield node_idx, *divmod(best_idx, sums.shape[3])
