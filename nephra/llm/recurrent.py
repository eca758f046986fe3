"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Each word's embedding is concatenated with the pooled embeddings of its character n-grams, so the model generalises
to unseen spellings of known words. Array axes are ordered (time, direction, gate, window, unit), omitting any that
do not apply. The gate order is update, reset, candidate.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from nephra.llm.arrays import offsets_to_row_indices, row_sums, take_rows

PADDING = -1

_WORD_UNITS = 8
_CHARACTER_UNITS = 8
_HIDDEN_UNITS = 16
_EMBEDDINGS = ("words", "grams")
_GRAMS_AT_ONCE = 1 << 13
# Saturates the update gate at padded positions, so the hidden state passes through unchanged.
_HELD_OPEN = 60.0


class Lexicon(NamedTuple):
    """Embedding indices for a vocabulary: one word index and a variable number of n-gram indices per word."""

    words: np.ndarray
    grams: np.ndarray
    gram_offsets: np.ndarray

    def narrowed_to(self, windows: np.ndarray) -> tuple[Lexicon, np.ndarray]:
        """Return a lexicon of only the words in ``windows``, and the windows reindexed to match."""
        used = np.zeros(len(self.words) + 1, bool)
        used[windows] = True
        rows = np.flatnonzero(used[:PADDING])
        index_map = np.cumsum(used) - 1
        index_map[PADDING] = PADDING
        return (
            Lexicon(self.words[rows], *take_rows(self.grams, self.gram_offsets, rows)),
            index_map[windows],
        )

    def pooling_weights(self) -> np.ndarray:
        return (
            np.maximum(np.diff(self.gram_offsets), 1).astype(np.float32)[:, None]
            ** -0.5
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = 0.5 * values
    np.tanh(result, out=result)
    result *= 0.5
    result += 0.5
    return result


def _sum_by_row(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(rows, column, count) for column in values.T]
    ).astype(values.dtype)


def _reverse_backward_direction(steps: np.ndarray) -> np.ndarray:
    """Reverse the time axis of the backward direction, converting between processing order and text order."""
    return np.stack([steps[:, 0], steps[::-1, 1]], axis=1)


class BidirectionalRNN:
    """Scores text windows, given as a (time, window) array of ``Lexicon`` indices padded with ``PADDING``."""

    def __init__(self, words: int, grams: int, rng: np.random.Generator):
        input_size = _WORD_UNITS + _CHARACTER_UNITS
        weights = {
            # Zero-initialise the embeddings so that words and n-grams unseen in training contribute nothing.
            "words": np.zeros((words, _WORD_UNITS)),
            "grams": np.zeros((grams, _CHARACTER_UNITS)),
            "input": rng.normal(0, input_size**-0.5, (2, 3, input_size, _HIDDEN_UNITS)),
            "gate_bias": np.zeros((2, 3, 1, _HIDDEN_UNITS)),
            "recurrent": rng.normal(
                0, 0.5 * _HIDDEN_UNITS**-0.5, (2, 3, _HIDDEN_UNITS, _HIDDEN_UNITS)
            ),
            "output": rng.normal(0, _HIDDEN_UNITS**-0.5, (2, _HIDDEN_UNITS, 1)),
            "bias": np.zeros(1),
        }
        # Initialise attention from the output weights so that it favours positions that raise the score.
        weights["attention"] = weights["output"]
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def _embed(self, lexicon: Lexicon) -> np.ndarray:
        table = self.weights["grams"]
        offsets = lexicon.gram_offsets
        char_embeddings = np.zeros((len(lexicon.words), _CHARACTER_UNITS), table.dtype)
        # Chunks may split a word, so even a multi-megabyte word needs no more memory than its n-grams do.
        for start in range(0, len(lexicon.grams), _GRAMS_AT_ONCE):
            chunk = table.take(lexicon.grams[start : start + _GRAMS_AT_ONCE], axis=0)
            first = np.searchsorted(offsets, start, "right") - 1
            end = np.searchsorted(offsets, start + len(chunk))
            char_embeddings[first:end] += row_sums(
                chunk, np.clip(offsets[first : end + 1] - start, 0, len(chunk))
            )
        return np.hstack(
            [
                self.weights["words"][lexicon.words],
                char_embeddings * lexicon.pooling_weights(),
            ]
        )

    def gate_inputs(self, lexicon: Lexicon) -> np.ndarray:
        """Compute the gates' input projections once per distinct word. The last row is for padding."""
        gates = np.zeros(
            (2, 3, len(lexicon.words) + 1, _HIDDEN_UNITS), self.weights["input"].dtype
        )
        np.matmul(
            self._embed(lexicon), self.weights["input"], out=gates[:, :, :PADDING]
        )
        gates[:, :, :PADDING] += self.weights["gate_bias"]
        gates[:, 0, PADDING] = _HELD_OPEN
        return gates

    def _states(
        self, gate_inputs: np.ndarray, windows: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        states = np.empty(
            (len(windows), 2, windows.shape[1], _HIDDEN_UNITS), gate_inputs.dtype
        )
        state = np.zeros_like(states[0])
        preactivations = np.empty((2, 3, *state.shape[1:]), state.dtype)
        for step in range(len(windows)):
            gate_inputs[0].take(
                windows[step], axis=1, out=preactivations[0], mode="wrap"
            )
            gate_inputs[1].take(
                windows[-1 - step], axis=1, out=preactivations[1], mode="wrap"
            )
            hidden_proj = state[:, None] @ self.weights["recurrent"]
            preactivations[:, :2] += hidden_proj[:, :2]
            update, reset = sigmoid(preactivations[:, :2]).swapaxes(0, 1)
            preactivations[:, 2] += reset * hidden_proj[:, 2]
            candidate = np.tanh(preactivations[:, 2])
            if cache is not None:
                cache.append((state, update, reset, candidate, hidden_proj[:, 2]))
            state = candidate + update * (state - candidate)
            states[step, 0], states[-1 - step, 1] = state
        return states

    def _attend(
        self, states: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the attention weight and output projection for each word."""
        projected = (
            states
            @ np.concatenate(
                [self.weights["attention"], self.weights["output"]], axis=2
            )
        ).sum(axis=1)
        energy = np.where(windows == PADDING, -np.inf, projected[..., 0])
        attention = np.exp(energy - energy.max(axis=0))
        return attention / attention.sum(axis=0), projected[..., 1]

    def logits(self, gate_inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        attention, outputs = self._attend(self._states(gate_inputs, windows), windows)
        return (attention * outputs).sum(axis=0) + self.weights["bias"]

    def gradients(
        self, lexicon: Lexicon, windows: np.ndarray, labels: np.ndarray
    ) -> dict:
        """Compute gradients of the mean logistic loss. Embedding gradients are sparse (rows, values) pairs."""
        weights, cache = self.weights, []
        states = self._states(self.gate_inputs(lexicon), windows, cache)
        attention, outputs = self._attend(states, windows)
        pooled = (attention * outputs).sum(axis=0)
        d_logit = ((sigmoid(pooled + weights["bias"]) - labels) / len(labels)).astype(
            states.dtype
        )
        d_output = (attention * d_logit)[:, None, :, None]
        d_energy = d_output * (outputs - pooled)[:, None, :, None]
        d_states = _reverse_backward_direction(
            d_output * weights["output"].mT + d_energy * weights["attention"].mT
        )

        d_gates = np.empty((len(windows), 2, 3, *states.shape[2:]), states.dtype)
        d_state = np.zeros_like(states[0])
        d_recurrent = np.zeros_like(weights["recurrent"])
        for step in reversed(range(len(windows))):
            prev_state, update, reset, candidate, hidden_proj = cache[step]
            d_state = d_state + d_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_gates[step, :, 0] = (
                d_state * (prev_state - candidate) * update * (1 - update)
            )
            d_gates[step, :, 1] = d_candidate * hidden_proj * reset * (1 - reset)
            d_gates[step, :, 2] = d_candidate
            d_hidden_proj = d_gates[step].copy()
            d_hidden_proj[:, 2] *= reset
            d_recurrent += prev_state[:, None].mT @ d_hidden_proj
            d_state = d_state * update + (d_hidden_proj @ weights["recurrent"].mT).sum(
                axis=1
            )

        is_word = windows != PADDING
        d_gates = _reverse_backward_direction(d_gates).transpose(1, 2, 0, 3, 4)[
            :, :, is_word
        ]
        rows = windows[is_word]
        d_inputs = _sum_by_row(
            rows, (d_gates @ weights["input"].mT).sum(axis=(0, 1)), len(lexicon.words)
        )
        d_char_embeddings = d_inputs[:, _WORD_UNITS:] * lexicon.pooling_weights()
        return {
            "words": (lexicon.words, d_inputs[:, :_WORD_UNITS]),
            "grams": (
                lexicon.grams,
                d_char_embeddings[offsets_to_row_indices(lexicon.gram_offsets)],
            ),
            "input": self._embed(lexicon)[rows].T @ d_gates,
            "gate_bias": d_gates.sum(axis=2, keepdims=True),
            "recurrent": d_recurrent,
            "output": (states.mT @ d_output).sum(axis=0),
            "attention": (states.mT @ d_energy).sum(axis=0),
            "bias": d_logit.sum(keepdims=True),
        }


class Trainer:
    """Optimises the dense weights with Adam and the embeddings with plain SGD.

    SGD updates are proportional to each word's gradient, so rare words cannot memorise their training examples.
    """

    def __init__(
        self,
        network: BidirectionalRNN,
        dense_lr: float = 0.01,
        embedding_lr: float = 0.5,
    ):
        self._network = network
        self._dense_rate = dense_lr
        self._embedding_rate = embedding_lr
        self._moments = {
            name: (0.0, 0.0) for name in network.weights if name not in _EMBEDDINGS
        }
        self._steps = 0

    def step(
        self, lexicon: Lexicon, windows: np.ndarray, labels: np.ndarray, pace: float
    ) -> None:
        """Run one training step on a batch of windows, scaling the learning rates by ``pace``."""
        gradients = self._network.gradients(*lexicon.narrowed_to(windows), labels)
        weights = self._network.weights
        self._steps += 1
        for name in _EMBEDDINGS:
            rows, inverse = np.unique(gradients[name][0], return_inverse=True)
            update = self._embedding_rate * _sum_by_row(
                inverse, gradients[name][1], len(rows)
            )
            weights[name][rows] -= pace * np.clip(update, -0.1, 0.1)
        for name, (mean, mean_sq) in self._moments.items():
            mean = 0.9 * mean + 0.1 * gradients[name]
            mean_sq = 0.99 * mean_sq + 0.01 * gradients[name] ** 2
            self._moments[name] = mean, mean_sq
            denom = np.sqrt(mean_sq / (1 - 0.99**self._steps)) + 1e-5
            weights[name] -= (
                pace * self._dense_rate * mean / (1 - 0.9**self._steps) / denom
            )
