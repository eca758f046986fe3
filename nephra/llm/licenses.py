"""Licence detection using templates with optional and replaceable regions, compiled into word-level automata.

Texts and templates are compared word by word. ASCII letters are lower-cased, and ASCII punctuation and whitespace
act only as delimiters. The markup is modelled on that of SPDX licence templates:

- ``<<beginOptional>> ... <<endOptional>>`` marks a region that may be omitted as a whole. Regions may be nested.
- ``<<var;name=holder;words=1-12>>`` matches any 1 to 12 words.
- ``<<var;name=verb;match=licensed|made available>>`` matches one of the listed alternatives.

All other text is required and must match exactly.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nephra.llm.arrays import (
    ASCII_NON_ALPHANUMERIC,
    TokenizedWords,
    list_array,
    concat_ranges,
    row_sums,
    run_starts,
    split_words,
    struct_array,
)
from nephra.llm.license_templates import TEMPLATES
from nephra.llm.tasks import map_texts, with_struct_fields

_RESULT_SCHEMA = "n_words long, n_matched long, matches array<struct<template: int, label: string, start: long, end: long>>"

# Symbols for epsilon and single-word wildcard transitions. Both are punctuation, so they cannot collide with a word.
_NOTHING, _ANY = b"-", b"*"


def _tokenize_phrase(phrase: str) -> list[bytes]:
    words = split_words(pa.array([phrase]), ASCII_NON_ALPHANUMERIC)
    return words.distinct.take(words.codes).to_pylist()


class TemplateAutomaton:
    """A template compiled into an NFA. Transitions only lead forwards, and the last state is the accepting state."""

    def __init__(self, markup: str):
        self.transitions: list[list[tuple[bytes, int]]] = [[]]
        optional_starts = []
        for i, segment in enumerate(re.split(r"<<(.*?)>>", markup, flags=re.DOTALL)):
            tag, *attributes = segment.split(";")
            if i % 2 == 0:
                self._append(_tokenize_phrase(segment))
            elif tag == "beginOptional":
                optional_starts.append(self._last)
            elif tag == "endOptional" and optional_starts:
                self._join([optional_starts.pop(), self._last])
            elif tag == "var":
                self._append_replaceable(
                    dict(attribute.split("=", 1) for attribute in attributes)
                )
            else:
                raise ValueError(f"unexpected <<{segment}>> in template {markup!r}")
        if optional_starts:
            raise ValueError(f"unclosed optional region in template {markup!r}")
        self.openers = self._first_words(markup)

    @property
    def _last(self) -> int:
        return len(self.transitions) - 1

    def _append(self, symbols: Sequence[bytes], from_state: int | None = None) -> int:
        state = self._last if from_state is None else from_state
        for symbol in symbols:
            self.transitions.append([])
            self.transitions[state].append((symbol, self._last))
            state = self._last
        return state

    def _join(self, states: Sequence[int]) -> None:
        self.transitions.append([])
        for state in states:
            self.transitions[state].append((_NOTHING, self._last))

    def _append_replaceable(self, attributes: dict[str, str]) -> None:
        branch_state = self._last
        if "match" in attributes:
            self._join(
                [
                    self._append(_tokenize_phrase(phrase), branch_state)
                    for phrase in attributes["match"].split("|")
                ]
            )
        else:
            min_words, max_words = map(int, attributes["words"].split("-"))
            self._join(
                [
                    self._append([_ANY] * min_words),
                    *(self._append([_ANY]) for _ in range(max_words - min_words)),
                ]
            )

    def _first_words(self, markup: str) -> set[bytes]:
        epsilon_closure, words = {0}, set()
        for state, transitions in enumerate(self.transitions):
            if state in epsilon_closure:
                epsilon_closure.update(
                    target for symbol, target in transitions if symbol == _NOTHING
                )
                words.update(symbol for symbol, _ in transitions if symbol != _NOTHING)
        if self._last in epsilon_closure or _ANY in words:
            raise ValueError(
                f"template {markup!r} must have mandatory wording and open with given words"
            )
        return words

    def run(
        self, words: TokenizedWords, symbol_codes: dict[bytes, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return every word position at which a match starts, and the end of the longest match from each.

        All partial matches advance together, state by state. Each is a row of (start, next word position, end of text).
        """
        starts = np.concatenate(
            [np.flatnonzero(words.codes == symbol_codes[word]) for word in self.openers]
        )
        text_ends = words.offsets[np.searchsorted(words.offsets, starts, "right")]
        pending_by_state = defaultdict(
            list, {0: [np.column_stack([starts, starts, text_ends])]}
        )
        for state, transitions in enumerate(self.transitions):
            candidates = np.unique(np.concatenate(pending_by_state.pop(state)), axis=0)
            active = candidates[candidates[:, 1] < candidates[:, 2]]
            for symbol, target in transitions:
                if symbol == _NOTHING:
                    pending_by_state[target].append(candidates)
                elif symbol == _ANY:
                    pending_by_state[target].append(active + (0, 1, 0))
                else:
                    pending_by_state[target].append(
                        active[words.codes[active[:, 1]] == symbol_codes[symbol]]
                        + (0, 1, 0)
                    )
        longest_matches = candidates[run_starts(candidates[::-1, 0])[::-1]]
        return longest_matches[:, 0], longest_matches[:, 1]


def _scan_batch(
    texts: pa.Array, automata: Sequence[TemplateAutomaton], labels: pa.Array
) -> pa.Array:
    words = split_words(texts, ASCII_NON_ALPHANUMERIC)
    symbols = list(
        {
            symbol
            for automaton in automata
            for state in automaton.transitions
            for symbol, _ in state
        }
    )
    symbol_codes = dict(
        zip(
            symbols,
            pc.index_in(pa.array(symbols), words.distinct).fill_null(-1).to_pylist(),
        )
    )
    spans = []
    for template_id, automaton in enumerate(automata):
        starts, ends = automaton.run(words, symbol_codes)
        is_outermost = run_starts(np.maximum.accumulate(ends))
        spans.append(
            np.column_stack([starts, ends, np.full_like(starts, template_id)])[
                is_outermost
            ]
        )
    starts, ends, template_ids = np.unique(np.concatenate(spans), axis=0).T
    matched_mask = np.zeros(len(words.codes), np.int64)
    matched_mask[concat_ranges(starts, ends - starts)] = 1
    offsets = np.searchsorted(starts, words.offsets)
    text_starts = np.repeat(words.offsets[:-1], np.diff(offsets))
    matches = struct_array(
        template=template_ids.astype(np.int32),
        label=labels.take(template_ids),
        start=starts - text_starts,
        end=ends - text_starts,
    )
    return struct_array(
        n_words=np.diff(words.offsets),
        n_matched=row_sums(matched_mask, words.offsets),
        matches=list_array(matches, offsets),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    text_col: str = "text",
) -> DataFrame:
    """Find every span that matches one of the ``(label, markup)`` templates, without a shuffle.

    Adds ``n_words``, ``n_matched`` (the number of words inside any match) and ``matches``. Each match holds its index
    in ``templates``, its label, and its zero-based word span ``[start, end)``. Matches are ordered by start, end
    and template; a match contained in another match of the same template is dropped.

    Null and empty texts have no words and no matches, and texts are never truncated. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. Other columns pass through,
    nulls included, unless an added column of the same name overwrites them.
    """
    if not templates:
        raise ValueError("give at least one template")
    automata = [TemplateAutomaton(markup) for _, markup in templates]
    labels = pa.array([label for label, _ in templates])
    return with_struct_fields(
        docs,
        map_texts(
            lambda texts: _scan_batch(texts, automata, labels), _RESULT_SCHEMA, text_col
        ),
    )
