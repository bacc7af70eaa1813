"""Streaming text matching with a word-level generalized suffix automaton (Blumer et al., 1987)."""

import math
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from goldpan.kernels.arrays import spans
from goldpan.llm.kernels.words import (
    PUNCTUATION,
    TokenizedTexts,
    sizes_to_offsets,
    slices,
)

# Bytes of item text per automaton. Limits the number of Python objects held before it is packed into arrays.
AUTOMATON_BYTES = 2 << 20

# Stride, in words, of the overlapping lanes that a text is split into. Limits the number of steps per batch.
LANE_WORDS = 128

_SPAN = pa.struct(
    [
        (name, pa.int32())
        for name in ("first_word", "end_word", "start", "end", "start_byte", "end_byte")
    ]
)


class SuffixAutomaton:
    """An automaton that accepts every substring of the given sequences, using at most two states per symbol."""

    def __init__(self, sequences: Iterable[list[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)

    def windows(self, sequence: list[int], size: int) -> Iterator[int]:
        """Yield the state of each sliding window of ``size`` symbols. ``sequence`` must be in the automaton."""
        state = 0
        for n_read, symbol in enumerate(sequence, 1):
            state = self.moves[state][symbol]
            while self.lengths[self.links[state]] >= size:
                state = self.links[state]
            if n_read >= size:
                yield state

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.moves[last]:
            return self._solid_target(last, symbol)
        state = self._new_state({}, 0, self.lengths[last] + 1)
        while last >= 0 and symbol not in self.moves[last]:
            self.moves[last][symbol] = state
            last = self.links[last]
        if last >= 0:
            self.links[state] = self._solid_target(last, symbol)
        return state

    def _solid_target(self, source: int, symbol: int) -> int:
        """Return the state whose longest substring is that of ``source`` plus ``symbol``, cloning a state if needed."""
        target = self.moves[source][symbol]
        if self.lengths[target] == self.lengths[source] + 1:
            return target
        clone = self._new_state(
            dict(self.moves[target]), self.links[target], self.lengths[source] + 1
        )
        self.links[target] = clone
        while source >= 0 and self.moves[source].get(symbol) == target:
            self.moves[source][symbol] = clone
            source = self.links[source]
        return clone

    def _new_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1


class BatchMatcher:
    """A suffix automaton over a set of items, packed into arrays for vectorized matching of a batch of texts.

    A *pattern* is a substring with exactly the minimum length needed to count as a match for the items containing it.
    """

    def __init__(
        self, items: dict[int, list[int]], min_words: int, min_coverage: float
    ):
        automaton = SuffixAutomaton(items.values())
        self._alphabet = np.fromiter(automaton.moves[0], np.int32)
        self._links = np.array(automaton.links, np.int32).clip(0)
        self._lengths = np.array(automaton.lengths, np.int32)
        transition_keys = (
            state << 32 | symbol
            for state, transitions in enumerate(automaton.moves)
            for symbol in transitions
        )
        self._moves = pd.Index(np.fromiter(transition_keys, np.int64))
        # Looking up a missing transition returns index -1, so the last entry points to the root.
        self._targets = np.fromiter(
            chain(chain.from_iterable(map(dict.values, automaton.moves)), [0]), np.int32
        )

        def iter_patterns() -> Iterator[tuple[int, int]]:
            for item_idx, item in items.items():
                size = min(
                    min_words, max(1, math.ceil(round(min_coverage * len(item), 9)))
                )
                yield from (
                    (state << 32 | size, item_idx)
                    for state in set(automaton.windows(item, size))
                )

        keys, item_indices = np.fromiter(iter_patterns(), (np.int64, 2)).T
        patterns, counts = np.unique(keys, return_counts=True)
        self._sizes = (patterns & 0xFFFFFFFF).astype(np.int32)
        self._limit_bounds = np.searchsorted(
            patterns >> 32, np.arange(len(self._links) + 1)
        ).astype(np.int32)
        self._items = item_indices[np.argsort(keys)].astype(np.int32)
        self._item_bounds = sizes_to_offsets(counts)

        # For each state, find the nearest state on its suffix link chain that has a pattern, or the root if none does.
        self._nearest = np.where(
            np.diff(self._limit_bounds),
            np.arange(len(self._links), dtype=np.int32),
            self._links,
        )
        while (self._nearest != (ancestors := self._nearest[self._nearest])).any():
            self._nearest = ancestors

    def reached(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's first position, last position and pattern id, for the texts delimited by ``offsets``."""
        starts, lengths = self._lanes(symbols, offsets)
        _, last_pos = spans(starts, lengths)
        states, match_lengths = self._stream(
            symbols[last_pos], sizes_to_offsets(lengths)
        )
        matches = [np.empty((2, 0), np.int64)]
        while len(idx := np.flatnonzero(self._nearest[states])):
            last_pos = last_pos[idx]
            states = self._nearest[states[idx]]
            match_lengths = match_lengths[idx]
            idx, pattern_ids = _explode_lists(self._limit_bounds, states)
            matches.append(
                np.array([last_pos[idx], pattern_ids])[
                    :, self._sizes[pattern_ids] <= match_lengths[idx]
                ]
            )
            states = self._links[states]
        last_pos, pattern_ids = np.hstack(matches)
        return last_pos - self._sizes[pattern_ids] + 1, last_pos, pattern_ids

    def items_of(self, pattern_ids: np.ndarray) -> list[int]:
        """Return the sorted indices of the items that contain any of the given patterns."""
        return np.unique(
            self._items[_explode_lists(self._item_bounds, np.unique(pattern_ids))[1]]
        ).tolist()

    def _lanes(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of short ranges (lanes), such that every match lies entirely within one."""
        # An out-of-vocabulary word resets the automaton to its root, so only long segments between them can match.
        oov_positions = np.flatnonzero(~np.isin(symbols, self._alphabet, kind="table"))
        starts = np.sort(np.concatenate([offsets[:-1], oov_positions + 1]))
        stops = np.sort(np.concatenate([oov_positions, offsets[1:]]))
        segment, lane = spans(
            np.zeros_like(starts),
            ((stops - starts - self._sizes.min()) // LANE_WORDS + 1).clip(0),
        )
        starts = starts[segment] + lane * LANE_WORDS
        return starts, np.minimum(
            stops[segment] - starts, LANE_WORDS + self._sizes.max() - 1
        )

    def _stream(
        self, symbols: np.ndarray, lane_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest accepted substring ending at each symbol, within its lane.

        In each step, every lane either consumes a symbol or, if there is no transition for it, follows a suffix link.
        """
        states, match_lengths = np.zeros((2, len(symbols)), np.int32)
        pos, stops = lane_offsets[:-1], lane_offsets[1:]
        state = length = np.zeros(len(pos), np.int32)
        while len(pos):
            target = self._targets[
                self._moves.get_indexer(state.astype(np.int64) << 32 | symbols[pos])
            ]
            has_transition = target > 0
            link = self._links[state]
            state = np.where(has_transition, target, link)
            length = np.where(has_transition, length + 1, self._lengths[link])
            states[pos], match_lengths[pos] = state, length
            pos = pos + has_transition
            active = np.flatnonzero(pos < stops)
            pos = pos[active]
            stops = stops[active]
            state = state[active]
            length = length[active]
        return states, match_lengths


class OverlapFinder:
    """Finds spans that match ``min_words`` consecutive words of a test item, or a ``min_coverage`` fraction of it."""

    def __init__(
        self,
        item_ids: pa.Array,
        item_texts: pa.Array,
        min_words: int,
        min_coverage: float,
    ):
        self._item_ids, self._matchers = item_ids, []
        for chunk in slices(item_texts, AUTOMATON_BYTES):
            words = TokenizedTexts(pc.ascii_lower(item_texts[chunk]), PUNCTUATION)
            vocabulary, symbols = words.coded()
            ranges = enumerate(pairwise(words.bounds), chunk.start)
            if items := {
                item_idx: symbols[start:stop].tolist()
                for item_idx, (start, stop) in ranges
                if start < stop
            }:
                self._matchers.append(
                    (vocabulary, BatchMatcher(items, min_words, min_coverage))
                )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(pc.ascii_lower(texts), PUNCTUATION)
        distinct_words, codes = words.coded()
        # For each word, track the end of the longest match that starts there.
        match_ends, items = np.zeros(len(codes), np.int64), [
            [] for _ in range(len(texts))
        ]
        for vocabulary, matcher in self._matchers:
            symbols = (
                pc.index_in(distinct_words, vocabulary).fill_null(-1).to_numpy()[codes]
            )
            first_pos, last_pos, pattern_ids = matcher.reached(symbols, words.bounds)
            np.maximum.at(match_ends, first_pos, last_pos + 1)
            order = np.argsort(first_pos)
            match_offsets = np.searchsorted(first_pos[order], words.bounds)
            for text_idx in np.flatnonzero(np.diff(match_offsets)):
                items[text_idx] += matcher.items_of(
                    pattern_ids[
                        order[match_offsets[text_idx] : match_offsets[text_idx + 1]]
                    ]
                )
        is_matched = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
        match_spans = [
            _locate_spans(words, text_idx, is_matched) if text_items else []
            for text_idx, text_items in enumerate(items)
        ]
        items = pa.array(items, pa.list_(pa.int32()))
        fields = {
            "n_words": pa.array(words.counts),
            "spans": pa.array(match_spans, pa.list_(_SPAN)),
            "item_ids": pa.ListArray.from_arrays(
                items.offsets, self._item_ids.take(items.values)
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))


def _explode_lists(
    offsets: np.ndarray, list_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Explode the selected lists, delimited by ``offsets``, into positions in ``list_ids`` and element indices."""
    return spans(offsets[list_ids], offsets[list_ids + 1] - offsets[list_ids])


def _locate_spans(
    words: TokenizedTexts, text: int, is_matched: np.ndarray
) -> list[tuple]:
    """Return the maximal spans of matched words in one text, as word, code point and byte ranges."""
    text_start = words.offsets[text]
    word_range = slice(*words.bounds[text : text + 2])
    starts, ends = (
        np.flatnonzero(np.diff(is_matched[word_range], prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    char_offsets = np.flatnonzero(
        words.data[text_start : words.offsets[text + 1]] & 0xC0 != 0x80
    )
    byte_ranges = (
        np.array([words.starts[word_range][starts], words.ends[word_range][ends - 1]])
        - text_start
    )
    return list(
        zip(starts, ends, *np.searchsorted(char_offsets, byte_ranges), *byte_ranges)
    )
