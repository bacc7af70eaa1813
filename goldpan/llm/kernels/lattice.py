"""Vectorized lattices of all segmentations of words into vocabulary pieces, and marginal probabilities over them."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from goldpan.llm.kernels.words import TokenizedTexts, sizes_to_offsets, slices, to_bytes

# Bytes of words per lattice, kept small so that its arrays stay in the CPU cache.
LATTICE_BYTES = 1 << 17

_NUM_CODE_POINTS = 0x110000


class PieceTrie:
    """Finds pieces in an array of code points. Out-of-vocabulary characters get the id ``len(pieces)``."""

    def __init__(self, pieces: Sequence[str]):
        nodes, transitions = {"": 0}, []
        for piece in pieces:
            for length in range(1, len(piece) + 1):
                if piece[:length] not in nodes:
                    nodes[piece[:length]] = len(nodes)
                    transitions.append(
                        nodes[piece[: length - 1]] * _NUM_CODE_POINTS
                        + ord(piece[length - 1])
                    )
        # Transition i leads to node i + 1, so a missing transition (index -1) leads to the root.
        self._moves = pd.Index(transitions)
        self._unknown = len(pieces)
        self._piece_at = np.full(len(nodes), self._unknown)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def occurrences(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the start, inclusive end and piece id of every match, one piece length at a time."""
        starts = np.arange(len(code_points))
        nodes = 0
        depth = 0
        while len(starts):
            ends = starts + depth
            nodes = (
                self._moves.get_indexer(nodes * _NUM_CODE_POINTS + code_points[ends])
                + 1
            )
            piece_ids = self._piece_at[nodes]
            is_match = (piece_ids != self._unknown) | (depth == 0)
            yield starts[is_match], ends[is_match], piece_ids[is_match]
            can_extend = (nodes > 0) & (ends + 1 < len(code_points))
            starts = starts[can_extend]
            nodes = nodes[can_extend]
            depth = depth + 1


class Lattice:
    """The segmentation lattice of a non-empty batch of words, each lowercased and prefixed with a space.

    The sum over segmentations factorizes at every character boundary that no piece crosses. The segments between these
    boundaries are processed in lockstep, so each step is one array operation over all pieces ending at that depth.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        prefixed = pc.binary_join_element_wise(
            " ", pc.utf8_lower(words).cast(pa.string()), ""
        )
        chars = np.frombuffer(
            to_bytes(prefixed)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        starts, ends, piece_ids = map(np.concatenate, zip(*trie.occurrences(chars)))

        positions = np.arange(len(chars))
        max_ends = positions.copy()
        np.maximum.at(max_ends, starts, ends)
        boundaries = np.flatnonzero(np.maximum.accumulate(max_ends) == positions) + 1
        segment_sizes = np.diff(boundaries, prepend=0)
        depths = positions - np.repeat(boundaries - segment_sizes, segment_sizes)
        self._finals = np.flatnonzero(np.append(depths[1:], 0) == 0)
        word_starts = sizes_to_offsets(pc.utf8_length(prefixed).to_numpy())
        self._word_bounds = np.searchsorted(self._finals, word_starts)

        # Node i follows character i. All segments share one extra start node, stored last.
        prev_nodes = np.where(depths > 0, positions - 1, len(chars))
        order = np.argsort(depths[ends] * len(chars) + ends)
        self._sources = prev_nodes[starts[order]]
        self._targets = ends[order]
        self._pieces = piece_ids[order]
        self._before = prev_nodes
        self._steps = [
            slice(*bounds)
            for bounds in pairwise(sizes_to_offsets(np.bincount(depths[ends])).tolist())
        ]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over segmentations, per column of ``log_probabilities``."""
        return np.add.reduceat(
            self._forward(log_probabilities)[self._finals], self._word_bounds[:-1]
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, given one vector of log probabilities."""
        forward = self._forward(log_probabilities)
        edge_counts = np.exp(
            forward[self._sources]
            + log_probabilities[self._pieces]
            - forward[self._targets]
        )
        node_counts = np.zeros(len(forward))
        node_counts[self._finals] = np.repeat(word_counts, np.diff(self._word_bounds))
        for step in reversed(self._steps):
            edge_counts[step] *= node_counts[self._targets[step]]
            np.add.at(node_counts, self._sources[step], edge_counts[step])
        return np.bincount(self._pieces, edge_counts, len(log_probabilities))

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros((len(self._before) + 1, *log_probabilities.shape[1:]))
        is_group_start = np.diff(self._targets, prepend=-1) != 0
        for step in self._steps:
            targets = self._targets[step]
            starts = np.flatnonzero(is_group_start[step])
            # Shift the log-sum-exp by the previous character's node to stay within floating-point range.
            shift = forward.take(self._before[targets], 0)
            scores = (
                forward.take(self._sources[step], 0)
                + log_probabilities.take(self._pieces[step], 0)
                - shift
            )
            forward[targets[starts]] = shift.take(starts, 0) + np.log(
                np.add.reduceat(np.exp(scores), starts)
            )
        return forward


class LanguageClassifier:
    """Predicts each text's most likely language, with its posterior probability under a uniform prior."""

    def __init__(
        self,
        pieces: Sequence[str],
        languages: Sequence[str],
        log_probabilities: np.ndarray,
        unknown: str,
    ):
        self._trie = PieceTrie(pieces)
        self._log_probabilities = log_probabilities
        self._labels = pa.array([*languages, unknown])

    def __call__(self, texts: pa.Array) -> pa.Array:
        label_idx = np.full(len(texts), len(self._labels) - 1)
        score = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if has_letter.any() and len(self._labels) > 1:
            logits = self.log_likelihoods(texts.filter(has_letter))
            label_idx[has_letter] = logits.argmax(axis=1)
            score[has_letter] = 1 / np.exp(
                logits - logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [self._labels.take(label_idx), pa.array(score)], ["lang_pred", "score"]
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a (texts, languages) matrix. No piece spans two words, so each distinct word is scored once."""
        words = TokenizedTexts(texts)
        unique_words, codes = words.coded()
        lattices = (
            Lattice(self._trie, unique_words[chunk])
            for chunk in slices(unique_words, LATTICE_BYTES)
        )
        word_scores = np.concatenate(
            [lattice.log_likelihoods(self._log_probabilities) for lattice in lattices]
        )
        text_idx = words.owners()
        return np.stack(
            [
                np.bincount(text_idx, scores[codes], len(texts))
                for scores in word_scores.T.copy()
            ],
            axis=1,
        )


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate ``language`` ids and ``text`` into partial word counts: ``language``, ``word`` and ``n``."""
    for language, rows in _split_by_language(batches):
        for chunk in slices(rows["text"]):
            unique_words, codes = TokenizedTexts(rows["text"][chunk]).coded()
            yield _make_counts_batch(language, "word", unique_words, np.bincount(codes))


def count_pieces(
    trie: PieceTrie, model: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a task's word counts into expected piece counts under ``model``: ``language``, ``piece`` and ``n``."""
    totals = {}
    for language, rows in _split_by_language(batches):
        log_probs = model[:, language].copy()
        for chunk in slices(rows["word"], LATTICE_BYTES):
            expected = Lattice(trie, rows["word"][chunk]).expected_counts(
                log_probs, rows["n"][chunk].to_numpy()
            )
            totals[language] = totals.get(language, 0) + expected
    for language, total in totals.items():
        yield _make_counts_batch(
            language, "piece", np.flatnonzero(total), total[total > 0]
        )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["language"], language))


def _make_counts_batch(
    language: int, key_col: str, keys: pa.Array | np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "language": np.full(len(counts), language, np.int32),
            key_col: keys,
            "n": counts,
        }
    )
