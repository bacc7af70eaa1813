"""Kernels for extracting distinct terms from texts and computing I-Match signatures."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from goldpan.llm.kernels.words import (
    PUNCTUATION,
    TokenizedTexts,
    hash_strings,
    mix64,
    slices,
)


def distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted term hashes, and the sorted distinct (text index, term index) pairs as two arrays."""
    words = TokenizedTexts(texts, PUNCTUATION)
    distinct_words, codes = words.coded()
    terms, term_idx = np.unique(
        hash_strings(pc.utf8_lower(distinct_words)).view(np.int64), return_inverse=True
    )
    pairs = np.sort(words.owners() << 32 | term_idx[codes])
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return terms, pairs >> 32, pairs & 0xFFFFFFFF


def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute partial document frequencies (``term``, ``n``) from the ``text`` column."""
    for batch in batches:
        for chunk in slices(batch["text"]):
            terms, _, term_idx = distinct_terms(batch["text"][chunk])
            yield pa.record_batch({"term": terms, "n": np.bincount(term_idx)})


class TermHasher:
    """Maps each text to a list of its distinct term hashes."""

    def __call__(self, texts: pa.Array) -> pa.Array:
        terms, text_idx, term_idx = distinct_terms(texts)
        return pa.ListArray.from_arrays(
            _bounds(text_idx, len(texts)).astype(np.int32), terms[term_idx]
        )


class SignatureGenerator:
    """Hashes a text's sorted terms once per random subset of the lexicon, and once more without filtering.

    The hash is 0 for a subset that contains none of the text's terms.
    """

    def __init__(self, fractions: list[float], seed: int):
        self._salts = mix64(
            mix64(np.array([seed], np.uint64))
            + np.arange(len(fractions), dtype=np.uint64)
        )
        self._limits = [
            np.uint64(min(int(fraction * 2**64), 2**64 - 1)) for fraction in fractions
        ]

    def __call__(self, term_lists: pa.Array) -> pa.Array:
        """Compute signatures from sorted lists of ``(term, is_listed)`` structs."""
        term, in_lexicon = (
            field.to_numpy(zero_copy_only=False)
            for field in pc.list_flatten(term_lists).flatten()
        )
        terms, term_idx = np.unique(term, return_inverse=True)
        return self.sign(
            terms,
            pc.list_parent_indices(term_lists).to_numpy(),
            term_idx,
            in_lexicon,
            len(term_lists),
        )

    def sign(
        self,
        terms: np.ndarray,
        text_idx: np.ndarray,
        term_idx: np.ndarray,
        in_lexicon: np.ndarray,
        n_texts: int,
    ) -> pa.Array:
        signatures = np.empty((n_texts, len(self._salts) + 1), ">u8")
        signatures[:, -1] = _compute_digests(terms[term_idx], text_idx, n_texts)
        text_idx = text_idx[in_lexicon]
        term_idx = term_idx[in_lexicon]
        for subset, (salt, threshold) in enumerate(zip(self._salts, self._limits)):
            sampled = np.flatnonzero(
                (mix64(terms.view(np.uint64) ^ salt) <= threshold)[term_idx]
            )
            signatures[:, subset] = _compute_digests(
                terms[term_idx[sampled]], text_idx[sampled], n_texts
            )
        return pa.array([row.tobytes().hex("-", 8) for row in signatures], pa.string())


class Fingerprinter:
    """Computes signatures directly from texts, using an in-memory copy of the full lexicon."""

    def __init__(self, lexicon: np.ndarray, fractions: list[float], seed: int):
        self._lexicon = pd.Index(lexicon)
        self._signer = SignatureGenerator(fractions, seed)

    def __call__(self, texts: pa.Array) -> pa.Array:
        terms, text_idx, term_idx = distinct_terms(texts)
        return self._signer.sign(
            terms,
            text_idx,
            term_idx,
            (self._lexicon.get_indexer(terms) >= 0)[term_idx],
            len(texts),
        )


def _compute_digests(
    terms: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> list[int]:
    data = terms.astype("<i8").tobytes()
    ranges = pairwise((8 * _bounds(text_idx, n_texts)).tolist())
    return [
        xxh3_64_intdigest(data[start:end]) if start < end else 0
        for start, end in ranges
    ]


def _bounds(text_idx: np.ndarray, n_texts: int) -> np.ndarray:
    return np.searchsorted(text_idx, np.arange(n_texts + 1))
