"""A block-level inverted index, and top-k BM25 search that groups documents by bitmasks of matching query terms."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from goldpan.llm.kernels.words import (
    PUNCTUATION,
    TokenizedTexts,
    sizes_to_offsets,
    slices,
)

# A block holds at most this many documents, all from one slice of text. This caps a term's bitmap at 512 bytes.
DOCUMENTS_PER_BLOCK = 4096

# Number of term frequencies looked up per batch.
LOOKUP_BATCH_SIZE = 1 << 20

BLOCKS_SCHEMA = pa.schema(
    [(name, pa.list_(pa.int64())) for name in ("doc_ids", "lengths")]
    + [(name, pa.binary()) for name in ("terms", "holders", "postings", "frequencies")]
)

_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)


class Bm25(NamedTuple):
    """Fixed-point BM25 parameters: ``k1`` in tenths and ``b`` in percent."""

    k1: int = 20
    b: int = 50


class QueryBatch:
    """Tokenized queries: their shared ``vocabulary``, and each query's distinct ``terms`` as indices into it."""

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(pc.ascii_lower(texts), PUNCTUATION)
        self.vocabulary, codes = words.coded()
        self.terms = [
            np.unique(codes[start:end]) for start, end in pairwise(words.bounds)
        ]

    def places_in(self, terms: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and vocabulary ids of the block ``terms`` that are in the query vocabulary."""
        block_terms = pc.split_pattern(terms.cast(pa.string()), " ").values
        term_ids = pc.index_in(block_terms, self.vocabulary).fill_null(-1).to_numpy()
        return np.flatnonzero(term_ids >= 0), term_ids[term_ids >= 0]

    def holders(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``term, n``: each query term's document frequency across all of a task's blocks."""
        doc_freqs = np.zeros(len(self.vocabulary), np.int64)
        for block in _rows(batches):
            positions, term_ids = self.places_in(block["terms"])
            doc_freqs[term_ids] += _numbers(block["holders"], "<u2")[positions]
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
        )


def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one ``BLOCKS_SCHEMA`` row per block of consecutive documents.

    ``holders`` stores each term's document frequency, which is the length of its ascending list in ``postings``.
    """
    for batch in batches:
        for chunk in slices(batch["text"]):
            for start in range(chunk.start, chunk.stop, DOCUMENTS_PER_BLOCK):
                docs = batch[start : min(chunk.stop, start + DOCUMENTS_PER_BLOCK)]
                words = TokenizedTexts(pc.ascii_lower(docs["text"]), PUNCTUATION)
                terms, codes = words.coded()
                keys, term_freqs = np.unique(
                    codes * np.int64(len(docs)) + words.owners(), return_counts=True
                )
                term_idx, doc_idx = np.divmod(keys, len(docs))
                packed = [
                    np.bincount(term_idx).astype("<u2"),
                    doc_idx.astype("<u2"),
                    term_freqs.astype("<u4"),
                ]
                ids, lengths, terms = map(
                    _to_single_list_array, (docs["doc_id"], words.counts, terms)
                )
                columns = [
                    ids,
                    lengths,
                    pc.binary_join(terms, " "),
                    *([array.tobytes()] for array in packed),
                ]
                if len(keys):
                    yield pa.record_batch(columns, BLOCKS_SCHEMA)


class Searcher:
    """Finds each query's top ``k`` documents in a task's blocks, using corpus-wide statistics."""

    def __init__(
        self,
        queries: QueryBatch,
        weights: np.ndarray,
        n_docs: int,
        n_terms: int,
        bm25: Bm25,
        k: int,
    ):
        self.queries = queries
        self.weights = weights
        self.n_docs = n_docs
        self.n_terms = n_terms
        self.bm25, self.k = bm25, k

    def __call__(
        self, batches: Iterator[pa.RecordBatch], min_scores: np.ndarray | int = 1
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``query, doc_id, score`` for the top hits that reach their query's minimum score.

        The running top k carries over between blocks and raises the pruning threshold for the next block.
        """
        top_k = [np.empty((3, 0), np.int64)] * len(self.queries.terms)
        query_args = list(
            zip(self.queries.terms, np.broadcast_to(min_scores, len(top_k)).tolist())
        )
        for row in _rows(batches):
            block = Block(row, self)
            top_k = [
                self._improved(hits, block, *args)
                for hits, args in zip(top_k, query_args)
            ]
        query = np.repeat(np.arange(len(top_k)), [hits.shape[1] for hits in top_k])
        doc_id, has_id, negated_score = np.hstack(top_k)
        yield pa.record_batch(
            {
                "query": query,
                "doc_id": pa.array(doc_id, mask=has_id == 0),
                "score": -negated_score,
            }
        )

    def _improved(
        self, top_k: np.ndarray, block: "Block", query: np.ndarray, min_score: int
    ) -> np.ndarray:
        """Merge a block's hits into ``top_k``.

        Mask groups are scored in growing batches, highest upper bound first, until no other can reach the threshold.
        """
        terms = block.terms_of(query)
        if block.bound(terms) < self._bar(top_k, min_score):
            return top_k
        upper_bounds, offsets, docs = block.masks(terms, self._bar(top_k, min_score))
        n_scored = 0
        while n_scored < (
            n_eligible := np.searchsorted(
                -upper_bounds, -self._bar(top_k, min_score), "right"
            )
        ):
            end = min(n_eligible, 4 * n_scored + self.k)
            candidates = docs[offsets[n_scored] : offsets[end]]
            n_scored = end
            scored = np.array(
                [
                    block.doc_ids[candidates],
                    block.has_id[candidates],
                    -block.scores(terms, candidates),
                ]
            )
            top_k = np.hstack([top_k, scored[:, scored[2] <= -min_score]])
            top_k = top_k[:, np.lexsort(top_k)[: self.k]]
        return top_k

    def _bar(self, top_k: np.ndarray, min_score: int) -> int:
        """Return the lowest score that could still enter the top k. A tied score can, since the lower id wins."""
        return -top_k[2, -1] if top_k.shape[1] == self.k else min_score


class Block:
    """A block's document bitmap for each query term with positive weight, and the impact score of each set bit."""

    def __init__(self, row: pa.StructScalar, searcher: Searcher):
        ids, (k1, b) = row["doc_ids"].values, searcher.bm25
        self.doc_ids = ids.fill_null(0).to_numpy()
        self.has_id = ids.is_valid().to_numpy(zero_copy_only=False)
        positions, term_ids = searcher.queries.places_in(row["terms"])
        positions, term_ids = (
            array[searcher.weights[term_ids] > 0] for array in (positions, term_ids)
        )
        self._own_number = np.full(len(searcher.weights), -1)
        self._own_number[term_ids] = np.arange(len(term_ids))

        doc_freqs = _numbers(row["holders"], "<u2")
        term = np.repeat(np.arange(len(positions)), doc_freqs[positions])
        starts = sizes_to_offsets(doc_freqs[positions])[:-1]
        posting_idx = (
            np.arange(len(term))
            + (sizes_to_offsets(doc_freqs)[positions] - starts)[term]
        )
        doc = _numbers(row["postings"], "<u2")[posting_idx]
        tf = _numbers(row["frequencies"], "<u4")[posting_idx].astype(np.int64)
        # Use Python integers, since a document length times the corpus document count can overflow 64 bits.
        length_norm = np.array(
            [
                100 - b + b * n * searcher.n_docs // searcher.n_terms
                for n in row["lengths"].as_py()
            ]
        )
        self._impact = searcher.weights[term_ids][term] * (
            10**9 * tf // (1000 * tf + k1 * length_norm[doc])
        )
        self._most = np.maximum.reduceat(self._impact, starts)

        self._bitmaps = np.zeros((len(positions), -(-len(ids) // 64)), np.uint64)
        np.add.at(
            self._bitmaps.ravel(),
            term * self._bitmaps.shape[1] + (doc >> 6),
            _BIT_MASKS[doc & 63],
        )
        self._bits_before = sizes_to_offsets(np.bitwise_count(self._bitmaps).ravel())[
            :-1
        ].reshape(self._bitmaps.shape)

    def terms_of(self, query: np.ndarray) -> np.ndarray:
        """Return the block-local ids of the query terms present in this block, by descending maximum impact."""
        terms = self._own_number[query]
        terms = terms[terms >= 0]
        return terms[np.argsort(-self._most[terms])]

    def bound(self, terms: np.ndarray) -> int:
        """Return an upper bound on the score of a document that contains all ``terms``."""
        return self._most[terms].sum()

    def masks(
        self, terms: np.ndarray, bar: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group documents by which ``terms`` they contain; return descending upper bounds, group offsets and documents.

        Each term splits every group's bitmap with AND and AND NOT. Only nonzero 64-bit words are kept, so the cost of a
        split is bounded by the number of remaining documents. A subgroup without the term has its upper bound lowered,
        and is pruned if that falls below the threshold ``bar``.
        """
        bits = np.bitwise_or.reduce(self._bitmaps[terms], axis=0)
        word_idx = np.arange(len(bits))
        group = np.zeros(len(bits), np.int64)
        upper_bounds = np.full(len(bits), self.bound(terms))
        for depth, term in enumerate(terms.tolist()):
            term_bits = self._bitmaps[term][word_idx]
            missing_bits = (bits & ~term_bits) * (
                upper_bounds >= bar + self._most[term]
            )
            bits = np.concatenate([bits & term_bits, missing_bits])
            is_missing, parent = np.divmod(
                nonzero_idx := bits.nonzero()[0], len(word_idx)
            )
            bits = bits[nonzero_idx]
            word_idx = word_idx[parent]
            group = 2 * group[parent] + is_missing
            upper_bounds = upper_bounds[parent] - is_missing * self._most[term]
            if depth % 32 == 31:
                group = np.unique(group, return_inverse=True)[1]
        order = np.lexsort((group, -upper_bounds))
        entry, bit = np.divmod(
            np.unpackbits(bits[order].view(np.uint8), bitorder="little")
            .view(bool)
            .nonzero()[0],
            64,
        )
        entry = order[entry]
        group_starts = np.flatnonzero(np.diff(group[entry], prepend=-1))
        return (
            upper_bounds[entry[group_starts]],
            np.append(group_starts, len(entry)),
            64 * word_idx[entry] + bit,
        )

    def scores(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Compute exact scores. A document's impact is indexed by its bit's rank, the number of set bits before it."""
        totals = np.zeros(len(docs), np.int64)
        batch_size = max(1, LOOKUP_BATCH_SIZE // len(docs))
        word_idx = docs >> 6
        bit_mask = _BIT_MASKS[docs & 63]
        for start in range(0, len(terms), batch_size):
            term_batch = terms[start : start + batch_size, None]
            words = self._bitmaps[term_batch, word_idx]
            impact_idx = self._bits_before[term_batch, word_idx] + np.bitwise_count(
                words & (bit_mask - np.uint64(1))
            )
            totals += (
                self._impact.take(impact_idx, mode="clip") * (words & bit_mask != 0)
            ).sum(axis=0)
        return totals


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _numbers(packed: pa.Scalar, dtype: str) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), dtype)


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
