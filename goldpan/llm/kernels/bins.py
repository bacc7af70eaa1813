"""Sequence packing for one size-limited group of documents, using first-fit decreasing (Johnson, 1974)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from goldpan.llm.kernels.encoding import TokenEncoder
from goldpan.llm.kernels.words import from_bytes, sizes_to_offsets, slices, to_bytes


class TournamentTree:
    """Tracks each bin's free space in a binary tree whose internal nodes hold the maximum of their children."""

    def __init__(self, n_bins: int, capacity: int):
        self._leaves = 1 << max(0, n_bins - 1).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> int:
        """Allocate ``size`` in the first bin with enough free space and return that bin's index."""
        free_space, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (free_space[2 * node] < size)
        bin_idx = node - self._leaves
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return bin_idx


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return the bin index of each item. Sizes must not exceed ``capacity``; ties are placed in input order."""
    order = np.argsort(-sizes, kind="stable")
    tree = TournamentTree(len(sizes), capacity)
    bins = np.empty(len(sizes), np.int64)
    bins[order] = list(map(tree.place, sizes[order].tolist()))
    return bins


class PackingLayout(NamedTuple):
    """Concatenated documents split into pieces at ``bounds``, with each piece's ``sequence`` and ``offset`` in it."""

    bounds: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def pack_documents(
    doc_offsets: np.ndarray, capacity: int, max_padding: float
) -> PackingLayout:
    """Pack non-empty documents, delimited by ``doc_offsets``, leaving at most a ``max_padding`` fraction unused."""
    n_pieces = -(-np.diff(doc_offsets) // capacity)
    index_in_doc = np.arange(n_pieces.sum()) - np.repeat(
        sizes_to_offsets(n_pieces)[:-1], n_pieces
    )
    bounds = np.append(
        np.repeat(doc_offsets[:-1], n_pieces) + index_in_doc * capacity, doc_offsets[-1]
    )
    sequence = first_fit_decreasing(np.diff(bounds), capacity)
    max_bins = max(
        -(-doc_offsets[-1] // capacity),
        int(doc_offsets[-1] / (capacity * (1 - max_padding))),
    )
    if sequence.max() >= max_bins:
        bounds, sequence = _redistribute_bins(bounds, sequence, capacity, max_bins)
    order = np.argsort(sequence, kind="stable")
    offset = np.empty(len(sequence), np.int64)
    prefix_sums = sizes_to_offsets(np.diff(bounds)[order])
    offset[order] = (
        prefix_sums[:-1]
        - prefix_sums[np.searchsorted(sequence[order], sequence[order])]
    )
    return PackingLayout(bounds, sequence, offset)


def _redistribute_bins(
    bounds: np.ndarray, bins: np.ndarray, capacity: int, max_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``max_bins`` fullest bins and move the remaining pieces into their free space.

    The largest gaps are filled first to minimize the number of splits.
    """
    sizes = np.diff(bounds)
    free_space = capacity - np.bincount(bins, sizes).astype(np.int64)
    retained_bins = np.argsort(free_space, kind="stable")[:max_bins][::-1]
    is_retained = np.isin(bins, retained_bins)
    moved_offsets = sizes_to_offsets(sizes[~is_retained])
    gap_offsets = sizes_to_offsets(free_space[retained_bins])
    split_points = np.union1d(
        moved_offsets[:-1], gap_offsets[gap_offsets < moved_offsets[-1]]
    )
    piece_idx, gap_idx = (
        np.searchsorted(offsets, split_points, "right") - 1
        for offsets in (moved_offsets, gap_offsets)
    )
    starts = np.concatenate(
        [
            bounds[:-1][is_retained],
            bounds[:-1][~is_retained][piece_idx]
            + split_points
            - moved_offsets[piece_idx],
        ]
    )
    new_bins = np.unique(
        np.concatenate([bins[is_retained], retained_bins[gap_idx]]), return_inverse=True
    )[1]
    order = np.argsort(starts)
    return np.append(starts[order], bounds[-1]), new_bins[order]


class GroupPacker:
    """Tokenizes and packs one group's ``group, doc_id, text`` rows. A sequence id's upper 32 bits hold the group."""

    def __init__(
        self, tokenizer: tuple, capacity: int, eos_id: int, max_padding: float
    ):
        self._encode = TokenEncoder(*tokenizer)
        self._capacity = capacity
        self._end_id = eos_id
        self._max_padding = max_padding

    def pieces(self, table: pa.Table) -> pa.Table:
        doc_ids, token_ids, doc_offsets, layout = self._packed(table)
        doc_idx = np.searchsorted(doc_offsets, layout.bounds[:-1], "right") - 1
        return pa.table(
            {
                "doc_id": doc_ids.take(doc_idx),
                "start": layout.bounds[:-1] - doc_offsets[doc_idx],
                "length": np.diff(layout.bounds),
                "ids": from_bytes(token_ids, layout.bounds),
                "doc_tokens": np.diff(doc_offsets)[doc_idx],
                "sequence_id": layout.sequence,
                "offset": layout.offset,
            }
        )

    def sequences(self, table: pa.Table, pad_id: int) -> pa.Table:
        pieces = self.pieces(table).sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        )
        sequence_ids, first_piece_idx = np.unique(
            pieces["sequence_id"].to_numpy(), return_index=True
        )
        n_tokens = np.add.reduceat(pieces["length"].to_numpy(), first_piece_idx)
        padded_lengths = np.where(n_tokens & (n_tokens - 1), self._capacity, n_tokens)
        token_ids = to_bytes(pieces["ids"].combine_chunks())[0].view("<i4")
        token_ids = np.insert(
            token_ids, np.repeat(np.cumsum(n_tokens), padded_lengths - n_tokens), pad_id
        )
        spans = (
            pieces.select(["doc_id", "start", "length"])
            .to_struct_array()
            .combine_chunks()
        )
        return pa.table(
            {
                "sequence_id": sequence_ids,
                "n_tokens": n_tokens,
                "ids": pa.ListArray.from_arrays(
                    sizes_to_offsets(padded_lengths), token_ids
                ),
                "pieces": pa.ListArray.from_arrays(
                    np.append(first_piece_idx, len(pieces)), spans
                ),
            }
        )

    def _packed(
        self, table: pa.Table
    ) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray, PackingLayout]:
        # Input order is not guaranteed, so sort to keep packing deterministic across task retries.
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = table["text"].combine_chunks()
        token_ids, counts = map(
            np.concatenate,
            zip(*(self._encode(texts[chunk]) for chunk in slices(texts))),
        )
        doc_offsets = sizes_to_offsets(counts + 1)
        layout = pack_documents(doc_offsets, self._capacity, self._max_padding)
        layout = layout._replace(
            sequence=layout.sequence + (table["group"][0].as_py() << 32)
        )
        return (
            table["doc_id"],
            np.insert(token_ids, np.cumsum(counts), self._end_id),
            doc_offsets,
            layout,
        )
