"""SimHash fingerprints (Charikar, 2002), and BK-trees (Burkhard and Keller, 1973) over their Hamming distance."""

from collections.abc import Iterator
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from goldpan.kernels.arrays import spans
from goldpan.llm.kernels.words import TokenizedTexts, sizes_to_offsets, to_bytes

# Shingles hashed per batch. This limits the number of Python objects allocated for a very long text.
_SHINGLE_BATCH_SIZE = 1 << 16

# Maximum number of (query, node) visits held in one search step.
_VISIT_BATCH_SIZE = 1 << 15

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


class SimHasher:
    """Computes SimHash fingerprints: a bit is set if it is set in more than half of the text's shingle hashes."""

    def __init__(self, shingle_words: int, seed: int):
        self._shingle_words = shingle_words
        self._seed = seed

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(pc.ascii_lower(texts))
        data, offsets = to_bytes(pc.binary_join_element_wise(words.strings(), "", " "))
        widths = np.minimum(words.counts, self._shingle_words)
        n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
        text_idx, first_word_idx = spans(words.bounds[:-1], n_shingles)
        starts = offsets[first_word_idx]
        ends = offsets[first_word_idx + widths[text_idx]] - 1

        buffer = data.tobytes()
        seed = self._seed
        hashes = np.empty(len(starts), "<u8")
        for chunk_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
            chunk = slice(chunk_start, chunk_start + _SHINGLE_BATCH_SIZE)
            ranges = zip(starts[chunk].tolist(), ends[chunk].tolist())
            hashes[chunk] = np.fromiter(
                (xxh64_intdigest(buffer[start:end], seed) for start, end in ranges),
                np.uint64,
            )

        bit_counts = [
            np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(
                -1, 256
            )
            @ _BYTE_TO_BITS
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
        return pa.array(
            np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()
        )


class BkTree:
    """A BK-tree of distinct fingerprints, stored in breadth-first order.

    All nodes in a child's subtree are at the same distance from its parent. Bit ``d - 1`` of a node's ``edges`` is set
    if it has a child at distance ``d``; its children are stored in order of distance.
    """

    def __init__(self, nodes: np.ndarray, edges: np.ndarray):
        self.nodes = nodes.view(np.uint64)
        self.edges = edges.view(np.uint64)
        self._first_child = sizes_to_offsets(np.bitwise_count(self.edges)) + 1

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> Self:
        """Build the tree level by level. Each empty slot is filled by the smallest fingerprint that reaches it."""
        pending = np.sort(fingerprints.view(np.uint64))
        slots = np.zeros(len(pending), np.int64)
        nodes = []
        edges = []
        while len(pending):
            _, first_idx, parents = np.unique(
                slots, return_index=True, return_inverse=True
            )
            level = pending[first_idx]
            pending = np.delete(pending, first_idx)
            parents = np.delete(parents, first_idx)
            edge_bits = np.bitwise_count(pending ^ level[parents]) - 1
            edge_masks = np.zeros(len(level), np.uint64)
            np.bitwise_or.at(edge_masks, parents, np.uint64(1) << edge_bits)
            slots = parents * 64 + edge_bits
            nodes.append(level)
            edges.append(edge_masks)
        return cls(np.concatenate(nodes), np.concatenate(edges))

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and node indices of all pairs within ``radius`` of each other, in batches of bounded size."""
        # By the triangle inequality, only edges within the radius of a query's distance to the node lead to matches.
        low_bit_masks = np.array([(1 << n_bits) - 1 for n_bits in range(65)], np.uint64)
        skip_masks = low_bit_masks[np.clip(np.arange(65) - radius - 1, 0, 64)]
        follow_masks = (
            low_bit_masks[np.clip(np.arange(65) + radius, 0, 64)] & ~skip_masks
        )

        stack = [(np.arange(len(queries)), np.zeros(len(queries), np.int64))]
        while stack:
            query_idx, node_idx = stack.pop()
            distances = np.bitwise_count(queries[query_idx] ^ self.nodes[node_idx])
            if (is_match := distances <= radius).any():
                yield query_idx[is_match], node_idx[is_match]
            edges = self.edges[node_idx]
            child_starts = self._first_child[node_idx] + np.bitwise_count(
                edges & skip_masks[distances]
            )
            visits, children = spans(
                child_starts,
                np.bitwise_count(edges & follow_masks[distances]).astype(np.int64),
            )
            for start in range(0, len(visits), _VISIT_BATCH_SIZE):
                chunk = slice(start, start + _VISIT_BATCH_SIZE)
                stack.append((query_idx[visits[chunk]], children[chunk]))


def build_tree(members: pa.Table) -> pa.Table:
    """Build a BK-tree from a group's ``fingerprint`` values and return it as one row, after the other columns."""
    tree = BkTree.of(members["fingerprint"].to_numpy())
    row = members.drop_columns("fingerprint").slice(0, 1)
    for name, values in (("nodes", tree.nodes), ("edges", tree.edges)):
        row = row.append_column(
            name, pa.ListArray.from_arrays([0, len(values)], values.view(np.int64))
        )
    return row


def link_neighbors(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each row's tree for its ``queries``, emitting only enough edges to preserve the connected components."""
    for batch in batches:
        for row in zip(batch["nodes"], batch["edges"], batch["queries"]):
            nodes, edges, queries = (cell.values.to_numpy() for cell in row)
            fingerprints, inverse = np.unique(
                np.concatenate([nodes, queries]), return_inverse=True
            )
            roots = np.arange(len(fingerprints))
            for query_idx, node_idx in BkTree(nodes, edges).search(
                queries.view(np.uint64), radius
            ):
                roots = _union_components(
                    roots, inverse[len(nodes) + query_idx], inverse[node_idx]
                )
            is_non_root = fingerprints[roots] != fingerprints
            yield pa.record_batch(
                {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
            )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left``/``right`` pair and return every element's root, the smallest index in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
