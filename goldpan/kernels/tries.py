"""Find the candidate itemsets contained in each basket, using a vectorized prefix trie traversal."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from goldpan.kernels.arrays import find, flatten, runs, spans

# Batch sizes that keep the working set within the CPU cache.
STEPS_AT_ONCE = 1 << 16
BASKETS_AT_ONCE = 1 << 13


def count_holders(candidates: pa.Table, baskets: pa.Table) -> pa.Table:
    """Return ``candidate, support`` for each candidate contained in at least one basket.

    Both tables must have non-empty ``codes`` in ascending order.
    """
    support = np.zeros(len(candidates), np.int64)
    for candidate_idx, _ in Trie(candidates["codes"]).matches(baskets["codes"]):
        np.add.at(support, candidate_idx, 1)
    return pa.table({"candidate": candidates["candidate"], "support": support}).filter(
        support > 0
    )


def find_containing_baskets(candidates: pa.Table, baskets: pa.Table) -> pa.Table:
    """Return ``candidate, basket_id`` for each candidate and each basket that contains it."""
    schema = pa.schema(
        {
            "candidate": candidates["candidate"].type,
            "basket_id": baskets["basket_id"].type,
        }
    )
    return pa.Table.from_batches(stream_holders(candidates, baskets), schema)


def stream_holders(candidates: pa.Table, baskets: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield the rows of ``find_containing_baskets`` in batches, so memory use is independent of the result size."""
    trie = Trie(candidates["codes"])
    candidate_ids = candidates["candidate"].combine_chunks()
    for batch in baskets.to_batches(BASKETS_AT_ONCE):
        for candidate_idx, basket_idx in trie.matches(batch["codes"]):
            yield pa.record_batch(
                {
                    "candidate": candidate_ids.take(candidate_idx),
                    "basket_id": batch["basket_id"].take(basket_idx),
                }
            )


class _Level(NamedTuple):
    """The trie nodes at one depth.

    ``edges`` holds one sorted key per node, with the parent in the high bits and the item in the low bits. ``ending``
    lists the itemsets that terminate at this depth. ``first_child`` holds the offsets into ``edges`` per parent, and
    ``first_ending`` the offsets into ``ending`` per node.
    """

    edges: np.ndarray
    first_child: np.ndarray
    ending: np.ndarray
    first_ending: np.ndarray


class Trie:
    def __init__(self, itemsets: pa.Array | pa.ChunkedArray):
        itemset_idx, codes = flatten(itemsets)
        self._items, item_idx = np.unique(codes, return_inverse=True)
        active, starts, sizes = np.unique(
            itemset_idx, return_index=True, return_counts=True
        )
        self._levels = []
        node = np.zeros(len(itemsets), np.int64)
        n_parents = 1
        while len(active):
            edge_keys = (
                node[active] << 32 | item_idx[starts[active] + len(self._levels)]
            )
            edges, node[active] = np.unique(edge_keys, return_inverse=True)
            is_terminal = sizes[active] == len(self._levels) + 1
            terminals = active[is_terminal][np.argsort(node[active[is_terminal]])]
            child_offsets = np.searchsorted(edges, np.arange(n_parents + 1) << 32)
            active = active[~is_terminal]
            n_parents = len(edges)
            terminal_offsets = np.searchsorted(
                node[terminals], np.arange(n_parents + 1)
            )
            self._levels.append(
                _Level(edges, child_offsets, terminals, terminal_offsets)
            )

    def matches(
        self, baskets: pa.Array | pa.ChunkedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of itemset indices, paired with the indices of the baskets that contain them.

        At each node, the search probes the basket's remaining items or the node's children, whichever are fewer.
        """
        if not self._levels:
            return
        basket_idx, codes = flatten(baskets)
        hits, item_idx = find(self._items, codes)
        basket_idx = basket_idx[hits]
        item_keys = basket_idx << 32 | item_idx
        offsets = np.searchsorted(basket_idx, np.arange(len(baskets) + 1))
        stack = [
            (0, np.zeros(len(baskets), np.int64), np.arange(len(baskets)), offsets[:-1])
        ]
        while stack:
            depth, node, basket, start = stack.pop()
            edges, child_offsets, terminals, terminal_offsets = self._levels[depth]
            n_children = child_offsets[node + 1] - child_offsets[node]
            n_remaining = offsets[basket + 1] - start
            chunks = list(runs(np.minimum(n_children, n_remaining), STEPS_AT_ONCE))
            if len(chunks) != 1:
                stack += [
                    (depth, node[chunk], basket[chunk], start[chunk])
                    for chunk in chunks
                ]
                continue
            span_idx, position = spans(start, n_remaining * (n_remaining <= n_children))
            hits, child = find(edges, node[span_idx] << 32 | item_idx[position])
            item_matches = child, position[hits]
            span_idx, child = spans(
                child_offsets[node], n_children * (n_remaining > n_children)
            )
            hits, position = find(
                item_keys, basket[span_idx] << 32 | edges[child] & 0xFFFFFFFF
            )
            child, position = map(
                np.concatenate, zip(item_matches, (child[hits], position))
            )

            span_idx, terminal_idx = spans(
                terminal_offsets[child],
                terminal_offsets[child + 1] - terminal_offsets[child],
            )
            yield terminals[terminal_idx], basket_idx[position[span_idx]]
            if depth + 1 < len(self._levels):
                stack.append((depth + 1, child, basket_idx[position], position + 1))
