"""Itemset counting over a block of baskets. Each item has one bit per basket, so support is an AND and a popcount."""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice
from operator import iand

import numpy as np
import pyarrow as pa

from goldpan.kernels.arrays import flatten

# These batch sizes keep the working set for support counting within the CPU cache.
BASKET_BATCH_SIZE = 16_384
CANDIDATE_BATCH_SIZE = 96


def count_candidates(
    batches: Iterable[pa.RecordBatch], candidates: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield ``candidate, support`` for each non-empty candidate in any basket. Both inputs need a ``codes`` column."""
    candidate_idx, codes = flatten(candidates["codes"])
    items, item_idx = np.unique(codes, return_inverse=True)
    starts, sizes = np.unique(candidate_idx, return_index=True, return_counts=True)[1:]
    support = np.zeros(len(candidates), np.int64)
    chunks = []
    for size in np.unique(sizes):
        same_size_idx = np.flatnonzero(sizes == size)
        for chunk in np.array_split(
            same_size_idx, len(same_size_idx) // CANDIDATE_BATCH_SIZE + 1
        ):
            chunks.append(
                (
                    chunk,
                    [item_idx[starts[chunk] + position] for position in range(size)],
                )
            )

    for batch in batches:
        for offset in range(0, len(batch), BASKET_BATCH_SIZE):
            bitmaps = _bitmaps(batch["codes"].slice(offset, BASKET_BATCH_SIZE), items)
            for chunk, rows_by_position in chunks:
                support[chunk] += _count(
                    reduce(iand, (bitmaps[rows] for rows in rows_by_position))
                )
    yield from pa.table(
        {"candidate": candidates["candidate"], "support": support}
    ).filter(support > 0).to_batches()


def mine_local_itemsets(block: pa.Table, max_itemsets: int) -> pa.Table:
    """Return the ``codes`` of the itemsets that meet the block's ``local_support`` threshold.

    Mining stops at ``max_itemsets`` results, which signals the caller to fall back to another strategy.
    """
    min_support = block["local_support"][0].as_py()

    def extend_itemset(
        suffix: list[int], items: np.ndarray, bitmaps: np.ndarray
    ) -> Iterator[list[int]]:
        is_frequent = _count(bitmaps) >= min_support
        items = items[is_frequent]
        bitmaps = bitmaps[is_frequent]
        for position, item in enumerate(items.tolist()):
            yield [*suffix, item]
            yield from extend_itemset(
                [*suffix, item],
                items[:position],
                bitmaps[:position] & bitmaps[position],
            )

    items = np.unique(flatten(block["codes"])[1])
    itemsets = extend_itemset([], items[::-1], _bitmaps(block["codes"], items)[::-1])
    return pa.table(
        {"codes": pa.array(list(islice(itemsets, max_itemsets)), pa.list_(pa.int64()))}
    )


def _bitmaps(baskets: pa.Array | pa.ChunkedArray, items: np.ndarray) -> np.ndarray:
    """Build a basket bitmap for each of the sorted ``items``, stored as one row of 64-bit words."""
    basket_idx, codes = flatten(baskets)
    item_idx = np.searchsorted(items, codes).clip(max=len(items) - 1)
    is_match = items[item_idx] == codes
    basket_idx = basket_idx[is_match]
    item_idx = item_idx[is_match]
    n_words = (len(baskets) + 63) // 64
    bitmaps = np.zeros(len(items) * n_words, np.uint64)
    np.bitwise_or.at(
        bitmaps,
        item_idx * n_words + basket_idx // 64,
        np.uint64(1) << (basket_idx % 64).astype(np.uint64),
    )
    return bitmaps.reshape(len(items), n_words)


def _count(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
