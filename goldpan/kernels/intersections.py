"""Sorted-list intersection for one tile of pairs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from goldpan.kernels.arrays import find, flatten, runs, spans

# Keeps the working set within the CPU cache.
LOOKUP_BATCH_SIZE = 1 << 16


def intersect(pairs: pa.Table, lists: pa.Table) -> pa.Table:
    """Return ``a, b, n_common, dot`` for each distinct ``a_list, b_list`` pair whose lists share a group.

    ``lists`` has one row per ``list``, with its ``member``, ascending ``groups`` and their ``values``. For each pair,
    the groups of the shorter list are looked up in the longer one by binary search.
    """
    lists = lists.sort_by("list")
    list_idx, values = flatten(lists["values"])
    groups = (
        pc.rank(pc.list_flatten(lists["groups"]).combine_chunks(), tiebreaker="dense")
        .to_numpy()
        .astype(np.int64)
    )
    keys = list_idx << 32 | groups
    lengths = np.bincount(list_idx)
    starts = np.cumsum(lengths) - lengths

    a, b = (
        np.searchsorted(lists["list"].to_numpy(), pairs[col_name].to_numpy())
        for col_name in ("a_list", "b_list")
    )
    pair_keys = np.sort(a << 32 | b)
    a, b = np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) > 0], 1 << 32)
    shorter, longer = np.where(lengths[a] <= lengths[b], [a, b], [b, a])
    n_common = np.zeros(len(a), np.int64)
    dot = np.zeros(len(a))
    for chunk in runs(lengths[shorter], LOOKUP_BATCH_SIZE):
        pair_idx, shorter_pos = spans(starts[shorter[chunk]], lengths[shorter[chunk]])
        hits, longer_pos = find(
            keys, longer[chunk][pair_idx] << 32 | groups[shorter_pos]
        )
        n_common[chunk] = np.bincount(
            pair_idx[hits], minlength=chunk.stop - chunk.start
        )
        dot[chunk] = np.bincount(
            pair_idx[hits],
            values[shorter_pos[hits]] * values[longer_pos],
            chunk.stop - chunk.start,
        )
    has_overlap = n_common > 0
    members = lists["member"]
    columns = [
        members.take(a[has_overlap]),
        members.take(b[has_overlap]),
        n_common[has_overlap],
        dot[has_overlap],
    ]
    return pa.table(columns, ["a", "b", "n_common", "dot"])
