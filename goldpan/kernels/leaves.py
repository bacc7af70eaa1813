"""Rank the members of one leaf of a crowd's tree by similarity to many targets, and aggregate them by rank segment."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from goldpan.kernels.arrays import flatten, spans

# Batch size for the similarity scores held in memory.
PRODUCTS_AT_ONCE = 1 << 18


def rank_segments(asks: pa.Table, members: pa.Table) -> pa.Table:
    """Return per-segment aggregates for each query in ``asks``, ranking the members whose similarity exceeds ``above``.

    Both tables store sparse vectors as ``crowds`` and ``values``. A query excludes members whose ``place`` is in its
    ``near`` list. Its zero-based rank ranges run from ``starts`` to ``stops`` and are split every ``steps`` ranks.
    """
    leaf = _Leaf(members)
    batch_size = max(1, PRODUCTS_AT_ONCE // len(members))
    asks = asks.combine_chunks()
    return pa.concat_tables(
        [
            leaf.segments(asks.slice(i, batch_size))
            for i in range(0, len(asks) or 1, batch_size)
        ]
    )


class _Leaf:
    """A leaf's members in ascending order, with an inverted index from each crowd to its member entries."""

    def __init__(self, members: pa.Table):
        members = members.sort_by("member")
        self._members = members["member"]
        self._deviation = members["deviation"].to_numpy()
        self._places, self._slot_at = np.unique(
            members["place"].to_numpy(), return_index=True
        )
        crowds = pc.list_flatten(members["crowds"]).combine_chunks().dictionary_encode()
        order = np.argsort(crowds.indices.to_numpy())
        self._crowds = crowds.dictionary
        self._bounds = np.append(0, np.bincount(crowds.indices.to_numpy()).cumsum())
        self._holder, self._value = (
            column[order] for column in flatten(members["values"])
        )

    def segments(self, asks: pa.Table) -> pa.Table:
        sims = self._similarities(asks)
        n_members = len(self._members)
        sims[sims <= asks["above"].to_numpy()[:, None]] = 0
        (query, start), (_, stop), (_, step) = (
            flatten(asks[name]) for name in ("starts", "stops", "steps")
        )
        stop = np.minimum(stop, np.count_nonzero(sims, axis=1)[query])
        range_idx, step_idx = spans(
            np.zeros_like(start), np.maximum(0, -((start - stop) // step))
        )
        query, start = query[range_idx], start[range_idx] + step_idx * step[range_idx]
        lengths = np.minimum(step[range_idx], stop[range_idx] - start)

        sort_keys = (
            np.arange(n_members) - np.rint(sims * 1e9).astype(np.int64) * n_members
        )
        top_k = stop.max(initial=0)
        if 2 * top_k < n_members:
            sort_keys = np.partition(sort_keys, top_k)[:, :top_k]
        segment_idx, rank = spans(start, lengths)
        member_idx = np.sort(sort_keys)[query[segment_idx], rank] % n_members
        ranked_sims = sims[query[segment_idx], member_idx]
        offsets = np.cumsum(lengths) - lengths
        return pa.table(
            {
                **{
                    name: asks[name].take(query) for name in ("group", "target", "cell")
                },
                "start": start,
                "n": lengths,
                "high": np.maximum.reduceat(ranked_sims, offsets),
                "low": np.minimum.reduceat(ranked_sims, offsets),
                "first_member": self._members.take(member_idx[offsets]),
                "last_member": self._members.take(member_idx[offsets + lengths - 1]),
                "weight": np.add.reduceat(ranked_sims, offsets),
                "moment": np.add.reduceat(
                    ranked_sims * self._deviation[member_idx], offsets
                ),
            }
        )

    def _similarities(self, asks: pa.Table) -> np.ndarray:
        """Return the query-by-member similarity matrix.

        Crowds are accumulated in ascending order so that every scan of a leaf produces the same ranking.
        """
        sims = np.zeros((len(asks), len(self._members)))
        (query, query_values), query_crowds = flatten(asks["values"]), pc.list_flatten(
            asks["crowds"]
        )
        order = pc.sort_indices(query_crowds).to_numpy().astype(np.int64)
        crowd_idx = pc.index_in(query_crowds, self._crowds).fill_null(-1).to_numpy()
        order = order[crowd_idx[order] >= 0]
        for entry_idx in filter(
            len, np.split(order, np.flatnonzero(np.diff(crowd_idx[order])) + 1)
        ):
            postings = slice(*self._bounds[crowd_idx[entry_idx[0]] :][:2])
            member_values = np.zeros(sims.shape[1])
            member_values[self._holder[postings]] = self._value[postings]
            sims[query[entry_idx]] += query_values[entry_idx, None] * member_values
        query, excluded_places = flatten(asks["near"])
        sims[query, self._slot_at[np.searchsorted(self._places, excluded_places)]] = 0
        return sims
