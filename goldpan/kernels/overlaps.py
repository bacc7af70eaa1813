"""Sparse dot products for one block of members, computed in small batches (Gustavson, ACM TOMS 1978).

A block has two kinds of rows: its members' matrix cells (``group, member, value``) and, with a null ``member``, the
posting lists of those groups (``group, members, values``). An entry is one element of a posting list, and a request is
a cell with a null value.

Every search first generates candidate pairs, then adds each group's contribution by scanning whichever is shorter, the
group's posting list or the member's pairs. A member's cost for a hot group is thus bounded by its candidate count.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from goldpan.kernels.arrays import find, flatten, runs, spans
from goldpan.kernels.boxes import KdTree

# Batch size that keeps the working set within the CPU cache.
PRODUCTS_AT_ONCE = 1 << 15

# Maximum number of a member's hot groups to search jointly, using a k-d tree over their posting lists.
MOST_JOINT_GROUPS = 4

# Minimum number of members for a k-d tree to pay off. The shortest posting list must also be longer than twice this
# value, doubled again for each group.
FEWEST_JOINT_MEMBERS = 64

# Multiplier for packing two integers into one composite key: high * _HIGH + low.
_HIGH = 1 << 32

# Sentinel days that sort after all real ones: for an undated request, and for a pair requested only by the partner.
UNDATED, NEVER = (1 << 31) - 2, (1 << 31) - 1


class OverlapFilter(NamedTuple):
    """Criteria for the overlaps to emit.

    ``best`` is a top-k limit per member, ranked by dot product rounded to nine decimals, then by partner. ``longest``
    must be an upper bound on the partners' vector norms, which lets ``min_dot`` prune pairs without computing them.
    """

    ascending: bool = False
    min_common: int = 1
    min_dot: float = -np.inf
    best: int | None = None
    longest: float = np.inf


class NeighborPruning(NamedTuple):
    """Settings for skipping a member's lowest-magnitude cells once its other cells have found ``enough`` neighbours.

    A cell's influence is its absolute value times the size of its group. Pruned cells account for at most ``share`` of
    their member's influence but, having the smallest values, for a larger share of its products. Groups with more than
    ``longest`` members are exempt from pruning: they always contribute, and are added last.
    """

    share: float = 0.0
    enough: int = 16
    longest: float = np.inf


def overlaps(rows: pa.Table, wanted: OverlapFilter) -> Iterator[pa.RecordBatch]:
    """Yield ``member, partner, n_common, dot`` for each member of the block and the partners it shares a group with."""
    block = _Block(rows)
    is_skipped = block.dispensable(wanted)
    if (
        wanted.best is None
        or wanted.min_dot <= 0
        or wanted.ascending
        or is_skipped.any()
    ):
        return _searched(block, wanted, np.arange(len(block.members)), is_skipped)
    is_skipped, clusters = block.popular(wanted.best)
    unclustered = np.flatnonzero(np.bincount(block.owner, is_skipped) < 2)
    joint_results = (
        _searched(
            block,
            wanted,
            block.owner[cluster[:, 0]],
            is_skipped,
            _PartnerSpatialIndex(block, cluster[0]),
        )
        for cluster in clusters
    )
    top_k_index = _Leaders(block) if is_skipped.any() else None
    return chain(
        _searched(block, wanted, unclustered, is_skipped, top_k_index),
        chain.from_iterable(joint_results),
    )


def _searched(
    block: "_Block",
    wanted: OverlapFilter,
    owners: np.ndarray,
    is_skipped: np.ndarray,
    top_k_index: "_Leaders | _Boxes | None" = None,
) -> Iterator[pa.RecordBatch]:
    """Yield the overlaps of the members indexed by ``owners``.

    Candidates come from the posting lists of unskipped cells and, if given, from ``top_k_index`` for skipped cells.
    """
    for cells in block.runs(
        owners, np.where(is_skipped, wanted.best or 0, block.length)
    ):
        probe_cells = cells[~is_skipped[cells]]
        cell, entry = block.meetings(probe_cells)
        if wanted.ascending:
            is_ascending = block.member[cell] < block.partner[entry]
            cell, entry = cell[is_ascending], entry[is_ascending]
        keys = block.pair_keys(cell, entry)
        if top_k_index:
            hot_cells = cells[is_skipped[cells]]
            start, end = (
                np.searchsorted(block.owner[cell], block.owner[hot_cells], side)
                for side in ("left", "right")
            )
            keys = np.concatenate(
                [
                    keys,
                    block.pair_keys(
                        *top_k_index.meetings(hot_cells, end - start + wanted.best)
                    ),
                ]
            )
        pairs, pair_idx = np.unique(keys, return_inverse=True)
        matches = zip(
            (pair_idx[: len(cell)], cell, entry),
            block.shared(pairs, cells[is_skipped[cells]]),
        )
        n_common, dot = block.sums(len(pairs), *map(np.concatenate, matches))
        selected = np.flatnonzero(
            (n_common >= wanted.min_common) & (dot >= wanted.min_dot)
        )
        if wanted.best is not None:
            order, rank = _ranked(pairs[selected] // _HIGH, dot[selected], selected)
            selected = selected[order[rank < wanted.best]]
        member = block.members[pairs[selected] // _HIGH]
        partner = block.partners[pairs[selected] % _HIGH]
        yield pa.record_batch(
            {
                "member": member,
                "partner": partner,
                "n_common": n_common[selected],
                "dot": dot[selected],
            }
        )


def neighbors(
    rows: pa.Table,
    above: float,
    rank_cutoffs: Sequence[int] = (),
    shortcut: NeighborPruning = NeighborPruning(),
) -> Iterator[pa.RecordBatch]:
    """Yield ``group, member, partner, deviation, dot, stands_for`` for each request and the partners in its group.

    The posting lists must include ``deviations``. Only dot products greater than ``above`` are kept. Given ascending
    ``rank_cutoffs``, the partners ranked between two cutoffs are aggregated into one row: their mean ``dot``, their
    dot-weighted mean ``deviation``, and the number of preceding cutoffs as the ``partner``.
    """
    block = _Block(rows)
    is_request = block.cells["value"].is_null().to_numpy()
    group = block.cells["group"].to_numpy()
    deviations = block.listed("deviations")
    is_long = block.length > shortcut.longest
    is_prunable = block.weakest(shortcut.share, shortcut.longest)
    for cells in block.runs(np.arange(len(block.members)), block.length * is_request):
        cell, entry = block.meetings(cells[is_request[cells]])
        pairs, pair_idx = np.unique(block.pair_keys(cell, entry), return_inverse=True)
        short_cells, long_cells = (
            cells[~is_request[cells] & mask]
            for mask in (~is_long[cells], is_long[cells])
        )
        dots = block.dots(pairs, short_cells[~is_prunable[short_cells]])[pair_idx]
        if shortcut.share:
            request_idx = cell - cells[0]
            has_too_few = (
                np.bincount(request_idx, dots > 0)[request_idx] < shortcut.enough
            )
            fallback_idx, inverse = np.unique(
                pair_idx[has_too_few], return_inverse=True
            )
            dots[has_too_few] += block.dots(
                pairs[fallback_idx], short_cells[is_prunable[short_cells]]
            )[inverse]
        if len(long_cells):
            dots += block.dots(pairs, long_cells)[pair_idx]
        selected = np.flatnonzero(dots > above)
        cell, partner, deviation = (
            cell[selected],
            block.partner[entry[selected]],
            deviations[entry[selected]],
        )
        dot, n = dots[selected], np.ones(len(selected), np.int64)
        if rank_cutoffs:
            order, rank = _ranked(cell, dot, partner)
            starts = np.flatnonzero(np.isin(rank, [0, *rank_cutoffs]))
            weight, weighted_sum, n = (
                np.add.reduceat(terms[order], starts)
                for terms in (dot, dot * deviation, n)
            )
            cell = cell[starts]
            partner = np.searchsorted(rank_cutoffs, rank[starts], "right")
            deviation, dot = weighted_sum / weight, weight / n
        columns = [group[cell], block.member[cell], partner, deviation, dot, n]
        yield pa.record_batch(
            columns, ["group", "member", "partner", "deviation", "dot", "stands_for"]
        )


def centered(
    rows: pa.Table, search: Callable[[pa.Table], Iterator[pa.RecordBatch]]
) -> Iterator[pa.RecordBatch]:
    """Run a neighbour ``search`` on lists of raw ``ratings``, which compress far better than values and deviations.

    Values and deviations are derived here from the ``centre`` and ``scale`` stored with each request and with the
    requested posting lists. A partner with no statistics in either is never a neighbour, and gets zeros. Requests are
    the only cells the input needs: their members' other cells are rebuilt from the posting lists.
    """
    requests = rows.select(["member", "centre", "scale"]).filter(
        rows["member"].is_valid()
    )
    requested_lists = rows["members"].filter(
        pc.greater(pc.list_value_length(rows["centres"]), 0)
    )
    member, centre, scale = (
        np.append(request_col.to_numpy(), pc.list_flatten(list_col).to_numpy())
        for request_col, list_col in zip(
            requests.columns, [requested_lists, rows["centres"], rows["scales"]]
        )
    )
    unique_members, first_idx = np.unique(member, return_index=True)
    (row, partner), rating = (
        flatten(rows["members"]),
        pc.list_flatten(rows["ratings"]).to_numpy(),
    )
    hits, member_idx = find(unique_members, partner)
    deviation, value = np.zeros((2, len(partner)))
    deviation[hits] = rating[hits] - centre[first_idx[member_idx]]
    value[hits] = deviation[hits] / scale[first_idx[member_idx]]
    offsets = np.append(
        0, np.cumsum(pc.list_value_length(rows["members"]).to_numpy())
    ).astype(np.int32)
    for name, flat_values in {"deviations": deviation, "values": value}.items():
        rows = rows.append_column(name, pa.ListArray.from_arrays(offsets, flat_values))
    cell_idx = hits[first_idx[member_idx] < len(requests)]
    cells = pa.table(
        {
            "group": rows["group"].to_numpy()[row[cell_idx]],
            "member": partner[cell_idx],
            "value": value[cell_idx],
        }
    )
    return search(pa.concat_tables([rows, cells], promote_options="default"))


def explain_neighbors(rows: pa.Table, k: int, above: float) -> Iterator[pa.RecordBatch]:
    """Yield ``group_id, member_id, partner_id, rank, dot, weight`` for the top ``k`` ``neighbors`` of each request.

    Requests must have ``group_id`` and ``member_id``, and the requested posting lists must have the partners' ``ids``.
    """
    requests = rows.select(["group", "member", "group_id", "member_id"]).filter(
        rows["member_id"].is_valid()
    )
    requested_lists = rows["members"].filter(
        pc.greater(pc.list_value_length(rows["ids"]), 0)
    )
    lookups = {
        role: _make_name_lookup(requests[role], requests[f"{role}_id"])
        for role in ("group", "member")
    }
    lookups["partner"] = _make_name_lookup(
        pc.list_flatten(requested_lists), pc.list_flatten(rows["ids"])
    )
    for batch in filter(len, neighbors(rows, above)):
        codes, dot = {role: batch[role].to_numpy() for role in lookups}, batch[
            "dot"
        ].to_numpy()
        request_idx = np.append(
            0,
            np.cumsum((np.diff(codes["group"]) != 0) | (np.diff(codes["member"]) != 0)),
        )
        order, position = _ranked(request_idx, dot, codes["partner"])
        top_k, rank = order[position < k], (position[position < k] + 1).astype(np.int32)
        weight = (
            dot[top_k] / np.bincount(request_idx[top_k], dot[top_k])[request_idx[top_k]]
        )
        ids = {
            f"{role}_id": lookup(codes[role][top_k]) for role, lookup in lookups.items()
        }
        yield pa.record_batch(
            {**ids, "rank": rank, "dot": dot[top_k], "weight": weight}
        )


def _make_name_lookup(
    codes: pa.ChunkedArray, names: pa.ChunkedArray
) -> Callable[[np.ndarray], pa.Array]:
    """Return a function that maps any of ``codes`` to the corresponding ``names``."""
    unique_codes, first_idx = np.unique(codes.to_numpy(), return_index=True)
    names = names.take(first_idx).combine_chunks()
    return lambda wanted: names.take(np.searchsorted(unique_codes, wanted))


def needed(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield ``member, partner, n_requests, n_common, dot`` for every partner in the groups of a member's requests."""
    block = _Block(rows)
    is_request = block.cells["value"].is_null().to_numpy()
    for cells in block.runs(np.arange(len(block.members)), block.length * is_request):
        pairs, n_requests = np.unique(
            block.pair_keys(*block.meetings(cells[is_request[cells]])),
            return_counts=True,
        )
        sums = block.sums(len(pairs), *block.shared(pairs, cells[~is_request[cells]]))
        columns = [
            block.members[pairs // _HIGH],
            block.partners[pairs % _HIGH],
            n_requests,
            *sums,
        ]
        yield pa.record_batch(
            columns, ["member", "partner", "n_requests", "n_common", "dot"]
        )


def recommend_top_n(rows: pa.Table, n: int) -> Iterator[pa.RecordBatch]:
    """Yield ``member, partner, score, n_links, rank`` for each member's top ``n`` partners, excluding its own groups.

    Here a group's posting list holds the groups it links to, with positive weights as ``values``, and their ``means``.
    The score is the partner's mean plus the weighted mean of the member's cells that link to the partner.
    """
    block = _Block(rows)
    group = block.cells["group"].to_numpy()
    means = block.listed("means")
    for cells in block.runs(np.arange(len(block.members)), block.length):
        cell, entry = block.meetings(cells)
        if not len(cell):
            continue
        pairs, first_idx, pair_idx = np.unique(
            block.pair_keys(cell, entry), return_index=True, return_inverse=True
        )
        n_links, weighted_sum = block.sums(len(pairs), pair_idx, cell, entry)
        score = means[entry[first_idx]] + weighted_sum / np.bincount(
            pair_idx, block.partner_value[entry]
        )
        hits, partner_idx = find(block.partners, group[cells])
        unseen = np.delete(
            np.arange(len(pairs)),
            find(pairs, block.owner[cells[hits]] * _HIGH + partner_idx)[1],
        )
        order, position = _ranked(pairs[unseen] // _HIGH, score[unseen], unseen)
        top_n = unseen[order[position < n]]
        rank = (position[position < n] + 1).astype(np.int32)
        key_columns = {
            "member": block.members[pairs[top_n] // _HIGH],
            "partner": block.partners[pairs[top_n] % _HIGH],
        }
        yield pa.record_batch(
            {
                **key_columns,
                "score": score[top_n],
                "n_links": n_links[top_n],
                "rank": rank,
            }
        )


def described(
    rows: pa.Table,
    search: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    traits: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Enrich the pairs from ``search`` with the ``traits`` of ``member`` and ``partner``, read from the posting lists."""
    members, first_idx = np.unique(
        pc.list_flatten(rows["members"]).to_numpy(), return_index=True
    )
    values = {
        name: pc.list_flatten(rows[f"{name}s"]).take(first_idx).combine_chunks()
        for name in traits
    }
    for pairs in search(rows):
        for role in ("member", "partner"):
            indices = np.searchsorted(members, pairs[role].to_numpy())
            for name in traits:
                pairs = pairs.append_column(
                    f"{role}_{name}", values[name].take(indices)
                )
        yield pairs


def pack_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``block, known``, serializing each batch's ``member, partner, day, sim`` columns to bytes per ``block``."""
    for batch in batches:
        rows = batch.sort_by("block")
        blocks, starts = np.unique(rows["block"].to_numpy(), return_index=True)
        columns = np.stack(
            [
                rows[name].to_numpy().view(np.int64)
                for name in ("member", "partner", "day", "sim")
            ]
        )
        payloads = [part.tobytes() for part in np.split(columns, starts, axis=1)[1:]]
        yield pa.record_batch(
            {"block": blocks, "known": pa.array(payloads, pa.binary())}
        )


def candidates(rows: pa.Table, k: int, above: float) -> Iterator[pa.RecordBatch]:
    """Yield ``group, member, partner, deviation, sim, first_day, is_computed, is_new, is_near`` for each request.

    Each request has a ``day`` and is paired with every partner in its group. Only dot products that are not cached in
    the ``pack_known`` rows are computed. ``is_near`` flags a request's top ``k`` dot products greater than ``above``.
    """
    payloads = [
        np.frombuffer(payload, np.int64).reshape(4, -1)
        for payload in rows["known"].drop_null().to_pylist()
    ]
    block = _Block(rows.filter(rows["known"].is_null()), "day")
    member, partner, cached_day, cached_sim = np.hstack(
        [np.empty((4, 0), np.int64), *payloads]
    )
    hits, partner_idx = find(block.partners, partner)
    keys = np.searchsorted(block.members, member[hits]) * _HIGH + partner_idx
    order = np.argsort(keys)
    keys = keys[order]
    cached_day = cached_day[hits[order]]
    cached_sim = cached_sim[hits[order]].view(np.float64)

    is_request = block.cells["value"].is_null().to_numpy()
    day = block.cells["day"].fill_null(UNDATED).to_numpy()
    group = block.cells["group"].to_numpy()
    deviations = block.listed("deviations")
    for cells in block.runs(np.arange(len(block.members)), block.length * is_request):
        cell, entry = block.meetings(cells[is_request[cells]])
        pairs, first_idx, pair_idx = np.unique(
            block.pair_keys(cell, entry), return_index=True, return_inverse=True
        )
        key_range = slice(*np.searchsorted(keys, [pairs[0], pairs[-1] + 1]))
        hits, cached_pair_idx = find(pairs, keys[key_range])
        sim = np.full(len(pairs), np.nan)
        first_day = np.full(len(pairs), NEVER)
        is_new = np.zeros(len(cell), bool)
        np.fmax.at(sim, cached_pair_idx, cached_sim[key_range][hits])
        np.minimum.at(first_day, cached_pair_idx, cached_day[key_range][hits])
        is_new[first_idx[first_day == NEVER]] = True
        np.minimum.at(first_day, pair_idx, day[cell])
        is_missing = np.isnan(sim)
        sim[is_missing] = block.dots(pairs[is_missing], cells[~is_request[cells]])

        is_near = sim[pair_idx] > above
        to_rank = np.flatnonzero(is_near & (block.length[cell] > k))
        order, rank = _ranked(cell[to_rank], sim[pair_idx[to_rank]], pair_idx[to_rank])
        is_near[to_rank[order[rank >= k]]] = False
        key_columns = {
            "group": group[cell],
            "member": block.member[cell],
            "partner": block.partner[entry],
        }
        values = {
            "deviation": deviations[entry],
            "sim": sim[pair_idx],
            "first_day": first_day[pair_idx],
        }
        yield pa.record_batch(
            {
                **key_columns,
                **values,
                "is_computed": is_missing[pair_idx],
                "is_new": is_new,
                "is_near": is_near,
            }
        )


def _ranked(
    partition_key: np.ndarray, dot: np.ndarray, tie_break: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order by descending ``dot`` within each ``partition_key``, and the zero-based ranks in that order.

    ``partition_key`` must be sorted in ascending order.
    """
    return np.lexsort((tie_break, -np.rint(dot * 1e9), partition_key)), np.arange(
        len(partition_key)
    ) - np.searchsorted(partition_key, partition_key)


class _Block:
    """A block's cells, sorted by member, and its posting lists, each sorted by partner.

    For each cell, ``start`` and ``length`` locate its group's entries, and ``owner`` is its index into ``members``.
    """

    def __init__(self, rows: pa.Table, *carried: str):
        cells = rows.select(["group", "member", "value", *carried]).filter(
            rows["member"].is_valid()
        )
        self.cells = cells.sort_by("member")
        self.member, self.value = (
            self.cells["member"].to_numpy(),
            self.cells["value"].fill_null(0.0).to_numpy(),
        )
        self.members, self._first_cells, self.owner = np.unique(
            self.member, return_index=True, return_inverse=True
        )

        self._lists = rows.filter(rows["member"].is_null())
        row, partner = flatten(self._lists["members"])
        self.partners, partner_idx = np.unique(partner, return_inverse=True)
        groups, list_idx = np.unique(
            self._lists["group"].to_numpy(), return_inverse=True
        )
        keys = list_idx[row] * _HIGH + partner_idx
        self._order = np.argsort(keys)
        self._entry_keys, self._partner_number = (
            keys[self._order],
            partner_idx[self._order],
        )
        self.partner, self.partner_value = partner[self._order], self.listed("values")
        self.list_number = self._entry_keys // _HIGH

        entry_group = groups[self.list_number]
        cell_group = self.cells["group"].to_numpy()
        self.start = np.searchsorted(entry_group, cell_group)
        self.length = np.searchsorted(entry_group, cell_group, "right") - self.start

    def listed(self, column: str) -> np.ndarray:
        return pc.list_flatten(self._lists[column]).to_numpy()[self._order]

    def dispensable(self, wanted: OverlapFilter) -> np.ndarray:
        """Return a mask of the cells that candidate generation can skip without missing a pair (prefix filtering).

        These are each member's largest groups, as long as they alone could not make a pair pass the filter.
        """
        order = np.lexsort((-self.length, self.owner))
        starts = self._first_cells[self.owner]
        cum_squares = np.concatenate([[0.0], np.cumsum(self.value[order] ** 2)])
        rank = np.empty(len(order), np.int64)
        norm = np.empty(len(order))
        rank[order], norm[order] = np.arange(len(order)) - starts, np.sqrt(
            cum_squares[1:] - cum_squares[starts] + 1e-6
        )
        return (rank < wanted.min_common - 1) | (norm * wanted.longest < wanted.min_dot)

    def popular(self, best: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return a mask of the cells in hot groups, and the clusters of members that share the same several hot groups.

        A member's hot groups are far larger than its others, so only their top entries should become candidates. Each
        cluster is a matrix of cell indices with one row per member.
        """
        order = np.lexsort((self.start, -self.length, self.owner))
        length = self.length[order]
        rank = np.arange(len(order)) - self._first_cells[self.owner]
        cum_length = np.cumsum(length)
        is_dominant = length > 2 * (
            cum_length[np.searchsorted(self.owner, self.owner, "right") - 1]
            - cum_length
            + best
        )
        is_hot, clusters = np.zeros(len(order), bool), []
        for n_groups in range(MOST_JOINT_GROUPS, 1, -1):
            is_long = length > FEWEST_JOINT_MEMBERS * 2 ** (n_groups + 1)
            last_idx = np.flatnonzero(
                (rank == n_groups - 1) & is_dominant & is_long & ~is_hot[order]
            )
            cells = order[last_idx[:, None] - np.arange(n_groups)]
            _, labels, sizes = np.unique(
                self.start[cells], axis=0, return_inverse=True, return_counts=True
            )
            for label in np.flatnonzero(sizes >= FEWEST_JOINT_MEMBERS):
                clusters.append(cells[labels.ravel() == label])
                is_hot[clusters[-1]] = True
        is_hot[order[(rank == 0) & is_dominant]] = True
        return is_hot, clusters

    def weakest(self, share: float, longest: float = np.inf) -> np.ndarray:
        """Return a mask of the lowest-magnitude cells that total less than ``share`` of their member's influence."""
        if not share:
            return np.zeros(len(self.value), bool)
        magnitude = np.abs(self.value).round(9)
        influence = magnitude * self.length * (self.length <= longest)
        totals = np.bincount(self.owner, influence)[self.owner]
        # Fixed-point sums are exact, so a member's result does not depend on the other members in its block.
        scaled_shares = np.rint(
            1e9 * influence / np.where(totals > 0, totals, 1)
        ).astype(np.int64)
        order = np.lexsort((self.cells["group"].to_numpy(), magnitude, self.owner))
        cum_shares = np.concatenate([[0], np.cumsum(scaled_shares[order])])
        is_prunable = np.empty(len(order), bool)
        is_prunable[order] = (
            cum_shares[1:] - cum_shares[self._first_cells[self.owner]] < 1e9 * share
        )
        return is_prunable

    def runs(self, owners: np.ndarray, pairs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cells of ``owners`` in batches of whole members, sized by the number of ``pairs`` per cell."""
        starts = self._first_cells[owners]
        span_idx, cells = spans(
            starts, np.searchsorted(self.owner, owners, "right") - starts
        )
        costs = np.bincount(
            span_idx,
            np.minimum(
                self.length[cells], np.bincount(span_idx, pairs[cells])[span_idx]
            ),
        )
        for chunk in runs(costs, PRODUCTS_AT_ONCE):
            yield cells[slice(*np.searchsorted(span_idx, [chunk.start, chunk.stop]))]

    def meetings(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join ``cells`` to the entries of their groups, returning aligned cell and entry indices."""
        span_idx, entry = spans(self.start[cells], self.length[cells])
        return cells[span_idx], entry

    def pair_keys(self, cell: np.ndarray, entry: np.ndarray) -> np.ndarray:
        """Return composite keys that sort by member and then partner."""
        return self.owner[cell] * _HIGH + self._partner_number[entry]

    def shared(self, pairs: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, ...]:
        """Join ``cells`` to their entries, restricted to the sorted ``pairs``. Return pair, cell and entry indices."""
        start, end = (
            np.searchsorted(pairs, (self.owner[cells] + offset) * _HIGH)
            for offset in (0, 1)
        )
        is_short = self.length[cells] <= end - start
        cell, entry = self.meetings(cells[is_short])
        hits, pair_idx = find(pairs, self.pair_keys(cell, entry))
        list_matches = pair_idx, cell[hits], entry[hits]

        span_idx, pair_idx = spans(start[~is_short], (end - start)[~is_short])
        cell = cells[~is_short][span_idx]
        hits, entry = find(
            self._entry_keys,
            self.list_number[self.start[cell]] * _HIGH + pairs[pair_idx] % _HIGH,
        )
        return tuple(
            map(np.concatenate, zip(list_matches, (pair_idx[hits], cell[hits], entry)))
        )

    def dots(self, pairs: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the contribution of ``cells`` to the dot product of each of the sorted ``pairs``."""
        return self.sums(len(pairs), *self.shared(pairs, cells))[1]

    def sums(
        self, n_pairs: int, pair_idx: np.ndarray, cell: np.ndarray, entry: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the co-occurrence count and the dot product of each pair."""
        products = self.value[cell] * self.partner_value[entry]
        return np.bincount(pair_idx, minlength=n_pairs), np.bincount(
            pair_idx, products, n_pairs
        ).astype(float, copy=False)


class _Leaders:
    """Top-k index of the entries per posting list and sign, sorted by descending magnitude and then by partner."""

    def __init__(self, block: _Block):
        self._block = block
        self._levels, level_idx = np.unique(
            -np.abs(block.partner_value).round(13), return_inverse=True
        )
        keys = (2 * block.list_number + (block.partner_value < 0)) * _HIGH + level_idx
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]

    def meetings(
        self, cells: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Join each of ``cells`` to the ``counts`` entries that give it the largest products.

        If different values could tie with the last selected entry at nine decimals, all of them are included.
        """
        block, keys = self._block, self._keys
        cells, counts = cells[block.value[cells] != 0], counts[block.value[cells] != 0]
        key_prefix = (
            2 * block.list_number[block.start[cells]] + (block.value[cells] < 0)
        ) * _HIGH
        start = np.searchsorted(keys, key_prefix)
        end = np.minimum(start + counts, np.searchsorted(keys, key_prefix + _HIGH))
        cutoff = self._levels[keys[end - 1] % _HIGH]
        tolerance = 2e-9 / np.abs(block.value[cells])
        tie_start = np.searchsorted(
            keys, key_prefix + np.searchsorted(self._levels, cutoff - tolerance)
        )
        tie_end = np.searchsorted(
            keys,
            key_prefix + np.searchsorted(self._levels, cutoff + tolerance, "right"),
        )
        end = np.where(
            keys.take(tie_start, mode="clip") == keys[tie_end - 1], end, tie_end
        )
        span_idx, position = spans(start, end - start)
        return cells[span_idx], self._order[position]


class _PartnerSpatialIndex:
    """A k-d tree over the partners in the posting lists of ``cells``, with one dimension per list."""

    def __init__(self, block: _Block, cells: np.ndarray):
        self._block, self._width = block, len(cells)
        cells = cells[np.argsort(block.start[cells])]
        axis, entry = spans(block.start[cells], block.length[cells])
        _, first_idx, point_idx = np.unique(
            block.partner[entry], return_index=True, return_inverse=True
        )
        points = np.zeros((len(first_idx), len(cells)))
        points[point_idx, axis] = block.partner_value[entry]
        self._entries = entry[first_idx]
        self._tree = KdTree(points)

    def meetings(
        self, cells: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Join one cell per member to an entry for each of its top ``counts`` partners across all the lists."""
        block = self._block
        order = np.lexsort((block.start[cells], block.owner[cells])).reshape(
            -1, self._width
        )
        member_idx, point_idx = self._tree.best(
            block.value[cells[order]], counts[order[:, 0]]
        )
        return cells[order[member_idx, 0]], self._entries[point_idx]
