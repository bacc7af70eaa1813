"""Agglomerative clustering by Ward's criterion (the error added by a merge), quadratic in the number of clusters.

Greedily merging the cheapest pair would take cubic time. However, Ward linkage is reducible: a merged cluster is never
closer to a third than the nearer of its parts was. Mutual nearest neighbours can therefore be merged immediately, and
the nearest-neighbour chain stays valid (Murtagh, 1983). Sorted by cost, these merges match the greedy algorithm's.
"""

import numpy as np


def ward_groups(gram: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
    """Merge clusters down to ``k`` groups and return, for each cluster, the lowest index in its group.

    ``gram`` holds the pairwise centroid dot products and is overwritten in place. Costs that are equal to nine decimal
    places are resolved in favour of the pair with the lowest indices.
    """
    group_ids = np.arange(len(sizes))
    if len(sizes) > k:
        merges = sorted(
            _nearest_neighbor_chain(_to_merge_costs(gram, sizes), sizes.astype(float))
        )[: len(sizes) - k]
        for _, target, source in sorted(merges, key=lambda merge: merge[2]):
            group_ids[source] = group_ids[target]
    return group_ids


def _to_merge_costs(gram: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Convert the Gram matrix to pairwise merge costs in place, one row at a time."""
    sq_norms = gram.diagonal().copy()
    sizes = sizes.astype(float)
    for i, row in enumerate(gram):
        row[:] = (
            (sq_norms[i] + sq_norms - 2 * row) * (sizes[i] * sizes) / (sizes[i] + sizes)
        )
        row[i] = np.inf
    return gram


def _nearest_neighbor_chain(
    costs: np.ndarray, sizes: np.ndarray
) -> list[tuple[float, int, int]]:
    """Return all merges down to one cluster as ``(cost, lower index, higher index)``. The lower index is retained."""
    merges = []
    chain = []
    is_merged = np.zeros(len(sizes), bool)
    while len(merges) < len(sizes) - 1:
        chain = chain or [0]
        rounded_costs = np.where(is_merged, np.inf, costs[chain[-1]].round(9))
        nearest = int(rounded_costs.argmin())
        if nearest not in chain:
            chain.append(nearest)
            continue
        a, b = sorted([chain[-1], nearest])
        del chain[chain.index(nearest) :]
        merges.append((rounded_costs[nearest], a, b))
        weighted_costs = (
            (sizes[a] + sizes) * costs[a]
            + (sizes[b] + sizes) * costs[b]
            - sizes * costs[a, b]
        )
        sizes[a] += sizes[b]
        costs[a] = costs[:, a] = weighted_costs / (sizes[a] + sizes)
        is_merged[b] = True
    return merges
