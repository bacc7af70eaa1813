"""Distances from sparse vectors (``dims`` and ``weights`` lists) to centroids in a dense matrix or inverted index."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from goldpan.kernels.arrays import find, flatten, from_matrix, runs, spans

# A vector can only be assigned to a centroid where ``origin // SCOPE_SIZE`` equals the vector's scope.
SCOPE_SIZE = 1 << 32

# Batch size for the dot products, or their individual terms, held in memory.
PRODUCTS_AT_ONCE = 1 << 19

# Dimensions used by at least this fraction of the centroids are cheaper to multiply in dense form.
DENSE_SHARE = 1 / 8


class NearestCentroidFinder:
    """Finds the nearest centroid. Ties within ``tolerance`` resolve to the lowest index."""

    def __init__(self, centres: np.ndarray, origins: Sequence[int], tolerance: float):
        self.centres = centres
        self.origins = np.array(origins, np.int64)
        self.tolerance = tolerance
        self.norms = np.square(centres).sum(axis=1)

    def find(
        self, dims: pa.Array, weights: pa.Array, scopes: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the zero-based index of each vector's nearest centroid and the squared distance to it."""
        results = [
            _nearest(
                *self._norm_and_excess(dims[chunk], weights[chunk]),
                scopes[chunk],
                self.origins,
                self.tolerance
            )
            for chunk in _row_slices(len(dims), len(self.centres))
        ]
        return tuple(map(np.concatenate, zip(*results)))

    def assign(self, dims: pa.Array, weights: pa.Array, scopes: pa.Array) -> pa.Array:
        return _to_assignment_array(*self.find(dims, weights, scopes))

    def distances(self, dims: pa.Array, weights: pa.Array) -> pa.Array:
        norm, partial_dists = self._norm_and_excess(dims, weights)
        return from_matrix(norm[:, None] + partial_dists)

    def _norm_and_excess(
        self, dims: pa.Array, weights: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split squared distances into the vector's squared norm and a per-centroid term.

        The norm is the same for every centroid, so keeping it separate preserves precision in comparisons.
        """
        (row, dim), weight = flatten(dims), weights.flatten().to_numpy()
        dots = np.stack(
            [
                np.bincount(row, weight * centroid[dim], len(dims))
                for centroid in self.centres
            ],
            axis=1,
        )
        return np.bincount(row, weight * weight, len(dims)), self.norms - 2 * dots


class SparseCentroidIndex:
    """An inverted index of sparse centroids, so a vector is only multiplied with those that share a dimension.

    The index may cover only some dimensions. The contribution of the others to a vector's dot products is then passed
    as ``partial_dots``, a list of distinct ``place, dot`` entries. ``norms`` are the full centroids' squared norms.
    """

    # Worst-case bytes per weight, reached when a dimension just meets the threshold for dense storage.
    ENTRY_BYTES = round(8 / DENSE_SHARE)

    def __init__(
        self,
        entries: pa.Table,
        norms: np.ndarray,
        origins: Sequence[int],
        tolerance: float,
    ):
        self.norms = norms
        self.origins = np.array(origins, np.int64)
        self.tolerance = tolerance
        cluster, dim, weight = (column.to_numpy() for column in entries.sort_by("dim"))
        dims, dim_idx, lengths = np.unique(dim, return_inverse=True, return_counts=True)
        is_dense_dim = lengths >= DENSE_SHARE * len(norms)
        is_dense = is_dense_dim[dim_idx]
        self._dense_dims = dims[is_dense_dim]
        self._matrix = np.zeros((is_dense_dim.sum(), len(norms)))
        self._matrix[
            np.searchsorted(self._dense_dims, dim[is_dense]), cluster[is_dense] - 1
        ] = weight[is_dense]
        self._dims = dims[~is_dense_dim]
        self._lengths = lengths[~is_dense_dim]
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._places = cluster[~is_dense] - 1
        self._weights = weight[~is_dense]

    def assign(
        self,
        dims: pa.Array,
        weights: pa.Array,
        partial_dots: pa.Array,
        scopes: pa.Array,
    ) -> pa.Array:
        """Assign each vector to its nearest centroid, as in ``NearestCentroidFinder.assign``."""
        return pa.concat_arrays(
            _to_assignment_array(
                *_nearest(
                    norm,
                    self.norms - 2 * dots,
                    scopes[chunk],
                    self.origins,
                    self.tolerance,
                )
            )
            for chunk, norm, dots in self._sliced(dims, weights, partial_dots)
        )

    def distances(
        self, dims: pa.Array, weights: pa.Array, partial_dots: pa.Array
    ) -> Iterator[pa.Array]:
        """Yield each vector's squared distances to all centroids, in chunks of rows."""
        for _, norm, dots in self._sliced(dims, weights, partial_dots):
            yield from_matrix(norm[:, None] + (self.norms - 2 * dots))

    def products(
        self, dims: pa.Array, weights: pa.Array, partial_dots: pa.Array
    ) -> Iterator[pa.Array]:
        """Yield each vector's dot products with all centroids, in chunks of rows."""
        return (
            from_matrix(dots)
            for _, _, dots in self._sliced(dims, weights, partial_dots)
        )

    def _sliced(
        self, dims: pa.Array, weights: pa.Array, partial_dots: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each chunk's row slice, squared vector norms and dot products with all centroids."""
        for chunk in _row_slices(len(dims), max(self._matrix.shape)):
            (row, dim), weight, n = (
                flatten(dims[chunk]),
                weights[chunk].flatten().to_numpy(),
                len(dims[chunk]),
            )
            dots = self._dots(row, dim, weight, n)
            partials = partial_dots[chunk].flatten()
            partial_rows = np.repeat(
                np.arange(n), partial_dots[chunk].value_lengths().fill_null(0)
            )
            dots[partial_rows, partials.field("place").to_numpy()] += partials.field(
                "dot"
            ).to_numpy()
            yield chunk, np.bincount(row, weight * weight, n), dots

    def _dots(
        self, row: np.ndarray, dim: np.ndarray, weight: np.ndarray, n: int
    ) -> np.ndarray:
        dense_weights = np.zeros((n, len(self._dense_dims)))
        if len(self._dense_dims):
            matches, dense_idx = find(self._dense_dims, dim)
            dense_weights[row[matches], dense_idx] = weight[matches]
        dots = dense_weights @ self._matrix
        if len(self._dims):
            matches, sparse_idx = find(self._dims, dim)
            for chunk in runs(self._lengths[sparse_idx], PRODUCTS_AT_ONCE):
                span_idx, posting_idx = spans(
                    self._starts[sparse_idx[chunk]], self._lengths[sparse_idx[chunk]]
                )
                entry_idx = matches[chunk][span_idx]
                flat_idx = row[entry_idx] * len(self.norms) + self._places[posting_idx]
                np.add.at(
                    dots.reshape(-1),
                    flat_idx,
                    weight[entry_idx] * self._weights[posting_idx],
                )
        return dots


def _row_slices(rows: int, width: int) -> list[slice]:
    step = max(1, PRODUCTS_AT_ONCE // max(1, width))
    return [slice(start, start + step) for start in range(0, max(1, rows), step)]


def _nearest(
    norm: np.ndarray,
    partial_dists: np.ndarray,
    scopes: pa.Array,
    origins: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    partial_dists[scopes.to_numpy()[:, None] != origins // SCOPE_SIZE] = np.inf
    centroid_idx = (
        partial_dists <= partial_dists.min(axis=1, keepdims=True) + tolerance
    ).argmax(axis=1)
    sq_dist = norm + partial_dists[np.arange(len(norm)), centroid_idx]
    return centroid_idx, np.where(sq_dist < tolerance, 0.0, sq_dist)


def _to_assignment_array(place: np.ndarray, sq_dist: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(
        [(place + 1).astype(np.int32), sq_dist], ["cluster_id", "sq_dist"]
    )


def compute_partial_sums(
    batches: Iterable[pa.RecordBatch],
    finder: NearestCentroidFinder,
    previous: NearestCentroidFinder | None,
) -> Iterator[pa.RecordBatch]:
    """Yield one task's partial aggregates for an iteration, as the non-zero ``slot, total`` entries of a flat array.

    The array holds each cluster's vector sum, the cluster sizes, the sum of squared distances, a checksum of the
    assignments based on the hashed ``tag``, and the number of vectors that ``previous`` assigns to another centroid.
    """
    k, n_dims = finder.centres.shape
    totals = np.zeros(k * n_dims + k + 3)
    for batch in batches:
        dims = batch["dims"]
        weights = batch["weights"]
        scopes = batch["scope"]
        centroid_idx, sq_dist = finder.find(dims, weights, scopes)
        row, dim = flatten(dims)
        np.add.at(
            totals, centroid_idx[row] * n_dims + dim, weights.flatten().to_numpy()
        )
        totals[k * n_dims : -3] += np.bincount(centroid_idx, minlength=k)

        origin = finder.origins[centroid_idx]
        # Use signed 32-bit terms so that their sum stays exact in a double, even over trillions of vectors.
        checksum = ((batch["tag"].to_numpy() * (2 * origin + 1)) >> 32).sum()
        moved = (
            np.count_nonzero(
                origin != previous.origins[previous.find(dims, weights, scopes)[0]]
            )
            if previous
            else 0
        )
        totals[-3:] += sq_dist.sum(), checksum, moved
    slots = np.flatnonzero(totals)
    yield pa.record_batch({"slot": slots, "total": totals[slots]})
