"""Tests comparing indexed and dense matrix representations of a large set of sparse centroids."""

import numpy as np
import pyarrow as pa
import pytest

from goldpan.kernels import distances
from goldpan.operators.clustering import kmeans
from goldpan.operators.clustering.centroids import (
    Centroids,
    DenseCentroids,
    IndexedCentroids,
)
from goldpan.operators.clustering.vectors import Vectors
from goldpan.plans.limits import MAX_BROADCAST_BYTES
from tests import brute_force
from tests.support import assert_rows, get_executed_plan, settings, table

DIMENSION = 2000


def sparse_rows(seed, count):
    """Generate sparse rows skewed toward the first dimensions. The first row is zero and the last two are equal."""
    rng = np.random.default_rng(seed)
    rows = rng.random((count, DIMENSION)) * (
        rng.random((count, DIMENSION)) < 1 / np.arange(1, DIMENSION + 1)
    )
    rows[0], rows[-1] = 0, rows[-2]
    return rows


def to_sparse_vectors(spark, dense):
    rows = [
        (n, np.flatnonzero(row).tolist(), row[row != 0].tolist())
        for n, row in enumerate(dense)
    ]
    return Vectors.of(
        table(spark, rows, "doc_id bigint, dims array<bigint>, weights array<double>"),
        DIMENSION,
    )


@pytest.mark.parametrize("at_once", [1, 1000, 10**6])
@pytest.mark.parametrize("indexed", [0, 3, 40, DIMENSION])
def test_indexed_and_tail_products_sum_to_full_dot_products(
    monkeypatch, at_once, indexed
):
    monkeypatch.setattr(distances, "PRODUCTS_AT_ONCE", at_once)
    centroids = sparse_rows(1, 120)
    dense = sparse_rows(2, 50)
    centroid_idx, dim = np.nonzero(centroids[:, :indexed])
    entries = pa.table(
        {
            "cluster_id": centroid_idx + 1,
            "dim": dim,
            "weight": centroids[centroid_idx, dim],
        }
    )
    index = distances.SparseCentroidIndex(
        entries, np.square(centroids).sum(axis=1), range(120), 1e-9
    )
    tail_products = dense[:, indexed:] @ centroids[:, indexed:].T
    tail_entries = [
        [(idx, dot) for idx, dot in enumerate(dots) if dot] or None
        for dots in tail_products
    ]
    tail_entries = pa.array(
        tail_entries, pa.list_(pa.struct({"place": pa.int32(), "dot": pa.float64()}))
    )
    sparse_arrays = pa.array(map(np.flatnonzero, dense)), pa.array(
        row[row != 0] for row in dense
    )
    np.testing.assert_allclose(
        pa.concat_arrays(index.products(*sparse_arrays, tail_entries)).to_pylist(),
        dense @ centroids.T,
    )
    scopes, (labels, min_sq_dists) = pa.array([0] * 50), brute_force.nearest(
        dense, centroids
    )
    dense_finder = distances.NearestCentroidFinder(centroids, range(120), 1e-9)
    for assignments in (
        index.assign(*sparse_arrays, tail_entries, scopes),
        dense_finder.assign(*sparse_arrays, scopes),
    ):
        assert assignments.field("cluster_id").to_pylist() == list(labels + 1)
        np.testing.assert_allclose(
            assignments.field("sq_dist"), min_sq_dists, atol=1e-12
        )


@pytest.mark.parametrize(
    "limit", [20_000, 500_000], ids=["with_a_joined_tail", "all_in_the_index"]
)
def test_indexed_centroids_match_dense_distances_and_update_step(spark, limit):
    centroids = sparse_rows(1, 120)
    dense = sparse_rows(2, 200)
    vectors = to_sparse_vectors(spark, dense)
    dense_centroids = DenseCentroids(spark, centroids, [1] * 120)
    with settings(spark, {MAX_BROADCAST_BYTES: limit}):
        indexed_centroids = Centroids.from_table(
            dense_centroids.table(), DIMENSION, dense_centroids.sizes
        )
    assert isinstance(indexed_centroids, IndexedCentroids)
    assert (
        "Exchange" in get_executed_plan(indexed_centroids.labels(vectors.frame))
    ) == (limit == 20_000)
    sq_dists = [
        row.sq_dists
        for row in sorted(
            indexed_centroids.distances(vectors.frame, "doc_id").collect()
        )
    ]
    np.testing.assert_allclose(
        sq_dists, [np.square(centroids - row).sum(axis=1) for row in dense], atol=1e-12
    )
    np.testing.assert_allclose(
        indexed_centroids.inner_products(), centroids @ centroids.T
    )
    actual = indexed_centroids.step(vectors)
    expected = dense_centroids.step(vectors)
    assert (
        actual.wsse == pytest.approx(expected.wsse)
        and actual.centroids.origins == expected.centroids.origins
    )
    np.testing.assert_allclose(actual.centroids.matrix, expected.centroids.matrix)


def test_kmeans_with_indexed_centroids_matches_dense_fit(spark):
    vectors = to_sparse_vectors(spark, sparse_rows(3, 900))
    expected = kmeans.kmeans_parallel(vectors, 110, iterations=1)
    with settings(spark, {MAX_BROADCAST_BYTES: 1_000_000}):
        actual = kmeans.kmeans_parallel(vectors, 110, iterations=1)
    assert isinstance(expected, DenseCentroids) and isinstance(actual, IndexedCentroids)
    assert actual.k == 110 and actual.sizes == expected.sizes
    assert_rows(actual.table(), expected.table())
