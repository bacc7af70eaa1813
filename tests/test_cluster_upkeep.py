"""Tests for Ward cluster merging and incremental updates to a stored clustering."""

import json
import time
from itertools import combinations

import numpy as np
import pytest

from goldpan.jobs.clustering import ClusteringStore
from goldpan.operators.clustering.merging import ward_groups
from goldpan.sources.schemas import CORPUS_SCHEMA, TABLE_SCHEMAS
from tests import brute_force
from tests.support import assert_rows, table, read_output_text


def greedy_merge_clusters(centroids, sizes, k):
    """Merge the pair with the lowest Ward cost until at most ``k`` clusters remain, and return the labels."""
    active = dict(enumerate(zip(centroids, sizes)))
    labels = np.arange(len(sizes))

    def ward_cost(pair):
        (a, n), (b, m) = map(active.get, pair)
        return round(n * m / (n + m) * np.square(a - b).sum(), 9)

    while len(active) > k:
        target, source = min(combinations(active, 2), key=ward_cost)
        (a, n), (b, m) = active[target], active.pop(source)
        active[target], labels[labels == source] = (
            (n * a + m * b) / (n + m),
            n + m,
        ), target
    return labels


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("k", [1, 8, 60])
def test_ward_groups_match_greedy_merging(seed, k):
    rng = np.random.default_rng(seed)
    has_ties = seed % 2
    centroids = (
        rng.integers(3, size=(48, 3)).astype(float)
        if has_ties
        else rng.normal(size=(48, 5))
    )
    sizes = rng.integers(1, 3 if has_ties else 1000, 48)
    assert np.array_equal(
        ward_groups(centroids @ centroids.T, sizes, k),
        greedy_merge_clusters(centroids, sizes, k),
    )


def test_merges_3000_clusters_into_1000_within_time_limit():
    rng = np.random.default_rng(0)
    centroids = np.tile(rng.normal(size=(1000, 20)), (3, 1)) + rng.normal(
        scale=0.01, size=(3000, 20)
    )
    gram_matrix = centroids @ centroids.T
    start_time = time.thread_time()
    assert np.array_equal(
        ward_groups(gram_matrix, np.ones(3000, int), 1000), np.arange(3000) % 1000
    )
    assert time.thread_time() - start_time < 10


def feed(spark, *events):
    rows = [
        (seq_no, doc_id, text, None, None)
        for seq_no, (doc_id, text) in enumerate(events)
    ]
    return table(spark, rows, TABLE_SCHEMAS["review_feed"])


def test_refresh_is_idempotent_and_drops_empty_cluster_without_renumbering(
    spark, tmp_path
):
    first, second, third = brute_force.seed_order(range(3))
    clustering = ClusteringStore(spark, str(tmp_path / "model"), k=3, iterations=5)
    clustering.initialize(
        table(spark, [(first, "tea"), (second, "fish"), (third, "rice")], CORPUS_SCHEMA)
    )
    for _ in range(2):
        clustering.refresh(feed(spark, (second, "soup"), (second, "rice"), (9, "tea")))
        clustering.write_report(str(tmp_path / "report"))
        expected = [
            (first, 1, 1, 0.0),
            (second, 2, 3, 0.0),
            (third, 3, 3, 0.0),
            (9, None, 1, 0.0),
        ]
        assert_rows(clustering.compared_with(0), expected)
    assert clustering.store.batches() == [0, 1]
    assert_rows(
        clustering.store.read("centres"),
        [(1, "tea", np.log(2)), (3, "rice", np.log(2))],
    )
    assert_rows(
        clustering.store.read("terms"), [("tea", 2, np.log(2)), ("rice", 2, np.log(2))]
    )
    report = json.loads(read_output_text(tmp_path / "report"))["clusters"]
    assert [(entry["id"], entry["size"], entry["terms"]) for entry in report] == [
        (1, 2, ["tea"]),
        (3, 2, ["rice"]),
    ]


def test_model_without_centroids_assigns_no_documents(spark, tmp_path):
    clustering = ClusteringStore(spark, str(tmp_path), k=3, iterations=5)
    clustering.initialize(table(spark, [], CORPUS_SCHEMA))
    clustering.refresh(feed(spark, (1, "tea")))
    assert clustering.compared_with(0).isEmpty()
