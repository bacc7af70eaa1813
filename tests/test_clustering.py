"""Tests for k-means against a NumPy reference, with centroids stored as a dense matrix or a DataFrame."""

import re
from dataclasses import replace

import numpy as np
import pytest

from goldpan.jobs.clustering import ResumableKMeans, write_silhouettes, write_topic_tree
from goldpan.operators.clustering import kmeans
from goldpan.operators.clustering.centroids import DenseCentroids, JoinedCentroids
from goldpan.operators.clustering.documents import ClusterModel, vectorize_documents
from goldpan.operators.clustering.summaries import cluster_report
from goldpan.operators.text import TFIDF, WORD_COUNTS, Vectorizer
from goldpan.plans.limits import MAX_BROADCAST_BYTES
from goldpan.plans.workspace import materialize
from goldpan.queries.clustering import (
    bisecting_cluster_tree,
    bisecting_kmeans_report,
    fitted_kmeans_report,
)
from goldpan.sources.schemas import CORPUS_SCHEMA
from goldpan.sources.tables import load_table
from tests import brute_force
from tests.support import assert_rows, get_executed_plan, settings, table

ROWS = brute_force.topical_texts(1)
IDS, TEXTS = map(list, zip(*ROWS))


@pytest.fixture(params=[DenseCentroids, JoinedCentroids])
def form(request, spark):
    with settings(
        spark, {MAX_BROADCAST_BYTES: 250} if request.param is JoinedCentroids else {}
    ):
        yield request.param


def vectorize_rows(spark, rows, feature):
    documents = table(spark, rows, CORPUS_SCHEMA)
    return vectorize_documents(documents, Vectorizer.fit(documents), feature)


def assignments(centroids, vectors):
    return centroids.assign(vectors.frame).select("doc_id", "cluster_id", "sq_dist")


def scatter(dense):
    return float(np.square(dense - dense.mean(axis=0)).sum())


def assert_good_clusters(assigned_df, texts, k):
    dense = brute_force.dense_vectors(texts, TFIDF)
    _, labels, distances = map(np.array, zip(*sorted(assigned_df.collect())))
    assert len(labels) == len(texts) and set(labels) == set(range(1, k + 1))
    clusters = [dense[labels == label] for label in range(1, k + 1)]
    wsse = sum(map(scatter, clusters))
    assert wsse - 1e-9 <= distances.sum() <= min(1.1 * wsse, 0.9 * scatter(dense))
    assert (
        np.mean(
            brute_force.nearest(dense, [members.mean(axis=0) for members in clusters])[
                0
            ]
            + 1
            == labels
        )
        >= 0.85
    )


@pytest.mark.parametrize("feature", [WORD_COUNTS, TFIDF])
def test_lloyd_handles_duplicate_and_zero_vector_seeds(spark, form, feature):
    seeds = [0, 60, 5, 63, 9]
    assert TEXTS[0] == TEXTS[60] and TEXTS[63] is None
    dense = brute_force.dense_vectors(TEXTS, feature)
    vectors = vectorize_rows(spark, ROWS, feature)
    expected_centroids, _ = brute_force.run_lloyd_kmeans(
        dense, dense[seeds], iterations=3
    )
    labels, distances = brute_force.nearest(dense, expected_centroids)

    centroids = kmeans.refine_centroids(
        vectors, kmeans.init_centroids(vectors, [IDS[i] for i in seeds]), iterations=3
    )
    assert isinstance(centroids, form) and centroids.origins == [1, 3, 4, 5]
    assert_rows(
        assignments(centroids, vectors),
        zip(IDS, (labels + 1).tolist(), distances.tolist()),
    )
    assert not vectors.frame.is_cached


@pytest.mark.parametrize(
    ("feature", "errors"), [(WORD_COUNTS, [2.0, 0.5]), (TFIDF, [0.074692, 0.006539])]
)
def test_cluster_report_matches_worked_example_with_initial_tie(spark, feature, errors):
    texts = [
        "tea tea milk the",
        "tea milk the",
        "fish rice the",
        "fish fish rice the",
        "tea fish the",
    ]
    documents = table(spark, enumerate(texts), CORPUS_SCHEMA)
    vectorizer = Vectorizer.fit(documents)
    vectors = vectorize_documents(documents, vectorizer, feature)
    centroids = kmeans.refine_centroids(
        vectors, kmeans.init_centroids(vectors, [0, 3]), iterations=3
    )
    tea, fish = sorted(
        cluster_report(centroids.assign(vectors.frame), vectorizer).collect()
    )
    assert (tea.size, tea.terms) == (3, ["tea", "the", "milk", "fish"])
    assert (fish.size, fish.terms) == (2, ["fish", "rice", "the"])
    assert [tea.error, fish.error, tea.wsse] == pytest.approx(
        [*errors, sum(errors)], abs=2e-6
    )


def test_large_vocabulary_shuffles_only_rare_terms(spark):
    rows = [
        (doc_id, f"{text} " + " ".join(f"rare{doc_id}.{n}" for n in range(8)))
        for doc_id, text in ROWS
    ]
    vectors = vectorize_rows(spark, [*rows, (999, None)], WORD_COUNTS)
    expected = assignments(kmeans.kmeans_lloyd(vectors, 3, 20), vectors)
    with settings(
        spark, {MAX_BROADCAST_BYTES: 8000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        joined_df = assignments(kmeans.kmeans_lloyd(vectors, 3, 20), vectors)
        assert re.search(
            r"BroadcastHashJoin \[dim.*LeftAnti", get_executed_plan(joined_df)
        )
        assert_rows(joined_df, expected)


def test_vectors_cached_for_joins_are_not_shuffled_again(spark):
    vectors = vectorize_rows(spark, ROWS, WORD_COUNTS)
    with vectors.cached(for_joins=True) as cached, settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        cached.frame.count()
        joined_df = cached.frame.join(spark.range(10).toDF("doc_id"), "doc_id")
        assert get_executed_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
    assert not cached.frame.storageLevel.useMemory


def test_large_partial_sums_are_aggregated_before_collect(spark):
    vectors = vectorize_rows(spark, ROWS, TFIDF)
    centroids = kmeans.init_centroids(vectors, IDS[:3])
    with settings(spark, {MAX_BROADCAST_BYTES: 0}):
        shuffled_step = centroids.step(vectors)
    direct_step = centroids.step(vectors)
    assert shuffled_step.repeats(direct_step) and np.allclose(
        shuffled_step.centroids.matrix, direct_step.centroids.matrix
    )


def test_resumed_run_matches_reference_trace(spark, form, tmp_path):
    dense = brute_force.dense_vectors(TEXTS, WORD_COUNTS)
    vectors = vectorize_rows(spark, ROWS, WORD_COUNTS)
    _, trace = brute_force.run_lloyd_kmeans(
        dense, dense[brute_force.seed_order(IDS)[:6]], iterations=7
    )
    for iterations in (1, 3, 7, 7):
        job = ResumableKMeans(spark, str(tmp_path))
        job.run(vectors, 6, iterations)
        assert_rows(job.trace(), trace[:iterations])
    with pytest.raises(ValueError, match="k=6.*k=5"):
        job.run(vectors, 5, 7)


@pytest.mark.parametrize("fit", [kmeans.kmeans_parallel, kmeans.kmeans_bisecting])
def test_fitted_centroids_approximate_cluster_means(spark, form, fit):
    vectors = vectorize_rows(spark, ROWS, TFIDF)
    assert_good_clusters(assignments(fit(vectors, 3, 4), vectors), TEXTS, 3)


@pytest.mark.parametrize("fit", [kmeans.kmeans_parallel, kmeans.kmeans_bisecting])
def test_fit_is_independent_of_row_order(spark, fit):
    forward = vectorize_rows(spark, ROWS, TFIDF)
    reverse = vectorize_rows(spark, ROWS[::-1], TFIDF)
    assert_rows(
        assignments(fit(forward, 3, 5), forward),
        assignments(fit(reverse, 3, 5), reverse),
    )


@pytest.mark.parametrize(
    "clusters",
    [
        lambda vectors: assignments(kmeans.kmeans_parallel(vectors, 5, 3), vectors),
        lambda vectors: assignments(kmeans.kmeans_bisecting(vectors, 3, 3), vectors),
        lambda vectors: kmeans.bisect(vectors, 4, 3).select("doc_id", "path"),
    ],
    ids=["fitted", "bisecting", "tree"],
)
def test_fit_is_independent_of_partitioning_and_broadcast_limit(spark, clusters):
    vectors = vectorize_rows(spark, ROWS, TFIDF)
    with settings(spark, {MAX_BROADCAST_BYTES: 250}):
        expected = clusters(vectors).collect()
    for partitions in (2, 4, 7):
        repartitioned_df = materialize(vectors.frame.repartition(partitions))
        assert_rows(
            clusters(replace(vectors, frame=repartitioned_df, partitions=partitions)),
            expected,
        )


def test_finds_all_centroids_with_heavily_duplicated_texts(spark):
    texts = ["a"] * 300 + ["b " * 99] * 300 + ["c", "d"]
    vectors = vectorize_rows(spark, enumerate(texts), WORD_COUNTS)
    assert sorted(kmeans.kmeans_parallel(vectors, 4, 3).sizes) == [1, 1, 300, 300]


@pytest.mark.parametrize(
    "fit", [kmeans.kmeans_lloyd, kmeans.kmeans_parallel, kmeans.kmeans_bisecting]
)
@pytest.mark.parametrize(
    ("texts", "distinct"),
    [([], 0), ([None, " "], 1), (["a b", "b a", "c", "c", "c"], 2)],
)
def test_fewer_distinct_vectors_than_clusters(spark, fit, texts, distinct):
    vectors = vectorize_rows(spark, enumerate(texts), WORD_COUNTS)
    centroids = fit(vectors, 5, 3)
    assert centroids.k == distinct
    assert [row.sq_dist for row in assignments(centroids, vectors).collect()] == [
        0.0
    ] * len(texts)


@pytest.mark.parametrize("query", [fitted_kmeans_report, bisecting_kmeans_report])
def test_cluster_quality_on_sample_data(spark, data_dir, query):
    texts = [
        row.text
        for row in load_table(spark, data_dir, "review_texts")
        .orderBy("doc_id")
        .collect()
    ]
    assert_good_clusters(query(spark, data_dir), texts, 8)


def test_every_tree_split_reduces_error_on_sample_data(spark, data_dir):
    texts = [row.text for row in load_table(spark, data_dir, "review_texts").collect()]
    nodes = {
        node.path: node for node in bisecting_cluster_tree(spark, data_dir).collect()
    }
    leaves = [node for node in nodes.values() if node.is_leaf]
    assert nodes["r"][2:4] == pytest.approx(
        (len(texts), scatter(brute_force.dense_vectors(texts, TFIDF)))
    )
    assert (
        len(leaves) == 8
        and sum(leaf.error for leaf in leaves) <= 0.9 * nodes["r"].error
    )
    for node in (node for node in nodes.values() if not node.is_leaf):
        left = nodes[node.path + "0"]
        right = nodes[node.path + "1"]
        assert (
            left.size + right.size == node.size
            and left.error + right.error < node.error
        )


def test_silhouette_scores_match_pairwise_reference(spark, form, tmp_path):
    dense = brute_force.dense_vectors(TEXTS, TFIDF)
    vectors = vectorize_rows(spark, ROWS, TFIDF)
    labels = np.array([7, *(1 + len(text or "") % 3 * 2 for text in TEXTS[1:])])
    distances = np.square(dense[:, None] - dense).sum(axis=2)
    expected = [0.0]
    for label, doc_distances in zip(labels[1:], distances[1:]):
        intra_dist = doc_distances[labels == label].sum() / (
            np.sum(labels == label) - 1
        )
        inter_dist = min(
            doc_distances[labels == other].mean() for other in set(labels) - {label}
        )
        expected.append(float((inter_dist - intra_dist) / max(intra_dist, inter_dist)))
    assigned_df = vectors.frame.join(
        table(spark, zip(IDS, labels.tolist()), "doc_id long, cluster_id int"), "doc_id"
    )
    assert_rows(
        write_silhouettes(assigned_df, vectors.dimension, str(tmp_path)),
        zip(IDS, labels.tolist(), expected),
    )
    groups = brute_force.group_by_key(zip(labels.tolist(), expected)) | {None: expected}
    means = [
        (label, len(scores), sum(scores) / len(scores))
        for label, scores in groups.items()
    ]
    assert_rows(spark.read.parquet(str(tmp_path / "means")), means)


def test_tree_node_summaries_match_subtree_documents(spark, tmp_path):
    output = str(tmp_path / "leaves")
    nodes = write_topic_tree(
        table(spark, ROWS, CORPUS_SCHEMA), leaves=5, iterations=10, output_path=output
    )
    leaf_by_doc = dict(spark.read.parquet(output).collect())
    dense = brute_force.dense_vectors(TEXTS, TFIDF)
    leaves = set(leaf_by_doc.values())
    paths = {leaf[:depth] for leaf in leaves for depth in range(1, len(leaf) + 1)}
    assert len(leaves) == 5 and all(
        {path + "0", path + "1"} <= paths for path in paths - leaves
    )

    expected = []
    for path in paths:
        members = [
            i for i, doc_id in enumerate(IDS) if leaf_by_doc[doc_id].startswith(path)
        ]
        term_counts = brute_force.bag(" ".join(TEXTS[i] or "" for i in members))
        terms = [
            term
            for _, term in sorted((-n, term) for term, n in term_counts.items())[:10]
        ]
        expected.append(
            (path, path in leaves, len(members), scatter(dense[members]), terms)
        )
    assert_rows(nodes, expected)


def test_model_save_and_load_preserves_assignments(spark, form, tmp_path):
    model = ClusterModel.fit(
        table(spark, ROWS, CORPUS_SCHEMA), TFIDF, k=3, iterations=2
    )
    model.save(str(tmp_path))
    new_documents = table(
        spark, [*brute_force.topical_texts(2), (1000, "unseen words")], CORPUS_SCHEMA
    )
    assert_rows(
        ClusterModel.load(spark, str(tmp_path)).assign(new_documents),
        model.assign(new_documents),
    )
