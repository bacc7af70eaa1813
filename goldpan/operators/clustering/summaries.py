"""Cluster summaries and quality metrics. ``assigned`` is a DataFrame of vectors with ``cluster_id`` and ``sq_dist``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    log,
    sort_array,
    struct,
    try_divide,
    when,
)

from goldpan.functions.numeric import EPSILON, zero_if_negligible, round_for_ranking
from goldpan.operators.clustering.centroids import ENTRIES_SQL, update_centroids
from goldpan.operators.text import Vectorizer
from goldpan.plans.lookup import Lookup
from goldpan.plans.ranking import top_k
from goldpan.plans.workspace import materialize_with_metrics

NUM_TOP_TERMS = 10


def cluster_errors(assigned: DataFrame) -> DataFrame:
    """Return ``cluster_id, size, error``: the member count and sum of squared distances of each non-empty cluster."""
    return assigned.groupBy("cluster_id").agg(
        count("*").alias("size"), zero_if_negligible(F.sum("sq_dist")).alias("error")
    )


def top_terms(
    members_df: DataFrame, by: str, vectorizer: Vectorizer, n: int = NUM_TOP_TERMS
) -> DataFrame:
    """Return ``<by>, rank, term, n``: each group's most frequent terms by raw count, regardless of feature type."""
    top_df = top_k(_term_totals(members_df, by), [by], [desc("n"), "term_id"], n)
    return (
        vectorizer.terms.select("term_id", "term")
        .attach_to(top_df, "term_id")
        .select(by, "rank", "term", "n")
    )


def distinctive_terms(
    assigned: DataFrame, vectorizer: Vectorizer, n: int = NUM_TOP_TERMS
) -> DataFrame:
    """Return ``cluster_id, rank, term, n, lift, score``: the terms that best distinguish each cluster from the corpus.

    ``lift`` is a term's relative frequency in the cluster divided by that in the corpus; only terms with a lift above 1
    are ranked. ``score`` is the in-cluster frequency times ``ln(lift)``: the term's contribution to the KL divergence.
    """
    counts_df, metrics = materialize_with_metrics(
        _term_totals(assigned, "cluster_id"), tokens=F.sum("n")
    )
    cluster_totals = Lookup.of(
        counts_df.groupBy("cluster_id").agg(F.sum("n").alias("tokens"))
    )
    term_freq = col("n") / col("tokens")
    # A term has one row per cluster, so the window partitions stay small.
    lift = (
        term_freq
        * lit(metrics["tokens"])
        / F.sum("n").over(Window.partitionBy("term_id"))
    )
    scored_df = cluster_totals.attach_to(counts_df, "cluster_id").withColumns(
        {"lift": lift, "score": term_freq * log(lift)}
    )
    score = round_for_ranking(col("score"))
    top_df = top_k(
        scored_df.filter(score > 0), ["cluster_id"], [score.desc(), "term_id"], n
    )
    terms_df = vectorizer.terms.select("term_id", "term").attach_to(top_df, "term_id")
    return terms_df.select("cluster_id", "rank", "term", "n", "lift", "score")


def cluster_report(assigned: DataFrame, vectorizer: Vectorizer) -> DataFrame:
    """Return ``cluster_id, size, error, terms, wsse`` per non-empty cluster; ``wsse`` is the sum of all errors."""
    clusters_df = _with_top_terms(
        cluster_errors(assigned), assigned, "cluster_id", vectorizer
    )
    clusters_df, metrics = materialize_with_metrics(clusters_df, wsse=F.sum("error"))
    return clusters_df.withColumn("wsse", lit(metrics["wsse"]).cast("double"))


def cluster_balance(assigned: DataFrame) -> DataFrame:
    """Return a single row of ``n_clusters, min_size, max_size, wsse``, or no rows if the input is empty."""
    balance_df = cluster_errors(assigned).agg(
        count("*").cast("int").alias("n_clusters"),
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
        F.sum("error").alias("wsse"),
    )
    return balance_df.filter("n_clusters > 0")


def exemplars(assigned: DataFrame, n: int) -> DataFrame:
    """Return ``cluster_id, kind, rank, doc_id, sq_dist``: each cluster's ``n`` nearest/farthest non-empty members."""
    members_df = assigned.filter("size(dims) > 0").select(
        "cluster_id", "doc_id", "sq_dist"
    )
    members_df = members_df.withColumn("kind", explode(lit(["nearest", "farthest"])))
    sort_key = round_for_ranking(col("sq_dist")) * expr("if(kind = 'nearest', 1, -1)")
    top_df = top_k(members_df, ["cluster_id", "kind"], [sort_key, "doc_id"], n)
    return top_df.select("cluster_id", "kind", "rank", "doc_id", "sq_dist")


def silhouettes(assigned: DataFrame, dimension: int) -> DataFrame:
    """Return ``doc_id, cluster_id, silhouette``: how much closer each vector is to its cluster than to the next best.

    Uses the mean squared distance to a cluster's other members. This equals the squared distance to its mean plus its
    variance, so no pairwise comparison is needed. The score is 0 for singleton clusters, a single cluster, or a tie.
    """
    assigned, metrics = materialize_with_metrics(
        assigned.select("doc_id", "cluster_id", "dims", "weights"),
        last=F.max("cluster_id"),
    )
    if not metrics["last"]:
        return assigned.select("doc_id", "cluster_id", lit(0.0).alias("silhouette"))
    centroids = update_centroids(
        assigned, dimension, list(range(1, metrics["last"] + 1))
    )
    is_member = {
        f"of_{cluster_id}": col("cluster_id") == cluster_id
        for cluster_id in centroids.origins
    }
    centroid_dists = {name: col("sq_dists")[idx] for idx, name in enumerate(is_member)}
    variance_aggs = {
        name: avg(when(is_member[name], centroid_dists[name])) for name in is_member
    }
    distances_df, variances = materialize_with_metrics(
        centroids.distances(assigned, "doc_id", "cluster_id"), **variance_aggs
    )
    mean_dists = {name: centroid_dists[name] + variances[name] for name in is_member}
    intra_dists = [
        when(is_member[name], try_divide(mean_dists[name] * n, lit(n - 1)))
        for name, n in zip(is_member, centroids.sizes)
    ]
    min_inter_dist = array_min(
        array(*(when(~is_member[name], mean_dists[name]) for name in is_member))
    )
    scored_df = distances_df.withColumns(
        {"a": coalesce(*intra_dists), "b": min_inter_dist}
    )
    silhouette_sql = f"if(abs(b - a) >= {EPSILON}, (b - a) / greatest(a, b), 0D)"
    return scored_df.selectExpr(
        "doc_id", "cluster_id", f"{silhouette_sql} AS silhouette"
    )


def mean_silhouettes(scored_df: DataFrame) -> DataFrame:
    """Return ``cluster_id, size, silhouette`` per cluster, plus an overall row with a null ``cluster_id``."""
    return scored_df.rollup("cluster_id").agg(
        count("*").alias("size"), avg("silhouette").alias("silhouette")
    )


def tree_report(members_df: DataFrame, vectorizer: Vectorizer) -> DataFrame:
    """Return ``path, is_leaf, size, error, terms`` for every tree node, given vectors with their leaf's ``path``."""
    nodes_df = members_df.withColumnRenamed("path", "leaf").withColumn(
        "path",
        expr(
            "explode(transform(sequence(1, length(leaf)), depth -> left(leaf, depth)))"
        ),
    )
    sizes_df = nodes_df.groupBy("path").agg(
        expr("bool_and(path = leaf) AS is_leaf"), count("*").alias("size")
    )
    by_dim = nodes_df.selectExpr("path", ENTRIES_SQL).groupBy("path", "dim")
    by_dim = by_dim.agg(
        F.sum("weight").alias("total"), expr("sum(weight * weight) AS squares")
    )
    moments_df = by_dim.groupBy("path").agg(
        F.sum("squares").alias("squares"), expr("sum(total * total) AS pull")
    )
    error = zero_if_negligible(expr("greatest(0D, squares - pull / size)")).alias(
        "error"
    )
    summary_df = sizes_df.join(moments_df, "path", "left").select(
        "path", "is_leaf", "size", error
    )
    return _with_top_terms(summary_df, nodes_df, "path", vectorizer)


def _term_totals(members_df: DataFrame, by: str) -> DataFrame:
    """Return ``<by>, term_id, n``: the total count of each term in each group."""
    counts_df = members_df.select(by, inline(arrays_zip("dims", "counts")))
    return counts_df.groupBy(by, col("dims").alias("term_id")).agg(
        F.sum("counts").alias("n")
    )


def _with_top_terms(
    groups_df: DataFrame, members_df: DataFrame, by: str, vectorizer: Vectorizer
) -> DataFrame:
    ranked_terms = sort_array(collect_list(struct("rank", "term")))["term"]
    terms_df = (
        top_terms(members_df, by, vectorizer)
        .groupBy(by)
        .agg(ranked_terms.alias("terms"))
    )
    return groups_df.join(terms_df, by, "left").withColumn(
        "terms", coalesce("terms", array())
    )
