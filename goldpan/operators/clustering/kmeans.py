"""Fitting centres: Lloyd's iterations from repeatable seeds, k-means with spread-out seeds, and top-down splitting."""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import reduce
from itertools import count, repeat
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from goldpan.kernels.distances import SCOPE_SIZE
from goldpan.operators.clustering.centroids import (
    ENTRIES_SQL,
    Centroids,
    Step,
    array_literal,
    lookup_by_cluster,
    update_centroids,
)
from goldpan.operators.clustering.merging import ward_groups
from goldpan.operators.clustering.vectors import Vectors
from goldpan.plans.ranking import top_k
from goldpan.plans.workspace import materialize_with_metrics

DEFAULT_SEED = 42

# A fit from spread-out seeds ends once an iteration lowers the error by less than this share.
FIT_TOLERANCE = 1e-4


class SeedingConfig(NamedTuple):
    """How starting centres are found: drawn documents grow into small clusters, which are then merged.

    Each turn draws ``per_centre`` documents per wanted centre: the first turn evenly, at least ``remote_turns`` more
    by distance. The clusters then grow for some of the fit's ``iterations``.
    """

    per_centre: int
    remote_turns: int
    iterations: int


# A flat fit must find even the small topics at once. A split only needs one good cut, and later ones find the rest.
FLAT_SEEDING = SeedingConfig(3, 1, 4)
SPLIT_SEEDING = SeedingConfig(5, 0, 2)


def validate_kmeans_params(k: int = 1, iterations: int = 0) -> None:
    if k < 1:
        raise ValueError(f"Need at least one cluster, got {k}")
    if iterations < 0:
        raise ValueError(
            f"The number of iterations cannot be negative, got {iterations}"
        )


def select_seed_documents(
    documents: DataFrame, k: int, seed: int = DEFAULT_SEED
) -> list[int]:
    """The ``k`` ids with the lowest MD5 of ``<seed>:<doc_id>``: a random choice that any system can repeat."""
    validate_kmeans_params(k)
    lowest = (
        documents.select("doc_id")
        .orderBy(expr(f"md5(concat('{seed}:', doc_id))"), "doc_id")
        .limit(k)
    )
    return [row.doc_id for row in lowest.collect()]


def with_seed_cluster_ids(documents: DataFrame, doc_ids: Sequence[int]) -> DataFrame:
    """The rows of the given documents, with their place in that list as ``cluster_id``."""
    number = array_position(array_literal(doc_ids, "bigint"), col("doc_id")).cast("int")
    return documents.withColumn("cluster_id", number).filter("cluster_id > 0")


def init_centroids(
    vectors: Vectors, doc_ids: Sequence[int], origins: Sequence[int] | None = None
) -> Centroids:
    """The given documents as centres, in that order."""
    entries = with_seed_cluster_ids(vectors.frame, doc_ids).selectExpr(
        "cluster_id", ENTRIES_SQL
    )
    return Centroids.from_table(entries, vectors.dimension, [1] * len(doc_ids), origins)


def refine_centroids(
    vectors: Vectors, centroids: Centroids, iterations: int, tolerance: float = 0.0
) -> Centroids:
    """The centres after that many of Lloyd's iterations, or once the error falls by less than the share ``tolerance``.

    The iterations that are left once nothing moves would change nothing.
    """
    validate_kmeans_params(iterations=iterations)
    step = None
    with vectors.cached(centroids.joins_vectors) as cached:
        for _ in range(iterations if vectors.rows else 0):
            earlier, step = step, centroids.step(cached)
            centroids = step.centroids
            if earlier and (
                step.repeats(earlier)
                or abs(earlier.wsse - step.wsse) < tolerance * step.wsse
            ):
                break
    return centroids


def iterate_lloyd_steps(
    vectors: Vectors, centroids: Centroids, before: Centroids | None = None
) -> Iterator[Step]:
    """Lloyd's iterations without end, each with its ``n_moved``. With no iteration ``before``, all vectors move."""
    step = Step(centroids, wsse=0.0, digest=0, n_moved=vectors.rows)
    while step.n_moved:
        step = centroids.step(vectors, before)
        if before is None:
            step = replace(step, n_moved=vectors.rows)
        before, centroids = centroids, step.centroids
        yield step
    yield from repeat(step)


def kmeans_lloyd(
    vectors: Vectors, k: int, iterations: int, seed: int = DEFAULT_SEED
) -> Centroids:
    """Lloyd's algorithm from ``k`` seed documents."""
    return refine_centroids(
        vectors,
        init_centroids(vectors, select_seed_documents(vectors.frame, k, seed)),
        iterations,
    )


def kmeans_parallel(
    vectors: Vectors, k: int, iterations: int, seed: int = DEFAULT_SEED
) -> Centroids:
    """K-means from well-spread seeds. There are fewer than ``k`` centres only with fewer distinct vectors.

    As in k-means|| (Bahmani et al., VLDB 2012), more seeds are drawn than needed, some with a chance in proportion to
    their squared distance from earlier ones, and their clusters are then merged down to ``k``. Every draw is a hash of
    the seed and the ``doc_id``, so the result depends neither on the partitioning nor on the cluster.
    """
    validate_kmeans_params(k, iterations)
    if not vectors.rows:
        return init_centroids(vectors, [])
    scoped = replace(vectors, frame=vectors.frame.withColumn("scope", lit(0)))
    return _fit_scopes(scoped, k, iterations, seed, FLAT_SEEDING)


def bisect(
    vectors: Vectors, k: int, iterations: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split clusters in two by k-means until there are ``k`` or none splits.

    Returns all vectors with the ``path`` of their leaf, which is 'r' and then '0' or '1' for each split, and its place
    as ``cluster_id``. The leaf with the largest error is split next, in the same scans as any with over half of that.
    A split stores only the vectors that it moves, and reads only the tables that hold them.
    """
    validate_kmeans_params(k, iterations)
    tables = {0: vectors.frame.withColumn("leaf", lit(0))}
    paths = {0: "r"}
    # The errors of the leaves that may still split. The root has no rival, so its own does not matter.
    errors = {0: 1.0} if vectors.rows else {}
    while errors and len(paths) < k:
        worst = sorted(errors, key=lambda leaf: (-round(errors[leaf], 9), paths[leaf]))[
            : k - len(paths)
        ]
        chosen = [leaf for leaf in worst if errors[leaf] > errors[worst[0]] / 2]
        members = _select_leaf_vectors(chosen, tables).coalesce(vectors.partitions)
        moved, parts = _split_leaves(
            replace(vectors, frame=members), chosen, max(paths), iterations, seed
        )
        for leaf in chosen:
            path = paths.pop(leaf)
            del errors[leaf], tables[leaf]
            has_split = len(parts[leaf]) > 1
            for side, (part, error) in enumerate(parts[leaf].items()):
                tables[part], paths[part] = moved, (
                    f"{path}{side}" if has_split else path
                )
                if has_split and error > 0:
                    errors[part] = error
    leaves = sorted(paths, key=paths.get)
    members = _select_leaf_vectors(leaves, tables).coalesce(vectors.partitions)
    members = members.withColumn(
        "cluster_id", array_position(lit(leaves), col("leaf")).cast("int")
    )
    return members.withColumn(
        "path", lookup_by_cluster(sorted(paths.values()), "string")
    ).drop("leaf")


def kmeans_bisecting(
    vectors: Vectors, k: int, iterations: int, seed: int = DEFAULT_SEED
) -> Centroids:
    """The means of the leaves of ``bisect``."""
    return update_centroids(bisect(vectors, k, iterations, seed), vectors.dimension)


def _select_leaf_vectors(
    leaves: Sequence[int], tables: dict[int, DataFrame]
) -> DataFrame:
    """The vectors of some leaves, given the table that holds each. A table with several of them is read once."""
    holders = {id(tables[leaf]): tables[leaf] for leaf in leaves}
    return reduce(DataFrame.union, holders.values()).filter(col("leaf").isin(leaves))


def _split_leaves(
    vectors: Vectors, leaves: Sequence[int], last_leaf: int, iterations: int, seed: int
) -> tuple[DataFrame, dict[int, dict[int, float]]]:
    """Move the ``vectors`` of ``leaves`` to new ones after ``last_leaf``. Also returns the errors of their parts."""
    scoped = vectors.frame.withColumnRenamed("leaf", "scope")
    centroids = _fit_scopes(
        replace(vectors, frame=scoped), 2, iterations, seed, SPLIT_SEEDING
    )
    parents = {
        leaf: origin // SCOPE_SIZE
        for leaf, origin in enumerate(centroids.origins, last_leaf + 1)
    }
    assigned = centroids.assign(scoped).withColumn(
        "leaf", last_leaf + col("cluster_id")
    )
    sums = {
        f"error_{leaf}": expr(f"sum(if(leaf = {leaf}, sq_dist, NULL))")
        for leaf in parents
    }
    members, errors = materialize_with_metrics(assigned, **sums)
    parts = {leaf: {} for leaf in leaves}
    for leaf, parent in parents.items():
        if (error := errors[f"error_{leaf}"]) is not None:
            parts[parent][leaf] = error
    return members.select(vectors.frame.columns), parts


def _fit_scopes(
    vectors: Vectors, k: int, iterations: int, seed: int, seeding: SeedingConfig
) -> Centroids:
    """Up to ``k`` centres for the vectors of each ``scope``, all fitted in the same scans."""
    seeds, drawn = {}, _sample_weighted(
        vectors.frame, seeding.per_centre * k, lit(1.0), seed, 0
    )
    # Equal vectors may be drawn together, so this goes on while a scope has too few centres and any vector is left.
    for turn in count(1):
        seeds |= drawn
        centres = init_centroids(vectors, list(seeds.values()), list(seeds))
        if turn > seeding.remote_turns:
            clusters = centres.step(vectors).centroids
            sizes = Counter(origin // SCOPE_SIZE for origin in clusters.origins)
            if all(sizes[origin // SCOPE_SIZE] >= k for origin in drawn):
                break
        remote = centres.assign(vectors.frame).filter("sq_dist > 0")
        drawn = _sample_weighted(
            remote, seeding.per_centre * k, col("sq_dist"), seed, turn
        )
    for _ in range(min(seeding.iterations, iterations) - 1):
        clusters = clusters.step(vectors).centroids
    centroids = clusters.merged(_merge_clusters(clusters, k))
    return refine_centroids(
        vectors, centroids, max(0, iterations - seeding.iterations), FIT_TOLERANCE
    )


def _sample_weighted(
    candidates: DataFrame, n: int, weight: Column, seed: int, turn: int
) -> dict[int, int]:
    """By a new origin, ``n`` documents of each scope, drawn in proportion to ``weight`` by a race of hashed times."""
    uniform = (
        shiftrightunsigned(xxhash64("doc_id", lit(seed), lit(turn)), 11) + 1
    ) / 2**53
    times = candidates.select("scope", "doc_id", (-log(uniform) / weight).alias("time"))
    winners = (
        top_k(times, ["scope"], ["time", "doc_id"], n)
        .select("scope", "rank", "doc_id")
        .collect()
    )
    return {
        scope * SCOPE_SIZE + turn * n + rank: doc_id
        for scope, rank, doc_id in sorted(winners)
    }


def _merge_clusters(clusters: Centroids, k: int) -> list[int]:
    """For each cluster, its group from 0 after merging those that add least error until no scope has over ``k``."""
    products = clusters.inner_products()
    sizes = np.array(clusters.sizes)
    scopes = np.array(clusters.origins) // SCOPE_SIZE
    groups = np.arange(clusters.k)
    for own in (np.flatnonzero(scopes == scope) for scope in np.unique(scopes)):
        among = products if len(own) == clusters.k else products[np.ix_(own, own)]
        groups[own] = own[ward_groups(among, sizes[own], k)]
    return np.unique(groups, return_inverse=True)[1].tolist()
