"""Cluster centroids: nearest-centroid assignment and centroid updates.

Centroid size grows with the vocabulary. Within the broadcast limit, centroids are a dense matrix shipped to the
executors, and an iteration is a single scan with no shuffle of the vectors. Above it they are a table joined on the
dimension: one column per centroid for small k, or a sparse index of the non-zero weights for hundreds or thousands.

Vectors with a ``scope`` column are only assigned to centroids in that scope, so several fits can share the same scans.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    collect_list,
    count,
    expr,
    from_json,
    get,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from goldpan.functions.numeric import EPSILON
from goldpan.kernels.distances import (
    SCOPE_SIZE,
    SparseCentroidIndex,
    NearestCentroidFinder,
    compute_partial_sums,
)
from goldpan.operators.clustering.vectors import Vectors
from goldpan.operators.tabular import count_by_key
from goldpan.plans.limits import MAX_BROADCAST_BYTES
from goldpan.plans.lookup import Lookup
from goldpan.plans.parallelism import estimate_partitions
from goldpan.plans.workspace import materialize_with_metrics

_ZIPPED_ENTRIES_SQL = (
    "CAST(arrays_zip(dims, weights) AS array<struct<dim: bigint, weight: double>>)"
)

# SQL expression that explodes a sparse vector into ``dim, weight`` rows.
ENTRIES_SQL = f"inline({_ZIPPED_ENTRIES_SQL})"

# Spark disables whole-stage code generation for rows with more fields than this.
MAX_WEIGHT_COLUMNS = 100


@dataclass(frozen=True)
class Step:
    """Result of one iteration: updated centroids, plus the assignment's WSSE, checksum and reassignment count."""

    centroids: "Centroids"
    wsse: float
    digest: int
    n_moved: int | None = None

    def repeats(self, previous: "Step") -> bool:
        """Return whether the assignment is unchanged from ``previous``, meaning the fit has converged."""
        return (
            self.digest == previous.digest
            and self.centroids.sizes == previous.centroids.sizes
        )


class Centroids(ABC):
    """Base class for a set of centroids with 1-based cluster IDs.

    ``sizes`` holds the number of vectors each centroid was computed from. ``origins`` holds their initial IDs, which
    remain stable when empty clusters are dropped.
    """

    joins_vectors: ClassVar[bool] = False

    def __init__(
        self, dimension: int, sizes: Sequence[int], origins: Sequence[int] | None
    ):
        self.dimension = dimension
        self.sizes = list(sizes)
        self.k = len(sizes)
        self.origins = list(origins or range(1, self.k + 1))

    @staticmethod
    def from_table(
        entries: DataFrame,
        dimension: int,
        sizes: Sequence[int],
        origins: Sequence[int] | None = None,
    ) -> "Centroids":
        """Build centroids from ``cluster_id, dim, weight`` rows, choosing the representation by size."""
        spark = entries.sparkSession
        if not fits_dense(spark, len(sizes), dimension):
            centroids_cls = (
                JoinedCentroids
                if len(sizes) <= MAX_WEIGHT_COLUMNS
                else IndexedCentroids
            )
            return centroids_cls(entries, dimension, sizes, origins)
        cluster_ids, dims, weights = (
            col.to_numpy()
            for col in entries.select("cluster_id", "dim", "weight").toArrow()
        )
        matrix = np.zeros((len(sizes), dimension))
        matrix[cluster_ids - 1, dims] = weights
        return DenseCentroids(spark, matrix, sizes, origins)

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the non-zero weights as ``cluster_id, dim, weight`` rows."""

    @abstractmethod
    def assign(self, vectors: DataFrame, key: str = "doc_id") -> DataFrame:
        """Add the nearest ``cluster_id`` and its squared distance ``sq_dist``. Ties within 1e-9 go to the lowest ID."""

    @abstractmethod
    def distances(self, vectors: DataFrame, *keys: str) -> DataFrame:
        """Return each vector's identifying ``keys`` and ``sq_dists``, its squared distances to all centroids."""

    def labels(self, vectors: DataFrame, key: str = "doc_id") -> DataFrame:
        """Return only the ``key, cluster_id, sq_dist`` columns of the assignment."""
        return self.assign(vectors, key).select(key, "cluster_id", "sq_dist")

    def step(self, vectors: Vectors, previous: "Centroids | None" = None) -> Step:
        """Run one Lloyd iteration: assign vectors, recompute the cluster means and drop empty clusters.

        ``n_moved`` is only computed when the ``previous`` iteration's centroids are given.
        """
        labels = self.labels(vectors.frame).withColumn(
            "has", lookup_by_cluster(self.origins)
        )
        aggs = {"wsse": F.sum("sq_dist"), "digest": bit_xor(xxhash64("doc_id", "has"))}
        if previous is not None:
            prev_df = previous.labels(vectors.frame).select(
                "doc_id", lookup_by_cluster(previous.origins).alias("had")
            )
            labels, aggs["n_moved"] = labels.join(prev_df, "doc_id"), expr(
                "count_if(had <> has)"
            )
        labels, metrics = materialize_with_metrics(labels, **aggs)
        return Step(
            update_centroids(
                vectors.frame.join(labels, "doc_id"), self.dimension, self.origins
            ),
            **metrics,
        )

    def pooled_with(self, other: "Centroids") -> "Centroids":
        """Return the size-weighted mean of each centroid and the centroid in ``other`` with the same origin ID."""
        other_indices, sizes = self._pooled_sizes(other)

        def weighted_entries(centroids: Centroids, indices: Sequence[int]) -> DataFrame:
            new_id = lookup_by_cluster([idx + 1 for idx in indices], "int")
            ratio = lookup_by_cluster(
                [n / sizes[idx] for idx, n in zip(indices, centroids.sizes)], "double"
            )
            return centroids.table().select(
                new_id.alias("cluster_id"),
                "dim",
                (F.col("weight") * ratio).alias("weight"),
            )

        entries = (
            weighted_entries(self, range(self.k))
            .union(weighted_entries(other, other_indices))
            .groupBy("cluster_id", "dim")
        )
        return Centroids.from_table(
            entries.agg(F.sum("weight").alias("weight")),
            self.dimension,
            sizes,
            self.origins,
        )

    def merged(self, group_ids: Sequence[int]) -> "Centroids":
        """Merge centroids into size-weighted group means. ``group_ids`` has one ID per centroid, contiguous from 0."""
        ratios, sizes, origins = self._merged_shape(group_ids)
        merged_id = lookup_by_cluster(
            [group_id + 1 for group_id in group_ids], "int"
        ).alias("merged_id")
        weight = F.sum(F.col("weight") * lookup_by_cluster(ratios, "double"))
        entries = (
            self.table()
            .groupBy(merged_id, "dim")
            .agg(weight)
            .toDF("cluster_id", "dim", "weight")
        )
        return Centroids.from_table(entries, self.dimension, sizes, origins)

    def inner_products(self) -> np.ndarray:
        """Return the Gram matrix of pairwise centroid dot products."""
        pairs = (
            self.table()
            .toDF("a", "dim", "left")
            .join(self.table().toDF("b", "dim", "right"), "dim")
        )
        gram = np.zeros((self.k, self.k))
        sums = (
            pairs.groupBy("a", "b").agg(F.sum(F.col("left") * F.col("right"))).toArrow()
        )
        left_ids, right_ids, dot_products = (column.to_numpy() for column in sums)
        gram[left_ids - 1, right_ids - 1] = dot_products
        return gram

    def _merged_shape(
        self, group_ids: Sequence[int]
    ) -> tuple[list[float], list[int], list[int]]:
        """Return each centroid's fraction of its group's members, and each group's size and first origin ID."""
        sizes = np.bincount(group_ids, self.sizes).astype(int).tolist()
        ratios = [
            size / sizes[group_id] for size, group_id in zip(self.sizes, group_ids)
        ]
        return (
            ratios,
            sizes,
            [
                self.origins[first_idx]
                for first_idx in np.unique(group_ids, return_index=True)[1]
            ],
        )

    def _pooled_sizes(self, other: "Centroids") -> tuple[list[int], list[int]]:
        """Return the 0-based index in this set of each centroid in ``other``, and the combined cluster sizes."""
        other_sizes = dict(zip(other.origins, other.sizes))
        sizes = [
            n + other_sizes.get(origin, 0)
            for origin, n in zip(self.origins, self.sizes)
        ]
        return [self.origins.index(origin) for origin in other.origins], sizes


def array_literal(values: Sequence[float | str], element_type: str) -> Column:
    """Build an array column from one JSON string, because a list literal is sent to the JVM element by element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def lookup_by_cluster(
    values: Sequence[float | str], element_type: str = "bigint"
) -> Column:
    """Return the element of ``values`` at each row's 1-based ``cluster_id``."""
    return get(array_literal(values, element_type), F.col("cluster_id") - 1)


def _scope_column(vectors: DataFrame) -> Column:
    return F.col("scope") if "scope" in vectors.columns else lit(0).alias("scope")


def _dimension_usage(entries: DataFrame, sizes: Sequence[int]) -> Column:
    """Return an aggregate for the number of vectors using a dimension, or a proxy if there is no ``uses`` column."""
    return F.sum(
        "uses"
        if "uses" in entries.columns
        else F.abs("weight") * lookup_by_cluster(sizes)
    ).alias("uses")


def fits_dense(spark: SparkSession, k: int, dimension: int) -> bool:
    return 8 * k * dimension <= MAX_BROADCAST_BYTES.of(spark)


def update_centroids(
    assigned_df: DataFrame, dimension: int, origins: Sequence[int] | None = None
) -> Centroids:
    """Compute the mean vector of each non-empty cluster, renumbering clusters from 1 in their existing order."""
    counts = sorted(count_by_key(assigned_df, "cluster_id").collect())
    cluster_ids = [row.cluster_id for row in counts]
    sizes = [row.n for row in counts]
    sums = assigned_df.selectExpr("cluster_id", ENTRIES_SQL).groupBy(
        "cluster_id", "dim"
    )
    sums = sums.agg(F.sum("weight").alias("total"), count("*").alias("uses"))
    new_id = lookup_by_cluster(
        np.cumsum(np.bincount([0, *cluster_ids])[1:]).tolist(), "int"
    )
    means = sums.withColumn("cluster_id", new_id).withColumn(
        "weight", F.col("total") / lookup_by_cluster(sizes)
    )
    return Centroids.from_table(
        means,
        dimension,
        sizes,
        origins and [origins[old_id - 1] for old_id in cluster_ids],
    )


class DenseCentroids(Centroids):
    """Centroids stored as a dense matrix that fits the broadcast limit and is shipped in task closures."""

    def __init__(
        self,
        spark: SparkSession,
        matrix: np.ndarray,
        sizes: Sequence[int],
        origins: Sequence[int] | None = None,
    ):
        super().__init__(matrix.shape[1], sizes, origins)
        self._spark, self.matrix = spark, matrix
        self._nearest = NearestCentroidFinder(matrix, self.origins, EPSILON)

    def table(self) -> DataFrame:
        row_idx, dims = np.nonzero(self.matrix)
        entries = {
            "cluster_id": (row_idx + 1).astype(np.int32),
            "dim": dims,
            "weight": self.matrix[row_idx, dims],
        }
        # Send a single row of arrays, because Spark processes a local relation row by row.
        packed_df = self._spark.createDataFrame(
            pa.table({name: [values] for name, values in entries.items()})
        )
        return packed_df.selectExpr("inline(arrays_zip(cluster_id, dim, weight))")

    def assign(self, vectors: DataFrame, key: str = "doc_id") -> DataFrame:
        finder = self._nearest

        @arrow_udf("cluster_id int, sq_dist double")
        def find_nearest(
            dims: pa.Array, weights: pa.Array, scopes: pa.Array
        ) -> pa.Array:
            return finder.assign(dims, weights, scopes)

        assigned_df = vectors.withColumn(
            "nearest", find_nearest("dims", "weights", _scope_column(vectors))
        )
        return assigned_df.select(*vectors.columns, "nearest.*")

    def distances(self, vectors: DataFrame, *keys: str) -> DataFrame:
        finder = self._nearest
        distances_udf = arrow_udf(
            lambda dims, weights: finder.distances(dims, weights), "array<double>"
        )
        return vectors.select(*keys, distances_udf("dims", "weights").alias("sq_dists"))

    def step(self, vectors: Vectors, previous: Centroids | None = None) -> Step:
        if previous is not None and previous.joins_vectors:
            return super().step(vectors, previous)
        finder = self._nearest
        prev_finder = previous and previous._nearest
        hashed_df = vectors.frame.select(
            xxhash64("doc_id").alias("tag"),
            "dims",
            "weights",
            _scope_column(vectors.frame),
        )
        partial_sums = hashed_df.mapInArrow(
            lambda batches: compute_partial_sums(batches, finder, prev_finder),
            "slot bigint, total double",
        )
        num_slots = self.matrix.size + self.k + 3
        # Aggregate the partial sums with a shuffle before collecting, unless their worst-case size fits the limit.
        if 16 * num_slots * vectors.partitions > MAX_BROADCAST_BYTES.of(self._spark):
            partial_sums = partial_sums.groupBy("slot").sum("total")
        slots, values = (column.to_numpy() for column in partial_sums.toArrow())
        totals = np.bincount(slots, values, num_slots)
        sums, sizes, (wsse, digest, n_moved) = np.split(totals, [self.matrix.size, -3])

        non_empty = np.flatnonzero(sizes)
        means = sums.reshape(self.matrix.shape)[non_empty] / sizes[non_empty, None]
        updated = DenseCentroids(
            self._spark,
            means,
            sizes[non_empty].astype(int).tolist(),
            [self.origins[i] for i in non_empty],
        )
        return Step(updated, float(wsse), int(digest), previous and int(n_moved))

    def pooled_with(self, other: Centroids) -> Centroids:
        if not isinstance(other, DenseCentroids):
            return super().pooled_with(other)
        other_indices, sizes = self._pooled_sizes(other)
        sums = self.matrix * np.c_[self.sizes]
        sums[other_indices] += other.matrix * np.c_[other.sizes]
        return DenseCentroids(self._spark, sums / np.c_[sizes], sizes, self.origins)

    def merged(self, group_ids: Sequence[int]) -> Centroids:
        ratios, sizes, origins = self._merged_shape(group_ids)
        means = np.zeros((len(sizes), self.dimension))
        np.add.at(means, group_ids, self.matrix * np.c_[ratios])
        return DenseCentroids(self._spark, means, sizes, origins)

    def inner_products(self) -> np.ndarray:
        return self.matrix @ self.matrix.T


class JoinedCentroids(Centroids):
    """Centroids of any dimensionality, stored as one row per dimension with a weight column per centroid.

    The most frequent dimensions are still broadcast, up to the limit. They account for most vector entries and all
    of the join skew, so only the long tail is shuffled.
    """

    joins_vectors = True

    def __init__(
        self,
        entries: DataFrame,
        dimension: int,
        sizes: Sequence[int],
        origins: Sequence[int] | None,
    ):
        super().__init__(dimension, sizes, origins)
        self._columns = [f"centre_{cluster_id}" for cluster_id in range(1, self.k + 1)]
        weights = [
            expr(f"sum(if(cluster_id = {n}, weight, 0D)) AS centre_{n}")
            for n in range(1, self.k + 1)
        ]
        sq_norms = {column: F.sum(F.pow(column, 2)) for column in self._columns}
        pivoted_df = entries.groupBy("dim").agg(
            _dimension_usage(entries, sizes), *weights
        )
        self._weights = Lookup.of(pivoted_df, uses=F.sum("uses"), **sq_norms)

    def table(self) -> DataFrame:
        weights = self._weights.frame.select(
            "dim", posexplode(array(*self._columns)).alias("place", "weight")
        )
        return weights.filter("weight <> 0").selectExpr(
            "place + 1 AS cluster_id", "dim", "weight"
        )

    def assign(self, vectors: DataFrame, key: str = "doc_id") -> DataFrame:
        return vectors.join(self.labels(vectors, key), key).select(
            *vectors.columns, "cluster_id", "sq_dist"
        )

    def labels(self, vectors: DataFrame, key: str = "doc_id") -> DataFrame:
        scored_df = self._norm_and_excess(
            vectors.withColumn("scope", _scope_column(vectors)), key, "scope"
        )
        in_scope = [
            when(F.col("scope") == origin // SCOPE_SIZE, F.col("excess")[idx])
            for idx, origin in enumerate(self.origins)
        ]
        scored_df = scored_df.withColumn("excess", array(*in_scope))
        argmin_sql = f"array_position(transform(excess, e -> e <= array_min(excess) + {EPSILON}), true)"
        distance_sql = "norm + element_at(excess, cluster_id)"
        return scored_df.withColumn(
            "cluster_id", expr(argmin_sql).cast("int")
        ).selectExpr(
            key,
            "cluster_id",
            f"if({distance_sql} < {EPSILON}, 0D, {distance_sql}) AS sq_dist",
        )

    def distances(self, vectors: DataFrame, *keys: str) -> DataFrame:
        return self._norm_and_excess(vectors, *keys).selectExpr(
            *keys, "transform(excess, e -> norm + e) AS sq_dists"
        )

    def _norm_and_excess(self, vectors: DataFrame, *keys: str) -> DataFrame:
        entries = self._with_weights(
            vectors.selectExpr(*keys, f"inline_outer({_ZIPPED_ENTRIES_SQL})")
        )
        sq_norms = self._weights.totals
        excess = [
            expr(f"{sq_norms[c] or 0}D - 2 * coalesce(sum(weight * {c}), 0D)")
            for c in self._columns
        ]
        vector_sq_norm = expr("coalesce(sum(weight * weight), 0D) AS norm")
        return entries.groupBy(*keys).agg(
            vector_sq_norm, array(*excess).alias("excess")
        )

    @cached_property
    def _most_used(self) -> Lookup:
        """The most frequent dimensions. At most ``max_rows`` can each exceed ``1 / max_rows`` of total usage."""
        max_rows = max(
            1,
            MAX_BROADCAST_BYTES.of(self._weights.frame.sparkSession)
            // (8 * self.k + 32),
        )
        return Lookup.of(
            self._weights.frame.filter(
                F.col("uses") > self._weights.totals["uses"] / max_rows
            )
        )

    def _with_weights(self, entries: DataFrame) -> DataFrame:
        if self._weights.is_small:
            return self._weights.attach_to(entries, "dim", "left")
        tail_df = self._most_used.attach_to(entries, "dim", "anti")
        return self._most_used.attach_to(entries, "dim").union(
            self._weights.attach_to(tail_df, "dim", "left")
        )


class IndexedCentroids(Centroids):
    """Many centroids of any dimensionality, stored as non-zero weights only, since most of them are sparse.

    The dimensions with the highest usage per stored weight are broadcast in a ``SparseCentroidIndex``, up to the limit.
    The remaining dimensions are joined, which produces a row only where a vector and a centroid share a dimension.
    """

    joins_vectors = True

    def __init__(
        self,
        entries: DataFrame,
        dimension: int,
        sizes: Sequence[int],
        origins: Sequence[int] | None,
    ):
        super().__init__(dimension, sizes, origins)
        spark = entries.sparkSession
        usage = _dimension_usage(entries, sizes)
        entries, metrics = materialize_with_metrics(
            entries.filter("weight <> 0"), rows=count("*"), uses=usage
        )
        self._entries = self._head = entries.select("cluster_id", "dim", "weight")
        self._tail = None
        max_entries = MAX_BROADCAST_BYTES.of(spark) // SparseCentroidIndex.ENTRY_BYTES
        if metrics["rows"] > max_entries:
            # At most ``max_entries`` weights can each account for more than ``1 / max_entries`` of total usage.
            dim_stats = entries.groupBy("dim").agg(usage, count("*").alias("n"))
            head_dims = Lookup.of(
                dim_stats.filter(
                    F.col("uses") / F.col("n") * max_entries > metrics["uses"]
                ).select("dim")
            )
            self._head, tail_df = (
                head_dims.attach_to(self._entries, "dim", how)
                for how in ("semi", "anti")
            )
            self._tail = head_dims, tail_df.selectExpr(
                "dim", "cluster_id - 1 AS place", "weight AS centre"
            )
        sq_norms = np.zeros(self.k)
        for cluster_id, sq_norm in (
            self._entries.groupBy("cluster_id").agg(F.sum(F.pow("weight", 2))).collect()
        ):
            sq_norms[cluster_id - 1] = sq_norm
        index = SparseCentroidIndex(
            self._head.select(self._entries.columns).toArrow(),
            sq_norms,
            self.origins,
            EPSILON,
        )
        self._index = spark.sparkContext.broadcast(index)

    def table(self) -> DataFrame:
        return self._entries

    def assign(self, vectors: DataFrame, key: str = "doc_id") -> DataFrame:
        index = self._index

        @arrow_udf("cluster_id int, sq_dist double")
        def find_nearest(
            dims: pa.Array, weights: pa.Array, tail_dots: pa.Array, scopes: pa.Array
        ) -> pa.Array:
            return index.value.assign(dims, weights, tail_dots, scopes)

        with_tail_df = self._with_rest(
            vectors, vectors.selectExpr(key, ENTRIES_SQL), [key]
        )
        assigned_df = with_tail_df.withColumn(
            "nearest", find_nearest("dims", "weights", "_rest", _scope_column(vectors))
        )
        return assigned_df.select(*vectors.columns, "nearest.*")

    def distances(self, vectors: DataFrame, *keys: str) -> DataFrame:
        with_tail_df = self._with_rest(
            vectors, vectors.selectExpr(*keys, ENTRIES_SQL), keys
        )
        return with_tail_df.select(
            *keys,
            self._to_every_centre(SparseCentroidIndex.distances).alias("sq_dists"),
        )

    def inner_products(self) -> np.ndarray:
        """Query the index with each centroid as a vector. Its indexed entries are bounded, so they fit in one row."""
        partitions = estimate_partitions(self._entries.sparkSession, self.k**2)
        head_df = self._head.groupBy("cluster_id").agg(
            collect_list(struct("dim", "weight")).alias("entries")
        )
        ids_df = self._entries.sparkSession.range(1, self.k + 1).selectExpr(
            "CAST(id AS int) AS cluster_id"
        )
        centroids_df = self._with_rest(
            ids_df.join(head_df, "cluster_id", "left"), self._entries, ["cluster_id"]
        )
        centroids_df = centroids_df.repartition(partitions, "cluster_id")
        centroids_df = centroids_df.selectExpr(
            "cluster_id", "_rest", "entries.dim AS dims", "entries.weight AS weights"
        )
        products_df = centroids_df.select(
            "cluster_id", self._to_every_centre(SparseCentroidIndex.products)
        )
        gram = np.zeros((self.k, self.k))
        for cluster_ids, dot_products in (
            batch.columns for batch in products_df.toArrow().to_batches()
        ):
            gram[cluster_ids.to_numpy() - 1] = (
                dot_products.flatten().to_numpy().reshape(-1, self.k)
            )
        return gram

    def _with_rest(
        self, vectors: DataFrame, entries: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Add ``_rest``: per-centroid dot products of a vector's ``entries`` over the dimensions not in the index."""
        if self._tail is None:
            return vectors.withColumn(
                "_rest", expr("CAST(array() AS array<struct<place: int, dot: double>>)")
            )
        head_dims, tail_df = self._tail
        matched_df = head_dims.attach_to(entries, "dim", "anti").join(tail_df, "dim")
        dots_df = matched_df.groupBy(*keys, "place").agg(
            expr("sum(weight * centre) AS dot")
        )
        tail_dots_df = dots_df.groupBy(*keys).agg(
            collect_list(struct("place", "dot")).alias("_rest")
        )
        return vectors.join(tail_dots_df, list(keys), "left")

    def _to_every_centre(self, metric_fn: Callable[..., Iterator[pa.Array]]) -> Column:
        index = self._index

        def apply_metric(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            return (
                chunk for batch in batches for chunk in metric_fn(index.value, *batch)
            )

        return arrow_udf(apply_metric, "array<double>")("dims", "weights", "_rest")
