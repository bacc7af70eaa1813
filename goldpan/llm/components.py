"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from goldpan.plans.workspace import materialize_with_metrics

# Salt buckets per node. The join key is skewed because all edges of a component eventually point to its root.
NUM_SALTS = 4096


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every non-root node, given edges with integer endpoints ``a`` and ``b``.

    The root is the smallest node of its component. An iteration never adds edges and reads only one minimum per node,
    so no task has to hold a node's adjacency list. Even a path graph converges in roughly O(log n) iterations.
    """
    edges = input_edges.filter("a <> b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    previous_metrics = None
    while True:
        # Iterations only merge edges or lower their endpoints, so an unchanged count and sum imply convergence.
        endpoint_sum = F.sum(col("node").cast("decimal(38)") + col("root"))
        edges, metrics = materialize_with_metrics(
            edges.distinct(), edges=count("*"), ends=endpoint_sum
        )
        if metrics == previous_metrics or not metrics["edges"]:
            return edges
        edges = _small_star(_large_star(edges))
        previous_metrics = metrics


def with_min_neighbor(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``: the minimum neighbour of each edge's ``endpoint_col``, or null if it has no smaller neighbour.

    The minimum is replicated only to the salts that occur in a node's edges, so low-degree nodes do not fan out.
    """
    min_neighbors = (
        edges.groupBy("node").agg(F.min("root")).toDF(endpoint_col, "lowest")
    )
    salted_edges = edges.withColumn(
        "salt", pmod(xxhash64("node", "root"), lit(NUM_SALTS))
    )
    salted_minimums = (
        salted_edges.select(endpoint_col, "salt")
        .distinct()
        .join(min_neighbors, endpoint_col)
    )
    return salted_edges.join(salted_minimums, [endpoint_col, "salt"], "left").select(
        "node", "root", "lowest"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    return with_min_neighbor(edges, "root").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return with_min_neighbor(edges, "node").select(
        node.alias("node"), col("lowest").alias("root")
    )
