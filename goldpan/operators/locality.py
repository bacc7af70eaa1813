"""Locality-aware partitioning of a sparse matrix's ids into balanced blocks, colocating ids with common neighbors.

An id's data, such as a vector or a list, is replicated to every block that contains one of its neighbors. With hash
partitioning, the replication factor grows with the number of blocks. To reduce it, ids are labelled by community (label
propagation: Raghavan, Albert and Kumara, Phys. Rev. E 2007), ordered by community, and split into ranges of equal
weight. Labels only affect data placement. If the data has no community structure, this is as good as hash partitioning.
"""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    shiftrightunsigned,
    xxhash64,
)

from goldpan.operators.tabular import count_by_key
from goldpan.plans.limits import MAX_GROUP_MEMBERS
from goldpan.plans.lookup import Lookup
from goldpan.plans.parallelism import memoize
from goldpan.plans.workspace import materialize

# Number of rounds in which each side of the bipartite graph adopts the most common label among its neighbors.
PROPAGATION_ROUNDS = 2

# Cumulative community weights are computed in this many buckets, to avoid a single-partition window.
RANGES_PER_COMMUNITY = 256


def detect_communities(
    entries: DataFrame, member_col: str, group_col: str
) -> dict[str, Lookup]:
    """Return the community labels of the ids in each of the two columns, for use with ``assign_balanced_blocks``.

    A member's initial label is its largest group. Oversized groups rank last, since they span many communities.
    """
    return {
        column: get_labels()
        for column, get_labels in detect_communities_lazily(
            entries, member_col, group_col
        ).items()
    }


def detect_communities_lazily(
    entries: DataFrame, member_col: str, group_col: str, size_col: str | None = None
) -> dict[str, Callable[[], Lookup]]:
    """Like ``detect_communities``, but return callables so the final round for members runs only on demand.

    If ``entries`` is materialized and already has the group sizes, pass ``size_col`` to avoid recounting them.
    """
    node_cols = [
        _node_hash(member_col).alias("member"),
        _node_hash(group_col).alias("group"),
    ]
    edges = materialize(entries.select(*node_cols))
    if size_col:
        sized_edges = entries.select(*node_cols, col(size_col).alias("size"))
    else:
        sized_edges = (
            Lookup.of(count_by_key(edges, "group"), matches="n")
            .select("group", size="n")
            .attach_to(edges, "group")
        )

    def propagate(target_col: str, source_col: str, labels: Lookup) -> Lookup:
        votes = labels.select("label", **{source_col: "node"}).attach_to(
            edges, source_col
        )
        votes = count_by_key(votes, col(target_col).alias("node"), "label")
        return _select_strongest_labels(votes.withColumn("strength", col("n")))

    strength_expr = (
        f"if(size > {MAX_GROUP_MEMBERS.of(entries.sparkSession)}, 0L, size) AS strength"
    )
    seed_labels = _select_strongest_labels(
        sized_edges.selectExpr(
            "member AS node", "group AS label", strength_expr, "1L AS n"
        )
    )
    group_labels = propagate("group", "member", seed_labels)
    for _ in range(PROPAGATION_ROUNDS - 1):
        group_labels = propagate(
            "group", "member", propagate("member", "group", group_labels)
        )
    return {
        member_col: memoize(lambda: propagate("member", "group", group_labels)),
        group_col: lambda: group_labels,
    }


def assign_balanced_blocks(
    ids: DataFrame, key: str, labels: Lookup, n_blocks: int
) -> DataFrame:
    """Add a ``block`` in ``[0, n_blocks)`` to rows with a unique ``key`` and a positive integer ``weight``.

    Blocks have roughly equal total weight. Each id is hashed to an offset within its community's range, so a large
    community spans many blocks.
    """
    labelled = ids.withColumn("node", _node_hash(key)).join(
        labels.frame.select("node", "label"), "node", "left"
    )
    labelled = materialize(labelled.withColumn("label", coalesce("label", "node")))
    ranges = labelled.groupBy("label").agg(
        F.sum("weight").alias("span"), count("*").alias("n_ids")
    )
    ranges = ranges.withColumn("stretch", col("label") % RANGES_PER_COMMUNITY)
    bucket_weights = dict(ranges.groupBy("stretch").agg(F.sum("span")).collect())
    *offsets, total_weight = accumulate(
        (bucket_weights.get(bucket, 0) for bucket in range(RANGES_PER_COMMUNITY)),
        initial=0,
    )
    bucket_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[stretch]"
    )
    ranges = ranges.withColumn(
        "stop",
        bucket_offset
        + F.sum("span").over(Window.partitionBy("stretch").orderBy("label")),
    )
    block_expr = f"CAST(least((stop - 1 - pmod(xxhash64(node), span)) / {max(1, total_weight)}L * {n_blocks}, {n_blocks - 1}) AS int)"
    return (
        Lookup.of(ranges, matches="n_ids")
        .attach_to(labelled, "label")
        .select(*ids.columns, expr(f"{block_expr} AS block"))
    )


def _node_hash(key: str) -> Column:
    """Hash an id to 32 bits. Collisions are harmless: the colliding ids just share a label."""
    return shiftrightunsigned(xxhash64(key), 32)


def _select_strongest_labels(votes: DataFrame) -> Lookup:
    """Return each ``node`` with its edge count ``n`` and highest-``strength`` ``label``. Ties go to the larger label."""
    best_label = expr(f"max(shiftleft(strength, 32) | label) & {2**32 - 1} AS label")
    return Lookup.of(
        votes.groupBy("node").agg(best_label, F.sum("n").alias("n")), matches="n"
    )
