"""Compute overlaps for given member pairs by intersecting their sorted group lists in tiles of pairs.

Pairs are never exploded to one row per group. A long list is hash-partitioned into slices, as are its partners' lists,
so a pair is compared only in the slices that its shorter list occupies. A tile takes a bounded chunk of a slice's pairs
and receives each list once. This avoids task skew from members with very many groups or very many pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from goldpan.kernels.intersections import intersect
from goldpan.plans.limits import MAX_GROUP_MEMBERS
from goldpan.plans.lookup import Lookup
from goldpan.plans.parallelism import in_tiles, estimate_partitions
from goldpan.plans.workspace import materialize_with_metrics

# Slice counts are powers of this base, so that each list is partitioned in only a few different ways.
SLICE_STEP = 4


def compute_intersections(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Return ``a, b, n_common, dot`` for each distinct ``a, b`` in ``pairs`` that shares a group in ``cells``.

    ``cells`` has columns ``group, member, value``. Both inputs are read several times, so they should be materialized.
    """
    partial_sums = compute_tile_sums(pairs, cells)
    return partial_sums.groupBy("a", "b").agg(
        F.sum("n_common").alias("n_common"), F.sum("dot").alias("dot")
    )


def compute_tile_sums(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Return partial ``a, b, n_common, dot`` sums per pair and slice, left in the partition that computed them."""
    spark = pairs.sparkSession
    pairs = pairs.select("a", "b")
    cells = cells.select("group", "member", "value")
    oriented_pairs = _orient_pairs_by_degree(pairs, cells)
    lists = _build_sliced_lists(oriented_pairs, cells)
    lesser_lists = lists.select(
        "slices", "slice", lesser="member", lesser_list="list", lookups="length"
    )
    greater_lists = lists.select(
        "slices", "slice", "length", "uses", greater="member", greater_list="list"
    )
    matched_slices = greater_lists.attach_to(
        lesser_lists.attach_to(oriented_pairs, ["lesser", "slices"]),
        ["greater", "slices", "slice"],
    )

    chunk_size = max(1, MAX_GROUP_MEMBERS.of(spark) // 4)
    list_pairs = matched_slices.selectExpr(
        "if(is_swapped, greater_list, lesser_list) AS a_list",
        "if(is_swapped, lesser_list, greater_list) AS b_list",
        f"hash(greater_list, pmod(xxhash64(lesser_list), ceil(uses / {chunk_size}))) AS piece",
        f"lookups + length / least(uses, {chunk_size}) AS entries",
    )
    list_pairs, metrics = materialize_with_metrics(list_pairs, entries=F.sum("entries"))
    num_tiles = estimate_partitions(spark, metrics["entries"] or 0)
    list_pairs = list_pairs.selectExpr(
        "a_list", "b_list", f"pmod(piece, {num_tiles}) AS tile"
    )
    tile_assignments = list_pairs.selectExpr(
        "explode(array(a_list, b_list)) AS list", "tile"
    ).distinct()
    tile_lists = lists.select("list", "member", "groups", "values").attach_to(
        tile_assignments, "list"
    )
    schema = pairs.selectExpr("a", "b", "0L AS n_common", "0D AS dot").schema
    return in_tiles(list_pairs, tile_lists, ["tile"], num_tiles, intersect, schema)


def _orient_pairs_by_degree(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Order each pair by degree into ``lesser`` and ``greater``, and add the number of ``slices`` the latter needs."""
    endpoints = pairs.selectExpr("explode(array(a, b)) AS member", "false AS is_cell")
    counts = endpoints.union(cells.selectExpr("member", "true")).groupBy("member")
    counts = counts.agg(
        expr("count_if(is_cell) AS degree"), expr("count_if(NOT is_cell) AS n_pairs")
    )
    degrees = Lookup.of(counts.filter("degree > 0 AND n_pairs > 0"), matches="n_pairs")
    for side in ("a", "b"):
        pairs = degrees.select(
            **{side: "member", f"degree_{side}": "degree"}
        ).attach_to(pairs, side)
    min_slices = f"ceil(greatest(degree_a, degree_b) / {MAX_GROUP_MEMBERS.of(pairs.sparkSession)})"
    return pairs.withColumn("is_swapped", expr("degree_a > degree_b")).selectExpr(
        "is_swapped",
        "if(is_swapped, b, a) AS lesser",
        "if(is_swapped, a, b) AS greater",
        "least(degree_a, degree_b) AS lesser_degree",
        "greatest(degree_a, degree_b) AS greater_degree",
        f"CAST(pow({SLICE_STEP}, ceil(log({SLICE_STEP}, {min_slices}))) AS bigint) AS slices",
    )


def _build_sliced_lists(oriented_pairs: DataFrame, cells: DataFrame) -> Lookup:
    """Build a sorted list, with ID ``list``, per member, ``slices`` and ``slice``. ``uses`` estimates its pair count."""
    as_lesser = "struct(lesser AS member, lesser_degree AS degree, 1D AS uses)"
    as_greater = "struct(greater AS member, greater_degree AS degree, least(1D, lesser_degree / slices) AS uses)"
    endpoints = oriented_pairs.selectExpr(
        "slices", f"inline(array({as_lesser}, {as_greater}))"
    )
    slice_specs = endpoints.groupBy("member", "degree", "slices").agg(
        ceil(F.sum("uses")).alias("uses")
    )
    sliced_cells = Lookup.of(slice_specs, matches="degree").attach_to(cells, "member")
    lists = sliced_cells.groupBy(
        "member", "slices", "uses", expr("pmod(xxhash64(group), slices) AS slice")
    )
    lists = lists.agg(
        sort_array(collect_list(struct("group", "value"))).alias("entries")
    )
    derived_cols = {
        "list": monotonically_increasing_id(),
        "groups": col("entries.group"),
        "values": col("entries.value"),
        "length": size("entries"),
        # Sixteen packed array entries cost about as much as one row.
        "load": expr("uses * ceil(size(entries) / 16)"),
    }
    return Lookup.of(lists.withColumns(derived_cols).drop("entries"), matches="load")
