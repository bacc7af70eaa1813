"""A partition tree that indexes the members of hot groups by their values across all hot groups they belong to.

A group's *axes* are the few hot groups in which its targets have the most weight. Members are sorted along a Z-order
curve over the axes and split into leaves; consecutive cells (tree nodes) are packed into a parent (a packed R-tree;
Kamel and Faloutsos, CIKM 1993), so building the tree takes one distributed sort. Each cell stores its members' min, max
and sums per axis, which give bounds on their similarity to any target as well as their exact totals. Other hot groups
only widen the bounds by their residual norm; their exact contribution is computed when a leaf is scanned.

Cells and segments are both *parts* of a request's group: ``n`` members with similarities between ``low`` and ``high``.
``weight`` is the sum of the similarities and ``moment`` the sum of similarity times deviation. Among tied members,
none sorts before ``first_member`` at ``high`` or after ``last_member`` at ``low``.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    desc,
    posexplode,
    size,
    sort_array,
    struct,
)

from goldpan.kernels.leaves import rank_segments
from goldpan.operators.tabular import count_by_key
from goldpan.plans.limits import MAX_GROUP_MEMBERS
from goldpan.plans.lookup import Lookup
from goldpan.plans.parallelism import in_tiles
from goldpan.plans.ranking import number_rows, top_k

REQUEST_KEYS = ["group", "target"]

MAX_AXES = 6

# Number of child cells per parent.
FAN_OUT = 8

_CELL_KEYS = ["group", "cell"]


class HotGroupTree:
    """One partition tree per group in ``requests``, a table of distinct ``group, target, size`` rows.

    ``hot_cells`` holds the matrix entries of all hot groups: ``group, member, value, deviation``.
    """

    def __init__(self, hot_cells: DataFrame, requests: DataFrame, leaf_size: int):
        self._leaf_size = leaf_size
        vector = sort_array(collect_list(struct("group", "value")))
        vectors = hot_cells.groupBy("member").agg(
            vector["group"].alias("crowds"), vector["value"].alias("values")
        )
        # Each vector is replicated once per hot group it belongs to.
        vectors = Lookup.of(
            vectors.withColumn("load", F.pow(size("crowds"), 2)), matches="load"
        )
        targets = vectors.select("crowds", "values", target="member").attach_to(
            requests, "target", "left"
        )
        self.requests = Lookup.of(targets)

        axes = _axes(self.requests.frame)
        self._axes = axes.select("group", "axes")
        self._dims = range(axes.totals["width"] or 1)
        self.largest = axes.totals["largest"] or 0
        self.height = 1
        while leaf_size * FAN_OUT**self.height < self.largest:
            self.height += 1

        members = self._axes.attach_to(
            hot_cells.select("group", "member", "deviation"), "group"
        )
        members = self._with_points(
            vectors.select("member", "crowds", "values").attach_to(members, "member")
        )
        # Break ties by member, so that a cell of identical points is a contiguous rank range for every target.
        rounded_coords = [f"round(point[{dim}], 12)" for dim in self._dims]
        sort_keys = ["curve", *map(F.expr, rounded_coords), "member"]
        self.members = number_rows(
            _with_z_order(members, rounded_coords), sort_keys, "place", by=["group"]
        )
        self._cells = Lookup.of(
            self._summarized().withColumn("parent", F.expr(f"cell div {FAN_OUT}"))
        )

    def roots(self) -> DataFrame:
        """Return the root cell for each request whose target belongs to at least one hot group."""
        targets = self._axes.attach_to(
            self.requests.frame.filter("crowds IS NOT NULL"), "group"
        )
        return self._with_points(targets).selectExpr(
            *REQUEST_KEYS, "0L AS cell", "point", "rest"
        )

    def children(
        self, parents: DataFrame, level: int, near_members: DataFrame
    ) -> DataFrame:
        """Return the child cells of ``parents`` at ``level`` (0 for leaves), excluding each request's ``near_members``.

        ``near_members`` needs ``place``, ``deviation`` and ``share``, the hot groups' contribution to the similarity.
        Sums are null where a hot group that is not an axis could contribute to them.
        """
        near_members = near_members.withColumn(
            "cell", F.expr(f"place div {self._leaf_size * FAN_OUT**level}")
        )
        terms = {
            "near_n": "1",
            "near_weight": "share",
            "near_moment": "share * deviation",
        }
        child_aggs = [
            array(
                *(
                    F.expr(f"sum(if(cell % {FAN_OUT} = {i}, {term}, 0))")
                    for i in range(FAN_OUT)
                )
            ).alias(name)
            for name, term in terms.items()
        ]
        near_totals = near_members.groupBy(
            *REQUEST_KEYS, F.expr(f"cell div {FAN_OUT} AS parent")
        ).agg(*child_aggs)
        parents = parents.selectExpr(
            *REQUEST_KEYS, f"{level} AS level", "cell AS parent", "point", "rest"
        )
        parent_keys = ["group", "level", "parent"]
        child_lookup = self._cells.split_for(parents, parent_keys)
        cells = child_lookup.attach_to(
            parents.join(near_totals, [*REQUEST_KEYS, "parent"], "left"), parent_keys
        )
        cells = cells.withColumns(
            {name: F.expr(f"coalesce({name}[cell % {FAN_OUT}], 0)") for name in terms}
        )

        def sum_over_axes(template: str) -> str:
            return " + ".join(template.format(dim) for dim in self._dims)

        corners = "point[{0}] * min_{0}, point[{0}] * max_{0}"
        residual_bound = "rest * longest_rest"
        return cells.filter("n > near_n").selectExpr(
            *REQUEST_KEYS,
            *("cell", "point", "rest", "first_member", "last_member"),
            "n - near_n AS n",
            f"{sum_over_axes(f'greatest({corners})')} + {residual_bound} AS high",
            f"{sum_over_axes(f'least({corners})')} - {residual_bound} AS low",
            f"if({residual_bound} = 0, {sum_over_axes('point[{0}] * sum_{0}')} - near_weight, NULL) AS weight",
            f"if({residual_bound} = 0, {sum_over_axes('point[{0}] * moment_{0}')} - near_moment, NULL) AS moment",
        )

    def segments(self, ranges: DataFrame, near_members: DataFrame) -> DataFrame:
        """Split each request's rank ranges within a leaf, from ``start`` to ``stop``, into segments of ``step`` members.

        Only members whose similarity exceeds the range's ``above`` bound are counted. Requests are routed to their leaf
        in shards of bounded size, and a heavily requested leaf is replicated to each shard.
        """
        spark = ranges.sparkSession
        query_keys = [*REQUEST_KEYS, "cell"]
        range_counts = Lookup.of(
            count_by_key(ranges, *_CELL_KEYS), matches="n", ranges=F.sum("n")
        )
        group_limit = MAX_GROUP_MEMBERS.of(spark)
        shard_size = min(
            max(
                group_limit,
                range_counts.totals["ranges"]
                // (2 * spark.sparkContext.defaultParallelism),
            ),
            64 * group_limit,
        )
        num_shards = f"ceil(n / {shard_size})"
        num_tiles = range_counts.rows + math.ceil(
            range_counts.totals["ranges"] / shard_size
        )

        range_arrays = F.expr(
            "collect_list(if(place IS NULL, struct(start, stop, step), NULL))"
        )
        range_arrays = [
            range_arrays[name].alias(f"{name}s") for name in ("start", "stop", "step")
        ]
        queries = ranges.unionByName(
            self._in_leaves(near_members).select(*query_keys, "place"),
            allowMissingColumns=True,
        ).groupBy(*query_keys)
        queries = queries.agg(
            F.max("above").alias("above"),
            collect_list("place").alias("near"),
            *range_arrays,
        )
        queries = self.requests.select(*REQUEST_KEYS, "crowds", "values").attach_to(
            queries.filter("above IS NOT NULL"), REQUEST_KEYS
        )
        queries = range_counts.attach_to(queries, _CELL_KEYS)
        queries = queries.withColumn(
            "shard", F.expr(f"pmod(xxhash64(target), {num_shards})")
        ).drop("n")
        members = self._in_leaves(self.members).select(
            *_CELL_KEYS, "member", "place", "deviation", "crowds", "values"
        )
        members = range_counts.attach_to(members, _CELL_KEYS).withColumn(
            "shard", F.expr(f"explode(sequence(0L, {num_shards} - 1))")
        )

        group_type, member_type = (
            members.schema[name].dataType.simpleString() for name in ("group", "member")
        )
        schema = (
            f"group {group_type}, target {member_type}, cell bigint, start bigint, n bigint, high double, low double, "
            f"first_member {member_type}, last_member {member_type}, weight double, moment double"
        )
        return in_tiles(
            queries,
            members.drop("n"),
            [*_CELL_KEYS, "shard"],
            num_tiles,
            rank_segments,
            schema,
        )

    def _in_leaves(self, members: DataFrame) -> DataFrame:
        return members.withColumn("cell", F.expr(f"place div {self._leaf_size}"))

    def _with_points(self, vectors: DataFrame) -> DataFrame:
        """Replace ``axes`` with each vector's projection onto them (``point``) and its residual norm (``rest``)."""
        axis_indices = (
            f"CAST(array_position(crowds, get(axes, {dim})) AS int) - 1"
            for dim in self._dims
        )
        coords = ", ".join(
            f"coalesce(get(`values`, {index}), 0D)" for index in axis_indices
        )
        squares = "zip_with(crowds, `values`, (crowd, value) -> if(array_contains(axes, crowd), 0D, value * value))"
        residual_norm = (
            f"sqrt(aggregate({squares}, 0D, (total, square) -> total + square))"
        )
        return vectors.selectExpr(
            "*", f"array({coords}) AS point", f"{residual_norm} AS rest"
        ).drop("axes")

    def _summarized(self) -> DataFrame:
        """Compute summary statistics for every ``level`` and ``cell`` of each group."""
        agg_specs = {
            "n": (F.sum, "1L"),
            "first_member": (F.min, "member"),
            "last_member": (F.max, "member"),
            "longest_rest": (F.max, "rest"),
        }
        for dim in self._dims:
            agg_specs |= {
                f"{name}_{dim}": (getattr(F, name), f"point[{dim}]")
                for name in ("min", "max", "sum")
            }
            agg_specs[f"moment_{dim}"] = (F.sum, f"point[{dim}] * deviation")
        leaves = self._in_leaves(self.members).groupBy(*_CELL_KEYS)
        leaves = leaves.agg(
            *(
                agg_fn(F.expr(expr)).alias(name)
                for name, (agg_fn, expr) in agg_specs.items()
            )
        )
        ancestors = array(
            *(F.expr(f"cell div {FAN_OUT**level}") for level in range(self.height))
        )
        cells = leaves.select(
            "group", posexplode(ancestors).alias("level", "cell"), *agg_specs
        ).groupBy("level", *_CELL_KEYS)
        return cells.agg(
            *(agg_fn(name).alias(name) for name, (agg_fn, _) in agg_specs.items())
        )


def _axes(targets: DataFrame) -> Lookup:
    entries = "inline_outer(arrays_zip(crowds, `values`)) AS (crowd, value)"
    axis_scores = targets.selectExpr("group", "size", entries).groupBy(
        "group", "size", "crowd"
    )
    axis_scores = axis_scores.agg(F.expr("round(sum(value * value), 6) AS pull"))
    top_axes = top_k(axis_scores, ["group"], [desc("pull"), "crowd"], MAX_AXES).groupBy(
        "group", "size"
    )
    axes = top_axes.agg(
        F.expr("sort_array(collect_list(struct(rank, crowd))).crowd AS axes")
    )
    return Lookup.of(
        axes, matches="size", width=F.max(size("axes")), largest=F.max("size")
    )


def _with_z_order(df: DataFrame, coordinates: list[str]) -> DataFrame:
    """Add the Z-order index as ``curve`` by quantizing each coordinate over [-1, 1] and interleaving the bits."""
    num_dims = len(coordinates)
    bits_per_dim = min(12, 62 // num_dims)
    quantized = [
        f"floor((greatest(-1D, least(0.999999D, {coord})) + 1) * {1 << bits_per_dim - 1})"
        for coord in coordinates
    ]
    df = df.withColumn("curve", F.expr(f"array({', '.join(reversed(quantized))})"))
    interleaved_bits = (
        f"shiftleft(shiftright(curve[{bit % num_dims}], {bit // num_dims}) & 1, {bit})"
        for bit in range(bits_per_dim * num_dims)
    )
    return df.withColumn("curve", F.expr(" | ".join(interleaved_bits)))
