"""Co-occurrence of members in groups: items with common raters, users with common items, items in common baskets.

A self-join within a group is quadratic in the group size, so each search first prunes to candidate pairs and looks up
only those in the large groups. In block mode, this is a cost-based decision per member and group (see
``kernels.overlaps``). A group above the limit in ``plans.limits`` is a *hot group*: ``crowds`` runs the top-k partner
search on it, and ``intersections`` looks up its pairs unless all hot groups' member lists fit in one block. When the
result requires enumerating a large group's pairs, the work is partitioned into blocks or tiles. All results are
exact.

Pair tables have the columns ``a, b, n_common, dot`` with ``a < b``. If member attributes (``traits``) are given, those
of ``a`` are appended as ``member_<name>`` and those of ``b`` as ``partner_<name>``.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, greatest, least, lit, sqrt

from goldpan.functions.numeric import EPSILON, round_for_ranking
from goldpan.kernels import overlaps as kernel
from goldpan.kernels.overlaps import OverlapFilter
from goldpan.operators.blocks import MemberBlocks, with_member_attributes
from goldpan.operators.crowds import HotGroupNeighbors, with_hot_group_contributions
from goldpan.operators.intersections import compute_intersections
from goldpan.operators.locality import detect_communities
from goldpan.operators.tabular import count_by_key
from goldpan.plans.limits import (
    MAX_LARGE_GROUP_MEMBERS,
    MAX_GROUP_MEMBERS,
    MAX_TASK_ROWS,
)
from goldpan.plans.lookup import Lookup
from goldpan.plans.parallelism import estimate_partitions, cap_partitions
from goldpan.plans.ranking import top_k
from goldpan.plans.workspace import materialize

# Maximum number of hot groups a dot-product search skips per member; pairs are enumerated in the remaining groups.
MAX_SKIPPED_GROUPS = 256


def group_size_aggregates(
    spark: SparkSession, size_col: str, in_blocks: bool
) -> dict[str, Column]:
    """Return the group-size aggregates required by ``IncidenceMatrix.measured``."""
    limit = (MAX_LARGE_GROUP_MEMBERS if in_blocks else MAX_GROUP_MEMBERS).of(spark)
    return {
        "rows": expr(f"coalesce(sum({size_col}), 0L)"),
        "largest": expr(f"coalesce(max({size_col}), 0L)"),
        "pairings": expr(f"coalesce(sum(pow({size_col}, 2)), 0D)"),
        "crowded_above": expr(f"if(max({size_col}) > {limit}, {limit}, NULL)"),
    }


def sum_pair_tables(*pair_tables: DataFrame) -> DataFrame:
    """Union the pair tables and sum them into one row per pair."""
    combined = reduce(DataFrame.unionByName, pair_tables)
    return combined.groupBy("a", "b").agg(
        F.sum("n_common").alias("n_common"), F.sum("dot").alias("dot")
    )


def canonical_pair(first_col: str, second_col: str) -> dict[str, Column]:
    """Return columns ``a`` and ``b`` holding the smaller and the larger of two members."""
    return {"a": least(first_col, second_col), "b": greatest(first_col, second_col)}


@dataclass(frozen=True)
class IncidenceMatrix:
    """A sparse matrix. ``cells`` has one row per ``group`` and ``member``, with a ``value`` and the group's ``size``.

    A ``focus`` is a table of distinct ``member`` values. It restricts a search to pairs that include one of them.

    With ``in_blocks``, pairs are aggregated within tasks (see ``blocks``), which suits many distinct pairs, as in
    ratings. Otherwise they are joined and aggregated map-side, which suits recurring pairs, as in baskets.
    """

    cells: DataFrame
    in_blocks: bool
    rows: int
    largest: int
    pairings: float
    crowded_above: int | None
    shared_labels: Callable[[], Lookup] | None = None

    @classmethod
    def of(cls, cells: DataFrame, in_blocks: bool = False) -> Self:
        """Build the matrix from a materialized ``group, member, value`` table, computing its group-size statistics."""
        sizes = Lookup.of(
            count_by_key(cells, "group"),
            matches="n",
            **group_size_aggregates(cells.sparkSession, "n", in_blocks),
        )
        return cls.measured(
            sizes.select("group", size="n").attach_to(cells, "group"),
            in_blocks,
            sizes.totals,
        )

    @classmethod
    def measured(
        cls, cells: DataFrame, in_blocks: bool, totals: Mapping[str, Any]
    ) -> Self:
        return cls(
            cells,
            in_blocks,
            totals["rows"],
            totals["largest"],
            totals["pairings"],
            totals["crowded_above"],
        )

    def stored(self) -> Self:
        """Return a copy with materialized cells, so that group sizes are not broadcast or joined again on each use."""
        return replace(self, cells=materialize(self.cells))

    def with_crowds_above(self, threshold: int) -> Self:
        """Return a matrix that also treats groups with more than ``threshold`` members as hot."""
        if (
            self.largest <= threshold
            or self.has_crowds
            and self.crowded_above <= threshold
        ):
            return self
        return replace(self, crowded_above=threshold)

    @property
    def has_crowds(self) -> bool:
        return self.crowded_above is not None

    @property
    def is_crowded(self) -> Column:
        return col("size") > self.crowded_above if self.has_crowds else lit(False)

    @property
    def ordinary(self) -> DataFrame:
        return self.cells.filter(~self.is_crowded)

    @cached_property
    def crowded(self) -> DataFrame:
        hot_cells = self.cells.filter(self.is_crowded)
        return materialize(
            hot_cells
            if "deviation" in hot_cells.columns
            else hot_cells.withColumn("deviation", lit(0.0))
        )

    @cached_property
    def crowds_fit_blocks(self) -> bool:
        """Whether the member lists of all hot groups, if any, together take up at most half a block."""
        return (
            not self.has_crowds
            or self.crowded.count() <= MAX_TASK_ROWS.of(self.cells.sparkSession) // 2
        )

    @cached_property
    def labels(self) -> Lookup:
        """Community label of each member, cached across searches or shared with another view of the cells."""
        return (
            self.shared_labels()
            if self.shared_labels
            else detect_communities(self.cells, "member", "group")["member"]
        )

    def all_pairs(self, focus: Lookup | None = None) -> DataFrame:
        """Return all pairs that share at least one group."""
        return self._pairs_involving(self.cells, focus)

    def listed_pairs(self, pairs: DataFrame) -> DataFrame:
        """Add ``n_common`` and ``dot`` to a materialized ``a, b`` table without generating any other pairs."""
        return pairs.join(
            compute_intersections(pairs, self.cells), ["a", "b"], "left"
        ).fillna(0, ["n_common", "dot"])

    def pairs_sharing(self, min_common: int, traits: Lookup | None = None) -> DataFrame:
        """Return the pairs that share at least ``min_common`` groups.

        Prefix filtering: such a pair still shares a group after each member skips its ``min_common - 1`` largest hot groups.
        """
        if min_common <= 1 or not self._must_skip_crowds:
            return self._pairs(self.cells, traits, min_common=min_common)
        skipped = Lookup.of(self.most_crowded(min_common - 1))
        is_candidate = expr("n_common + least(n_a, n_b)") >= min_common
        return self._pairs_beyond(skipped, is_candidate, traits).filter(
            col("n_common") >= min_common
        )

    def pairs_reaching(self, min_dot: float, traits: Lookup | None = None) -> DataFrame:
        """Return the pairs whose dot product, rounded to nine decimals, is at least ``min_dot`` (which must be positive).

        Member norms must be at most 1. A member skips its largest hot groups while they alone cannot reach ``min_dot``.
        """
        meets_threshold = round_for_ranking(col("dot")) >= min_dot
        if not self._must_skip_crowds:
            # Few pairs pass the threshold, so join the attributes afterwards instead of shuffling them with the lists.
            overlap_filter = OverlapFilter(
                ascending=True, min_dot=min_dot - EPSILON, longest=1.0
            )
            pairs = _with_optional_attributes(
                self.overlaps(self.cells, self.cells, overlap_filter).filter(
                    meets_threshold
                ),
                traits,
            )
            return pairs.withColumnsRenamed({"member": "a", "partner": "b"})
        prefix_norm = sqrt(
            F.sum(F.pow("value", 2)).over(Window.partitionBy("member").orderBy("rank"))
        )
        skipped = self.most_crowded(MAX_SKIPPED_GROUPS).withColumn(
            "length", prefix_norm
        )
        skipped = Lookup.of(skipped.filter(col("length") < min_dot - EPSILON))
        return self._pairs_beyond(
            skipped, expr("dot + length_a * length_b") >= min_dot - EPSILON, traits
        ).filter(meets_threshold)

    def top_partners(self, k: int, focus: Lookup | None = None) -> DataFrame:
        """Return each member's ``k`` largest positive dot products as ``member, partner, n_common, dot, rank``.

        Ties at nine decimals go to the lowest partner. However many popular groups a member is in, their lists are
        scanned in blocks with known min/max values, stopping once no block can contain one of its top ``k``.
        """
        cells = _filter_to_focus(self.ordinary, focus)
        overlap_filter = OverlapFilter(min_dot=EPSILON, best=k + 1)
        if not self.has_crowds:
            return top_k_partners(self.overlaps(cells, self.cells, overlap_filter), k)
        requests = _filter_to_focus(self.crowded, focus).selectExpr(
            "group", "member AS target", "size"
        )
        regular_overlaps = self.overlaps(
            self._targets(requests).attach_to(cells, "member", "anti"),
            self.ordinary,
            overlap_filter,
        )
        return top_k_partners(
            regular_overlaps.union(
                self.crowd_neighbors(requests).with_best_partners(k + 1)
            ),
            k,
        )

    def crowd_neighbors(self, requests: DataFrame) -> HotGroupNeighbors:
        """Build the neighbour search for distinct ``group, target, size`` requests on hot groups."""
        target_cells = self._targets(requests).attach_to(
            self.ordinary, "member", "semi"
        )
        near_pairs = with_hot_group_contributions(
            self.overlaps(target_cells, self.ordinary), self.crowded
        )
        return HotGroupNeighbors(self.crowded, requests, near_pairs)

    def overlaps(
        self,
        left: DataFrame,
        right: DataFrame,
        wanted: OverlapFilter = OverlapFilter(),
        traits: Lookup | None = None,
    ) -> DataFrame:
        """Compute ``member, partner, n_common, dot`` over the groups shared by ``left`` and ``right`` cells.

        Self-pairs are included, and a member may have more than ``wanted.best`` partners. If ``traits`` is given,
        ``left`` must be a subset of ``right``.
        """
        if not self.in_blocks:
            return _with_optional_attributes(
                self.joined_overlaps(left, right, wanted), traits
            )
        blocks = replace(self.blocks_of(left), ascending=wanted.ascending)
        kernel_fn = partial(kernel.overlaps, wanted=wanted)
        schema = "member bigint, partner bigint, n_common bigint, dot double"
        apply_fn = (
            blocks.apply
            if traits is None
            else partial(blocks.apply_described, traits=traits)
        )
        block_overlaps = apply_fn(kernel_fn, schema, right)
        if blocks.too_wide is None:
            return block_overlaps
        oversized_cells = _filter_to_focus(left, blocks.too_wide)
        oversized_overlaps = self.joined_overlaps(
            oversized_cells, filter_to_shared_groups(oversized_cells, right), wanted
        )
        return block_overlaps.unionByName(
            _with_optional_attributes(oversized_overlaps, traits)
        )

    def joined_overlaps(
        self, left: DataFrame, right: DataFrame, wanted: OverlapFilter = OverlapFilter()
    ) -> DataFrame:
        """Compute ``overlaps`` with a join and aggregation, which distributes even one member's work across the cluster."""
        joined = self.meetings(left, right).filter(
            "member < partner" if wanted.ascending else "true"
        )
        pair_sums = joined.groupBy("member", "partner").agg(
            count("*").alias("n_common"), expr("sum(value * partner_value) AS dot")
        )
        return pair_sums.filter(
            (col("n_common") >= wanted.min_common) & (col("dot") >= wanted.min_dot)
        )

    def blocks_of(
        self, cells: DataFrame, costs: DataFrame | None = None
    ) -> MemberBlocks:
        return MemberBlocks.of(
            cells, self.rows, self.pairings, lambda: self.labels, costs
        )

    def meetings(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join ``left`` and ``right`` cells on group, producing ``member, value, partner, partner_value``.

        Large groups are salted into hash slices to avoid skew. Each combination of a left slice (row) and a right
        slice (column) is a tile with its own join key.
        """
        spark = left.sparkSession
        num_slices = f"ceil(size / {max(1, self._limit // 4)})"
        member_slice = f"pmod(xxhash64(member), {num_slices})"
        all_slices = f"explode(sequence(0, {num_slices} - 1))"
        if self.largest <= self._limit:
            right = right.selectExpr("*", f"{all_slices} AS row")
        else:
            # Replicating a huge group to tile rows that are empty on the left would make the cost quadratic again.
            occupied_rows = (
                left.filter(f"{num_slices} > 1")
                .selectExpr("group", "size", f"{member_slice} AS row")
                .distinct()
            )
            right = (
                Lookup.of(occupied_rows, matches="size")
                .select("group", "row")
                .attach_to(right, "group", "left")
            )
        left = left.selectExpr(
            "group", f"{member_slice} AS row", f"{all_slices} AS col", "member", "value"
        )
        right = right.fillna(0, "row").withColumn("col", expr(member_slice))
        right = right.withColumnsRenamed(
            {"member": "partner", "value": "partner_value"}
        )
        # The join output is far larger than its input, so AQE must not size the partitions from the input.
        num_partitions = cap_partitions(
            spark, estimate_partitions(spark, self.pairings)
        )
        join_keys = ["group", "row", "col"]
        return left.repartition(num_partitions, *join_keys).join(
            right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
        )

    def products(self, cells: DataFrame, focus: Lookup | None = None) -> DataFrame:
        """Return one unaggregated pair row for every two ``cells`` in the same group.

        Instead of passing ``focus``, callers can flag individual cells with an ``in_focus`` column.
        """
        if focus is not None:
            cells = focus.select("member", in_focus="member").attach_to(
                cells, "member", "left"
            )
            cells = cells.withColumn("in_focus", col("in_focus").isNotNull())
        elif "in_focus" not in cells.columns:
            cells = cells.withColumn("in_focus", lit(True))
        return _to_pair_products(
            self.meetings(cells.filter("in_focus"), cells).filter(
                "member < partner OR NOT in_focus"
            )
        )

    def most_crowded(self, n: int) -> DataFrame:
        """Return each member's cells in its ``n`` largest hot groups. Searches rely on all members using one group order."""
        return top_k(self.crowded, ["member"], [desc("size"), "group"], n)

    @property
    def _limit(self) -> int:
        return MAX_GROUP_MEMBERS.of(self.cells.sparkSession)

    @property
    def _must_skip_crowds(self) -> bool:
        """Whether hot groups must be skipped explicitly. Block mode skips them itself if their lists fit in a block."""
        return self.has_crowds and not (self.in_blocks and self.crowds_fit_blocks)

    def _pairs(
        self, cells: DataFrame, traits: Lookup | None = None, **thresholds: float
    ) -> DataFrame:
        pairs = self.overlaps(
            cells, cells, OverlapFilter(ascending=True, **thresholds), traits
        )
        return pairs.withColumnsRenamed({"member": "a", "partner": "b"})

    def _pairs_involving(self, cells: DataFrame, focus: Lookup | None) -> DataFrame:
        return (
            self._pairs(cells)
            if focus is None
            else sum_pair_tables(self.products(cells, focus))
        )

    def _targets(self, requests: DataFrame) -> Lookup:
        """Return the request targets that belong to a regular (non-hot) group, as ``member``."""
        degrees = count_by_key(self.ordinary, "member")
        targets = degrees.join(
            requests.selectExpr("target AS member").distinct(), "member", "semi"
        )
        return Lookup.of(targets, matches="n").select("member")

    def _pairs_beyond(
        self, skipped: Lookup, is_candidate: Column, traits: Lookup | None
    ) -> DataFrame:
        """Generate pairs without the ``skipped`` cells, filter by ``is_candidate``, then compute their exact overlaps.

        The predicate may use ``n_a, n_b, length_a, length_b``: the count and L2 norm of each member's hot-group cells.
        """
        remaining_cells = skipped.select("group", "member").attach_to(
            self.cells, ["group", "member"], "anti"
        )
        norm = expr("sqrt(sum(value * value)) AS length")
        hot_stats = self.crowded.groupBy("member").agg(count("*").alias("n"), norm)
        fan_out = remaining_cells.groupBy("member").agg(F.sum("size").alias("reach"))
        hot_stats = Lookup.of(
            fan_out.join(hot_stats, "member", "left"), matches="reach"
        )
        candidates = self._pairs(remaining_cells)
        for side in ("a", "b"):
            side_stats = hot_stats.select(
                **{side: "member", f"n_{side}": "n", f"length_{side}": "length"}
            )
            candidates = side_stats.attach_to(candidates, side, "left").fillna(
                0, [f"n_{side}", f"length_{side}"]
            )
        pairs = compute_intersections(
            materialize(candidates.filter(is_candidate).select("a", "b")), self.cells
        )
        pairs = _with_optional_attributes(
            pairs.withColumnsRenamed({"a": "member", "b": "partner"}), traits
        )
        return pairs.withColumnsRenamed({"member": "a", "partner": "b"})


def _with_optional_attributes(pairs: DataFrame, traits: Lookup | None) -> DataFrame:
    return pairs if traits is None else with_member_attributes(pairs, traits)


def _to_pair_products(joined: DataFrame) -> DataFrame:
    pairs = joined.withColumns(canonical_pair("member", "partner"))
    return pairs.selectExpr("a", "b", "1L AS n_common", "value * partner_value AS dot")


def _filter_to_focus(df: DataFrame, focus: Lookup | None) -> DataFrame:
    return df if focus is None else focus.attach_to(df, "member", "semi")


def filter_to_shared_groups(probe_cells: DataFrame, cells: DataFrame) -> DataFrame:
    """Filter ``cells`` to the groups in ``probe_cells``, or return them unfiltered if that would require a shuffle."""
    groups = Lookup.of(probe_cells.select("group").distinct())
    return groups.attach_to(cells, "group", "semi") if groups.is_small else cells


def top_k_partners(overlaps: DataFrame, k: int) -> DataFrame:
    """Rank each member's top ``k`` partners, excluding itself, by positive ``dot`` (to nine decimals), then by partner."""
    candidates = overlaps.filter(
        (col("dot") > EPSILON) & (col("member") != col("partner"))
    )
    return top_k(
        candidates, ["member"], [round_for_ranking(col("dot")).desc(), "partner"], k
    )
