"""Nearest-neighbour search within hot groups, such as the raters of the few items that receive most of the ratings.

Scanning a hot group for each target would be quadratic in its size. However, only a target's *near* members share a
regular (non-hot) group with it. The similarity of all others depends only on their hot-group values, for which a
``HotGroupTree`` stores bounds and sums. A branch-and-bound search accepts cells entirely inside the neighbourhood,
prunes those outside it, and expands only those that may contain its boundary. Expanded leaves are split into ever
shorter rank segments in the same way, so the number of rows per request is roughly independent of the group size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least, lit, when

from goldpan.functions.numeric import EPSILON, round_for_ranking
from goldpan.operators.crowd_tree import REQUEST_KEYS, HotGroupTree
from goldpan.operators.intersections import compute_intersections
from goldpan.plans.limits import MAX_GROUP_MEMBERS
from goldpan.plans.lookup import Lookup
from goldpan.plans.ranking import top_k
from goldpan.plans.workspace import materialize, materialize_with_metrics

# A row with ``stands_for`` > 1 aggregates that many neighbours: ``sim`` is their mean similarity, ``deviation`` their
# similarity-weighted mean deviation, and ``member`` is only a tie-breaker.
NEIGHBOR_COLUMNS = [*REQUEST_KEYS, "member", "deviation", "sim", "stands_for"]

# Each scan splits a rank range into this many segments, so three scans isolate the 10,000th neighbour.
NUM_SEGMENTS = 32


@dataclass(frozen=True)
class HotGroupNeighbors:
    """Neighbour search for distinct ``group, target, size`` requests on hot groups.

    ``crowded`` holds the materialized cells of all hot groups, and ``near`` the targets' rows from
    ``with_hot_group_contributions``. Neighbours are ranked by positive similarity (to nine decimals), then by member.
    """

    crowded: DataFrame
    requests: DataFrame
    near: DataFrame

    def exact_up_to(self, k_values: Sequence[int]) -> DataFrame:
        """Return ``NEIGHBOR_COLUMNS`` rows up to rank ``max(k_values)``, with no row straddling any of the cutoffs."""
        return _parts_to_neighbors(self._parts(k_values))

    def singly(self, k: int) -> DataFrame:
        """Return the top ``k`` neighbours, one per row."""
        return _parts_to_neighbors(self._parts([k], singly=True))

    def pooled(self, k: int) -> DataFrame:
        """Return ``NEIGHBOR_COLUMNS`` rows after a single leaf scan, so a few short segments may straddle rank ``k``."""
        return _parts_to_neighbors(self._parts([k], scans=1))

    def with_best_partners(self, k: int) -> DataFrame:
        """Return ``member, partner, n_common, dot`` for the near pairs and any other pairs in a request's top ``k``."""
        hot_only_pairs = (
            self._parts([k], singly=True)
            .filter("cell IS NOT NULL")
            .selectExpr("target AS a", "first_member AS b")
        )
        return self.near.drop("share").union(
            compute_intersections(hot_only_pairs, self.crowded)
        )

    def _parts(
        self, k_values: Sequence[int], singly: bool = False, scans: float = math.inf
    ) -> DataFrame:
        max_k = max(k_values)
        group_limit = MAX_GROUP_MEMBERS.of(self.crowded.sparkSession)
        tree = HotGroupTree(
            self.crowded,
            self.requests,
            leaf_size=min(max(group_limit, 2 * max_k), 16 * group_limit),
        )
        near_members = self.near.selectExpr(
            "member AS target", "partner AS member", "dot AS sim", "share"
        )
        near_members = tree.requests.select(*REQUEST_KEYS).attach_evenly(
            near_members, ["target"]
        )
        member_positions = Lookup.of(
            tree.members.select("group", "member", "deviation", "place")
        )
        near_members = materialize(
            member_positions.attach_evenly(near_members, ["group", "member"])
        )

        sort_keys = [round_for_ranking(col("sim")).desc(), "member"]
        parts = top_k(
            near_members.filter(col("sim") > EPSILON),
            REQUEST_KEYS,
            sort_keys,
            max_k,
            tree.largest,
        ).selectExpr(
            *REQUEST_KEYS,
            *(
                "0L AS start",
                "1L AS n",
                "sim AS high",
                "sim AS low",
                "member AS first_member",
                "member AS last_member",
            ),
            *(
                "sim AS weight",
                "sim * deviation AS moment",
                "CAST(NULL AS bigint) AS step",
            ),
        )
        frontier, level = tree.roots(), tree.height - 1
        while level >= -scans:
            if level >= 0:
                new_parts = tree.children(frontier, level, near_members)
            else:
                ranges = frontier.fillna(0, "start").withColumn(
                    "stop", expr(f"start + least(n, {max_k})")
                )
                new_parts = tree.segments(ranges, near_members)
            parts, metrics = materialize_with_metrics(
                _prune_parts(parts.filter("step IS NULL"), new_parts, k_values, singly),
                opened=count("step"),
            )
            if not metrics["opened"]:
                break
            frontier = parts.filter("step IS NOT NULL")
            level = level - 1
        return parts


def with_hot_group_contributions(
    overlaps: DataFrame, hot_cells: DataFrame
) -> DataFrame:
    """Add hot-group contributions to regular-group ``member, partner, n_common, dot``; ``share`` is their part of ``dot``."""
    overlaps = materialize(overlaps)
    hot_overlaps = compute_intersections(
        overlaps.selectExpr("member AS a", "partner AS b"), hot_cells
    )
    joined = overlaps.join(
        hot_overlaps.toDF("member", "partner", "n_crowds", "share"),
        ["member", "partner"],
        "left",
    )
    sum_exprs = ["n_common + n_crowds AS n_common", "dot + share AS dot"]
    return materialize(
        joined.fillna(0, ["n_crowds", "share"]).selectExpr(
            "member", "partner", *sum_exprs, "share"
        )
    )


def _prune_parts(
    resolved_parts: DataFrame,
    new_parts: DataFrame,
    k_values: Sequence[int],
    singly: bool,
) -> DataFrame:
    """Keep parts that may hold a top-k neighbour, whose similarity exceeds ``above``. New parts to expand get a ``step``.

    A running count of the parts by worst rank gives a floor for each neighbourhood's cutoff, and one by best rank gives
    a ceiling. Only a part that overlaps this interval can straddle the cutoff. A large part can raise the floor on its
    own: its ``k``th best similarity is at least the mean of the remainder when ``k - 1`` members take the maximum value.
    """
    new_parts = new_parts.filter(col("high") > EPSILON).withColumn(
        "is_fresh", lit(True)
    )
    parts = resolved_parts.unionByName(new_parts, allowMissingColumns=True)
    output_cols = parts.drop("is_fresh", "above").columns
    request_window = Window.partitionBy(*REQUEST_KEYS)
    best_rank = _rank("high", "first_member")
    worst_rank = _rank("low", "last_member")
    by_best, by_worst = (
        request_window.orderBy(key["sim"], key["member"])
        for key in (best_rank, worst_rank)
    )
    is_positive = col("low") > EPSILON
    running_counts = {
        "at_most": F.sum("n").over(by_best),
        "at_least": F.sum(when(is_positive, col("n"))).over(by_worst),
    }
    floors = {
        k: least(when(col("at_least") >= k, worst_rank), _guaranteed_rank_bound(k))
        for k in k_values
    }
    floors = {
        f"floor_{k}": F.min(floor).over(request_window) for k, floor in floors.items()
    }
    ceilings = {
        f"ceiling_{k}": F.min(when(col("at_most") > k, best_rank)).over(request_window)
        for k in k_values
    }
    may_be_inside = {
        k: coalesce(best_rank <= col(f"floor_{k}"), lit(True)) for k in k_values
    }
    may_be_outside = {
        k: coalesce(worst_rank >= col(f"ceiling_{k}"), lit(False)) for k in k_values
    }

    needs_split = (
        lit(True)
        if singly
        else reduce(or_, [may_be_inside[k] & may_be_outside[k] for k in k_values])
    )
    segment_size = expr(
        "1L" if singly else f"ceil(least(n, {max(k_values)}) / {NUM_SEGMENTS})"
    )
    step = when(needs_split & expr("start IS NULL OR n > 1"), segment_size)
    step = when(
        col("is_fresh"), step.when(~is_positive | col("weight").isNull(), col("n"))
    )
    candidates = (
        parts.withColumns(running_counts)
        .withColumns(floors | ceilings)
        .filter(may_be_inside[max(k_values)])
    )
    sim_threshold = greatest(
        lit(EPSILON), -col(f"floor_{max(k_values)}.sim") / 1e9 - EPSILON
    ).alias("above")
    return candidates.withColumn("step", step).select(*output_cols, sim_threshold)


def _rank(sim_expr: str, member_col: str) -> Column:
    """Build a sort key that orders by descending similarity, then by member."""
    return expr(
        f"struct(-CAST(rint(({sim_expr}) * 1e9) AS bigint) AS sim, {member_col} AS member)"
    )


def _guaranteed_rank_bound(k: int) -> Column:
    """Return a rank key that ``k`` positive members of a part must reach, or null if its sums imply no such bound."""
    sim_bound = (
        f"try_divide(weight - {k - 1} * high, greatest(0, n - {k - 1})) - {2 * EPSILON}"
    )
    return when(expr(sim_bound) > EPSILON, _rank(sim_bound, "last_member"))


def _parts_to_neighbors(parts: DataFrame) -> DataFrame:
    """Convert each part to one neighbour row that sorts between the part's best and worst rank."""
    mean_sim = expr("greatest(low, least(high, weight / n))")
    is_at_low = round_for_ranking(mean_sim) == round_for_ranking(col("low"))
    member = when(is_at_low, col("last_member")).otherwise(col("first_member"))
    return parts.select(
        *REQUEST_KEYS, member, expr("moment / weight"), mean_sim, "n"
    ).toDF(*NEIGHBOR_COLUMNS)
