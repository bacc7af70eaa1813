"""Candidate pair generation for requests. A request pairs a ``member`` with the members of a ``group``.

The pairs far outnumber the matrix cells, so each is generated and scored within its member's block (see ``blocks``)
and is never shuffled. Only members too large for a block fall back to joins and ``compute_intersections``.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, unix_date

from goldpan.functions.numeric import EPSILON
from goldpan.kernels import overlaps as kernel
from goldpan.kernels.overlaps import NEVER, UNDATED
from goldpan.operators.blocks import MemberBlocks, with_member_attributes
from goldpan.operators.cooccurrence import IncidenceMatrix, canonical_pair
from goldpan.operators.intersections import compute_intersections
from goldpan.plans.limits import MAX_TASK_ROWS
from goldpan.plans.lookup import Lookup
from goldpan.plans.workspace import materialize, new_scratch_path
from goldpan.sources.tables import PAIR_TABLE_OPTIONS, save_table

_CANDIDATE_SCHEMA = (
    "group bigint, member bigint, partner bigint, deviation double, sim double, first_day bigint, "
    "is_computed boolean, is_new boolean, is_near boolean"
)


class RequestedPairs:
    """Candidate pairs for distinct ``group, size, member`` requests. All members and groups must be in the matrix."""

    def __init__(self, incidence: IncidenceMatrix, requests: DataFrame):
        self._incidence = incidence
        self._requests = materialize(requests).withColumn(
            "value", lit(None).cast("double")
        )
        self._askers = Lookup.of(self._requests.select("member").distinct())

    def distinct(self, traits: Lookup) -> DataFrame:
        """Return the distinct requested ``member, partner`` pairs with their ``n_requests, n_common, dot``.

        Attributes from ``traits`` are added as in ``with_member_attributes``.
        """
        incidence = self._incidence
        blocks = self._blocks(self._requests)
        schema = "member bigint, partner bigint, n_requests bigint, n_common bigint, dot double"
        block_pairs = blocks.apply_described(
            kernel.needed, schema, incidence.cells, traits
        )
        if blocks.too_wide is None:
            return block_pairs
        cooccurrences = incidence.meetings(
            blocks.too_wide.attach_to(self._requests, "member", "semi"), incidence.cells
        )
        fallback_pairs = materialize(
            cooccurrences.groupBy("member", "partner").agg(
                count("*").alias("n_requests")
            )
        )
        scored_pairs = incidence.listed_pairs(
            fallback_pairs.withColumns(canonical_pair("member", "partner"))
        )
        return block_pairs.union(
            with_member_attributes(scored_pairs, traits, keys=fallback_pairs).select(
                block_pairs.columns
            )
        )

    def candidates(self, cached_sims: DataFrame, k: int) -> DataFrame:
        """Write and return one row per request and ``partner``, with the partner's ``deviation`` in the group.

        Requests must have a ``day`` column. ``sim`` is read from ``cached_sims`` (``member, partner, sim, day``) in
        either direction; on a cache miss it is computed and ``is_computed`` is set. ``first_day`` is when the member
        first needed it, and ``is_new`` flags one row of each pair not cached in this direction. ``is_near`` indicates
        whether the partner is among the request's ``k`` nearest neighbours; it is null for requests not yet ranked.
        """
        symmetrize_sql = f"stack(2, member, partner, day, partner, member, {NEVER}L) AS (member, partner, day)"
        cached_sims = cached_sims.filter("sim IS NOT NULL").withColumn(
            "day", _day_number()
        )
        cached_sims = self._askers.attach_to(
            cached_sims.selectExpr(symmetrize_sql, "CAST(sim AS double) AS sim"),
            "member",
            "semi",
        )
        requests = self._requests.withColumn("day", _day_number())
        blocks = self._blocks(
            requests, cached_sims.selectExpr("member", "1L AS entries")
        )
        candidates_df = blocks.apply(
            partial(kernel.candidates, k=k, above=EPSILON),
            _CANDIDATE_SCHEMA,
            self._incidence.cells,
            listed=["member", "value", "deviation"],
            carried=["day"],
            extra=blocks.addressed(cached_sims).mapInArrow(
                kernel.pack_known, "block int, known binary"
            ),
        )
        if blocks.too_wide is not None:
            fallback_inputs = (
                blocks.too_wide.attach_to(df, "member", "semi")
                for df in (requests, cached_sims)
            )
            candidates_df = candidates_df.unionByName(
                self._joined_candidates(*fallback_inputs), allowMissingColumns=True
            )
        candidates_df = candidates_df.withColumn(
            "first_day", expr(f"date_from_unix_date(int(nullif(first_day, {UNDATED})))")
        )
        return save_table(
            candidates_df,
            new_scratch_path(candidates_df.sparkSession, "candidates"),
            **PAIR_TABLE_OPTIONS,
        )

    def _blocks(self, requests: DataFrame, *extra_costs: DataFrame) -> MemberBlocks:
        """Partition requests and their members' cells into blocks, excluding members of groups too large to fit."""
        incidence = self._incidence
        cells = self._askers.attach_to(incidence.cells, "member", "semi").select(
            "group", "size", "member", "value"
        )
        cells = cells.unionByName(requests, allowMissingColumns=True)
        if not incidence.crowds_fit_blocks:
            max_cost_sql = f"{MAX_TASK_ROWS.of(cells.sparkSession)}L AS entries"
            extra_costs = (
                *extra_costs,
                cells.filter(incidence.is_crowded).selectExpr("member", max_cost_sql),
            )
        return incidence.blocks_of(
            cells, reduce(DataFrame.union, extra_costs) if extra_costs else None
        )

    def _joined_candidates(
        self, requests: DataFrame, cached_sims: DataFrame
    ) -> DataFrame:
        cells = self._incidence.cells
        join_keys = ["member", "partner"]
        cooccurrences = self._incidence.meetings(
            requests.withColumn("value", col("day")), cells
        )
        cooccurrences = materialize(
            cooccurrences.selectExpr("group", *join_keys, "deviation", "value AS day")
        )
        pairs = cooccurrences.unionByName(
            cached_sims, allowMissingColumns=True
        ).groupBy(*join_keys)
        pairs = pairs.agg(
            *map(
                expr,
                ["count(group) AS uses", "max(sim) AS sim", "min(day) AS first_day"],
            ),
            expr(
                f"if(bool_or(group IS NULL AND day < {NEVER}), NULL, min(group)) AS new_in"
            ),
        )
        pairs = materialize(pairs.filter("uses > 0")).withColumns(
            canonical_pair(*join_keys)
        )
        sims = pairs.join(
            compute_intersections(pairs.filter("sim IS NULL"), cells),
            ["a", "b"],
            "left",
        )
        scored_df = Lookup.of(
            sims.drop("a", "b", "n_common"), matches="uses"
        ).attach_to(cooccurrences, join_keys)
        flag_exprs = ["sim IS NULL AS is_computed", "group <=> new_in AS is_new"]
        return scored_df.selectExpr(
            "group",
            *join_keys,
            "deviation",
            "first_day",
            *flag_exprs,
            "coalesce(sim, dot, 0D) AS sim",
        )


def _day_number() -> Column:
    return coalesce(unix_date("day"), lit(UNDATED)).cast("bigint")
