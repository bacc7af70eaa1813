"""Co-partitioning blocks of members with the member lists of their groups.

Most member pairs share only one or two groups, so map-side aggregation barely reduces a row-per-pair shuffle. Packed
lists are much cheaper to shuffle, and the receiving task has all the data for its members' pairs, so it can filter
them before emitting any rows. A list is replicated to every block that contains one of its members, so large member
sets are partitioned by community (see ``locality``).

Cells are ``group, size, member, value`` rows with integer groups and members, as in ``cooccurrence.IncidenceMatrix``.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    expr,
    from_json,
    inline,
    lit,
    struct,
    when,
)

from goldpan.kernels.overlaps import described
from goldpan.operators.locality import assign_balanced_blocks
from goldpan.plans.limits import MAX_GROUP_MEMBERS, MAX_TASK_ROWS
from goldpan.plans.lookup import Lookup
from goldpan.plans.parallelism import estimate_partitions, cap_partitions
from goldpan.plans.workspace import materialize, materialize_with_metrics

# Community detection shuffles about as much data as this many copies of every list.
LABELLING_COPIES = 8

# Target number of blocks per core after merging, so that skewed blocks balance out.
MERGED_BLOCKS_PER_CORE = 2


@dataclass(frozen=True)
class MemberBlocks:
    """Members' ``cells``, partitioned by a ``block`` column into ``count`` blocks that each fit in one task.

    A member whose combined group size exceeds the task limit is not assigned a block and is listed in ``too_wide``.
    The rest are hash-partitioned unless ``places`` maps them to blocks. If only ``ascending`` pairs are needed, each
    list sent to a block is trimmed to start at the block's lowest member in that group.
    """

    cells: DataFrame
    count: int
    too_wide: Lookup | None = None
    places: Lookup | None = None
    ascending: bool = False

    @classmethod
    def of(
        cls,
        cells: DataFrame,
        matrix_rows: int,
        pairings: float,
        get_labels: Callable[[], Lookup],
        extra_loads: DataFrame | None = None,
    ) -> Self:
        """Partition ``cells``, which produce ``pairings`` pairs in total, from a matrix of ``matrix_rows`` cells.

        ``get_labels`` returns the members' community labels and is called only if the savings can outweigh the cost.
        ``extra_loads`` has ``member, entries`` rows: the load that some members add to their block beyond their lists.
        """
        spark = cells.sparkSession
        max_rows = MAX_TASK_ROWS.of(spark)
        if matrix_rows <= max_rows and extra_loads is None:
            # No block can receive more than the whole matrix, so skip load estimation.
            return cls(
                cells,
                min(
                    estimate_partitions(spark, pairings),
                    spark.sparkContext.defaultParallelism,
                ),
            )._filled()
        weight_expr = (
            f"least(size, {_typical_group_size(cells, max_rows // 2)}) AS weight"
        )
        loads = cells.selectExpr("member", "size AS reach", weight_expr)
        if extra_loads is not None:
            loads = loads.union(extra_loads.select("member", "entries", "entries"))
        fits_in_task = col("reach") <= max_rows
        members = loads.groupBy("member").agg(
            F.sum("reach").alias("reach"), F.sum("weight").alias("weight")
        )
        members, metrics = materialize_with_metrics(
            members,
            entries=F.sum(when(fits_in_task, col("weight"))),
            too_wide=count_if(~fits_in_task),
        )
        num_entries = metrics["entries"] or 0
        num_blocks = estimate_partitions(spark, num_entries)
        oversized_members = None
        assignments = None
        if metrics["too_wide"]:
            oversized_members = Lookup.of(
                members.filter(~fits_in_task).select("member")
            )
        if num_entries > LABELLING_COPIES * max(max_rows, matrix_rows):
            assignments = Lookup.of(
                assign_balanced_blocks(
                    members.filter(fits_in_task), "member", get_labels(), num_blocks
                ).select("member", "block")
            )
        blocks = cls(cells, num_blocks, oversized_members, assignments)._filled()
        can_merge = (
            assignments is not None
            and extra_loads is None
            and num_blocks > _min_merged_blocks(cells)
        )
        return blocks._merged(weight_expr, max_rows // 2) if can_merge else blocks

    def addressed(self, df: DataFrame) -> DataFrame:
        """Add the ``block`` of each row's ``member``, which must occur in ``cells``. Drops ``too_wide`` members."""
        if self.places is not None:
            return self.places.attach_to(df, "member")
        if self.too_wide is not None:
            df = self.too_wide.attach_to(df, "member", "anti")
        return df.withColumn(
            "block", expr(f"CAST(pmod(xxhash64(member), {self.count}) AS int)")
        )

    def apply(
        self,
        kernel: Callable[[pa.Table], Iterator[pa.RecordBatch]],
        schema: str,
        partners: DataFrame,
        listed: Sequence[str] = ("member", "value"),
        carried: Sequence[str] = (),
        extra: DataFrame | None = None,
        on_request: Sequence[str] = (),
        requests_only: bool = False,
    ) -> DataFrame:
        """Run ``kernel`` on each block's cells together with their groups' member lists, built from ``partners``.

        Each ``listed`` column is collected into an array column named ``<name>s``, and long lists are split into
        slices. ``carried`` columns are passed through on cells, and ``extra`` rows are routed to their ``block``
        unchanged. Arrays for ``on_request`` columns are populated only for blocks that request the group via a cell
        with a null value. With ``requests_only``, only those request cells are sent, for kernels that read the
        remaining cells from the lists.
        """
        spark = partners.sparkSession
        num_partitions = cap_partitions(spark, self.count)
        num_slices_expr = f"ceil(size / {MAX_GROUP_MEMBERS.of(spark)})"
        # Each block needs a list only once. One row per cell and slice would be quadratic in the group size.
        subscriptions = self.cells.groupBy("group", "size", "block")
        subscriptions = subscriptions.agg(
            expr("bool_or(value IS NULL) AS asks"), F.min("member").alias("lowest")
        )
        subscription_expr = (
            f"struct(block, asks{', lowest' if self.ascending else ''}) AS need"
        )
        subscriptions = subscriptions.selectExpr(
            "group",
            f"explode(sequence(0, {num_slices_expr} - 1)) AS slice",
            subscription_expr,
        )
        entry = struct(*listed, *on_request).alias("entry")
        entries = partners.select(
            "group", expr(f"pmod(xxhash64(member), {num_slices_expr}) AS slice"), entry
        )
        member_lists = (
            entries.unionByName(subscriptions, allowMissingColumns=True)
            .repartition(num_partitions, "group", "slice")
            .groupBy("group", "slice")
            .agg(
                collect_list("entry").alias("entries"),
                collect_list("need").alias("needs"),
            )
            .select("group", "entries", inline("needs"))
        )
        if self.ascending:
            member_lists = member_lists.withColumn(
                "entries", expr("filter(entries, entry -> entry.member >= lowest)")
            )
        array_exprs = [f"entries.{name} AS `{name}s`" for name in listed]
        array_exprs += [
            f"if(asks, entries.{name}, array()) AS `{name}s`" for name in on_request
        ]
        member_lists = member_lists.selectExpr("group", "block", *array_exprs)
        # Give cells empty arrays, because Spark takes quadratic time to write consecutive null arrays to Arrow.
        empty_arrays = {f"{name}s": array() for name in (*listed, *on_request)}
        cells = self.cells.select("group", "member", "value", "block", *carried)
        if requests_only:
            cells = cells.filter("value IS NULL")
        if extra is not None:
            cells = cells.unionByName(extra, allowMissingColumns=True)
        kernel_input = cells.withColumns(empty_arrays).unionByName(
            member_lists, allowMissingColumns=True
        )

        def process_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from kernel(pa.Table.from_batches(batches))

        return (
            kernel_input.repartitionById(num_partitions, "block")
            .groupBy("block")
            .applyInArrow(process_block, schema)
        )

    def apply_described(
        self,
        kernel: Callable[[pa.Table], Iterator[pa.RecordBatch]],
        schema: str,
        partners: DataFrame,
        traits: Lookup,
    ) -> DataFrame:
        """Run ``apply`` followed by ``with_member_attributes``. All members must also occur in ``partners``.

        If ``traits`` is too large to broadcast, its columns are embedded in the lists to avoid shuffling the pairs.
        """
        if traits.is_small:
            return with_member_attributes(self.apply(kernel, schema, partners), traits)
        attribute_types = dict(traits.frame.drop("member").dtypes)
        attribute_fields = [
            f"{side}_{name} {dtype}"
            for side in ("member", "partner")
            for name, dtype in attribute_types.items()
        ]
        kernel = partial(described, search=kernel, traits=list(attribute_types))
        partners = traits.attach_to(partners, "member")
        return self.apply(
            kernel,
            ", ".join([schema, *attribute_fields]),
            partners,
            listed=["member", "value", *attribute_types],
        )

    def _filled(self) -> Self:
        cells = self.addressed(self.cells)
        return replace(self, cells=cells if self.places is None else materialize(cells))

    def _merged(self, weight_expr: str, capacity: int) -> Self:
        """Merge consecutive blocks while their cell count plus list weight (``weight_expr``) fits in ``capacity``.

        Blocks are initially sized as if no two members shared a list. Members of a community share most of their
        lists, which leaves spare capacity.
        """
        block_lists = (
            self.cells.selectExpr("block", "group", weight_expr)
            .groupBy("block", "group", "weight")
            .count()
        )
        loads = dict(
            block_lists.groupBy("block").agg(expr("sum(weight + count)")).collect()
        )
        capacity = min(capacity, sum(loads.values()) / _min_merged_blocks(self.cells))
        merged_ids, merged_id, current_load = [], 0, 0
        for load in (loads.get(block, 0) for block in range(self.count)):
            if current_load and current_load + load > capacity:
                merged_id, current_load = merged_id + 1, 0
            merged_ids.append(merged_id)
            current_load += load
        merged_block = from_json(lit(json.dumps(merged_ids)), "array<int>")[
            col("block")
        ]
        assignments = replace(
            self.places, frame=self.places.frame.withColumn("block", merged_block)
        )
        return replace(
            self,
            cells=self.cells.withColumn("block", merged_block),
            count=merged_id + 1,
            places=assignments,
        )


def with_member_attributes(
    pairs: DataFrame, traits: Lookup, keys: DataFrame | None = None
) -> DataFrame:
    """Join the ``traits`` lookup, keyed by ``member``, to ``pairs`` as ``member_<name>`` and ``partner_<name>``.

    Pass ``keys``, a materialized copy of the same ``member, partner`` rows, to handle skew when even a member with few
    cells can appear in most pairs.
    """
    for side in ("member", "partner"):
        side_attributes = traits.select(
            **{
                side if name == "member" else f"{side}_{name}": name
                for name in traits.frame.columns
            }
        )
        pairs = (
            side_attributes if keys is None else side_attributes.split_for(keys, [side])
        ).attach_to(pairs, side)
    return pairs


def _min_merged_blocks(cells: DataFrame) -> int:
    return MERGED_BLOCKS_PER_CORE * cells.sparkSession.sparkContext.defaultParallelism


def _typical_group_size(cells: DataFrame, capacity: int) -> int:
    """Return a group size threshold such that all larger groups together fit in ``capacity``.

    A block receives each list once, however many of its members share it, so these few groups need no extra blocks.
    """
    groups = cells.select("group", "size").distinct()
    size_buckets = (
        groups.groupBy(expr("shiftleft(1L, int(ceil(log2(size))))"))
        .agg(F.sum("size"))
        .collect()
    )
    size = 1
    for size, num_entries in sorted(size_buckets, reverse=True):
        if (capacity := capacity - num_entries) < 0 or size <= MAX_GROUP_MEMBERS.of(
            cells.sparkSession
        ) // 4:
            break
    return size
