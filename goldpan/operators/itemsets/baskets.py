"""Basket encoding, minimum support thresholds, and support counting for given itemsets."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from goldpan.kernels.bitmaps import count_candidates
from goldpan.kernels.tries import count_holders, stream_holders
from goldpan.operators.itemsets.tries import match_in_tiles
from goldpan.operators.tabular import count_by_key
from goldpan.plans.limits import MAX_GROUP_MEMBERS
from goldpan.plans.lookup import Lookup
from goldpan.plans.parallelism import in_streamed_tiles
from goldpan.plans.ranking import with_ordered_codes
from goldpan.plans.workspace import materialize, materialize_with_metrics

# Bitmaps test every candidate against every basket. Beyond this many candidates, prefix tries do less work.
MOST_BITMAP_CANDIDATES = 200_000


@dataclass(frozen=True)
class MinSupport:
    """Minimum support: a ``share`` of the baskets, rounded up, and at least ``count``. Uses exact arithmetic."""

    count: int = 1
    share: Fraction = Fraction(0)

    def __post_init__(self) -> None:
        if self.count < 1 or not 0 <= self.share <= 1:
            raise ValueError(
                f"A support needs a count of at least 1 and a share from 0 to 1: {self}"
            )

    def of(self, n_baskets: int) -> int:
        return max(self.count, math.ceil(self.share * n_baskets))

    def column(self, n_baskets: str) -> Column:
        numerator, denominator = self.share.as_integer_ratio()
        return expr(
            f"greatest({self.count}L, (`{n_baskets}` * {numerator} + {denominator - 1}) div {denominator})"
        )


def as_min_support(min_support: MinSupport | int) -> MinSupport:
    return MinSupport(min_support) if isinstance(min_support, int) else min_support


def drop_null_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.filter("basket_id IS NOT NULL AND item IS NOT NULL")


def count_baskets(pairs: DataFrame) -> int:
    return drop_null_pairs(pairs).select("basket_id").distinct().count()


def build_item_catalog(
    items: DataFrame, by: Sequence[str] = (), **totals: Column
) -> Lookup:
    """Assign each ``item`` a ``code`` in order of its row count ``n``, so rarer items get lower codes."""
    return Lookup.of(
        with_ordered_codes(items, ["n", *by, "item"], "code"), matches="n", **totals
    )


class EncodedBaskets:
    """Baskets filtered to the items in a catalog, with itemsets encoded as ascending ``codes`` (rarest item first).

    With ``by``, each group gets its own codes and basket ids, which keeps the groups separate in all downstream steps.
    """

    def __init__(self, pairs: DataFrame, catalog: Lookup, by: Sequence[str] = ()):
        self.catalog, self.by = catalog, list(by)
        self._spark = pairs.sparkSession
        self._pairs = catalog.attach_to(
            drop_null_pairs(pairs).select(*by, "basket_id", "item"), [*by, "item"]
        )
        if by:
            self._pairs = self._pairs.withColumn(
                "basket_id", to_json(struct(*by, "basket_id"))
            )

    @cached_property
    def memberships(self) -> DataFrame:
        """The distinct ``basket_id, code`` rows."""
        return materialize(self._pairs.select("basket_id", "code").distinct())

    @property
    def fits_lists(self) -> bool:
        """Whether the catalog is small enough to guarantee that every basket fits in an array."""
        return self.catalog.rows <= self._longest_list

    @cached_property
    def lists(self) -> DataFrame:
        """One ``basket_id, codes`` row per basket. Use only when basket length is known to be bounded."""
        return materialize(_collect_basket_codes(self._pairs))

    def support(self, candidates: DataFrame) -> DataFrame:
        """Add a ``support`` column to candidates with non-empty ``codes``."""
        return self.support_of_listed(self.listed(candidates))

    def listed(self, candidates: DataFrame) -> Lookup:
        """Assign candidate ids and build the lookup that ``support_of_listed`` expects."""
        return Lookup.of(
            candidates.withColumn("candidate", monotonically_increasing_id())
        )

    def support_of_listed(self, candidates: Lookup) -> DataFrame:
        """Add ``support``. A small candidate set is broadcast and counted in one scan; a large one uses tries."""
        can_broadcast = (
            candidates.is_small and 0 < candidates.rows <= MOST_BITMAP_CANDIDATES
        )
        count_support = (
            self._count_by_bitmaps
            if can_broadcast and self.fits_lists
            else self._count_in_tries
        )
        counted = candidates.frame.join(count_support(candidates), "candidate", "left")
        return counted.drop("candidate").fillna(0, "support")

    def holders(self, candidates: Lookup) -> DataFrame:
        """Return ``candidate, basket_id`` for each candidate id and each basket that contains all its ``codes``."""
        id_type = self._pairs.schema["basket_id"].dataType.simpleString()
        schema = f"candidate bigint, basket_id {id_type}"
        return match_in_tiles(
            candidates, *self._by_length, stream_holders, schema, run=in_streamed_tiles
        )

    def encode(self, itemsets: DataFrame) -> DataFrame:
        """Add a ``codes`` column to distinct rows with a non-empty ``itemset`` of catalog items."""
        items = itemsets.withColumn("item", explode("itemset"))
        encoded = self.catalog.select(*self.by, "item", "code").attach_to(
            items, [*self.by, "item"]
        )
        return encoded.groupBy(*itemsets.columns).agg(
            sort_array(collect_list("code")).alias("codes")
        )

    def decode(self, counted: DataFrame, *extra_cols: str) -> DataFrame:
        """Decode ``codes, support`` to ``by, itemset, size, support``, plus the catalog's per-group ``extra_cols``."""
        items = counted.select("codes", "support", explode("codes").alias("code"))
        grouped = self.catalog.attach_to(items, "code").groupBy(
            *self.by, *extra_cols, "codes", "support"
        )
        itemsets = grouped.agg(sort_array(collect_list("item")).alias("itemset"))
        return itemsets.select(
            *self.by, "itemset", F.size("codes").alias("size"), "support", *extra_cols
        )

    @property
    def _longest_list(self) -> int:
        return 16 * MAX_GROUP_MEMBERS.of(self._spark)

    @cached_property
    def _by_length(self) -> tuple[DataFrame, DataFrame | None]:
        """The baskets that fit in arrays, and the membership rows of the oversized ones (``None`` if all fit)."""
        if self.fits_lists:
            return self.lists, None
        sizes = count_by_key(self.memberships, "basket_id")
        long_ids = Lookup.of(
            sizes.filter(col("n") > self._longest_list), matches="n"
        ).select("basket_id")
        if not long_ids.rows:
            return self.lists, None
        short_rows, long_rows = (
            long_ids.attach_to(self.memberships, "basket_id", how)
            for how in ("anti", "semi")
        )
        return materialize(_collect_basket_codes(short_rows)), long_rows

    def _count_by_bitmaps(self, candidates: Lookup) -> DataFrame:
        candidates_bc = self._spark.sparkContext.broadcast(
            candidates.frame.select("candidate", "codes").toArrow()
        )
        partial_counts = self.lists.select("codes").mapInArrow(
            lambda batches: count_candidates(batches, candidates_bc.value),
            "candidate bigint, support bigint",
        )
        return partial_counts.groupBy("candidate").agg(
            F.sum("support").alias("support")
        )

    def _count_in_tries(self, candidates: Lookup) -> DataFrame:
        partial_counts = match_in_tiles(
            candidates,
            *self._by_length,
            count_holders,
            "candidate bigint, support bigint",
        )
        return partial_counts.groupBy("candidate").agg(
            F.sum("support").alias("support")
        )


class PrunedBaskets(EncodedBaskets):
    """Baskets pruned to the items used by ``candidates``. ``lists`` also drops baskets left with under ``size`` items."""

    def __init__(self, baskets: EncodedBaskets, candidates: DataFrame, size: int):
        used_codes = candidates.select(explode("codes").alias("code")).distinct()
        self.catalog = Lookup.of(
            baskets.catalog.frame.join(used_codes, "code", "semi"), matches="n"
        )
        self.by = baskets.by
        self._spark = baskets._spark
        self._wider = baskets
        self._size = size

    @cached_property
    def _pairs(self) -> DataFrame:
        return self.catalog.select("code").attach_to(
            self._wider.memberships, "code", "semi"
        )

    @cached_property
    def memberships(self) -> DataFrame:
        return materialize(self._pairs.select("basket_id", "code"))

    @cached_property
    def lists(self) -> DataFrame:
        """The pruned ``basket_id, codes`` rows. Parent baskets that are already arrays are filtered without a shuffle."""
        if self._wider.fits_lists:
            in_list = ", ".join(
                f"{code}L" for (code,) in self.catalog.frame.select("code").collect()
            )
            lists = self._wider.lists.withColumn(
                "codes", expr(f"filter(codes, code -> code IN ({in_list or 'NULL'}))")
            )
        else:
            lists = _collect_basket_codes(self.memberships)
        return materialize(lists.filter(F.size("codes") >= self._size))


def _collect_basket_codes(memberships: DataFrame) -> DataFrame:
    return memberships.groupBy("basket_id").agg(
        sort_array(collect_set("code")).alias("codes")
    )


def count_itemset_support(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the ``support`` of each row's ``itemset``, frequent or not. The empty itemset matches every basket."""
    itemsets, metrics = materialize_with_metrics(
        candidates.select("itemset").distinct(), empty=count_if(F.size("itemset") == 0)
    )
    used_items = itemsets.select(explode("itemset").alias("item")).distinct()
    baskets = EncodedBaskets(
        pairs,
        build_item_catalog(
            used_items.join(count_by_key(pairs, "item"), "item", "left").fillna(0)
        ),
    )
    supports = baskets.support(baskets.encode(itemsets)).select("itemset", "support")
    counted = candidates.join(supports, "itemset", "left").select(
        *candidates.columns, "support"
    )
    return (
        counted.fillna(count_baskets(pairs), "support") if metrics["empty"] else counted
    )


def normalize_itemset(itemset: Column) -> Column:
    """Drop nulls, deduplicate and sort the items in ascending order. A null array becomes the empty itemset."""
    return sort_array(array_distinct(array_compact(coalesce(itemset, array()))))


def approx_basket_count(precision: int) -> Column:
    """Return a HyperLogLog count of distinct baskets, with a relative error of about ``2 ** (-precision / 2)``."""
    return hll_sketch_estimate(hll_sketch_agg(xxhash64("basket_id"), precision))


def estimate_item_support(pairs: DataFrame, precision: int = 13) -> DataFrame:
    """Return ``item, n_rows, support_estimate``. Only sketches are shuffled; a rare item's takes just a few bytes."""
    n_rows = F.count("*")
    estimate = least(greatest(approx_basket_count(precision), lit(1)), n_rows)
    return (
        drop_null_pairs(pairs)
        .groupBy("item")
        .agg(n_rows.alias("n_rows"), estimate.alias("support_estimate"))
    )
