"""Frequent itemset mining, for itemsets of any size. All methods return the same rows.

``son``
    Two scans, regardless of itemset size (Savasere, Omiecinski and Navathe, VLDB 1995). Baskets are hash-partitioned
    into blocks of bounded size. A frequent itemset is frequent in at least one block, so the locally frequent itemsets
    are the candidates, which the second scan counts. This requires few frequent items and a threshold that is still
    selective within one block. Otherwise it falls back to ``apriori``.
``apriori``
    Level-wise search (Agrawal and Srikant, VLDB 1994), for any number of items and candidates. Hash bucket counts
    prune most pairs first, and before each later level the baskets are pruned to the items that its candidates use.
``fpgrowth``
    Spark's built-in FP-Growth. All baskets that end in a given item go to one task, so it only suits moderate data
    sizes.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    conv,
    count,
    desc,
    explode,
    expr,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from goldpan.kernels.bitmaps import mine_local_itemsets
from goldpan.operators.cooccurrence import IncidenceMatrix
from goldpan.operators.itemsets.baskets import (
    MOST_BITMAP_CANDIDATES,
    EncodedBaskets,
    MinSupport,
    PrunedBaskets,
    as_min_support,
    drop_null_pairs,
    count_baskets,
    build_item_catalog,
    count_itemset_support,
    approx_basket_count,
)
from goldpan.operators.itemsets.pairs import count_pair_support
from goldpan.operators.tabular import count_by_key
from goldpan.plans.limits import MAX_GROUP_MEMBERS, MAX_TASK_ROWS
from goldpan.plans.lookup import Lookup
from goldpan.plans.parallelism import estimate_partitions, cap_partitions
from goldpan.plans.ranking import number_rows
from goldpan.plans.workspace import materialize, materialize_with_metrics

METHODS = ("son", "apriori", "fpgrowth")

# Below this per-block threshold, many itemsets are locally frequent by chance alone.
MIN_LOCAL_SUPPORT = 20


@dataclass(frozen=True)
class ItemsetLevel:
    """The frequent itemsets of one size, as materialized ``codes, support`` rows."""

    size: int
    frequent: DataFrame
    n_frequent: int
    total_support: int
    n_candidates: int | None = None


class ItemsetMiner:
    """Mines ``basket_id, item`` pairs. With ``by``, each group is mined independently, with its own threshold."""

    def __init__(
        self, pairs: DataFrame, min_support: MinSupport | int, by: Sequence[str] = ()
    ):
        self._spark = pairs.sparkSession
        self._by = list(by)
        self._catalog = self._possible_items(
            drop_null_pairs(pairs), as_min_support(min_support)
        )
        self.baskets = EncodedBaskets(pairs, self._catalog, by)

    def itemsets(self, method: str = "son") -> DataFrame:
        """Return ``by, itemset, size, support, n_baskets`` for every frequent itemset."""
        return self.baskets.decode(self.coded_itemsets(method), "n_baskets")

    def coded_itemsets(self, method: str = "son") -> DataFrame:
        """Return ``codes, support`` for every frequent itemset, using the encoding of ``baskets``."""
        if method not in METHODS:
            raise ValueError(f"Unknown method {method!r}; expected one of {METHODS}")
        return {"son": self._son, "apriori": self._apriori, "fpgrowth": self._fpgrowth}[
            method
        ]()

    def items(self) -> DataFrame:
        """Return ``item, support, share, rank`` for every frequent item, ranked by descending support, then item."""
        counted = self._catalog.attach_to(self._item_supports(), "code").filter(
            "support >= min_support"
        )
        items = counted.select(
            *self._by, "item", "support", expr("support / n_baskets AS share")
        )
        return number_rows(items, [desc("support"), *self._by, "item"], "rank", start=1)

    def pairs(self) -> DataFrame:
        """Return ``item_a, item_b, support, support_a, support_b, lift`` for every frequent pair."""
        items = Lookup.of(
            self._catalog.attach_to(self._item_supports(), "code"), matches="n"
        )
        pairs = self._pair_supports()
        pairs = items.select(
            "n_baskets", "min_support", a="code", x="item", n_x="support"
        ).attach_to(pairs, "a")
        pairs = items.select(*self._by, b="code", y="item", n_y="support").attach_to(
            pairs, "b"
        )
        return pairs.filter("n_common >= min_support").selectExpr(
            *self._by,
            "least(x, y) AS item_a",
            "greatest(x, y) AS item_b",
            "n_common AS support",
            "if(x < y, n_x, n_y) AS support_a",
            "if(x < y, n_y, n_x) AS support_b",
            "n_common / n_x * n_baskets / n_y AS lift",
        )

    def coded_pairs(self) -> DataFrame:
        """Return ``codes, support`` for the pairs that reach the lowest threshold of any group."""
        return self._pair_supports().selectExpr(
            "array(a, b) AS codes", "n_common AS support"
        )

    def candidates(self) -> DataFrame:
        """Return ``by, itemset, size, support, is_frequent`` for itemsets of size 3+ with all proper subsets frequent."""
        counted = self.baskets.support(
            generate_candidates(materialize(self.coded_itemsets()), "codes")
        )
        decoded = self.baskets.decode(counted, "min_support")
        return decoded.withColumn("is_frequent", expr("support >= min_support")).drop(
            "min_support"
        )

    def levels(self, after: ItemsetLevel | None = None) -> Iterator[ItemsetLevel]:
        """Yield Apriori levels until no candidates remain, starting at size 1 or resuming ``after`` a completed level."""
        level, baskets = after, self.baskets
        if level is None:
            yield (
                level := self._level(
                    1, self._item_supports().withColumn("codes", array("code"))
                )
            )
        # A candidate needs one frequent subset for each of its items.
        while level.n_frequent > level.size:
            if level.size == 1:
                # Every pair of frequent items is a candidate, so count pairs as they occur instead of enumerating them.
                counted = self.coded_pairs()
                n_candidates = math.comb(level.n_frequent, 2)
            else:
                candidates = self.baskets.listed(
                    generate_candidates(level.frequent, "codes")
                )
                if not candidates.rows:
                    return
                baskets = PrunedBaskets(baskets, candidates.frame, level.size + 1)
                counted = baskets.support_of_listed(candidates)
                n_candidates = candidates.rows
            yield (level := self._level(level.size + 1, counted, n_candidates))

    def restore_level(self, size: int, itemsets: DataFrame) -> ItemsetLevel:
        """Rebuild a level from stored ``by, itemset, support`` rows."""
        return self._level(size, self.baskets.encode(itemsets))

    def _possible_items(self, pairs: DataFrame, threshold: MinSupport) -> Lookup:
        """Build the catalog of items with enough rows to be frequent.

        Row counts are an upper bound on support and can be computed without shuffling the pairs.
        """
        items = count_by_key(pairs, *self._by, "item")
        basket_sizes = count_by_key(pairs, *self._by, "basket_id").groupBy(*self._by)
        group_stats = basket_sizes.agg(
            count("*").alias("n_baskets"),
            F.sum("n").alias("n_rows"),
            F.max("n").alias("longest"),
        )
        if self._by:
            items = Lookup.of(group_stats, matches="n_rows").attach_to(items, self._by)
        else:
            items = items.withColumns(
                {
                    name: expr(f"{n or 0}L")
                    for name, n in group_stats.first().asDict().items()
                }
            )
        items = items.withColumn("min_support", threshold.column("n_baskets")).filter(
            "n >= min_support"
        )

        task_rows = MAX_TASK_ROWS.of(self._spark)
        cores = self._spark.sparkContext.defaultParallelism
        min_blocks = f"ceil(greatest(n_rows, 8 * n_baskets) / {task_rows})"
        max_blocks = f"min_support div {MIN_LOCAL_SUPPORT}"
        return build_item_catalog(
            items.withColumn(
                "blocks", expr(f"greatest({min_blocks}, least({cores}, {max_blocks}))")
            ),
            self._by,
            rows=F.sum("n"),
            longest=F.max("longest"),
            lowest_support=coalesce(F.min("min_support"), lit(1)),
            diluted=expr(f"count_if(blocks > greatest(1, {max_blocks}))"),
        )

    def _son(self) -> DataFrame:
        if self._catalog.totals["diluted"] or not self._has_few_items():
            return self._apriori()
        lists = self.baskets.lists.withColumn("code", col("codes")[0])
        blocks = self._catalog.attach_to(lists, "code").selectExpr(
            *self._by,
            "pmod(xxhash64(basket_id), blocks) AS block",
            "min_support / blocks AS local_support",
            "codes",
        )
        candidate_limit = MOST_BITMAP_CANDIDATES + 1
        # Assign a group's blocks to consecutive partitions; hash partitioning on so few keys would cause skew.
        n_partitions = cap_partitions(
            self._spark,
            estimate_partitions(self._spark, self._catalog.totals["rows"] or 0),
        )
        partition_id = pmod(
            F.hash(lit(0), *self._by) + col("block"), lit(n_partitions)
        ).cast("int")
        blocks = (
            blocks.withColumn("task", partition_id)
            .repartitionById(n_partitions, "task")
            .groupBy("task", *self._by, "block")
        )
        local_itemsets = blocks.applyInArrow(
            lambda block: mine_local_itemsets(block, candidate_limit),
            "codes array<bigint>",
        )
        candidates = self.baskets.listed(local_itemsets.distinct())
        if candidates.rows >= candidate_limit:
            return self._apriori()
        return self._frequent(self.baskets.support_of_listed(candidates))

    def _apriori(self) -> DataFrame:
        return reduce(DataFrame.union, [level.frequent for level in self.levels()])

    def _fpgrowth(self) -> DataFrame:
        lowest_support = self._catalog.totals["lowest_support"]
        if (
            not self.baskets.fits_lists
            or (n_baskets := self.baskets.lists.count()) < lowest_support
        ):
            return self._apriori()
        # Spark rounds minSupport * count up; subtract 0.5 so that floating-point error cannot raise the threshold.
        model = FPGrowth(
            itemsCol="codes", minSupport=(lowest_support - 0.5) / n_baskets
        ).fit(self.baskets.lists)
        return self._frequent(
            model.freqItemsets.selectExpr(
                "sort_array(items) AS codes", "freq AS support"
            )
        )

    def _has_few_items(self) -> bool:
        limit = MAX_GROUP_MEMBERS.of(self._spark)
        if self._catalog.rows <= limit:
            return True
        return (
            self.baskets.fits_lists
            and count_by_key(self._catalog.frame, *self._by)
            .filter(f"n > {limit}")
            .isEmpty()
        )

    def _has_short_baskets(self) -> bool:
        """Return whether every basket is short enough to collect into an array and expand into pairs without a join."""
        return min(
            self._catalog.totals["longest"] or 0, self._catalog.rows
        ) <= MAX_GROUP_MEMBERS.of(self._spark)

    def _item_supports(self) -> DataFrame:
        if self._has_short_baskets():
            occurrences = self.baskets.lists.select(explode("codes").alias("code"))
        else:
            occurrences = self.baskets.memberships
        return occurrences.groupBy("code").agg(count("*").alias("support"))

    def _pair_supports(self) -> DataFrame:
        """Return ``a, b, n_common`` for the pairs of codes that reach the lowest threshold."""
        lowest_support = self._catalog.totals["lowest_support"]
        if self._has_short_baskets():
            n_pairs = self.baskets.lists.selectExpr(
                "sum(size(codes) * (size(codes) - 1D) / 2)"
            ).first()[0]
            return count_pair_support(self.baskets.lists, n_pairs or 0, lowest_support)
        entries = self.baskets.memberships.selectExpr(
            "basket_id AS group", "code AS member", "1D AS value"
        )
        return IncidenceMatrix.of(entries).stored().pairs_sharing(lowest_support)

    def _frequent(self, counted: DataFrame) -> DataFrame:
        if not self._by:
            return counted.filter(
                col("support") >= self._catalog.totals["lowest_support"]
            ).select("codes", "support")
        thresholds = self._catalog.select("code", "min_support")
        with_thresholds = thresholds.attach_to(
            counted.withColumn("code", col("codes")[0]), "code"
        )
        return with_thresholds.filter("support >= min_support").select(
            "codes", "support"
        )

    def _level(
        self, size: int, counted: DataFrame, n_candidates: int | None = None
    ) -> ItemsetLevel:
        frequent, metrics = materialize_with_metrics(
            self._frequent(counted), n=count("*"), support=F.sum("support")
        )
        return ItemsetLevel(
            size, frequent, metrics["n"], metrics["support"] or 0, n_candidates
        )


def mine_frequent_itemsets(
    pairs: DataFrame, min_support: MinSupport | int, method: str = "son"
) -> DataFrame:
    """Return ``itemset, size, support`` for every non-empty itemset whose support reaches ``min_support``."""
    return ItemsetMiner(pairs, min_support).itemsets(method).drop("n_baskets")


def generate_candidates(frequent: DataFrame, itemset_col: str = "itemset") -> DataFrame:
    """Generate the (k+1)-itemsets whose k-subsets are all in ``itemset_col``, for k >= 2 (Apriori join and prune).

    Two itemsets that differ only in their last item form a candidate. With the rarest item first, as in encoded
    itemsets, a popular item is never the shared prefix, which limits skew on the join key.
    """
    itemsets = frequent.select(col(itemset_col).alias("members")).filter(
        "size(members) >= 2"
    )
    by_prefix = itemsets.selectExpr(
        "slice(members, 1, size(members) - 1) AS prefix",
        "element_at(members, -1) AS last",
    )
    joined = by_prefix.join(
        by_prefix.withColumnRenamed("last", "added"), "prefix"
    ).filter("last < added")
    subsets = joined.selectExpr(
        "concat(prefix, array(last, added)) AS larger", "explode(prefix) AS left_out"
    )
    frequent_subsets = subsets.join(
        itemsets, expr("array_remove(larger, left_out) = members"), "semi"
    )
    return (
        count_by_key(frequent_subsets, "larger")
        .filter("n = size(larger) - 2")
        .select(col("larger").alias(itemset_col))
    )


def compute_son_candidates(
    pairs: DataFrame, min_support: MinSupport, chunks: int
) -> DataFrame:
    """Run both SON passes over up to 16 deterministic chunks, assigned by the first hex digit of the basket id's MD5.

    Returns ``itemset, n_chunks, support, is_frequent`` for each itemset that reaches the per-chunk threshold in at
    least one chunk. A chunk is a fixed fraction of the data, so each one is itself mined in parallel.
    """
    if not 1 <= chunks <= 16:
        raise ValueError(f"chunks must be from 1 to 16, got {chunks}")
    threshold = min_support.of(count_baskets(pairs))
    chunked = pairs.withColumn(
        "chunk", conv(substring(md5("basket_id"), 1, 1), 16, 10).cast("int") % chunks
    )
    local_itemsets = ItemsetMiner(
        chunked, math.ceil(threshold / chunks), by=["chunk"]
    ).itemsets()
    counted = count_itemset_support(
        pairs, materialize(merge_candidates(local_itemsets))
    )
    return counted.withColumn("is_frequent", col("support") >= threshold)


def merge_candidates(local_itemsets: DataFrame) -> DataFrame:
    """Deduplicate the per-chunk itemsets, returning ``itemset, n_chunks``."""
    return local_itemsets.groupBy("itemset").agg(
        count("*").cast("int").alias("n_chunks")
    )


def estimate_frequent_itemsets(
    pairs: DataFrame, min_support: MinSupport, sample_support: int = 800
) -> DataFrame:
    """Return ``itemset, size, support_estimate`` from a deterministic sample of whole baskets.

    The sample is just large enough for an itemset at the threshold to occur ``sample_support`` times, so its size does
    not grow with the data, and supports have a relative standard error of at most ``sample_support ** -0.5`` (3.5%).
    """
    threshold = min_support.of(
        drop_null_pairs(pairs).agg(approx_basket_count(precision=16)).first()[0]
    )
    sample_rate = min(1.0, sample_support / threshold)
    sample = pairs.filter(
        shiftrightunsigned(xxhash64("basket_id", lit("sample")), 11)
        < sample_rate * 2**53
    )
    frequent = mine_frequent_itemsets(sample, min(threshold, sample_support))
    return frequent.select(
        "itemset",
        "size",
        F.round(col("support") / sample_rate).cast("bigint").alias("support_estimate"),
    )
