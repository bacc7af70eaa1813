"""A suffix array with longest common prefixes over many sequences, by prefix doubling (Manber and Myers, 1993).

Only built-in functions are used. Windows span one sequence at most; equal suffixes are counted, not gathered.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, col, lead, when

from goldpan.llm.execution import make_corpus_lookup
from goldpan.plans.ranking import number_rows, with_ordered_codes
from goldpan.plans.workspace import materialize, materialize_with_metrics


class SuffixArray:
    """Sorts the suffixes of ``symbols``, which has one row for each element of each sequence.

    ``at`` is a unique position that rises by one within a sequence, ``symbol`` a non-negative integer, ``length``
    the number of elements from here to the sequence's end, and ``size`` that of the whole sequence.
    """

    def __init__(self, symbols: DataFrame):
        rank = col("symbol").cast("long")
        first = symbols.select(
            "at", "length", "size", rank.alias("rank"), array(rank).alias("order")
        )
        first, longest = materialize_with_metrics(first, size=F.max("size"))
        # Level k ranks the first 2 ** k elements of each suffix. Sequences that are sorted already take no part.
        self._levels, settled, step = [first], [], 1
        while step < (longest["size"] or 0):
            settled.append(self._levels[-1].filter(col("size") <= step))
            self._levels.append(
                _double_prefix_ranks(self._levels[-1].filter(col("size") > step), step)
            )
            step *= 2
        self._suffixes = reduce(DataFrame.union, settled, self._levels[-1])

    def entries(self) -> DataFrame:
        """One row per distinct suffix: its ``index`` in sorted order, its ``first`` position and its ``length``.

        ``lcp`` is the number of leading elements that it shares with the entry before, whose first position is
        ``previous``. Both are null where the two share nothing.
        """
        distinct = self._suffixes.groupBy("order").agg(
            F.min("at").alias("first"), F.min("length").alias("length")
        )
        entries = (
            number_rows(distinct, ["order"], "index")
            .withColumn("symbol", col("order")[0])
            .drop("order")
        )
        before = entries.selectExpr(
            "index + 1 AS index",
            "symbol",
            "first AS previous",
            "length AS other_length",
        )
        pairs = entries.join(before, ["index", "symbol"]).selectExpr(
            "index",
            "first",
            "previous",
            "least(length, other_length) AS most",
            "1L AS lcp",
        )
        # A binary search: from the longest step down, advance wherever the two ranks of that level agree.
        for level in reversed(range(len(self._levels) - 1)):
            ranks = self._levels[level].select("at", "rank")
            for side in ("first", "previous"):
                pairs = pairs.withColumn("at", col(side) + col("lcp")).join(
                    ranks, "at", "left"
                )
                pairs = pairs.withColumnRenamed("rank", f"{side}_rank")
            longer = col("lcp") + 2**level
            agree = (col("first_rank") == col("previous_rank")) & (
                longer <= col("most")
            )
            lcp = when(agree, longer).otherwise(col("lcp")).alias("lcp")
            pairs = pairs.select("index", "first", "previous", "most", lcp)
        return entries.drop("symbol").join(
            pairs.select("index", "previous", "lcp"), "index", "left"
        )


def _double_prefix_ranks(ranked: DataFrame, step: int) -> DataFrame:
    """From the ranks of prefixes of ``step`` elements to those of twice as many.

    ``order`` lists a suffix's ranks up to the level that covers all of it, so that it sorts against any other.
    """
    sequence = Window.partitionBy(col("at") + col("length")).orderBy("at")
    paired = ranked.withColumn("next", lead("rank", step, -1).over(sequence))
    codes = with_ordered_codes(
        paired.groupBy("rank", "next").count(), ["rank", "next"], "code"
    )
    coded = make_corpus_lookup(codes, matches="count").attach_to(
        paired, ["rank", "next"]
    )
    order = when(col("length") > step, array_append("order", col("code"))).otherwise(
        col("order")
    )
    return materialize(
        coded.select(
            "at", "length", "size", col("code").alias("rank"), order.alias("order")
        )
    )
