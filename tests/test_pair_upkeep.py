"""Tests for the shuffle cost of incremental pair support updates when the baskets exceed the broadcast limit."""

from collections import Counter
from itertools import combinations

from goldpan.operators.itemsets.baskets import MinSupport
from goldpan.plans.limits import MAX_BROADCAST_BYTES
from goldpan.sources.schemas import BASKET_SCHEMA
from goldpan.streaming.baskets import FrequentPairs
from tests.support import assert_rows, settings, shuffled, table


def test_batch_shuffles_stored_rows_at_most_twice(spark, tmp_path):
    baskets = {
        str(n): [f"i{(n + offset) % 30}" for offset in range(21)] for n in range(600)
    }
    stored_rows = [
        (basket, item) for basket, items in baskets.items() for item in items[1:]
    ]
    job = FrequentPairs(spark, str(tmp_path), MinSupport(20))
    with settings(
        spark, {MAX_BROADCAST_BYTES: 4000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        job.apply(table(spark, stored_rows, BASKET_SCHEMA), 1)
        with shuffled(spark) as shuffle_metrics:
            job.apply(
                table(
                    spark,
                    [
                        stored_rows[0],
                        *((key, items[0]) for key, items in baskets.items()),
                    ],
                    BASKET_SCHEMA,
                ),
                2,
            )
    supports = Counter(
        itemset
        for items in baskets.values()
        for n in (1, 2)
        for itemset in combinations(sorted(items), n)
    )
    assert_rows(
        job.result(),
        [
            (list(itemset), len(itemset), support)
            for itemset, support in supports.items()
        ],
    )
    assert shuffle_metrics["rows"] < 3 * len(stored_rows)
