"""Distributed matching of any number of candidate itemsets against the baskets that may contain them.

Candidates are hash-partitioned into shards by their rarest item. A basket is sent to a shard once, only if one of its
items hashes there, and only as the suffix starting at that item. Each task matches its baskets against a prefix trie of
the shard's candidates, which avoids a cross join. To handle skew, a shard with too many candidates is split into
*parts*, and one with too many baskets into *portions*; each (part, portion) combination is processed as one tile.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    explode,
    expr,
    sort_array,
)

from goldpan.plans.limits import MAX_TASK_ROWS
from goldpan.plans.lookup import Lookup
from goldpan.plans.parallelism import in_tiles


def match_in_tiles(
    candidates: Lookup,
    short_baskets: DataFrame,
    long_baskets: DataFrame | None,
    kernel: Callable[[pa.Table, pa.Table], pa.Table | Iterator[pa.RecordBatch]],
    schema: str,
    run: Callable[..., DataFrame] = in_tiles,
) -> DataFrame:
    """Run ``kernel`` on ``candidate, codes`` and ``basket_id, codes`` rows, so that each match is in exactly one tile.

    ``long_baskets`` has ``basket_id, code`` rows for the baskets too long to be arrays in ``short_baskets``. For a
    kernel that yields batches, pass ``run=in_streamed_tiles``.
    """
    spark = short_baskets.sparkSession
    max_part_size = max(64, MAX_TASK_ROWS.of(spark) // 8)
    shard_expr = f"pmod(xxhash64({{}}), {max(1, math.ceil(2 * candidates.rows / max_part_size))})".format
    itemsets = candidates.frame.selectExpr(
        "candidate", "codes", f"{shard_expr('codes[0]')} AS shard"
    )
    baskets = short_baskets.withColumn(
        "shards", expr(f"transform(codes, code -> {shard_expr('code')})")
    )
    baskets = baskets.withColumn("shard", explode(array_distinct("shards"))).selectExpr(
        "shard",
        "basket_id",
        "slice(codes, CAST(array_position(shards, shard) AS int), size(codes)) AS codes",
    )
    if long_baskets is not None:
        baskets = baskets.union(_project_baskets_to_shards(long_baskets, itemsets))

    shard_sizes = itemsets.selectExpr("shard", "1L AS sets", "0L AS entries")
    shard_sizes = shard_sizes.union(
        baskets.selectExpr("shard", "0", "size(codes)")
    ).groupBy("shard")
    shard_sizes = shard_sizes.agg(
        F.sum("sets").alias("sets"), F.sum("entries").alias("entries")
    )
    shards = Lookup.of(
        shard_sizes.filter("sets > 0 AND entries > 0"),
        matches="entries",
        entries=F.sum("entries"),
    )
    n_entries = shards.totals["entries"] or 0
    portion_size = min(
        4 * max_part_size,
        max(
            max_part_size // 8, 256, n_entries // spark.sparkContext.defaultParallelism
        ),
    )
    n_parts = f"ceil(sets / {max_part_size})"
    n_portions = f"ceil(entries / {portion_size})"

    def assign_tiles(
        df: DataFrame, key: str, salt: tuple[str, str], fanout: tuple[str, str]
    ) -> DataFrame:
        tile_exprs = (
            f"pmod(xxhash64({key}), {salt[1]}) AS {salt[0]}",
            f"explode(sequence(0L, {fanout[1]} - 1)) AS {fanout[0]}",
        )
        return shards.attach_to(df, "shard").selectExpr(
            "shard", key, "codes", *tile_exprs
        )

    itemsets = assign_tiles(
        itemsets, "candidate", salt=("part", n_parts), fanout=("portion", n_portions)
    )
    baskets = assign_tiles(
        baskets, "basket_id", salt=("portion", n_portions), fanout=("part", n_parts)
    )
    n_tiles = 2 * (1 + shards.rows + n_entries // portion_size)
    return run(itemsets, baskets, ["shard", "part", "portion"], n_tiles, kernel, schema)


def _project_baskets_to_shards(
    memberships: DataFrame, itemsets: DataFrame
) -> DataFrame:
    """Project each basket onto the items used by each shard's candidates, which bounds its length."""
    shard_codes = itemsets.select("shard", explode("codes").alias("code")).distinct()
    projected = (
        Lookup.of(shard_codes)
        .attach_evenly(memberships, ["code"])
        .groupBy("shard", "basket_id")
    )
    return projected.agg(sort_array(collect_list("code")).alias("codes"))
