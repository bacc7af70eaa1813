"""Top-N retrieval of unrated items from a factor model, without scoring every user-item pair.

A score is bounded by the product of the two vector norms, so items are split into blocks by descending norm. Every
user is scored against the first block, and then only against blocks that could still improve their top N
(Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015). The result is exact.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from goldpan.functions.numeric import EPSILON, dot
from goldpan.kernels.factors import best_unrated
from goldpan.operators.ratings import ITEM, PAIR_KEY, USER
from goldpan.operators.ratings.factorization import FactorModel
from goldpan.plans.lookup import Lookup
from goldpan.plans.parallelism import estimate_partitions
from goldpan.plans.ranking import number_rows, top_k
from goldpan.plans.workspace import materialize

# Approximate number of users that a task scores against one block at a time.
USERS_PER_TILE = 1024

# Number of vector norm bands used to equi-join users to their remaining candidate blocks.
LENGTH_BANDS = 100


def recommend_items(
    model: FactorModel, ratings: DataFrame, n: int = 10, block_size: int = 512
) -> DataFrame:
    """Return ``user_id, rank, item_id, score``: each user's top ``n`` items by dot product, excluding rated items."""
    norm = sqrt(dot("factors", "factors", model.settings.rank)).alias("length")
    users = model.factors[USER].frame.select(col("id").alias(USER), "factors", norm)
    items = model.factors[ITEM].frame.select(
        col("id").alias(ITEM), "n_ratings", "factors", norm
    )
    items = number_rows(items, [desc("length"), ITEM], "place")
    items = items.selectExpr(
        "*", f"place div {block_size} AS block", f"place % {block_size} AS slot"
    )
    items = Lookup.of(
        items,
        matches="n_ratings",
        longest_later=expr("max(if(block > 0, length, NULL))"),
    )
    num_shards = max(1, math.ceil(model.factors[USER].rows / USERS_PER_TILE))
    num_partitions = estimate_partitions(
        users.sparkSession, n * model.settings.rank * model.factors[USER].rows
    )

    def get_rated_slots(candidate_items: DataFrame) -> DataFrame:
        slots = Lookup.of(
            candidate_items.select(ITEM, "block", "slot", "n_ratings"),
            matches="n_ratings",
        )
        return slots.select(ITEM, "block", "slot").attach_to(
            ratings.select(*PAIR_KEY), ITEM
        )

    def score_blocks(requests: DataFrame, rated_slots: DataFrame) -> DataFrame:
        requests = requests.withColumn("shard", pmod(xxhash64(USER), lit(num_shards)))
        rated_slots = rated_slots.groupBy(USER, "block").agg(
            collect_set("slot").alias("rated")
        )
        requests = requests.join(rated_slots, [USER, "block"], "left").withColumn(
            "rated", coalesce("rated", array())
        )
        requests = materialize(requests)
        tiles = build_item_tiles(
            items.frame, requests, num_partitions, block_size
        ).groupBy("tile_block", "tile_shard")
        requests = requests.repartition(num_partitions, "block", "shard").groupBy(
            "block", "shard"
        )
        return requests.cogroup(tiles).applyInArrow(
            lambda left, right: best_unrated(left, right, n),
            "user_id string, rank int, item_id string, score double",
        )

    initial_top_n = score_blocks(
        users.withColumn("block", expr("0L")),
        get_rated_slots(items.frame.filter("block = 0")),
    )
    max_norm = items.totals["longest_later"]
    if max_norm is None:
        return initial_top_n

    initial_top_n = materialize(initial_top_n)
    score_thresholds = users.join(
        initial_top_n.filter(col("rank") == n).select(USER, "score"), USER, "left"
    )
    required_norm = coalesce(try_divide("score", "length") - EPSILON, lit(0.0))
    pending_users = score_thresholds.select(
        USER, "factors", required_norm.alias("needed")
    ).filter(col("needed") <= max_norm)
    bands = sequence(_length_band(col("needed"), max_norm), lit(LENGTH_BANDS))
    pending_users = pending_users.withColumn("band", explode(bands))
    blocks = items.frame.filter("block > 0 AND slot = 0")
    blocks = blocks.select(
        "block",
        col("length").alias("reach"),
        _length_band(col("length"), max_norm).alias("band"),
    )
    candidate_blocks = (
        Lookup.of(blocks).attach_to(pending_users, "band").filter("reach >= needed")
    )
    candidate_blocks = Lookup.of(
        candidate_blocks.select(USER, "factors", "block"), last=F.max("block")
    )
    if not candidate_blocks.rows:
        return initial_top_n
    excluded_slots = get_rated_slots(
        items.frame.filter(col("block") <= candidate_blocks.totals["last"])
    )
    remaining_top_n = score_blocks(
        candidate_blocks.frame,
        candidate_blocks.select(USER, "block").attach_to(
            excluded_slots, [USER, "block"], "semi"
        ),
    )
    return top_k(
        initial_top_n.unionByName(remaining_top_n), [USER], [desc("score"), ITEM], n
    )


def build_item_tiles(
    items: DataFrame, requests: DataFrame, num_partitions: int, block_size: int
) -> DataFrame:
    """Build one row per requested block and user shard, containing the block's ``items``.

    The keys are repartitioned before the items are joined, so a block requested by every user is replicated in the
    tasks that use it.
    """
    tile_keys = requests.selectExpr(
        "block AS tile_block", "shard AS tile_shard"
    ).distinct()
    item_array = collect_list(struct(ITEM, "slot", "factors")).alias("items")
    replicated_counts = tile_keys.groupBy("tile_block").agg(
        (count("*") * block_size).alias("copied")
    )
    blocks = (
        items.groupBy(col("block").alias("tile_block"))
        .agg(item_array)
        .join(replicated_counts, "tile_block")
    )
    partitioned_keys = tile_keys.repartition(num_partitions, "tile_block", "tile_shard")
    return Lookup.of(blocks, matches="copied").attach_to(partitioned_keys, "tile_block")


def _length_band(norm: Column, max_norm: float) -> Column:
    """Bucket a vector norm into a band from 0 to ``LENGTH_BANDS``, the band of ``max_norm``."""
    return floor(greatest(norm, lit(0.0)) / (max_norm or 1.0) * LENGTH_BANDS)
