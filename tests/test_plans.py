"""Tests for the shared DataFrame utilities."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, spark_partition_id

from goldpan.plans.limits import MAX_BROADCAST_BYTES, MAX_TASK_ROWS
from goldpan.plans.lookup import Lookup, deterministic_salt
from goldpan.plans.parallelism import map_concurrently, repartition_if_small
from goldpan.plans.ranking import number_rows, top_k
from goldpan.plans.workspace import (
    materialize_with_metrics,
    new_scratch_path,
    get_checkpoint_dir,
)
from tests.support import assert_rows, get_executed_plan, settings, table


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_materialize_with_metrics_handles_empty_input(spark):
    df, metrics = materialize_with_metrics(
        spark.range(5).filter("id > 9"), n=count("*"), top=F.max("id")
    )
    assert df.isEmpty() and metrics == {"n": 0, "top": None}


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark):
    with settings(
        spark, {MAX_BROADCAST_BYTES: 5000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        narrow_lookup = Lookup.of(spark.range(100))
        wide_lookup = Lookup.of(
            spark.range(1).withColumn(
                "nested", expr("array(struct(array(repeat('x', 6000))))")
            )
        )
        assert "BroadcastHashJoin" in get_executed_plan(
            narrow_lookup.attach_to(spark.range(9), "id")
        )
        assert "Broadcast" not in get_executed_plan(
            wide_lookup.attach_to(spark.range(9), "id")
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, tiny_limits, how):
    keys = ["hot"] * 60 + ["cold", "unknown", None]
    facts_df = table(
        spark, [(key, idx % 50) for idx, key in enumerate(keys)], "key string, x int"
    )
    lookup_df = table(
        spark,
        [("hot", 60), ("hot", 30), ("cold", 1), ("unused", 99)],
        "id string, n int",
    )
    joined_df = (
        Lookup.of(lookup_df, matches="n")
        .select("n", key="id")
        .attach_to(facts_df, "key", how)
    )
    assert_rows(joined_df, facts_df.join(lookup_df.toDF("key", "n"), "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    facts_df = spark.range(3000).selectExpr("id", "if(id < 2000, -1, id) AS key")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(
        spark, {MAX_BROADCAST_BYTES: 0, MAX_TASK_ROWS: 50, **shuffle_join_conf}
    ):
        joined_df = Lookup.of(
            facts_df.groupBy("key").count(), matches="count"
        ).attach_to(facts_df, "key")
        assert (
            max(
                row["count"]
                for row in joined_df.groupBy(spark_partition_id()).count().collect()
            )
            < 1300
        )


def test_salt_is_stable_under_floating_point_error(spark):
    df = spark.range(200).selectExpr("id div 2 AS key", "1 + id % 2 * 1e-15 AS total")
    salts_df = df.select("key", deterministic_salt(df, 64).alias("salt")).distinct()
    assert salts_df.count() == 100 and salts_df.select("salt").distinct().count() > 30


def test_rows_are_numbered_per_group_across_partitions(spark, any_limits):
    df = spark.range(300).selectExpr("if(id < 250, 0, id div 20) AS key", "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = number_rows(df, [desc("id")], "n", start=1, by=["key"])
    assert_rows(
        numbered_df,
        df.selectExpr("*", "row_number() OVER (PARTITION BY key ORDER BY id DESC)"),
    )


def test_rows_are_numbered_in_code_point_order_across_partitions(spark):
    words = [*map(str, range(200)), "", "Z", "a", "￮", "\U0001f600"]
    random.Random(1).shuffle(words)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = number_rows(
            table(spark, zip(words), "word string"), ["word"], "n", start=5
        )
        assert_rows(numbered_df, [(word, n) for n, word in enumerate(sorted(words), 5)])
        assert "SinglePartition" not in get_executed_plan(numbered_df)


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_applies_partial_limit_before_final_ranking(spark, k):
    top_df = top_k(
        spark.range(4000).selectExpr("id < 3998 AS hot", "id"), ["hot"], [desc("id")], k
    )
    assert (
        "Partial" in get_executed_plan(top_df)
        or get_executed_plan(top_df).count("Window [") == 2
    )
    assert_rows(
        top_df,
        [
            (False, 3999, 1),
            (False, 3998, 2),
            *((True, 3998 - rank, rank) for rank in range(1, k + 1)),
        ],
    )


def test_only_small_scans_are_repartitioned(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    for n_files in (1, n_cores):
        spark.range(100, numPartitions=n_files).write.parquet(
            path := str(tmp_path / f"{n_files} files")
        )
        assert (
            "Exchange"
            in get_executed_plan(repartition_if_small(spark.read.parquet(path)))
        ) == (n_files < n_cores)


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])
