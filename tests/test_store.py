"""Tests for the batch-versioned table store used by incremental jobs."""

import pytest
from pyspark.errors import PySparkException

from goldpan.plans.lookup import Lookup
from goldpan.sources.store import (
    NUM_KEY_BUCKETS,
    AppendTable,
    OverwriteTable,
    TableStore,
    CounterTable,
    UpsertTable,
)
from tests.support import assert_rows, settings, table

ROW_SCHEMA = "key string, n bigint"
TABLES = {
    "log": AppendTable(ROW_SCHEMA),
    "last": OverwriteTable(ROW_SCHEMA),
    "latest": UpsertTable(ROW_SCHEMA, ["key"]),
    "sums": CounterTable(ROW_SCHEMA, ["key"]),
}


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path), TABLES)


def commit(store, batch_id, rows):
    store.commit(
        batch_id, **dict.fromkeys(TABLES, table(store.spark, rows, ROW_SCHEMA))
    )


def test_new_store_has_empty_tables(store):
    assert store.next_batch() == 0
    assert all(
        store.read(name).isEmpty() and store.read(name).columns == ["key", "n"]
        for name in TABLES
    )


def test_batches_are_merged_according_to_table_type(store):
    commit(store, 2, [("a", 1), (None, 2)])
    commit(store, 9, [("a", 10), ("b", 20)])
    commit(store, 10, [(None, 100)])

    assert store.read("log").count() == 5
    assert_rows(store.read("last"), [(None, 100)])
    assert_rows(store.read("latest"), [("a", 10), ("b", 20), (None, 100)])
    assert_rows(store.read("sums"), [("a", 11), ("b", 20), (None, 102)])
    assert_rows(store.read("sums", as_of=2), [("a", 1), (None, 2)])
    assert_rows(
        store.read(
            "latest", matching=Lookup.of(table(store.spark, [("a",)], "key string"))
        ),
        [("a", 10)],
    )


def test_pending_changes_are_read_as_latest_batch(store):
    pending_df = table(store.spark, [("a", 10), ("c", 30)], ROW_SCHEMA)
    assert_rows(store.read("latest", pending=pending_df), pending_df)
    commit(store, 0, [("a", 1), ("b", 2)])
    commit(store, 1, [])
    assert_rows(
        store.read("latest", pending=pending_df), [("a", 10), ("b", 2), ("c", 30)]
    )
    assert_rows(
        store.read(
            "sums",
            matching=Lookup.of(pending_df.select("key").limit(1)),
            pending=pending_df,
        ),
        [("a", 11)],
    )


@pytest.mark.parametrize("kind", [AppendTable, UpsertTable])
@pytest.mark.parametrize("n_keys", [0, 1, 3])
def test_key_lookup_prunes_partitions(spark, tmp_path, kind, n_keys):
    store = TableStore(
        spark, str(tmp_path), {"squares": kind("key bigint, n bigint", ["key"])}
    )
    store.commit(
        0,
        squares=spark.range(5000 * NUM_KEY_BUCKETS).selectExpr(
            "id AS key", "id * id AS n"
        ),
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        matched_df = store.read(
            "squares", matching=Lookup.of(table(spark, zip(range(n_keys)), "key int"))
        )
        assert_rows(matched_df, [(key, key * key) for key in range(n_keys)])
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 5000 * (n_keys + 1)


def test_skips_duplicate_batch_and_rejects_out_of_order_batch(store):
    commit(store, 1, [("a", 1)])
    commit(store, 1, [("a", 5)])
    with pytest.raises(ValueError, match="comes before"):
        commit(store, 0, [("a", 7)])
    assert_rows(store.read("sums"), [("a", 1)])


def test_failed_commit_is_not_visible_and_can_be_retried(store):
    valid_df = table(store.spark, [("a", 1)], ROW_SCHEMA)
    failing_df = store.spark.range(1).selectExpr(
        "'a' AS key", "CAST(raise_error('lost') AS bigint) AS n"
    )
    with pytest.raises(PySparkException):
        store.commit(0, log=valid_df, last=valid_df, latest=failing_df, sums=valid_df)
    assert store.batches() == [] and store.read("log").isEmpty()

    commit(store, 0, [("a", 3)])
    assert_rows(store.read("log"), [("a", 3)])


def test_rejects_legacy_directory_layout(spark, tmp_path):
    (tmp_path / "_commits").mkdir()
    with pytest.raises(ValueError, match="rebuilt"):
        TableStore(spark, str(tmp_path), TABLES)
