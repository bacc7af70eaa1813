"""Tests for shared corpus operator utilities: session config, intermediate tables and joins to documents."""

import re
from contextlib import ExitStack
from pathlib import Path

import pytest

from goldpan.llm import execution
from goldpan.llm.execution import join_to_documents, row_key, stored
from goldpan.plans.parallelism import map_concurrently
from goldpan.plans.workspace import new_scratch_path, run_folder
from tests.llm.support import documents
from tests.support import assert_rows, get_executed_plan, settings

SHUFFLE_CLEANUP = execution._SHUFFLE_CLEANUP


def test_shuffle_cleanup_config_is_restored_after_last_overlapping_write(spark):
    session = spark.newSession()
    first_write = ExitStack()
    second_write = ExitStack()
    for write in (first_write, second_write):
        write.enter_context(execution._shuffle_cleanup(session))
    first_write.close()
    assert session.conf.get(SHUFFLE_CLEANUP, None) == "true"
    second_write.close()
    assert session.conf.get(SHUFFLE_CLEANUP, None) is None


def test_shuffle_cleanup_respects_explicit_session_config(spark):
    with settings(spark, {SHUFFLE_CLEANUP: "false"}), execution._shuffle_cleanup(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP) == "false"


def test_tables_written_by_other_threads_use_run_folder(spark):
    with run_folder(spark, "run") as run_dir:
        map_concurrently(
            spark, lambda label: stored(spark.range(2), label), ["first", "second"]
        )
    assert sorted(path.name.split("-")[0] for path in Path(run_dir).iterdir()) == [
        "first",
        "second",
    ]
    assert not new_scratch_path(spark, "later").startswith(run_dir)


@pytest.mark.parametrize(
    "hashed_bytes, partitions", [(execution.HASHED_BYTES, 4), (500, 15)]
)
def test_hash_join_partition_count_scales_with_build_side_size(
    spark, monkeypatch, hashed_bytes, partitions
):
    monkeypatch.setattr(execution, "HASHED_BYTES", hashed_bytes)
    docs = documents(spark, [(n, f"text {n}") for n in range(100)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined = join_to_documents(
            docs,
            docs.select(row_key().alias("key"), (docs.doc_id * 2).alias("twice")),
            "facts",
        )
        assert (
            re.findall(
                r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]",
                get_executed_plan(joined),
            )
            == [str(partitions)] * 2
        )
        assert_rows(
            joined.select("doc_id", "facts.twice"), [(n, 2 * n) for n in range(100)]
        )
