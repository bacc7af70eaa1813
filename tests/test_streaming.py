"""Tests that streaming job results are unaffected by crashes, redeliveries and batch boundaries."""

import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from goldpan.operators.clustering.documents import ClusterModel
from goldpan.operators.text import TFIDF
from goldpan.queries import clustering_sql, itemsets_sql, survey_sql, text_sql
from goldpan.queries.inputs import reviews
from goldpan.queries.itemsets import FREQUENT
from goldpan.sources.filesystem import Location
from goldpan.sources.schemas import TABLE_SCHEMAS
from goldpan.streaming.baskets import FrequentPairs
from goldpan.streaming.reviews import DailyTopTerms, ReviewClusters, VocabularyUpsert
from goldpan.streaming.survey import SalaryStats
from tests.odd_tables import write_tables
from tests.support import (
    assert_rows,
    assert_same_table,
    connect_duckdb,
    settings,
    table,
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    write_tables(tables_dir := tmp_path_factory.mktemp("feeds"))
    return str(tables_dir)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def run_with_crashes(spark, tmp_path, monkeypatch):
    """Run a job on two input batches, crashing just before a commit of the first and just after one of the second."""
    input_dir = tmp_path / "inbox"
    original_create = Location.create
    input_dir.mkdir()

    def crash_before_commit(marker):
        raise OSError("made-up failure")

    def crash_after_commit(marker):
        original_create(marker)
        raise OSError("made-up failure")

    def run(job, schema, batches):
        stream = spark.readStream.schema(schema).parquet(str(input_dir))
        for batch_idx, (rows, crash) in enumerate(
            zip(batches, [crash_before_commit, crash_after_commit], strict=True)
        ):
            pq.write_table(rows, input_dir / f"{batch_idx}.parquet")
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up failure"
            ):
                patch.setattr(Location, "create", crash)
                job.start(stream).awaitTermination()
            job.start(stream).awaitTermination()
        return job.result()

    return run


@pytest.fixture
def check(tables, run_with_crashes):
    """Check a job against its reference SQL on randomly ordered rows, a third of which are redelivered by default."""

    def run(job, table_name, sql, redeliver=True):
        rows = pq.read_table(f"{tables}/{table_name}.parquet")
        third = len(rows) // 3
        result = run_with_crashes(
            job,
            TABLE_SCHEMAS[table_name],
            [rows[: 2 * third], rows[third if redeliver else 2 * third :]],
        )
        assert_same_table(
            result.toArrow(), connect_duckdb(tables).sql(sql).to_arrow_table()
        )

    return run


def test_salary_stats(spark, path, check):
    check(
        SalaryStats(spark, path),
        "survey_responses",
        survey_sql.STREAM_SALARY_STATS,
        redeliver=False,
    )


def test_frequent_pairs(spark, path, check):
    check(
        FrequentPairs(spark, path, FREQUENT),
        "basket_pairs",
        itemsets_sql.STREAM_FREQUENT_PAIRS,
    )


def test_vocabulary_upsert(spark, path, tables, check):
    job = VocabularyUpsert(spark, path)
    job.initialize(reviews(spark, tables))
    check(job, "review_feed", text_sql.VOCABULARY_UPSERT)


def test_daily_top_terms(spark, path, tables, check):
    check(
        job := DailyTopTerms(spark, path),
        "review_feed",
        text_sql.STREAM_DAILY_TOP_TERMS,
    )
    late_events_sql = "SELECT DISTINCT event_id FROM review_feed WHERE posted_at IS NULL OR posted_at < logged_at - INTERVAL 1 DAY"
    assert_rows(
        job.store.read("set_aside").select("event_id"),
        connect_duckdb(tables).sql(late_events_sql).fetchall(),
    )


def test_review_clusters(spark, path, tables, check):
    model = ClusterModel.fit(reviews(spark, tables), TFIDF, k=5, iterations=20)
    check(
        ReviewClusters(spark, path, model),
        "review_feed",
        clustering_sql.STREAM_REVIEW_CLUSTERS,
    )
