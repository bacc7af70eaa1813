"""Tests comparing each analysis with its reference SQL, if it has any, on sample and edge-case tables."""

import re
from importlib import import_module
from importlib.util import find_spec

import pytest

from goldpan.queries.catalog import ANALYSES
from tests.odd_tables import write_tables
from tests.support import assert_same_table, connect_duckdb, get_executed_plan


def queries_with_sql():
    for name, query in ANALYSES.items():
        sql_module_name = f"{query.__module__}_sql"
        if find_spec(sql_module_name) and (
            sql := getattr(import_module(sql_module_name), name.upper(), None)
        ):
            yield pytest.param(query, sql, id=name)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def tables(request, spark, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("data_dir")
    tables_dir = tmp_path_factory.mktemp("awkward tables")
    write_tables(tables_dir)
    return str(tables_dir)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, tables, query, sql):
    result = query(spark, tables)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_executed_plan(result),
    )
    with connect_duckdb(tables) as connection:
        assert_same_table(result.toArrow(), connection.sql(sql).to_arrow_table())
