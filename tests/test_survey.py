"""Tests for survey operator edge cases and for results that have no exact SQL equivalent."""

import random
from bisect import bisect_left, bisect_right

import pytest

from goldpan.operators import survey
from goldpan.operators.profiling import profile_answers, profile_key_skew
from goldpan.queries.survey import (
    approx_salary_quantiles,
    survey_partition_report,
    survey_salary_rollup,
)
from goldpan.queries.survey_sql import SURVEY_COUNT_REPORT, SURVEY_SALARY_CLEANING
from tests.brute_force import group_by_key
from tests.support import assert_rows, connect_duckdb, get_executed_plan, table

RESPONSE_SCHEMA = "country string, salary string, salary_type string, currency string"


def assert_within_one_percentile(quantiles_df, salaries_by_country):
    rows = quantiles_df.collect()
    assert sorted(row[:2] for row in rows) == [
        (country, p)
        for country in sorted(salaries_by_country)
        for p in (25, 50, 75, 90)
    ]
    for country, percentile, n, salary in rows:
        sorted_salaries = sorted(salaries_by_country[country])
        assert n == len(sorted_salaries) and salary in sorted_salaries
        assert 100 * bisect_left(sorted_salaries, salary) <= (percentile + 1) * n
        assert 100 * bisect_right(sorted_salaries, salary) >= (percentile - 1) * n


def test_quantiles_on_large_skewed_table(spark):
    rng = random.Random(3)
    salaries = {
        "big": [rng.paretovariate(0.5) for _ in range(60_000)],
        "NA": [-1.0, 0.5, 1e99],
        "": [7.0],
    }
    rows = [
        (None if c == "NA" else c, repr(salary), None, None)
        for c in salaries
        for salary in salaries[c]
    ]
    responses = table(
        spark,
        [*rows, ("none", "NaN", None, None), ("big", None, None, None)],
        RESPONSE_SCHEMA,
    )
    assert_within_one_percentile(
        survey.salary_quantiles(responses, [25, 50, 75, 90]), salaries
    )


def test_quantiles_on_sample_table(spark, data_dir):
    valid_salaries_sql = f"SELECT country, annual_salary FROM ({SURVEY_SALARY_CLEANING}) WHERE status = 'ok'"
    assert_within_one_percentile(
        approx_salary_quantiles(spark, data_dir),
        group_by_key(connect_duckdb(data_dir).sql(valid_salaries_sql).fetchall()),
    )


def test_salary_stats_keeps_mean_finite_and_drops_overflowing_salaries(spark):
    rows = [
        ("x", "1.5e308", None, None),
        ("x", "1.7e308", None, None),
        ("x", "1e308", "Weekly", None),
    ]
    assert_rows(
        survey.salary_stats(table(spark, rows, RESPONSE_SCHEMA)),
        [("x", 2, 1.5e308, 1.7e308, 1.6e308)],
    )


@pytest.mark.parametrize(
    "sizes", [{}, {None: 3}, {"a": 1, "A": 2, " a": 4, "": 8, None: 16, "hot": 32}]
)
def test_each_country_is_assigned_to_single_partition(spark, sizes):
    rows = [
        (country, None, None, None) for country, n in sizes.items() for _ in range(n)
    ] + [("a", "0", None, None)]
    layouts = {
        row.layout: row
        for row in survey.compare_partition_layouts(
            table(spark, rows, RESPONSE_SCHEMA)
        ).collect()
    }
    for layout in layouts.values():
        assert layout.total == sum(layout.partition_rows) == sum(
            sizes.values()
        ) and layout.n_countries == len(sizes)
        assert len(layout.partition_rows) == len(layout.partition_countries)
    first_count, second_count = layouts["partition"].partition_rows
    # Country sizes use disjoint bits, so the partition row counts share no bits when no country is split.
    assert first_count & second_count == 0 and sum(
        layouts["partition"].partition_countries
    ) == len(sizes)


def test_partition_report_totals_match_count_report(spark, data_dir):
    [expected] = (
        connect_duckdb(data_dir)
        .sql(f"SELECT max(n), count(country) FROM ({SURVEY_COUNT_REPORT})")
        .fetchall()
    )
    report = survey_partition_report(spark, data_dir).select(
        "layout", "total", "n_countries"
    )
    assert_rows(report, [("standard", *expected), ("partition", *expected)])


def test_reports_include_totals_for_empty_input(spark):
    empty_df = table(spark, [], RESPONSE_SCHEMA)
    assert_rows(survey.build_count_report(empty_df), [(1, None, 0, "Total,0")])
    assert_rows(
        survey.salary_rollup(empty_df), [("total", "ALL", "ALL", 0, None, None, None)]
    )
    assert_rows(
        profile_answers(empty_df, ["salary"], "NA"), [("salary", 0, 0, 0, None, 0)]
    )
    assert_rows(
        profile_key_skew({"country": empty_df}), [("country", 0, 0, 0, None, 0, 0, 0)]
    )


def test_salary_rollup_prunes_columns_and_shuffles_once(spark, data_dir):
    plan = get_executed_plan(survey_salary_rollup(spark, data_dir))
    assert (
        "ReadSchema: struct<country:string,currency:string,salary:string,salary_type:string>"
        in plan
    )
    assert plan.count("Exchange") == 1
