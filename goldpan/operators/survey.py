"""Survey operators that clean free-text salaries and aggregate them by country. Currencies are not converted."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    element_at,
    explode,
    expr,
    forall,
    format_string,
    grouping,
    inline,
    lit,
    percentile_approx,
    when,
)

from goldpan.functions.parsing import quote_csv_field, parse_amount
from goldpan.functions.text import choices
from goldpan.operators.profiling import (
    count_in_partitions,
    count_prepartitioned,
    profile_partitions,
)
from goldpan.operators.tabular import (
    count_with_total,
    drop_sentinels,
    stats_by_key,
    summary_aggregates,
)
from goldpan.plans.parallelism import run_concurrently
from goldpan.plans.ranking import number_rows
from goldpan.plans.workspace import materialize_with_metrics
from goldpan.sources.schemas import NO_ANSWER
from goldpan.sources.tables import single_row_df

# Sentinel values in the raw salary column that mean no salary was reported.
NO_SALARY_VALUES = (NO_ANSWER, "0")

# Payments per year by salary type. Any other type is treated as yearly.
PAYMENTS_PER_YEAR = {"Monthly": 12, "Weekly": 52}


def answer(column: str) -> Column:
    """Return ``column`` as a grouping key, replacing nulls with ``NO_ANSWER``."""
    return coalesce(column, lit(NO_ANSWER)).alias(column)


def annualize(amount: Column, salary_type: Column) -> Column:
    """Convert ``amount`` to an annual amount, returning null if it overflows a double."""
    payments = coalesce(
        *(when(salary_type == name, n) for name, n in PAYMENTS_PER_YEAR.items()), lit(1)
    )
    annual = amount * payments
    return when(F.abs(annual) < math.inf, annual)


def clean_salaries(responses: DataFrame) -> DataFrame:
    """Add ``annual_salary`` and a ``status`` of missing, zero, unreadable or ok to each response."""
    salary = col("salary")
    annual = when(
        ~salary.isin(*NO_SALARY_VALUES),
        annualize(parse_amount(salary), col("salary_type")),
    )
    status = (
        when(salary.isNull() | (salary == NO_ANSWER), "missing")
        .when(salary == "0", "zero")
        .when(col("annual_salary").isNull(), "unreadable")
        .otherwise("ok")
    )
    return responses.withColumns(
        {"country": answer("country"), "annual_salary": annual}
    ).withColumn("status", status)


def filter_usable_salaries(responses: DataFrame) -> DataFrame:
    """Return the cleaned responses with a non-null ``annual_salary``."""
    return (
        clean_salaries(responses)
        .filter(col("annual_salary").isNotNull())
        .drop("status")
    )


def salary_stats(responses: DataFrame) -> DataFrame:
    """Aggregate annual salaries into ``country, n, min_salary, max_salary, mean_salary``. Supports streaming input."""
    return stats_by_key(
        filter_usable_salaries(responses), "country", "annual_salary", suffix="salary"
    )


def salary_rollup(responses: DataFrame) -> DataFrame:
    """Roll up salary statistics at three ``level``s: currency within country, country, and grand total."""
    salaries = filter_usable_salaries(responses).select(
        "country", answer("currency"), "annual_salary"
    )
    # A rollup of empty input has no grand total, so add a placeholder row with a null salary to guarantee one.
    placeholder = single_row_df(responses.sparkSession)
    level = element_at(
        lit(["currency", "country", "total"]),
        grouping("country") + grouping("currency") + 1,
    )
    rollup_df = (
        salaries.unionByName(placeholder, allowMissingColumns=True)
        .rollup("country", "currency")
        .agg(level.alias("level"), *summary_aggregates("annual_salary", "salary"))
        .filter((col("n") > 0) | (col("level") == "total"))
        .fillna("ALL", ["country", "currency"])
    )
    return rollup_df.select("level", *rollup_df.drop("level").columns)


def salary_quantiles(
    responses: DataFrame, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate salary percentiles per country using mergeable sketches.

    Returns ``country, percentile, n, annual_salary``. The relative rank error is at most ``1 / accuracy``.
    """
    estimates = (
        filter_usable_salaries(responses)
        .groupBy("country")
        .agg(
            count("*").alias("n"),
            percentile_approx(
                "annual_salary", [p / 100 for p in percentiles], accuracy
            ).alias("annual_salary"),
        )
    )
    quantiles = inline(
        arrays_zip(lit(list(percentiles)).alias("percentile"), "annual_salary")
    )
    return estimates.select("country", "n", quantiles).select(
        "country", "percentile", "n", "annual_salary"
    )


def filter_salary_answers(responses: DataFrame) -> DataFrame:
    """Return the ``country`` of each response whose salary is not a sentinel, even if it cannot be parsed."""
    return drop_sentinels(responses, "salary", NO_SALARY_VALUES).select(
        answer("country")
    )


def build_count_report(responses: DataFrame) -> DataFrame:
    """Report salary answer counts as ``line_no, country, n, line``: the total, then countries in code point order."""
    counts = count_with_total(filter_salary_answers(responses), "country")
    label = when(col("is_total"), "Total").otherwise(quote_csv_field(col("country")))
    return number_rows(
        counts, [desc("is_total"), "country"], "line_no", start=1
    ).select(
        "line_no", "country", "n", format_string("%s,%d", label, "n").alias("line")
    )


def compare_partition_layouts(
    responses: DataFrame, num_partitions: int = 2
) -> DataFrame:
    """Compare the distribution of salary answers as read ('standard') and hash-partitioned by country ('partition')."""
    answers = filter_salary_answers(responses)

    def profile_layout(
        layout: str, counts: DataFrame, partition_count: int
    ) -> tuple[DataFrame, dict]:
        # The checksum depends only on the per-country totals, not on how they are partitioned.
        counts, checksum = materialize_with_metrics(
            counts, by_country=expr("sum(CAST(n AS decimal(19)) * hash(country))")
        )
        summary = profile_partitions(counts, "country", partition_count).select(
            lit(layout), "*"
        )
        return (
            summary.toDF(
                "layout",
                "total",
                "n_countries",
                "partition_rows",
                "partition_countries",
            ),
            checksum,
        )

    (standard_df, standard_checksum), (hashed_df, hashed_checksum) = run_concurrently(
        responses.sparkSession,
        [
            lambda: profile_layout(
                "standard",
                count_in_partitions(answers, "country"),
                answers.rdd.getNumPartitions(),
            ),
            lambda: profile_layout(
                "partition",
                count_prepartitioned(answers, "country", num_partitions),
                num_partitions,
            ),
        ],
    )
    if standard_checksum != hashed_checksum:
        raise RuntimeError(
            "The counts per country differ between the layouts: the input changed while it was read"
        )
    return standard_df.unionByName(hashed_df)


def build_choice_baskets(responses: DataFrame, question: str) -> DataFrame:
    """Explode a multiple-choice question into ``country, basket_id, item`` rows, with one basket per respondent."""
    return responses.filter(col(question) != NO_ANSWER).select(
        answer("country"),
        col("respondent").alias("basket_id"),
        explode(choices(col(question))).alias("item"),
    )


def build_rank_vectors(responses: DataFrame, questions: Sequence[str]) -> DataFrame:
    """Build ``doc_id, dims, weights`` rank vectors for respondents with a valid rank for all ``questions``."""
    valid_ranks = [str(rank) for rank in range(1, len(questions) + 1)]
    ranks = array(*questions)
    return responses.filter(forall(ranks, lambda rank: rank.isin(valid_ranks))).select(
        col("respondent").alias("doc_id"),
        lit(list(range(len(questions)))).cast("array<bigint>").alias("dims"),
        ranks.cast("array<double>").alias("weights"),
    )
