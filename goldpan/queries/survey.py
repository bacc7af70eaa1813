"""Developer survey queries."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from goldpan.jobs.survey import (
    run_count_report,
    run_partition_report,
    run_salary_report,
    write_clean_salaries,
)
from goldpan.operators import survey
from goldpan.operators.clustering.kmeans import kmeans_lloyd
from goldpan.operators.clustering.vectors import Vectors
from goldpan.operators.itemsets.baskets import MinSupport
from goldpan.operators.itemsets.mining import ItemsetMiner
from goldpan.operators.profiling import profile_answers
from goldpan.plans.parallelism import repartition_if_small
from goldpan.plans.workspace import new_scratch_path
from goldpan.sources.schemas import NO_ANSWER, SURVEY_FIELDS
from goldpan.sources.tables import load_table
from goldpan.sources.writers import write_csv
from goldpan.streaming.replay import replay
from goldpan.streaming.survey import SalaryStats

JOB_ASPECTS = [f"assess_job{number}" for number in range(1, 11)]


def survey_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count report lines: the total number of salary answers, then the count per country."""
    return run_count_report(
        spark,
        _export_survey_file(spark, data_dir),
        new_scratch_path(spark, "counts"),
        multiline=True,
    )


def survey_partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the partition skew of the salary answers before and after repartitioning by country."""
    return run_partition_report(
        spark,
        _export_survey_file(spark, data_dir),
        new_scratch_path(spark, "partitions"),
        multiline=True,
    )


def survey_salary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, min, max and mean annual salary per country, with min and max as printed in the report."""
    return run_salary_report(
        spark,
        _export_survey_file(spark, data_dir),
        new_scratch_path(spark, "salaries"),
        multiline=True,
    )


def survey_salary_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's annual salary or the reason it was rejected."""
    return write_clean_salaries(
        _load_responses(spark, data_dir), new_scratch_path(spark, "clean-salaries")
    )


def survey_salary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary statistics per country and currency, with country subtotals and a grand total."""
    return survey.salary_rollup(_load_responses(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary quartiles and the 90th percentile per country. Unlike the mean, these are robust to outliers."""
    return survey.salary_quantiles(
        _load_responses(spark, data_dir), percentiles=[25, 50, 75, 90]
    )


def survey_question_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each question: response counts, number of distinct answers and most frequent answer."""
    profile = profile_answers(
        _load_responses(spark, data_dir), SURVEY_FIELDS[1:], missing=NO_ANSWER
    )
    with_question_text = profile.join(
        load_table(spark, data_dir, "survey_questions"), "column_name", "left"
    )
    return with_question_text.select(
        "column_name", "question_text", *profile.columns[1:]
    )


def survey_language_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent language itemsets per country, requiring support of at least 5% and at least ten respondents."""
    baskets = survey.build_choice_baskets(
        _load_responses(spark, data_dir), "language_worked_with"
    )
    return ItemsetMiner(
        baskets, MinSupport(10, Fraction(5, 100)), by=["country"]
    ).itemsets()


def survey_priority_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign respondents to five k-means clusters based on how they rank the ten job aspects."""
    responses = _load_responses(spark, data_dir)
    dimension = len(JOB_ASPECTS)
    vectors = Vectors.of(
        survey.build_rank_vectors(responses, JOB_ASPECTS),
        dimension,
        responses.count() * dimension,
    )
    assignments = kmeans_lloyd(vectors, k=5, iterations=20).assign(vectors.frame)
    return assignments.selectExpr("doc_id AS respondent", "cluster_id", "sq_dist")


def stream_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary statistics per country incrementally from the response stream."""
    responses = _load_responses(spark, data_dir).select(
        "respondent", "country", "salary", "salary_type"
    )
    return replay(
        responses, SalaryStats(spark, new_scratch_path(spark, "salary-stats"))
    )


def _load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "survey_responses")


def _export_survey_file(spark: SparkSession, data_dir: str) -> str:
    path = new_scratch_path(spark, "survey-file")
    write_csv(
        repartition_if_small(_load_responses(spark, data_dir), "respondent"),
        path,
        header=True,
    )
    return path
