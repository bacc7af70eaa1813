"""End-to-end survey jobs that read a CSV file and write a report. Each job returns the reported DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from goldpan.functions.numeric import saturated_int
from goldpan.operators import survey
from goldpan.operators.tabular import select_fields
from goldpan.plans.workspace import materialize
from goldpan.sources.readers import read_survey
from goldpan.sources.tables import save_tables
from goldpan.sources.writers import (
    validate_report_path,
    write_count_report,
    write_partition_report,
    write_stats_report,
)


def run_count_report(
    spark: SparkSession, input_path: str, output_path: str, multiline: bool = False
) -> DataFrame:
    """Report the number of salary responses, in total and per country."""
    validate_report_path(spark, output_path)
    report_df = survey.build_count_report(
        _read_salary_fields(spark, input_path, multiline)
    )
    write_count_report(report_df, output_path)
    return report_df


def run_partition_report(
    spark: SparkSession, input_path: str, output_path: str, multiline: bool = False
) -> DataFrame:
    """Report the number of salary responses per partition, before and after repartitioning by country."""
    validate_report_path(spark, output_path)
    layouts_df = materialize(
        survey.compare_partition_layouts(
            _read_salary_fields(spark, input_path, multiline)
        )
    )
    write_partition_report(layouts_df, output_path)
    return layouts_df


def run_salary_report(
    spark: SparkSession, input_path: str, output_path: str, multiline: bool = False
) -> DataFrame:
    """Report the count, minimum, maximum and mean of the annual salaries per country."""
    validate_report_path(spark, output_path)
    stats_df = materialize(
        survey.salary_stats(_read_salary_fields(spark, input_path, multiline))
    )
    write_stats_report(stats_df, output_path)
    return stats_df.withColumns(
        {
            col_name: saturated_int(col(col_name))
            for col_name in ("min_salary", "max_salary")
        }
    )


def write_clean_salaries(responses_df: DataFrame, output_path: str) -> DataFrame:
    """Write valid responses to ``salaries`` and rejected ones, with their raw text, to ``quarantine``.

    Returns the union of both tables as ``respondent, country, status, annual_salary``.
    """
    cleaned_df = survey.clean_salaries(responses_df)
    common_cols = ["respondent", "country", "status"]
    valid_df, rejected_df = save_tables(
        output_path,
        salaries=cleaned_df.filter("status = 'ok'").select(
            *common_cols, "annual_salary"
        ),
        quarantine=cleaned_df.filter("status <> 'ok'").select(
            *common_cols, "salary", "salary_type"
        ),
    )
    return valid_df.unionByName(
        rejected_df.select(*common_cols), allowMissingColumns=True
    )


def _read_salary_fields(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    return select_fields(
        read_survey(spark, path, multiline), country=3, salary=52, salary_type=53
    )
