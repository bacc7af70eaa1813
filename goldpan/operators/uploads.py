"""Upload validation. Each classifier takes ``file_name, line_no, raw_line`` and adds a ``status`` and parsed fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    get,
    lit,
    size,
    struct,
    when,
)

from goldpan.functions.parsing import parse_csv_line, parse_rating
from goldpan.plans.lookup import Lookup
from goldpan.sources.schemas import NO_ANSWER, SURVEY_FIELDS

LINE_KEY = ["file_name", "line_no"]
LINE_COLUMNS = [*LINE_KEY, "raw_line"]

# Survey fields that must appear at their expected header positions for a file to be valid.
CHECKED_SURVEY_FIELDS = ("respondent", "country", "salary", "salary_type")


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return ``file_name, header, n_lines`` for each file. Only line numbers are aggregated, never the text."""
    file_stats = lines.groupBy("file_name").agg(
        F.min("line_no").alias("line_no"), count("*").alias("n_lines")
    )
    return (
        Lookup.of(file_stats)
        .attach_to(lines, LINE_KEY)
        .select("file_name", col("raw_line").alias("header"), "n_lines")
    )


def classify_survey_lines(lines: DataFrame) -> DataFrame:
    """Classify lines as bad_file, header, malformed or ok, adding all 129 survey fields and ``n_answered``."""
    headers = extract_file_headers(lines).withColumn(
        "fields", parse_csv_line(col("header"))
    )
    has_all_fields = size("fields").eqNullSafe(len(SURVEY_FIELDS))
    checked_fields = array(
        *(_field(SURVEY_FIELDS.index(name)) for name in CHECKED_SURVEY_FIELDS)
    )
    headers = headers.withColumn(
        "trusted", has_all_fields & (checked_fields == lit(list(CHECKED_SURVEY_FIELDS)))
    ).drop("fields")
    status = (
        when(~col("trusted"), "bad_file")
        .when(col("raw_line") == col("header"), "header")
        .when(~has_all_fields, "malformed")
        .otherwise("ok")
    )
    n_answered = size(array_remove(array_remove("fields", ""), NO_ANSWER))
    classified = _with_headers(lines, headers).withColumns(
        {"status": status, "n_answered": n_answered}
    )
    field_exprs = [
        f"get(fields, {position}) AS {name}"
        for position, name in enumerate(SURVEY_FIELDS)
    ]
    return classified.selectExpr(*LINE_COLUMNS, "status", *field_exprs, "n_answered")


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Classify lines as header, malformed, missing_id, bad_rating or ok.

    Adds ``user_id``, ``item_id`` and the numeric ``rating``.
    """
    user_id = _field(0)
    item_id = _field(1)
    rating = parse_rating(_field(2))
    status = (
        when(col("raw_line") == col("header"), "header")
        .when(_field(2).isNull(), "malformed")
        .when((user_id == "") | (item_id == ""), "missing_id")
        .when(rating.isNull(), "bad_rating")
        .otherwise("ok")
    )
    return _with_headers(lines, extract_file_headers(lines)).select(
        *LINE_COLUMNS,
        status.alias("status"),
        user_id.alias("user_id"),
        item_id.alias("item_id"),
        rating.alias("rating"),
    )


def parse_basket_lines(lines: DataFrame) -> DataFrame:
    """Parse the first two fields into ``basket_id`` and ``item``. Both are null if either is missing or empty."""
    is_valid = (_field(0) != "") & (_field(1) != "")
    pair_cols = {
        "basket_id": when(is_valid, _field(0)),
        "item": when(is_valid, _field(1)),
    }
    return (
        lines.withColumn("fields", parse_csv_line(col("raw_line")))
        .withColumns(pair_cols)
        .drop("fields")
    )


def classify_basket_lines(lines: DataFrame, existing_pairs: DataFrame) -> DataFrame:
    """Classify lines as malformed, repeat or ok, adding ``basket_id, item``.

    A repeat duplicates a pair from an earlier line or from ``existing_pairs``. First occurrences are joined back on
    file name and line number, so a heavily duplicated pair does not skew the join.
    """
    parsed = parse_basket_lines(lines.select(*LINE_COLUMNS))
    first_occurrences = (
        parsed.dropna(subset="item")
        .groupBy("basket_id", "item")
        .agg(F.min(struct(*LINE_KEY)).alias("line"))
        .join(existing_pairs, ["basket_id", "item"], "anti")
        .select("line.*", lit(True).alias("is_first"))
    )
    status = (
        when(col("item").isNull(), "malformed")
        .when(col("is_first"), "ok")
        .otherwise("repeat")
    )
    return parsed.join(first_occurrences, LINE_KEY, "left").select(
        *LINE_COLUMNS, status.alias("status"), "basket_id", "item"
    )


def _field(position: int) -> Column:
    return get("fields", position)


def _with_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each line to its file's header and parse the line into ``fields``."""
    joined = Lookup.of(headers, matches="n_lines").attach_to(
        lines.select(*LINE_COLUMNS), "file_name"
    )
    return joined.withColumn("fields", parse_csv_line(col("raw_line")))
