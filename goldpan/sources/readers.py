"""Readers for the four input formats. Each accepts a file, a directory or a glob.

``multiline=True`` allows line breaks inside quoted CSV fields. Each file is then read by a single task, and its
records must use LF line endings.
"""

import csv

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, monotonically_increasing_id, split

from goldpan.operators.tabular import drop_header_rows
from goldpan.plans.lookup import Lookup
from goldpan.plans.ranking import number_rows
from goldpan.plans.workspace import materialize
from goldpan.sources.schemas import (
    BASKET_SCHEMA,
    RATING_SCHEMA,
    SURVEY_FIELDS,
    SURVEY_SCHEMA,
)


def read_survey(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read survey responses as 129 string columns. Fields are mapped by position, not by header name."""
    header = spark.read.text(path).first()
    if header is not None and (
        n_fields := len(next(csv.reader([header.value])))
    ) != len(SURVEY_FIELDS):
        raise ValueError(
            f"{path} is not a survey file: its header has {n_fields} fields, not {len(SURVEY_FIELDS)}"
        )
    return _csv_reader(spark, multiline).csv(path, SURVEY_SCHEMA, header=True)


def read_ratings(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read ``user_id, item_id, rating`` as strings. Treat the first row as the header and drop all rows matching it."""
    raw_ratings = _csv_reader(spark, multiline).csv(path, RATING_SCHEMA)
    header = raw_ratings.first()
    return raw_ratings if header is None else drop_header_rows(raw_ratings, header)


def read_predictions(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read ``user_id, item_id, prediction`` as written by ``writers.write_predictions``. Fail on malformed records."""
    schema = "user_id string, item_id string, prediction double"
    return _csv_reader(spark, multiline).csv(path, schema, mode="FAILFAST")


def read_basket_pairs(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read headerless ``basket_id, item`` records. Extra fields are ignored and missing fields are null."""
    return _csv_reader(spark, multiline).csv(path, BASKET_SCHEMA)


def read_corpus(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read ``doc_id, text`` from files with one document per line.

    If ``numbered`` is set, each line holds a tab-separated id and text. Otherwise, ids are assigned from 0, ordered by
    file name and line number.
    """
    if numbered:
        parts = split("value", "\t", 2)
        return spark.read.text(path).select(
            parts[0].cast("bigint").alias("doc_id"), get(parts, 1).alias("text")
        )
    documents = number_rows(read_lines(spark, path), ["file_name", "line_no"], "doc_id")
    return documents.select("doc_id", col("raw_line").alias("text"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name, line_no, raw_line``, with 1-based line numbers per file.

    Large files are still read in parallel splits; each split's line numbers are then offset by the line counts of the
    preceding splits.
    """
    lines = materialize(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("raw_line"),
        )
    )
    splits = lines.groupBy("file_name", "split").agg(
        F.max("position").alias("last"), count("*").alias("n")
    )
    last_line_no = F.sum("n").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = Lookup.of(
        splits.select("file_name", "split", (last_line_no - col("last")).alias("shift"))
    )
    with_offsets = offsets.attach_to(lines, ["file_name", "split"])
    return with_offsets.select(
        "file_name", (col("position") + col("shift")).alias("line_no"), "raw_line"
    )


def _csv_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    # Quotes are escaped by doubling. With a sentinel nullValue, an empty field is null and "" is an empty string.
    reader = spark.read.options(escape='"', nullValue="\0null\0")
    # Set lineSep explicitly, since auto-detection could pick up a line break inside a quoted field.
    return reader.options(multiLine=True, lineSep="\n") if multiline else reader
