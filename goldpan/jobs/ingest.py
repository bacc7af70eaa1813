"""Incremental ingestion of uploaded files into tables.

Each loader takes ``file_name, line_no, raw_line`` (see ``readers.read_lines``) and maintains three tables in its store:
``records`` for valid lines, ``quarantine`` for rejected lines with the reason, and ``files`` for the ingested files.
Uploads are immutable, so a file whose name is already in ``files`` is skipped.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, size

from goldpan.functions.text import tokens
from goldpan.operators import uploads
from goldpan.operators.uploads import LINE_COLUMNS, LINE_KEY
from goldpan.plans.lookup import Lookup
from goldpan.plans.parallelism import repartition_if_small
from goldpan.plans.ranking import number_rows
from goldpan.plans.workspace import materialize_with_metrics
from goldpan.sources.readers import read_lines
from goldpan.sources.schemas import BASKET_SCHEMA, CORPUS_SCHEMA, SURVEY_SCHEMA
from goldpan.sources.store import AppendTable, TableStore


@dataclass(frozen=True)
class LoadSummary:
    """Counts of the lines accepted and quarantined by one load."""

    records: int
    quarantined: int


class Loader(ABC):
    """Base loader for one file format. Subclasses declare the record schema in ``fields`` and validate the lines."""

    fields: str

    def __init__(self, spark: SparkSession, path: str):
        tables = {
            "records": AppendTable(f"file_name string, line_no bigint, {self.fields}"),
            "quarantine": AppendTable(
                "file_name string, line_no bigint, raw_line string, reason string"
            ),
            "files": AppendTable("file_name string, n_lines bigint, n_records bigint"),
        }
        self.store = TableStore(spark, path, tables)

    @abstractmethod
    def classify(self, lines: DataFrame) -> DataFrame:
        """Return the lines with their parsed record fields and a ``status`` column, which is 'ok' for valid lines."""

    def load(self, lines: DataFrame) -> LoadSummary:
        """Load the files that have not been ingested yet."""
        batch = self.store.next_batch()
        lines = repartition_if_small(lines.select(*LINE_COLUMNS))
        if batch > 0:
            lines = Lookup.of(self.store.read("files"), matches="n_lines").attach_to(
                lines, "file_name", "anti"
            )
        is_valid = col("status") == "ok"
        classified_df, metrics = materialize_with_metrics(
            self.classify(lines),
            records=count_if(is_valid),
            quarantined=count_if(~is_valid),
        )
        if any(metrics.values()):
            files_df = classified_df.groupBy("file_name").agg(
                count("*").alias("n_lines"), count_if(is_valid).alias("n_records")
            )
            rejected_df = classified_df.filter(~is_valid).select(
                *LINE_COLUMNS, col("status").alias("reason")
            )
            self.store.commit(
                batch,
                records=classified_df.filter(is_valid),
                quarantine=rejected_df,
                files=files_df,
            )
        return LoadSummary(**metrics)

    def records(self) -> DataFrame:
        return self.store.read("records")

    def quarantine(self) -> DataFrame:
        return self.store.read("quarantine")

    def outcomes(self, *fields: str) -> DataFrame:
        """Return ``file_name, line_no, status`` for every ingested line, plus ``fields`` (null where unavailable)."""
        accepted_df = (
            self.records()
            .withColumn("status", lit("ok"))
            .select(*LINE_KEY, "status", *fields)
        )
        rejected_df = self.quarantine().withColumnRenamed("reason", "status")
        return accepted_df.unionByName(rejected_df, allowMissingColumns=True).select(
            *accepted_df.columns
        )


class SurveyLoader(Loader):
    """Loads survey CSV files. A file with an unexpected header is quarantined in full."""

    fields = f"{SURVEY_SCHEMA}, n_answered int"

    def classify(self, lines: DataFrame) -> DataFrame:
        return uploads.classify_survey_lines(lines)


class RatingLoader(Loader):
    """Loads rating CSV files. The header may be repeated anywhere in a file."""

    fields = "user_id string, item_id string, rating double"

    def classify(self, lines: DataFrame) -> DataFrame:
        return uploads.classify_rating_lines(lines)


class BasketLoader(Loader):
    """Loads headerless basket files, deduplicating records across all loads."""

    fields = BASKET_SCHEMA

    def classify(self, lines: DataFrame) -> DataFrame:
        return uploads.classify_basket_lines(
            lines, self.records().select("basket_id", "item")
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines, including the parsed basket-item pair for each duplicate."""
        return uploads.parse_basket_lines(super().quarantine())


class CorpusLoader(Loader):
    """Loads text files with one document per line. Every line is valid, and ``doc_id`` continues across loads."""

    fields = f"{CORPUS_SCHEMA}, n_tokens bigint"

    def classify(self, lines: DataFrame) -> DataFrame:
        n_loaded = self.store.read("files").agg(F.sum("n_records")).first()[0] or 0
        text = col("raw_line")
        documents = number_rows(lines, LINE_KEY, "doc_id", start=n_loaded)
        return documents.withColumns(
            {"status": lit("ok"), "text": text, "n_tokens": size(tokens(text))}
        )


LOADERS: dict[str, type[Loader]] = {
    "survey": SurveyLoader,
    "ratings": RatingLoader,
    "baskets": BasketLoader,
    "reviews": CorpusLoader,
}


def run_ingest(
    spark: SparkSession, dataset: str, input_path: str, store_path: str
) -> LoadSummary:
    """Ingest uploaded files that are not yet in the store, and quarantine invalid lines."""
    return LOADERS[dataset](spark, store_path).load(read_lines(spark, input_path))
