"""Streaming jobs over survey responses."""

from pyspark.sql import DataFrame

from goldpan.operators.survey import salary_stats
from goldpan.sources.store import UpsertTable
from goldpan.streaming.job import StreamJob


class SalaryStats(StreamJob):
    """Maintains salary statistics per country. Spark keeps the running aggregates and emits only updated countries."""

    tables = {
        "stats": UpsertTable(
            "country string, n bigint, min_salary double, max_salary double, mean_salary double",
            ["country"],
        )
    }
    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return salary_stats(stream)

    def result(self) -> DataFrame:
        return self.store.read("stats")
