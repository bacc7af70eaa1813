"""Dictionary encoding of opaque ids as dense integer indexes."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, desc

from goldpan.operators.ratings import PAIR_KEY, SIDES
from goldpan.operators.ratings.validation import union_splits
from goldpan.plans.lookup import Lookup
from goldpan.plans.parallelism import map_concurrently
from goldpan.plans.ranking import number_rows
from goldpan.sources.tables import save_tables


def id_dictionary(train: DataFrame, test: DataFrame, column: str) -> DataFrame:
    """Assign contiguous zero-based indexes to the ids, returning ``id, n, in_train, in_test, idx``.

    Training ids come before test-only ids, each in code point order.
    """
    ids = (
        union_splits(train.select(column), test.select(column))
        .groupBy(col(column).alias("id"))
        .agg(
            count("*").alias("n"),
            bool_or(col("split") == "train").alias("in_train"),
            bool_or(col("split") == "test").alias("in_test"),
        )
    )
    return number_rows(ids, [desc("in_train"), "id"], "idx")


@dataclass(frozen=True)
class IdEncoding:
    """Id-to-index dictionaries for the user and item columns."""

    dictionaries: dict[str, Lookup]

    @classmethod
    def fit(cls, train: DataFrame, test: DataFrame | None = None) -> Self:
        holdout_df = train.limit(0) if test is None else test
        return cls._of(
            train.sparkSession, lambda column: id_dictionary(train, holdout_df, column)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls._of(
            spark, lambda column: spark.read.parquet(f"{path}/{SIDES[column]}s")
        )

    @classmethod
    def _of(
        cls, spark: SparkSession, get_dictionary: Callable[[str], DataFrame]
    ) -> Self:
        def build_lookup(column: str) -> Lookup:
            return Lookup.of(get_dictionary(column), matches="n")

        return cls(dict(zip(PAIR_KEY, map_concurrently(spark, build_lookup, PAIR_KEY))))

    def save(self, path: str) -> None:
        save_tables(
            path,
            **{
                f"{SIDES[column]}s": lookup.frame
                for column, lookup in self.dictionaries.items()
            },
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace any ``user_id`` and ``item_id`` with ``user_idx`` and ``item_idx``. Unknown ids map to null."""
        for column, side in SIDES.items():
            df = self._translate(df, column, source=column, target=f"{side}_idx")
        return df

    def decode(self, df: DataFrame) -> DataFrame:
        """Map indexes back to their original ids, reversing ``encode``."""
        for column, side in SIDES.items():
            df = self._translate(df, column, source=f"{side}_idx", target=column)
        return df

    def _translate(
        self, df: DataFrame, column: str, source: str, target: str
    ) -> DataFrame:
        if source not in df.columns:
            return df
        dictionary = self.dictionaries[column].select(
            **{column: "id", f"{SIDES[column]}_idx": "idx"}
        )
        joined_df = dictionary.attach_to(df, source, "left")
        return joined_df.select(
            *(target if name == source else name for name in df.columns)
        )
