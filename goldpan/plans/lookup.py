"""Joins against lookup tables (means, vocabularies, dictionaries) whose size depends on the data."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import inf
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from goldpan.plans.limits import MAX_BROADCAST_BYTES, MAX_TASK_ROWS
from goldpan.plans.workspace import materialize_with_metrics

# Salt only this many of the hottest keys to keep the key list bounded. Any other key has under 0.01% of the rows.
MAX_SALTED_KEYS = 10_000


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with size statistics, joined by broadcast if small or by salted shuffle otherwise."""

    frame: DataFrame
    rows: int
    n_bytes: int
    is_small: bool
    totals: dict[str, Any]
    _hot_rows: DataFrame | None

    @classmethod
    def of(
        cls,
        frame: DataFrame,
        *,
        matches: str | None = None,
        most_bytes: float = inf,
        **totals: Column,
    ) -> Self:
        """Materialize ``frame``, estimating its size and computing the ``totals`` aggregates in the same pass.

        ``matches`` names a column with each row's match count on the other side of the join, which determines the
        keys to salt. Without it, skew handling is left to adaptive query execution. ``most_bytes`` lowers the
        session's broadcast threshold; a negative value disables broadcasting.
        """
        spark = frame.sparkSession
        row_bytes_sql = " + ".join(
            _estimate_bytes_sql(f"`{field.name}`", field.dataType)
            for field in frame.schema
        )
        frame, metrics = materialize_with_metrics(
            frame,
            _rows=count("*"),
            _bytes=F.expr(f"sum(16L + {row_bytes_sql})"),
            **totals,
        )
        n_rows = metrics["_rows"]
        n_bytes = metrics["_bytes"] or 0
        is_small = n_bytes <= min(most_bytes, MAX_BROADCAST_BYTES.of(spark))
        hot_rows = None
        if matches and not is_small:
            salt_counts = frame.withColumn(
                "_salts", ceil(col(matches) / MAX_TASK_ROWS.of(spark))
            )
            hot_rows = (
                salt_counts.filter("_salts > 1")
                .orderBy(desc(matches), *frame.columns)
                .limit(MAX_SALTED_KEYS)
            )
        return cls(
            frame,
            n_rows,
            n_bytes,
            is_small,
            {name: metrics[name] for name in totals},
            hot_rows,
        )

    def select(self, *columns: str, **aliases: str) -> Self:
        """Select ``columns``, plus the renamed columns in ``aliases`` (``new="old"``)."""
        projection = [*columns, *(col(old).alias(new) for new, old in aliases.items())]
        hot_rows = (
            None
            if self._hot_rows is None
            else self._hot_rows.select(*projection, "_salts")
        )
        return replace(self, frame=self.frame.select(*projection), _hot_rows=hot_rows)

    def split_for(self, facts: DataFrame, on: Sequence[str]) -> Self:
        """Return a lookup that salts the hot keys in ``facts``. Counts rows per key unless this table is broadcast."""
        if self.is_small:
            return self
        counts = facts.groupBy(*on).agg(count("*").alias("_matches"))
        return self.of(self.frame.join(counts, list(on)), matches="_matches").select(
            *self.frame.columns
        )

    def attach_evenly(self, facts: DataFrame, on: Sequence[str]) -> DataFrame:
        """Inner join with ``facts``, detecting and salting skewed keys first. May scan ``facts`` twice."""
        return self.split_for(facts, on).attach_to(facts, on)

    def attach_to(
        self, facts: DataFrame, on: str | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``facts`` (the left side) with this table. ``how`` is inner, left, semi or anti."""
        join_keys = [on] if isinstance(on, str) else list(on)
        if self.is_small:
            return facts.join(broadcast(self.frame), join_keys, how)
        if self._hot_rows is None:
            return facts.join(self.frame, join_keys, how)

        hot_keys = broadcast(
            self._hot_rows.groupBy(*join_keys).agg(F.max("_salts").alias("_salts"))
        )
        n_salts = coalesce("_salts", lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            return (
                df.join(hot_keys, join_keys, "left")
                .withColumn("_salt", salt)
                .drop("_salts")
            )

        salted_facts = add_salt(facts, deterministic_salt(facts, n_salts))
        replicated_lookup = add_salt(self.frame, explode(sequence(lit(0), n_salts - 1)))
        return salted_facts.join(replicated_lookup, [*join_keys, "_salt"], how).drop(
            "_salt"
        )


def deterministic_salt(frame: DataFrame, n_salts: Column | int) -> Column:
    """Return a salt in ``[0, n_salts)`` that is stable across task retries, so rows are not lost or duplicated.

    Only string and integer columns are hashed, because a recomputed sum of doubles may differ in its low-order bits.
    """
    stable_cols = [
        field.name
        for field in frame.schema
        if isinstance(field.dataType, (StringType, IntegralType))
    ]
    return pmod(xxhash64(lit("salt"), *stable_cols), lit(n_salts))


def _estimate_bytes_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the in-row size of ``expr`` in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"12 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _estimate_bytes_sql(f"{expr}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_bytes_sql = _estimate_bytes_sql("element", data_type.elementType)
        return f"coalesce(aggregate({expr}, 24L, (total, element) -> total + {element_bytes_sql}), 8)"
    return "8"
