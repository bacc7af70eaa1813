"""Floating-point helpers that keep results independent of Spark's summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, expr, lit, rint, try_divide, when

# Differences below this tolerance are treated as floating-point error.
EPSILON = 1e-9

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def round_for_ranking(value: Column) -> Column:
    """Round ``value`` to nine decimal places so that floating-point error does not break ties."""
    return rint(value * 1e9) / 1e9


def zero_if_negligible(value: Column) -> Column:
    """Return 0 if the magnitude of ``value`` is below ``EPSILON``, otherwise ``value``."""
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def saturated_int(value: Column) -> Column:
    """Truncate ``value`` toward zero and clamp it to the 32-bit integer range."""
    return (
        when(value >= INT_MAX, INT_MAX)
        .when(value <= INT_MIN, INT_MIN)
        .otherwise(value.cast("int"))
    )


def overflow_safe_mean(value: Column) -> Column:
    """Average values whose sum may overflow a double. Scaling by a power of two preserves precision."""
    scale = 2.0**64
    return avg(value / scale) * scale


def mean_ignore_nulls(*values: Column) -> Column:
    """Return the row-wise mean of the non-null ``values``, or null if all are null."""
    total = sum(coalesce(value, lit(0.0)) for value in values)
    return try_divide(total, sum(value.isNotNull().cast("int") for value in values))


def dot(left: str, right: str, length: int) -> Column:
    """Return the dot product of two fixed-length array columns, unrolled to allow code generation."""
    return expr(" + ".join(f"`{left}`[{i}] * `{right}`[{i}]" for i in range(length)))
