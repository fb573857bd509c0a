"""Aggregate expressions whose results do not depend on row order.

Summing doubles gives different last digits depending on how rows are split
into partitions and in which order partial sums arrive, so a rerun of the same
job could store slightly different numbers. Here each finite value x is split
into whole hundredths c = rint(100 x), summed as a 64-bit integer (exact, in
any order), and the remainder x - c / 100, summed as a double. For amounts
held to the cent the remainder is exactly zero, so the result is the exact
sum, correctly rounded, whatever the partitioning; other values still get all
but a tiny remainder summed exactly. NaN, infinities and magnitudes too large
for the integer part are summed separately as doubles and keep their IEEE
meaning (a NaN makes the result NaN).

All parts are fixed-width aggregation buffers, so Spark keeps them in its
code-generated hash aggregation and combines them map-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values at or beyond this magnitude are summed as plain doubles.
_INTEGER_LIMIT = 1e7


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sum_parts(col: str | Column) -> list[Column]:
    """The three partial sums (hundredths, remainders, non-finite rest).

    They can be summed further (for example over a window of days) and are
    combined by combine_parts.
    """
    x = _c(col).cast("double")
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(_INTEGER_LIMIT))
    hundredths = F.rint(x * F.lit(100.0))
    return [
        F.sum(F.when(finite, hundredths.cast("bigint"))),
        F.sum(F.when(finite, x - hundredths / F.lit(100.0))),
        F.sum(F.when(x.isNotNull() & ~finite, x)),
    ]


def combine_parts(s_hundredths: Column, s_remainder: Column, s_rest: Column) -> Column:
    """The sum from its parts; null when every value was null."""
    exact = s_hundredths.cast("double") / F.lit(100.0) + s_remainder
    return F.when(s_rest.isNull(), exact).when(s_hundredths.isNull(), s_rest).otherwise(exact + s_rest)


def exact_sum(col: str | Column) -> Column:
    """Sum of a numeric column; null when every value is null."""
    return combine_parts(*sum_parts(col))


def exact_mean(col: str | Column) -> Column:
    """Mean of the non-null values (NaN counts and makes the mean NaN)."""
    x = _c(col).cast("double")
    n = F.count(x)
    return F.when(n > 0, exact_sum(x) / n)


def share(part: Column, whole: Column) -> Column:
    """part / whole as a double, null when whole is 0 or null."""
    return F.when(whole > 0, part.cast("double") / whole)
