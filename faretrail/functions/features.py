"""Derived trip columns as built-in Column expressions.

Every function returns a Column, so the expressions stay inside whole-stage
code generation and compose with select/withColumn/groupBy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import REPORTING_BANDS, SILVER_BANDS

# Band labels in the order of their start hours; hours before the first start
# or from the last start onwards are Night.
BAND_LABELS = ("Morning", "Afternoon", "Evening", "Night")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trip_duration_minutes(pickup: str | Column, dropoff: str | Column) -> Column:
    """Minutes between pickup and drop-off, rounded half up to 2 decimals.

    Each time is first reduced to whole epoch seconds (the fraction dropped),
    so 00.9 s to 01.1 s counts as one second. Null if either time is null;
    zero or negative for unordered times.
    """
    seconds = F.unix_timestamp(_c(dropoff)) - F.unix_timestamp(_c(pickup))
    # Whole seconds never lie halfway between two hundredths of a minute, so the
    # nearest one is exact without the decimal arithmetic of F.round, which is slow.
    return F.rint(seconds * F.lit(5) / F.lit(3)) / F.lit(100)


def average_speed_mph(distance: str | Column, minutes: str | Column) -> Column:
    """Miles per hour from the already rounded duration, rounded to 2 decimals.

    0 when the duration is null or not positive; the guard also keeps the
    division from ever seeing a zero divisor.
    """
    m = _c(minutes)
    speed = F.when(m > 0, _c(distance) / (m / F.lit(60))).otherwise(F.lit(0.0))
    return F.round(speed, 2)


def pickup_hour(ts: str | Column) -> Column:
    return F.hour(_c(ts))


def pickup_day_of_week(ts: str | Column) -> Column:
    """1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(_c(ts))


def pickup_date(ts: str | Column) -> Column:
    return F.to_date(_c(ts))


def time_band(hour: Column, bounds: tuple[int, int, int, int]) -> Column:
    """Morning [b0,b1), Afternoon [b1,b2), Evening [b2,b3), otherwise Night.

    A null hour falls to Night, as no branch holds for it.
    """
    b0, b1, b2, b3 = bounds
    return (
        F.when((hour >= b0) & (hour < b1), BAND_LABELS[0])
        .when((hour >= b1) & (hour < b2), BAND_LABELS[1])
        .when((hour >= b2) & (hour < b3), BAND_LABELS[2])
        .otherwise(BAND_LABELS[3])
    )


def time_of_day(ts: str | Column, bounds: tuple[int, int, int, int] = SILVER_BANDS) -> Column:
    """Silver's band of the pickup hour (switches at 17 and 21)."""
    return time_band(F.hour(_c(ts)), bounds)


def reporting_time_of_day(ts: str | Column) -> Column:
    """The reporting band of the pickup hour (switches at 18 and 22)."""
    return time_band(F.hour(_c(ts)), REPORTING_BANDS)


def is_weekend(ts: str | Column) -> Column:
    """Saturday or Sunday; false, never null, for a null time."""
    return F.coalesce(F.dayofweek(_c(ts)).isin(1, 7), F.lit(False))
