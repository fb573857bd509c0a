"""Row predicates shared by the cleaning filters, the audits and the funnel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ..config import DEFAULT_COLUMNS, DEFAULT_RULES, CleaningRules, TripColumns


def all_of(preds) -> Column:
    preds = list(preds)
    return reduce(lambda a, b: a & b, preds) if preds else F.lit(True)


def any_of(preds) -> Column:
    preds = list(preds)
    return reduce(lambda a, b: a | b, preds) if preds else F.lit(False)


def is_missing(df: DataFrame, col: str) -> Column:
    """Null, or NaN for floating-point columns."""
    c = F.col(col)
    if isinstance(df.schema[col].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def has_critical_values(df: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> Column:
    """No critical column is null or NaN. Never null itself."""
    return ~any_of(is_missing(df, c) for c in cols.critical)


def amounts_acceptable(cols: TripColumns = DEFAULT_COLUMNS, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Each of fare, tip, total is >= 0 unless the row is the exempt vendor's.

    Three-valued: a null amount with another vendor is unknown, and a filter
    drops it. NaN >= 0 holds.
    """
    exempt = F.col(cols.vendor) == F.lit(rules.exempt_vendor)
    return all_of((F.col(a) >= 0) | exempt for a in cols.amounts)


def trip_is_valid(cols: TripColumns = DEFAULT_COLUMNS, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Acceptable amounts, positive distance, drop-off strictly after pickup."""
    return (
        amounts_acceptable(cols, rules)
        & (F.col(cols.distance) > 0)
        & (F.col(cols.dropoff) > F.col(cols.pickup))
    )


def within_limits(cols: TripColumns = DEFAULT_COLUMNS, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Silver's outlier rule, as the condition to keep a row."""
    minutes = F.col("trip_duration_minutes")
    return (
        (minutes > 0)
        & (minutes <= rules.max_minutes)
        & (F.col("average_speed_mph") <= rules.max_mph)
        & (F.col(cols.distance) <= rules.max_miles)
    )


def is_outlier(cols: TripColumns = DEFAULT_COLUMNS, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Silver's outlier rule, as the condition that reports a row."""
    minutes = F.col("trip_duration_minutes")
    return (
        (minutes <= 0)
        | (minutes > rules.max_minutes)
        | (F.col("average_speed_mph") > rules.max_mph)
        | (F.col(cols.distance) > rules.max_miles)
    )


def negative_outside_exempt(cols: TripColumns = DEFAULT_COLUMNS, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """A known, non-exempt vendor with at least one amount below zero."""
    vendor = F.col(cols.vendor)
    negative = any_of(F.coalesce(F.col(a) < 0, F.lit(False)) for a in cols.amounts)
    return vendor.isNotNull() & (vendor != F.lit(rules.exempt_vendor)) & negative


def known_key(cols: TripColumns = DEFAULT_COLUMNS) -> Column:
    return all_of(F.col(c).isNotNull() for c in cols.key)
