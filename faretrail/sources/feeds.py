"""Reading the raw trip feeds: schema checks, the legacy layout and the
combined feed.

Feeds are read with the schema stored in their Parquet files. Required
columns are matched ignoring case, as Parquet writers differ in how they case
names (the legacy feed writes Airport_fee).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    TimestampNTZType,
    TimestampType,
)

from ..config import DEFAULT_COLUMNS, REQUIRED_COLUMNS, TRIP_COLUMNS, TripColumns


class MissingColumnsError(ValueError):
    """A feed lacks columns the jobs need; nothing is written."""


# Accepted types of the required columns, by role.
_INTEGER_TYPES = (IntegerType, LongType)
_TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
_DOUBLE_TYPES = (DoubleType,)


def _accepted_types(cols: TripColumns = DEFAULT_COLUMNS) -> dict:
    return {
        cols.vendor: _INTEGER_TYPES,
        cols.pickup: _TIMESTAMP_TYPES,
        cols.dropoff: _TIMESTAMP_TYPES,
        cols.pickup_zone: _INTEGER_TYPES,
        cols.dropoff_zone: _INTEGER_TYPES,
        cols.distance: _DOUBLE_TYPES,
        cols.fare: _DOUBLE_TYPES,
        cols.tip: _DOUBLE_TYPES,
        cols.total: _DOUBLE_TYPES,
    }


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet files at path, schema taken from their footers."""
    return spark.read.parquet(path)


def find_column(df: DataFrame, name: str) -> str | None:
    """The df column equal to name ignoring case (exact match preferred)."""
    if name in df.columns:
        return name
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def missing_required(df: DataFrame, required=REQUIRED_COLUMNS) -> list[str]:
    return [c for c in required if find_column(df, c) is None]


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS, feed: str = "feed") -> DataFrame:
    """Raise MissingColumnsError unless every required column is present."""
    missing = missing_required(df, required)
    if missing:
        raise MissingColumnsError(f"{feed} lacks required columns: {', '.join(missing)}")
    return df


def read_trip_feed(spark: SparkSession, path: str, required=REQUIRED_COLUMNS) -> DataFrame:
    """A raw trip feed, checked for its required columns before any use."""
    return require_columns(scan_parquet(spark, path), required, feed=path)


def feed_schema_check(feeds: dict[str, DataFrame], cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """One row per feed and required column: the column found, its type, ok.

    Only schemas are examined (no rows are read).
    """
    accepted = _accepted_types(cols)
    rows = []
    for feed, df in feeds.items():
        for name in REQUIRED_COLUMNS:
            found = find_column(df, name)
            dtype = df.schema[found].dataType if found else None
            ok = bool(found) and isinstance(dtype, accepted[name])
            rows.append((feed, name, found, dtype.simpleString() if dtype else None, ok))
    spark = next(iter(feeds.values())).sparkSession
    return spark.createDataFrame(
        rows, "feed string, column_name string, found_name string, found_type string, ok boolean"
    )


def _whole_or_null(c):
    """A double to bigint when it is a whole finite number, else null."""
    x = c.cast("double")
    whole = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(9.2e18)) & (x == F.floor(x))
    return F.when(whole, x.cast("bigint"))


def conform_to_current(df: DataFrame, layout=TRIP_COLUMNS, current_schema=None) -> DataFrame:
    """A feed in the current twenty-column layout and types.

    Columns are matched by name ignoring case; ids become int, counts and
    codes bigint (a NaN or fractional count becomes null), and columns the
    feed lacks are null. Everything else keeps its value.
    """
    types = {f.name: f.dataType for f in current_schema.fields} if current_schema else {}
    out = []
    for name in layout:
        found = find_column(df, name)
        target = types.get(name)
        if found is None:
            out.append(F.lit(None).cast(target or "string").alias(name))
            continue
        c = F.col(found)
        src = df.schema[found].dataType
        if target is None or src == target:
            out.append(c.alias(name))
        elif isinstance(target, (LongType, IntegerType)) and isinstance(src, DoubleType):
            out.append(_whole_or_null(c).cast(target).alias(name))
        else:
            out.append(c.cast(target).alias(name))
    return df.select(*out)


def unified_trip_feed(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Both feeds, every row, in the current layout, tagged with source_feed."""
    require_columns(current, feed="current feed")
    require_columns(legacy, feed="legacy feed")
    layout = [c for c in TRIP_COLUMNS if find_column(current, c)] or list(TRIP_COLUMNS)
    cur = conform_to_current(current, layout, current.schema)
    leg = conform_to_current(legacy, layout, cur.schema)
    return cur.withColumn("source_feed", F.lit("current")).unionByName(
        leg.withColumn("source_feed", F.lit("legacy"))
    )


def cross_feed_duplicates(current: DataFrame, legacy: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Fully known trip keys present in both feeds, with each feed's row count.

    Each feed is reduced to one row per key by an aggregate (combined
    map-side) before the two key sets are joined on all five parts.
    """
    key = list(cols.key)

    def counted(df, label):
        ids = {cols.vendor, cols.pickup_zone, cols.dropoff_zone}
        sel = [F.col(find_column(df, k)).cast("int").alias(k) if k in ids else F.col(find_column(df, k)).alias(k) for k in key]
        keyed = df.select(*sel).filter(F.col(key[0]).isNotNull())
        for k in key[1:]:
            keyed = keyed.filter(F.col(k).isNotNull())
        return keyed.groupBy(*key).agg(F.count(F.lit(1)).alias(label))

    cur = counted(current, "current_rows")
    leg = counted(legacy, "legacy_rows")
    leg = leg.select(
        *[F.col(k).cast(cur.schema[k].dataType).alias(k) for k in key], "legacy_rows"
    )
    return cur.join(leg, key, "inner")
