"""Report views over the gold tables: chart series and headline facts.

Each takes a (small) gold aggregate and returns a DataFrame; ties are broken
by the group key so the facts are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def busiest_hour(hourly: DataFrame) -> DataFrame:
    """The hour with the most trips (ties to the lower hour); no row if none."""
    return hourly.orderBy(F.desc("total_trips"), F.asc("pickup_hour")).limit(1).select(
        "pickup_hour", "total_trips"
    )


def highest_fare_hour(hourly: DataFrame) -> DataFrame:
    """The hour with the highest mean fare (ties to the lower hour)."""
    return hourly.orderBy(F.desc("avg_fare"), F.asc("pickup_hour")).limit(1).select(
        "pickup_hour", "avg_fare"
    )


def top_revenue_band(bands: DataFrame) -> DataFrame:
    """The reporting band with the highest revenue (ties to the first label)."""
    return bands.orderBy(F.desc("total_revenue"), F.asc("time_of_day")).limit(1).select(
        "time_of_day", "total_revenue"
    )


def hourly_volume_vs_fare(hourly: DataFrame) -> DataFrame:
    return hourly.select("pickup_hour", "total_trips", "avg_fare").orderBy("pickup_hour")


def band_volume_vs_fare(bands: DataFrame) -> DataFrame:
    return bands.select(
        "time_of_day",
        (F.col("total_trips") / F.lit(1000.0)).alias("trips_thousands"),
        "avg_fare",
    )


def weekend_metric_matrix(weekend: DataFrame) -> DataFrame:
    """avg_fare, avg_distance and avg_tip side by side for weekdays and weekends.

    A missing day type gives null rather than an error.
    """
    metrics = ("avg_fare", "avg_distance", "avg_tip")
    wide = weekend.agg(
        *[
            F.max(F.when(~F.col("is_weekend"), F.col(m))).alias(f"{m}__weekday")
            for m in metrics
        ],
        *[F.max(F.when(F.col("is_weekend"), F.col(m))).alias(f"{m}__weekend") for m in metrics],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(f"{m}__weekday").alias("Weekday"),
                F.col(f"{m}__weekend").alias("Weekend"),
            )
            for m in metrics
        ]
    )
    return wide.select(F.inline(rows))


def vendor_revenue_labels(vendors: DataFrame) -> DataFrame:
    """Revenue in millions per vendor with a label such as '5,365 trips'."""
    vendor = F.col("VendorID").cast("string")
    return vendors.select(
        vendor.alias("vendor"),
        (F.col("total_revenue") / F.lit(1_000_000.0)).alias("revenue_millions"),
        "total_trips",
        F.concat(F.format_number(F.col("total_trips"), 0), F.lit(" trips")).alias("label"),
    ).orderBy(F.desc("total_trips"), F.asc_nulls_first("vendor"))


def gold_totals_reconciliation(tables: dict[str, DataFrame], summary: DataFrame) -> DataFrame:
    """For each grouped gold table: its trip total against the summary's.

    Each table is reduced to one row before the rows are put side by side, so
    this touches only the small gold tables.
    """
    parts = [
        t.agg(F.coalesce(F.sum("total_trips"), F.lit(0)).cast("bigint").alias("trips_sum")).select(
            F.lit(name).alias("table_name"), "trips_sum"
        )
        for name, t in tables.items()
    ]
    parts.append(
        summary.agg(F.coalesce(F.sum("total_trips"), F.lit(0)).cast("bigint").alias("trips_sum")).select(
            F.lit(None).cast("string").alias("table_name"), "trips_sum"
        )
    )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    whole = Window.partitionBy()
    summary_trips = F.max(F.when(F.col("table_name").isNull(), F.col("trips_sum"))).over(whole)
    return (
        union.select("table_name", "trips_sum", summary_trips.alias("summary_trips"))
        .filter(F.col("table_name").isNotNull())
        .withColumn("matches", F.col("trips_sum") == F.col("summary_trips"))
    )


def trip_preview(silver: DataFrame, n: int = 10) -> DataFrame:
    """Any n silver rows for a quick look."""
    return silver.limit(n)


def project(df: DataFrame, keep=None, drop=None) -> DataFrame:
    """Keep the named columns (in that order), or drop the named ones."""
    if keep is not None:
        return df.select(*keep)
    return df.drop(*(drop or []))


def sort_rows(df: DataFrame, by, descending: bool = False) -> DataFrame:
    """Ascending with nulls first, or descending with nulls last."""
    order = [F.desc_nulls_last(c) if descending else F.asc_nulls_first(c) for c in by]
    return df.orderBy(*order)


def top_k(df: DataFrame, by, k: int, descending: bool = True) -> DataFrame:
    """The first k rows of an ordering (planned as a per-task top-k)."""
    return sort_rows(df, by, descending).limit(k)


def preview(df: DataFrame, n: int = 10, order_by=None) -> DataFrame:
    """n rows, in a given order or any."""
    return (sort_rows(df, order_by) if order_by else df).limit(n)
