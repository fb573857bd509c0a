"""Metrics that name zones, boroughs, payment types and rate codes.

The lookups are joined with a size-checked broadcast (sources.lookups), so the
large trip side is never shuffled for them. Where the result is per route or
per code, trips are aggregated first and the names are attached to the much
smaller aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_COLUMNS, TripColumns
from ..functions.measures import exact_mean, exact_sum, share
from ..sources.lookups import lookup_join


def zone_route_report(silver: DataFrame, zones: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Every directed route: trips, revenue, mean fare, and both ends' names."""
    routes = silver.groupBy(cols.pickup_zone, cols.dropoff_zone).agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_sum(cols.total).alias("total_revenue"),
        exact_mean(cols.fare).alias("avg_fare"),
    )
    pu = zones.select(
        F.col("LocationID").alias(cols.pickup_zone),
        F.col("Borough").alias("pickup_borough"),
        F.col("Zone").alias("pickup_zone"),
    )
    do = zones.select(
        F.col("LocationID").alias(cols.dropoff_zone),
        F.col("Borough").alias("dropoff_borough"),
        F.col("Zone").alias("dropoff_zone"),
    )
    named = lookup_join(lookup_join(routes, pu, cols.pickup_zone), do, cols.dropoff_zone)
    return named.select(
        cols.pickup_zone,
        cols.dropoff_zone,
        "trip_count",
        "total_revenue",
        "avg_fare",
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone",
    )


def borough_flow_matrix(silver: DataFrame, zones: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Trips and revenue per (pickup borough, drop-off borough); unknown ids give null."""
    pu = zones.select(F.col("LocationID").alias(cols.pickup_zone), F.col("Borough").alias("pickup_borough"))
    do = zones.select(F.col("LocationID").alias(cols.dropoff_zone), F.col("Borough").alias("dropoff_borough"))
    trips = silver.select(cols.pickup_zone, cols.dropoff_zone, cols.total)
    named = lookup_join(lookup_join(trips, pu, cols.pickup_zone), do, cols.dropoff_zone)
    return named.groupBy("pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("total_trips"),
        exact_sum(cols.total).alias("total_revenue"),
    )


def airport_trip_metrics(silver: DataFrame, zones: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Trips from and to each airport zone; a trip counts once per matching end."""
    airports = zones.filter(F.col("service_zone") == "Airports").select(
        F.col("LocationID").alias("_zone"), F.col("Zone").alias("zone"), F.col("LocationID")
    )
    ends = silver.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("direction"), F.col(cols.pickup_zone).alias("_zone")),
                F.struct(F.lit("dropoff").alias("direction"), F.col(cols.dropoff_zone).alias("_zone")),
            )
        ).alias("_end"),
        cols.total,
        cols.fare,
        cols.distance,
    ).select("_end.direction", "_end._zone", cols.total, cols.fare, cols.distance)
    matched = lookup_join(ends, airports, "_zone", "inner")
    return matched.groupBy("LocationID", "zone", "direction").agg(
        F.count(F.lit(1)).alias("total_trips"),
        exact_sum(cols.total).alias("total_revenue"),
        exact_mean(cols.fare).alias("avg_fare"),
        exact_mean(cols.distance).alias("avg_distance"),
    )


def unknown_zone_trips(raw: DataFrame, zones: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Raw rows whose known pickup or drop-off id is missing from the zone lookup."""
    ids = zones.select(F.col("LocationID").alias("_id")).distinct()
    pu = ids.select(F.col("_id").alias(cols.pickup_zone), F.lit(True).alias("_pu_known"))
    do = ids.select(F.col("_id").alias(cols.dropoff_zone), F.lit(True).alias("_do_known"))
    flagged = lookup_join(lookup_join(raw, pu, cols.pickup_zone), do, cols.dropoff_zone)
    pu_unknown = F.col(cols.pickup_zone).isNotNull() & F.col("_pu_known").isNull()
    do_unknown = F.col(cols.dropoff_zone).isNotNull() & F.col("_do_known").isNull()
    side = (
        F.when(pu_unknown & do_unknown, F.lit("both"))
        .when(pu_unknown, F.lit("pickup"))
        .when(do_unknown, F.lit("dropoff"))
    )
    return flagged.select(*raw.columns, side.alias("unmatched_side")).filter(
        F.col("unmatched_side").isNotNull()
    )


def payment_mix(silver: DataFrame, payment_types: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per payment type (null its own group): description, trips, revenue, tip, share."""
    per_code = silver.groupBy(cols.payment_type).agg(
        F.count(F.lit(1)).alias("total_trips"),
        exact_sum(cols.total).alias("total_revenue"),
        exact_mean(cols.tip).alias("avg_tip"),
    )
    named = lookup_join(per_code, payment_types.select(cols.payment_type, "description"), cols.payment_type)
    whole = F.sum("total_trips").over(Window.partitionBy())
    return named.select(
        cols.payment_type,
        "description",
        "total_trips",
        "total_revenue",
        "avg_tip",
        share(F.col("total_trips"), whole).alias("trip_share"),
    )


def rate_code_mix(silver: DataFrame, rate_codes: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per rate code (null its own group): description, trips, mean fare and distance."""
    per_code = silver.groupBy(cols.rate_code).agg(
        F.count(F.lit(1)).alias("total_trips"),
        exact_mean(cols.fare).alias("avg_fare"),
        exact_mean(cols.distance).alias("avg_distance"),
    )
    named = lookup_join(per_code, rate_codes.select(cols.rate_code, "description"), cols.rate_code)
    return named.select(cols.rate_code, "description", "total_trips", "avg_fare", "avg_distance")
