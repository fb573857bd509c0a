"""Trips for outside use, in which no trip can be singled out by its date and places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_COLUMNS, TripColumns
from ..sources.lookups import lookup_join


def public_trip_release(silver: DataFrame, zones: DataFrame, least: int = 5, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Trips with date, places, and miles and total in whole numbers, so coarse that each place and date occurs least times.

    Trips that share date and zones with enough others keep their zones. Of the
    rest, those that share date and boroughs with enough others of the rest
    come without zones; all others are withheld. Trips that look equal are
    counted early and written out again at the end, so that a busy route is
    not moved trip by trip.
    """
    route = ["pickup_date", "PULocationID", "DOLocationID"]
    boroughs = ["pickup_date", "pickup_borough", "dropoff_borough"]
    equal = silver.groupBy(
        F.to_date(cols.pickup).alias("pickup_date"),
        F.col(cols.pickup_zone).alias("PULocationID"),
        F.col(cols.dropoff_zone).alias("DOLocationID"),
        F.round(cols.distance, 0).alias("miles"),
        F.round(cols.total, 0).alias("total"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    routes = equal.groupBy(*route).agg(F.sum("_n").alias("_trips"))
    for end, zone in (("pickup_borough", "PULocationID"), ("dropoff_borough", "DOLocationID")):
        names = zones.select(F.col("LocationID").alias(zone), F.col("Borough").alias(end))
        routes = lookup_join(routes, names, zone).withColumn(end, F.coalesce(end, F.lit("Unknown")))
    few = routes.filter(F.col("_trips") < least)
    enough = few.groupBy(*boroughs).agg(F.sum("_trips").alias("_rest")).filter(F.col("_rest") >= least).drop("_rest")
    named = routes.filter(F.col("_trips") >= least).withColumn("_named", F.lit(True))
    coarse = few.join(enough, boroughs, "left_semi").withColumn("_named", F.lit(False))
    released = equal.join(named.unionByName(coarse).drop("_trips"), route)
    zone_if_named = [F.when(F.col("_named"), F.col(c)).alias(c) for c in ("PULocationID", "DOLocationID")]
    copies = F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy")
    return released.select("pickup_date", *zone_if_named, "pickup_borough", "dropoff_borough", "miles", "total", copies).drop("_copy")
