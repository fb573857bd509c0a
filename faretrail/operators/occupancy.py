"""How many trips are under way at once, and how many could share a cab."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_COLUMNS, TripColumns
from ..functions.rows import rows_of
from .running import running_sums

HOUR_MICROS = 3_600_000_000


def hour_start(ts: Column) -> Column:
    """The clock hour of a time without time zone."""
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts))


def _micros_into_hour(ts: Column) -> Column:
    return F.minute(ts) * F.lit(60_000_000).cast("long") + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def trips_under_way(silver: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per clock hour with a trip under way: the most at one moment, the first such moment, and the mean over the hour.

    A trip is under way from its pickup until just before its drop-off. Each
    moment at which trips start or end is one row with the net change, whatever
    the number of trips, and counts are carried on from minute to minute. The
    mean comes from the same changes, weighted with the time left in the hour.
    """
    pickup, dropoff = F.col(cols.pickup), F.col(cols.dropoff)
    touched = silver.select(
        hour_start(pickup).alias("first"), hour_start(dropoff - F.expr("INTERVAL '0.000001' SECOND")).alias("last")
    ).distinct()
    marks = touched.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL '1' HOUR"))).alias("moment"), F.lit(0).cast("long").alias("change"))
    ends = rows_of(("moment", "change"), (pickup, F.lit(1).cast("long")), (dropoff, F.lit(-1).cast("long")))
    changes = silver.select(ends).unionByName(marks.distinct()).groupBy("moment").agg(F.sum("change").alias("change"))

    moment = F.col("moment")
    changes = changes.withColumn("trips", F.col("change"))
    minute = F.struct(hour_start(moment).alias("hour"), F.minute(moment).alias("minute"))
    counted = running_sums(changes, [], minute, "moment", ["trips"])
    into = _micros_into_hour(moment)
    # Trips under way at the start of the hour last for all of it, unless a later change says otherwise.
    time = F.max(F.when(into == 0, F.col("trips"))) * HOUR_MICROS + F.sum(F.when(into > 0, F.col("change") * (HOUR_MICROS - into)).otherwise(0))
    return (
        counted.groupBy(hour_start(moment).alias("hour_start"))
        .agg(
            F.max("trips").alias("peak_trips"),
            F.min_by("moment", F.struct(-F.col("trips"), moment)).alias("peak_at"),
            (time / F.lit(float(HOUR_MICROS))).alias("avg_trips"),
        )
        .filter("peak_trips > 0")
    )


def shared_ride_potential(silver: DataFrame, minutes: int = 10, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per route: trips, the most pairs of trips with pickups at most minutes apart, and the cabs then needed.

    Trips form a chain as long as each starts within the limit of the one
    before, and every second trip of a chain can join the one before it, which
    no other pairing beats. Chains are found per hour first; a route has few in
    an hour, so joining these up stays small for the busiest route.
    """
    route, pickup = [cols.pickup_zone, cols.dropoff_zone], F.col(cols.pickup)
    limit = F.expr(f"INTERVAL '{minutes}' MINUTE")

    def chains(rows: DataFrame, groups: list[str]) -> DataFrame:
        order = Window.partitionBy(*groups).orderBy("first")
        new = F.coalesce((F.col("first") > F.lag("last").over(order) + limit).cast("int"), F.lit(0))
        numbered = rows.withColumn("_new", new).withColumn("_chain", F.sum("_new").over(order))
        return numbered.groupBy(*groups, "_chain").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips"))

    starts = silver.groupBy(*route, pickup.alias("first")).agg(F.count(F.lit(1)).alias("trips"))
    starts = starts.withColumn("last", F.col("first")).withColumn("_hour", hour_start(F.col("first")))
    whole = chains(chains(starts, [*route, "_hour"]).drop("_hour", "_chain"), route)
    trips, shared = F.sum("trips"), F.sum(F.floor(F.col("trips") / 2))
    return whole.groupBy(*route).agg(trips.alias("trips"), shared.alias("shared_rides"), (trips - shared).alias("cabs_needed"))
