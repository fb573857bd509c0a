"""Gold aggregates over silver trips, and further calendar and zone rollups.

Every aggregate is a grouped (or global) aggregation with partial map-side
aggregation, so a hot zone or a busy day adds rows to one group's partial
buffers, never to one task's input. Sums and means are exact and independent
of row order (see functions.measures). Periods or groups without trips have no
row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_COLUMNS, FARE_COMPONENTS, TripColumns
from ..functions import features as fx
from ..functions.measures import combine_parts, exact_mean, exact_sum, share, sum_parts


def _trips():
    return F.count(F.lit(1)).alias("total_trips")


def _revenue(cols: TripColumns):
    return exact_sum(cols.total).alias("total_revenue")


def daily_metrics(silver: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per pickup calendar date (as a midnight timestamp): trips, revenue, means."""
    day = F.to_date(cols.pickup).cast("timestamp_ntz").alias("pickup_date")
    return (
        silver.groupBy(day)
        .agg(
            _trips(),
            _revenue(cols),
            exact_mean(cols.fare).alias("avg_fare"),
            exact_mean(cols.distance).alias("avg_distance"),
            exact_mean("trip_duration_minutes").alias("avg_duration_min"),
        )
        .orderBy("pickup_date")
    )


def hourly_metrics(silver: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per hour of day, all dates pooled."""
    return (
        silver.groupBy(fx.pickup_hour(cols.pickup).alias("pickup_hour"))
        .agg(_trips(), _revenue(cols), exact_mean(cols.fare).alias("avg_fare"))
        .orderBy("pickup_hour")
    )


def route_metrics(silver: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Every directed (pickup zone, drop-off zone) route."""
    return silver.groupBy(cols.pickup_zone, cols.dropoff_zone).agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_mean(cols.fare).alias("avg_fare"),
        exact_mean(cols.distance).alias("avg_distance"),
    )


def popular_routes(silver: DataFrame, k: int = 20, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """The k busiest routes, ties broken by the zone ids ascending.

    Sort plus limit plans as a top-k (TakeOrderedAndProject): each task keeps
    its own k best rows, so only k rows per task reach the final merge.
    """
    return route_metrics(silver, cols).orderBy(
        F.desc("trip_count"), F.asc(cols.pickup_zone), F.asc(cols.dropoff_zone)
    ).limit(k)


def weekend_comparison(silver: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Weekend against weekday trips, from the pickup's weekday."""
    return silver.groupBy(fx.is_weekend(cols.pickup).alias("is_weekend")).agg(
        _trips(),
        _revenue(cols),
        exact_mean(cols.fare).alias("avg_fare"),
        exact_mean(cols.distance).alias("avg_distance"),
        exact_mean(cols.tip).alias("avg_tip"),
    )


def time_of_day_metrics(silver: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per reporting band (18 and 22 are the Evening and Night edges).

    The band is recomputed from the pickup; silver's own time_of_day column
    uses other edges and is not used here.
    """
    return silver.groupBy(fx.reporting_time_of_day(cols.pickup).alias("time_of_day")).agg(
        _trips(),
        _revenue(cols),
        exact_mean(cols.fare).alias("avg_fare"),
        exact_mean(cols.distance).alias("avg_distance"),
    )


def vendor_metrics(silver: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per vendor (null is a group), busiest first, ties by vendor id."""
    return (
        silver.groupBy(cols.vendor)
        .agg(
            _trips(),
            _revenue(cols),
            exact_mean(cols.fare).alias("avg_fare"),
            exact_mean(cols.distance).alias("avg_distance"),
            exact_mean(cols.tip).alias("avg_tip"),
        )
        .orderBy(F.desc("total_trips"), F.asc_nulls_first(cols.vendor))
    )


def summary_metrics(silver: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """One row over all trips; an empty input gives a count of 0 and nulls."""
    return silver.agg(
        _trips(),
        _revenue(cols),
        exact_mean(cols.fare).alias("avg_fare"),
        exact_mean(cols.distance).alias("avg_distance"),
        exact_mean("trip_duration_minutes").alias("avg_duration"),
        exact_mean(cols.tip).alias("avg_tip"),
        F.min(cols.pickup).alias("earliest_trip"),
        F.max(cols.pickup).alias("latest_trip"),
    )


def rolling_7day_revenue(silver: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Trips and revenue over [d - 6 days, d] for each pickup date present.

    Trips are aggregated to one row per day first (exact partial sums);
    the trailing window then runs over the short daily series, ranged
    on the day number so that days without trips still count toward the
    seven.
    """
    h, r, x = sum_parts(cols.total)
    days = silver.groupBy(F.to_date(cols.pickup).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("n"), h.alias("s_h"), r.alias("s_r"), x.alias("s_x")
    )
    w = Window.orderBy(F.unix_date("pickup_date")).rangeBetween(-6, 0)
    revenue = combine_parts(F.sum("s_h").over(w), F.sum("s_r").over(w), F.sum("s_x").over(w))
    return days.select(
        "pickup_date",
        F.sum("n").over(w).cast("bigint").alias("trips_7d"),
        revenue.alias("revenue_7d"),
    ).orderBy("pickup_date")


def weekly_metrics(silver: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per calendar week starting Monday."""
    week = F.date_trunc("week", F.to_date(cols.pickup)).cast("date").alias("week_start")
    return (
        silver.groupBy(week)
        .agg(_trips(), _revenue(cols), exact_mean(cols.fare).alias("avg_fare"))
        .orderBy("week_start")
    )


def vendor_day_rollup(silver: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per (day, vendor), per day and overall, in one rollup aggregation.

    grouping_id tells a subtotal's null vendor from a null vendor group.
    """
    day = F.to_date(cols.pickup).alias("pickup_date")
    rolled = silver.rollup(day, F.col(cols.vendor)).agg(
        _trips(), _revenue(cols), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("vendor_day"))
        .when(F.col("_gid") == 1, F.lit("day"))
        .otherwise(F.lit("all"))
    )
    levels = rolled.select(
        level.alias("level"),
        "pickup_date",
        F.col(cols.vendor).alias("VendorID"),
        "total_trips",
        "total_revenue",
    )
    # A rollup of no rows has no grand total; the overall aggregate always has one row.
    nothing = silver.agg(_trips(), _revenue(cols)).filter("total_trips = 0")
    missing = nothing.select(
        F.lit("all").alias("level"),
        F.lit(None).cast("date").alias("pickup_date"),
        F.lit(None).cast(silver.schema[cols.vendor].dataType).alias("VendorID"),
        "total_trips",
        "total_revenue",
    )
    return levels.unionByName(missing)


def day_over_day_change(silver: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Trips per date against the previous calendar day (0 when it had none).

    The previous day is found by an equi-join of the daily table with itself
    shifted by one day, so gaps in the calendar give 0, not the last day seen.
    """
    days = silver.groupBy(F.to_date(cols.pickup).alias("pickup_date")).agg(_trips())
    prev = days.select(
        F.date_add("pickup_date", 1).alias("pickup_date"),
        F.col("total_trips").alias("prev_day_trips"),
    )
    joined = days.join(prev, "pickup_date", "left")
    p = F.coalesce(F.col("prev_day_trips"), F.lit(0)).cast("bigint")
    return joined.select(
        "pickup_date",
        "total_trips",
        p.alias("prev_day_trips"),
        F.when(p > 0, F.lit(100.0) * (F.col("total_trips") - p) / p).alias("change_pct"),
    )


def passenger_count_distribution(silver: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Trips per passenger count (null its own group) and their share of all trips."""
    counts = silver.groupBy(cols.passengers).agg(_trips())
    whole = F.sum("total_trips").over(Window.partitionBy())
    return counts.select(
        cols.passengers, "total_trips", share(F.col("total_trips"), whole).alias("trip_share")
    )


def tip_rate_by_hour(silver: DataFrame, cols: TripColumns = DEFAULT_COLUMNS, card_code: int = 1) -> DataFrame:
    """Card trips per pickup hour: count, mean tip percentage, share untipped."""
    tip = F.col(cols.tip)
    card = silver.filter(
        (F.col(cols.payment_type) == card_code)
        & (F.col(cols.fare) > 0)
        & tip.isNotNull()
        & ~F.isnan(tip)
    )
    return card.groupBy(fx.pickup_hour(cols.pickup).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("card_trips"),
        F.avg(F.lit(100.0) * tip / F.col(cols.fare)).alias("avg_tip_pct"),
        (F.count_if(tip == 0) / F.count(F.lit(1))).alias("zero_tip_share"),
    )


def zone_daily_pickups(silver: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Trips and revenue per pickup zone and day."""
    return silver.groupBy(cols.pickup_zone, F.to_date(cols.pickup).alias("pickup_date")).agg(
        _trips(), _revenue(cols)
    )


def zone_hour_matrix(silver: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Trips and mean fare per pickup zone and hour of day."""
    return silver.groupBy(cols.pickup_zone, fx.pickup_hour(cols.pickup).alias("pickup_hour")).agg(
        _trips(), exact_mean(cols.fare).alias("avg_fare")
    )


def top_zones_per_day(silver: DataFrame, k: int = 5, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """The k busiest pickup zones of each day, ties by zone id.

    Trips are counted per (day, zone) first; the ranking window then sees one
    row per zone of a day, however many trips the hot zone has.
    """
    counts = silver.groupBy(F.to_date(cols.pickup).alias("pickup_date"), cols.pickup_zone).agg(_trips())
    w = Window.partitionBy("pickup_date").orderBy(F.desc("total_trips"), F.asc(cols.pickup_zone))
    return (
        counts.withColumn("zone_rank", F.row_number().over(w))
        .filter(F.col("zone_rank") <= k)
        .select("pickup_date", F.col("zone_rank").cast("int"), cols.pickup_zone, "total_trips")
    )


def fare_component_daily(silver: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per pickup date: trips and the sum of each fare component and the total.

    Follows how fees and surcharges move over the period; null parts are
    skipped and a NaN part makes its day's sum NaN.
    """
    parts = [c for c in FARE_COMPONENTS if c in silver.columns]
    return (
        silver.groupBy(F.to_date(cols.pickup).alias("pickup_date"))
        .agg(_trips(), *[exact_sum(c).alias(f"sum_{c}") for c in parts], exact_sum(cols.total).alias("sum_total_amount"))
        .orderBy("pickup_date")
    )


def refund_adjusted_revenue(raw: DataFrame, refund_vendor: int = 2, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per vendor and pickup month (null its own group): charges, refunds, their sums and what is left.

    Rows equal in every column were sent again and count once. A charge has a
    total above 0; a refund is a row of the vendor that posts them, below 0.
    """
    total = F.col(cols.total)
    known = total.isNotNull() & ~F.isnan(total)
    charge, refund = known & (total > 0), known & (total < 0) & (F.col(cols.vendor) == refund_vendor)
    rows = raw.distinct().filter(charge | refund)
    amount = lambda kind, sign: F.round(F.coalesce(exact_sum(F.when(kind, total * sign)), F.lit(0.0)), 2)
    month = F.substring(F.to_date(cols.pickup).cast("string"), 1, 7).alias("year_month")
    return (
        rows.groupBy(cols.vendor, month)
        .agg(
            F.count_if(charge).alias("charges"),
            F.count_if(refund).alias("refunds"),
            amount(charge, 1).alias("charged"),
            amount(refund, -1).alias("refunded"),
        )
        .withColumn("net_revenue", F.round(F.col("charged") - F.col("refunded"), 2))
    )
