"""Small daily summaries of silver that answer for any period without reading the trips again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_COLUMNS, TripColumns
from ..functions.rows import rows_of

# Standard errors: 0.6% of the number of routes, and about 0.3% of the rank of a fare.
ROUTE_BITS, FARE_ITEMS = 14, 1000


def daily_summaries(silver: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per pickup date: trips, and mergeable sketches of its routes and fares."""
    route = F.concat_ws(">", cols.pickup_zone, cols.dropoff_zone)
    return silver.groupBy(F.to_date(cols.pickup).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_agg(route, ROUTE_BITS).alias("routes"),
        F.kll_sketch_agg_double(cols.fare, FARE_ITEMS).alias("fares"),
    )


def period_estimates(summaries: DataFrame) -> DataFrame:
    """Per week (from Monday), calendar month and for everything: trips, distinct routes, median and 90th-percentile fare.

    Only the stored summaries are read. Trips are exact, the rest estimated.
    """
    date = F.col("pickup_date")
    periods = rows_of(
        ("period", "starts_on"),
        (F.lit("week"), F.date_sub(date, F.weekday(date))),
        (F.lit("month"), F.date_sub(date, F.dayofmonth(date) - 1)),
        (F.lit("all"), F.lit(None).cast("date")),
    )
    merged = summaries.select("*", periods).groupBy("period", "starts_on").agg(
        F.min(date).alias("_earliest"),
        F.sum("trips").alias("trips"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).cast("double").alias("distinct_routes"),
        F.kll_merge_agg_double("fares", FARE_ITEMS).alias("_fares"),
    )
    quantile = lambda q: F.kll_sketch_get_quantile_double("_fares", F.lit(q))
    return merged.select(
        "period",
        F.coalesce("starts_on", "_earliest").alias("starts_on"),
        "trips",
        "distinct_routes",
        quantile(0.5).alias("fare_p50"),
        quantile(0.9).alias("fare_p90"),
    )
