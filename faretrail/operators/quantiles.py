"""Exact and approximate quantiles and distinct counts of silver trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_COLUMNS, TripColumns
from ..functions import features as fx


def exact_quantiles(
    df: DataFrame, group: str, value: str, quantiles: dict[str, tuple[int, int]]
) -> DataFrame:
    """For each group: n and, per name, the smallest value v with
    count(value <= v) * den >= n * num (the lower empirical quantile num/den).

    Values are first counted per (group, value), an aggregate combined
    map-side, so each group's ranking window sees one row per distinct value,
    not one per row; the cumulative counts then give every rank exactly.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_k"))
    within = Window.partitionBy(group)
    running = within.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        group,
        value,
        F.sum("_k").over(running).alias("_cum"),
        F.sum("_k").over(within).alias("_n"),
    )
    aggs = [F.max("_n").cast("bigint").alias("n")]
    for name, (num, den) in quantiles.items():
        hit = F.col("_cum") * F.lit(den) >= F.col("_n") * F.lit(num)
        aggs.append(F.min(F.when(hit, F.col(value))).alias(name))
    return ranked.groupBy(group).agg(*aggs)


def median_fare_by_hour(silver: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Exact median and 90th percentile fare per pickup hour."""
    hours = silver.select(fx.pickup_hour(cols.pickup).alias("pickup_hour"), F.col(cols.fare).alias("_fare"))
    out = exact_quantiles(hours, "pickup_hour", "_fare", {"median_fare": (1, 2), "p90_fare": (9, 10)})
    return out.select("pickup_hour", "n", "median_fare", "p90_fare")


def approx_fare_quantiles_by_day(
    silver: DataFrame, accuracy: int = 10_000, cols: TripColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Median and 90th percentile fare per pickup date from mergeable sketches.

    percentile_approx keeps a bounded summary per group (rank error about
    1/accuracy), merged across tasks, so no group is ever gathered whole.
    """
    q = F.percentile_approx(F.col(cols.fare), [0.5, 0.9], accuracy)
    return silver.groupBy(F.to_date(cols.pickup).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("pickup_date", "n", F.col("_q")[0].alias("fare_p50"), F.col("_q")[1].alias("fare_p90"))


def approx_distinct_routes(silver: DataFrame, rsd: float = 0.01, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """HyperLogLog++ estimate of the distinct (pickup, drop-off) routes."""
    route = F.struct(F.col(cols.pickup_zone), F.col(cols.dropoff_zone))
    return silver.agg(
        F.coalesce(F.approx_count_distinct(route, rsd), F.lit(0)).cast("double").alias(
            "distinct_routes_estimate"
        )
    )
