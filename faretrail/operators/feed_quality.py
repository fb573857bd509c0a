"""How complete and how stable the raw feed is over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_COLUMNS, TripColumns, checkpoint_dir
from ..functions.measures import share
from ..functions.rows import rows_of
from .running import running_sums


def daily_completeness(arrivals: DataFrame, days: int = 3, received: str = "received_at", cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per pickup date: its trips, how many had arrived by the end of that day and of the next ones, and when the last came.

    A trip arrives with the first row of its key; later rows of the key add
    nothing. Rows without a pickup are left out.
    """
    date = F.to_date(cols.pickup).alias("pickup_date")
    trips = arrivals.filter(F.col(cols.pickup).isNotNull()).groupBy(*cols.key).agg(F.min(received).alias("_at"))
    waited = F.date_diff(F.to_date("_at"), F.to_date(cols.pickup))
    counts = [F.count_if(waited <= d).alias(f"trips_day_{d}") for d in range(days + 1)]
    out = trips.groupBy(date).agg(F.count(F.lit(1)).alias("trips"), *counts, F.max("_at").alias("last_arrival_at"))
    return out.withColumn("days_to_complete", F.date_diff(F.to_date("last_arrival_at"), F.col("pickup_date")))


def monthly_feed_drift(raw: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per double column and month after a month with rows: null shares, and how far the values have shifted.

    drift is the largest difference between the two months' shares of values up
    to x, over all x (the Kolmogorov-Smirnov distance); NaN counts as the
    greatest value. Equal values are counted first, in the only read of the feed,
    and a task sorts only the values around one whole number.
    """
    names = [name for name, kind in raw.dtypes if kind == "double"]
    month = F.trunc(F.to_date(cols.pickup), "month")
    values = rows_of(("column_name", "value"), *[(F.lit(n), F.col(n)) for n in names])
    counts = (
        raw.filter(F.col(cols.pickup).isNotNull())
        .select(month.alias("month"), values)
        .groupBy("column_name", "month", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    none = F.lit(0).cast("long")
    sides = rows_of(("month", "now", "then"), (F.col("month"), F.col("n"), none), (F.add_months("month", 1), none, F.col("n")))
    checkpoint_dir(raw.sparkSession)
    compared = counts.select("column_name", "value", sides).groupBy("column_name", "month", "value")
    compared = compared.agg(F.sum("now").alias("now"), F.sum("then").alias("then")).checkpoint()
    key = ["column_name", "month"]

    def total(side: str, null: bool = False):
        return F.coalesce(F.sum(F.when(F.col("value").isNull() if null else F.lit(True), F.col(side))), F.lit(0))

    totals = compared.groupBy(*key).agg(
        total("now").alias("_now"), total("then").alias("_then"), total("now", True).alias("_now_null"), total("then", True).alias("_then_null")
    )
    totals = totals.filter("_now > 0 AND _then > 0")
    sums = running_sums(compared.filter("value IS NOT NULL"), key, F.rint("value"), "value", ["now", "then"])
    far = F.abs(share(F.col("now"), F.col("_now") - F.col("_now_null")) - share(F.col("then"), F.col("_then") - F.col("_then_null")))
    drift = sums.join(totals, key).groupBy(*key).agg(F.max(far).alias("drift"))
    return totals.join(drift, key, "left").select(
        "column_name",
        F.substring(F.col("month").cast("string"), 1, 7).alias("year_month"),
        share(F.col("_now_null"), F.col("_now")).alias("null_share"),
        share(F.col("_then_null"), F.col("_then")).alias("previous_null_share"),
        "drift",
    )
