"""Models are checked by held-out accuracy against simple baselines."""

import os

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from faretrail.operators import cleaning, models
from faretrail.plans import jobs

KEY = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]


@pytest.fixture(scope="module")
def silver(spark, data_root):
    return jobs.silver(spark, os.path.join(data_root, "sf0.001"))


def _split(s):
    day = F.col("pickup_date")
    return s.filter(day < F.lit("2025-03-01").cast("date")), s.filter(
        (day >= F.lit("2025-03-01").cast("date")) & (day < F.lit("2025-04-01").cast("date"))
    )


def test_duration_model_beats_route_medians(silver):
    train, test = _split(silver)
    pred = models.trip_duration_model(silver)
    assert pred.count() == test.count()
    med = train.groupBy("PULocationID", "DOLocationID").agg(F.median("trip_duration_minutes").alias("m"))
    overall = train.agg(F.median("trip_duration_minutes")).first()[0]
    r = (
        test.join(pred, KEY)
        .join(med, ["PULocationID", "DOLocationID"], "left")
        .agg(
            F.avg(F.abs(F.col("predicted_minutes") - F.col("trip_duration_minutes"))).alias("mae"),
            F.avg(F.abs(F.coalesce("m", F.lit(overall)) - F.col("trip_duration_minutes"))).alias("base"),
        )
        .first()
    )
    assert r["mae"] <= 0.8 * r["base"]


def test_fare_model_beats_rate_code_means_and_is_repeatable(silver):
    train, test = _split(silver)
    pred = models.fare_estimate_model(silver)
    means = train.groupBy("RatecodeID").agg(F.avg("fare_amount").alias("m"))
    overall = train.agg(F.avg("fare_amount")).first()[0]
    joined = test.join(pred, KEY).join(means, test["RatecodeID"].eqNullSafe(means["RatecodeID"]), "left")
    r = joined.agg(
        F.avg(F.abs(F.col("predicted_fare") - F.col("fare_amount"))).alias("mae"),
        F.avg(F.abs(F.coalesce("m", F.lit(overall)) - F.col("fare_amount"))).alias("base"),
    ).first()
    assert r["mae"] <= 0.5 * r["base"]
    again = models.fare_estimate_model(silver)
    assert same_rows(pred.collect(), again.collect())


def test_forecast_beats_a_flat_daily_spread_on_a_held_out_day(spark, data_root):
    # Mean forecasts are scored by squared error on the last full day, held out;
    # the smallest data set is too sparse per zone and hour to tell them apart.
    silver = jobs.silver(spark, os.path.join(data_root, "sf0.01"))
    last = models.demand_history_end(silver).first()[0]
    held = silver.filter(F.col("pickup_date") == F.lit(last))
    forecast = models.zone_demand_forecast(silver.filter(F.col("pickup_date") < F.lit(last)), as_of=str(last - __import__("datetime").timedelta(days=1)))
    actual = held.groupBy("PULocationID", "pickup_hour").agg(F.count(F.lit(1)).alias("n"))
    cells = forecast.join(actual, ["PULocationID", "pickup_hour"], "full")
    daily = forecast.groupBy("PULocationID").agg((F.sum("forecast_pickups") / 24).alias("flat"))
    scored = cells.join(daily, "PULocationID", "left").select(
        F.pow(F.coalesce("forecast_pickups", F.lit(0.0)) - F.coalesce("n", F.lit(0)), 2).alias("e"),
        F.pow(F.coalesce("flat", F.lit(0.0)) - F.coalesce("n", F.lit(0)), 2).alias("e_flat"),
    )
    r = scored.agg(F.sum("e").alias("e"), F.sum("e_flat").alias("flat")).first()
    assert r["e"] < r["flat"]


def test_anomalies_include_an_absurd_fare(spark, silver):
    # A made-up trip: a 0.5 mile, 4 minute ride charged 900 dollars.
    odd = spark.createDataFrame(
        [(1, "2025-01-15 10:00:00", "2025-01-15 10:04:00", 1, 100, 2, 0.5, 900.0, 0.0, 905.0)],
        "VendorID int, p string, d string, passenger_count bigint, PULocationID int, DOLocationID int, trip_distance double, fare_amount double, tip_amount double, total_amount double",
    ).selectExpr(
        "VendorID", "cast(p as timestamp_ntz) tpep_pickup_datetime", "cast(d as timestamp_ntz) tpep_dropoff_datetime",
        "PULocationID", "DOLocationID", "trip_distance", "fare_amount", "tip_amount", "total_amount",
    )
    base = silver.select(*odd.columns)
    enriched = cleaning.add_trip_features(base.unionByName(odd))
    flagged = models.fare_anomaly_clusters(enriched)
    row = flagged.filter(F.col("fare_amount") == 900.0).filter(F.col("trip_distance") == 0.5).first()
    assert row["is_anomaly"]
    assert flagged.count() == enriched.count()
