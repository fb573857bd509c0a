"""Trips under way, shared cabs, stored summaries, the public release and feed reports, on rows made up for the tests."""

import math
import os
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from faretrail.operators import feed_quality, metrics, occupancy, quantiles, release, sketches
from faretrail.plans import jobs


def _silver(spark, trips):
    day = datetime(2025, 1, 2)
    rows = [(1, day + timedelta(minutes=a), day + timedelta(minutes=b), pu, do, 1.5, 0.5) for a, b, pu, do in trips]
    return spark.createDataFrame(
        rows, "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, trip_distance double, total_amount double"
    )


def test_trips_under_way_at_the_edges_of_hours(spark):
    # One trip over four hours, two that meet at 8:30, one that ends as the hour does.
    silver = _silver(spark, [(470, 670, 1, 2), (500, 510, 1, 2), (510, 520, 1, 2), (530, 540, 1, 2), (1439.99999, 1440.5, 1, 2)])
    rows = {r["hour_start"]: (r["peak_trips"], r["peak_at"], round(r["avg_trips"], 6)) for r in occupancy.trips_under_way(silver).collect()}
    at = lambda minutes: datetime(2025, 1, 2) + timedelta(minutes=minutes)
    assert rows == {
        at(420): (1, at(470), round(10 / 60, 6)),
        at(480): (2, at(500), 1.5),
        at(540): (1, at(540), 1.0),
        at(600): (1, at(600), 1.0),
        at(660): (1, at(660), round(10 / 60, 6)),
        at(1380): (1, at(1439.99999), 0.0),
        at(1440): (1, at(1440), round(0.5 / 60, 6)),
    }
    assert occupancy.trips_under_way(silver.limit(0)).count() == 0


def test_shared_rides_join_neighbours_across_hours(spark):
    trips = [(480 + m, 700, 1, 2) for m in (0, 8, 16, 24)] + [(50 + m, 700, 3, 4) for m in (0, 8, 16)] + [(0, 9, 5, 6), (10.01, 20, 5, 6), (0, 9, 7, 8), (10, 20, 7, 8), (0, 1, 7, 8)]
    rows = {(r["PULocationID"]): tuple(r)[2:] for r in occupancy.shared_ride_potential(_silver(spark, trips)).collect()}
    assert rows == {1: (4, 2, 2), 3: (3, 1, 2), 5: (2, 0, 2), 7: (3, 1, 2)}


def test_release_hides_rare_places(spark):
    zones = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "LocationID int, Borough string")
    trips = [(5, 9, 1, 3)] * 5 + [(5, 9, 2, 3)] * 4 + [(5, 9, 2, 1)] * 3 + [(5, 9, 1, 2)] * 2 + [(5, 9, 9, 3)]
    rows = Counter(tuple(r) for r in release.public_trip_release(_silver(spark, trips), zones).collect())
    day = date(2025, 1, 2)
    assert rows == {(day, 1, 3, "A", "B", 2.0, 1.0): 5, (day, None, None, "A", "A", 2.0, 1.0): 5}


@pytest.fixture(scope="module")
def silver(spark, data_root):
    return jobs.core_silver(spark, os.path.join(data_root, "sf0.01")).checkpoint()


def _within(values, q, estimate, error):
    values = sorted(values)
    low, high = max(1, math.floor((q - error) * len(values))), min(len(values), math.ceil((q + error) * len(values)))
    return values[low - 1] <= estimate <= values[high - 1]


def test_estimates_from_daily_summaries_are_close(spark, silver, scratch_dir):
    sketches.daily_summaries(silver).write.parquet(f"{scratch_dir}/summaries")
    got = sketches.period_estimates(spark.read.parquet(f"{scratch_dir}/summaries")).collect()
    fares, routes = defaultdict(list), defaultdict(set)
    rows = silver.select("pickup_date", "fare_amount", "PULocationID", "DOLocationID").collect()
    first = min(r[0] for r in rows)
    for day, fare, *route in rows:
        for period in (("week", day - timedelta(days=day.weekday())), ("month", day.replace(day=1)), ("all", first)):
            fares[period].append(fare)
            routes[period].add(tuple(route))
    assert {(r["period"], r["starts_on"]): r["trips"] for r in got} == {k: len(v) for k, v in fares.items()}
    for r in got:
        key = r["period"], r["starts_on"]
        assert r["distinct_routes"] == pytest.approx(len(routes[key]), rel=0.05)
        assert r["fare_p50"] in fares[key] and _within(fares[key], 0.5, r["fare_p50"], 0.01) and _within(fares[key], 0.9, r["fare_p90"], 0.01)


def test_approximate_reports_are_close(silver):
    rows = silver.select("pickup_date", "fare_amount", "PULocationID", "DOLocationID").collect()
    assert quantiles.approx_distinct_routes(silver).first()[0] == pytest.approx(len({r[2:] for r in rows}), rel=0.05)
    by_day = defaultdict(list)
    for day, fare, *_ in rows:
        by_day[day].append(fare)
    for r in quantiles.approx_fare_quantiles_by_day(silver).collect():
        fares = by_day.pop(r["pickup_date"])
        assert r["n"] == len(fares) and _within(fares, 0.5, r["fare_p50"], 0.01) and _within(fares, 0.9, r["fare_p90"], 0.01)
    assert not by_day


def test_refunds_are_taken_off_once(spark):
    nan = float("nan")
    rows = [(2, "2025-01-31", 10.0, nan), (2, "2025-01-31", 10.0, nan), (2, "2025-01-31", -10.0, 1.0), (2, "2025-01-31", 4.5, 1.0), (1, "2025-01-31", -3.0, 1.0)]
    rows += [(None, None, 5.0, 1.0), (None, None, -5.0, 1.0), (1, "2025-02-01", nan, 1.0), (1, "2025-02-01", None, 1.0), (1, "2025-02-01", 0.0, 1.0)]
    raw = spark.createDataFrame(rows, "VendorID int, tpep_pickup_datetime string, total_amount double, tip_amount double")
    raw = raw.withColumn("tpep_pickup_datetime", raw["tpep_pickup_datetime"].cast("timestamp_ntz"))
    assert {tuple(r) for r in metrics.refund_adjusted_revenue(raw).collect()} == {(2, "2025-01", 2, 1, 14.5, 10.0, 4.5), (None, None, 1, 0, 5.0, 0.0, 5.0)}


def test_completeness_counts_first_arrivals(spark):
    rows = [(1, 1, "2025-01-02 23:00", "2025-01-02 23:59"), (1, 1, "2025-01-02 23:00", "2025-01-05 10:00"), (1, 2, "2025-01-02 23:00", "2025-01-03 00:00")]
    rows += [(1, 3, "2025-01-02 09:00", "2025-01-07 00:00"), (1, 4, "2031-05-05 00:00", "2025-01-04 00:00"), (1, 5, None, "2025-01-04 00:00")]
    df = spark.createDataFrame(rows, "VendorID int, PULocationID int, tpep_pickup_datetime string, received_at string")
    df = df.selectExpr("VendorID", "PULocationID", "PULocationID AS DOLocationID", "CAST(NULL AS TIMESTAMP_NTZ) AS tpep_dropoff_datetime", *[f"CAST({c} AS TIMESTAMP_NTZ) AS {c}" for c in df.columns[2:]])
    got = {r["pickup_date"]: tuple(r)[1:6] + (r["days_to_complete"],) for r in feed_quality.daily_completeness(df).collect()}
    early = (date(2025, 1, 4) - date(2031, 5, 5)).days
    assert got == {date(2025, 1, 2): (3, 1, 2, 2, 2, 5), date(2031, 5, 5): (1, 1, 1, 1, 1, early)}


def test_drift_between_months(spark):
    nan = float("nan")
    rows = [("2025-01-05", v, None) for v in (1.0, 1.2, 1.2, 9.0)] + [("2025-02-05", v, None) for v in (1.2, 9.0, nan, None)] + [("2025-04-01", 1.0, 1.0), (None, 5.0, 5.0)]
    raw = spark.createDataFrame(rows, "tpep_pickup_datetime string, fare_amount double, extra double").selectExpr(
        "CAST(tpep_pickup_datetime AS TIMESTAMP_NTZ) AS tpep_pickup_datetime", "fare_amount", "extra"
    )
    got = {r["column_name"]: tuple(r)[1:] for r in feed_quality.monthly_feed_drift(raw).collect()}
    assert got["extra"] == ("2025-02", 1.0, 1.0, None)
    assert got["fare_amount"][:3] == ("2025-02", 0.25, 0.0) and got["fare_amount"][3] == pytest.approx(0.75 - 1 / 3)
