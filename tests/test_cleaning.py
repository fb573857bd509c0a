import math
import os

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from faretrail.functions import features as fx
from faretrail.operators import cleaning
from trip_rows import edge_frame, outcomes

TIED_COPIES = ({1, 2}, {9, 10})


def _by_id(df, col):
    return {r["id"]: r[col] for r in df.select("id", col).collect()}


def test_edge_rows_reach_the_expected_stage(spark):
    raw = edge_frame(spark)
    rejected = cleaning.rejected_trips(raw)
    stage = _by_id(rejected, "reject_stage")
    silver_ids = {r["id"] for r in cleaning.silver_trips(raw).select("id").collect()}
    expected = outcomes()
    for pair in TIED_COPIES:
        # Exact copies: either one may survive; the other is a dedup reject.
        kept = pair & silver_ids
        assert len(kept) == 1
        assert stage[(pair - kept).pop()] == "dedup"
    for rid, outcome in expected.items():
        if any(rid in p for p in TIED_COPIES):
            continue
        if outcome == "kept":
            assert rid in silver_ids, rid
        else:
            assert stage.get(rid) == outcome, (rid, stage.get(rid), outcome)
    # Silver plus the rejects is the input, row for row.
    assert len(silver_ids) + rejected.count() == raw.count()


@pytest.mark.parametrize("max_repeated_keys", [1000, 1])
def test_grouping_only_repeated_trips_changes_no_row(spark, data_root, max_repeated_keys):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "trip_records.parquet"))
    without_zone = raw.limit(5).withColumn("PULocationID", F.lit(None).cast(raw.schema["PULocationID"].dataType))
    raw = raw.union(without_zone).union(without_zone)
    got = cleaning.dedup_repeated_trips(raw, max_repeated_keys=max_repeated_keys)
    assert got.columns == raw.columns
    assert same_rows(got.collect(), cleaning.dedup_trips(raw).collect())
    assert cleaning.dedup_repeated_trips(raw.limit(0)).count() == 0


def test_features_follow_whole_second_durations_and_half_up_rounding(spark):
    raw = edge_frame(spark)
    enriched = cleaning.add_trip_features(raw)
    minutes = _by_id(enriched, "trip_duration_minutes")
    mph = _by_id(enriched, "average_speed_mph")
    from trip_rows import EDGE_ROWS

    for rid, *_rest in EDGE_ROWS:
        exp_min, exp_mph = _rest[-2], _rest[-1]
        if exp_min is None:
            continue
        assert math.isclose(minutes[rid], exp_min), rid
        assert math.isclose(mph[rid], exp_mph), rid


def test_silver_and_reporting_bands_differ_at_17_and_21(spark):
    raw = edge_frame(spark)
    enriched = cleaning.add_trip_features(raw)
    from faretrail.functions.features import reporting_time_of_day

    rows = {
        r["id"]: (r["time_of_day"], r["gold"])
        for r in enriched.select("id", "time_of_day", reporting_time_of_day("tpep_pickup_datetime").alias("gold")).collect()
    }
    assert rows[18] == ("Evening", "Afternoon")
    assert rows[21] == ("Night", "Evening")


def test_weekend_flag_and_weekday_numbers(spark):
    raw = edge_frame(spark)
    enriched = cleaning.add_trip_features(raw)
    rows = {r["id"]: (r["pickup_day_of_week"], r["is_weekend"]) for r in enriched.collect()}
    assert rows[21] == (7, True)
    assert rows[22] == (1, True)
    assert rows[1] == (2, False)


def test_funnel_counts(spark):
    funnel = {r["stage"]: (r["rows_in"], r["rows_removed"], r["rows_out"]) for r in cleaning.cleaning_funnel(edge_frame(spark)).collect()}
    assert funnel["dedup"] == (24, 3, 21)
    assert funnel["critical_nulls"] == (21, 1, 20)
    assert funnel["validity"] == (20, 6, 14)
    assert funnel["outliers"] == (14, 4, 10)


def test_funnel_of_empty_input_is_zeros(spark):
    empty = edge_frame(spark).limit(0)
    rows = cleaning.cleaning_funnel(empty).orderBy("step").collect()
    assert [r["stage"] for r in rows] == ["dedup", "critical_nulls", "validity", "outliers"]
    assert all(r["rows_in"] == 0 and r["rows_out"] == 0 for r in rows)


def test_dedup_prefers_the_charge_and_is_idempotent(spark):
    raw = edge_frame(spark)
    once = cleaning.dedup_trips(raw)
    twice = cleaning.dedup_trips(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    nine = once.filter(F.col("tpep_pickup_datetime") == F.lit("2024-01-08 09:00:00").cast("timestamp_ntz"))
    assert nine.select("total_amount").first()[0] == 12.0


def test_dedup_does_not_depend_on_partitioning(spark):
    raw = edge_frame(spark)
    a = cleaning.dedup_trips(raw.repartition(1)).collect()
    b = cleaning.dedup_trips(raw.repartition(7, "id")).collect()
    assert sorted(a) == sorted(b)


def test_invalid_winner_loses_its_trip(spark):
    # The highest-total copy has a NULL tip with vendor 1, so it wins the dedup
    # and is then dropped; the valid lower copy does not come back.
    rows = [
        (1, 1, "2024-01-08 08:00:00", "2024-01-08 08:10:00", 1, 2, 2.0, 10.0, None, 20.0),
        (2, 1, "2024-01-08 08:00:00", "2024-01-08 08:10:00", 1, 2, 2.0, 10.0, 1.0, 13.0),
    ]
    df = spark.createDataFrame(rows, "id int, VendorID int, p string, d string, PULocationID int, DOLocationID int, trip_distance double, fare_amount double, tip_amount double, total_amount double")
    df = df.select(
        "id", "VendorID",
        F.col("p").cast("timestamp_ntz").alias("tpep_pickup_datetime"),
        F.col("d").cast("timestamp_ntz").alias("tpep_dropoff_datetime"),
        "PULocationID", "DOLocationID", "trip_distance", "fare_amount", "tip_amount", "total_amount",
    )
    assert cleaning.silver_trips(df).count() == 0


def test_nan_is_critical_but_a_nan_tip_passes(spark):
    rows = [
        (1, 1, "2024-01-08 08:00:00", "2024-01-08 08:10:00", 1, 2, 2.0, float("nan"), 1.0, 13.0),
        (2, 1, "2024-01-08 09:00:00", "2024-01-08 09:10:00", 1, 2, 2.0, 10.0, float("nan"), 13.0),
    ]
    df = spark.createDataFrame(rows, "id int, VendorID int, p string, d string, PULocationID int, DOLocationID int, trip_distance double, fare_amount double, tip_amount double, total_amount double")
    df = df.select(
        "id", "VendorID",
        F.col("p").cast("timestamp_ntz").alias("tpep_pickup_datetime"),
        F.col("d").cast("timestamp_ntz").alias("tpep_dropoff_datetime"),
        "PULocationID", "DOLocationID", "trip_distance", "fare_amount", "tip_amount", "total_amount",
    )
    assert [r["id"] for r in cleaning.silver_trips(df).collect()] == [2]


def test_outliers_and_silver_split_the_validated_rows(spark):
    validated = cleaning.validated_trips(edge_frame(spark))
    out = cleaning.outlier_trips(validated).count()
    kept = cleaning.drop_outliers(validated).count()
    assert out + kept == validated.count()


def test_duration_is_minutes_rounded_half_up(spark):
    start = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    times = spark.range(-90_000, 90_000).select("id", (start + F.make_dt_interval(secs=F.col("id"))).alias("end"))
    minutes = fx.trip_duration_minutes(start, "end")
    assert times.filter(minutes != F.round(F.col("id") / 60, 2)).count() == 0
