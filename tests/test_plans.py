"""Physical plan checks: everything stays in the JVM and silver costs one shuffle."""

import os

from pyspark.sql import functions as F

from faretrail.functions.features import trip_duration_minutes
from faretrail.operators import cleaning, metrics


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_is_one_shuffle_without_python(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "trip_records.parquet"))
    plan = _plan(cleaning.silver_trips(raw))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_gold_aggregate_prunes_columns_and_combines_map_side(spark, data_root):
    path = os.path.join(data_root, "sf0.001", "trip_records.parquet")
    daily = metrics.daily_metrics(cleaning.add_trip_features(spark.read.parquet(path)))
    assert "partial_count" in _plan(daily)
    scan = [line for line in daily._jdf.queryExecution().sparkPlan().toString().splitlines() if "FileScan" in line][0]
    assert "passenger_count" not in scan and "store_and_fwd_flag" not in scan


def test_duration_of_ntz_times_ignores_the_session_zone(spark):
    # 01:50 to 03:10 on the night clocks jump forward in New York.
    df = spark.createDataFrame([("2024-03-10 01:50:00", "2024-03-10 03:10:00")], "p string, d string").select(
        F.col("p").cast("timestamp_ntz").alias("p"), F.col("d").cast("timestamp_ntz").alias("d")
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(trip_duration_minutes("p", "d")).first()[0] == 80.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
