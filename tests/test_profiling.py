from pyspark.sql import functions as F

from faretrail.operators import profiling
from trip_rows import edge_frame


def test_audits_of_the_edge_rows(spark):
    raw = edge_frame(spark)
    assert profiling.duplicate_trip_keys(raw).count() == 3
    assert profiling.unexpected_duplicate_keys(raw).count() == 1
    assert profiling.duplicate_trip_rows(raw).count() == 4
    assert profiling.duplicate_trip_rows(raw, null_safe=True).count() == 6
    assert profiling.positive_amount_count(raw).first()[0] == 9
    assert [r["id"] for r in profiling.unexpected_negative_amounts(raw).collect()] == [6]


def test_null_counts_of_an_empty_table_are_zeros(spark):
    row = profiling.null_counts(edge_frame(spark).limit(0)).first()
    assert all(v == 0 for v in row)


def test_column_profile_types_and_nan(spark):
    # Made-up values: a NaN makes the mean NaN and ranks above every number.
    df = spark.createDataFrame([(1.0, "b"), (float("nan"), "A"), (None, None)], "x double, s string")
    rows = {r["column_name"]: r for r in profiling.column_profile(df).collect()}
    assert rows["x"]["count"] == 2
    assert rows["x"]["mean"] != rows["x"]["mean"]
    assert rows["x"]["max"] != rows["x"]["max"]
    assert rows["x"]["min"] == 1.0
    assert (rows["s"]["min_text"], rows["s"]["max_text"], rows["s"]["mean"]) == ("A", "b", None)


def test_profile_of_many_columns_is_compiled(spark, capsys):
    names = [f"c{i}" for i in range(20)]
    df = spark.range(10).select(*[(F.col("id") + i).cast("double").alias(name) for i, name in enumerate(names)])
    profile = profiling.column_profile(df)
    assert [(r["column_name"], r["count"], r["mean"], r["max"]) for r in profile.collect()] == [(n, 10, i + 4.5, i + 9.0) for i, n in enumerate(names)]
    profile.explain()
    steps = [line for line in capsys.readouterr().out.split("Initial Plan")[0].splitlines() if "HashAggregate" in line]
    assert steps and all("*(" in line.split("HashAggregate")[0] for line in steps)


def test_duplicate_rows_put_the_key_first(spark):
    cols = profiling.duplicate_trip_rows(edge_frame(spark)).columns
    assert cols[:5] == ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]
