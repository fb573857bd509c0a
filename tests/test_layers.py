import os

import pytest
from pyspark.sql import functions as F

from faretrail.config import TableSettings
from faretrail.operators import metrics, reports
from faretrail.plans import layers
from faretrail.sources.feeds import MissingColumnsError
from faretrail.sources.tables import TableStore
from compare import same_rows
from trip_rows import edge_frame


def _store(spark, root, namespace="t"):
    return TableStore(spark, TableSettings(root=root, namespace=namespace))


def test_chain_writes_nine_tables_and_a_rerun_is_identical(spark, data_root, scratch_dir):
    src = os.path.join(data_root, "sf0.001", "trip_records.parquet")
    settings = TableSettings(root=scratch_dir, namespace="chain")
    first = layers.rebuild_medallion(spark, src, settings).collect()
    store = TableStore(spark, settings)
    tables = ["bronze", "silver"] + list(layers.GOLD_TABLES)
    before = {t: store.read(t).collect() for t in tables}
    second = layers.rebuild_medallion(spark, src, settings).collect()
    assert first == second
    for t in tables:
        assert same_rows(before[t], store.read(t).collect()), t
    assert store.read("bronze").count() == spark.read.parquet(src).count()


def test_missing_required_column_writes_nothing(spark, scratch_dir):
    store = _store(spark, scratch_dir, "missing")
    raw = edge_frame(spark).drop("tip_amount")
    with pytest.raises(MissingColumnsError):
        layers.land_bronze_frame(raw, store)
    assert not os.path.exists(os.path.join(scratch_dir, "missing", "trips_bronze"))


def test_required_columns_match_ignoring_case(spark, scratch_dir):
    store = _store(spark, scratch_dir, "cased")
    raw = edge_frame(spark).withColumnRenamed("tip_amount", "Tip_Amount")
    out = layers.land_bronze_frame(raw, store).table
    assert "Tip_Amount" in out.columns


def test_replace_changes_the_schema(spark, scratch_dir):
    store = _store(spark, scratch_dir, "schema")
    store.replace(edge_frame(spark), "bronze")
    narrower = edge_frame(spark).select("id", "VendorID")
    assert store.replace(narrower, "bronze").columns == ["id", "VendorID"]
    assert spark.table("schema.trips_bronze").columns == ["id", "VendorID"]


def test_gold_of_empty_silver_writes_all_tables_and_null_facts(spark, scratch_dir):
    store = _store(spark, scratch_dir, "empty")
    from faretrail.operators import cleaning

    silver = cleaning.add_trip_features(edge_frame(spark).limit(0))
    store.replace(silver, "silver")
    result = layers.refresh_gold(store)
    facts = result.table.collect()
    assert len(facts) == 1 and all(v is None for v in facts[0])
    summary = store.read("summary_metrics").collect()
    assert len(summary) == 1 and summary[0]["total_trips"] == 0
    for t in layers.GOLD_TABLES:
        assert os.path.exists(os.path.join(scratch_dir, "empty", store.settings.name(t)))


def test_grouped_gold_tables_account_for_every_trip(spark, data_root):
    from faretrail.plans import jobs

    rows = jobs.gold_totals_reconciliation(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len(rows) == 5 and all(r["matches"] for r in rows)


def test_report_ties_go_to_the_lower_key(spark):
    hourly = spark.createDataFrame([(3, 10, 1.0), (1, 10, 2.0), (2, 5, 2.0)], "pickup_hour int, total_trips bigint, avg_fare double")
    assert reports.busiest_hour(hourly).collect()[0]["pickup_hour"] == 1
    assert reports.highest_fare_hour(hourly).collect()[0]["pickup_hour"] == 1
    facts = layers.headline_facts(
        hourly,
        spark.createDataFrame([("Night", 4, 5.0, 1.0, 1.0), ("Evening", 4, 5.0, 1.0, 1.0)], "time_of_day string, total_trips bigint, total_revenue double, avg_fare double, avg_distance double"),
    ).collect()[0]
    assert (facts["busiest_hour"], facts["highest_fare_hour"], facts["top_revenue_band"]) == (1, 1, "Evening")


def test_popular_routes_break_ties_by_zone_ids(spark):
    rows = [(pu, 1, 10.0, 1.0) for pu in range(30, 9, -1)]
    df = spark.createDataFrame(rows, "PULocationID int, DOLocationID int, fare_amount double, trip_distance double")
    top = metrics.popular_routes(df).collect()
    assert [r["PULocationID"] for r in top] == list(range(10, 30))


def test_weekend_matrix_of_weekday_only_input_has_null_weekend(spark):
    weekend = spark.createDataFrame([(False, 1, 1.0, 2.0, 3.0, 4.0)], "is_weekend boolean, total_trips bigint, total_revenue double, avg_fare double, avg_distance double, avg_tip double")
    rows = {r["metric"]: (r["Weekday"], r["Weekend"]) for r in reports.weekend_metric_matrix(weekend).collect()}
    assert rows == {"avg_fare": (2.0, None), "avg_distance": (3.0, None), "avg_tip": (4.0, None)}


def test_vendor_labels_use_thousands_separators(spark):
    vendors = spark.createDataFrame([(1, 5365, 1.5e6), (None, 12, 10.0)], "VendorID int, total_trips bigint, total_revenue double")
    rows = reports.vendor_revenue_labels(vendors).collect()
    assert [(r["vendor"], r["label"]) for r in rows] == [("1", "5,365 trips"), (None, "12 trips")]


def test_exact_sums_ignore_row_order(spark):
    from faretrail.functions.measures import exact_sum

    values = [0.1, 0.2, 0.3, 1e-3, 12345.67, -0.07] * 50
    df = spark.createDataFrame([(v,) for v in values], "x double")
    a = df.repartition(1).agg(exact_sum("x")).first()[0]
    b = df.repartition(13).orderBy(F.rand(3)).agg(exact_sum("x")).first()[0]
    assert a == b
    nan = spark.createDataFrame([(1.0,), (float("nan"),)], "x double").agg(exact_sum("x")).first()[0]
    assert nan != nan


def test_stages_follow_their_input_and_ignore_what_was_stored(spark, scratch_dir):
    src = os.path.join(scratch_dir, "feed")
    edge_frame(spark).drop("id").write.parquet(src)
    store = _store(spark, scratch_dir, "again")
    first = layers.land_bronze(spark, src, store).table
    n = first.count()
    store.replace(first.limit(1), "bronze")
    assert layers.land_bronze(spark, src, store).table.count() == n
    edge_frame(spark).drop("id").limit(1).write.mode("append").parquet(src)
    assert layers.land_bronze(spark, src, store).table.count() == n + 1


def test_results_stay_readable_after_the_table_is_replaced(spark, scratch_dir):
    store = _store(spark, scratch_dir, "kept")
    earlier = store.replace(spark.range(5).toDF("a"), "silver")
    later = store.replace(earlier.filter("a > 2"), "silver")
    assert (earlier.count(), later.count(), store.read("silver").count()) == (5, 2, 2)
    assert spark.table("kept.trips_silver").count() == 2


def test_rollup_of_no_trips_has_a_grand_total(spark):
    from faretrail.operators import cleaning

    silver = cleaning.add_trip_features(edge_frame(spark).limit(0))
    rows = metrics.vendor_day_rollup(silver).collect()
    assert [(r["level"], r["total_trips"]) for r in rows] == [("all", 0)]


def test_sums_of_many_large_values_do_not_overflow(spark):
    from faretrail.functions.measures import exact_sum

    assert spark.range(200).agg(exact_sum(F.lit(9e14) + F.col("id") * 0)).first()[0] == pytest.approx(200 * 9e14)


def test_flags_are_trimmed_of_all_white_space_and_large_fares_are_reported(spark):
    from faretrail.operators import profiling

    rows = edge_frame(spark).limit(1)
    flags = rows.withColumn("store_and_fwd_flag", F.lit("\tY\n"))
    assert profiling.store_and_forward_share(flags).first()["held_rows"] == 1
    large = rows.withColumns({"fare_amount": F.lit(1.0), "total_amount": F.lit(1e15)})
    assert profiling.fee_reconciliation(large).count() == 1
