import os

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from faretrail.config import TableSettings
from faretrail.operators import cleaning, metrics, revisions
from faretrail.sources.feeds import MissingColumnsError
from faretrail.sources.tables import TableStore
from faretrail.streaming import jobs as streams


@pytest.fixture(scope="module")
def trips(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "trip_records.parquet"))


def _pieces(df, n):
    ordered = df.withColumn("_i", F.monotonically_increasing_id())
    return [ordered.filter(F.col("_i") % n == k).drop("_i") for k in range(n)]


def _land(pieces, folder):
    for p in pieces:
        p.coalesce(1).write.mode("append").parquet(folder)


def test_bronze_append_resumes_without_loss_or_doubling(spark, trips, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    store = TableStore(spark, TableSettings(root=scratch_dir, namespace="sb"))
    parts = _pieces(trips, 4)
    _land(parts[:2], folder)
    streams.bronze_append(spark, folder, trips.schema, store)
    _land(parts[2:], folder)
    out = streams.bronze_append(spark, folder, trips.schema, store)
    again = streams.bronze_append(spark, folder, trips.schema, store)
    assert same_rows(out.collect(), trips.collect())
    assert again.count() == trips.count()


def test_bronze_append_fails_on_a_file_without_a_required_column(spark, trips, scratch_dir):
    folder = os.path.join(scratch_dir, "bad")
    trips.drop("fare_amount").limit(5).write.parquet(folder)
    store = TableStore(spark, TableSettings(root=scratch_dir, namespace="bad"))
    with pytest.raises(Exception) as err:
        streams.bronze_append(spark, folder, trips.schema, store)
    assert "fare_amount" in str(err.value) or isinstance(err.value, MissingColumnsError)


def test_silver_stream_equals_batch_silver_in_any_arrival_order(spark, trips, scratch_dir):
    expected = cleaning.silver_trips(trips).collect()
    for name, order in (("fwd", [0, 1, 2]), ("rev", [2, 1, 0])):
        folder = os.path.join(scratch_dir, f"silver_{name}")
        parts = _pieces(trips, 3)
        _land([parts[i] for i in order], folder)
        store = TableStore(spark, TableSettings(root=scratch_dir, namespace=f"ss_{name}"))
        silver, daily = streams.silver_stream(spark, folder, trips.schema, store)
        assert same_rows(silver.collect(), expected)
        assert daily.agg(F.sum("total_trips")).first()[0] == len(expected)


def _batches(store, job):
    return len([f for f in os.listdir(os.path.join(store.settings.checkpoint(job), "commits")) if f.isdigit()])


def test_silver_stream_takes_a_backlog_as_one_batch_and_later_files_as_another(spark, trips, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    parts = _pieces(trips, 4)
    _land(parts[:3], folder)
    store = TableStore(spark, TableSettings(root=scratch_dir, namespace="backlog"))
    streams.silver_stream(spark, folder, trips.schema, store)
    assert _batches(store, "silver") == 1
    _land(parts[3:], folder)
    silver, _ = streams.silver_stream(spark, folder, trips.schema, store)
    assert _batches(store, "silver") == 2
    assert same_rows(silver.collect(), cleaning.silver_trips(trips).collect())


def test_silver_stream_writes_each_trip_once_per_batch(spark, trips, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    _land(_pieces(trips, 2), folder)
    store = TableStore(spark, TableSettings(root=scratch_dir, namespace="once"))
    silver, daily = streams.silver_stream(spark, folder, trips.schema, store)
    version = os.path.join(store.settings.path("stream_silver"), "v=0")
    stored = {part: spark.read.parquet(os.path.join(version, part)).count() for part in os.listdir(version)}
    assert sum(stored.values()) == cleaning.dedup_trips(trips).count() + daily.count()
    assert silver.columns == cleaning.silver_trips(trips).columns


def test_daily_stream_follows_a_replaced_survivor(spark, trips, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    parts = _pieces(trips, 3)
    _land(parts, folder)
    store = TableStore(spark, TableSettings(root=scratch_dir, namespace="daily"))
    streams.silver_stream(spark, folder, trips.schema, store)
    _land([trips.withColumn("total_amount", F.col("total_amount") + 1000)], folder)
    _, daily = streams.silver_stream(spark, folder, trips.schema, store)
    assert _batches(store, "silver") == 2
    raised = cleaning.silver_trips(trips.unionByName(trips.withColumn("total_amount", F.col("total_amount") + 1000)))
    assert same_rows(daily.collect(), metrics.daily_metrics(raised).collect())


@pytest.mark.parametrize("job", ["dedup", "hourly_counts", "late_quarantine", "bronze_append", "revision_upsert"])
def test_stream_takes_a_backlog_as_one_batch(spark, trips, data_root, scratch_dir, job):
    source = trips
    if job == "revision_upsert":
        source = spark.read.parquet(os.path.join(data_root, "sf0.001", "trip_revisions.parquet"))
    folder = os.path.join(scratch_dir, "in")
    _land(_pieces(source, 3), folder)
    store = TableStore(spark, TableSettings(root=scratch_dir, namespace=job))
    base = [cleaning.silver_trips(trips)] if job == "revision_upsert" else []
    run = getattr(streams, {"bronze_append": job, "dedup": "dedup_stream"}.get(job, f"{job}_stream"))
    run(spark, folder, source.schema, *base, store)
    assert _batches(store, job) == 1


def test_dedup_stream_remembers_keys_across_batches_and_runs(spark, trips, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    parts = _pieces(trips, 3)
    _land([parts[0], parts[1], parts[0]], folder)
    store = TableStore(spark, TableSettings(root=scratch_dir, namespace="again"))
    streams.dedup_stream(spark, folder, trips.schema, store, files_per_batch=1)
    _land([parts[1], parts[2]], folder)
    out = streams.dedup_stream(spark, folder, trips.schema, store)
    key = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]
    assert out.columns == trips.columns
    assert out.count() == trips.select(*key).distinct().count() == out.select(*key).distinct().count()


def test_bronze_append_accepts_a_required_column_without_values(spark, trips, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    blank = trips.limit(5).withColumn("tip_amount", F.lit(None).cast("double"))
    _land([blank], folder)
    store = TableStore(spark, TableSettings(root=scratch_dir, namespace="empty_column"))
    assert streams.bronze_append(spark, folder, trips.schema, store).count() == 5


def test_dedup_stream_passes_each_key_once(spark, trips, scratch_dir):
    folder = os.path.join(scratch_dir, "dd")
    _land(_pieces(trips, 3), folder)
    store = TableStore(spark, TableSettings(root=scratch_dir, namespace="dd"))
    out = streams.dedup_stream(spark, folder, trips.schema, store)
    key = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]
    assert out.count() == trips.select(*key).distinct().count() == out.select(*key).distinct().count()


def test_revision_stream_is_order_free(spark, trips, data_root, scratch_dir):
    revs = spark.read.parquet(os.path.join(data_root, "sf0.001", "trip_revisions.parquet"))
    base = cleaning.silver_trips(trips)
    expected = revisions.silver_with_revisions(trips, revs).collect()
    ordered = revs.orderBy(F.desc("revised_at"))
    folder = os.path.join(scratch_dir, "revs")
    _land([ordered.limit(40), ordered.subtract(ordered.limit(40)), revs.limit(10)], folder)
    store = TableStore(spark, TableSettings(root=scratch_dir, namespace="rv"))
    out = streams.revision_upsert_stream(spark, folder, revs.schema, base, store)
    assert same_rows(out.collect(), expected)


def test_late_rows_are_found_within_a_file_and_across_files(spark, trips, scratch_dir):
    # Made-up pickups, in hours: two late rows, one clock error ahead, one row without a pickup.
    hours = [0, 1, 2, 40, 41, 3, 42, 99999, None, 43, 90, 91, 44, 92]
    start = F.lit("2025-01-01 00:00:00").cast("timestamp")
    pickup = start + F.make_dt_interval(hours=F.col("h"))
    kind = trips.schema["tpep_pickup_datetime"].dataType
    filled = {f.name: F.lit(None).cast(f.dataType) for f in trips.schema if f.name != "tpep_pickup_datetime"}
    for name, cuts in (("one", [0, 14]), ("three", [0, 5, 9, 14])):
        folder = os.path.join(scratch_dir, f"late_{name}")
        for low, high in zip(cuts, cuts[1:]):
            piece = spark.createDataFrame([(h,) for h in hours[low:high]], "h int").coalesce(1)
            piece.select(pickup.cast(kind).alias("tpep_pickup_datetime")).withColumns(filled).select(*trips.columns).write.mode("append").parquet(folder)
        store = TableStore(spark, TableSettings(root=scratch_dir, namespace=f"late_{name}"))
        accepted, late = streams.late_quarantine_stream(spark, folder, trips.schema, store)
        found = late.select(((F.unix_timestamp("tpep_pickup_datetime") - F.unix_timestamp(start)) / 3600).cast("int")).collect()
        assert sorted(r[0] for r in found) == [3, 44]
        assert accepted.count() == len(hours) - 2 and accepted.columns == [*trips.columns, "batch_id"]
