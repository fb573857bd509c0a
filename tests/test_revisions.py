import os

from faretrail.config import TableSettings
from faretrail.operators import revisions
from faretrail.plans import layers
from faretrail.sources.tables import TableStore
from compare import same_rows


def test_merge_is_idempotent_and_order_free(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(f"{data}/trip_records.parquet")
    revs = spark.read.parquet(f"{data}/trip_revisions.parquet")
    expected = revisions.silver_with_revisions(raw, revs).collect()

    store = TableStore(spark, TableSettings(root=scratch_dir, namespace="merge"))
    layers.land_bronze_frame(raw, store)
    layers.refresh_silver(store)
    # Merge the newer half first, then everything, then everything again.
    cut = revs.approxQuantile("revision_id", [0.5], 0.0)[0]
    layers.merge_revisions_into_silver(store, revs.filter(revs.revision_id > cut))
    layers.merge_revisions_into_silver(store, revs)
    once = store.read("silver").collect()
    layers.merge_revisions_into_silver(store, revs)
    twice = store.read("silver").collect()
    assert same_rows(once, expected)
    assert same_rows(twice, expected)


def test_latest_revision_counts_resends_once(spark):
    rows = [
        (10, 1, "2025-01-02 10:00:00", "2025-01-02 10:10:00", 1, 2, 5.0, "2025-01-03 00:00:00"),
        (10, 1, "2025-01-02 10:00:00", "2025-01-02 10:10:00", 1, 2, 5.0, "2025-01-03 00:00:00"),
        (11, 1, "2025-01-02 10:00:00", "2025-01-02 10:10:00", 1, 2, 6.0, "2025-01-03 00:00:00"),
        (9, 1, "2025-01-02 10:00:00", "2025-01-02 10:10:00", 1, 2, 7.0, "2025-01-02 23:00:00"),
    ]
    df = spark.createDataFrame(rows, "revision_id bigint, VendorID int, p string, d string, PULocationID int, DOLocationID int, total_amount double, r string")
    df = df.selectExpr(
        "revision_id", "VendorID", "cast(p as timestamp_ntz) tpep_pickup_datetime", "cast(d as timestamp_ntz) tpep_dropoff_datetime",
        "PULocationID", "DOLocationID", "total_amount", "cast(r as timestamp_ntz) revised_at", "'made up' revision_reason",
    )
    out = revisions.latest_trip_revisions(df).collect()
    assert len(out) == 1
    assert (out[0]["revision_id"], out[0]["total_amount"], out[0]["revision_count"]) == (11, 6.0, 3)


def test_revision_impact_matches_both_silvers(spark, data_root):
    from pyspark.sql import functions as F

    from faretrail.operators import cleaning

    data = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(f"{data}/trip_records.parquet")
    revs = spark.read.parquet(f"{data}/trip_revisions.parquet")
    impact = revisions.revision_impact(raw, revs)
    totals = impact.agg(F.sum("trips_before"), F.sum("trips_after"), F.sum("trips_change")).first()
    before = cleaning.silver_trips(raw).count()
    after = revisions.silver_with_revisions(raw, revs).count()
    assert (totals[0], totals[1], totals[2]) == (before, after, after - before)
    assert impact.count() == impact.select("pickup_date").distinct().count()
