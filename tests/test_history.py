"""Trip versions, what revisions change, and silver from all feeds, on hand-written rows made up for the tests."""

import os
from datetime import datetime

import pytest

from compare import same_rows
from faretrail.config import TableSettings
from faretrail.operators import cleaning, history, revisions
from faretrail.plans import layers
from faretrail.sources.feeds import MissingColumnsError
from faretrail.sources.tables import TableStore

TRIP = "VendorID int, tpep_pickup_datetime string, tpep_dropoff_datetime string, PULocationID int, DOLocationID int, trip_distance double, fare_amount double, tip_amount double, total_amount double"
TIMES = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "revised_at")


def _frame(spark, rows, extra=""):
    df = spark.createDataFrame(rows, TRIP + extra)
    return df.withColumns({c: df[c].cast("timestamp_ntz") for c in TIMES if c in df.columns})


def _trip(vendor, hour, total):
    return (vendor, f"2025-01-02 {hour:02}:00:00", f"2025-01-02 {hour:02}:10:00", 1, 2, 2.0, total, 0.0, total)


@pytest.fixture(scope="module")
def raw(spark):
    return _frame(spark, [_trip(1, 8, 10.0), _trip(1, 8, -10.0), _trip(None, 9, 20.0), _trip(1, 10, 30.0), _trip(1, 11, 5.0)])


@pytest.fixture(scope="module")
def revised(spark):
    rows = [
        (*_trip(None, 9, 25.0), 7, "2025-01-03 00:00:00", " Über\t"),
        (*_trip(None, 9, 25.0), 7, "2025-01-03 00:00:00", " Über\t"),
        (*_trip(None, 9, 22.0), 8, "2025-01-03 00:00:00", "ÜBER"),
        (*_trip(1, 10, -1.0), 9, "2025-01-04 00:00:00", None),
        (*_trip(6, 12, 50.0), 5, "2025-01-05 00:00:00", "late upload"),
        (*_trip(1, 11, 5.0), 6, "2025-01-05 00:00:00", "late  upload"),
    ]
    return _frame(spark, rows, ", revision_id bigint, revised_at string, revision_reason string")


def test_versions_follow_each_other_without_gaps(spark, raw, revised):
    versions = history.trip_version_history(raw, revised)
    trips = {}
    for r in versions.orderBy("version").collect():
        trips.setdefault((r["VendorID"], r["tpep_pickup_datetime"].hour), []).append(r)
    assert {k: [(r["version"], r["revision_id"], r["total_amount"]) for r in v] for k, v in trips.items()} == {
        (1, 8): [(1, None, 10.0)],
        (None, 9): [(1, None, 20.0), (2, 7, 25.0), (3, 8, 22.0)],
        (1, 10): [(1, None, 30.0), (2, 9, -1.0)],
        (6, 12): [(1, 5, 50.0)],
        (1, 11): [(1, None, 5.0), (2, 6, 5.0)],
    }
    for rows in trips.values():
        assert [a["valid_to"] for a in rows] == [b["valid_from"] for b in rows[1:]] + [None]
        assert [r["is_current"] for r in rows] == [False] * (len(rows) - 1) + [True]

    def totals(moment):
        return sorted(r["total_amount"] for r in history.trips_as_of(versions, moment).collect())

    assert totals(datetime(2025, 1, 2)) == [5.0, 10.0, 20.0, 30.0]
    assert totals(datetime(2025, 1, 3)) == [5.0, 10.0, 22.0, 30.0]
    assert totals(datetime(2025, 2, 1)) == [-1.0, 5.0, 10.0, 22.0, 50.0]


def test_reasons_ignore_case_and_outer_white_space(raw, revised):
    rows = {r["reason"]: (r["revisions"], r["trips"], r["net_adjustment"]) for r in history.revision_reasons(raw, revised).collect()}
    assert rows == {"über": (2, 1, 2.0), "": (1, 1, -31.0), "late upload": (1, 1, 0.0), "late  upload": (1, 1, 0.0)}


def test_changes_turn_the_old_silver_into_the_new_one(spark, raw, revised, data_root):
    changes = revisions.silver_changes(raw, revised).collect()
    assert {(r["change_type"], r["VendorID"], r["tpep_pickup_datetime"].hour, r["total_amount"]) for r in changes} == {
        ("update", None, 9, 22.0),
        ("delete", 1, 10, None),
        ("insert", 6, 12, 50.0),
    }
    data = os.path.join(data_root, "sf0.001")
    raw, revised = (spark.read.parquet(f"{data}/{t}.parquet") for t in ("trip_records", "trip_revisions"))
    changes = revisions.silver_changes(raw, revised)
    columns = changes.columns[1:]
    key = lambda r: (r["VendorID"], r["tpep_pickup_datetime"], r["tpep_dropoff_datetime"], r["PULocationID"], r["DOLocationID"])
    silver = {key(r): r for r in cleaning.silver_trips(raw).select(columns).collect()}
    for r in changes.collect():
        assert (key(r) in silver) == (r["change_type"] != "insert")
        silver.pop(key(r), None)
        if r["change_type"] != "delete":
            silver[key(r)] = tuple(r)[1:]
    assert same_rows(silver.values(), revisions.silver_with_revisions(raw, revised).select(columns).collect())


def test_consolidated_silver_remembers_the_source(spark, raw, revised, scratch_dir):
    store = TableStore(spark, TableSettings(root=scratch_dir, namespace="whole"))
    legacy = _frame(spark, [_trip(1, 8, 10.0), _trip(None, 9, 99.0), _trip(2, 14, 7.0)])
    result = layers.consolidate_silver(store, raw, legacy, revised)
    rows = {(r["VendorID"], r["tpep_pickup_datetime"].hour): (r["total_amount"], r["source_feed"]) for r in result.table.collect()}
    assert rows == {(1, 8): (10.0, "current"), (None, 9): (22.0, "revision"), (2, 14): (7.0, "legacy"), (6, 12): (50.0, "revision"), (1, 11): (5.0, "revision")}
    assert [r["rows_out"] for r in result.reports["silver_funnel"].orderBy("step").collect()] == [6, 6, 5, 5]
    alone = layers.consolidate_silver(store, raw, legacy.limit(0), revised).table
    assert same_rows(alone.drop("source_feed").collect(), revisions.silver_with_revisions(raw, revised).select(alone.columns[:-1]).collect())
    with pytest.raises(MissingColumnsError):
        layers.consolidate_silver(store, raw, legacy.drop("tip_amount"), revised)


def test_catalog_rebuild_replaces_tables_of_another_format(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "sf0.001", "trip_records.parquet")
    earlier = TableStore(spark, TableSettings(root=scratch_dir, namespace="named"))
    earlier.replace(spark.range(3), "silver")
    settings = TableSettings(root=scratch_dir, namespace="named", fmt="orc")
    stored = layers.rebuild_catalog(spark, source, settings).collect()
    assert [r["table_name"] for r in stored] == ["bronze", "silver", *layers.GOLD_TABLES] and {r["table_format"] for r in stored} == {"orc"}
    assert layers.rebuild_catalog(spark, source, settings).collect() == stored
    raw, store = spark.read.parquet(source), TableStore(spark, settings)
    for role, expected in {"bronze": raw, "silver": cleaning.silver_trips(raw), **layers.gold_frames(cleaning.silver_trips(raw))}.items():
        assert store.table(role).dtypes == expected.dtypes and same_rows(store.table(role).collect(), expected.collect()), role
    store.drop(["bronze", "silver", "never_written"])
    assert not spark.catalog.tableExists("named.trips_silver") and spark.catalog.tableExists("named.gold_summary")
