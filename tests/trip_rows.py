"""Hand-written trip rows for the tests (made up for the tests, not real trips).

All rows use pickup zone 1 and drop-off zone 2 in January 2024 (6 January is a
Saturday, 8 January a Monday). Each row carries an id that passes through.
"""

from datetime import datetime, timedelta

SCHEMA = (
    "id int, VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "PULocationID int, DOLocationID int, trip_distance double, fare_amount double, "
    "tip_amount double, total_amount double"
)

# id, vendor, pickup, seconds to drop-off, miles, fare, tip, total, outcome, minutes, mph
EDGE_ROWS = [
    (1, 1, "01-08 08:00:00", 900, 3, 15, 3, 20, "kept", 15.0, 12.0),
    (2, 1, "01-08 08:00:00", 900, 3, 15, 3, 20, "dedup", None, None),
    (3, 2, "01-08 09:00:00", 600, 2, 10, 0, 12, "kept", 10.0, 12.0),
    (4, 2, "01-08 09:00:00", 600, 2, -10, 0, -12, "dedup", None, None),
    (5, 2, "01-08 10:00:00", 600, 2, -10, 0, -12, "kept", 10.0, 12.0),
    (6, 1, "01-08 10:10:00", 600, 2, -10, 0, -12, "validity", None, None),
    (7, 1, "01-08 10:20:00", 600, 2, 10, None, 12, "validity", None, None),
    (8, 2, "01-08 10:30:00", 600, 2, 10, None, 12, "kept", 10.0, 12.0),
    (9, None, "01-08 10:40:00", 600, 2, 10, 1, 13, "kept", 10.0, 12.0),
    (10, None, "01-08 10:40:00", 600, 2, 10, 1, 13, "dedup", None, None),
    (11, None, "01-08 10:50:00", 600, 2, -10, 0, -12, "validity", None, None),
    (12, 1, "01-08 11:00:00", 600, 2, None, 1, 13, "critical_nulls", None, None),
    (13, 1, "01-08 11:10:00", 600, 0, 10, 1, 13, "validity", None, None),
    (14, 1, "01-08 11:20:00", 0, 2, 10, 1, 13, "validity", None, None),
    (15, 1, "01-08 11:30:00", -60, 2, 10, 1, 13, "validity", None, None),
    (16, 1, "01-08 12:00:00", 86400, 10, 50, 0, 52, "kept", 1440.0, 0.42),
    (17, 1, "01-08 12:10:00", 86401, 10, 50, 0, 52, "outliers", 1440.02, 0.42),
    (18, 1, "01-08 17:00:00", 3600, 100, 300, 0, 302, "kept", 60.0, 100.0),
    (19, 1, "01-08 17:10:00", 7200, 100.01, 300, 0, 302, "outliers", 120.0, 50.01),
    (20, 1, "01-08 17:20:00", 60, 2, 10, 1, 13, "outliers", 1.0, 120.0),
    (21, 1, "01-06 21:00:00", 600, 2, 0, 0, 0, "kept", 10.0, 12.0),
    (22, 1, "01-07 05:59:59", 10, 0.1, 3, 0, 5, "kept", 0.17, 35.29),
    (23, 1, "01-08 06:00:00.1", 0.8, 0.01, 3, 0, 5, "outliers", 0.0, 0.0),
    (24, 6, "01-08 22:00:00", 3600, 1.005, 8, 1, 11, "kept", 60.0, 1.01),
]


def _ts(text):
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return datetime.strptime("2024-" + text, fmt)


def edge_frame(spark):
    rows = []
    for rid, vendor, pickup, secs, miles, fare, tip, total, *_ in EDGE_ROWS:
        start = _ts(pickup)
        end = start + timedelta(seconds=secs)
        rows.append(
            (
                rid,
                vendor,
                start,
                end,
                1,
                2,
                float(miles),
                None if fare is None else float(fare),
                None if tip is None else float(tip),
                float(total),
            )
        )
    return spark.createDataFrame(rows, SCHEMA)


def outcomes():
    return {r[0]: r[8] for r in EDGE_ROWS}
