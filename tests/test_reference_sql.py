"""Each query with a reference statement returns the same rows as DuckDB."""

import os

import duckdb
import pytest

from compare import same_rows
from faretrail.operators.sql import available, reference_sql
from faretrail.plans import jobs

TABLES = ("trip_records", "legacy_trip_records", "trip_revisions", "trip_arrivals", "taxi_zones", "rate_codes", "payment_types")


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", available())
def test_query_matches_reference(spark, duck, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    res = duck.execute(reference_sql(name))
    assert df.columns == [d[0] for d in res.description]
    assert same_rows(df.collect(), res.fetchall())
