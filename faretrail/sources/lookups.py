"""Code lookup tables (zones, rate codes, payment types) and the joins to them.

Lookups are small, fixed-size tables, but a library cannot assume that of any
table handed to it: lookup_join counts the lookup first and broadcasts it only
when the count is within a bound, falling back to a shuffled join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup (in rows) that is shipped to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on,
    how: str = "left",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """facts joined to lookup; broadcast only after the lookup's size is checked."""
    small = lookup.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows
    side = F.broadcast(lookup) if small else lookup
    return facts.join(side, on, how)


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows
