"""Every version of every trip, and why trips were revised.

A trip's first version is the row that deduplication keeps; its revisions
follow in the order in which they were issued. Trip keys compare nulls as
equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_COLUMNS, TripColumns
from ..functions.measures import exact_sum
from .cleaning import _survivor_struct
from .revisions import _null_safe_on

WHITE_SPACE = " \t\n\r\x0b\x0c"


def revision_messages(revisions: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """The revisions without messages that were sent again."""
    key = [*cols.key, "revision_id"]
    rest = [c for c in revisions.columns if c not in key]
    return revisions.groupBy(*key).agg(F.max(F.struct(*rest)).alias("_m")).select(*key, *[f"_m.{c}" for c in rest])


def trip_version_history(raw: DataFrame, revisions: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """All versions of all trips: the trip columns, version, revision_id, valid_from, valid_to and is_current.

    A version holds from valid_from (null: from the beginning) until just
    before valid_to (null: until now). The raw rows are shuffled once, together
    with the time of each trip's first revision, which ends the first version.
    """
    key, trip_cols = list(cols.key), list(raw.columns)
    messages = revision_messages(revisions, cols)
    firsts = messages.groupBy(*key).agg(F.min("revised_at").alias("_first"))
    row, _ = _survivor_struct(raw, cols)
    both = raw.select(*key, row.alias("_row")).unionByName(firsts, allowMissingColumns=True)
    kept = both.groupBy(*key).agg(F.max("_row").alias("_row"), F.min("_first").alias("valid_to")).filter("_row IS NOT NULL")
    originals = kept.select(
        *[F.col(c) if c in key else F.col(f"_row.{c}").alias(c) for c in trip_cols],
        F.lit(1).cast("long").alias("version"),
        F.lit(None).cast("long").alias("revision_id"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        "valid_to",
    )
    known = raw.select(*key).distinct().withColumn("_known", F.lit(1))
    order = Window.partitionBy(*key).orderBy("revised_at", "revision_id")
    numbered = messages.withColumn("_turn", F.row_number().over(order)).withColumn("valid_to", F.lead("revised_at").over(order))
    revised = numbered.join(known, _null_safe_on(numbered, known, key), "left").select(
        *[numbered[c] for c in trip_cols],
        (F.col("_turn") + F.coalesce("_known", F.lit(0))).cast("long").alias("version"),
        "revision_id",
        F.col("revised_at").alias("valid_from"),
        "valid_to",
    )
    return originals.unionByName(revised).withColumn("is_current", F.col("valid_to").isNull())


def trips_as_of(history: DataFrame, moment) -> DataFrame:
    """The trip rows that were valid at a moment, one per trip known by then, for any report."""
    at = F.lit(moment).cast("timestamp_ntz")
    valid = F.coalesce(F.col("valid_from") <= at, F.lit(True)) & F.coalesce(F.col("valid_to") > at, F.lit(True))
    return history.filter(valid).drop("version", "revision_id", "valid_from", "valid_to", "is_current")


def revision_reasons(raw: DataFrame, revisions: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per stated reason, whatever its case and outer white space: revisions, trips and the net change in revenue.

    A revision is compared with the trip's version before it. Of a trip's raw
    rows that is the one with the highest total, as in deduplication, so only
    the totals of the feed are read.
    """
    key, total = list(cols.key), F.col(cols.total)
    messages = revision_messages(revisions, cols)
    order = Window.partitionBy(*key).orderBy("revised_at", "revision_id")
    changes = messages.select(
        *key,
        "revision_id",
        F.lower(F.btrim(F.coalesce("revision_reason", F.lit("")), F.lit(WHITE_SPACE))).alias("reason"),
        total.alias("_total"),
        F.lag(total).over(order).alias("_before"),
        F.row_number().over(order).alias("_turn"),
    )
    originals = raw.groupBy(*key).agg(F.max(total).alias("_original"))
    joined = changes.join(originals, _null_safe_on(changes, originals, key), "left")
    before = F.when(F.col("_turn") == 1, F.col("_original")).otherwise(F.col("_before"))
    change = F.col("_total") - before
    return (
        joined.select("reason", "revision_id", F.struct(*[changes[k] for k in key]).alias("_trip"), F.when(~F.isnan(change), change).alias("_change"))
        .groupBy("reason", "_trip")
        .agg(F.count(F.lit(1)).alias("_revisions"), exact_sum("_change").alias("_change"))
        .groupBy("reason")
        .agg(
            F.sum("_revisions").alias("revisions"),
            F.count(F.lit(1)).alias("trips"),
            F.round(F.coalesce(exact_sum("_change"), F.lit(0.0)), 2).alias("net_adjustment"),
        )
    )
