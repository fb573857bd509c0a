"""The three layer jobs: land raw trips as bronze, clean them into silver,
aggregate silver into the gold reporting tables.

Each job replaces its tables in full, so rerunning a job (or the whole chain)
from its start after a stop gives the same tables as an uninterrupted run;
nothing is appended. Audits and quality reports are stored as small tables
beside the layer they describe, so they can be queried like the data.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_COLUMNS, DEFAULT_RULES, CleaningRules, TableSettings, TripColumns
from ..operators import cleaning, metrics, profiling, revisions
from ..sources.feeds import read_trip_feed, require_columns, unified_trip_feed
from ..sources.tables import TableStore

log = logging.getLogger("faretrail")

GOLD_TABLES = (
    "daily_metrics",
    "hourly_metrics",
    "popular_routes",
    "weekend_comparison",
    "time_of_day_metrics",
    "vendor_metrics",
    "summary_metrics",
)


@dataclass
class LayerResult:
    table: DataFrame
    reports: dict


BRONZE_AUDITS = (
    "bronze_shape",
    "bronze_profile",
    "bronze_null_counts",
    "bronze_duplicate_keys",
    "bronze_unexpected_duplicate_keys",
    "bronze_negative_amounts",
)
SILVER_REPORTS = ("rejected", "silver_funnel", "silver_nulls_after_dedup", "silver_outlier_sample", "applied_revisions")


def land_bronze(
    spark: SparkSession,
    source_path: str,
    store: TableStore,
    cols: TripColumns = DEFAULT_COLUMNS,
    rules: CleaningRules = DEFAULT_RULES,
) -> LayerResult:
    """Check the raw feed's required columns, store its audits, land it unchanged.

    The audits read the raw files, never feed the write, and are kept as
    tables: shape, column profile, null counts, repeated keys, repeated keys
    outside the reversing vendor, and negative amounts outside it.
    """
    return land_bronze_frame(read_trip_feed(spark, source_path), store, cols, rules)


def land_bronze_frame(
    raw: DataFrame,
    store: TableStore,
    cols: TripColumns = DEFAULT_COLUMNS,
    rules: CleaningRules = DEFAULT_RULES,
) -> LayerResult:
    require_columns(raw, feed="bronze input")
    # Reads of the feed: one for shape and nulls, one for the column profile
    # (a few columns at a time), one for the repeated keys, one for the sign audit.
    summaries = profiling.raw_summaries(raw)
    audits = {
        "bronze_shape": summaries["shape"],
        "bronze_profile": summaries["profile"],
        "bronze_null_counts": summaries["null_counts"],
        "bronze_duplicate_keys": profiling.duplicate_trip_keys(raw, cols),
        "bronze_negative_amounts": profiling.unexpected_negative_amounts(raw, cols, rules),
    }
    stored = store.replace_many(audits)
    stored["bronze_unexpected_duplicate_keys"] = store.replace(
        profiling.unexpected_among_duplicate_keys(stored["bronze_duplicate_keys"], cols, rules),
        "bronze_unexpected_duplicate_keys",
    )
    bronze = store.replace(raw, "bronze")
    shape = stored["bronze_shape"].first()
    log.info(
        "bronze: %s rows, %s columns; %s repeated keys, %s outside vendor %s; %s negative rows",
        shape["n_rows"] if shape else 0,
        shape["n_columns"] if shape else len(raw.columns),
        stored["bronze_duplicate_keys"].count(),
        stored["bronze_unexpected_duplicate_keys"].count(),
        rules.exempt_vendor,
        stored["bronze_negative_amounts"].count(),
    )
    return LayerResult(bronze, stored)


def refresh_silver(
    store: TableStore,
    cols: TripColumns = DEFAULT_COLUMNS,
    rules: CleaningRules = DEFAULT_RULES,
    sample_size: int = 10,
    bronze: DataFrame | None = None,
) -> LayerResult:
    """Clean and enrich the stored bronze table (or the version given) into silver.

    The dedup shuffle runs once: survivors are stored in a staging table with
    their copy count and first failing stage. Silver, the quarantine of
    rejected rows, the stage funnel, the null report after dedup and the
    outlier sample are all read from that table.
    """
    return refresh_silver_frame(store.read("bronze") if bronze is None else bronze, store, cols, rules, sample_size)


def staged_survivors(deduped: DataFrame, cols: TripColumns, rules: CleaningRules) -> DataFrame:
    """Dedup survivors with their copy count (_copies) and first failing stage (_stage)."""
    return deduped.withColumn("_stage", cleaning.first_failed_stage(deduped, cols, rules))


def trip_columns_of(staged: DataFrame) -> list[str]:
    return [c for c in staged.columns if c not in ("_copies", "_stage")]


def refresh_silver_frame(
    bronze: DataFrame,
    store: TableStore,
    cols: TripColumns = DEFAULT_COLUMNS,
    rules: CleaningRules = DEFAULT_RULES,
    sample_size: int = 10,
) -> LayerResult:
    deduped = cleaning.dedup_trips(bronze, cols, copies_column="_copies")
    staged = store.replace(staged_survivors(deduped, cols, rules), "silver_staging")
    trip_cols = list(bronze.columns)
    survivors = staged.select(*trip_cols)
    passing = staged.filter(F.col("_stage").isNull()).select(*trip_cols)
    silver_rows = cleaning.add_trip_features(passing, cols)
    silver = store.replace(silver_rows, "silver")

    failed = staged.filter(F.col("_stage").isNotNull()).select(
        *trip_cols, F.col("_stage").alias("reject_stage")
    )
    copies = cleaning.surplus_copies(bronze, staged, cols).withColumn("reject_stage", F.lit(cleaning.STAGES[0]))
    outliers = cleaning.add_trip_features(
        staged.filter(F.col("_stage") == cleaning.STAGES[3]).select(*trip_cols), cols
    ).limit(sample_size)
    reports_ = store.replace_many(
        {
            "rejected": copies.unionByName(failed),
            "silver_funnel": funnel_from_staged(staged),
            "silver_nulls_after_dedup": profiling.columns_with_nulls(survivors),
            "silver_outlier_sample": outliers,
            # A freshly built silver has no revisions merged into it yet.
            "applied_revisions": _no_applied_revisions(bronze, cols),
        }
    )
    _log_funnel(reports_["silver_funnel"])
    return LayerResult(silver, reports_)


def funnel_from_staged(staged: DataFrame) -> DataFrame:
    """The four-row cleaning funnel from the staged survivors."""
    totals = staged.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("r0"),
        F.count(F.lit(1)).alias("r1"),
        F.count_if(F.col("_stage") == cleaning.STAGES[1]).alias("x1"),
        F.count_if(F.col("_stage") == cleaning.STAGES[2]).alias("x2"),
        F.count_if(F.col("_stage") == cleaning.STAGES[3]).alias("x3"),
    )
    r0, r1 = F.col("r0"), F.col("r1")
    r2 = r1 - F.col("x1")
    r3 = r2 - F.col("x2")
    r4 = r3 - F.col("x3")
    steps = [(1, cleaning.STAGES[0], r0, r1), (2, cleaning.STAGES[1], r1, r2), (3, cleaning.STAGES[2], r2, r3), (4, cleaning.STAGES[3], r3, r4)]
    rows = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("step"),
                F.lit(s).alias("stage"),
                a.cast("bigint").alias("rows_in"),
                (a - b).cast("bigint").alias("rows_removed"),
                b.cast("bigint").alias("rows_out"),
            )
            for i, s, a, b in steps
        ]
    )
    return totals.select(F.inline(rows))


def gold_frames(silver: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> dict[str, DataFrame]:
    """The seven gold aggregates of a silver table."""
    return {
        "daily_metrics": metrics.daily_metrics(silver, cols),
        "hourly_metrics": metrics.hourly_metrics(silver, cols),
        "popular_routes": metrics.popular_routes(silver, 20, cols),
        "weekend_comparison": metrics.weekend_comparison(silver, cols),
        "time_of_day_metrics": metrics.time_of_day_metrics(silver, cols),
        "vendor_metrics": metrics.vendor_metrics(silver, cols),
        "summary_metrics": metrics.summary_metrics(silver, cols),
    }


def headline_facts(hourly: DataFrame, bands: DataFrame) -> DataFrame:
    """One row: busiest hour, highest-fare hour and top-revenue band (nulls when empty).

    Each fact is a max over a struct whose later fields break ties (lower
    hour, first label), computed over the small gold tables in one pass.
    """
    h = hourly.select(
        F.lit("h").alias("_kind"),
        "pickup_hour",
        "total_trips",
        "avg_fare",
        F.lit(None).cast("string").alias("time_of_day"),
        F.lit(None).cast("double").alias("total_revenue"),
    )
    b = bands.select(
        F.lit("b").alias("_kind"),
        F.lit(None).cast("int").alias("pickup_hour"),
        F.lit(None).cast("bigint").alias("total_trips"),
        F.lit(None).cast("double").alias("avg_fare"),
        "time_of_day",
        "total_revenue",
    )
    u = h.unionByName(b)
    is_h = F.col("_kind") == "h"
    is_b = F.col("_kind") == "b"
    facts = u.agg(
        F.max(F.when(is_h, F.struct(F.col("total_trips"), -F.col("pickup_hour"), F.col("pickup_hour")))).alias("_busy"),
        F.max(F.when(is_h, F.struct(F.col("avg_fare"), -F.col("pickup_hour"), F.col("pickup_hour")))).alias("_fare"),
        F.min(
            F.when(is_b, F.struct(-F.col("total_revenue"), F.col("time_of_day"), F.col("total_revenue")))
        ).alias("_band"),
    )
    return facts.select(
        F.col("_busy.pickup_hour").cast("int").alias("busiest_hour"),
        F.col("_busy.total_trips").cast("bigint").alias("busiest_hour_trips"),
        F.col("_fare.pickup_hour").cast("int").alias("highest_fare_hour"),
        F.col("_fare.avg_fare").alias("highest_avg_fare"),
        F.col("_band.time_of_day").alias("top_revenue_band"),
        F.col("_band.total_revenue").alias("top_band_revenue"),
    )


def refresh_gold(store: TableStore, cols: TripColumns = DEFAULT_COLUMNS, silver: DataFrame | None = None) -> LayerResult:
    """Rebuild the seven gold tables from the stored silver table (or the version given).

    Each aggregate reads only the silver columns it needs and is written
    once; the headline facts are read from the written tables.
    """
    written = store.replace_many(gold_frames(store.read("silver") if silver is None else silver, cols))
    facts = headline_facts(written["hourly_metrics"], written["time_of_day_metrics"])
    return LayerResult(facts, written)


def rebuild_medallion(
    spark: SparkSession,
    source_path: str,
    settings: TableSettings,
    cols: TripColumns = DEFAULT_COLUMNS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Raw files -> bronze -> silver -> gold, each stage after the previous is stored.

    Returns the stored summary row. Every stage replaces its tables in full
    from the stage before, so after a stop anywhere the chain is simply run
    again from the start.
    """
    store = TableStore(spark, settings)
    bronze = land_bronze(spark, source_path, store, cols, rules).table
    silver = refresh_silver(store, cols, rules, bronze=bronze).table
    return refresh_gold(store, cols, silver).reports["summary_metrics"]


def rebuild_catalog(
    spark: SparkSession,
    source_path: str,
    settings: TableSettings,
    cols: TripColumns = DEFAULT_COLUMNS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """The whole chain with every input read by its catalog name, in the format of the settings.

    The raw files are named in the catalog first. Returns what was stored:
    table_name, table_format, row_count and column_count.
    """
    store = TableStore(spark, settings)
    store.register("feed", source_path, "parquet")
    land_bronze_frame(store.table("feed"), store, cols, rules)
    refresh_silver_frame(store.table("bronze"), store, cols, rules)
    refresh_gold(store, cols, store.table("silver"))
    stored = []
    for role in ("bronze", "silver", *GOLD_TABLES):
        table = store.table(role)
        described = F.lit(role).alias("table_name"), F.lit(store.stored_format(role)).alias("table_format")
        stored.append(
            table.agg(F.count(F.lit(1)).alias("row_count")).select(*described, "row_count", F.lit(len(table.columns)).cast("long").alias("column_count"))
        )
    return reduce(DataFrame.union, stored)


def consolidate_silver(
    store: TableStore,
    current: DataFrame,
    legacy: DataFrame,
    revision_feed: DataFrame,
    cols: TripColumns = DEFAULT_COLUMNS,
    rules: CleaningRules = DEFAULT_RULES,
) -> LayerResult:
    """Replace silver by the trips of both feeds and all revisions, each once, with the source of the row.

    All feeds are checked for the required columns before anything is written.
    """
    require_columns(revision_feed, feed="revision feed")
    survivors = revisions.consolidated_survivors(unified_trip_feed(current, legacy), revision_feed, cols)
    staged = store.replace(staged_survivors(survivors, cols, rules), "silver_staging")
    trips = trip_columns_of(staged)
    silver = cleaning.add_trip_features(staged.filter("_stage IS NULL").select(*trips), cols)
    silver = store.replace(silver.select(*[c for c in silver.columns if c != "source_feed"], "source_feed"), "silver")
    funnel = store.replace(funnel_from_staged(staged), "silver_funnel")
    _log_funnel(funnel)
    return LayerResult(silver, {"silver_funnel": funnel})


def _log_funnel(funnel: DataFrame) -> None:
    for row in funnel.orderBy("step").collect():
        log.info("silver %s: %s in, %s removed, %s out", row["stage"], row["rows_in"], row["rows_removed"], row["rows_out"])


def _no_applied_revisions(trips: DataFrame, cols: TripColumns) -> DataFrame:
    return trips.select(
        *cols.key,
        F.lit(None).cast("timestamp_ntz").alias("revised_at"),
        F.lit(None).cast("bigint").alias("revision_id"),
    ).limit(0)


def merge_revisions_into_silver(
    store: TableStore,
    revision_feed: DataFrame,
    cols: TripColumns = DEFAULT_COLUMNS,
    rules: CleaningRules = DEFAULT_RULES,
    refreshed: LayerResult | None = None,
) -> DataFrame:
    """Merge the latest revisions into the stored silver table (or the one just refreshed) by trip key.

    Matched trips are updated (or removed when the revised row fails a rule),
    unmatched ones inserted; the applied_revisions table remembers which
    revision is in force per trip, so re-merging changes nothing. Both tables
    are written as new versions. Silver is written before the applied marks: a
    stop in between only causes the same merge to be applied again, which is
    harmless.
    """
    if refreshed is not None:
        silver, applied = refreshed.table, refreshed.reports["applied_revisions"]
    else:
        silver = store.read("silver")
        applied = store.read("applied_revisions") if store.exists("applied_revisions") else None
    new_silver, new_applied = revisions.merge_revisions(silver, applied, revision_feed, cols, rules)
    stored = store.replace(new_silver, "silver")
    store.replace(new_applied, "applied_revisions")
    return stored
