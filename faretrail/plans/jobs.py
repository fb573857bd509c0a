"""Runnable jobs over a folder of trip tables.

Each job takes a SparkSession and the folder that holds the raw tables
(trip_records.parquet, legacy_trip_records.parquet, trip_revisions.parquet
and the taxi_zones, rate_codes and payment_types lookups) and returns a
DataFrame. Jobs that store tables write them under the session's table
settings (see config.settings_for) and return what they stored, read back.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_COLUMNS, DEFAULT_RULES, REQUIRED_COLUMNS, checkpoint_dir, settings_for
from ..operators import (
    cleaning,
    feed_quality,
    graph,
    history,
    metrics,
    models,
    occupancy,
    profiling,
    quantiles,
    release,
    reports,
    revisions,
    sketches,
    zones,
)
from ..sources import feeds
from ..sources.tables import TableStore
from . import layers


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_trip_feed(spark, _path(data_dir, "trip_records"))


def legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.scan_parquet(spark, _path(data_dir, "legacy_trip_records"))


def trip_revision_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.scan_parquet(spark, _path(data_dir, "trip_revisions"))


def lookup(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(_path(data_dir, name))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips, computed from the folder's trip feed."""
    return cleaning.silver_trips(trips(spark, data_dir))


def core_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips with the required and derived columns only, so that the dedup shuffles less.

    The columns left out only break ties between copies whose amounts and
    distance are equal, so the rows are the same in the columns kept.
    """
    return cleaning.silver_trips(trips(spark, data_dir).select(*REQUIRED_COLUMNS))


def _once(df: DataFrame) -> DataFrame:
    """Computed now and kept in the checkpoint folder, for results that read it several times."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def store_for(spark: SparkSession, data_dir: str) -> TableStore:
    return TableStore(spark, settings_for(spark, data_dir))


# Profiling and audits of the raw feed.


def table_shape(spark, data_dir):
    return profiling.table_shape(trips(spark, data_dir))


def column_profile(spark, data_dir):
    return profiling.column_profile(trips(spark, data_dir))


def null_counts(spark, data_dir):
    return profiling.null_counts(trips(spark, data_dir))


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dedup survivors of the folder's trip feed with copy counts and first failing stage."""
    deduped = cleaning.dedup_trips(trips(spark, data_dir), copies_column="_copies")
    return layers.staged_survivors(deduped, DEFAULT_COLUMNS, DEFAULT_RULES)


def columns_with_nulls(spark, data_dir):
    return profiling.columns_with_nulls(cleaning.dedup_trips(trips(spark, data_dir)))


def duplicate_trip_keys(spark, data_dir):
    return profiling.duplicate_trip_keys(trips(spark, data_dir))


def unexpected_duplicate_keys(spark, data_dir):
    return profiling.unexpected_duplicate_keys(trips(spark, data_dir))


def duplicate_trip_rows(spark, data_dir):
    return profiling.duplicate_trip_rows(trips(spark, data_dir))


def duplicate_rows_first_100(spark, data_dir):
    return profiling.duplicate_rows_first_100(trips(spark, data_dir))


def positive_amount_count(spark, data_dir):
    return profiling.positive_amount_count(trips(spark, data_dir))


def unexpected_negative_amounts(spark, data_dir):
    return profiling.unexpected_negative_amounts(trips(spark, data_dir))


def fee_reconciliation(spark, data_dir):
    return profiling.fee_reconciliation(trips(spark, data_dir))


def reversal_pairs(spark, data_dir):
    return profiling.reversal_pairs(trips(spark, data_dir))


def out_of_period_trips(spark, data_dir):
    return profiling.out_of_period_trips(trips(spark, data_dir))


def store_and_forward_share(spark, data_dir):
    return profiling.store_and_forward_share(trips(spark, data_dir))


def unknown_zone_trips(spark, data_dir):
    return zones.unknown_zone_trips(trips(spark, data_dir), lookup(spark, data_dir, "taxi_zones"))


# Feeds.


def feed_schema_check(spark, data_dir):
    return feeds.feed_schema_check(
        {
            "trip_records": feeds.scan_parquet(spark, _path(data_dir, "trip_records")),
            "legacy_trip_records": legacy_trips(spark, data_dir),
        }
    )


def unified_trip_feed(spark, data_dir):
    return feeds.unified_trip_feed(trips(spark, data_dir), legacy_trips(spark, data_dir))


def cross_feed_duplicates(spark, data_dir):
    return feeds.cross_feed_duplicates(trips(spark, data_dir), legacy_trips(spark, data_dir))


# Cleaning stages.


def dedup_trips(spark, data_dir):
    return cleaning.dedup_trips(trips(spark, data_dir))


def dedup_repeated_trips(spark, data_dir):
    return cleaning.dedup_repeated_trips(trips(spark, data_dir))


def critical_null_drop(spark, data_dir):
    return cleaning.drop_critical_nulls(trips(spark, data_dir))


def valid_trips(spark, data_dir):
    return cleaning.keep_valid_trips(trips(spark, data_dir))


def trip_features(spark, data_dir):
    return cleaning.add_trip_features(trips(spark, data_dir))


def outlier_trips(spark, data_dir):
    s = staged(spark, data_dir)
    flagged = s.filter(F.col("_stage") == cleaning.STAGES[3]).select(*layers.trip_columns_of(s))
    return cleaning.add_trip_features(flagged)


def cleaning_funnel(spark, data_dir):
    return layers.funnel_from_staged(staged(spark, data_dir))


def _refreshed(spark, data_dir):
    """Land bronze and refresh silver from it."""
    store = store_for(spark, data_dir)
    bronze = layers.land_bronze(spark, _path(data_dir, "trip_records"), store).table
    return store, layers.refresh_silver(store, bronze=bronze)


def rejected_trips(spark, data_dir):
    """Land bronze, refresh silver (which stores the quarantine) and return it."""
    return _refreshed(spark, data_dir)[1].reports["rejected"]


def trip_preview(spark, data_dir):
    return reports.trip_preview(silver(spark, data_dir))


# Layer jobs.


def bronze_landing(spark, data_dir):
    store = store_for(spark, data_dir)
    return layers.land_bronze(spark, _path(data_dir, "trip_records"), store).table


def silver_refresh(spark, data_dir):
    return _refreshed(spark, data_dir)[1].table


def gold_refresh(spark, data_dir):
    store, refreshed = _refreshed(spark, data_dir)
    return layers.refresh_gold(store, silver=refreshed.table).table


def medallion_rebuild(spark, data_dir):
    return layers.rebuild_medallion(spark, _path(data_dir, "trip_records"), settings_for(spark, data_dir))


def _gold_table(spark, data_dir, role, frame, order=None):
    """Compute one gold aggregate from the raw feed, replace its table, read it back."""
    stored = store_for(spark, data_dir).replace(frame, role)
    return stored.orderBy(*order) if order else stored


def daily_metrics(spark, data_dir):
    return _gold_table(spark, data_dir, "daily_metrics", metrics.daily_metrics(core_silver(spark, data_dir)), ["pickup_date"])


def hourly_metrics(spark, data_dir):
    return _gold_table(spark, data_dir, "hourly_metrics", metrics.hourly_metrics(core_silver(spark, data_dir)), ["pickup_hour"])


def popular_routes(spark, data_dir):
    return _gold_table(
        spark,
        data_dir,
        "popular_routes",
        metrics.popular_routes(core_silver(spark, data_dir)),
        [F.desc("trip_count"), "PULocationID", "DOLocationID"],
    )


def weekend_comparison(spark, data_dir):
    return _gold_table(spark, data_dir, "weekend_comparison", metrics.weekend_comparison(core_silver(spark, data_dir)))


def time_of_day_metrics(spark, data_dir):
    return _gold_table(spark, data_dir, "time_of_day_metrics", metrics.time_of_day_metrics(core_silver(spark, data_dir)))


def vendor_metrics(spark, data_dir):
    return _gold_table(
        spark,
        data_dir,
        "vendor_metrics",
        metrics.vendor_metrics(core_silver(spark, data_dir)),
        [F.desc("total_trips"), F.asc_nulls_first("VendorID")],
    )


def summary_metrics(spark, data_dir):
    return _gold_table(spark, data_dir, "summary_metrics", metrics.summary_metrics(core_silver(spark, data_dir)))


# Report views.


def busiest_hour(spark, data_dir):
    return reports.busiest_hour(metrics.hourly_metrics(core_silver(spark, data_dir)))


def highest_fare_hour(spark, data_dir):
    return reports.highest_fare_hour(metrics.hourly_metrics(core_silver(spark, data_dir)))


def top_revenue_band(spark, data_dir):
    return reports.top_revenue_band(metrics.time_of_day_metrics(core_silver(spark, data_dir)))


def hourly_volume_vs_fare(spark, data_dir):
    return reports.hourly_volume_vs_fare(metrics.hourly_metrics(core_silver(spark, data_dir)))


def band_volume_vs_fare(spark, data_dir):
    return reports.band_volume_vs_fare(metrics.time_of_day_metrics(core_silver(spark, data_dir)))


def weekend_metric_matrix(spark, data_dir):
    return reports.weekend_metric_matrix(metrics.weekend_comparison(core_silver(spark, data_dir)))


def vendor_revenue_labels(spark, data_dir):
    return reports.vendor_revenue_labels(metrics.vendor_metrics(core_silver(spark, data_dir)))


def gold_totals_reconciliation(spark, data_dir):
    s = _once(core_silver(spark, data_dir))
    tables = {
        "daily_metrics": metrics.daily_metrics(s),
        "hourly_metrics": metrics.hourly_metrics(s),
        "weekend_comparison": metrics.weekend_comparison(s),
        "time_of_day_metrics": metrics.time_of_day_metrics(s),
        "vendor_metrics": metrics.vendor_metrics(s),
    }
    return reports.gold_totals_reconciliation(tables, metrics.summary_metrics(s))


# Calendar, zone and mix metrics.


def rolling_7day_revenue(spark, data_dir):
    return metrics.rolling_7day_revenue(core_silver(spark, data_dir))


def weekly_metrics(spark, data_dir):
    return metrics.weekly_metrics(core_silver(spark, data_dir))


def vendor_day_rollup(spark, data_dir):
    return metrics.vendor_day_rollup(_once(core_silver(spark, data_dir)))


def day_over_day_change(spark, data_dir):
    return metrics.day_over_day_change(_once(core_silver(spark, data_dir)))


def passenger_count_distribution(spark, data_dir):
    return metrics.passenger_count_distribution(silver(spark, data_dir))


def tip_rate_by_hour(spark, data_dir):
    return metrics.tip_rate_by_hour(silver(spark, data_dir))


def zone_daily_pickups(spark, data_dir):
    return metrics.zone_daily_pickups(core_silver(spark, data_dir))


def zone_hour_matrix(spark, data_dir):
    return metrics.zone_hour_matrix(core_silver(spark, data_dir))


def top_zones_per_day(spark, data_dir):
    return metrics.top_zones_per_day(core_silver(spark, data_dir))


def zone_route_report(spark, data_dir):
    return zones.zone_route_report(core_silver(spark, data_dir), lookup(spark, data_dir, "taxi_zones"))


def borough_flow_matrix(spark, data_dir):
    return zones.borough_flow_matrix(core_silver(spark, data_dir), lookup(spark, data_dir, "taxi_zones"))


def airport_trip_metrics(spark, data_dir):
    return zones.airport_trip_metrics(_once(core_silver(spark, data_dir)), lookup(spark, data_dir, "taxi_zones"))


def payment_mix(spark, data_dir):
    return zones.payment_mix(silver(spark, data_dir), lookup(spark, data_dir, "payment_types"))


def rate_code_mix(spark, data_dir):
    return zones.rate_code_mix(silver(spark, data_dir), lookup(spark, data_dir, "rate_codes"))


def median_fare_by_hour(spark, data_dir):
    return quantiles.median_fare_by_hour(_once(core_silver(spark, data_dir)))


def approx_fare_quantiles_by_day(spark, data_dir):
    return quantiles.approx_fare_quantiles_by_day(core_silver(spark, data_dir))


def approx_distinct_routes(spark, data_dir):
    return quantiles.approx_distinct_routes(core_silver(spark, data_dir))


# Revisions.


def latest_trip_revisions(spark, data_dir):
    return revisions.latest_trip_revisions(trip_revision_feed(spark, data_dir))


def revision_history_audit(spark, data_dir):
    return revisions.revision_history_audit(trip_revision_feed(spark, data_dir), trips(spark, data_dir))


def silver_upsert_revisions(spark, data_dir):
    """Refresh silver from the feed, then merge the revision feed into it by key."""
    store, refreshed = _refreshed(spark, data_dir)
    return layers.merge_revisions_into_silver(store, trip_revision_feed(spark, data_dir), refreshed=refreshed)


# Zone graphs.


def zone_flow_rank(spark, data_dir):
    return graph.zone_flow_rank(_once(core_silver(spark, data_dir)))


def route_graph_components(spark, data_dir):
    return graph.route_graph_components(_once(core_silver(spark, data_dir)))


# Models.


def trip_duration_model(spark, data_dir):
    return models.trip_duration_model(_once(silver(spark, data_dir)))


def fare_estimate_model(spark, data_dir):
    return models.fare_estimate_model(_once(silver(spark, data_dir)))


def zone_demand_forecast(spark, data_dir):
    return models.zone_demand_forecast(_once(silver(spark, data_dir)))


def fare_anomaly_clusters(spark, data_dir):
    return models.fare_anomaly_clusters(_once(silver(spark, data_dir)))


# Further audits and rollups.


def vendor_cleaning_quality(spark, data_dir):
    return cleaning.vendor_cleaning_quality(trips(spark, data_dir))


def fare_component_daily(spark, data_dir):
    return metrics.fare_component_daily(silver(spark, data_dir))


def revision_impact(spark, data_dir):
    return revisions.revision_impact(trips(spark, data_dir), trip_revision_feed(spark, data_dir))


# Named tables, trip versions and everything delivered.


def catalog_rebuild(spark, data_dir, fmt="orc"):
    """Rebuild all layers as catalog tables of the given format, in a namespace of their own."""
    settings = settings_for(spark, data_dir)
    settings = replace(settings, fmt=fmt, namespace=f"{settings.namespace}_{fmt}")
    return layers.rebuild_catalog(spark, _path(data_dir, "trip_records"), settings)


def trip_version_history(spark, data_dir):
    return history.trip_version_history(trips(spark, data_dir), trip_revision_feed(spark, data_dir))


def revision_reasons(spark, data_dir):
    return history.revision_reasons(trips(spark, data_dir), trip_revision_feed(spark, data_dir))


def silver_change_feed(spark, data_dir):
    return revisions.silver_changes(trips(spark, data_dir), trip_revision_feed(spark, data_dir))


def consolidated_silver(spark, data_dir):
    feeds_ = trips(spark, data_dir), legacy_trips(spark, data_dir), trip_revision_feed(spark, data_dir)
    return layers.consolidate_silver(store_for(spark, data_dir), *feeds_).table


# Fleet, refunds, arrivals and drift.


def trips_under_way(spark, data_dir):
    return occupancy.trips_under_way(_once(core_silver(spark, data_dir)))


def shared_ride_potential(spark, data_dir):
    return occupancy.shared_ride_potential(core_silver(spark, data_dir))


def refund_adjusted_revenue(spark, data_dir):
    return metrics.refund_adjusted_revenue(trips(spark, data_dir))


def daily_completeness(spark, data_dir):
    return feed_quality.daily_completeness(feeds.scan_parquet(spark, _path(data_dir, "trip_arrivals")))


def monthly_feed_drift(spark, data_dir):
    return feed_quality.monthly_feed_drift(trips(spark, data_dir))


def period_estimates(spark, data_dir):
    """Store one summary per pickup date, then answer from these."""
    summaries = sketches.daily_summaries(core_silver(spark, data_dir))
    return sketches.period_estimates(store_for(spark, data_dir).replace(summaries, "daily_summaries"))


def public_trip_release(spark, data_dir):
    """Store the released trips as a table of their own and return it."""
    released = release.public_trip_release(_once(core_silver(spark, data_dir)), lookup(spark, data_dir, "taxi_zones"))
    return store_for(spark, data_dir).replace(released, "public_trips")
