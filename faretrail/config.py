"""Column roles, cleaning thresholds and table settings shared by every job.

Operators take their column names and thresholds from these objects, so a feed
with other column names or other limits only needs a different configuration.
"""

from __future__ import annotations

import hashlib
import os
import re
from dataclasses import dataclass, field, replace

# Trip identity: a trip has no id; these five columns identify it.
TRIP_KEY = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
)

# Columns a trip feed must carry before it may be landed.
REQUIRED_COLUMNS = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)

# A null (or NaN) in any of these removes the row from silver.
CRITICAL_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "fare_amount",
    "total_amount",
    "trip_distance",
)

# The twenty columns of the current trip layout, in table order.
TRIP_COLUMNS = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

# The parts that normally add up to total_amount.
FARE_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

# Columns that silver adds, in order.
FEATURE_COLUMNS = (
    "trip_duration_minutes",
    "average_speed_mph",
    "pickup_hour",
    "pickup_day_of_week",
    "pickup_date",
    "time_of_day",
    "is_weekend",
)


@dataclass(frozen=True)
class TripColumns:
    """Maps the roles the operators need to the feed's column names."""

    vendor: str = "VendorID"
    pickup: str = "tpep_pickup_datetime"
    dropoff: str = "tpep_dropoff_datetime"
    pickup_zone: str = "PULocationID"
    dropoff_zone: str = "DOLocationID"
    distance: str = "trip_distance"
    fare: str = "fare_amount"
    tip: str = "tip_amount"
    total: str = "total_amount"
    passengers: str = "passenger_count"
    rate_code: str = "RatecodeID"
    payment_type: str = "payment_type"
    store_and_forward: str = "store_and_fwd_flag"

    @property
    def key(self) -> tuple[str, ...]:
        return (self.vendor, self.pickup, self.dropoff, self.pickup_zone, self.dropoff_zone)

    @property
    def amounts(self) -> tuple[str, str, str]:
        return (self.fare, self.tip, self.total)

    @property
    def critical(self) -> tuple[str, ...]:
        return (
            self.pickup,
            self.dropoff,
            self.pickup_zone,
            self.dropoff_zone,
            self.fare,
            self.total,
            self.distance,
        )

    @property
    def survivor_order(self) -> tuple[str, ...]:
        """Dedup preference: the highest total, then fare, tip and distance."""
        return (self.total, self.fare, self.tip, self.distance)


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds of the silver cleaning stages.

    exempt_vendor posts refund reversals with negated amounts, so its negative
    amounts are kept. The outlier limits bound duration (minutes), speed (mph)
    and distance (miles).
    """

    exempt_vendor: int = 2
    max_minutes: float = 1440.0
    max_mph: float = 100.0
    max_miles: float = 100.0


# Time-of-day band edges (start hours of Morning, Afternoon, Evening, Night).
SILVER_BANDS = (6, 12, 17, 21)
REPORTING_BANDS = (6, 12, 18, 22)

# The feed's declared pickup period: [start, end).
PERIOD_START = "2025-01-01 00:00:00"
PERIOD_END = "2025-04-01 00:00:00"

DEFAULT_COLUMNS = TripColumns()
DEFAULT_RULES = CleaningRules()


# Default names of the stored tables.
DEFAULT_TABLE_NAMES = {
    "feed": "trip_records",
    "bronze": "trips_bronze",
    "silver": "trips_silver",
    "rejected": "trips_rejected",
    "applied_revisions": "trips_applied_revisions",
    "daily_metrics": "gold_daily_metrics",
    "hourly_metrics": "gold_hourly_metrics",
    "popular_routes": "gold_popular_routes",
    "weekend_comparison": "gold_weekend_comparison",
    "time_of_day_metrics": "gold_time_of_day",
    "vendor_metrics": "gold_vendor_metrics",
    "summary_metrics": "gold_summary",
    "daily_summaries": "trips_daily_summaries",
    "public_trips": "trips_public",
}


@dataclass(frozen=True)
class TableSettings:
    """Where and how the layered tables are stored.

    root is a shared directory (the catalog's warehouse by default), namespace
    the database that holds the tables, fmt the write format. Streams keep
    their checkpoints under checkpoint_root.
    """

    root: str
    namespace: str = "taxi"
    fmt: str = "parquet"
    checkpoint_root: str | None = None
    names: dict = field(default_factory=lambda: dict(DEFAULT_TABLE_NAMES))

    def name(self, role: str) -> str:
        return self.names.get(role, role)

    def qualified(self, role: str) -> str:
        return f"{self.namespace}.{self.name(role)}"

    def path(self, role: str) -> str:
        return f"{self.root.rstrip('/')}/{self.namespace}/{self.name(role)}"

    def checkpoint(self, job: str) -> str:
        base = self.checkpoint_root or f"{self.root.rstrip('/')}/_checkpoints"
        return f"{base.rstrip('/')}/{self.namespace}/{job}"

    def with_namespace(self, namespace: str) -> "TableSettings":
        return replace(self, namespace=namespace)


def _conf(spark, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_dir(spark) -> str:
    """The session's reliable checkpoint folder.

    It is read from spark.checkpoint.dir (or the context's setting). Only when
    neither is set, a folder under the catalog warehouse is chosen and set, so
    that DataFrame.checkpoint() works in a plain local session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or _conf(spark, "spark.checkpoint.dir")
    if current is None:
        current = f"{warehouse_dir(spark).rstrip('/')}/_checkpoints/dataframes"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def warehouse_dir(spark) -> str:
    """The catalog's warehouse folder as an absolute path or URI.

    Spark reports it as a URI such as file:/... or s3a://...; a plain
    relative path is made absolute.
    """
    value = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", value) or value.startswith("/"):
        return value
    return os.path.abspath(value)


def settings_for(spark, source_dir: str | None = None) -> TableSettings:
    """Table settings from the session.

    faretrail.warehouse, faretrail.namespace and faretrail.format override the defaults. The
    default namespace carries a short digest of the source folder, so tables
    and stream checkpoints built from different inputs never mix.
    """
    root = _conf(spark, "faretrail.warehouse") or warehouse_dir(spark)
    namespace = _conf(spark, "faretrail.namespace")
    if namespace is None:
        namespace = "taxi"
        if source_dir is not None:
            local = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", source_dir) is None
            digest = hashlib.sha1((os.path.abspath(source_dir) if local else source_dir).encode()).hexdigest()[:10]
            namespace = f"taxi_{digest}"
    stream_root = _conf(spark, "faretrail.checkpoints")
    return TableSettings(root=root, namespace=namespace, fmt=_conf(spark, "faretrail.format") or "parquet", checkpoint_root=stream_root)
