"""Silver cleaning: deduplicate by trip key, drop critical nulls, validate,
derive features and remove outliers.

The stages run in that order on purpose: deduplication comes first, so a copy
that wins the dedup and then fails a rule takes its trip with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_COLUMNS, DEFAULT_RULES, FEATURE_COLUMNS, CleaningRules, TripColumns, checkpoint_dir
from ..functions import features as fx
from ..functions.predicates import (
    amounts_acceptable,
    has_critical_values,
    is_outlier,
    trip_is_valid,
    within_limits,
)
from ..sources.lookups import BROADCAST_ROW_LIMIT


def _survivor_struct(df: DataFrame, cols: TripColumns):
    key = list(cols.key)
    order = [c for c in cols.survivor_order if c in df.columns]
    others = [c for c in df.columns if c not in key and c not in order]
    return F.struct(*[F.col(c) for c in order + others]), key


def dedup_trips(
    df: DataFrame,
    cols: TripColumns = DEFAULT_COLUMNS,
    copies_column: str | None = None,
) -> DataFrame:
    """One row per trip key, the key's nulls comparing equal.

    The survivor is the copy with the highest total_amount, then fare_amount,
    tip_amount and trip_distance (nulls lowest, NaN highest), so a charge beats
    its negated reversal; the remaining columns break further ties, which makes
    the result deterministic and idempotent.

    It is a grouped max over a struct of the row: Spark combines copies inside
    each map task before the shuffle, so a key held by many rows sends one row
    per task over the network instead of all of them.

    copies_column, if given, adds the number of input rows of each key.
    """
    best, key = _survivor_struct(df, cols)
    aggs = [F.max(best).alias("_survivor")]
    if copies_column:
        aggs.append(F.count(F.lit(1)).alias(copies_column))
    # Rows are sorted by the grouping columns in their order: the times come first, as they differ most.
    grouped = df.groupBy(*sorted(key, key=lambda c: c not in (cols.pickup, cols.dropoff))).agg(*aggs)
    out = [F.col(c) if c in key else F.col(f"_survivor.{c}").alias(c) for c in df.columns]
    if copies_column:
        out.append(F.col(copies_column))
    return grouped.select(*out)


def dedup_repeated_trips(
    df: DataFrame,
    cols: TripColumns = DEFAULT_COLUMNS,
    max_repeated_keys: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """The rows of dedup_trips, shuffling only trips that may be repeated.

    Hashes of the trip keys are counted first. A row whose hash occurs once has
    no copy and stays where it is read; only the others are grouped. That moves
    a hash per trip in place of the whole row, but reads the feed three times,
    once for the key columns alone: use it where the network costs more than
    reading. If more than max_repeated_keys hashes repeat, they are not
    broadcast and all rows are grouped.
    """
    checkpoint_dir(df.sparkSession)
    key_hash = F.xxhash64(*cols.key)
    repeated = df.groupBy(key_hash.alias("_repeated_hash")).count().filter("count > 1").select("_repeated_hash").checkpoint()
    if repeated.count() > max_repeated_keys:
        return dedup_trips(df, cols)
    is_repeated = key_hash == F.col("_repeated_hash")
    single, copies = (df.join(F.broadcast(repeated), is_repeated, how) for how in ("left_anti", "left_semi"))
    return single.unionByName(dedup_trips(copies, cols))


def drop_critical_nulls(df: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Rows where no critical column (times, zones, fare, total, distance) is null or NaN."""
    return df.filter(has_critical_values(df, cols))


def keep_valid_trips(
    df: DataFrame, cols: TripColumns = DEFAULT_COLUMNS, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Acceptable amounts, positive distance and drop-off after pickup; unknown drops."""
    return df.filter(trip_is_valid(cols, rules))


def add_trip_features(df: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Append duration, speed, hour, weekday, date, silver band and weekend flag."""
    minutes = fx.trip_duration_minutes(cols.pickup, cols.dropoff)
    with_minutes = df.withColumn("trip_duration_minutes", minutes)
    return with_minutes.select(
        "*",
        fx.average_speed_mph(cols.distance, "trip_duration_minutes").alias("average_speed_mph"),
        fx.pickup_hour(cols.pickup).alias("pickup_hour"),
        fx.pickup_day_of_week(cols.pickup).alias("pickup_day_of_week"),
        fx.pickup_date(cols.pickup).alias("pickup_date"),
        fx.time_of_day(cols.pickup).alias("time_of_day"),
        fx.is_weekend(cols.pickup).alias("is_weekend"),
    )


def outlier_trips(
    enriched: DataFrame, cols: TripColumns = DEFAULT_COLUMNS, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Enriched rows that the outlier rule removes."""
    return enriched.filter(is_outlier(cols, rules))


def drop_outliers(
    enriched: DataFrame, cols: TripColumns = DEFAULT_COLUMNS, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Keep 0 < duration <= limit, speed <= limit and distance <= limit."""
    return enriched.filter(within_limits(cols, rules))


def validated_trips(
    raw: DataFrame, cols: TripColumns = DEFAULT_COLUMNS, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Stages 1-4: dedup, critical nulls, validity, derived columns."""
    deduped = dedup_trips(raw, cols)
    return add_trip_features(keep_valid_trips(drop_critical_nulls(deduped, cols), cols, rules), cols)


def silver_trips(
    raw: DataFrame, cols: TripColumns = DEFAULT_COLUMNS, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """The silver rows of a raw trip table: all five stages, one shuffle."""
    return drop_outliers(validated_trips(raw, cols, rules), cols, rules)


def clean_survivors(
    deduped: DataFrame, cols: TripColumns = DEFAULT_COLUMNS, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Stages 2-5 applied to rows that are already one per key."""
    return drop_outliers(
        add_trip_features(keep_valid_trips(drop_critical_nulls(deduped, cols), cols, rules), cols),
        cols,
        rules,
    )


def flag_silver_trips(
    deduped: DataFrame, cols: TripColumns = DEFAULT_COLUMNS, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Every row with silver's derived columns and in_silver, whether clean_survivors keeps it."""
    keep = has_critical_values(deduped, cols) & trip_is_valid(cols, rules) & within_limits(cols, rules)
    return add_trip_features(deduped, cols).withColumn("in_silver", F.coalesce(keep, F.lit(False)))


STAGES = ("dedup", "critical_nulls", "validity", "outliers")


def first_failed_stage(df: DataFrame, cols: TripColumns, rules: CleaningRules):
    """First failing stage of a deduplicated row, null if it reaches silver.

    A rule whose result is unknown counts as failed.
    """
    minutes = fx.trip_duration_minutes(cols.pickup, cols.dropoff)
    speed = fx.average_speed_mph(cols.distance, minutes)
    keep = (
        (minutes > 0)
        & (minutes <= rules.max_minutes)
        & (speed <= rules.max_mph)
        & (F.col(cols.distance) <= rules.max_miles)
    )
    return (
        F.when(~has_critical_values(df, cols), F.lit(STAGES[1]))
        .when(~F.coalesce(trip_is_valid(cols, rules), F.lit(False)), F.lit(STAGES[2]))
        .when(~F.coalesce(keep, F.lit(False)), F.lit(STAGES[3]))
    )


def cleaning_funnel(
    raw: DataFrame, cols: TripColumns = DEFAULT_COLUMNS, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Rows in, removed and out of each cleaning stage, in four rows.

    One pass: the dedup aggregate also counts each key's copies, and a single
    global aggregate over the survivors tags each with its first failing stage.
    """
    deduped = dedup_trips(raw, cols, copies_column="_copies")
    stage = first_failed_stage(deduped, cols, rules)
    totals = deduped.select(F.col("_copies"), stage.alias("_stage")).agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("dedup_out"),
        F.count_if(F.col("_stage") == STAGES[1]).alias("nulls_removed"),
        F.count_if(F.col("_stage") == STAGES[2]).alias("validity_removed"),
        F.count_if(F.col("_stage") == STAGES[3]).alias("outliers_removed"),
    )
    r0 = F.col("raw_rows")
    r1 = F.col("dedup_out")
    r2 = r1 - F.col("nulls_removed")
    r3 = r2 - F.col("validity_removed")
    r4 = r3 - F.col("outliers_removed")
    rows = F.array(
        F.struct(F.lit(1).alias("step"), F.lit(STAGES[0]).alias("stage"), r0.alias("rows_in"), r1.alias("rows_out")),
        F.struct(F.lit(2).alias("step"), F.lit(STAGES[1]).alias("stage"), r1.alias("rows_in"), r2.alias("rows_out")),
        F.struct(F.lit(3).alias("step"), F.lit(STAGES[2]).alias("stage"), r2.alias("rows_in"), r3.alias("rows_out")),
        F.struct(F.lit(4).alias("step"), F.lit(STAGES[3]).alias("stage"), r3.alias("rows_in"), r4.alias("rows_out")),
    )
    return (
        totals.select(F.inline(rows))
        .select(
            F.col("step").cast("int"),
            "stage",
            F.col("rows_in").cast("bigint"),
            (F.col("rows_in") - F.col("rows_out")).cast("bigint").alias("rows_removed"),
            F.col("rows_out").cast("bigint"),
        )
    )


def surplus_copies(raw: DataFrame, deduped_with_copies: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """The raw rows that dedup drops: every copy but the survivor.

    Only keys with more than one row can have surplus copies, so the raw rows
    of those keys are picked out first (a null-safe semi join against the
    repeated keys, broadcast when they are few), and the multiset difference
    (EXCEPT ALL, an aggregate over whole rows with map-side combine) runs over
    that subset only.
    """
    key = list(cols.key)
    trip_cols = list(raw.columns)
    repeated = deduped_with_copies.filter(F.col("_copies") > 1)
    keys = repeated.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(key)])
    cond = None
    for i, k in enumerate(key):
        term = F.col(k).eqNullSafe(F.col(f"_k{i}"))
        cond = term if cond is None else cond & term
    candidates = raw.join(keys, cond, "left_semi")
    return candidates.exceptAll(repeated.select(*trip_cols))


def rejected_trips(
    raw: DataFrame, cols: TripColumns = DEFAULT_COLUMNS, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Every raw row occurrence that is not its key's silver row, with reject_stage.

    Non-surviving copies are found by surplus_copies. Survivors that fail a
    later rule carry that stage. With the silver rows added back, the result
    is the input row for row.
    """
    deduped = dedup_trips(raw, cols, copies_column="_copies")
    copies = surplus_copies(raw, deduped, cols).withColumn("reject_stage", F.lit(STAGES[0]))
    survivors = deduped.drop("_copies")
    failed = survivors.withColumn("reject_stage", first_failed_stage(survivors, cols, rules)).filter(
        F.col("reject_stage").isNotNull()
    )
    return copies.unionByName(failed)


def silver_columns(df_columns) -> list[str]:
    return list(df_columns) + list(FEATURE_COLUMNS)


def vendor_cleaning_quality(
    raw: DataFrame, cols: TripColumns = DEFAULT_COLUMNS, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Per vendor (null its own group): raw rows, rows removed by each silver
    stage, silver rows and the share kept.

    The vendor is part of the trip key, so every removed copy belongs to
    exactly one vendor. One pass: the dedup aggregate counts each key's
    copies, and the survivors are tagged with their first failing stage.
    """
    deduped = dedup_trips(raw, cols, copies_column="_copies")
    stage = first_failed_stage(deduped, cols, rules)
    per_vendor = deduped.select(cols.vendor, "_copies", stage.alias("_stage")).groupBy(cols.vendor).agg(
        F.sum("_copies").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("_survivors"),
        F.count_if(F.col("_stage") == STAGES[1]).alias("critical_nulls_removed"),
        F.count_if(F.col("_stage") == STAGES[2]).alias("validity_removed"),
        F.count_if(F.col("_stage") == STAGES[3]).alias("outliers_removed"),
        F.count_if(F.col("_stage").isNull()).alias("silver_rows"),
    )
    return per_vendor.select(
        cols.vendor,
        "raw_rows",
        (F.col("raw_rows") - F.col("_survivors")).alias("dedup_removed"),
        "critical_nulls_removed",
        "validity_removed",
        "outliers_removed",
        "silver_rows",
        (F.col("silver_rows") / F.col("raw_rows")).alias("kept_share"),
    )


def keep_valid_amounts(
    df: DataFrame, cols: TripColumns = DEFAULT_COLUMNS, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Each of fare, tip and total is >= 0 unless the vendor posts reversals."""
    return df.filter(amounts_acceptable(cols, rules))


def keep_positive_distance(df: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    return df.filter(F.col(cols.distance) > 0)


def keep_ordered_times(df: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Drop-off strictly after pickup."""
    return df.filter(F.col(cols.dropoff) > F.col(cols.pickup))
