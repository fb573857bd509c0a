"""Trip revisions: reduce the correction feed per trip, audit it, and merge
it into silver.

A revision replaces every raw row of its trip (repeats and reversals
included); a revision of a trip the feed never carried inserts it; silver's
rules apply to the revised row. Trip keys compare nulls as equal throughout.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_COLUMNS, DEFAULT_RULES, CleaningRules, TripColumns
from ..functions.rows import rows_of
from .cleaning import clean_survivors, silver_trips
from .metrics import _revenue


def _null_safe_on(left: DataFrame, right: DataFrame, key) -> F.Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in key])


def latest_trip_revisions(revisions: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """The latest revision of each trip key, with the number of distinct revisions.

    Latest means the greatest revised_at, ties to the larger revision_id.
    Verbatim resends (same revision_id) count once. Two aggregations: one per
    (key, revision_id) to collapse resends, one per key.
    """
    key = list(cols.key)
    rest = [c for c in revisions.columns if c not in key and c not in ("revision_id", "revision_reason")]
    body = [c for c in rest if c != "revised_at"]
    messages = revisions.groupBy(*key, "revision_id").agg(
        F.max(F.struct(F.col("revised_at"), *[F.col(c) for c in body])).alias("_m")
    )
    latest = messages.groupBy(*key).agg(
        F.count(F.lit(1)).alias("revision_count"),
        F.max(F.struct(F.col("_m.revised_at"), F.col("revision_id"), F.col("_m"))).alias("_l"),
    )
    trip_cols = [c for c in revisions.columns if c not in ("revision_id", "revised_at", "revision_reason")]
    out = [F.col("_l.revision_id").alias("revision_id")]
    out += [F.col(c) if c in key else F.col(f"_l._m.{c}").alias(c) for c in trip_cols]
    out += [F.col("_l.revised_at").alias("revised_at"), F.col("revision_count")]
    return latest.select(*out)


def revision_history_audit(
    revisions: DataFrame, trips: DataFrame, cols: TripColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Per revised trip: revisions, resends, first and last time, a tie at the
    latest time, and whether the main feed carries the trip."""
    key = list(cols.key)
    messages = revisions.groupBy(*key, "revision_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("revised_at").alias("_at")
    )
    per_time = messages.groupBy(*key, "_at").agg(
        F.count(F.lit(1)).alias("_ids"), F.sum("_rows").alias("_rows")
    )
    per_key = per_time.groupBy(*key).agg(
        F.sum("_ids").cast("bigint").alias("revisions"),
        F.sum("_rows").cast("bigint").alias("_rows"),
        F.min("_at").alias("first_revised_at"),
        F.max("_at").alias("last_revised_at"),
        F.max(F.struct("_at", "_ids")).alias("_last"),
    )
    feed_keys = trips.groupBy(*key).agg(F.lit(True).alias("_seen"))
    joined = per_key.join(feed_keys, _null_safe_on(per_key, feed_keys, key), "left")
    return joined.select(
        *[per_key[k] for k in key],
        per_key["revisions"],
        (per_key["_rows"] - per_key["revisions"]).alias("resent"),
        per_key["first_revised_at"],
        per_key["last_revised_at"],
        (F.col("_last._ids") > 1).alias("latest_tied"),
        F.coalesce(feed_keys["_seen"], F.lit(False)).alias("in_trip_records"),
    )


def revised_trip_rows(raw: DataFrame, latest: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """The raw rows with every revised trip replaced by its latest revision.

    One aggregation per key picks the revision when there is one and the
    usual survivor otherwise, so this is the dedup step of silver and costs a
    single shuffle of the raw rows.
    """
    trip_cols = list(raw.columns)
    tagged = raw.select(*trip_cols, F.lit(0).alias("_revised"))
    revised = latest.select(*[F.col(c) for c in trip_cols], F.lit(1).alias("_revised"))
    both = tagged.unionByName(revised)
    key = list(cols.key)
    order = [c for c in cols.survivor_order if c in trip_cols]
    others = [c for c in trip_cols if c not in key and c not in order]
    best = both.groupBy(*key).agg(
        F.max(F.struct(F.col("_revised"), *[F.col(c) for c in order + others])).alias("_s")
    )
    return best.select(*[F.col(c) if c in key else F.col(f"_s.{c}").alias(c) for c in trip_cols])


def silver_with_revisions(
    raw: DataFrame,
    revisions: DataFrame,
    cols: TripColumns = DEFAULT_COLUMNS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Silver built from the raw rows with the latest revisions applied."""
    latest = latest_trip_revisions(revisions, cols)
    return clean_survivors(revised_trip_rows(raw, latest, cols), cols, rules)


def merge_revisions(
    silver: DataFrame,
    applied: DataFrame | None,
    revisions: DataFrame,
    cols: TripColumns = DEFAULT_COLUMNS,
    rules: CleaningRules = DEFAULT_RULES,
):
    """Merge revisions into an existing silver table by trip key.

    applied holds (key, revised_at, revision_id) of the revision already in
    force per trip. Only revisions newer than that take effect, so merging
    the same revisions again, or older ones later, changes nothing, and the
    order of merges does not matter. Returns (new_silver, new_applied).

    Matched trips are replaced (or removed when the revised row fails a
    rule); unmatched revisions are inserted.
    """
    key = list(cols.key)
    latest = latest_trip_revisions(revisions, cols).drop("revision_count")
    if applied is not None:
        joined = latest.join(applied, _null_safe_on(latest, applied, key), "left")
        newer = (
            applied["revised_at"].isNull()
            | (latest["revised_at"] > applied["revised_at"])
            | (
                (latest["revised_at"] == applied["revised_at"])
                & (latest["revision_id"] > applied["revision_id"])
            )
        )
        effective = joined.filter(newer).select(*[latest[c] for c in latest.columns])
    else:
        effective = latest
    trip_cols = [c for c in silver.columns if c in effective.columns]
    revised_keys = effective.select(*key)
    kept = silver.join(revised_keys, _null_safe_on(silver, revised_keys, key), "left_anti")
    incoming = clean_survivors(effective.select(*trip_cols), cols, rules)
    new_silver = kept.unionByName(incoming.select(*silver.columns))
    marks = effective.select(*key, "revised_at", "revision_id")
    if applied is None:
        new_applied = marks
    else:
        others = applied.join(revised_keys, _null_safe_on(applied, revised_keys, key), "left_anti")
        new_applied = others.unionByName(marks)
    return new_silver, new_applied


def revision_impact(
    raw: DataFrame,
    revisions: DataFrame,
    cols: TripColumns = DEFAULT_COLUMNS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Per pickup date: silver trips and revenue before and after the latest
    revisions are merged, and the differences.

    Both silvers are reduced to one row per date (exact sums) before they are
    put side by side with a full outer join on the date, so a date present
    on one side only still appears.
    """
    def per_day(silver: DataFrame, suffix: str) -> DataFrame:
        return silver.groupBy(F.to_date(cols.pickup).alias("pickup_date")).agg(
            F.count(F.lit(1)).alias(f"trips_{suffix}"), _revenue(cols).alias(f"revenue_{suffix}")
        )

    before = per_day(silver_trips(raw, cols, rules), "before")
    after = per_day(silver_with_revisions(raw, revisions, cols, rules), "after")
    joined = before.join(after, "pickup_date", "full")
    tb = F.coalesce(F.col("trips_before"), F.lit(0)).cast("bigint")
    ta = F.coalesce(F.col("trips_after"), F.lit(0)).cast("bigint")
    rb = F.coalesce(F.col("revenue_before"), F.lit(0.0))
    ra = F.coalesce(F.col("revenue_after"), F.lit(0.0))
    return joined.select(
        "pickup_date",
        tb.alias("trips_before"),
        ta.alias("trips_after"),
        (ta - tb).alias("trips_change"),
        rb.alias("revenue_before"),
        ra.alias("revenue_after"),
        F.round(ra - rb, 2).alias("revenue_change"),
    ).orderBy("pickup_date")


def silver_changes(
    raw: DataFrame,
    revisions: DataFrame,
    cols: TripColumns = DEFAULT_COLUMNS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """What the revisions change in silver: change_type (insert, update or delete) and the new silver row.

    A delete carries the trip key only. Each revised trip's best raw row and
    latest revision meet in one aggregation and go through silver's rules side
    by side; trips without a revision are not looked at again.
    """
    key, trip_cols = list(cols.key), list(raw.columns)
    body = [c for c in [*cols.survivor_order, *trip_cols] if c in trip_cols and c not in key]
    row = F.struct(*dict.fromkeys(body))
    latest = latest_trip_revisions(revisions, cols)
    both = raw.select(*key, row.alias("_old")).unionByName(latest.select(*key, row.alias("_new")), allowMissingColumns=True)
    pairs = both.groupBy(*key).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new")).filter("_new IS NOT NULL")
    sides = rows_of(("_revised", "_row"), (F.lit(False), F.col("_old")), (F.lit(True), F.col("_new")))
    rows = pairs.select(*key, sides).filter("_row IS NOT NULL")
    rows = rows.select(*[F.col(c) if c in key else F.col(f"_row.{c}").alias(c) for c in trip_cols], "_revised")
    silver = clean_survivors(rows, cols, rules)
    others = [c for c in silver.columns if c not in key and c != "_revised"]
    side = lambda revised: F.max(F.when(F.col("_revised") == revised, F.struct(*others)))
    compared = silver.groupBy(*key).agg(side(False).alias("_old"), side(True).alias("_new")).filter(~F.col("_old").eqNullSafe(F.col("_new")))
    change = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update")
    out = [F.col(c) if c in key else F.col(f"_new.{c}").alias(c) for c in silver.columns if c != "_revised"]
    return compared.select(change.alias("change_type"), *out)


def consolidated_survivors(unified: DataFrame, revisions: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """One row per trip of all feeds: its latest revision if it has one, else the best row of any feed.

    unified carries source_feed; of rows equal in the amounts and distance the
    current feed's wins. source_feed of the result says where the row came
    from, and _copies how many rows the trip had.
    """
    key, trip_cols = list(cols.key), [c for c in unified.columns if c != "source_feed"]
    latest = latest_trip_revisions(revisions, cols).select(*trip_cols, F.lit("revision").alias("source_feed"))
    order = [c for c in cols.survivor_order if c in trip_cols]
    others = [c for c in trip_cols if c not in key and c not in order]
    source = F.col("source_feed")
    best = F.struct((source == "revision").alias("_revised"), *order, (source == "current").alias("_current"), *others, source)
    grouped = unified.unionByName(latest).groupBy(*key).agg(F.max(best).alias("_s"), F.count(F.lit(1)).alias("_copies"))
    return grouped.select(*[F.col(c) if c in key else F.col(f"_s.{c}").alias(c) for c in unified.columns], "_copies")
