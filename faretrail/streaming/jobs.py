"""Streaming jobs over a folder that receives raw trip files.

Every job reads the folder as a file stream with a declared schema (the feed's
stored one), keeps its progress and any state in a checkpoint, and runs until
the files present are processed (trigger availableNow); started again, it
resumes from the checkpoint and reads only files it has not seen. All files
present form one micro-batch, because every batch has a fixed cost and a merge
rewrites its table: taken one by one, a backlog of n files would rewrite it n
times. files_per_batch makes the batches smaller where a long one must not be
repeated after a stop.

Sinks are written per micro-batch in an idempotent way (a batch that is
replayed after a stop rewrites the same output), so rows are neither lost nor
doubled across restarts.
"""

from __future__ import annotations

import json
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ..config import DEFAULT_COLUMNS, DEFAULT_RULES, REQUIRED_COLUMNS, CleaningRules, TripColumns
from ..operators import cleaning, metrics, revisions
from ..sources.feeds import MissingColumnsError, missing_required
from ..sources.tables import TableStore
from . import progress
from .versioned import VersionedTable


def _null_safe(left: DataFrame, right: DataFrame, key) -> F.Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in key])


def trip_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A folder's Parquet files (or one file) as a stream, files_per_batch of them (all if None) per micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def run_until_caught_up(writer, checkpoint: str):
    """Start the query, process every file present, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _read_batches(store: TableStore, location: str, schema: StructType) -> DataFrame:
    """The rows in the batch_id folders at location, with batch_id; none before the first batch."""
    columns = StructType([*schema.fields, StructField("batch_id", IntegerType())])
    if not store.has_files(location):
        return store.spark.createDataFrame([], columns)
    return store.spark.read.schema(columns).parquet(location)


def _check_batch_files(batch: DataFrame, required=REQUIRED_COLUMNS) -> None:
    """Fail the batch when one of its files lacks a required column.

    A declared schema would silently fill a missing column with nulls, so the
    footer of each file that has a required column without any value is checked
    before anything is written.
    """
    spark = batch.sparkSession
    values = batch.groupBy(F.input_file_name().alias("file")).agg(F.least(*[F.count(c) for c in required]).alias("fewest"))
    for (f,) in values.filter("fewest = 0").select("file").collect():
        missing = missing_required(spark.read.parquet(f), required)
        if missing:
            raise MissingColumnsError(f"{f} lacks required columns: {', '.join(missing)}")


# Bronze: append each file's rows exactly once.


def bronze_append(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    store: TableStore,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Land arriving files in the streaming bronze table; return it read back.

    Each batch is written to its own batch_id folder in overwrite mode, so a
    replayed batch replaces its own rows and nothing else.
    """
    target = store.settings.path("stream_bronze")

    def land(batch: DataFrame, batch_id: int) -> None:
        _check_batch_files(batch)
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    stream = trip_stream(spark, folder, schema, files_per_batch)
    run_until_caught_up(stream.writeStream.foreachBatch(land), store.settings.checkpoint("bronze_append"))
    return read_bronze_stream(spark, store, schema)


def read_bronze_stream(spark: SparkSession, store: TableStore, schema: StructType) -> DataFrame:
    return spark.read.parquet(store.settings.path("stream_bronze")).select(*schema.fieldNames())


# Dedup: each trip key passes once.


def dedup_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    store: TableStore,
    cols: TripColumns = DEFAULT_COLUMNS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Pass one copy of every trip key, from the first batch that has it; later copies are dropped.

    The keys seen are those of the rows passed so far (a key is remembered for
    good, however late a copy arrives), so they are joined from disk and need
    not fit in memory. Each batch is written to its own batch_id folder, and
    compared with earlier ones only, so a replayed batch passes the same keys.
    """
    key = list(cols.key)
    passed = store.settings.path("stream_dedup")

    def land(batch: DataFrame, batch_id: int) -> None:
        seen = _read_batches(store, passed, schema).filter(F.col("batch_id") < batch_id).select(*key)
        copies = batch.dropDuplicates(key)
        fresh = copies.join(seen, _null_safe(copies, seen, key), "left_anti")
        fresh.write.mode("overwrite").parquet(f"{passed}/batch_id={batch_id}")

    stream = trip_stream(spark, folder, schema, files_per_batch)
    run_until_caught_up(stream.writeStream.foreachBatch(land), store.settings.checkpoint("dedup"))
    return _read_batches(store, passed, schema).drop("batch_id")


# Hourly counts: windows updated as late rows arrive.


def hourly_counts_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    store: TableStore,
    cols: TripColumns = DEFAULT_COLUMNS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Raw rows per one-hour pickup window, however late a row arrives.

    The window counts are streaming aggregation state (no watermark, so no
    late row is dropped); each batch emits the windows it changed, and those
    replace their rows in the stored counts.
    """
    counts = (
        trip_stream(spark, folder, schema, files_per_batch)
        .filter(F.col(cols.pickup).isNotNull())
        .groupBy(F.window(cols.pickup, "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("raw_rows"))
        .select(F.col("w.start").alias("window_start"), "raw_rows")
    )
    table = VersionedTable(store, "stream_hourly_counts")

    def merge(updates: DataFrame, batch_id: int) -> None:
        prev = table.read()
        if prev is None:
            merged = updates
        else:
            merged = prev.join(updates.select("window_start"), "window_start", "left_anti").unionByName(updates)
        table.write({"data": merged}, str(batch_id))

    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(merge), store.settings.checkpoint("hourly_counts"))
    out = table.read()
    return out if out is not None else spark.createDataFrame([], counts.schema)


# Silver: the best copy of each key, cleaned, upserted by key.


def silver_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    store: TableStore,
    cols: TripColumns = DEFAULT_COLUMNS,
    rules: CleaningRules = DEFAULT_RULES,
    files_per_batch: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Keep silver (and the daily gold metrics) current as raw files arrive.

    The best copy of every key read so far is stored, marked by whether it
    belongs to silver. Each batch competes with these copies by silver's survivor
    order; so the table equals silver over all rows read so far, in any arrival
    order, and no key's copy is held in memory between batches. Silver is the
    marked rows, so each batch writes its trips once. The daily gold table is
    recomputed from the new silver in the same batch.
    Returns (silver, daily metrics).
    """
    table = VersionedTable(store, "stream_silver")

    def silver_of(survivors: DataFrame) -> DataFrame:
        return survivors.filter("in_silver").drop("in_silver")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if table.current_version() == str(batch_id):
            return
        best = table.read("survivors")
        rows = batch if best is None else best.select(*batch.columns).unionByName(batch)
        # The daily metrics are computed from the stored trips, and both become current together.
        table.write(
            {
                "survivors": cleaning.flag_silver_trips(cleaning.dedup_trips(rows, cols), cols, rules),
                "daily": lambda written: metrics.daily_metrics(silver_of(written("survivors")), cols),
            },
            str(batch_id),
        )

    stream = trip_stream(spark, folder, schema, files_per_batch)
    run_until_caught_up(stream.writeStream.foreachBatch(upsert), store.settings.checkpoint("silver"))
    survivors = table.read("survivors")
    if survivors is None:
        empty = cleaning.add_trip_features(spark.createDataFrame([], schema), cols)
        return empty, metrics.daily_metrics(empty, cols)
    return silver_of(survivors), table.read("daily").orderBy("pickup_date")


# Revisions: the latest revision of each trip wins, in any arrival order.


def revision_upsert_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    base_silver: DataFrame,
    store: TableStore,
    cols: TripColumns = DEFAULT_COLUMNS,
    rules: CleaningRules = DEFAULT_RULES,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge arriving revision files into a silver table by trip key.

    The first run stores base_silver as the starting version. Each batch is
    merged with the applied-revision marks of the previous version, so an
    older revision arriving after a newer one, or a resent message, changes
    nothing; silver and its marks are written together as one version.
    """
    key = list(cols.key)
    table = VersionedTable(store, "stream_revised_silver")
    if table.current_version() is None:
        marks = base_silver.select(
            *key,
            F.lit(None).cast("timestamp_ntz").alias("revised_at"),
            F.lit(None).cast("bigint").alias("revision_id"),
        ).limit(0)
        table.write({"silver": base_silver, "applied": marks}, "base")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if table.current_version() == str(batch_id):
            return
        new_silver, new_applied = revisions.merge_revisions(
            table.read("silver"), table.read("applied"), batch, cols, rules
        )
        table.write({"silver": new_silver, "applied": new_applied}, str(batch_id))

    stream = trip_stream(spark, folder, schema, files_per_batch)
    run_until_caught_up(stream.writeStream.foreachBatch(merge), store.settings.checkpoint("revision_upsert"))
    return table.read("silver")


# Late quarantine: rows far behind the stream's event-time progress.


def late_quarantine_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    store: TableStore,
    allowed_delay_hours: float = 24.0,
    progress_quantile: float = 0.99,
    cols: TripColumns = DEFAULT_COLUMNS,
    files_per_batch: int | None = None,
    recent_rows: int = 1000,
) -> tuple[DataFrame, DataFrame]:
    """Route rows whose pickup is more than the allowed delay behind the
    stream's event-time progress into a quarantine table.

    Rows arrive in the order of the files and, within a file, of its rows.
    Progress before a row is the largest progress_quantile pickup time that any
    recent_rows rows in succession have had so far (a quantile rather than the
    maximum, so a single clock error years ahead does not mark every later row
    late). Rows without a pickup cannot be placed and are accepted. The progress
    after each batch and its last pickups are recorded under the batch id, so a
    replayed batch is judged exactly as before, and a row is judged alike however
    the files fall into batches. Returns (accepted, quarantined), each with the
    raw columns plus batch_id.
    """
    root = store.settings.path("stream_late")
    delay = int(allowed_delay_hours * 3600)

    def progress_after(batch_id: int) -> int | None:
        value = store.marker(f"stream_late_progress_{batch_id}")
        return int(value) if value else None

    def last_pickups(batch_id: int) -> list[list[int]]:
        return json.loads(store.marker(f"stream_late_recent_{batch_id}") or "[]")

    def route(batch: DataFrame, batch_id: int) -> None:
        before = progress_after(batch_id - 1)
        session = batch.sparkSession
        files = batch.groupBy("_arrival.file_modification_time", "_arrival.file_path").count().orderBy("file_modification_time", "file_path").collect()
        starts = list(accumulate((f["count"] for f in files), initial=0))
        offsets = session.createDataFrame([(f["file_path"], n) for f, n in zip(files, starts)], "_file string, _start long")
        placed = batch.join(F.broadcast(offsets), F.col("_arrival.file_path") == F.col("_file"))
        placed = placed.withColumn("_at", F.col("_start") + F.col("_arrival.row_index"))
        times = placed.select(F.col("_at").alias("at"), F.unix_timestamp(F.col(cols.pickup)).alias("seconds")).filter("seconds IS NOT NULL")
        times = times.union(session.createDataFrame(last_pickups(batch_id - 1), "at long, seconds long"))
        rows = progress.section_progress(times, progress_quantile, recent_rows).persist()
        late = progress.late_places(rows, before, delay).withColumnRenamed("at", "_at")
        for part, how in (("accepted", "left_anti"), ("quarantine", "left_semi")):
            placed.join(late, "_at", how).select(*schema.fieldNames()).write.mode("overwrite").parquet(f"{root}/{part}/batch_id={batch_id}")
        known = [v for v in (before, rows.agg(F.max("peak")).first()[0]) if v is not None]
        recent = times.filter(F.col("at") >= starts[-1] - recent_rows).select(F.col("at") - starts[-1], "seconds").collect()
        rows.unpersist()
        store.set_marker(f"stream_late_recent_{batch_id}", json.dumps([list(r) for r in recent]))
        store.set_marker(f"stream_late_progress_{batch_id}", str(max(known)) if known else "")

    stream = trip_stream(spark, folder, schema, files_per_batch).select("*", F.col("_metadata").alias("_arrival"))
    run_until_caught_up(stream.writeStream.foreachBatch(route), store.settings.checkpoint("late_quarantine"))
    return _read_batches(store, f"{root}/accepted", schema), _read_batches(store, f"{root}/quarantine", schema)
