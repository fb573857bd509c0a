"""Mixing sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed hash. A source whose target is below its size takes
the documents whose hashes lie under a threshold; a target above its size first
takes every document once. The threshold is found from histograms: sizes are
summed by source and leading hash bits, the bucket in which the budget runs out
is split by the next bits, and so on, so only sums travel between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import checkpoint_dir

WORDS = r"[^\x20\x09-\x0D]+"
BITS, LEVELS = 12, 5
END = 1 << (BITS * LEVELS)
BROADCAST_SOURCES = 10_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most_repeats: float) -> DataFrame:
    """Add target to one row per source (source, source_size).

    The sources, by code point with null last, take the weights in turn and
    divide share times the sum of all sizes by them. No target exceeds
    most_repeats times its source's size; what is cut off goes to the other
    sources by weight until none is above. Sources fill up in the order of
    size / weight, so the level at which the rest stand follows from running
    sums. The windows see one row per source, not per document.
    """
    by_name = Window.partitionBy().orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    rows = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    rows = rows.withColumn("most", most_repeats * F.col("source_size"))
    everything = Window.partitionBy()
    fill = everything.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.least(share * F.sum("source_size").over(everything), F.sum("most").over(everything))
    left = budget - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("level", left / open_weight).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    whole = fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = F.first(F.when(~F.col("full"), F.col("level")), ignorenulls=True).over(whole)
    return rows.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(level * F.col("weight"))).select(
        "source", "source_size", "target"
    )


def _place(id_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(id_col), 64 - BITS * LEVELS)


def _by_source(rows: DataFrame, sources: DataFrame, few: bool, condition: Column | None = None, how: str = "inner") -> DataFrame:
    """Join rows with a table of one row per source at most, which is broadcast if the sources are few."""
    same = F.col("source").eqNullSafe(F.col("of"))
    return rows.join(F.broadcast(sources) if few else sources, same if condition is None else same & condition, how)


def _fill(sized: DataFrame, state: DataFrame, few: bool, eligible: Column) -> DataFrame:
    """Find the hash up to which eligible documents fit into left, and lower left by their sizes.

    state has one row per source (of). threshold becomes the hash of the first
    document that no longer fits, last its size; if all fit, threshold is END.
    Buckets are split until each one in which a budget runs out holds one hash.
    """
    state = state.withColumns({"threshold": F.lit(0).cast("long"), "last": F.lit(0).cast("long")})
    for depth in range(1, LEVELS + 1):
        bits = BITS * (LEVELS - depth)
        inside = F.shiftrightunsigned("place", bits + BITS) == F.shiftrightunsigned("threshold", bits + BITS)
        bucket = F.shiftleft(F.shiftrightunsigned("place", bits), bits).alias("bucket")
        sums = _by_source(sized, state, few, inside & eligible).groupBy("of", "left", bucket).agg(
            F.sum("size").alias("size"), F.min("place").alias("first"), F.max("place").alias("final")
        )
        running = sums.withColumn("running", F.sum("size").over(Window.partitionBy("of").orderBy("bucket")))
        before = F.col("running") - F.col("size")
        over = F.when(F.col("running") > F.col("left"), F.struct("bucket", before.alias("before"), "size", "first", "final"))
        edge = running.groupBy(F.col("of").alias("source")).agg(F.min(over).alias("edge"), F.max("running").alias("all"))
        found = F.when(F.col("edge.first") == F.col("edge.final"), F.col("edge.first")).otherwise(F.col("edge.bucket"))
        state = (
            _by_source(state, edge, few, how="left")
            .withColumns(
                {
                    "left": F.col("left") - F.coalesce("edge.before", "all", F.lit(0)),
                    "threshold": F.coalesce(found, F.when(F.col("threshold") == 0, F.lit(END)).otherwise(F.col("threshold"))),
                    "last": F.coalesce("edge.size", F.lit(0)),
                    "open": F.coalesce(F.col("edge.first") < F.col("edge.final"), F.lit(False)),
                }
            )
            .drop("source", "edge", "all")
            .checkpoint()
        )
        if state.filter("open").isEmpty():
            break
    return state.drop("open")


def _thresholds(sized: DataFrame, targets: DataFrame) -> tuple[DataFrame, bool]:
    """One row per source (of) with what _copies needs to decide on each document, and whether the sources are few.

    The documents under a hash threshold are taken once more than the rest. The
    document at the threshold may be long, so what is then left of the budget
    is filled in the same way with later documents that are short enough.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    state = targets.withColumnRenamed("source", "of").select(
        "*",
        copies.cast("int").alias("copies"),
        F.greatest(F.lit(0.0), F.col("target") - copies * F.col("source_size")).alias("left"),
    ).checkpoint()
    few = state.count() <= BROADCAST_SOURCES
    state = _fill(sized, state, few, F.lit(True)).withColumn("until", F.col("threshold")).withColumn("fits", F.col("left"))
    state = _fill(sized, state, few, (F.col("place") > F.col("until")) & (F.col("size") <= F.col("fits")))
    nearer_with = ((F.col("last") > 0) & (F.col("left") * 2 >= F.col("last"))).cast("int")
    return state.withColumn("threshold", F.col("threshold") + nearer_with).drop("left", "last"), few


def _mix(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights, share, most_repeats) -> tuple[DataFrame, DataFrame, bool]:
    checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        _place(id_col).alias("place"),
    ).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sized, *_thresholds(sized, source_targets(sources, weights, share, most_repeats))


def _copies() -> Column:
    later = (F.col("place") > F.col("until")) & (F.col("size") <= F.col("fits")) & (F.col("place") < F.col("threshold"))
    return F.col("copies") + ((F.col("place") < F.col("until")) | later).cast("int")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    most_repeats: float = 2.0,
) -> DataFrame:
    """How much of each document a mix takes: id_col, size, source_size, target, taken, copies.

    size is the number of words, 0 for a null text; taken is size times the
    number of copies that the mix holds. Rows with the same id share a hash, so
    they are taken or left together; the choice depends on ids alone and reruns
    agree. An empty table gives an empty result, and a source without words a
    target of 0.
    """
    sized, thresholds, few = _mix(docs, id_col, text_col, source_col, weights, share, most_repeats)
    return _by_source(sized, thresholds, few).select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (F.col("size") * _copies()).cast("long").alias("taken"),
        _copies().alias("copies"),
    )


def mixed_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    most_repeats: float = 2.0,
) -> DataFrame:
    """The documents of the mix, a document taken twice as two rows, with the columns of docs."""
    _, thresholds, few = _mix(docs, id_col, text_col, source_col, weights, share, most_repeats)
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        _place(id_col).alias("place"),
    )
    return _by_source(rows, thresholds, few).select("row", F.explode(F.array_repeat(F.lit(1), _copies()))).select("row.*")


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of all documents by source."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
