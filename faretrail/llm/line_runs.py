"""Removing repeated runs of lines: the first copy stays, later ones go.

Every document is a sequence of line hashes. Prefix doubling ranks the
sequences that start at each line: runs of 1, 2, 4, ... lines get a name each,
and only places whose run occurs again go on to the next length, until no
longer run is needed. Two overlapping runs name the lengths in between. The runs
that have an earlier copy and enough characters are merged into maximal repeated
passages and deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import checkpoint_dir

def _repeated(runs: DataFrame) -> DataFrame:
    """The runs that occur more than once; later tells whether an earlier copy exists."""
    place = F.struct("id", "key", "at")
    groups = runs.groupBy("name", "check").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first != last")
    return runs.join(groups.drop("last"), ["name", "check"]).withColumn("later", place != F.col("first")).drop("first")


def _shortest_runs(lines: DataFrame, min_chars: int) -> DataFrame:
    """key, at, n: the shortest runs of min_chars characters that start or end at each line, without gaps in at.

    Together they cover every line of any longer run, and equal runs have equal
    shortest runs.
    """
    part = F.col("at") - F.row_number().over(Window.partitionBy("key").orderBy("at"))
    whole = Window.partitionBy("key", "part")
    sums = lines.select("key", "at", "chars", part.alias("part")).withColumn("upto", F.sum("chars").over(whole.orderBy("at")))
    start, end, upto, before = F.col("at"), F.col("at") + 1, F.col("upto"), F.col("upto") - F.col("chars")
    none = F.lit(None).cast("int")

    def edges(known: tuple, asked: tuple) -> DataFrame:
        both = F.array(*(F.struct(size.alias("size"), at.alias("at"), to.alias("end")) for size, at, to in (known, asked)))
        return sums.select("key", "part", F.inline(both))

    forward = edges((upto, none, end), (before + min_chars, start, none))
    nearest = F.min("end").over(whole.orderBy(F.desc("size"), F.isnull("end")).rowsBetween(Window.unboundedPreceding, 0))
    backward = edges((before, start, none), (upto - min_chars, none, end))
    latest = F.max("at").over(whole.orderBy("size", F.isnull("at")).rowsBetween(Window.unboundedPreceding, 0))
    runs = forward.select("key", "at", nearest.alias("end")).union(backward.select("key", latest.alias("at"), "end"))
    return runs.select("key", "at", (F.col("end") - F.col("at")).alias("n")).filter("n > 0").distinct()


def repeated_passages(lines: DataFrame, min_chars: int) -> DataFrame:
    """key, start, end: maximal stretches of lines (end excluded) covered by runs that have an earlier copy.

    lines holds id, key (of the document), at, name, check and chars. A run of
    any number of lines counts if it has min_chars characters or more.
    """
    checkpoint_dir(lines.sparkSession)
    runs = _repeated(lines).dropDuplicates(["key", "at"]).checkpoint()
    shortest = _shortest_runs(runs, min_chars).checkpoint()
    longest = shortest.agg(F.max("n")).first()[0] or 0
    length, found = 1, None
    while length <= longest and not runs.isEmpty():
        ends = runs.filter(F.col("later") & (F.col("chars") >= min_chars)).select("key", "at", (F.col("at") + length).alias("end"))
        found = ends if found is None else found.union(ends)
        names = [F.col(c).alias(f"_{c}") for c in ("name", "check", "chars")]
        between = shortest.filter((F.col("n") > length) & (F.col("n") < 2 * length))
        if length > 1:
            # Two overlapping runs of this length tell a run of up to twice the length.
            last = runs.select("key", F.col("at").alias("_at"), *names)
            spanned = between.withColumn("_at", F.col("at") + F.col("n") - length).join(runs, ["key", "at"]).join(last, ["key", "_at"])
            named = spanned.select("id", "key", "at", "n", *(F.xxhash64("n", c, f"_{c}").alias(c) for c in ("name", "check")))
            found = found.union(_repeated(named).filter("later").select("key", "at", F.col("at") + F.col("n")))
        following = runs.select("key", (F.col("at") - length).alias("at"), *names)
        doubled = runs.join(following, ["key", "at"]).select(
            "id",
            "key",
            "at",
            F.xxhash64("name", "_name").alias("name"),
            F.xxhash64("check", "_check").alias("check"),
            (F.col("chars") + F.col("_chars")).alias("chars"),
        )
        length *= 2
        if length <= longest:
            runs = _repeated(doubled).checkpoint()
    if found is None:
        return lines.select("key", F.col("at").alias("start"), F.col("at").alias("end")).limit(0)
    order = Window.partitionBy("key").orderBy("at")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    longest = found.groupBy("key", "at").agg(F.max("end").alias("end"))
    stretches = longest.withColumn("new", F.coalesce(F.col("at") > reach, F.lit(True)).cast("int"))
    return (
        stretches.withColumn("stretch", F.sum("new").over(order))
        .groupBy("key", "stretch")
        .agg(F.min("at").alias("start"), F.max("end").alias("end"))
        .drop("stretch")
    )


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 50) -> DataFrame:
    """Delete every line covered by later copies of a run of lines with min_chars characters or more.

    Runs of any number of lines are compared, blank lines included. The first
    copy is the one in the smallest id, and there in the earliest line; it
    stays. Returns the columns of docs with the text shortened, and n_lines and
    n_removed in place of any columns of these names. A null text stays null and
    has no lines. Rows equal in id and text count as one document.
    """
    key = F.xxhash64(id_col, text_col)
    split = F.split(text_col, "\n")
    lines = docs.select(F.col(id_col).alias("id"), key.alias("key"), F.posexplode(split).alias("at", "line")).select(
        "id", "key", "at", F.xxhash64("line").alias("name"), F.xxhash64(F.lit(1), "line").alias("check"), F.length("line").alias("chars")
    )
    passages = repeated_passages(lines, min_chars)
    gone = passages.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("gone"), F.sum(F.col("end") - F.col("start")).alias("n"))
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), key.alias("key")).join(gone, "key", "left")
    inside = lambda at: F.exists("gone", lambda passage: (at >= passage["start"]) & (at < passage["end"]))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, at: ~inside(at)), "\n")
    shortened = F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias(text_col)
    columns = [shortened if c == text_col else F.col(f"row.`{c}`") for c in docs.columns if c not in ("n_lines", "n_removed")]
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n")))
    return rows.select(*columns, n_lines.alias("n_lines"), F.coalesce("n", F.lit(0)).cast("int").alias("n_removed"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the later copies of repeated passages."""
    return remove_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
