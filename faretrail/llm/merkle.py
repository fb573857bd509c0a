"""Document fingerprints that are Merkle trees over sections, paragraphs and short runs of words.

A paragraph is a line, cut into runs of up to eight words; the paragraphs up to
one whose hash marks an end make a section. A run's node is its hash, a section's node hashes the nodes
below it, and the root hashes the sections. Equal roots mean equal texts; where
two trees differ, the sections and runs that differ show where the texts do.

A fingerprint reads root|section=run.run/run.run|section=..., with / between
the paragraphs of a section.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import checkpoint_dir

RUN = r"\s*(?:\S+\s*){1,8}|\s+"
SECTION_ENDS = ("0", "1")


def _runs(paragraph: Column) -> Column:
    nodes = F.transform(F.regexp_extract_all(paragraph, F.lit(RUN), F.lit(0)), F.md5)
    return F.struct(F.array_join(nodes, ".").alias("full"), F.array_join(F.transform(nodes, lambda n: F.left(n, F.lit(8))), ".").alias("short"))


def _section(paragraphs: Column) -> Column:
    node = F.md5(F.array_join(F.transform(paragraphs, lambda p: p["full"]), "/"))
    text = F.concat(F.left(node, F.lit(8)), F.lit("="), F.array_join(F.transform(paragraphs, lambda p: p["short"]), "/"))
    return F.struct(node.alias("node"), text.alias("text"))


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column. A null text counts as empty.

    A section ends after a paragraph whose hash begins with one of SECTION_ENDS,
    one in eight on average, so an inserted paragraph moves no later section.
    """
    rows = rows.withColumn("_paragraphs", F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), _runs))
    last = F.size("_paragraphs")
    ends = F.transform("_paragraphs", lambda p, i: F.when(F.left(p["full"], F.lit(1)).isin(*SECTION_ENDS) | (i == last - 1), i + 1))
    rows = rows.withColumn("_ends", F.array_compact(ends))
    before = lambda k: F.coalesce(F.get("_ends", k - 1), F.lit(0))
    rows = rows.withColumn("_sections", F.transform("_ends", lambda end, k: _section(F.slice("_paragraphs", before(k) + 1, end - before(k)))))
    root = F.left(F.sha2(F.array_join("_sections.node", "|"), 256), F.lit(32))
    return rows.withColumn(name, F.concat_ws("|", root, F.array_join("_sections.text", "|"))).drop("_paragraphs", "_ends", "_sections")


def _leaves(fingerprint: Column) -> Column:
    runs = F.split(F.regexp_replace(fingerprint, r"^[^|]*\||[0-9a-f]*=", ""), r"[./|]+")
    return F.array_distinct(F.filter(runs, lambda run: run != ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct word runs that two fingerprints have in common, 0 to 1 (1 for equal ones)."""
    left, right = _leaves(a), _leaves(b)
    shared = 2 * F.size(F.array_intersect(left, right)) / (F.size(left) + F.size(right))
    return F.when(F.substring(a, 1, 32) == F.substring(b, 1, 32), 1.0).otherwise(F.coalesce(F.least(shared, F.lit(1.0)), F.lit(0.0)))


def changed_sections(a: Column, b: Column) -> Column:
    """Numbers, from 0, of the sections of b whose nodes a does not have: where an edit took place."""
    nodes = lambda fingerprint: F.transform(F.slice(F.split(fingerprint, r"\|"), 2, 1 << 30), lambda s: F.substring_index(s, "=", 1))
    known = nodes(a)
    numbered = F.transform(nodes(b), lambda node, i: F.when(~F.array_contains(known, node), i))
    return F.filter(numbered, lambda i: i.isNotNull())


def _neighbours(rows: DataFrame) -> DataFrame:
    """For each row of (id, n_chars): the id before it, in a circle, and half that row's length.

    Only ids and lengths are sorted. The window runs within each sorted
    partition; a table with one row per partition links their ends.
    """
    ordered = rows.orderBy("id").checkpoint().withColumn("part", F.spark_partition_id())
    before = ordered.withColumn("previous", F.lag(F.struct("id", "n_chars")).over(Window.partitionBy("part").orderBy("id")))
    ends = ordered.groupBy("part").agg(F.max_by(F.struct("id", "n_chars"), "id").alias("end"))
    turn = Window.partitionBy().orderBy("part")
    whole = turn.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = ends.select("part", F.coalesce(F.lag("end").over(turn), F.last("end").over(whole)).alias("end"))
    before = before.join(ends, "part").withColumn("previous", F.coalesce("previous", "end"))
    return before.select("id", F.col("previous.id").alias("previous"), F.floor(F.col("previous.n_chars") / 2).cast("int").alias("half"))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each document and an edited form of it, and say how alike they are.

    The edit replaces the last half of the characters by the beginning of the
    next document, by ascending id; the last document is followed by the first.
    Returns id_col, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next. Null texts count as empty. Ids must not repeat:
    of rows that share an id, the one with the greatest text is used; rows with
    a null id are left out.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).filter("id IS NOT NULL")
    lengths = texts.groupBy("id").agg(F.max(F.length("text")).alias("n_chars"))
    single = texts.repartition("id").groupBy("id").agg(F.max("text").alias("text"))
    known = with_fingerprint(single, "text", "fingerprint")
    beginnings = known.join(_neighbours(lengths), "id").select(
        F.col("previous").alias("id"),
        F.expr("substring(text, 1, half)").alias("beginning"),
        F.col("fingerprint").alias("next_fingerprint"),
    )
    both = known.join(beginnings, "id").withColumn("n_chars", F.length("text").cast("long"))
    edited = both.withColumn("edited", F.expr("concat(substring(text, 1, int(n_chars - floor(n_chars / 2))), beginning)"))
    edited = edited.withColumn("edited_sha256", F.sha2("edited", 256))
    return with_fingerprint(edited, "edited", "edited_fingerprint").select(
        F.col("id").alias(id_col),
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited forms."""
    return fingerprint_edits(spark.read.parquet(f"{sf_dir}/documents.parquet"))
