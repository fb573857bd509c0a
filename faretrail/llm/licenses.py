"""Licence notices in documents, by ordered signature rules.

Rules are patterns over the words of a text. A text is matched only against the
rules whose keyword it holds. Where detections overlap, one that lies inside
another gives way to it; of two equal stretches the rule of higher priority wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases that always count, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# label, name in words as a pattern, keyword, versions.
FAMILIES = (
    ("gpl", "(?:gnu )?(?:general public licen[cs]e|gpl)", ("public", "gpl"), ("1", "2", "3")),
    ("lgpl", "(?:gnu )?(?:(?:lesser|library) general public licen[cs]e|lgpl)", ("public", "lgpl"), ("2", "2.1", "3")),
    ("agpl", "(?:gnu )?(?:affero general public licen[cs]e|agpl)", ("affero", "agpl"), ("1", "3")),
    ("gfdl", "(?:gnu )?free documentation licen[cs]e", ("documentation",), ("1.1", "1.2", "1.3")),
    ("apache", "apache(?: software)?", ("apache",), ("1.0", "1.1", "2.0")),
    ("mpl", "(?:mozilla public|mpl)", ("mozilla", "mpl"), ("1.0", "1.1", "2.0")),
    ("epl", "(?:eclipse public|epl)", ("eclipse", "epl"), ("1.0", "2.0")),
    ("eupl", "(?:european union public|eupl)", ("european", "eupl"), ("1.0", "1.1", "1.2")),
    ("cddl", "(?:common development and distribution|cddl)", ("distribution", "cddl"), ("1.0", "1.1")),
    ("artistic", "artistic", ("artistic",), ("1.0", "2.0")),
    ("bsl", "(?:boost software|bsl)", ("boost", "bsl"), ("1.0",)),
    ("osl", "(?:open software licen[cs]e|osl)", ("software", "osl"), ("1.0", "2.0", "2.1", "3.0")),
    ("afl", "(?:academic free licen[cs]e|afl)", ("academic", "afl"), ("1.2", "2.0", "2.1", "3.0")),
    ("cecill", "cecill", ("cecill",), ("1.0", "1.1", "2.0", "2.1")),
    ("ofl", "(?:sil open font|ofl)", ("font", "ofl"), ("1.0", "1.1")),
    ("odbl", "(?:open database|odbl)", ("database", "odbl"), ("1.0",)),
)
CC_PARTS = {
    "by": "(?:by|attribution)",
    "by-sa": "(?:by sa|attribution share ?alike)",
    "by-nd": "(?:by nd|attribution no ?deriv(?:ative)?s?)",
    "by-nc": "(?:by nc|attribution non ?commercial)",
    "by-nc-sa": "(?:by nc sa|attribution non ?commercial share ?alike)",
    "by-nc-nd": "(?:by nc nd|attribution non ?commercial no ?deriv(?:ative)?s?)",
}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
# label, pattern, keyword: notices without versions.
NOTICES = (
    ("mit", "mit licen[cs]e", "mit"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby"),
    ("isc", "isc licen[cs]e", "isc"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "distribute"),
    ("zlib", "zlib licen[cs]e", "zlib"),
    ("wtfpl", "do what the fuck you want to public licen[cs]e", "public"),
    ("unlicense", "the unlicense", "unlicense"),
    ("public-domain", "(?:in|into|dedicated to) the public domain", "domain"),
    ("cc0", "cc0(?: 1 0)?(?: universal)?", "cc0"),
    ("bsd", "bsd(?: style)? licen[cs]e", "bsd"),
    ("bsd-2-clause", "(?:2|two) clause bsd(?: licen[cs]e)?", "bsd"),
    ("bsd-3-clause", "(?:(?:3|three) clause|new|modified|revised) bsd(?: licen[cs]e)?", "bsd"),
    ("bsd-2-clause", "redistribution and use in source and binary forms", "redistribution"),
    ("bsd-3-clause", "neither the name of .{1,500}? may be used to endorse or promote products", "endorse"),
    ("proprietary", "may not be (?:copied|reproduced) or redistributed", "redistributed"),
    ("proprietary", "unauthori[sz]ed (?:copying|reproduction|distribution)", "copying"),
    ("copyright", "copyright (?:c )?(?:19|20)[0-9]{2}", "copyright"),
)


@dataclass(frozen=True)
class Rule:
    """priority: lower numbers win; certainty: 0 to 1; base rules are never suppressed."""

    label: str
    pattern: str
    keyword: str
    priority: int
    certainty: float
    base: bool = False


def signature_rules() -> list[Rule]:
    """All rules: the phrases, each family by version and wording, and single notices."""
    rules = [Rule(label, phrase, phrase.split()[-1], 0, 0.5, True) for phrase, label in PHRASES.items()]
    wordings = (
        (10, 1.0, "{name}(?: licen[cs]e)?(?: as published by the free software foundation)?(?: either)? (?:version|v) ?{version}(?: or(?: any)? later)?"),
        (20, 0.9, "{name}(?: licen[cs]e)? {version}"),
    )
    for family, name, keywords, versions in FAMILIES:
        for keyword in keywords:
            rules.append(Rule(family, rf"{name}(?: licen[cs]e)?", keyword, 40, 0.6))
            for version in versions:
                words = version.replace(".0", "(?: 0)?").replace(".", " ")
                label = f"{family}-{version}" if "." in version else f"{family}-{version}.0"
                rules += [Rule(label, text.format(name=name, version=words), keyword, rank, sure) for rank, sure, text in wordings]
    for parts, name in CC_PARTS.items():
        for opening, keyword in (("cc", "cc"), ("creative commons", "commons")):
            rules.append(Rule(f"cc-{parts}", f"{opening} {name}", keyword, 30, 0.8))
            for version in CC_VERSIONS:
                words = version.replace(".", " ")
                rules.append(Rule(f"cc-{parts}-{version}", f"{opening} {name}(?: international| unported)?(?: licen[cs]e)? {words}", keyword, 10, 1.0))
    return rules + [Rule(label, pattern, keyword, 25, 0.8) for label, pattern, keyword in NOTICES]


WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _matches(words: Column, pattern: Column) -> Column:
    """For every match the words between it and the one before, and its own words but one.

    words has one space before and after each word.
    """
    bounded = F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )"))
    found = F.regexp_extract_all(words, bounded, F.lit(0))
    between = F.transform(F.slice(F.split(words, bounded, -1), 1, F.size(found)), _spaces)
    return F.arrays_zip(between.alias("gap"), F.transform(found, _spaces).alias("more"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """Licence notices of each document.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. Returns id_col, n_words, n_base (places of the base phrases),
    first_word and last_word (where the first and last of them start, else
    null), base_labels, labels (with those of all rules) and score, the
    certainty of the surest detection. Null texts count as empty. Rows equal in
    id and text get equal results.
    """
    spark = docs.sparkSession
    rules = signature_rules() if rules is None else rules
    table = F.broadcast(spark.createDataFrame([(r.label, r.pattern, r.keyword, r.priority, r.certainty, r.base) for r in rules], "label string, pattern string, keyword string, priority int, certainty double, base boolean"))
    keywords = sorted({r.keyword for r in rules})
    key = F.xxhash64(id_col, text_col)
    text = F.coalesce(text_col, F.lit(""))
    gate = rf"(?i)(?<![a-z0-9\x80-\x{{10FFFF}}])(?:{'|'.join(keywords)})(?![a-z0-9\x80-\x{{10FFFF}}])"
    plain = F.regexp_replace(F.translate(text, UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    gated = docs.filter(text.rlike(gate)).select(key.alias("key"), F.concat(F.lit(" "), F.trim(plain), F.lit(" ")).alias("words")).distinct()
    held = F.filter(F.array(*map(F.lit, keywords)), lambda k: F.contains("words", F.concat(F.lit(" "), k, F.lit(" "))))
    hits = (
        gated.select("key", "words", F.explode(held).alias("keyword"))
        .join(table, "keyword")
        .select("key", "keyword", "pattern", "label", "priority", "certainty", "base", F.posexplode(_matches(F.col("words"), F.col("pattern"))).alias("turn", "at"))
        .repartition("key")
    )
    so_far = Window.partitionBy("key", "keyword", "pattern").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.sum(F.col("at.gap") + F.col("at.more")).over(so_far) - 1
    hits = hits.select("key", "label", "priority", "certainty", "base", (last - F.col("at.more")).alias("start"), (last + 1).alias("end"))
    order = Window.partitionBy("key").orderBy("start", F.desc("end"), "priority", "label")
    covered = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    hits = hits.withColumn("keep", F.col("base") | F.coalesce(F.col("end") > covered, F.lit(True)))
    joined = lambda condition: F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ",")
    found = hits.groupBy("key").agg(
        F.count_if("base").alias("n_base"),
        F.min(F.when(F.col("base"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("base"), F.col("start"))).alias("last_word"),
        joined(F.col("base")).alias("base_labels"),
        joined(F.col("keep")).alias("labels"),
        F.max("certainty").alias("score"),
    )
    counted = docs.select(F.col(id_col), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"), key.alias("key"))
    defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return counted.join(found, "key", "left").fillna(defaults).select(
        id_col, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
