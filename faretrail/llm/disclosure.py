"""Removes personal data from documents, and the words that would give it away.

E-mail and network addresses, card and phone numbers are found by their form.
Other words can reveal them too: a name that stands beside one address wherever
it occurs says as much as the address. How much a word t reveals of a found
entity e is estimated from the whole corpus: their pointwise mutual information,
log p(e, t) / (p(e) p(t)), as a share of the information in e itself, -log p(e),
all in documents. In documents that hold e, words above one threshold are
replaced by their class and those above a higher one are removed.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import checkpoint_dir
from ..sources.lookups import lookup_join

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
NEAR_CHARS, NEAR_WORDS, SHORTEST_TERM = 200, 8, 3
CHUNK_ROWS = 256

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++").match
# Every address and number lies within one such stretch.
_NUMERIC = re.compile(r"[+0-9][ ().0-9-]{6,}+").finditer
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++").finditer
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++").finditer
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").match
_WORD = re.compile(r"[^\W_]+").finditer
_NO_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[str, int, int]


def email_spans(text: str) -> Iterator[Span]:
    """Each @ with the longest name before it and the longest domain behind it, from left to right."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _is_ip(text: str) -> bool:
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in text.split(".")))


def _is_card(text: str) -> bool:
    digits = [int(d) for d in reversed(text) if d not in " -"] if len(text) < 40 else []
    return 13 <= len(digits) <= 19 and sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def find_entities(text: str) -> list[Span]:
    """Kind, start and end (in characters, exclusive) of all addresses and numbers, by kind, then start."""
    ips, cards, phones = [], [], []
    for stretch in _NUMERIC(text):
        low, high = stretch.span()
        ips += [("ip", *m.span()) for m in _IP(text, low, high) if _is_ip(m[0])]
        cards += [("card", *m.span()) for m in _CARD(text, low, high) if _is_card(m[0])]
        phone = _PHONE(text, low, high)
        if phone and 9 <= sum(map(str.isdigit, phone[0])) <= 15:
            phones.append(("phone", *phone.span()))
    return [*email_spans(text), *ips, *cards, *phones]


def entity_key(kind: str, value: str) -> bytes:
    """One key for all ways to write an entity."""
    plain = value.lower() if kind == "email" else value if kind == "ip" else _NO_DIGIT.sub("", value)
    return hashlib.blake2b(f"{kind}:{plain}".encode(), digest_size=16).digest()


class Covered:
    """Tells whether a place lies within one of the spans."""

    def __init__(self, spans: list[Span]):
        self.starts, self.ends = [], []
        for start, end in sorted(span[1:] for span in spans):
            self.starts.append(start)
            self.ends.append(max(end, self.ends[-1] if self.ends else 0))

    def __contains__(self, at: int) -> bool:
        i = bisect_right(self.starts, at) - 1
        return i >= 0 and at < self.ends[i]


def words_beside(text: str, start: int, end: int, covered: Covered) -> list[str]:
    """The distinct whole words, in lower case, just before and behind a span, but for those in spans."""
    low, high = max(0, start - NEAR_CHARS), min(len(text), end + NEAR_CHARS)
    before = [m for m in _WORD(text, low, start) if m.start() > low or low == 0][-NEAR_WORDS:]
    behind = [m for m in _WORD(text, end, high) if m.end() < high or high == len(text)][:NEAR_WORDS]
    return sorted({m[0].lower() for m in before + behind if len(m[0]) >= SHORTEST_TERM and m.start() not in covered})


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [(value.as_py() or b"").decode("utf-8", "replace") for value in batch.column("text").cast(pa.binary())]


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, entities, beside = [], [], []
        for row, text in enumerate(_texts(batch)):
            spans = find_entities(text)
            covered = Covered(spans)
            for kind, start, end in spans:
                rows.append(row)
                entities.append(entity_key(kind, text[start:end]))
                beside.append(words_beside(text, start, end, covered))
        ids = batch.column("id").take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([ids, pa.array(entities, pa.binary()), pa.array(beside, pa.list_(pa.string()))], names=["id", "entity", "terms"])


def revealing_terms(mentions: DataFrame, texts: DataFrame, threshold: float, support: int) -> DataFrame:
    """entity, term and disclosure, from threshold to 1, for words beside an entity in support different surroundings or more.

    Copies of a passage are one surrounding, so a word is not taken for
    evidence only because its document was copied.
    """
    n = F.lit(float(max(1, texts.count())))
    holders = mentions.groupBy("entity").agg(F.countDistinct(F.struct("id")).alias("with_entity"))
    beside = mentions.select("id", "entity", F.xxhash64("terms").alias("place"), F.explode("terms").alias("term"))
    pairs = beside.groupBy("entity", "term").agg(F.countDistinct("place").alias("places"), F.countDistinct(F.struct("id")).alias("with_both"))
    pairs = pairs.filter(F.col("places") >= support).checkpoint()
    words = texts.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("term"))
    carriers = words.groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    information = F.log(n / F.col("with_entity"))
    shared = F.log(F.col("with_both") * n / (F.col("with_entity") * F.greatest("with_term", "with_both")))
    return (
        pairs.join(carriers, "term")
        .join(holders, "entity")
        .select("entity", "term", F.when(information > 0, shared / information).alias("disclosure"))
        .filter(F.col("disclosure") >= threshold)
    )


def _class_of(word: str) -> str:
    return "[number]" if word.isdigit() else "[name]" if word[0].isupper() else "[word]"


def clean_text(text: str, spans: list[Span], removed: set[str]) -> str:
    """The text with every span replaced by its kind or class; of overlapping spans the first counts. Removed words leave nothing."""
    parts, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= done:
            word = text[start:end]
            parts += [text[done:start], f"[{kind}]" if kind != TERM else "" if word.lower() in removed else _class_of(word)]
        done = max(done, end)
    return "".join(parts) + text[done:]


def _clean(remove_at: float):
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, len(whole), CHUNK_ROWS):
                batch = whole.slice(low, CHUNK_ROWS)
                found, cleaned = [], []
                for text, terms in zip(_texts(batch), batch.column("terms").to_pylist()):
                    spans = find_entities(text)
                    known = {t["term"]: t["disclosure"] for t in terms or ()}
                    if known:
                        covered = Covered(spans)
                        spans += [(TERM, *m.span()) for m in _WORD(text) if m[0].lower() in known and m.start() not in covered]
                    found.append([dict(zip(("kind", "start", "end"), span)) for span in spans])
                    cleaned.append(clean_text(text, spans, {term for term, share in known.items() if share >= remove_at}))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, span_type), pa.array(cleaned, pa.string())], names=["id", "spans", "clean_text"])

    return run


def remove_private_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", generalise_at: float = 0.8, remove_at: float = 0.95, support: int = 3
) -> DataFrame:
    """Clean texts of personal data: id_col, spans (kind, start, end in characters) and clean_text.

    Kinds are email, ip, card, phone and, for words that reveal one of these in
    the document, term; spans are in this order, then by start. A word counts
    as revealing from a disclosure of generalise_at, and goes without a trace
    from remove_at. It needs support different surroundings as evidence. One row
    per input row; null texts count as empty, bad UTF-8 as replacement
    characters. Rows that share an id share their revealing words. Documents
    without such data come out as they are. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    mentions = texts.mapInArrow(_mentions, f"id {kind}, entity binary, terms array<string>").checkpoint()
    revealing = revealing_terms(mentions, texts, generalise_at, support).checkpoint()
    of_document = (
        lookup_join(mentions.select("id", "entity").distinct(), revealing, "entity", "inner")
        .groupBy("id", "term")
        .agg(F.max("disclosure").alias("disclosure"))
        .groupBy("id")
        .agg(F.collect_list(F.struct("term", "disclosure")).alias("terms"))
    )
    with_terms = lookup_join(texts, of_document.checkpoint(), "id", "left", max_broadcast_rows=100_000)
    out = with_terms.select("id", "text", "terms").mapInArrow(
        _clean(remove_at), f"id {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>, clean_text string"
    )
    return out.withColumnRenamed("id", id_col)


def private_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of all documents: counts by kind, the digest of the spans found by form, and all spans."""
    found = remove_private_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number_of(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_form = F.filter("spans", lambda s: s["kind"] != TERM)
    return found.select("doc_id", *map(number_of, KINDS), F.sha2(listed(by_form), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
