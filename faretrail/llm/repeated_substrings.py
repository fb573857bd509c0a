"""Removing long byte strings that occur more than once in a corpus.

A string of min_length bytes is repeated if, in the order of all suffixes, a
neighbour agrees with it for that many bytes: the longest match with an earlier
or a later position is then long enough. The suffixes are not sorted in one
place. Each start is dealt out by a content-defined anchor inside its string, so
that equal strings meet: neighbouring starts with one anchor form a block, keyed
by the bytes that all its strings share. Blocks that occur twice as a whole need
no text; only where blocks share a key and differ are the fingerprints of all
their strings counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import checkpoint_dir
from ..sources.lookups import lookup_join
from .word_hashes import mix, powers, text_chunks

ANCHOR_BYTES = 32
BLOCK_STARTS = 100
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODE = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE_BITS = np.uint64(28)


def _prefix(data: np.ndarray) -> np.ndarray:
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODE[data] * powers(_BASE, len(data)), out=total[1:])
    return total


def _span(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((total[end] - total[start]) * powers(_INVERSE, len(total))[start])


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of width values, from running minima within blocks of that width."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _blocks(min_length: int):
    """Cut each text into blocks of starts: key, start, n, core and full hash."""

    def cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        total = _prefix(data)
        at = np.arange(len(data) - ANCHOR_BYTES + 1)
        grams = _span(total, at, at + ANCHOR_BYTES)
        packed = (grams >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64)
        anchor = (_window_minimum(packed, min_length - ANCHOR_BYTES + 1) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        start = np.arange(len(anchor))
        row = np.searchsorted(offsets, start, side="right") - 1
        inside = start + min_length <= offsets[row + 1]
        start, anchor, row = start[inside], anchor[inside], row[inside]
        part = (anchor - start) // BLOCK_STARTS
        new = np.ones(len(start), dtype=bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1]) | (row[1:] != row[:-1])
        first = np.flatnonzero(new)
        n = np.diff(np.append(first, len(start)))
        start, anchor, row, part = start[first], anchor[first], row[first], part[first]
        low = anchor - part * BLOCK_STARTS
        core = _span(total, low, low - BLOCK_STARTS + 1 + min_length) + part.astype(np.uint64)
        full = _span(total, start, start + n - 1 + min_length) ^ mix(((anchor - start) * 4096 + n).astype(np.uint64))
        return row, start - offsets[row], n, core, full

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, data, offsets in text_chunks(batch.column("text")):
                if len(data) < min_length:
                    continue
                row, start, n, core, full = cut(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("key").take(pa.array(row + low)),
                        pa.array(start.astype(np.int32)),
                        pa.array(n.astype(np.int32)),
                        pa.array(core.view(np.int64)),
                        pa.array(full.view(np.int64)),
                    ],
                    names=["key", "start", "n", "core", "full"],
                )

    return run


def _start_prints(min_length: int):
    """A fingerprint of the min_length bytes at each start of each block; holds a few blocks at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 2000):
                rows = batch.slice(low, 2000)
                data = np.frombuffer(b"".join(rows.column("text").to_pylist()), dtype=np.uint8)
                n = rows.column("n").to_numpy()
                begin = np.concatenate(([0], np.cumsum(n + min_length - 1)[:-1])).astype(np.int64)
                block = np.repeat(np.arange(len(n)), n)
                offset = np.arange(len(block)) - np.repeat(np.cumsum(n) - n, n)
                start = begin[block] + offset
                prints = _span(_prefix(data), start, start + min_length)
                of = pa.array(block)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("core").take(of), rows.column("full").take(of), pa.array(offset.astype(np.int32)), pa.array(prints.view(np.int64))],
                    names=["core", "full", "at", "print"],
                )

    return run


def _repeated_ranges(starts: DataFrame) -> DataFrame:
    """core, full, low, high: the unbroken ranges of starts in each block whose strings occur at another start.

    Equal strings have equal cores. They are counted before they are dealt out, so
    no task has to hold the blocks of one core.
    """
    repeated = starts.groupBy("core", "print").count().filter("count > 1").drop("count")
    blocks = starts.join(repeated, ["core", "print"]).groupBy("core", "full").agg(F.sort_array(F.collect_list("at")).alias("ats"))
    lows = F.filter("ats", lambda at, i: (i == 0) | (F.get("ats", i - 1) != at - 1))
    highs = F.filter("ats", lambda at, i: F.coalesce(F.get("ats", i + 1) != at + 1, F.lit(True)))
    return blocks.select("core", "full", F.inline(F.arrays_zip(lows.alias("low"), highs.alias("high"))).alias("low", "high"))


def _removal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for value, spans in zip(batch.column("text"), batch.column("spans")):
            data = value.as_py() or b""
            kept, done, removed, runs = [], 0, 0, 0
            for span in sorted(spans.as_py() or (), key=lambda s: s["low"]):
                if span["low"] > done or runs == 0:
                    kept.append(data[done : span["low"]])
                    runs, removed, done = runs + 1, removed + span["high"] - span["low"], span["high"]
                elif span["high"] > done:
                    removed, done = removed + span["high"] - done, span["high"]
            kept.append(data[done:])
            out.append((len(data), removed, runs, b"".join(kept)))
        sizes, removed, runs, kept = zip(*out) if out else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)),
                pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                pa.array(kept, pa.binary()),
            ],
            names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 400) -> DataFrame:
    """Remove every byte covered by a string of min_length bytes that also starts anywhere else.

    All copies go, overlaps and copies within one text included; strings are
    judged on the input and never cross texts. Returns id_col, n_bytes,
    n_removed, n_spans (maximal removed runs), kept_sha256 and kept, the
    remaining bytes. Null texts count as empty; repeated rows are copies of
    each other. min_length must exceed 132.
    """
    checkpoint_dir(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(
        F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text")
    )
    blocks = texts.select("key", "text").mapInArrow(_blocks(min_length), "key long, start int, n int, core long, full long")
    shared = blocks.groupBy("core").agg(F.count(F.lit(1)).alias("copies"), (F.min("full") == F.max("full")).alias("alike")).filter("copies > 1")
    found = blocks.join(shared.drop("copies"), "core").checkpoint()

    differing = found.filter("NOT alike").groupBy("core", "full").agg(F.min(F.struct("key", "start", "n")).alias("at"), F.count(F.lit(1)).alias("copies"))
    differing = differing.checkpoint()
    holders = lookup_join(texts.select("key", "text"), differing.select("at.key").distinct(), "key", "left_semi")
    pieces = differing.select("core", "full", "at.*").join(holders.dropDuplicates(["key"]), "key")
    pieces = pieces.select("core", "full", "n", F.expr(f"substring(text, start + 1, n + {min_length - 1})").alias("text"))
    partly = _repeated_ranges(pieces.mapInArrow(_start_prints(min_length), "core long, full long, at int, print long"))
    ranges = partly.union(differing.filter("copies > 1").select("core", "full", F.lit(0).alias("low"), (F.col("at.n") - 1).alias("high")))
    spans = (
        found.filter("NOT alike")
        .join(ranges, ["core", "full"])
        .select("key", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high") + min_length).alias("high"))
        .union(found.filter("alike").select("key", F.col("start").alias("low"), (F.col("start") + F.col("n") - 1 + min_length).alias("high")))
    )
    spans = spans.groupBy("key").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    out = texts.join(spans, "key", "left").select("id", "text", "spans")
    return out.mapInArrow(
        _removal, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    ).withColumnRenamed("id", id_col)


def documents_without_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document, as sizes and a digest, without strings of 400 bytes that occur twice."""
    return remove_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("kept")
