"""Fill-in-the-middle examples: a text is cut into prefix, middle and suffix, and the middle moves to the end.

Cuts are given in code points, texts are stored as bytes. A rolling hash cuts
the bytes into chunks where their content says so, and a chunk that many texts
share is summarised once: its code points, whether it holds a marker, and the
bytes at its ends, where a marker may cross into the next chunk. The counts of
a text's chunks add up to its length and lead to the chunk that holds each cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .word_hashes import text_chunks

MARKERS = ("<P>", "<S>", "<M>")
SHORTEST, LONGEST = 256, 1 << 16
MAX_CACHED_BYTES = 64 << 20
_CUT_MASK = np.uint64(((1 << 10) - 1) << 50)
_BYTE_CODE = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass(frozen=True)
class ChunkSummary:
    chars: int
    marked: bool
    head: bytes
    tail: bytes


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Places after which the hash of the last 16 bytes asks for a cut."""
    rolled = _BYTE_CODE[data]
    for span in (1, 2, 4, 8):
        shifted = rolled[:-span] << np.uint64(3 * span)
        rolled = rolled.copy()
        rolled[span:] += shifted
    return np.flatnonzero((rolled & _CUT_MASK) == 0) + 1


class ChunkCache:
    """Summaries of chunks by their whole content; emptied when the contents exceed max_bytes."""

    def __init__(self, markers: tuple[str, ...] = MARKERS, max_bytes: int = MAX_CACHED_BYTES):
        self.markers = [m.encode() for m in markers]
        self.reach = max(map(len, self.markers)) - 1
        self.max_bytes, self.held = max_bytes, 0
        self.known: dict[bytes, ChunkSummary] = {}

    def summary(self, chunk: bytes) -> ChunkSummary:
        found = self.known.get(chunk)
        if found is None:
            found = ChunkSummary(
                int(np.count_nonzero(_starts(chunk))), any(m in chunk for m in self.markers), chunk[: self.reach], chunk[-self.reach :]
            )
            if self.held + len(chunk) > self.max_bytes:
                self.known, self.held = {}, 0
            self.known[chunk] = found
            self.held += len(chunk)
        return found

    def marked(self, summaries: list[ChunkSummary]) -> bool:
        """Whether a marker lies in a chunk or across the end of one. Only the last chunk may be shorter than a marker."""
        return any(s.marked for s in summaries) or any(
            m in left.tail + right.head for left, right in zip(summaries, summaries[1:]) for m in self.markers
        )


def _starts(raw: bytes) -> np.ndarray:
    """Marks the bytes that begin a code point."""
    return (np.frombuffer(raw, dtype=np.uint8) & 0xC0) != 0x80


def split_text(raw: bytes, ends: np.ndarray) -> list[bytes]:
    """The chunks of a text, of SHORTEST to LONGEST bytes but for the last, given the places that ask for a cut."""
    chunks, start = [], 0
    for end in ends.tolist():
        while end - start > LONGEST:
            chunks.append(raw[start : start + LONGEST])
            start += LONGEST
        if end - start >= SHORTEST:
            chunks.append(raw[start:end])
            start = end
    while len(raw) - start > LONGEST:
        chunks.append(raw[start : start + LONGEST])
        start += LONGEST
    if start < len(raw):
        chunks.append(raw[start:])
    return chunks


def byte_place(chunks: list[bytes], summaries: list[ChunkSummary], chars: int) -> int:
    """The byte at which the first chars code points end."""
    place = 0
    for chunk, summary in zip(chunks, summaries):
        if chars < summary.chars:
            return place + int(np.flatnonzero(_starts(chunk))[chars])
        chars -= summary.chars
        place += len(chunk)
    return place


def _rearrange(markers: tuple[str, str, str], plain_percent: int, suffix_first_percent: int):
    before, after, between = (m.encode() for m in markers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache(markers)
        for batch in batches:
            draws = np.array([batch.column(f"draw{i}").to_numpy(zero_copy_only=False) for i in range(1, 5)]).T.tolist()
            for low, high, data, offsets in text_chunks(batch.column("text")):
                places, raw = chunk_ends(data), data.tobytes()
                bounds = np.searchsorted(places, offsets, side="right").tolist()
                offsets = offsets.tolist()
                rows = []
                for i, (one, two, three, four) in enumerate(draws[low:high]):
                    text = raw[offsets[i] : offsets[i + 1]]
                    chunks = split_text(text, places[bounds[i] : bounds[i + 1]] - offsets[i])
                    summaries = [cache.summary(chunk) for chunk in chunks]
                    n = sum(s.chars for s in summaries)
                    if not text or three % 100 >= 100 - plain_percent or cache.marked(summaries):
                        rows.append((n, "plain", None, None, text))
                        continue
                    first, second = sorted((one % (n + 1), two % (n + 1)))
                    cut, end = (byte_place(chunks, summaries, at) for at in (first, second))
                    prefix, middle, suffix = text[:cut], text[cut:end], text[end:]
                    if four % 100 < suffix_first_percent:
                        row = "spm", first, second - first, b"".join((after, suffix, before, prefix, between, middle))
                    else:
                        row = "psm", first, second - first, b"".join((before, prefix, after, suffix, between, middle))
                    rows.append((n, *row))
                columns = list(zip(*rows))
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.large_binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(low, high - low), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                    names=["id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    return run


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    markers: tuple[str, str, str] = MARKERS,
) -> DataFrame:
    """Turn each text into a fill-in-the-middle example: id_col, n, form, prefix_chars, middle_chars, output.

    Two cuts are drawn from a hash of the seed and the id, so reruns and other
    partitionings agree. The form is psm (prefix, suffix, middle), spm (suffix
    first) or plain: the text as it is, with null lengths. Plain are the given
    percentage, empty and null texts, and texts that hold a marker themselves,
    so that restore_text always finds the original. markers go before the
    prefix, the suffix and the middle; none may begin as another one ends.
    One row per input row; n counts code points; a null id draws as an empty
    one. Other columns are ignored.
    """
    if any(a.endswith(b[:k]) for a in markers for b in markers for k in range(1, len(b) + (a != b))):
        raise ValueError("no marker may begin as a marker ends")
    kind = docs.schema[id_col].dataType.simpleString()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i + 1}") for i in range(4)]
    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *draws).mapInArrow(
        _rearrange(markers, plain_percent, suffix_first_percent),
        f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output binary",
    )
    return out.select(F.col("id").alias(id_col), "n", "form", "prefix_chars", "middle_chars", F.col("output").cast("string").alias("output"))


def restore_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The original text of an example, from its output and form alone."""
    parts = F.split(output, "|".join(map(re.escape, markers)))
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)


def middle_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents as digests, with the digest of the text restored from each."""
    made = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    restored = restore_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    )
