"""Byte-level byte-pair encoding and decoding of whole documents.

Texts are split by a pattern into words, and the distinct words of a chunk of
documents are encoded together: their bytes are folded by the vocabulary's
ranked merges, lowest rank first. Decoding joins the byte strings of the ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# For texts of these characters the standard library's character classes agree with the pattern's.
_PLAIN = re.compile(r"[\t-\r -~À-ÖØ-öø-ɏ¿¡«»–—‘’“”…]*").fullmatch
_PLAIN_SPLIT = re.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+""").findall
MAX_KEPT = 300_000
CHUNK_CHARS = 1_000_000
LONG = 48
NONE = 1 << 40
GONE = -1


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by byte string, from a file of lines 'base64 rank'."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


class BytePairEncoder:
    """Encodes texts to ids and back. The last MAX_KEPT distinct words at most are remembered."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.ranks, self.pattern = ranks, pattern
        self.pieces = {rank: piece for piece, rank in ranks.items()}
        self.find = regex.compile(pattern).findall
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {}
        for piece, rank in ranks.items():
            for cut in range(1, len(piece)):
                left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.merges = pairs
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], dtype=np.int64)
        self.ids: dict[str, str] = {}
        self.decoded: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        return _PLAIN_SPLIT(text) if self.pattern == SPLIT and _PLAIN(text) else self.find(text)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges into, or NONE."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], NONE)

    def merge_equally_long(self, words: list[bytes]) -> list[list[int]]:
        """Ids of words of one length: each round merges the lowest-ranked pair of every word, the first of equals."""
        out: list[list[int]] = [[]] * len(words)
        which = np.arange(len(words))
        ids = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)].reshape(len(words), -1)
        ranks = self._rank(ids[:, :-1], ids[:, 1:])
        while ranks.shape[1] and len(which):
            best = ranks.argmin(axis=1)
            low = ranks[np.arange(len(which)), best]
            more = low < NONE
            for i, row in zip(which[~more].tolist(), ids[~more].tolist()):
                out[i] = row
            which, ids, ranks, best, low = which[more], ids[more], ranks[more], best[more], low[more]
            ids[np.arange(len(which)), best] = low
            columns = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > best[:, None]), axis=1)
            ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= best[:, None]), axis=1)
            for side in (best - 1, best):
                inner = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
                at = side[inner]
                ranks[inner, at] = self._rank(ids[inner, at], ids[inner, at + 1])
        for i, row in zip(which.tolist(), ids.tolist()):
            out[i] = row
        return out

    def merge_long(self, word: bytes) -> list[int]:
        """Ids of one long word. A heap holds the pairs that can be merged, and each part knows its neighbours."""
        merged = self.merges.get
        ids = self.byte_ids[np.frombuffer(word, dtype=np.uint8)].tolist()
        n = len(ids)
        before, behind = list(range(-1, n - 1)), list(range(1, n + 1))
        pairs = [(merged(left << 32 | right), i) for i, (left, right) in enumerate(zip(ids, ids[1:]))]
        heap = [pair for pair in pairs if pair[0] is not None]
        heapify(heap)
        while heap:
            rank, i = heappop(heap)
            j = behind[i]
            if j >= n or merged(ids[i] << 32 | ids[j]) != rank:
                continue
            ids[i], ids[j] = rank, GONE
            behind[i] = j = behind[j]
            if j < n:
                before[j] = i
                if (found := merged(rank << 32 | ids[j])) is not None:
                    heappush(heap, (found, i))
            h = before[i]
            if h >= 0 and (found := merged(ids[h] << 32 | rank)) is not None:
                heappush(heap, (found, h))
        return [i for i in ids if i != GONE]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))

    def learn(self, words: set[str]) -> None:
        """Encode words and remember their ids, in decimal, and what these decode to."""
        by_length = defaultdict(list)
        for word in words:
            by_length[len(raw := word.encode())].append((word, raw))
        for length, group in by_length.items():
            raw = [r for _, r in group]
            found = self.merge_equally_long(raw) if length <= LONG else map(self.merge_long, raw)
            for (word, _), ids in zip(group, found):
                self.ids[word] = " ".join(map(str, ids))
                self.decoded[word] = self.decode(ids)

    def encode(self, texts: list[str]) -> Iterator[tuple[str, bytes]]:
        """For each text its ids in decimal, joined by a space, and the bytes that they decode to."""
        split = [self.split(text) for text in texts]
        words = set().union(*split)
        if len(self.ids) + len(words) > MAX_KEPT:
            self.ids, self.decoded = {}, {}
        self.learn({word for word in words if word not in self.ids})
        for row in split:
            yield " ".join(map(self.ids.__getitem__, row)), b"".join(map(self.decoded.__getitem__, row))


def text_lists(column: pa.Array) -> Iterator[list[str]]:
    """The texts of a column in lists of about CHUNK_CHARS characters; null is empty, bad UTF-8 replaced."""
    chunk, chars = [], 0
    for value in column.cast(pa.binary()):
        chunk.append((value.as_py() or b"").decode("utf-8", "replace"))
        chars += len(chunk[-1])
        if chars >= CHUNK_CHARS:
            yield chunk
            chunk, chars = [], 0
    yield chunk


def _run(shared, digests: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            done = 0
            for chunk in text_lists(batch.column("text")):
                counts, ids, decoded = [], [], []
                for joined, raw in encoder.encode(chunk):
                    counts.append(joined.count(" ") + bool(joined))
                    ids.append(hashlib.sha256(joined.encode()).hexdigest() if digests else [int(i) for i in joined.split()])
                    decoded.append(hashlib.sha256(raw).hexdigest() if digests else raw.decode("utf-8", "replace"))
                kind = pa.string() if digests else pa.list_(pa.int32())
                id_column = batch.column("id").slice(done, len(chunk))
                yield pa.RecordBatch.from_arrays(
                    [id_column, pa.array(counts, pa.int64()), pa.array(ids, kind), pa.array(decoded, pa.string())],
                    names=["id", "n_tokens", "ids", "decoded"],
                )
                done += len(chunk)

    return run


def encode_documents(
    docs: DataFrame,
    ranks_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    pattern: str = SPLIT,
    digests: bool = False,
) -> DataFrame:
    """Encode each document and decode its ids again: id_col, n_tokens, token_ids, decoded_text.

    With digests, the last two are ids_sha256 (of the decimal ids joined by one
    space) and decoded_sha256 (of the decoded bytes), in lowercase hex. One row
    per input row, in any order; null texts count as empty, and bytes that are
    not UTF-8 as replacement characters. Special tokens are ordinary text. The
    rank file is read on the driver and must be the vocabulary of one tokenizer.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(BytePairEncoder(read_ranks(ranks_path), pattern))
    kinds = "ids string, decoded string" if digests else "ids array<int>, decoded string"
    names = ("ids_sha256", "decoded_sha256") if digests else ("token_ids", "decoded_text")
    kind = docs.schema[id_col].dataType.simpleString()
    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _run(encoder, digests), f"id {kind}, n_tokens long, {kinds}"
    )
    return out.toDF(id_col, "n_tokens", *names)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of all documents."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, digests=True)
