"""A prefix tree over conversations: which openings they share, and what training on each once would save.

Every turn is encoded as a code of fixed length, so a conversation is one
short string of bytes, and equal conversations are one. The strings are dealt
by range and cut into blocks of neighbours. Each block becomes a ternary search
tree: the turns that may follow one another hang in a binary tree, which stays
balanced because the middle string of a sorted range goes in first. One pass
from the last node made to the first, without recursion, adds up members,
leaves and savings. Only the nodes along a block's two outermost strings can
have more members in other blocks; their open sums go on as new strings, far
fewer than before, until one block holds all that are left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from math import ceil, inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import checkpoint_dir
from ..sources.lookups import lookup_join

CODE_BYTES, LENGTH_BYTES = 16, 4
TURN_BYTES = CODE_BYTES + LENGTH_BYTES
BLOCK_PATHS, BLOCK_BYTES = 20_000, 32 << 20
NOBODY = (1 << 63) - 1

# What hangs at each node of an open string: conversations, the smallest of them, the smallest
# that ends there, complete children, leaves and savings below these.
SUMS = ("members", "least", "ending", "children", "leaves", "saved")
NOTHING = (0, NOBODY, NOBODY, 0, 0, 0)
COUNTS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ending_conv_id")
KEYS = ("node_key", "parent_key")


class SearchTree:
    """A ternary search tree of turn strings, with what hangs at every node. Node 0 is the root, without a turn."""

    def __init__(self, codes: dict[bytes, int]):
        self.codes = codes
        self.turn, self.chars, self.parent, self.depth = [-1], [0], [-1], [0]
        self.low, self.high, self.first = [0], [0], [0]
        self.members, self.least, self.ending, self.children, self.leaves, self.saved = self.sums = [[none] for none in NOTHING]

    def _grow(self, turn: int, chars: int, parent: int) -> int:
        made = (turn, chars, parent, self.depth[parent] + 1, 0, 0, 0, *NOTHING)
        for column, value in zip((self.turn, self.chars, self.parent, self.depth, self.low, self.high, self.first, *self.sums), made):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, path: bytes) -> list[int]:
        """The nodes along a string of turns from the root; missing ones are made."""
        nodes, node = [0], 0
        for at in range(0, len(path), TURN_BYTES):
            code = path[at : at + TURN_BYTES]
            turn = self.codes[code]
            beside, links = self.first[node], self.first
            owner = node
            while beside and self.turn[beside] != turn:
                owner, links = beside, self.low if turn < self.turn[beside] else self.high
                beside = links[beside]
            if not beside:
                beside = self._grow(turn, int.from_bytes(code[CODE_BYTES:], "big"), node)
                links[owner] = beside
            nodes.append(node := beside)
        return nodes

    def hang(self, node: int, members: int, least: int, ending: int, children: int, leaves: int, saved: int) -> None:
        self.members[node] += members
        self.least[node] = min(self.least[node], least)
        self.ending[node] = min(self.ending[node], ending)
        self.children[node] += children
        self.leaves[node] += leaves
        self.saved[node] += saved

    def add_up(self, open_nodes: set[int]) -> None:
        """Pass every complete node's sums on to its parent, children before parents."""
        for node in range(len(self.turn) - 1, -1, -1):
            if node not in open_nodes:
                self.leaves[node] = self.leaves[node] or 1
                self.saved[node] += (self.members[node] - 1) * self.chars[node]
                if node:
                    self.hang(self.parent[node], self.members[node], self.least[node], NOBODY, 1, self.leaves[node], self.saved[node])


def middle_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every range before its halves."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(middle + 1, high), (low, middle)]


def path_keys(path: bytes) -> list[bytes]:
    """A digest of every prefix of a string of turns, the empty one first."""
    digest = hashlib.blake2b(digest_size=16)
    keys = [digest.digest()]
    for at in range(0, len(path), TURN_BYTES):
        digest.update(path[at : at + TURN_BYTES])
        keys.append(digest.copy().digest())
    return keys


def build_block(rows: list[tuple], first: bool, last: bool) -> tuple[list[tuple], list[tuple]]:
    """Complete nodes and open strings of a block of sorted strings with their sums.

    In the last round nothing stays open. After the first one, every node may
    have children that were complete before; they find it by its key.
    """
    codes = {row[0][at : at + TURN_BYTES] for row in rows for at in range(0, len(row[0]), TURN_BYTES)}
    tree = SearchTree({code: number for number, code in enumerate(sorted(codes))})
    keys: dict[int, bytes] = {}
    for i in middle_first(len(rows)):
        path, *sums = rows[i]
        nodes = tree.insert(path)
        for node, *values in zip(nodes[-len(sums[0]) :], *sums):
            tree.hang(node, *values)
        if not first:
            keys.update(zip(nodes, path_keys(path)))
    outer = [] if last else [rows[0][0], rows[-1][0]]
    edges = [tree.insert(path) for path in outer]
    for path, nodes in zip(outer, edges):
        keys.update(zip(nodes, path_keys(path)))
    open_nodes = set().union(*edges)
    tree.add_up(open_nodes)

    complete = []
    for node, parent in enumerate(tree.parent):
        if node in open_nodes:
            continue
        waits = parent in open_nodes
        parent_id = None if waits or not node else tree.least[parent]
        ending = None if tree.ending[node] == NOBODY else tree.ending[node]
        counts = tree.members[node], tree.children[node], tree.leaves[node], tree.saved[node]
        complete.append((tree.least[node], tree.depth[node], parent_id, *counts, ending, keys.get(node), keys[parent] if waits else None))
    open_rows, told = [], set()
    for path, nodes in zip(outer, edges):
        if not told.issuperset(nodes):
            open_rows.append((path, *([none if node in told else column[node] for node in nodes] for column, none in zip(tree.sums, NOTHING))))
        told.update(nodes)
    return complete, open_rows


def _blocks(batches: Iterator[pa.RecordBatch], most_paths: float) -> Iterator[list[tuple]]:
    rows, held = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            rows.append(row)
            held += len(row[0])
            if len(rows) >= most_paths or (held >= BLOCK_BYTES and most_paths < inf):
                yield rows
                rows, held = [], 0
    if rows:
        yield rows


def _build(first: bool, last: bool, block_paths: int):
    node_type = pa.struct([*((name, pa.int64()) for name in COUNTS), *((name, pa.binary()) for name in KEYS)])
    open_type = pa.struct([("path", pa.binary()), *((name, pa.list_(pa.int64())) for name in SUMS)])

    def structs(rows: list[tuple], kind: pa.StructType) -> list[dict]:
        return [dict(zip((field.name for field in kind), row)) for row in rows]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches, inf if last else block_paths):
            complete, open_rows = build_block(rows, first, last)
            nodes = structs(complete, node_type) + [None] * len(open_rows)
            rest = [None] * len(complete) + structs(open_rows, open_type)
            yield pa.RecordBatch.from_arrays([pa.array(nodes, node_type), pa.array(rest, open_type)], names=["node", "rest"])

    return run


def conversation_paths(turns: DataFrame, conversations: DataFrame | None, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """conv_id and path, the conversation's encoded turns in order."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    code = F.concat(F.substring(digest, 1, 2 * CODE_BYTES), F.lpad(F.hex(F.length(text)), 2 * LENGTH_BYTES, "0"))
    encoded = turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.struct(F.col(turn_col).alias("at"), code.alias("code")).alias("turn"))
    if conversations is not None:
        others = conversations.select(F.col(conv_col).cast("long").alias("conv_id"))
        encoded = encoded.unionByName(others, allowMissingColumns=True)
    codes = F.transform(F.sort_array(F.collect_list("turn")), lambda turn: turn["code"])
    return encoded.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.unhex(F.array_join(codes, "")).alias("path"))


def conversation_tree(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    block_paths: int = BLOCK_PATHS,
) -> tuple[DataFrame, DataFrame]:
    """The prefix tree of conversations: its nodes, and where each conversation ends.

    A node stands for the conversations that begin with the same turns, a turn
    being its role and text (null counts as empty). Nodes: conv_id (the smallest
    member), depth, parent_conv_id (null for the root), n_convs, n_children,
    n_leaves (childless nodes in the subtree, itself included), saved_tokens
    (over the subtree, the characters of the last turn for every member but one)
    and ending_conv_id, the smallest conversation that ends there (else null).
    conv_id and depth identify a node. Ends: conv_id and path; conversations
    with equal paths end at the same node.

    Turns are ordered by turn_col, null first; equal places by their content.
    conversations may name further conversations, without turns; these end at
    the root. Turns with a null conversation are left out; without any
    conversation there are no nodes. Other columns are ignored. A task holds a
    conversation as 20 bytes a turn, and block_paths conversations at once.
    """
    spark = turns.sparkSession
    checkpoint_dir(spark)
    paths = conversation_paths(turns, conversations, conv_col, turn_col, role_col, text_col).checkpoint()
    distinct = paths.groupBy("path").agg(F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("least"))
    sums = F.col("members"), F.col("least"), F.col("least"), *[F.lit(0).cast("long")] * 3
    rest = distinct.select("path", *(F.array(value).alias(name) for name, value in zip(SUMS, sums))).checkpoint()
    node_type = ", ".join([f"{name}: long" for name in COUNTS] + [f"{name}: binary" for name in KEYS])
    rest_type = ", ".join(["path: binary"] + [f"{name}: array<long>" for name in SUMS])
    rounds: list[DataFrame] = []
    last = False
    while not last:
        n = rest.count()
        last = n <= block_paths
        if last:
            dealt = rest.repartition(1)
        elif not rounds:
            dealt = rest.repartitionByRange("path")
        else:
            dealt = rest.repartitionByRange(ceil(n / block_paths), "path")
        built = dealt.sortWithinPartitions("path").mapInArrow(
            _build(not rounds, last, block_paths), f"node struct<{node_type}>, rest struct<{rest_type}>"
        ).checkpoint()
        rounds.append(built.filter("node IS NOT NULL").select("node.*"))
        rest = built.filter("rest IS NOT NULL").select("rest.*")
    nodes = reduce(DataFrame.union, rounds)
    if len(rounds) > 1:
        waiting = nodes.filter("parent_key IS NOT NULL").drop("parent_conv_id")
        parents = reduce(DataFrame.union, rounds[1:]).select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
        nodes = nodes.filter("parent_key IS NULL").unionByName(lookup_join(waiting, parents, "parent_key", "inner"))
    return nodes.select(*COUNTS), paths


def ending_digests(ends: DataFrame) -> DataFrame:
    """ending_conv_id and ends_sha256 of the ids of all conversations that end at a node, in decimal, ascending, joined by commas.

    Ids are first joined in pieces of a bounded range, so that a node where very
    many conversations end costs its task no more than hashing their text.
    """
    piece = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = ends.groupBy("path", F.shiftright("conv_id", 14).alias("range")).agg(F.min("conv_id").alias("first"), piece.alias("ids"))
    ordered = pieces.repartition("path").sortWithinPartitions("path", "range").select("path", "first", "ids")
    return ordered.mapInArrow(_hash_pieces, "ending_conv_id long, ends_sha256 string")


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], names=["ending_conv_id", "ends_sha256"]
        )

    current, first, digest = None, None, None
    for batch in batches:
        done = []
        for path, least, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if path == current:
                digest.update(b"," + ids.encode())
                continue
            if digest is not None:
                done.append((first, digest.hexdigest()))
            current, first, digest = path, least, hashlib.sha256(ids.encode())
        yield batch_of(done)
    if digest is not None:
        yield batch_of([(first, digest.hexdigest())])


def nodes_with_endings(turns: DataFrame, conversations: DataFrame | None = None, **options) -> DataFrame:
    """All nodes of the prefix tree with ends_sha256, the digest of the conversations that end at each (none: of an empty text).

    options are those of conversation_tree.
    """
    nodes, ends = conversation_tree(turns, conversations, **options)
    nodes_ending = nodes.filter("ending_conv_id IS NOT NULL").join(ending_digests(ends), "ending_conv_id")
    others = nodes.filter("ending_conv_id IS NULL").withColumn("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))
    return nodes_ending.unionByName(others).drop("ending_conv_id")
