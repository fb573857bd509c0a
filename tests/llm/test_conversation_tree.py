"""The conversation tree against nodes counted one by one. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from faretrail.llm.conversation_tree import nodes_with_endings

SCHEMA = "conv_id long, turn int, role string, text string, path string, depth int"


def counted(conversations):
    """Every node by walking each conversation from the root."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
        ends[turns].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        chars = (len(own) - 1) * len(node[-1][1]) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += chars
            leaves[node[:depth]] += not children[node]
    digest = lambda node: hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
    return {
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), children[node], leaves[node], saved[node], digest(node))
        for node, m in members.items()
    }


@pytest.fixture(scope="module")
def conversations():
    pick = random.Random(2)
    turns = [(role, text) for role in ("user", "assistant", "") for text in ("", "ja", "né?", "one more turn")]
    made = {i: tuple(pick.choice(turns[: 2 + i % 10]) for _ in range(pick.choice([0, 1, 2, 5, 9]))) for i in range(300)}
    made.update({i: made[7] for i in range(20_000, 20_300)})
    return made | {900: (("user", "ja"),) * 300, 901: (("user", "ja"),) * 299 + (("user", "né?"),)}


@pytest.mark.parametrize("block", [20_000, 12])
def test_nodes_equal_those_counted_one_by_one(spark, conversations, block):
    rows = [(conv, at if at else None, role or None, text or None, "p", 1) for conv, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = nodes_with_endings(spark.createDataFrame(rows, SCHEMA).repartition(3), ids, block_paths=block).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == counted(conversations)


def test_null_conversations_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, 1, "user", "lost", "p", 1), (5, 2, "user", "b", "p", 1), (5, 2, "user", "a", "p", 1)], SCHEMA)
    assert sorted((r["conv_id"], r["depth"], r["n_convs"]) for r in nodes_with_endings(rows).collect()) == [(5, 0, 1), (5, 1, 1), (5, 2, 1)]
    assert nodes_with_endings(rows.limit(0)).count() == 0
