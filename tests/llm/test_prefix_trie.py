"""The prefix trie against one built from all beginnings of small conversations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from reelstats.llm.prefix_trie import conversation_paths, prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, path string, head string"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return {(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node],
             saved[node], sha256(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node)).encode())
             .hexdigest()) for node, convs in members.items()}


def made_up_conversations() -> dict[int, list[tuple[str, str]]]:
    """Made-up turns: few texts, so beginnings are shared; one beginning of 30
    turns that many go on from; many copies of one conversation."""
    draw = random.Random(2)
    turns = [("user", "a"), ("user", "bé"), ("assistant", "a"), ("", ""), ("user", "long " * 500)]
    found = {i: [draw.choice(turns) for _ in range(draw.randrange(1, 7))] for i in range(300)}
    thread = [draw.choice(turns) for _ in range(30)]
    found |= {i: thread[:draw.randrange(25, 31)] + [draw.choice(turns) for _ in range(draw.randrange(4))]
              for i in range(400, 480)}
    return found | {i * 977: thread[:3] for i in range(1, 60) if i * 977 not in found}


@pytest.mark.parametrize("capacity", [1, 7, 256])
def test_nodes_equal_all_beginnings(spark, capacity):
    conversations = made_up_conversations()
    rows = [(c, i if i else None, role or None, text or None, "clash", None)
            for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    paths = conversation_paths(spark.createDataFrame([*rows, (None, 0, "user", "no id", None, None)], SCHEMA))
    # a conversation without turns is a member of the root alone
    conversations[-4] = []
    paths = paths.union(spark.createDataFrame([(-4, b"", [])], "conv_id long, path binary, sizes array<int>"))
    nodes = prefix_nodes(paths, capacity).select(*COLUMNS).collect()
    assert len(nodes) == len(set(nodes))
    assert set(map(tuple, nodes)) == expected(conversations)


def test_conversations_without_turns_and_none_at_all(spark):
    empty = spark.createDataFrame([(5, b"", []), (3, b"", [])], "conv_id long, path binary, sizes array<int>")
    nodes = [tuple(r) for r in prefix_nodes(empty).select(*COLUMNS).collect()]
    assert nodes == [(3, 0, None, 2, 0, 1, 0, sha256(b"3,5").hexdigest())]
    assert prefix_nodes(empty.limit(0)).collect() == []


def test_a_repeated_row_is_two_turns(spark):
    rows = [(1, 0, "user", "x", None, None)] * 2
    nodes = prefix_nodes(conversation_paths(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted(n.depth for n in nodes) == [0, 1, 2]
