"""The prefix trie against a plain one; all turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerloom.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations):
    """Every distinct opening with its members, straight from the definition."""
    members, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(members[node]) - 1) * own + sum(saved[c] for c in children[node])
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]),
                   leaves[node], saved[node],
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node)).encode()).hexdigest())
                  for node, m in members.items())


def found(spark, conversations, block_rows):
    turns = [(c, i, role, text) for c, t in conversations.items() for i, (role, text) in enumerate(t)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, prefix_trie(spark.createDataFrame(turns, TURNS), ids, block_rows).collect()))


@pytest.mark.parametrize("block_rows", [1, 7, 4096])
def test_matches_a_plain_trie_with_hot_openings_across_blocks(spark, block_rows):
    pick = random.Random(block_rows)
    conversations = {c: tuple((pick.choice(["user", "assistant"]), pick.choice(["", "yes", "né", "no no"]))
                              for _ in range(pick.choice([0, 1, 2, 3, 6]))) for c in range(120)}
    conversations |= {c: (("user", "yes"), ("assistant", "né")) for c in range(1000, 1080)}
    assert found(spark, conversations, block_rows) == plain_trie(conversations)


def test_nulls_repeats_extra_columns_and_long_conversations(spark):
    rows = [(5, None, "user", "a", 1), (5, 0, None, None, 1), (6, 3, "user", "a", 1), (6, 4, "", "", 1),
            (None, 1, "user", "lost", 1), (7, 1, "user", "twice", 1), (7, 1, "user", "twice", 1)]
    rows += [(8, i, "user", "long " * 200, 1) for i in range(700)]
    turns = spark.createDataFrame(rows, TURNS + ", key int")
    want = {5: (("user", "a"), ("", "")), 6: (("user", "a"), ("", "")), 7: (("user", "twice"),) * 2,
            8: (("user", "long " * 200),) * 700}
    assert sorted(map(tuple, prefix_trie(turns).collect())) == plain_trie(want)


def test_role_and_text_are_not_run_together(spark):
    want = {1: (("ab", "c"),), 2: (("a", "bc"),)}
    assert found(spark, want, 10) == plain_trie(want)


def test_no_conversation_gives_no_node(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
