"""The trie of conversation beginnings against one built from dictionaries."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from stratum.llm import prefix_trie


def _by_dictionary(conversations):
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].add(conv_id)
        ends[turns].append(str(conv_id))
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[child] for child in children[node])
    return sorted(
        (min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(ends[node]).encode()).hexdigest())
        for node, ids in members.items()
    )


def _found(nodes):
    return sorted(tuple(-1 if value is None else value for value in row) for row in nodes.collect())


@pytest.mark.parametrize("shard_rows", [3, 50_000])
def test_nodes_equal_a_dictionary(spark, shard_rows):
    rng = random.Random(shard_rows)
    texts = ["", "hello", "x" * 256, "<|open|>", "naïve 𝒳", *map(str, range(40))]  # made up for the test
    conversations = {}
    for conv_id in range(1, 400):
        start = conversations[rng.randrange(1, conv_id)] if conv_id > 1 and rng.random() < 0.7 else ()
        conversations[conv_id] = start[: rng.randrange(8)] + tuple(
            (rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.randrange(4))
        )
    conversations |= dict.fromkeys(range(400, 700), conversations[7] or (("user", "hello"),))  # a large group of copies
    conversations |= {700: tuple(("user", "again") for _ in range(300))}  # a very long one
    rows = [(conv_id, turn, *pair, None) for conv_id, turns in conversations.items() for turn, pair in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, parent string").repartition(4)
    ids = spark.createDataFrame([(conv_id,) for conv_id in conversations], "conv_id long")
    assert _found(prefix_trie.prefix_nodes(turns, ids, shard_rows)) == _by_dictionary(conversations)


def test_nulls_ties_and_empty_tables(spark):
    rows = [(1, None, None, None), (1, 0, "user", "b"), (1, 0, "user", "a"), (2, 0, "", ""), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    one, two = [("", "")], [("", "")]
    found = _found(prefix_trie.prefix_nodes(turns))
    assert found in [_by_dictionary({1: tuple(one + tie), 2: tuple(two)}) for tie in ([("user", "a"), ("user", "b")], [("user", "b"), ("user", "a")])]
    assert prefix_trie.prefix_nodes(turns.limit(0)).count() == 0


def test_double_array_keeps_all_children():
    rng, trie, known = np.random.default_rng(3), prefix_trie.DoubleArray(), {}
    level = np.zeros(1, np.int64)
    for _ in range(6):
        pairs = [(int(node), int(label)) for node in level for label in np.unique(rng.integers(0, 500, rng.integers(1, 9)))]
        parents, labels = np.array(pairs).T
        trie.add(parents, labels)
        level = trie.base[parents] + labels
        known |= dict(zip(level.tolist(), pairs, strict=True))
        level = level[:300]
    assert all(trie.check[slot] == node and trie.base[node] + label == slot for slot, (node, label) in known.items())
    assert len(known) == (trie.check[1 : trie.size] >= 0).sum()
