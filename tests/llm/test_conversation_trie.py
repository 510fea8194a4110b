"""The trie of conversations: every node and every sum as plain Python counts them."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from loglens.llm.conversation_trie import conversation_trie, prefix_trie, turn_keys

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations):
    """Rows of the trie of {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k, m in members.items():
        for d in range(len(k) + 1):
            saved[k[:d]] += (len(m) - 1) * len(k[-1][1]) if k else 0
            leaves[k[:d]] += not children[k]
    ends = defaultdict(list)
    for c, turns in conversations.items():
        ends[tuple(turns)].append(c)
    return {
        (min(m), len(k), min(members[k[:-1]]) if k else None, len(m), children[k], leaves[k], saved[k],
         hashlib.sha256(",".join(map(str, sorted(ends[k]))).encode()).hexdigest())
        for k, m in members.items()}


def test_nodes_equal_plain_ones(spark):
    # Made-up turns; one conversation is much longer than a block, and many are copies of one another.
    rng = random.Random(6)
    talks = {c: [(rng.choice("ua"), rng.choice(["", "hi", "how?", "äöü"])) for _ in range(rng.randint(1, 6))] for c in range(-5, 90)}
    talks |= {c: [("u", "hi"), ("a", "yes")] for c in range(100, 160)} | {500: [("u", str(n % 3)) for n in range(90)]}
    rows = [(c, t, *said, "other") for c, turns in talks.items() for t, said in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    silent = spark.createDataFrame([(c,) for c in (*talks, 7000, 7001, 7001, None)], "conv_id long")
    found = prefix_trie(turn_keys(turns), silent, block=16)
    got = [tuple(r) for r in found.collect()]
    assert set(got) == plain_trie(talks | {7000: [], 7001: []}) and len(got) == len(set(got))


def test_null_turns_come_first_and_null_texts_are_empty(spark):
    rows = [(1, 5, "u", "b", None), (1, None, None, None, None), (2, 0, "", "", None), (None, 0, "u", "lost", None)]
    got = {tuple(r) for r in conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == plain_trie({1: [("", ""), ("u", "b")], 2: [("", "")]})
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
