"""The conversation trie against one built from dictionaries."""

import hashlib
import random
from collections import defaultdict

import pytest

from listwash.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string, depth int, parent string"


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved, out = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if conversations[c] == node)
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out[min(members[node]), len(node)] = (parent, len(members[node]), len(children[node]), leaves[node], saved[node], digest)
    return out


def found(trie):
    rows = trie.collect()
    out = {(r.conv_id, r.depth): tuple(r[2:]) for r in rows}
    assert len(out) == len(rows)
    return out


# Turns below are made up for the tests.
@pytest.mark.parametrize("parts", [1024, 3])
def test_trie_equals_a_plain_one(spark, monkeypatch, parts):
    monkeypatch.setattr(prefix_trie, "SHARED_PARTS", parts)
    rng = random.Random(4)
    conversations, rows = {}, []
    for conv_id in range(-40, 200):
        turns = [(rng.choice(["user", "assistant", ""]), rng.choice(["hi", "", "è 𝄞"])) for _ in range(rng.choice([1, 2, 4, 7]))]
        if conv_id % 3 == 0:
            turns = [("user", "hello"), *turns]
        if conv_id == 11:
            turns *= 300
        conversations[conv_id] = tuple(turns)
        rows += [(conv_id, None if k == 0 else k, role or None, text or None, "n", 1, "p") for k, (role, text) in enumerate(turns)]
    conversations |= {500: (), 501: ()}
    rng.shuffle(rows)
    rows.append((None, 1, "user", "without a conversation", "n", 1, "p"))
    ids = spark.createDataFrame([(i,) for i in (*conversations, None)], "conv_id long")
    assert found(prefix_trie.build_trie(spark.createDataFrame(rows, TURNS), ids)) == plain_trie(conversations)


def test_repeated_turns_are_turns(spark):
    turns = spark.createDataFrame([(1, 1, "user", "b"), (1, 1, "user", "a"), (1, 1, "user", "a")], "conv_id long, turn long, role string, text string")
    said = tuple(("user", t) for t in "aab")
    assert found(prefix_trie.build_trie(turns)) == plain_trie({1: said})


def test_no_conversations(spark):
    assert prefix_trie.build_trie(spark.createDataFrame([], TURNS)).collect() == []


def test_queue_keeps_its_order_when_it_spills():
    rng = random.Random(1)
    queue, want = prefix_trie.SpillingQueue(limit=50), defaultdict(list)
    for k in range(5000):
        key = (rng.randrange(40), rng.randbytes(1))
        want[key].append(k)
        queue.push((*key, k))
    assert queue.spills > 10 and list(queue.take((99,))) == []
    for key in sorted(want):
        assert [e[2] for e in queue.take(key)] == want[key]
        queue.push((40, b"", key[0]))  # entries for later keys still arrive
    assert len(list(queue.take((40, b"")))) == len(want) and not queue.near and not queue.runs
