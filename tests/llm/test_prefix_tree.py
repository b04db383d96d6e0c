"""The chat turns here are made up for the tests."""
import hashlib
import random

import numpy as np
import pytest

from shopreel.llm.prefix_tree import DoubleArray, opening_tree

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def by_force(conversations):
    """Every opening with its members, straight from the definition."""
    paths = [(c, [(r or "", t or "") for r, t in turns or []]) for c, turns in conversations if c is not None]
    members = {}
    for c, path in paths:
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(",".join(map(str, sorted(c for c, p in paths if tuple(p) == node))).encode()).hexdigest()))
    return sorted(rows, key=str)


def tree(spark, conversations, **options):
    df = spark.createDataFrame([(c, t, "x") for c, t in conversations], SCHEMA)
    return sorted((tuple(r) for r in opening_tree(df, **options).collect()), key=str)


@pytest.mark.parametrize("turns_per_shard", [1, 7, 40, 250_000])
def test_equals_brute_force(spark, turns_per_shard):
    rng = random.Random(turns_per_shard)
    conversations = []
    for c in range(120):
        length = rng.choice([0, 1, 2, 3, 5, 8])
        turns = [("user" if i % 2 else "assistant", rng.choice(["hi", "é 漢", "", "go on", None])) for i in range(length)]
        conversations.append((c * 3 - 50, turns))
    conversations += [(1000 + i, conversations[5][1] + [("user", "same")]) for i in range(60)]
    rng.shuffle(conversations)
    assert tree(spark, conversations, turns_per_shard=turns_per_shard) == by_force(conversations)


def test_odd_conversations(spark):
    long = "a long turn " * 50_000
    odd = [(None, [("user", "x")]), (1, None), (2, []), (3, [(None, None)]), (3, [(None, None)]), (4, [("", "")]), (5, [("user", long)]), (6, [("user", long + "!")])]
    assert tree(spark, odd) == by_force(odd) == tree(spark, odd, turns_per_shard=1)
    assert tree(spark, []) == []


def test_long_lists_of_ends_are_hashed_in_order(spark):
    copies = [(c, [("user", "same"), ("assistant", "again")]) for c in range(5000, 0, -1)]
    assert tree(spark, copies, turns_per_shard=1500) == by_force(copies)


def test_double_array_keeps_all_steps():
    rng, trie, steps = random.Random(3), DoubleArray(), {}
    level = [0]
    for _ in range(4):
        pairs = sorted({(s, rng.randrange(3000)) for s in level for _ in range(rng.choice([1, 1, 2, 5, 9]))})
        nodes = trie.add(*(np.array(column) for column in zip(*pairs)))
        steps.update(zip(pairs, nodes.tolist()))
        level = nodes.tolist()
    assert len(set(steps.values())) == len(steps)
    for (s, c), t in steps.items():
        assert trie.step(np.array([s]), np.array([c]))[0] == t
        assert ((s, c + 1) in steps) == (trie.step(np.array([s]), np.array([c + 1]))[0] >= 0)
