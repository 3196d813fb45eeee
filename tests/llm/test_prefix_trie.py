"""The trie of conversation prefixes against one built in plain Python.  All chats are made up for the test."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from tagwave.llm.prefix_trie import perfect_slots, prefix_trie

TURNS = "conv_id long, turn int, role string, text string, node string, depth int"


def expected(rows: list[tuple], members: list[int]) -> list[tuple]:
    said = {c: [] for c in members}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            said.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(x[2:] for x in sorted(turns)) for c, turns in said.items()}
    nodes = defaultdict(list)
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            nodes[paths[conv][:depth]].append(conv)
    below = lambda top: [x for x in nodes if x[:len(top)] == top]
    children = lambda top: sum(len(x) == len(top) + 1 for x in below(top))
    gain = lambda x: (len(nodes[x]) - 1) * len(x[-1][1].split()) if x else 0
    ends = lambda x: ",".join(str(c) for c in nodes[x] if paths[c] == x)
    return sorted((
        found[0], len(x), nodes[x[:-1]][0] if x else None, len(found), children(x), sum(not children(y) for y in below(x)),
        sum(map(gain, below(x))), hashlib.sha256(ends(x).encode()).hexdigest()) for x, found in nodes.items())


def nodes_of(spark, rows, members=None):
    turns = spark.createDataFrame(rows, TURNS).repartition(7)
    ids = members and spark.createDataFrame([(c,) for c in members], "conv_id long")
    return sorted(map(tuple, prefix_trie(turns, ids).collect()))


def test_shared_openings_copies_and_conversations_without_turns(spark):
    pick = random.Random(5)
    rows = []
    for conv in [*range(-40, 200), 70_000, 140_000]:
        for turn in range(pick.randrange(1, 6)):
            rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", pick.choice(["hi", "hello there", "", None, "a\tb  c"]), "x", 1))
    rows += [(900, i, "user", f"long {i % 7}", "x", 1) for i in range(300)]
    members = sorted({row[0] for row in rows} | {5000, 5001})
    assert nodes_of(spark, rows, members) == expected(rows, members)


def test_nulls_repeated_rows_and_texts_that_only_look_alike(spark):
    rows = [
        (1, None, "user", "first", "x", 1), (1, 0, None, None, "x", 1), (1, 0, None, None, "x", 1), (2, 0, "user", "first", "x", 1),
        (3, 0, "userf", "irst", "x", 1), (4, 0, "user", "f", None, None), (4, 1, "", "irst", "x", 1), (None, 0, "user", "no id", "x", 1),
    ]
    assert nodes_of(spark, rows) == expected(rows, [])


def test_no_conversations(spark):
    assert nodes_of(spark, []) == []


def test_slots_are_minimal_and_perfect():
    numbers = np.random.default_rng(2)
    for count, distinct in ((0, 1), (1, 1), (40, 2), (5000, 3), (9000, 4000)):
        keys = numbers.integers(0, 2 ** 63, (distinct, 2)).astype(np.uint64)
        keys[0] = 0
        rows = keys[numbers.integers(0, distinct, count)]
        slots, size = perfect_slots(rows)
        pairs = {(tuple(key), slot) for key, slot in zip(rows.tolist(), slots.tolist(), strict=True)}
        assert len(pairs) == len({key for key, _ in pairs}) == len({slot for _, slot in pairs}) == size
        assert {slot for _, slot in pairs} == set(range(size))
