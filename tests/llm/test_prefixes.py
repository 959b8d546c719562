"""The prefix trie against a trie built in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from fundbook.llm.prefixes import SlotTable, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, a int, depth int"


def plain_trie(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in sorted(chats.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = lambda p: sum(len(q) == len(p) + 1 and q[: len(p)] == p for q in members)
        ends = ",".join(str(c) for c in convs if len(chats[c]) == len(path))
        rows.add((
            convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), children(path),
            sum(not children(p) for p in below), sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("band", [1 << 16, 2])
def test_trie_matches_plain_python(spark, band):
    rng = random.Random(band)
    chats = {i * 3: [(rng.choice("us"), rng.choice(["", "é", "word", "two words"])) for _ in range(rng.randint(1, 7))] for i in range(60)}
    chats |= {1000 + i: [("u", "same")] * 3 for i in range(600)} | {-4: [("u", "same")] * 9}
    rows = [(c, t or None, r, x or None, 1, 1) for c, turns in chats.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    rows += [(None, 1, "u", "no conversation", 1, 1)]
    turnless = spark.createDataFrame([(2,), (0,), (None,)], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, TURNS), turnless, shard_turns=50, band=band).collect()
    expected = plain_trie(chats | {2: []})
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_no_conversations_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_slots_are_minimal_and_verified():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, (5000, 2))
    table = SlotTable(np.concatenate([keys, keys[:100], [[0, 0]]]))
    assert sorted(table.slots(keys).tolist() + table.slots(np.array([[0, 0]])).tolist()) == list(range(5001))
    assert (table.slots(keys[:, ::-1].copy()) == -1).all()
