from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from sluice.llm.trie import prefix_trie

ROWS = "conv_id long, turn long, role string, text string, head string, ids string"


def by_hand(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """The trie from every conversation's every opening."""
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below = lambda p: [q for q in members if q[: len(p)] == p]
    rows = []
    for p, held in members.items():
        children = [q for q in below(p) if len(q) == len(p) + 1]
        leaves = [q for q in below(p) if not any(len(r) == len(q) + 1 for r in below(q))]
        saved = sum((len(members[q]) - 1) * len(q[-1][1]) for q in below(p) if q)
        ends = ",".join(str(c) for c in held if len(conversations[c]) == len(p))
        rows.append((held[0], len(p), min(members[p[:-1]]) if p else None, len(held), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


@pytest.mark.parametrize("container", [1000, 3, 1])
def test_nodes_match_every_opening(spark, container):
    # Made-up chat turns: shared openings, copies, one conversation that is the start of others, and very long ones.
    talks = {c: [("user", f"q{c % 3}"), ("assistant", f"a{c % 5}"), ("user", "so?")][: c % 4] for c in range(1, 40)}
    talks |= {c: [("user", "same"), ("assistant", "日本☃")] for c in range(50, 90)}
    deep = 300 if container > 1 else 3
    talks |= {90: [("", ""), ("", "")], 91: [("user", "x" * 200_000)], 92: [("user", "deep")] * deep, 93: [("user", "deep")] * (deep - 1)}
    rows = [(c, t, r or None, x or None, "clash", "clash") for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    rows.append((None, 1, "user", "belongs to no one", "clash", "clash"))
    empty = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, ROWS).repartition(5), empty, container=container)
    assert sorted(map(tuple, found.collect())) == by_hand(talks)


def test_turns_without_a_number_come_first_and_repeats_count(spark):
    # Made-up chat turns.
    rows = [(1, 2, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a"), (2, 1, "user", "b"), (2, 1, "user", "b")]
    found = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    want = {1: [("user", "a"), ("user", "b")], 2: [("user", "a"), ("user", "b"), ("user", "b")]}
    assert sorted(map(tuple, found.collect())) == by_hand(want)


def test_no_conversations_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], ROWS)).count() == 0
