"""The prefix tree of conversations, against brute force over small rows."""

from __future__ import annotations

import hashlib
import random

import pytest

from starcube.llm import conversation_trie as C

LAYOUT = "conv_id long, turns array<struct<role: string, text: string>>"


def _expected(conversations: list[tuple]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for key, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or ())
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((key, len(turns) == depth))
    rows = []
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(k) for k in sorted(k for k, end in own if end))
        parent = min(k for k, _ in members[path[:-1]]) if path else None
        rows.append((min(k for k, _ in own), len(path), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def _conversations(seed: int) -> list[tuple]:
    """Made-up conversations of few different turns, so that many begin alike; a third of them are the same."""
    choose = random.Random(seed)
    turns = [(None, "hello"), ("", "hello"), ("user", "é"), ("use", "ré"), ("bot", None), ("bot", "yes " * 50)]
    same = choose.choices(turns, k=5)
    return [(i * 7 % 1009, same if i % 3 == 0 else choose.choices(turns, k=choose.randint(0, 7))) for i in range(200)]


@pytest.mark.parametrize(("ranges", "listed"), [(1, 100_000), (7, 100_000), (60, 2)])
def test_nodes_are_those_of_brute_force(spark, monkeypatch, ranges, listed):
    """With one range, with several, and with so many that copies of one conversation are in several ranges."""
    monkeypatch.setattr(C, "LISTED", listed)
    rows = [*_conversations(ranges), (5000, None), (5001, []), (5002, [("user", "x")] * 40)]
    frame = spark.createDataFrame([*rows, (None, [("user", "no key")])], LAYOUT)
    assert sorted((tuple(r) for r in C.prefix_nodes(frame, ranges=ranges).collect()), key=repr) == _expected(rows)


def test_only_turnless_conversations_and_none(spark):
    frame = spark.createDataFrame([(3, []), (2, None)], LAYOUT)
    assert [tuple(r)[:7] for r in C.prefix_nodes(frame).collect()] == [(2, 0, None, 2, 0, 1, 0)]
    assert C.prefix_nodes(frame.limit(0)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "two"), (1, None, "a", None), (1, 1, None, "one"), (1, 2, "a", "two"), (1, 1, None, "one"), (2, 1, "a", "x"), (None, 1, "a", "y")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "'own' as turns", "1 as path")
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in C.gathered(frame).collect()}
    assert found == {1: [("a", ""), ("", "one"), ("", "one"), ("a", "two"), ("b", "two")], 2: [("a", "x")], None: [("a", "y")]}
