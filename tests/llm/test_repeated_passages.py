"""Repeated passages, against brute force over small rows."""

from __future__ import annotations

import random

import pytest

from starcube.llm import repeated_passages as P


def _expected(rows: list[tuple], window: int) -> list[tuple]:
    """Kept words by looking up every window in a table of all windows."""
    first: dict[tuple, int] = {}
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in texts:
        for at in range(len(words) - window + 1):
            own = tuple(words[at : at + window])
            first[own] = min(first.get(own, i), i)
    out = []
    for i, words in texts:
        gone = {p for at in range(len(words) - window + 1) if first[tuple(words[at : at + window])] < i for p in range(at, at + window)}
        out.append((i, len(words), len(gone), b" ".join(w for p, w in enumerate(words) if p not in gone).decode()))
    return sorted(out)


def _documents(words: int, seed: int) -> list[tuple]:
    """Made-up documents that copy passages from each other, often with a changed word."""
    choose = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(words)]
    texts: list[list[str]] = []
    for _ in range(60):
        text: list[str] = []
        while len(text) < 60:
            if texts and choose.random() < 0.6:
                source = choose.choice(texts)
                at = choose.randrange(len(source))
                text += source[at : at + choose.randint(3, 40)]
            else:
                text += choose.choices(vocabulary, k=choose.randint(1, 20))
        texts.append(text)
    ids = choose.sample(range(1000), len(texts))
    return [(i, " \n".join(t)) for i, t in zip(ids, texts, strict=True)]


@pytest.mark.parametrize(("words", "hot", "shard"), [(500, 3, 100), (500, 10_000, 1 << 20), (500, 3, 1 << 20), (500, 10_000, 100), (2, 10_000, 1 << 20)])
def test_words_in_windows_of_earlier_documents_go(spark, monkeypatch, words, hot, shard):
    """Also with marks that count as hot, with tiny shards, and with texts of two words that repeat all the time."""
    monkeypatch.setattr(P, "SHARD_BYTES", shard)
    monkeypatch.setattr(P, "SORTED_MARKS", shard)
    monkeypatch.setattr(P.repeated_windows, "__defaults__", (P.WINDOW_WORDS, hot))
    rows = _documents(words, words + hot)
    found = P.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in found.collect()) == _expected(rows, 13)


def test_odd_rows(spark, odd):
    passage = " ".join(f"p{i}" for i in range(13))
    more = spark.createDataFrame([(2, passage, "k"), (2, passage, "k"), (None, f"x {passage}", "k"), (7, f"{passage}\u00a0", "k"), (8, f"{passage}\t", "k")], odd.schema)
    rows = odd.unionByName(more).selectExpr("*", "'own' as n_words", "1 as place", "2 as row")
    found = P.without_repeated_passages(rows)
    assert found.columns == ["doc_id", "text", "key", "place", "row", "n_words", "n_removed"]
    texts = [(r.doc_id, r.text, r.n_removed) for r in found.where("key = 'k'").collect()]
    assert sorted(texts, key=repr) == [(2, passage, 0), (2, passage, 0), (7, f"{passage}\u00a0", 0), (8, "", 13), (None, "x", 13)]
    others = {(r.doc_id, r.text): r.n_removed for r in found.where("key != 'k'").collect()}
    assert others[2, None] == others[None, ""] == others[3, ""] == 0 and found.count() == rows.count()
    assert P.without_repeated_passages(rows.limit(0)).count() == 0


def test_automaton_finds_the_longest_passage():
    automaton = P.SuffixAutomaton()
    for words in ("abcbc", "cab", "abcbc", "bbca"):
        automaton.add(list(words))
    texts = ("abcbc", "cab", "bbca")
    for text in ("abcabcbcab", "bbbcabx", "xcbcb"):
        longest = [max(n for n in range(end + 1) if any(text[end - n : end] in t for t in texts)) for end in range(1, len(text) + 1)]
        assert automaton.statistics(list(text)) == longest
