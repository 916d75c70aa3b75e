"""Spelling variants, against brute force over small rows."""

from __future__ import annotations

import random

from starcube.llm import spelling_variants as V


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(counts: dict[str, int]) -> set[tuple]:
    forms, rows = {}, set()
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in counts if _near(word, w))
        is_form = bool(near) and -near[0][0] >= 10 * n
        forms[word] = near[0][1] if is_form else None
        rows.add((word, forms[word], n, len(near), -near[0][0] if is_form else None))
    found = set()
    for word, form, *rest in rows:
        root = word
        while forms[root]:
            root = forms[root]
        found.add((word, form, root, *rest))
    return found


def test_variants_are_those_of_brute_force(spark):
    """Words of few letters, so that many are near each other, with repeated letters and long chains of forms."""
    choose = random.Random(5)
    counts = {"".join(choose.choices("aabé", k=choose.randint(3, 6))): choose.choice([2, 3, 20, 25, 200, 2_500, 30_000]) for _ in range(400)}
    counts |= {"chainaaa": 2, "chainaab": 20, "chainabb": 200, "chainbbb": 2_000, "chbinbbb": 20_000, "cbbinbbb": 200_000}
    found = V.variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    expected = _expected(counts)
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(counts)
    assert ("chainaaa", "chainaab", "cbbinbbb", 2, 1, 20) in expected


def test_words_are_long_runs_of_latin_letters(spark, odd):
    text = "Another wonderful ÉLÉPHANT walked_through x7 PARLIAMENT×buildings; another"
    rows = spark.createDataFrame([(text, 1), (text, 1), (None, 2)], "text string, n int")
    assert {r.word: r.n for r in V.word_counts(rows).collect()} == {"another": 4, "wonderful": 2, "ÉlÉphant": 2, "through": 2, "parliament×buildings": 2}
    assert {r.word: r.n for r in V.word_counts(odd).collect()} == {"endoftext": 1, "a" * 5_000: 1}
    twice = V.text_variants(odd.unionByName(odd))
    assert sorted((r.word[:3], r.root == r.word, r.n) for r in twice.collect()) == [("aaa", True, 2), ("end", True, 2)]
    assert V.text_variants(odd.limit(0)).count() == 0
