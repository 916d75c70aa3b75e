"""SimHash groups, repeated lines and benchmark passages, against brute force over small rows."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from starcube.llm import decontaminate as D
from starcube.llm import line_dedup as L
from starcube.llm import simhash_pivots as S
from starcube.llm.components import components


def _groups(bits: list[int], max_bits: int) -> set[frozenset[int]]:
    groups = [{b} for b in bits]
    for i, a in enumerate(bits):
        for b in bits[:i]:
            if (a ^ b).bit_count() <= max_bits:
                x, y = (next(g for g in groups if k in g) for k in (a, b))
                if x is not y:
                    groups.remove(y)
                    x |= y
    return {frozenset(g) for g in groups if len(g) > 1}


def test_links_connect_what_all_pairs_connect(spark):
    choose = random.Random(3)
    bits = {choose.getrandbits(64) for _ in range(40)}
    for centre in list(bits)[:8]:  # made-up near copies, each a few bits from another one
        for _ in range(25):
            for place in choose.sample(range(64), choose.randint(1, 4)):
                centre ^= 1 << place
            bits.add(centre)
    expected = _groups(sorted(bits), 3)
    frame = spark.createDataFrame([(int(np.uint64(b).view(np.int64)),) for b in bits], "bits long")
    for dense in (10_000, 4):  # at once, and by way of dense groups
        found: dict[int, set[int]] = {}
        for r in components(S.links(frame, 3, dense)).collect():
            found.setdefault(r.root, set()).add(r.node % (1 << 64))
        assert {frozenset(g) for g in found.values()} == expected


def test_many_near_fingerprints_are_one_group_each(spark):
    """Made-up fingerprints within a few bits of two centres, more than a group may have, and one by itself."""
    choose = random.Random(4)
    centres = [choose.getrandbits(64) for _ in range(2)]
    bits = {c ^ sum(1 << b for b in flips) for c in centres for flips in combinations(range(0, 64, 2), 3)}
    frame = spark.createDataFrame([(int(np.uint64(b).view(np.int64)),) for b in [*bits, centres[0] ^ (1 << 30) - 1]], "bits long")
    edges = S.links(frame, 3, 500)
    assert edges.count() < 80 * len(bits)
    roots = {r.node % (1 << 64): r.root for r in components(edges).collect()}
    assert set(roots) == bits and len(set(roots.values())) == 2


def test_documents_keep_their_own_columns(odd):
    """Also those whose names the line stage uses itself."""
    own = {name: odd["key"] for name in ("n_removed", "_doc", "_removed", "doc", "copy", "row", "removed")}
    rows = odd.unionByName(odd).withColumns(own)
    kept = L.documents_with_new_lines(rows)
    assert kept.columns == rows.columns and kept.count() == rows.count()
    assert kept.select(*own).distinct().collect() == [("x",) * len(own)]
    assert sorted(r.text for r in kept.where("doc_id = 1").collect()) == sorted(r.text for r in rows.where("doc_id = 1").collect())


def test_near_duplicates_of_odd_rows(odd):
    rows = {(r.key, r.bits): r.component for r in S.near_duplicates(odd).collect()}
    assert S.near_duplicates(odd).count() == odd.count()
    assert rows[None, 0] == rows[3, 0] == 2  # texts without words are one group
    assert S.near_duplicates(odd.limit(0)).count() == 0
    kept = S.one_of_each_group(odd)
    assert kept.columns == odd.columns and kept.where("doc_id = 1").count() == 1


def test_repeated_lines_go_but_the_first(spark):
    line = "one two three four five six seven eight nine ten eleven"
    rows = [
        (1, f"short\n{line}\nshort"), (2, line.replace("four", "for")), (3, f"{line} twelve\nnew words in a line here"),
        (4, line.replace("one ", "")), (5, line.replace("one", "1").replace("two", "2")), (6, None), (None, line), (7, ""),
    ]
    frame = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, n_removed int")
    found = {r.doc_id: (r.text, r.n_removed) for r in L.dedup_lines(frame).collect()}
    # the line of row 5 is two words from the first, and from that of row 4
    assert found == {
        1: (f"short\n{line}", 1), 2: ("", 1), 3: ("new words in a line here", 1), 4: ("", 1), 5: (rows[4][1], 0), 6: (None, 0), None: ("", 1), 7: ("", 0)
    }
    assert L.dedup_lines(frame.limit(0)).count() == 0


def test_short_lines_go_if_repeated_and_blank_lines_stay(spark):
    rows = [(1, "All rights reserved.\n\nYes"), (2, "new\n\n \nAll  rights reserved."), (3, "Yes\nAll rights waived.")]
    found = {r.doc_id: (r.text, r.n_removed) for r in L.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("new\n\n ", 1), 3: ("All rights waived.", 1)}


def test_lines_of_five_words_may_differ_by_one(spark):
    line = "one two three four five"
    changed = [line.replace("one", "1"), line.replace("three", "3"), line.replace("five", "5"), f"zero {line}", f"{line} six", line.replace("three", "x y")]
    rows = [(0, line), *enumerate(changed, 1), (9, "one two three four"), (10, "1 two three four 5 6 7")]
    found = {r.doc_id: r.n_removed for r in L.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: 0, 1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 0, 9: 0, 10: 0}


def test_long_lines_may_have_two_other_words(spark):
    """Made-up lines of up to 700 words, with up to three words replaced, against a comparison of all pairs."""
    choose = random.Random(5)
    lines = []
    for n in (39, 40, 50, 50, 64, 65, 130, 700):
        base = [f"w{choose.randrange(10_000)}" for _ in range(n)]
        lines.append(base)
        for _ in range(8):
            changed = list(base)
            start = choose.choice([0, n // 2, n - 4])
            for place in choose.sample(range(n), 3) if choose.random() < 0.5 else (start, start + 1, start + 3)[: choose.randint(2, 3)]:
                changed[place] = f"x{choose.randrange(3)}"
            lines.append(changed)
        twice = list(base)
        twice[n // 3], twice[n // 2] = "other", "words"
        lines.append(twice)
    near = {i for i, a in enumerate(lines) if any(L.one_word_apart(b, a) or a == b for b in lines[:i])}
    left = [i for i in range(len(lines)) if i not in near]
    far = {i for i in left if len(lines[i]) >= 40 and any(L.two_words_replaced(lines[j], lines[i]) for j in left if j < i)}
    assert len(far) > 10
    frame = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(lines)], "doc_id long, text string")
    assert {r.doc_id for r in L.dedup_lines(frame).where("n_removed = 1").collect()} == near | far


def test_one_word_apart():
    assert L.one_word_apart(list("abc"), list("axc")) and L.one_word_apart(list("abc"), list("ac"))
    assert L.one_word_apart(list("ab"), list("abc")) and not L.one_word_apart(list("abc"), list("xbz"))
    assert not L.one_word_apart(list("abcd"), list("ab"))


def test_benchmark_windows_are_found_in_any_number_of_slices(spark, monkeypatch):
    item = " ".join(f"w{i}" for i in range(20))
    benchmark = spark.createDataFrame([("b", item), ("a", "Only, three words"), ("b", item), ("n", None), (None, "no name here")], "item_id string, text string")
    rows = [(1, f"before {item.upper()} after"), (2, "some only THREE words."), (3, " ".join(f"w{i}" for i in range(12))), (4, None), (5, "No name here")]
    documents = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, n_hit int")
    for size in (4_000_000, 40):
        monkeypatch.setattr(D, "SLICE_CHARS", size)
        found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in D.scan(documents, benchmark).collect()}
        assert found == {1: (22, 20, ["b"]), 2: (4, 3, ["a"]), 3: (12, 0, []), 4: (0, 0, []), 5: (3, 3, [])}
    cut = {r.doc_id: r.text for r in D.scan(documents, benchmark, cut=True).collect()}
    assert cut[1].split() == ["before", "after"] and cut[3] == rows[2][1] and cut[4] is None
    assert [r.doc_id for r in D.clean_documents(documents, benchmark).collect()] == [3, 4]
    assert D.scan(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0
