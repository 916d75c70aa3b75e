"""Languages, toxicity, main texts, replies and nearest vectors over small made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from starcube.llm import language_evidence as E
from starcube.llm import maxscore as M
from starcube.llm import quotations as Q
from starcube.llm import style_tree as T
from starcube.llm import toxicity as X

ENGLISH, GERMAN = "the weather is nice and we walk through the old town", "das Wetter ist schön und wir gehen durch die alte Stadt"


def test_evidence_is_fused_and_wordless_texts_have_no_language(spark):
    texts = [(ENGLISH, "en")] * 4000 + [(GERMAN, "de")] * 4000
    model = E.learn(spark.createDataFrame(texts, "text string, lang string"))
    rows = [(1, ENGLISH, "de"), (2, GERMAN, None), (3, None, "en"), (4, "123 !?", "en"), (5, "погода сегодня хорошая и мы идём гулять", "en"), (6, "7 a", "en")]
    rows += [(i, ENGLISH, "en") for i in range(10, 20)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, language string")
    found = E.identify(frame, model, "text", F.col("language"), F.lit("org"), F.lit("host"))
    assert {r.doc_id: r.language for r in found.where("doc_id < 10").collect()} == {1: "en", 2: "de", 3: None, 4: None, 5: None, 6: "en"}
    assert E.identify(frame.limit(0), model, "text", F.lit(""), F.lit(""), F.lit("")).count() == 0


def test_rare_languages_are_learned_and_random_letters_have_none(spark):
    # made-up texts: 300 languages of one text each beside a common one, and letters in random order
    choose = np.random.default_rng(5)
    letters = lambda n: "".join(choose.choice(list("abcdefghijklmnopqrstuvwxyz "), n))
    words = {f"l{i}": [letters(5).replace(" ", "e") for _ in range(12)] for i in range(300)}
    sentence = lambda name: " ".join(choose.choice(words[name], 40))
    labelled = [(f"{ENGLISH} {i}", "en") for i in range(30_000)] + [(sentence(name), name) for name in words]
    model = E.learn(spark.createDataFrame(labelled, "text string, lang string"))
    assert model.languages == sorted(["en", *words])
    rows = [(name, sentence(name)) for name in words] + [("en", ENGLISH)] + [(None, letters(400)) for _ in range(20)]
    found = E.identify(spark.createDataFrame(rows, "name string, text string"), model, "text", F.lit(""), F.lit(""), F.lit(""))
    assert [r for r in found.collect() if r.language != r.name] == []


def test_terms_are_learned_without_copied_words_and_found_in_disguise(spark):
    # "grumbler" is a made-up insult; "copied" comes in one toxic text only, which has many near copies
    choose = np.random.default_rng(2)
    words = lambda n: [f"w{i}" for i in choose.integers(0, 400, n)]
    toxic = [(" ".join([*words(9), "grumbler", *words(9)]), 1) for _ in range(60)]
    copies = [(f"{i} this text was copied with grumbler in it", 1) for i in range(30)]
    clean = [(" ".join(words(20)), 0) for _ in range(400)]
    lexicon = X.learn(spark.createDataFrame(toxic + copies + clean, "text string, toxic int"))
    assert list(lexicon.weights) == ["grumbler"]
    rows = [(1, "you GRUMBLER you"), (2, "you gruмb1er".replace("1", "l") + " there"), (3, "all is well"), (4, None), (5, "")]
    scores = {r.doc_id: r.score for r in X.score(spark.createDataFrame(rows, "doc_id long, text string"), lexicon).collect()}
    assert min(scores[1], scores[2]) > 0.5 > max(scores[3], scores[4], scores[5])
    assert X.learn(spark.createDataFrame(clean, "text string, toxic int")).weights == {}


def test_rare_terms_are_learned_beside_a_common_one(spark):
    # "grumbler" and "snarfle" are made-up insults; the second is in fewer than one in a hundred toxic texts
    choose = np.random.default_rng(3)
    words = lambda n: [f"w{i}" for i in choose.integers(0, 5000, n)]
    toxic = [(" ".join([*words(9), "snarfle" if i < 12 else "grumbler", *words(9)]), 1) for i in range(1500)]
    clean = [(" ".join(words(20)), 0) for _ in range(6000)]
    assert set(X.learn(spark.createDataFrame(toxic + clean, "text string, toxic int")).weights) == {"grumbler", "snarfle"}


def test_main_text_of_marked_and_unmarked_pages(spark):
    assert T.main_text("<nav>menu</nav><article><h1>A&amp;B</h1><p>x<b>y</b><br>z<script>no</script><div class=comments>no</div></article>tail") == "A&B xy z"
    assert T.main_text(None) == T.main_text("<p class='cookie notice'>no</p>") == ""
    page = "<body><div class=top>Always the same</div><div class=text><p>Article number {0} has its own words</div></body>"
    rows = [(i, "http://a.org", page.format(i)) for i in range(12)] + [(99, None, None)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in T.extract(frame, "html", F.col("url")).collect()}
    assert found == {i: f"Article number {i} has its own words" for i in range(12)} | {99: ""}


def test_articles_survive_their_wrappers_and_lose_headers_and_comments():
    article = "<article><header>By Ann</header><h1>Title</h1><p class='social-studies'>Text</p><p class=share>no</p></article>"
    assert T.main_text(f"<div class='layout with-sidebar'>{article}</div>") == "Title Text"
    assert T.main_text(f"<div class=sidebar><article>Teaser</article></div>{article}") == "Title Text"
    assert T.main_text("<div><p>Story</p></div><ol class=comments><li><article>A long reader comment</article></ol>") == "Story"


def test_blocks_repeated_inside_articles_are_removed_but_not_those_of_copies(spark):
    # made-up pages: the first host repeats a block in different articles, the second has near copies of one article
    page = "<article><h1>{0}</h1><p>Words of page {1}</p><div class=box>Same on each page</div><section>Part {1}</section></article>"
    rows = [(i, "a", page.format(f"Title {i}", i)) for i in range(12)] + [(i, "b", page.format("Title", i)) for i in range(12, 24)]
    rows += [(30, "a", ""), (31, "c", "<article>" + "long text " * 200_000 + "</article>"), rows[0]]
    frame = spark.createDataFrame(rows, "page_id long, host string, html string").withColumns({"text": F.lit(1), "node": F.lit("own")})
    found = T.extract(frame, "html", F.col("host")).collect()
    assert len(found) == len(rows) and {r.node for r in found} == {"own"}
    texts = {r.page_id: r.text for r in found}
    assert {i: texts[i] for i in range(12)} == {i: f"Title {i} Words of page {i} Part {i}" for i in range(12)}
    assert {i: texts[i] for i in range(12, 24)} == {i: f"Title Words of page {i} Same on each page Part {i}" for i in range(12, 24)}
    assert texts[30] == "" and len(texts[31]) == 2_000_000 - 1
    assert T.extract(frame.limit(0), "html", F.col("host")).count() == 0


def test_replies_follow_their_quotes(spark):
    rows = [
        (1, 1, "Shall we meet?\nOn Monday?"), (1, 2, "Off topic"),
        (1, 3, "On Sunday, Ann wrote:\n> Shall  we meet?\n> On Monday?\nYes, at noon."),
        (1, 4, "> > On Monday?\n> yes, at noon.\nFine."), (1, 5, "> Never written\nWhat?"), (1, 6, None), (None, 1, "> Off topic\nx"), (2, 1, "> Off topic\nx"),
    ]
    found = Q.reply_order(spark.createDataFrame(rows, "conv_id long, turn long, text string"))
    assert {(r.conv_id, r.turn): (r.text, r.parent, r.thread, r.depth) for r in found.collect()} == {
        (1, 1): (rows[0][2], None, 1, 0), (1, 2): ("Off topic", None, 2, 0), (1, 3): ("Yes, at noon.", 1, 1, 1), (1, 4): ("Fine.", 3, 1, 2),
        (1, 5): ("What?", None, 5, 0), (1, 6): ("", None, 6, 0), (None, 1): ("x", None, 1, 0), (2, 1): ("x", None, 1, 0),
    }


def test_nearest_vectors_equal_brute_force(spark):
    choose = np.random.default_rng(4)
    rows = [(i, choose.normal(size=8).tolist()) for i in range(300)] + [(7, [1.0] * 8)] * 3 + [(400, None), (401, [float("nan")] * 8), (402, [None] * 8), (403, [2.0])]
    found = M.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 50 == 0, 5)
    valid = [(i, np.floor(np.array(v + [0] * (8 - len(v))) * 1024)) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    expected = []
    for n, (query, a) in enumerate(valid):
        if query % 50 == 0:
            scores = sorted((-int(a @ b), i) for m, (i, b) in enumerate(valid) if m != n)[:5]
            expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_few_equal_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    few = M.top_k(spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.5, 0.0]), (2, None)], schema), F.col("id") == 0, 5)
    assert [tuple(r) for r in few.collect()] == [(0, 1, 1, 512 * 1024)]
    equal = M.top_k(spark.createDataFrame([(i, [1.0, -1.0]) for i in range(9)], schema), F.col("id") == 4, 3)
    assert sorted((r.rank, r.id) for r in equal.collect()) == [(1, 0), (2, 1), (3, 2)]
    assert M.top_k(spark.createDataFrame([], schema), F.col("id") == 0, 5).count() == 0
