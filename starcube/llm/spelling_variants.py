"""Grouping of spelling variants: words one character apart, found among their sorted rotations.

A word with an end mark is written in all its rotations. The rotation that begins behind a character ends with
it, so it goes on from the same beginning as that of any word with another character in its place, and
from the whole rotation of the word without it. Sorted, these rotations lie side by side: one scan over each run
of equal beginnings finds all words that differ by one replaced, added or missing character. A run has no
more words than there are letters, whatever the table's size.

Each word's form is the commonest word near it, if that is much commoner; forms lead on to the root.

* words are runs of Latin letters, of which only A to Z are lower-cased
* null or empty text: no words; repeated rows count each time
* ties: of equally common words near a word, the first in code-point order is its form
* empty table: no rows; other columns of the input take no part
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.llm.storage import staged

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How many times commoner than a word its form is at least.
FORM_RATIO = 10
#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 500_000
#: Rotations of more characters than this are compared by a digest.
LONG_START = 64

END = "\0"  # sorts before all letters and is in no word


def _count(least: int):
    letters = re.compile(r"[A-Za-zÀ-ÿ]{%d,}" % least)

    def rows(counts):
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches):
        total = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total.update(letters.findall((text or "").encode().lower().decode()))  # of bytes: A to Z only
                if len(total) > COUNTED_WORDS:
                    yield rows(total)
                    total.clear()
        yield rows(total)

    return run


def word_counts(frame: DataFrame, text: str = "text", least: int = LEAST_LETTERS) -> DataFrame:
    """``word`` and ``n``, its number in all texts, of the words of at least ``least`` letters."""
    return frame.select(frame[text]).mapInArrow(_count(least), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def rotations(words: DataFrame) -> DataFrame:
    """Each word's rotations without the character before their start, and whole.

    ``start`` is the rotation without that character, ``skipped`` the character; of a whole rotation it is null.
    ``first`` is whether the character differs from the one before it: leaving out either gives the same word.
    """
    marked, place = F.concat("word", F.lit(END)), F.col("place")
    at = words.select("word", "n", F.explode(F.sequence(F.lit(1), F.char_length("word") + 1)).alias("place"))
    behind, before = F.substr(marked, place), F.substr(F.col("word"), F.lit(1), place - 1)
    whole = at.select("word", "n", F.concat(behind, before).alias("start"), F.lit(None).cast("string").alias("skipped"), F.lit(True).alias("first"))
    skipped = F.substr(F.col("word"), place, F.lit(1))
    open_ = at.where(place <= F.char_length("word")).select(
        "word", "n", F.concat(F.substr(marked, place + 1), before).alias("start"), skipped.alias("skipped"),
        ((place == 1) | (skipped != F.substr(F.col("word"), place - 1, F.lit(1)))).alias("first"),
    )
    # a very long word has as many rotations as letters: their digests take less room
    short = F.when(F.char_length("start") > LONG_START, F.md5("start")).otherwise(F.col("start"))
    return whole.unionByName(open_).withColumn("start", short)


def _scan(batches):
    """For every rotation of a sorted run: how many words are near its word there, and the commonest of them."""

    def near(run):
        best = sorted((-n, word, skipped is None, first) for word, n, skipped, first in run)
        # a whole rotation meets those that skip a character; of equal neighbouring characters, only the first
        longer = [x for x in best if x[3] and not x[2]]
        for word, _, skipped, first in run:
            others = longer if skipped is None else [x for x in best if first or not x[2]]
            n_near = len(others) - (skipped is not None)
            if n_near:
                top = next(x for x in others[:2] if x[1] != word)
                yield word, n_near, top[1], -top[0]

    def rows(found):
        kinds = (pa.string(), pa.int64(), pa.string(), pa.int64())
        columns = zip(*found, strict=True) if found else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["word", "n_near", "form", "form_n"])

    start, run = None, []
    for batch in batches:
        found = []
        for own, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if own != start:
                if len(run) > 1:
                    found += near(run)
                start, run = own, []
            run.append(row)
        yield rows(found)
    yield rows(list(near(run)) if len(run) > 1 else [])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, the number of words one character apart, and the commonest of those with its ``form_n``."""
    runs = rotations(words).select("start", "word", "n", "skipped", "first").repartitionByRange("start").sortWithinPartitions("start")
    found = runs.mapInArrow(_scan, "word string, n_near long, form string, form_n long")
    top = F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("top")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), top).select(
        "word", "n_near", F.col("top.form").alias("form"), (-F.col("top.order")).alias("form_n")
    )


def variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """``form``, ``root``, ``n_near`` and ``form_n`` beside each row of the distinct ``word`` and its ``n``."""
    words = staged(words, "words")
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("form_n") >= ratio * F.col("n")
    found = staged(near.select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n")
    ), "forms")
    # every step of a path is many times commoner than the last; each pass doubles the steps taken
    paths = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        on = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = staged(paths.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("went_on")), "roots")
        paths = longer.select("word", "root")
        if longer.where("went_on").isEmpty():
            break
    return found.join(paths, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def text_variants(texts: DataFrame, text: str = "text") -> DataFrame:
    """Every longer word that the texts have more than once, with its form and root."""
    return variants(word_counts(texts, text).where(F.col("n") >= LEAST_COUNT))
