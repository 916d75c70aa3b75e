"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other scripts and digits or signs that stand for
letters become the letters they imitate, and everything between words one space. The lexicon's terms are
beginnings of words with a weight each. The weights of a text's terms, except in exception phrases, are
summed, normalised by length and turned into a probability.

Lexicon, exceptions and curve are learned from labelled texts: a term is a beginning of words that is far
more frequent in toxic texts, and comes with many different neighbours there, so that the words of one
text that has many copies aren't taken for terms. An exception is a term with its neighbouring word, if
that phrase is mostly found in clean texts.

* null or empty text: no terms; the score is that of any text without terms
* no labelled toxic texts: an empty lexicon, and every score is under one half
* null or repeated keys, repeated rows: each row is scored by itself; labels of one key count as toxic if any is
* empty table: no rows
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.llm.storage import staged, table

#: Labelled texts that the lexicon is learned from, at most; a random choice by hash if there are more.
TRAINING_ROWS = 20_000
SHORTEST, LONGEST = 3, 12  # characters of a term
LEAST_TEXTS = 3
#: How much likelier, as a logarithm, a term's texts are with its own share of toxic ones than with that of all texts.
LEAST_EVIDENCE = 9.0
LEAST_NEIGHBOURS = 4
LEAST_WEIGHT = 3.0  # as a logarithm: 20 times as frequent in toxic texts

# Letters of other scripts, and digits and signs, with the Latin letter each is written for.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
_FOLD = str.maketrans(LOOK_ALIKES)
_BETWEEN = re.compile(r"[\W_]+")


def fold(text: str | None) -> str:
    """The folded words, each with a space before it, and a space at the end."""
    return f" {_BETWEEN.sub(' ', (text or '').lower().translate(_FOLD)).strip()} "


@dataclass
class Lexicon:
    weights: dict[str, float] = field(default_factory=dict)
    exceptions: frozenset[tuple[str, str]] = frozenset()
    curve: tuple[float, ...] = (-2.0, 0.0, 0.0)

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for term in self.weights:
            found.add_word(f" {term}", term)
        if self.weights:
            found.make_automaton()
        return found

    def matches(self, automaton, folded: str):
        """Each term found, with the word before it, its own word and the word after it."""
        if not self.weights:
            return
        for end, term in automaton.iter(folded):
            start = end - len(term) + 1
            stop = folded.index(" ", start)
            before = folded.rfind(" ", 0, start - 1) + 1 if start > 1 else 0
            after = folded.find(" ", stop + 1)
            yield term, folded[before : start - 1], folded[start:stop], folded[stop + 1 : after] if after > 0 else ""

    def features(self, automaton, text: str | None) -> tuple[float, float]:
        """Of the terms' weights: a logarithm of the sum, and one of the sum for every hundred words."""
        folded = fold(text)
        total = sum(
            self.weights[term]
            for term, before, word, after in self.matches(automaton, folded)
            if (before, word) not in self.exceptions and (word, after) not in self.exceptions
        )
        return math.log1p(total), math.log1p(100 * total / max(1, folded.count(" ") - 1))

    def score(self, automaton, text: str | None) -> float:
        base, by_sum, by_share = self.curve
        x, y = self.features(automaton, text)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, base + by_sum * x + by_share * y))))


def _beginnings(batches):
    counts: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            for term in {w[:n] for w in set(fold(text).split()) for n in range(SHORTEST, min(len(w), LONGEST) + 1)}:
                counts[term][toxic] += 1
    rows = [(k, clean, toxic) for k, (clean, toxic) in counts.items()]
    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64()))], ["term", "clean", "toxic"])


def _closed(found: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Terms without the beginnings that a telling longer term stands for, and without its further endings."""
    vague = {
        term[:n]
        for term, (texts, weight) in found.items()
        for n in range(SHORTEST, len(term))
        if term[:n] in found and (texts >= 0.95 * found[term[:n]][0] or 2 * texts >= found[term[:n]][0] and weight > found[term[:n]][1] + 0.7)
    }
    kept: dict[str, float] = {}
    for term in sorted(found, key=len):
        if term not in vague and not any(term[:n] in kept for n in range(SHORTEST, len(term))):
            kept[term] = found[term][1]
    return kept


def _fit(rows: list[tuple[float, float, int, int]]) -> tuple[float, ...]:
    """Logistic regression by Newton's method, with a small ridge."""
    x = np.array([(1, a, b) for a, b, _, _ in rows], float)
    y, n = np.array([r[2] for r in rows], float), np.array([r[3] for r in rows], float)
    w, ridge = np.zeros(3), np.diag([1e-6, 1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + ridge + 1e-9 * np.eye(3), x.T @ (n * y - n * p) - ridge @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(w.tolist())


def learn(labelled: DataFrame) -> Lexicon:
    """A lexicon from a bounded table of ``text`` and ``toxic``, 0 or 1; copies of a text count once."""
    spark = labelled.sparkSession
    sample = staged(labelled.groupBy("text").agg(F.max("toxic").cast("int").alias("toxic")), "toxicity_sample")
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_clean, n_toxic = totals.get(0, 0), totals.get(1, 0)
    if not n_toxic or not n_clean:
        return Lexicon()
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    part = lambda count, of: F.when(F.col(count) > 0, F.col(count) * F.log(F.col(count) * (n_clean + n_toxic) / ((F.col("clean") + F.col("toxic")) * of))).otherwise(0.0)
    evidence = part("toxic", n_toxic) + part("clean", n_clean)
    counted = sample.mapInArrow(_beginnings, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    proven = (F.col("toxic") >= LEAST_TEXTS) & (evidence >= LEAST_EVIDENCE) & (weight >= LEAST_WEIGHT)
    likely = {r.term: (r.toxic, r.weight) for r in counted.where(proven).withColumn("weight", weight).collect()}
    draft = spark.sparkContext.broadcast(Lexicon({term: w for term, (_, w) in likely.items()}))

    def neighbours(batches):
        automaton = draft.value.automaton()
        for batch in batches:
            rows = [(*m, toxic) for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True) for m in set(draft.value.matches(automaton, fold(text)))]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int32() if i == 4 else pa.string()) for i in range(5)], ["term", "before", "word", "after", "toxic"])

    around = staged(sample.mapInArrow(neighbours, "term string, before string, word string, after string, toxic int"), "toxicity_neighbours")
    varied = around.where("toxic = 1").groupBy("term").agg(F.countDistinct("before").alias("before"), F.countDistinct("after").alias("after"))
    # words of copied texts keep their neighbours; inserted ones have new ones nearly every time
    terms = {
        r.term: likely[r.term]
        for r in varied.collect()
        if min(r.before, r.after) >= max(LEAST_NEIGHBOURS, 0.3 * likely[r.term][0])
    }
    weights = _closed(terms)
    phrases = around.select("toxic", F.explode(F.array(F.struct(F.col("before").alias("a"), F.col("word").alias("b")), F.struct(F.col("word").alias("a"), F.col("after").alias("b")))).alias("p"))
    safe = phrases.groupBy("p").agg(F.avg("toxic").alias("share"), F.count("*").alias("n")).where("n >= 5 and share < 0.1")
    exceptions = frozenset((r.p.a, r.p.b) for r in safe.collect())
    lexicon = Lexicon(weights, exceptions)
    shared = spark.sparkContext.broadcast(lexicon)

    def measure(batches):
        automaton = shared.value.automaton()
        for batch in batches:
            found = [shared.value.features(automaton, text) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([round(f[i], 2) for f in found], pa.float64()) for i in (0, 1)] + [batch.column(1)], ["a", "b", "toxic"])

    points = sample.mapInArrow(measure, "a double, b double, toxic int").groupBy("a", "b").agg(F.avg("toxic").alias("y"), F.count("*").alias("n"))
    return Lexicon(weights, exceptions, _fit([tuple(r) for r in points.collect()]))


def score(frame: DataFrame, lexicon: Lexicon, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The key and the ``score`` of each row's text, from 0 to 1."""
    from pyspark.sql.pandas.types import to_arrow_schema

    shared = frame.sparkSession.sparkContext.broadcast(lexicon)
    schema = frame.select(frame[key]).schema.add("score", "double")
    arrow = to_arrow_schema(schema)

    def run(batches):
        automaton = shared.value.automaton()
        for batch in batches:
            scores = [shared.value.score(automaton, value) for value in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], schema=arrow)

    return frame.select(frame[key], frame[text]).mapInArrow(run, schema)


def held_out(key: str = "doc_id"):
    """A fifth of the keys, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_texts(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``text`` and ``toxic`` of at most so many labelled documents that aren't held out."""
    known = labels.where("doc_id is not null and toxic is not null").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # limited to so many rows, so small enough to broadcast
    return documents.join(F.broadcast(chosen.limit(rows)), "doc_id").select("text", "toxic").where("text is not null")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity score, by a lexicon learned from the labels that aren't held out."""
    documents = table(spark, source_dir, "documents").select("doc_id", "text")
    lexicon = learn(training_texts(documents, table(spark, source_dir, "labels")))
    return score(documents, lexicon).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
