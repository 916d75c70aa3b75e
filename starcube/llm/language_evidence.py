"""Language identification that fuses the text with what its markup, address and host suggest.

The text's evidence is its likelihood under a model of byte trigrams for each language, tempered since
neighbouring trigrams aren't independent. Other evidence is learned from the corpus itself by grouped
aggregation of what the texts alone suggest: which languages go with a declared language and with a
host. A host's shares are smoothed by those of its address suffix, and these by those of all rows; a row's
own share is left out of its host's and suffix's. Declared codes that are often wrong count for little.

A row has no language if its text has no letters, or if every language explains it far worse than chance.
Every language of the labelled texts is learned, however rare. A trigram that a language's texts don't have
is as unlikely in each language, so a language of few texts neither takes in everything nor shuts out its own.

* null or empty text: no language (null) and probability 0
* null declared language, suffix or host: each null is a value like any other
* repeated rows: each gets the same result; empty table: no rows
* no labelled texts to learn from: no language for any row
* all columns are kept; added ones replace any of the same name
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from starcube.llm.storage import apart, staged, table, together

#: Different texts that each language is learned from, about; a random choice by hash if it has more.
TEXTS_OF_A_LANGUAGE = 5_000
TRIGRAMS = 1 << 14  # hashed
#: Share of every language's trigrams that may be any, all equally likely.
ANY_TRIGRAM = 0.02
#: Languages that a worker counts at a time.
COUNTED_LANGUAGES = 500
#: Rows of an outer group that weigh as much as the group's own.
SMOOTHING = 5.0

_LETTER = re.compile(r"[^\W\d_]")
_TAGS = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^<>]*>")


#: Fewer trigrams than this don't tell that a text is in no known language.
TELLING = 30
#: A text is in no language if its mean log-likelihood ratio to equally likely trigrams is below this. Texts reach
#: 0.5 and more in a language learned from one other text; random letters stay below -2.7 in any.
LEAST_RATIO = -2.6


def _trigrams(text: str) -> np.ndarray:
    """Hashes of the text's trigrams of letters and white space; numbers and signs say nothing about language."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    fit = (data >= 97) & (data != 123) & (data != 124) & (data != 125) | (data <= 32)
    return ((data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(18))[fit[:-2] & fit[1:-1] & fit[2:]]


@dataclass
class TrigramModel:
    languages: list[str]
    logs: np.ndarray  # of ratios to equally likely trigrams; a row for each trigram, a column for each language

    def evidence(self, text: str | None) -> list[float] | None:
        """A log-likelihood for each language, or None if the text is in none."""
        if not text or not self.languages or not _LETTER.search(text):
            return None
        counts = np.bincount(_trigrams(text), minlength=TRIGRAMS)
        used = np.flatnonzero(counts)
        total = counts[used] @ self.logs[used]
        n = max(1, counts.sum())
        if n >= TELLING and total.max() / n < LEAST_RATIO:
            return None
        return ((total - total.max()) / np.sqrt(n)).tolist()


def _counted(counts: dict[str, np.ndarray]):
    for language, own in counts.items():
        used = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(used)), pa.array(used), pa.array(own[used])], ["language", "trigram", "n"])
    counts.clear()


def _count(batches):
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, language in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if language not in counts and len(counts) == COUNTED_LANGUAGES:
                yield from _counted(counts)
            own = counts.setdefault(language, np.zeros(TRIGRAMS, np.int64))
            own += np.bincount(_trigrams(text), minlength=TRIGRAMS)
    yield from _counted(counts)


def learn(labelled: DataFrame, text: str = "text", language: str = "lang", texts: int = TEXTS_OF_A_LANGUAGE) -> TrigramModel:
    """A model of all languages of the labelled rows, each from about so many different whole texts or all it has."""
    known = labelled.select(labelled[text].alias("text"), labelled[language].alias("language")).where("text != '' and language is not null")
    sizes = known.groupBy("language").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / float(1 << 40)
    sample = known.join(F.broadcast(sizes), "language").where(place * F.col("texts") < texts).select("text", "language").distinct()
    # no more rows than trigrams times languages
    found = sample.mapInArrow(_count, "language string, trigram long, n long").groupBy("language", "trigram").agg(F.sum("n").alias("n")).toArrow()
    names = found["language"].combine_chunks().dictionary_encode()
    languages = sorted(names.dictionary.to_pylist())
    column = np.array([languages.index(name) for name in names.dictionary.to_pylist()], np.int64)
    shares = np.zeros((TRIGRAMS, len(languages)), np.float32)
    shares[found["trigram"].to_numpy(), column[names.indices.to_numpy()]] = found["n"].to_numpy()
    shares *= (1 - ANY_TRIGRAM) * TRIGRAMS / np.maximum(1, shares.sum(axis=0))
    return TrigramModel(languages, np.log(shares + np.float32(ANY_TRIGRAM)))


def _shares(evidence: np.ndarray) -> np.ndarray:
    """Probabilities from logarithms, row by row."""
    raised = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def _smoothed(own: np.ndarray, outer: np.ndarray) -> np.ndarray:
    """The group's shares, as if SMOOTHING more rows had come with the outer group's shares."""
    return (own + SMOOTHING * outer) / (own.sum(axis=1, keepdims=True) + SMOOTHING)


def _evidence(texts: pa.Array, model: TrigramModel, markup: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of the texts that are in a language, and a row of log-likelihoods for each of them."""
    plain = ((_TAGS.sub(" ", t or "") if markup else t) for t in texts.to_pylist())
    found = [(i, e) for i, e in enumerate(map(model.evidence, plain)) if e is not None]
    return np.array([i for i, _ in found], np.int64), np.array([e for _, e in found], np.float64).reshape(-1, len(model.languages))


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def identify(frame: DataFrame, model: TrigramModel, text: str, declared: Column, suffix: Column, host: Column, markup: bool = False) -> DataFrame:
    """Adds ``language`` and its ``probability``; the three columns say what is known beside the text."""
    from pyspark.sql.pandas.types import to_arrow_schema

    n = len(model.languages)
    if not n:
        return frame.withColumns({"language": F.lit(None).cast("string"), "probability": F.lit(0.0)})
    shared = frame.sparkSession.sparkContext.broadcast(model)
    groups = {"_declared": declared, "_suffix": suffix, "_host": host}
    keys = list(groups)
    known = frame.withColumns({k: F.coalesce(v.cast("string"), F.lit("")) for k, v in groups.items()})

    def alone(batches):
        for batch in batches:
            places, evidence = _evidence(batch.column("text"), shared.value, markup)
            if len(places):
                yield pa.RecordBatch.from_arrays([*(batch.column(k).take(pa.array(places)) for k in keys), _lists(_shares(evidence))], [*keys, "own"])

    summed = lambda rows: F.array(*(F.sum(F.col("own")[i]) for i in range(n))).alias(rows)
    own = known.select(*groups, F.col(text).alias("text")).mapInArrow(alone, "_declared string, _suffix string, _host string, own array<double>")
    counted = staged(own.groupBy(*groups).agg(summed("own")), "language_groups")
    total = np.array([x or 0.0 for x in counted.agg(summed("own")).first()[0]])
    overall = (total + 1.0) / (total.sum() + n)
    by_declared = staged(counted.groupBy("_declared").agg(summed("_by_declared")), "by_declared")
    by_suffix = staged(counted.groupBy("_suffix").agg(summed("_by_suffix")), "by_suffix")
    by_host = staged(counted.groupBy("_suffix", "_host").agg(summed("_by_host")), "by_host")
    # small tables of true size, which Spark broadcasts while they are small
    joined = known.join(by_declared, "_declared", "left").join(by_suffix, "_suffix", "left").join(by_host, ["_suffix", "_host"], "left")
    added = [StructField("language", StringType()), StructField("probability", DoubleType())]
    schema = StructType([*(f for f in frame.schema if f.name not in ("language", "probability")), *added])
    arrow = to_arrow_schema(schema)

    def fused(batches):
        names = np.array(shared.value.languages, object)
        for batch in batches:
            places, evidence = _evidence(batch.column(text), shared.value, markup)
            language, probability = np.full(batch.num_rows, None, object), np.zeros(batch.num_rows)
            if len(places):
                own = _shares(evidence)
                # a row with evidence has all its groups
                less = lambda group: np.maximum(batch.column(group).take(pa.array(places)).flatten().to_numpy().reshape(-1, n) - own, 0.0)
                prior = _smoothed(less("_by_host"), _smoothed(less("_by_suffix"), overall))
                given = np.log(_smoothed(less("_by_declared"), overall)) - np.log(overall)
                likely = _shares(evidence + np.log(prior) + given)
                language[places], probability[places] = names[likely.argmax(axis=1)], likely.max(axis=1)
            columns = [*(batch.column(name) for name in arrow.names[:-2]), pa.array(language, arrow.field("language").type), pa.array(probability)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return joined.mapInArrow(fused, schema)


def documents_in_a_language(documents: DataFrame) -> DataFrame:
    """The documents whose text is in some language, with their own columns."""
    found = identify(apart(documents), learn(documents), "text", F.col("row.lang"), F.lit(""), F.col("row.source"))
    return together(found.where("language is not null"), documents.columns)


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's language, from its text, the language its markup declares, and its address."""
    pages = table(spark, source_dir, "pages").select("page_id", "url", "html")
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"""(?is)<html\b[^>]*?\blang\s*=\s*["']?([a-z]+)""", 1))
    suffix = F.regexp_extract(host, r"([^.]*)$", 1)
    found = identify(pages, learn(table(spark, source_dir, "documents")), "html", declared, suffix, host, markup=True)
    return found.select("page_id", "url", declared.alias("declared"), "language", "probability")
