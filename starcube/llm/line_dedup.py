"""Removal of lines that repeat an earlier line, exactly or but for a word or two.

Lines are compared by their words. Of lines that are the same, the earliest stays, by document and place.
A longer line also goes if an earlier one differs from it by one word that is replaced, added or missing.
Those are found in the lines' deletion neighbourhoods: each line emits a hashed key for every way to
leave out one word, equal keys are joined, and the words are compared to verify the distance. As one
change leaves the first or second half of a line as it is, only lines that share a half emit their keys.

Of the lines left, one of ``LONG_WORDS`` words or more also goes if an earlier one has the same words but for
two. There are too many ways to leave out two words, so they are narrowed down: a line first leaves out two
eighths of itself, and only where another line gives the same key does it leave out eighths of those, and so on
down to single words. Such lines share one of their thirds.

A key names its earliest line to all others, so a key that many lines share gives no pairs of them.

* blank lines always stay; lines under ``NEAR_WORDS`` words go only if an earlier line is the same
* null text: stays null; a document may end up with an empty text, but stays
* null ids count as latest; rows of equal id and text are one document, and each keeps the same lines
* empty table: no rows; all columns are kept, with ``text`` changed and ``n_removed`` added or replaced
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from starcube.llm.storage import apart, small, staged, table, together

#: Lines of at least so many words may differ by one.
NEAR_WORDS = 5
#: Lines of at least so many words may have two others.
LONG_WORDS = 40

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))  # odd, so it has an inverse
_ODD = np.uint64(0xC2B2AE3D27D4EB4F)


def _hash(text: str, seed: int = 0) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(text, seed)


def _longs(numbers) -> pa.Array:
    return pa.array(np.array(numbers, np.uint64).view(np.int64))


def _parts(words: list[str]) -> list[int]:
    """Keys of which near lines share one: the line's first and last part, as if it had a word less too, and the middle."""
    n = len(words)
    if n < NEAR_WORDS:
        return [0] * 5
    keys = []
    for size in (n, n - 1):
        part = size // (3 if size >= LONG_WORDS else 2)
        keys += [_hash(" ".join(words[:part]), 3 * size), _hash(" ".join(words[n - part :]), 3 * size + 1)]
    return [*keys, _hash(" ".join(words[n // 3 : n - n // 3]), 3 * n + 2) if n >= LONG_WORDS else 0]


_LINES = "doc long, copy long, n int, line long, line2 long, a long, b long, c long, d long, e long"


def _lines(batches):
    for batch in batches:
        places, keys = [], []
        for doc, copy, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for n, line in enumerate((text or "").split("\n")):
                words = line.split()
                if words:
                    plain = " ".join(words)
                    places.append((doc, copy, n))
                    keys.append([_hash(plain), _hash(plain, 1), *_parts(words)])
        columns = list(zip(*places, strict=True)) or [[]] * 3
        hashed = np.array(keys, np.uint64).reshape(-1, 7)
        kinds = (pa.int64(), pa.int64(), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)] + [_longs(c) for c in hashed.T], ["doc", "copy", "n", "line", "line2", "a", "b", "c", "d", "e"]
        )


def _sums(words: list[str]) -> np.ndarray:
    """Running sums of the words' hashes, each multiplied by a power for its place."""
    power = np.concatenate([[np.uint64(1)], np.cumprod(np.full(len(words), _BASE))])
    terms = np.array([_hash(w) for w in words], np.uint64) * power[:-1]
    return np.concatenate([[np.uint64(0)], np.cumsum(terms, dtype=np.uint64)])


def neighbourhood(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys and their kinds: 0 a word replaced, 1 a word left out, 2 the whole line."""
    n = len(words)
    place = np.arange(n, dtype=np.uint64)
    sums = _sums(words)
    terms = np.diff(sums)
    replaced = ((sums[-1] - terms) * _ODD ^ (place * np.uint64(2) + np.uint64(1)) * _BASE) * _ODD + np.uint64(n)
    left_out = np.unique(sums[:-1] + (sums[-1] - sums[1:]) * _BACK) * _ODD + np.uint64(n - 1)
    keys = np.concatenate([replaced, left_out, sums[-1:] * _ODD + np.uint64(n)])
    return keys, np.repeat(np.array([0, 1, 2], np.int32), [n, len(left_out), 1])


def _neighbourhoods(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            found = [neighbourhood(text.split()) for text in part.column("text").to_pylist()]
            rows = pa.array(np.repeat(np.arange(len(found)), [len(k) for k, _ in found]))
            keys = np.concatenate([k for k, _ in found])
            kinds = np.concatenate([k for _, k in found])
            yield pa.RecordBatch.from_arrays([_longs(keys), pa.array(kinds), part.column("first").take(rows), part.column("line").take(rows)], ["key", "kind", "first", "line"])


def one_word_apart(a: list[str], b: list[str]) -> bool:
    """Whether one replaced, added or missing word makes the lines equal."""
    if abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


def two_words_replaced(a: list[str], b: list[str]) -> bool:
    """Whether the lines have the same words but for two at most."""
    return len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) <= 2


def _verified(near):
    def run(batches):
        for batch in batches:
            right = [near(x.split(), y.split()) for x, y in zip(batch.column("text").to_pylist(), batch.column("other").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("line").filter(pa.array(right, pa.bool_()))], ["line"])

    return run


def _near_an_earlier(pairs: DataFrame, known: DataFrame, near) -> DataFrame:
    """``line`` of the pairs of ``line`` and ``other_line`` whose words are ``near``."""
    both = pairs.distinct().join(known.select("line", "text"), "line").join(known.select(F.col("line").alias("other_line"), F.col("text").alias("other")), "other_line")
    return both.select("line", "text", "other").mapInArrow(_verified(near), "line long").distinct()


def _eighths(start: int, stop: int) -> list[tuple[int, int]]:
    edges = sorted({start + (stop - start) * k // 8 for k in range(9)})
    return list(zip(edges, edges[1:], strict=False))


def narrower(gaps: list[int]) -> list[tuple[int, int, int, int]]:
    """The pairs of eighths of two gaps, which are the same or apart, each as start and stop."""
    first, second = _eighths(*gaps[:2]), _eighths(*gaps[2:])
    same = gaps[:2] == gaps[2:]
    return [(*x, *y) for i, x in enumerate(first) for y in second[i if same else 0 :]]


def without_gaps(sums: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Keys of the words outside of each pair of gaps, from the line's running sums."""
    a, b, c, d = gaps.T
    rest = sums[-1] - (sums[b] - sums[a]) - np.where(a == c, np.uint64(0), sums[d] - sums[c])
    place = np.zeros(len(gaps), np.uint64)
    for edge in gaps.T.astype(np.uint64):
        place = place * _BASE + edge
    return (rest * _ODD ^ place) * _ODD + np.uint64(len(sums))


def _gap_keys(batches):
    """Keys of each long line for every pair of gaps that is narrower than those it comes with."""
    for batch in batches:
        keys, pairs, rows, size = [], [], [], 0

        def found():
            origin = np.repeat(*np.array(rows).T)
            edges = pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(pairs).astype(np.int32).ravel()), 4).cast(pa.list_(pa.int32()))
            return pa.RecordBatch.from_arrays([_longs(np.concatenate(keys)), batch.column("line").take(origin), batch.column("first").take(origin), edges], ["key", "line", "first", "gaps"])

        for row, (text, wide) in enumerate(zip(batch.column("text"), batch.column("gaps"), strict=True)):
            words = text.as_py().split()
            if len(words) < LONG_WORDS:
                continue
            sums = _sums(words)
            for pair in wide.as_py() or [[0, len(words)] * 2]:
                pairs.append(np.array(narrower(pair)))
                keys.append(without_gaps(sums, pairs[-1]))
                rows.append((row, len(pairs[-1])))
                size += len(pairs[-1])
                if size > 50_000:
                    yield found()
                    keys, pairs, rows, size = [], [], [], 0
        if rows:
            yield found()


def _lines_but_for_two_words(known: DataFrame) -> DataFrame:
    """``line`` of the long lines that have the words of an earlier one but for two."""
    wanted = known.withColumn("gaps", F.lit(None).cast("array<array<int>>"))
    while True:
        keys = staged(wanted.mapInArrow(_gap_keys, "key long, line long, first struct<doc: long, copy: long, n: int>, gaps array<int>"), "gap_keys")
        entry = F.struct("first", "line")
        shared = staged(keys.groupBy("key").agg(F.min(entry).alias("earliest"), F.max(entry).alias("latest")).where("earliest != latest").drop("latest"), "equal_gap_keys")
        found = staged(keys.join(small(shared), "key"), "lines_with_gaps")
        if not found.where("gaps[1] - gaps[0] > 1 or gaps[3] - gaps[2] > 1").limit(1).count():
            pairs = found.where("earliest.line != line").select("line", F.col("earliest.line").alias("other_line"))
            return _near_an_earlier(pairs, known, two_words_replaced)
        wanted = found.groupBy("line").agg(F.collect_set("gaps").alias("gaps")).join(known, "line")


def _near_lines(firsts: DataFrame, texts: DataFrame) -> DataFrame:
    """``line`` of the distinct lines that are one word apart from an earlier one, or two if they are long."""
    parts = firsts.where("a != 0 or b != 0").select("line", F.explode(F.array(*"abcde")).alias("part")).where("part != 0")
    shared = staged(parts.groupBy("part").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low != high").select("part"), "shared_parts")
    likely = staged(parts.join(small(shared), "part", "left_semi").select("line").distinct(), "likely_lines")
    places = staged(firsts.join(small(likely), "line", "left_semi").select("line", "first"), "likely_places")
    # each line's text, from its first place alone
    wanted = places.select("line", "first", F.col("first.doc").alias("doc"), F.col("first.copy").alias("copy"), F.col("first.n").alias("n"))
    of_doc = staged(wanted.groupBy("doc", "copy").agg(F.collect_list(F.struct("n", "line", "first")).alias("own")), "likely_documents")
    spread = texts.join(small(of_doc), ["doc", "copy"]).dropDuplicates(["doc", "copy"]).select(F.split("text", "\n").alias("lines"), F.explode("own").alias("own"))
    known = staged(spread.select("own.line", "own.first", F.get("lines", F.col("own.n")).alias("text")), "likely_texts")
    keys = known.mapInArrow(_neighbourhoods, "key long, kind int, first struct<doc: long, copy: long, n: int>, line long")
    entry = F.struct("first", "line")
    groups = keys.groupBy("key").agg(
        F.min(F.when(F.col("kind") != 2, entry)).alias("open"), F.min(F.when(F.col("kind") == 2, entry)).alias("whole"), F.count("*").alias("n")
    )
    groups = staged(groups.where("n > 1").drop("n"), "equal_keys")
    earlier = F.when(F.col("kind") == 1, F.col("whole")).otherwise(F.col("open"))
    pairs = keys.join(small(groups), "key").select("line", "first", earlier.alias("earlier")).where("earlier.first < first")
    near = staged(_near_an_earlier(pairs.select("line", F.col("earlier.line").alias("other_line")), known, one_word_apart), "lines_a_word_apart")
    left = staged(known.join(small(near), "line", "left_anti"), "lines_left")
    return near.union(_lines_but_for_two_words(left))


def _keep(schema: pa.Schema):
    def run(batches):
        for batch in batches:
            texts, removed = batch.column("text").to_pylist(), batch.column("removed").to_pylist()
            for i, places in enumerate(removed):
                if places:
                    gone = set(places)
                    texts[i] = "\n".join(line for n, line in enumerate(texts[i].split("\n")) if n not in gone)
            counts = pa.array([len(places or ()) for places in removed], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, schema.field("text").type), counts], schema=schema)

    return run


def _without_repeated_lines(frame: DataFrame, text: str, key: str) -> DataFrame:
    """``row``, the other columns, ``text`` without the lines that repeat an earlier one, and ``n_removed``."""
    from pyspark.sql.pandas.types import to_arrow_schema

    doc = F.coalesce(frame[key].cast("long"), F.lit((1 << 63) - 1))
    texts = frame.select(doc.alias("doc"), F.xxhash64(frame[text]).alias("copy"), frame[text].alias("text"))
    lines = staged(texts.mapInArrow(_lines, _LINES), "lines")
    place = F.struct("doc", "copy", "n")
    firsts = lines.groupBy("line", "line2").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), *(F.any_value(k).alias(k) for k in "abcde")
    )
    firsts = staged(firsts, "distinct_lines")
    near = _near_lines(firsts, texts)
    gone = firsts.join(near.withColumn("near", F.lit(True)), "line", "left").where("near or first != last")
    gone = staged(gone.select("line", "line2", "first", F.coalesce("near", F.lit(False)).alias("near")), "repeated_lines")
    removed = lines.select("doc", "copy", "n", "line", "line2").join(small(gone), ["line", "line2"]).where(F.col("near") | (place != F.col("first")))
    of_doc = staged(removed.groupBy("doc", "copy").agg(F.collect_set("n").alias("removed")), "removed_lines")
    known = apart(frame, text).withColumns({"doc": F.coalesce(F.col("row")[key].cast("long"), F.lit((1 << 63) - 1)), "copy": F.xxhash64("text")})
    schema = StructType([*known.select("row", "text").schema, StructField("n_removed", IntegerType())])
    joined = known.join(small(of_doc), ["doc", "copy"], "left").select("row", "text", "removed")
    return joined.mapInArrow(_keep(to_arrow_schema(schema)), schema)


def dedup_lines(frame: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows without the lines that repeat an earlier one, and ``n_removed``, the number of those."""
    rows = _without_repeated_lines(frame, text, key)
    own = [F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in frame.columns if c != "n_removed"]
    return rows.select(*own, "n_removed")


def documents_with_new_lines(documents: DataFrame) -> DataFrame:
    """The documents without repeated lines, with their own columns."""
    return together(_without_repeated_lines(documents, "text", "doc_id"), documents.columns)


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without repeated lines, and how many were removed."""
    return dedup_lines(table(spark, source_dir, "documents").select("doc_id", "text"))
