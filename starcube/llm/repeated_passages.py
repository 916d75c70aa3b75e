"""Removal of passages that an earlier document has already, by matching against suffix automata.

A suffix automaton of the earlier documents' words tells, while a later document streams past it, how long a
passage ending at each word occurs in them. Every word of a passage of at least ``window`` words goes.

One automaton of all documents would fit nowhere, and sending every shard of it to every document would read
the corpus once a shard. So only text that may repeat is compared, and each piece of it meets one shard. Of the
short word sequences within a window, that of the smallest hash is its mark. Equal windows have equal
marks, so a document is cut into the pieces around its marks, and these are dealt out by mark. A mark with one
piece has nothing to match, and of equal pieces all but the earliest go without a match; tasks sort out their own
copies before anything is shuffled. The others are matched, shard by shard. Pieces of a mark that
very many have are cut into single windows, which are only ever equal or different.

* words are what ASCII white space parts, compared as they are; what is kept is joined by single spaces
* null text: stays null and has no words; a document of fewer words than a window loses none
* null keys are latest; rows of equal keys don't count as earlier than each other, nor does a document itself
* empty table: no rows; all columns are kept, with ``text`` changed, ``n_words`` and ``n_removed`` added or replaced
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starcube.llm.storage import apart, staged, table

WINDOW_WORDS = 13
MARK_WORDS = 6
#: Pieces of a mark with more of them than this are cut into windows.
HOT_MARK = 10_000
#: Marks whose copies a task sorts out at a time.
SORTED_MARKS = 1_000_000
#: Bytes of text in a shard, from which on it takes no further mark.
SHARD_BYTES = 2 << 20
#: Words whose hashes a worker keeps.
KNOWN_WORDS = 1_000_000

_BASE, _ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))  # odd, so it has an inverse


class SuffixAutomaton:
    """All passages of the word sequences added to it."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, following: dict, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _target(self, state: int, word) -> int:
        """Where ``word`` leads from ``state``, as a state of its own for passages of just that length."""
        found = self.next[state][word]
        if self.length[found] == self.length[state] + 1:
            return found
        copy = self._state(self.length[state] + 1, dict(self.next[found]), self.link[found])
        self.link[found] = copy
        while state >= 0 and self.next[state].get(word) == found:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._target(last, word)
                continue
            new, state = self._state(self.length[last] + 1, {}, 0), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._target(state, word)
            last = new

    def statistics(self, words: list) -> list[int]:
        """For each word, the length of the longest passage that ends there and has been added."""
        state, length, found = 0, 0, []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            found.append(length)
        return found


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = number = xxhash.xxh64_intdigest(word)
        return number


def marks(hashes: np.ndarray, window: int) -> np.ndarray:
    """A column for each mark of a document: its hash, that of its piece, its first window, the number of its windows."""
    size = min(MARK_WORDS, window)
    if len(hashes) < window:
        return np.zeros((4, 0), np.uint64)
    grams = np.zeros(len(hashes) - size + 1, np.uint64)
    for start in range(size):
        grams = grams * _BASE + hashes[start : start + len(grams)]
    grams = (grams ^ grams >> np.uint64(31)) * _ODD
    grams ^= grams >> np.uint64(29)
    choices = np.lib.stride_tricks.sliding_window_view(grams, window - size + 1)
    places = choices.argmin(axis=1) + np.arange(len(choices))
    first = np.flatnonzero(np.diff(places, prepend=-1))
    n = np.diff(first, append=len(places))
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(hashes) - 1, _BASE)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers, dtype=np.uint64)])
    pieces = (sums[first + n + window - 1] - sums[first]) * _inverse(first) * _ODD + n.astype(np.uint64)
    return np.stack([grams[places[first]], (pieces ^ pieces >> np.uint64(29)) * _ODD, first.astype(np.uint64), n.astype(np.uint64)])


def _inverse(powers: np.ndarray) -> np.ndarray:
    """``_BACK`` to each of the ascending powers."""
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(int(powers[-1]), _BACK)]))[powers]


def _texts(column: pa.Array) -> list[list[bytes]]:
    return [(text or b"").split() for text in column.cast(pa.binary()).to_pylist()]


_PIECE = {"mark": np.int64, "piece": np.int32, "doc": np.int64, "copy": np.int32, "first": np.int32, "n": np.int32, "again": bool}
_PIECES = "mark long, piece int, doc long, copy int, first int, n int, again boolean"


def _batch(rows: dict[str, np.ndarray], chosen: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(column[chosen]) for name, column in rows.items()})


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether a row differs from the one before it."""
    return np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)])


def _marks(window: int):
    """The pieces of a task's documents. Of equal ones, all but those of the earliest document are known to come again."""

    def pieces(parts):
        rows = {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
        order = np.lexsort((rows["doc"], rows["piece"], rows["mark"]))
        rows = {name: column[order] for name, column in rows.items()}
        new = _changes(rows["mark"], rows["piece"])
        rows["again"] = rows["doc"] > rows["doc"][np.flatnonzero(new)[np.cumsum(new) - 1]]
        # those have no more to find out from others of their mark, so they needn't meet them
        rows["mark"][rows["again"]] ^= rows["doc"][rows["again"]] * 0x5851F42D4C957F2D + rows["first"][rows["again"]]
        return _batch(rows, slice(None))

    def run(batches):
        known, held, size = _Hashes(), [], 0
        for batch in batches:
            found = [marks(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)), window) for words in _texts(batch.column("text"))]
            if not found:
                continue
            counts = [own.shape[1] for own in found]
            mark, piece, first, n = np.concatenate(found, axis=1)
            own = {"mark": mark.view(np.int64), "piece": (piece >> np.uint64(32)).astype(np.uint32).view(np.int32)}
            own |= {name: np.repeat(batch.column(name).to_numpy(), counts) for name in ("doc", "copy")}
            held.append(own | {"first": first.astype(np.int32), "n": n.astype(np.int32)})
            size += len(mark)
            if size > SORTED_MARKS:
                yield pieces(held)
                held, size = [], 0
        if size:
            yield pieces(held)

    return run


def _copies(batches):
    """Of sorted pieces, those that come again, and those to be matched: the earliest of each, if their mark has several.

    One piece is held back from batch to batch, as its mark may go on.
    """
    held, several = None, False
    for batch in batches:
        rows = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in _PIECE}
        if held is not None:
            rows = {name: np.concatenate([held[name], column]) for name, column in rows.items()}
        if not len(rows["doc"]):
            continue
        new_mark = _changes(rows["mark"])
        new = new_mark | _changes(rows["piece"])
        firsts, of_mark = np.flatnonzero(new), np.cumsum(new_mark) - 1
        rows["again"] = rows["again"] | (rows["doc"] > rows["doc"][firsts[np.cumsum(new) - 1]])
        matched = np.bincount(of_mark[firsts]) > 1
        matched[0] |= several
        chosen = rows["again"] | matched[of_mark] | ~new
        last, several = firsts[-1], bool(matched[-1])
        chosen[last] = False
        held = {name: column[last : last + 1] for name, column in rows.items()}
        yield _batch(rows, chosen)
    if held is not None:
        yield _batch(held, held["again"] | several)


def _cut_out(window: int):
    """The text of each piece, or the hash of each window if its mark is hot."""
    import xxhash

    def cut(words, found):
        for piece in found:
            first, n = piece["first"], piece["n"]
            if not piece["hot"]:
                yield piece["mark"], first, b" ".join(words[first : first + n + window - 1])
                continue
            for start in range(first, first + n):
                yield None, start, xxhash.xxh3_128_digest(b" ".join(words[start : start + window]))

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                found = [list(cut(words, own)) for words, own in zip(_texts(part.column("text")), part.column("pieces").to_pylist(), strict=True)]
                rows = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
                mark, first, words = zip(*(row for f in found for row in f), strict=True)
                columns = [pa.array(mark, pa.int64()), pa.array(first, pa.int32()), pa.array(words, pa.binary())]
                yield pa.RecordBatch.from_arrays([*columns, part.column("doc").take(rows), part.column("copy").take(rows)], ["mark", "first", "words", "doc", "copy"])

    return run


def _shards(batches) -> Iterator[list[tuple]]:
    """Rows sorted by mark, in lists of bounded size that part no mark's rows."""
    rows, size = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if size > SHARD_BYTES and row[0] != rows[-1][0]:
                yield rows
                rows, size = [], 0
            rows.append(row)
            size += len(row[-1])
    yield rows


def _match(window: int):
    """Windows that pieces of earlier documents have: a shard's documents pass its automaton in turn, then join it."""

    def run(batches):
        for rows in _shards(batches):
            automaton, found = SuffixAutomaton(), []
            for doc, own in groupby(sorted(rows, key=itemgetter(1)), key=itemgetter(1)):
                texts = [(copy, first, words.split()) for _, _, copy, first, words in own]
                for copy, first, words in texts:
                    ends = [end for end, length in enumerate(automaton.statistics(words)) if length >= window]
                    found += ((doc, copy, first + end - window + 1, 1) for end in ends)
                for _, _, words in texts:
                    automaton.add(words)
            columns = zip(*found, strict=True) if found else [[]] * 4
            kinds = {"doc": pa.int64(), "copy": pa.int32(), "first": pa.int32(), "n": pa.int32()}
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds.values(), strict=True)], list(kinds))

    return run


def repeated_windows(texts: DataFrame, window: int = WINDOW_WORDS, hot: int = HOT_MARK) -> DataFrame:
    """``spans``, by ``doc`` and ``copy``: the first and the number of the windows that a smaller ``doc`` has already."""
    found = texts.mapInArrow(_marks(window), _PIECES).repartition("mark").sortWithinPartitions("mark", "piece", "doc")
    found = staged(found.mapInArrow(_copies, _PIECES).drop("piece"), "pieces")
    matched = found.where("not again")
    common = matched.groupBy("mark").count().where(F.col("count") > hot).select("mark", F.lit(True).alias("hot"))
    own = F.struct("mark", "first", "n", F.coalesce("hot", F.lit(False)).alias("hot"))
    of_text = staged(matched.join(common, "mark", "left").groupBy("doc", "copy").agg(F.collect_set(own).alias("pieces")), "matched_pieces")
    words = texts.join(of_text, ["doc", "copy"]).mapInArrow(_cut_out(window), "mark long, first int, words binary, doc long, copy int")
    words = staged(words, "matched_words")
    pieces = words.where("mark is not null").select("mark", "doc", "copy", "first", "words").repartition("mark").sortWithinPartitions("mark")
    span = ["doc", "copy", "first", "n"]
    again = found.where("again").select(span).unionByName(pieces.mapInArrow(_match(window), "doc long, copy int, first int, n int"))
    windows = words.where("mark is null")
    earliest = windows.groupBy("words").agg(F.min("doc").alias("low"))
    again = again.unionByName(windows.join(earliest, "words").where("doc > low").withColumn("n", F.lit(1)).select(span))
    return staged(again.groupBy("doc", "copy").agg(F.collect_set(F.struct("first", "n")).alias("spans")), "repeated_windows")


def _cut(schema: pa.Schema, window: int):
    def run(batches):
        for batch in batches:
            texts, kept, counts = batch.column("text"), [], []
            for words, spans, known in zip(_texts(texts), batch.column("spans").to_pylist(), texts.is_valid().to_pylist(), strict=True):
                stays = np.ones(len(words), bool)
                for span in spans or ():
                    stays[span["first"] : span["first"] + span["n"] + window - 1] = False
                left = words if stays.all() else [words[i] for i in np.flatnonzero(stays)]
                kept.append(b" ".join(left).decode() if known else None)
                counts.append((len(words), len(words) - len(left)))
            n_words, n_removed = np.array(counts, np.int64).reshape(-1, 2).T
            columns = [batch.column("row"), pa.array(kept, schema.field("text").type), pa.array(n_words), pa.array(n_removed)]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return run


def without_repeated_passages(frame: DataFrame, text: str = "text", key: str = "doc_id", window: int = WINDOW_WORDS) -> DataFrame:
    """The rows without the passages of at least ``window`` words that rows of smaller keys have, and the numbers of words."""
    from pyspark.sql.pandas.types import to_arrow_schema

    rows = apart(frame, text)
    rows = rows.select("row", "text", F.coalesce(F.col("row")[key].cast("long"), F.lit((1 << 63) - 1)).alias("doc"), F.hash("text").alias("copy"))
    again = repeated_windows(rows.select("doc", "copy", "text"), window)
    schema = StructType([*rows.select("row", "text").schema, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    cut = rows.join(again, ["doc", "copy"], "left").select("row", "text", "spans").mapInArrow(_cut(to_arrow_schema(schema), window), schema)
    own = [c for c in frame.columns if c not in ("n_words", "n_removed")]
    return cut.select(*(F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in own), "n_words", "n_removed")


def document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document an earlier one has already, and a digest of the others."""
    kept = without_repeated_passages(table(spark, source_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
