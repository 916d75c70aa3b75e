"""Removal of benchmark passages from training documents.

The benchmark's windows of normalised words form a hash set, which is broadcast. Every document is
scanned for windows whose words all come from the benchmark; those are looked up by their words
themselves, so each hit is verified. Documents or only the hit passages can then be removed.

The set is broadcast in slices of a bounded number of characters, one pass over the documents each;
an ordinary benchmark is one slice.

* null, empty or wordless text: no words, no hits, never contaminated; such benchmark items have no window
* an item of fewer words than a window is one window by itself
* repeated items count once by their id; an item without an id marks words, but isn't listed
* empty benchmark: nothing is hit; empty documents: no rows
* all columns of the documents are kept; those that the scan adds replace any of the same name
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from starcube.llm.storage import apart, staged, table, together

WINDOW_WORDS = 13
#: A document is contaminated if at least one in so many of its words is hit.
ONE_IN = 20
#: Characters of benchmark text that are broadcast at a time.
SLICE_CHARS = 4_000_000

# Of UTF-8 bytes: digits, lower-case letters and everything beyond ASCII.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_ADDED = {"n_words": LongType(), "n_hit": LongType(), "items": ArrayType(StringType()), "hits": BinaryType()}


def words(text: str | None) -> list[bytes]:
    return _WORD.findall((text or "").encode().lower())


class Windows:
    """The windows of some benchmark items, and the numbers that their words have."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int):
        self.number: dict[bytes, int] = {}
        self.items: dict[bytes, set[str]] = {}
        self.sizes: set[int] = set()
        for item, text in items:
            ids = np.array([self.number.setdefault(w, len(self.number)) for w in words(text)], np.int32)
            if not len(ids):
                continue
            n = min(size, len(ids))
            self.sizes.add(n)
            for i in range(len(ids) - n + 1):
                self.items.setdefault(ids[i : i + n].tobytes(), set()).update([item] if item is not None else [])

    def scan(self, found: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurrence of a window, and the items of those windows."""
        ids = np.fromiter(map(self.number.get, found, repeat(-1)), np.int32, len(found))
        known = np.concatenate([[0], np.cumsum(ids >= 0)])
        edges, items = np.zeros(len(ids) + 1, np.int64), set()
        for n in self.sizes:
            for i in np.flatnonzero(known[n:] - known[:-n] == n).tolist() if len(ids) >= n else ():
                own = self.items.get(ids[i : i + n].tobytes())
                if own is not None:
                    edges[i] += 1
                    edges[i + n] -= 1
                    items |= own
        return np.cumsum(edges[:-1]) > 0, items


def _without(text: str, hit: np.ndarray) -> str:
    """The text without the stretches of hit words and what lies between them."""
    data, out, kept, last = text.encode(), [], 0, None
    for found, bad in zip(_WORD.finditer(data.lower()), hit, strict=True):
        if bad and last is None:
            out.append(data[kept : found.start()])
        if bad:
            last = kept = found.end()
        else:
            last = None
    return b"".join([*out, data[kept:]]).decode()


def _slices(benchmark: DataFrame, text: str, item: str):
    rows = benchmark.select(benchmark[item].cast("string").alias("item"), benchmark[text].alias("text")).where("text is not null")
    count = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // SLICE_CHARS
    for i in range(count):
        yield [tuple(r) for r in rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == i).collect()]


def scan(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    size: int = WINDOW_WORDS, cut: bool = False,
) -> DataFrame:
    """The documents with ``n_words``, ``n_hit`` and the sorted ``items`` whose windows occur.

    With ``cut``, hit passages are removed from the text after the last slice.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    slices = _slices(benchmark, item_text, item)
    for turn, items in enumerate(slices):
        if turn:
            documents = staged(documents, "scanned")
        schema = StructType([*(f for f in documents.schema if f.name not in _ADDED), *(StructField(k, v) for k, v in _ADDED.items())])
        windows = documents.sparkSession.sparkContext.broadcast(Windows(items, size))
        documents = documents.mapInArrow(_scan(windows, to_arrow_schema(schema), text, bool(turn)), schema)
    if cut:
        kept = documents.schema
        documents = documents.mapInArrow(_cut(to_arrow_schema(kept), text), kept)
    return documents.drop("hits")


def _scan(windows, schema: pa.Schema, text: str, again: bool):
    def run(batches):
        for batch in batches:
            before = zip(batch.column("items").to_pylist(), batch.column("hits").to_pylist(), strict=True) if again else repeat(([], None))
            added = []
            for value, (items, marks) in zip(batch.column(text).to_pylist(), before, strict=False):
                found = words(value)
                hit, own = windows.value.scan(found)
                if marks:  # from an earlier slice
                    hit |= np.unpackbits(np.frombuffer(marks, np.uint8), count=len(found)).astype(bool)
                n = int(hit.sum())
                added.append((len(found), n, sorted(own | set(items)), np.packbits(hit).tobytes() if n else None))
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns |= {k: pa.array([row[i] for row in added], schema.field(k).type) for i, k in enumerate(_ADDED)}
            yield pa.RecordBatch.from_arrays([columns[name] for name in schema.names], schema=schema)

    return run


def _cut(schema: pa.Schema, text: str):
    def run(batches):
        for batch in batches:
            texts = batch.column(text).to_pylist()
            for i, (n, marks) in enumerate(zip(batch.column("n_words").to_pylist(), batch.column("hits").to_pylist(), strict=True)):
                if marks:
                    texts[i] = _without(texts[i], np.unpackbits(np.frombuffer(marks, np.uint8), count=n))
            columns = {name: batch.column(name) for name in schema.names} | {text: pa.array(texts, schema.field(text).type)}
            yield pa.RecordBatch.from_arrays([columns[name] for name in schema.names], schema=schema)

    return run


def contaminated(one_in: int = ONE_IN):
    """Whether enough of a scanned document's words are hit."""
    return (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with their own columns."""
    return together(scan(apart(documents), benchmark).where(~contaminated()), documents.columns)


def contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document comes from the benchmark, and from which of its items."""
    documents = table(spark, source_dir, "documents").select("doc_id", "text")
    return scan(documents, table(spark, source_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
