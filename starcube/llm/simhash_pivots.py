"""Near-duplicate documents by SimHash fingerprints, compared through a table of pivot distances.

A fingerprint has a bit set if over half of the document's shingle hashes have it. Two documents are
linked if their fingerprints differ in few bits. For that, each distinct fingerprint's Hamming distances
to many reference fingerprints, the pivots, are computed once. By the triangle inequality, a pair whose
distances to any pivot differ by more than the bound can't be linked; the others are verified bit by bit.

Pairs are looked at only where they can link. The 64 bits are cut into two more parts than bits may
differ; linked fingerprints agree in at least two whole parts, so they meet in the group of some two parts.
Where very many different fingerprints agree, theirs are cut into more and shorter parts, of which linked ones agree in
all but as many as bits may differ. At last a group leaves so few bits open that it can't be large.

* null, empty or wordless text: fingerprint zero, linked like any other
* fewer words than a shingle: the whole sequence is the one shingle
* null or repeated keys, repeated rows: each row comes back; the smallest key that isn't null names the group
* empty table: no rows
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starcube.llm.components import components
from starcube.llm.storage import small, staged, table

SHINGLE_WORDS = 3
MAX_BITS = 3
PIVOTS = 16
#: Numbers of parts that the bits are cut into, beyond the bits that may differ: first, and for dense groups.
PARTS = (2, 5, 13)
#: A group with more different fingerprints than this is dense.
DENSE_GROUP = 4_096


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of one text."""
    import xxhash

    found = (text or "").encode().lower().split()  # of bytes: A to Z only, and ASCII white space
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)), strict=False)) if len(found) >= words else [b" ".join(found)]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(shingle, 42) for shingle in shingles]), np.uint8).reshape(-1, 8)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        votes += np.unpackbits(hashes[start : start + 4096], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(frame: DataFrame, text: str = "text", key: str = "doc_id", words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``bits``, the fingerprint as a signed long, of each row."""
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = StructType([StructField("key", frame.schema[key].dataType), StructField("bits", LongType())])
    arrow = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            bits = np.array([fingerprint(x.as_py(), words) for x in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], schema=arrow)

    return frame.select(frame[key].alias("key"), frame[text].alias("text")).mapInArrow(run, schema)


def masks(max_bits: int, more: int) -> list[int]:
    """The bits of every ``more`` of ``max_bits + more`` parts; fingerprints that are linked agree in those of some mask."""
    cuts = [64 * i // (max_bits + more) for i in range(max_bits + more + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(parts, more)]


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def pivot_distances(bits: np.ndarray, pivots: int = PIVOTS) -> np.ndarray:
    """A row for each pivot: the Hamming distance of every fingerprint to it."""
    own = np.random.default_rng(64).integers(0, 1 << 64, pivots, np.uint64)
    return np.stack([np.bitwise_count(bits ^ pivot) for pivot in own]).astype(np.int8)


class _Forest:
    """Keeps, of the links found in a batch, those that join what wasn't joined before."""

    def __init__(self, size: int):
        self.of = np.arange(size)
        self.links: list[tuple[int, int]] = []

    def root(self, i: int) -> int:
        while self.of[i] != i:
            self.of[i] = i = self.of[self.of[i]]
        return i

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        new = self.of[left] != self.of[right]
        if not new.any():
            return
        for i, j in zip(left[new].tolist(), right[new].tolist(), strict=True):
            a, b = self.root(i), self.root(j)
            if a != b:
                self.of[max(a, b)] = min(a, b)
                self.links.append((i, j))
        while not np.array_equal(up := self.of[self.of], self.of):
            self.of = up


def linked(groups: np.ndarray, bits: np.ndarray, max_bits: int, pivots: int = PIVOTS) -> np.ndarray:
    """Pairs of positions that connect all rows of a group (equal neighbours in ``groups``) that links connect."""
    distances, forest = pivot_distances(bits, pivots), _Forest(len(bits))
    left, step = np.arange(len(bits)), 0
    while len(left):
        step += 1
        left = left[: np.searchsorted(left, len(bits) - step)]
        left = left[groups[left] == groups[left + step]]
        pairs = left[forest.of[left] != forest.of[left + step]]
        for row in distances:
            pairs = pairs[np.abs(row[pairs] - row[pairs + step]) <= max_bits]
        pairs = pairs[np.bitwise_count(bits[pairs] ^ bits[pairs + step]) <= max_bits]
        forest.add(pairs, pairs + step)
    return np.array(forest.links, np.int64).reshape(-1, 2)


def _compare(fixed: list[int], max_bits: int, dense: int | None):
    """Links within the groups of sorted rows; the members of dense groups come back alone."""
    keep = np.array(fixed, np.uint64)

    def rows(a, b):
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)) if b is not None else pa.nulls(len(a), pa.int64())], ["a", "b"])

    def run(batches):
        held = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        streaming = None  # the dense group that is under way

        def ready(part, bits):
            group = np.stack([part.astype(np.uint64), bits & keep[part]])
            new = np.concatenate([[True], (group[:, 1:] != group[:, :-1]).any(axis=0)])
            number = np.cumsum(new)
            sparse = np.bincount(number)[number] <= (dense or len(bits))
            own = bits[sparse]
            found = linked(number[sparse], own, max_bits)
            yield rows(own[found[:, 0]], own[found[:, 1]])
            yield rows(bits[~sparse], None)

        for batch in batches:
            part = np.concatenate([held[0], batch.column(0).to_numpy(zero_copy_only=False)])
            bits = np.concatenate([held[1], batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            if not len(bits):
                continue
            last = (part == part[-1]) & (bits & keep[part] == bits[-1] & keep[part[-1]])  # may go on in the next batch
            if streaming is not None:
                same = (part == streaming[0]) & (bits & keep[part] == streaming[1])
                yield rows(bits[same], None)
                part, bits, last = part[~same], bits[~same], last[~same]
                if not len(bits):
                    held = part, bits
                    continue
                streaming = None
            if not last.all():
                yield from ready(part[~last], bits[~last])
            held = part[last], bits[last]
            if dense and len(held[1]) > dense:
                streaming = held[0][0], held[1][0] & keep[held[0][0]]
                yield rows(held[1], None)
                held = held[0][:0], held[1][:0]
        if len(held[1]):
            yield from ready(*held)

    return run


def links(distinct: DataFrame, max_bits: int = MAX_BITS, dense: int = DENSE_GROUP) -> DataFrame:
    """Edges ``a``, ``b`` that connect all of the distinct ``bits`` whose chains of links connect them."""
    edges, rows = None, distinct.select("bits")
    for more in PARTS:
        fixed, last = masks(max_bits, more), more == PARTS[-1]
        dealt = rows.select("bits", F.posexplode(F.array(*(F.lit(_signed(m)) for m in fixed))).alias("part", "mask"))
        dealt = dealt.select(F.col("part").cast("long"), F.col("bits").bitwiseAND(F.col("mask")).alias("value"), "bits")
        dealt = dealt.repartition("part", "value").sortWithinPartitions("part", "value").select("part", "bits")
        found = staged(dealt.mapInArrow(_compare(fixed, max_bits, None if last else dense), "a long, b long"), "links")
        own = found.where("b is not null")
        edges = own if edges is None else edges.unionByName(own)
        if last or found.where("b is null").isEmpty():
            return edges
        rows = staged(found.where("b is null").select(F.col("a").alias("bits")).distinct(), "dense_fingerprints")


def near_duplicates(
    frame: DataFrame, text: str = "text", key: str = "doc_id", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``key``, ``bits`` and ``component``, the smallest key of those that links reach, of each row."""
    prints = staged(fingerprints(frame, text, key, words), "fingerprints")
    distinct = staged(prints.groupBy("bits").agg(F.min("key").alias("low")), "distinct_fingerprints")
    roots = components(links(distinct.select("bits"), max_bits))
    named = distinct.join(roots, distinct["bits"] == roots["node"], "left").select("bits", "low", F.coalesce("root", "bits").alias("root"))
    lowest = named.groupBy("root").agg(F.min("low").alias("component"))
    groups = staged(named.join(lowest, "root").select("bits", "component"), "groups")
    return prints.join(groups, "bits").select("key", "bits", "component")


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without those whose group has a smaller id, with their own columns; null ids are largest."""
    key = F.struct(F.coalesce(documents["doc_id"].cast("long"), F.lit((1 << 63) - 1)).alias("id"), F.xxhash64(documents["text"]).alias("copy"))
    own = documents.select(F.struct("*").alias("row"), documents["text"].alias("text"), key.alias("key"))
    first = near_duplicates(own, key="key").where("key = component").groupBy("key").count()
    first = staged(first.select("key.id", "key.copy", F.col("count").alias("rows")), "first_documents")
    kept = own.select("row", "key.id", "key.copy").join(small(first), ["id", "copy"])
    once = kept.where("rows = 1").select("row.*")
    if first.where("rows > 1").isEmpty():
        return once
    # rows that come again with the same id and text
    return once.unionByName(kept.where("rows > 1").dropDuplicates(["id", "copy"]).select("row.*"))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document that chains of links reach from it."""
    found = near_duplicates(table(spark, source_dir, "documents"))
    return found.select(
        F.col("key").alias("doc_id"),
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
