"""The prefix tree of conversations: which of them begin alike, and how much text that repeats.

Conversations are paths of turns. Sorted, all that begin alike lie side by side, so a range of the sorted paths
can finish its part of the tree by itself, but for nodes that go on in the next range. Those are beginnings
of the paths at which the ranges part, the splitters. Their tree, the skeleton, is sent to all tasks: each
finishes the other nodes of its range, and gives partial sums for the skeleton's. These are added up, and from
the skeleton's leaves to its root every node takes in what is below it.

A path holds a digest of 16 bytes and the text's length for each turn, so the texts themselves are never
sorted. A conversation has to fit in one row.

* null role or text: empty; null turns: none, as with an empty list; a conversation without turns ends at the root
* null keys take no part; rows of the same key are so many conversations of that name
* ties: conversations of equal turns all end at the same node
* empty table: no rows; other columns take no part
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.llm.storage import staged

DIGEST_BYTES = 16
#: About so many bytes of paths are in one range.
RANGE_BYTES = 64 << 20
#: Conversations in one piece of the list of those that end at a node.
LISTED = 100_000

_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
# ``node`` numbers a node of the skeleton, ``above`` a parent in it; ``size`` and ``listed`` are of partial rows only
_PARTIAL = f"node int, above int, {_NODE}, size long, listed string"


def gathered(frame: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id`` and ``turns``, all turns' role and text by number; null numbers are first, equal ones in order of role and text."""
    own = F.struct(frame[turn], F.coalesce(frame[role], F.lit("")).alias("role"), F.coalesce(frame[text], F.lit("")).alias("text"))
    turns = F.transform(F.sort_array(F.collect_list(own)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return frame.groupBy(frame[key].alias("conv_id")).agg(turns.alias("turns"))


def _paths(conversations: DataFrame, key: str, turns: str) -> DataFrame:
    def digest(turn):
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        return F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text))

    steps = F.coalesce(conversations[turns], F.array().cast(conversations.schema[turns].dataType))
    return conversations.select(
        conversations[key].cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(steps, digest), "")).alias("path"),
        F.transform(steps, lambda t: F.coalesce(F.octet_length(t["text"]), F.lit(0)).cast("long")).alias("sizes"),
    ).where("conv_id is not null")


class Skeleton:
    """The tree of the splitters. Nodes are numbered from the root, 0, parents before their children."""

    def __init__(self, splitters: list[bytes]):
        self.nodes: dict[tuple[int, bytes], int] = {}
        self.parents = [-1]
        for path in splitters:
            node = 0
            for start in range(0, len(path), DIGEST_BYTES):
                step = (node, path[start : start + DIGEST_BYTES])
                if step not in self.nodes:
                    self.nodes[step] = len(self.parents)
                    self.parents.append(node)
                node = self.nodes[step]


def _shared(paths: list[bytes]) -> np.ndarray:
    """How many turns each path has in common with the one before it."""
    found = np.zeros(len(paths), np.int64)
    for i, (a, b) in enumerate(zip(paths, paths[1:], strict=False), 1):
        low, high = 0, min(len(a), len(b)) // DIGEST_BYTES
        while low < high:
            middle = (low + high + 1) // 2
            same = a[low * DIGEST_BYTES : middle * DIGEST_BYTES] == b[low * DIGEST_BYTES : middle * DIGEST_BYTES]
            low, high = (middle, high) if same else (low, middle - 1)
        found[i] = low
    return found


def _levels(ids: np.ndarray, paths: list[bytes], sizes: np.ndarray, begins: np.ndarray, skeleton: Skeleton) -> list[dict[str, np.ndarray]]:
    """The nodes of a sorted range by depth. A row's text lengths start at its place ``begins`` in ``sizes``."""
    turns = np.array([len(path) // DIGEST_BYTES for path in paths])
    shared = _shared(paths)
    rows, node_of, levels = np.arange(len(paths)), np.zeros(len(paths), np.int64), []
    while len(rows):
        depth = len(levels)
        first = np.flatnonzero(shared[rows] < depth) if depth else np.zeros(1, np.int64)
        start = rows[first]
        level = {"start": start, "parent": node_of[start], "conv_id": np.minimum.reduceat(ids[rows], first), "n_convs": np.diff(first, append=len(rows))}
        if depth:
            at = (depth - 1) * DIGEST_BYTES
            above = levels[-1]["node"][level["parent"]]
            steps = zip(above.tolist(), start.tolist(), strict=True)
            level["node"] = np.array([skeleton.nodes.get((n, paths[row][at : at + DIGEST_BYTES]), -1) if n >= 0 else -1 for n, row in steps], np.int64)
            level["size"] = sizes[begins[start] + depth - 1]
        else:
            level["node"] = level["size"] = np.zeros(1, np.int64)
        node_of[rows] = np.repeat(np.arange(len(first)), level["n_convs"])
        # paths that end here come before those that go on
        level["n_ends"] = np.bincount(node_of[rows[turns[rows] == depth]], minlength=len(first))
        levels.append(level)
        rows = rows[turns[rows] > depth]
    for depth in range(len(levels) - 1, -1, -1):
        level = levels[depth]
        for name in ("n_children", "n_leaves", "saved_tokens"):
            level[name] = np.zeros(len(level["start"]), np.int64)
        if depth + 1 < len(levels):
            below = levels[depth + 1]
            done = below["node"] < 0
            np.add.at(level["n_children"], below["parent"][done], 1)
            for name in ("n_leaves", "saved_tokens"):
                np.add.at(level[name], below["parent"][done], below[name][done])
        done = level["node"] < 0
        level["n_leaves"] += done & (level["n_children"] == 0)
        level["saved_tokens"] += done * (level["n_convs"] - 1) * level["size"]
    return levels


def _rows(ids: np.ndarray, levels: list[dict[str, np.ndarray]]):
    """The columns of a range's rows: nodes, finished or partial, and lists of those that end at partial ones."""
    for depth, level in enumerate(levels):
        n, done = len(level["start"]), level["node"] < 0
        above = levels[depth - 1]["node"][level["parent"]] if depth else np.full(n, -1)
        parents = levels[depth - 1]["conv_id"][level["parent"]] if depth else np.zeros(n, np.int64)
        spans = list(zip(level["start"].tolist(), level["n_ends"].tolist(), strict=True))
        ends = [hashlib.sha256(_listed(ids[a : a + k]).encode()).hexdigest() if d else None for (a, k), d in zip(spans, done.tolist(), strict=True)]
        counts = [level[name] for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
        yield [level["node"], above, level["conv_id"], np.full(n, depth), pa.array(parents, mask=above >= 0), *counts, ends, level["size"], [None] * n]
        for i in np.flatnonzero(~done & (level["n_ends"] > 0)).tolist():
            start, k = spans[i]
            for at in range(start, start + k, LISTED):
                own = ids[at : min(at + LISTED, start + k)]
                yield [[level["node"][i]], [None], own[:1], *[[None]] * 8, [_listed(own)]]


def _listed(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def _schema(layout: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in layout.split(", "))])


def _build(shared):
    def run(batches):
        schema = _schema(_PARTIAL)

        def nodes(parts):
            rows = pa.Table.from_batches(parts).combine_chunks()
            ids, sizes = rows["conv_id"].to_numpy(), rows["sizes"].combine_chunks()
            levels = _levels(ids, rows["path"].to_pylist(), sizes.flatten().to_numpy(), sizes.offsets.to_numpy()[:-1] - sizes.offsets[0].as_py(), shared.value)
            for columns in _rows(ids, levels):
                yield pa.RecordBatch.from_arrays([c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            numbers = batch.column("range").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a < b:
                    if held and held[0].column("range")[0].as_py() != numbers[a]:
                        yield from nodes(held)
                        held = []
                    held.append(batch.slice(a, b - a))
        if held:
            yield from nodes(held)

    return run


def _digests(batches):
    """The digest of each node's lists, joined in order."""
    node, digest = None, None
    for batch in batches:
        for own, text in zip(batch.column("node").to_pylist(), batch.column("listed").to_pylist(), strict=True):
            if own != node:
                if digest:
                    yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.int32()), "ends": [digest.hexdigest()]})
                node, digest = own, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
    if digest:
        yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.int32()), "ends": [digest.hexdigest()]})


def _whole(skeleton: Skeleton, partial: dict[int, dict], ends: dict[int, str]) -> list[tuple]:
    """The skeleton's nodes, each with all that is below it."""
    for node in range(len(skeleton.parents) - 1, -1, -1):
        own = partial[node]
        own["n_leaves"] += own["n_children"] == 0
        own["saved_tokens"] += (own["n_convs"] - 1) * own["size"]
        if node:
            above = partial[skeleton.parents[node]]
            above["n_children"] += 1
            for name in ("n_leaves", "saved_tokens"):
                above[name] += own[name]
    nothing = hashlib.sha256().hexdigest()
    return [
        (node, own["conv_id"], own["depth"], partial[skeleton.parents[node]]["conv_id"] if node else None,
         own["n_convs"], own["n_children"], own["n_leaves"], own["saved_tokens"], ends.get(node, nothing))
        for node, own in sorted(partial.items())
    ]


def prefix_nodes(conversations: DataFrame, key: str = "conv_id", turns: str = "turns", ranges: int | None = None) -> DataFrame:
    """A row for each distinct beginning of the conversations, which are lists of turns with ``role`` and ``text``.

    ``conv_id`` is the smallest of the ``n_convs`` that begin so, ``parent_conv_id`` that of the beginning a turn shorter.
    ``saved_tokens`` are the bytes of text that needn't be read again from this node on, and ``ends_sha256`` is the
    digest of the list of conversations that end here.
    """
    spark = conversations.sparkSession
    paths = staged(_paths(conversations, key, turns), "paths")
    if ranges is None:
        size = paths.agg(F.sum(F.length("path") + 8 * F.size("sizes") + 8)).first()[0] or 0
        ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES + 1)
    ranged = staged(paths.repartitionByRange(ranges, "path", "conv_id").withColumn("range", F.spark_partition_id()), "ranges")
    # one path for each range but the first
    firsts = ranged.groupBy("range").agg(F.min(F.struct("path", "conv_id")).alias("first")).orderBy("range").select("first.path").collect()
    skeleton = Skeleton([bytes(row.path) for row in firsts[1:]])
    ordered = ranged.repartition(ranges, "range").sortWithinPartitions("range", "path", "conv_id")
    found = staged(ordered.mapInArrow(_build(spark.sparkContext.broadcast(skeleton)), _PARTIAL), "nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    partial = found.where("node >= 0 and listed is null").groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("size").alias("size"), *sums)
    lists = found.where("listed is not null").select("node", "conv_id", "listed").repartition("node").sortWithinPartitions("node", "conv_id")
    ends = {row.node: row.ends for row in lists.mapInArrow(_digests, "node int, ends string").collect()}
    whole = _whole(skeleton, {row.node: row.asDict() for row in partial.collect()}, ends) if firsts else []
    top = spark.createDataFrame(whole, f"node int, {_NODE}")
    parents = F.broadcast(top.select(F.col("node").alias("above"), F.col("conv_id").alias("top_conv_id")))
    columns = [column.split()[0] for column in _NODE.split(", ")]
    rest = found.where("node < 0").join(parents, "above", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id"))
    return top.select(columns).unionByName(rest.select(columns))
