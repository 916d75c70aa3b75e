"""Byte-level BPE encoding and decoding by a global shuffle of distinct words.

Texts are split into pre-tokens, a block of documents at a time. A block keeps its distinct words and
the sequence of their numbers by position. The words of all blocks are dealt out by their hash, so that
each distinct word is encoded in one task, once; the ids go back to the blocks, which reassemble every
document by position. Blocks are stored in buckets, so that only words and their ids are shuffled. Decoding joins the ids with the table of token bytes.

A word comes at most once from each block, however frequent it is, so that no word is a hot key.

* null or empty text: no ids, and empty bytes after decoding
* null or repeated keys, repeated rows: each row is encoded by itself and keeps its key
* empty table: no rows
* other columns of the input take no part and are not returned
"""

from __future__ import annotations

import base64
import os
import pickle
import zlib
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from starcube.llm.pretokens import gather, pretokens, spans
from starcube.llm.storage import bucketed, table

#: Characters of text in a block, which bound the memory of a task, unless a single text is longer.
BLOCK_CHARS = 16_000_000
#: Characters whose words are in memory as strings at a time.
BATCH_CHARS = 2_000_000


def _pack(*parts) -> bytes:
    return zstandard.compress(pickle.dumps(parts, 5), 1)


def _unpack(data: bytes) -> tuple:
    return pickle.loads(zstandard.decompress(data))


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _planes(numbers: np.ndarray) -> list[bytes]:
    """The bytes of each significance apart: most numbers are small, so most bytes are zero."""
    return [(numbers >> shift & 255).astype(np.uint8).tobytes() for shift in (0, 8, 16, 24)]


def _from_planes(planes: list[bytes]) -> np.ndarray:
    out = np.zeros(len(planes[0]), np.int64)
    for shift, plane in zip((0, 8, 16, 24), planes, strict=True):
        out |= np.frombuffer(plane, np.uint8).astype(np.int64) << shift
    return out


class _Block:
    """Documents whose words are numbered together, in the order in which they first come."""

    def __init__(self):
        self.keys: list = []
        self.sizes: list[int] = []
        self.number: dict[str, int] = {}
        self.order: list[np.ndarray] = []
        self.chars = 0

    def add(self, keys: list, texts: list[str]) -> None:
        pieces = [pretokens(text) for text in texts]
        for word in dict.fromkeys(chain.from_iterable(pieces)):
            self.number.setdefault(word, len(self.number))
        self.order.append(np.fromiter(map(self.number.__getitem__, chain.from_iterable(pieces)), np.uint32))
        self.keys += keys
        self.sizes += map(len, pieces)
        self.chars += sum(map(len, texts))

    def row(self, block: int, buckets: int, schema: pa.Schema) -> pa.RecordBatch:
        order = np.concatenate(self.order)
        by_count = np.argsort(-np.bincount(order, minlength=len(self.number)), kind="stable")
        rank = np.empty(len(by_count), np.uint32)
        rank[by_count] = np.arange(len(by_count))
        dealt: list[list[tuple[str, int]]] = [[] for _ in range(buckets)]
        for word, own in zip(self.number, rank.tolist(), strict=True):
            dealt[zlib.crc32(word.encode()) % buckets].append((word, own))
        # each bucket's words by their numbers, of which only the steps are kept, as they are small
        dealt = [sorted(own, key=itemgetter(1)) for own in dealt]
        words = [_pack(_planes(np.diff(np.array([n for _, n in own], np.int64), prepend=0)), [word for word, _ in own]) for own in dealt]
        values = [block, self.keys, _pack(self.sizes, _planes(rank[order])), words]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema, strict=True)], schema=schema)


def _split(buckets: int, schema: pa.Schema):
    def run(batches):
        number, block = TaskContext.get().partitionId() << 32, _Block()
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), [text or "" for text in batch.column(1).to_pylist()]
            for start, end in spans(texts, BATCH_CHARS):
                block.add(keys[start:end], texts[start:end])
                if block.chars >= BLOCK_CHARS:
                    yield block.row(number, buckets, schema)
                    number, block = number + 1, _Block()
        if block.keys:
            yield block.row(number, buckets, schema)

    return run


def _encode_words(ranks):
    def run(batches):
        import tiktoken

        # the pattern takes a whole word, which has been split off already
        encode = tiktoken.Encoding("words", pat_str="(?s:.+)", mergeable_ranks=ranks.value, special_tokens={}).encode_ordinary
        known: dict[str, np.ndarray] = {}
        for batch in batches:
            blocks, ids = batch.column(0), []
            for packed in batch.column(1).to_pylist():
                steps, words = _unpack(packed)
                for word in words:
                    if word not in known:
                        known[word] = np.array(encode(word), np.uint32)
                own = [known[word] for word in words]
                lengths = np.array([len(x) for x in own], np.int64)
                ids.append(_pack(steps, _planes(lengths), _planes(np.concatenate(own) if own else lengths)))
            yield pa.RecordBatch.from_arrays([blocks, pa.array(ids, pa.binary())], ["block", "ids"])

    return run


def _reassemble(schema: pa.Schema):
    def run(blocks: pa.Table, encoded: pa.Table) -> pa.Table:
        out = []
        parts = [tuple(map(_from_planes, _unpack(x))) for x in encoded.column("ids").to_pylist()]
        numbers = np.concatenate([np.cumsum(steps) for steps, _, _ in parts])
        lengths = np.concatenate([sizes for _, sizes, _ in parts])
        flat = np.concatenate([ids for _, _, ids in parts]).astype(np.uint32)
        starts = np.cumsum(lengths) - lengths
        by_number = np.empty(len(numbers), np.int64)
        by_number[numbers] = np.arange(len(numbers))
        for keys, positions in zip(blocks.column("keys"), blocks.column("positions").to_pylist(), strict=True):
            sizes, planes = _unpack(positions)
            order, data, at = _from_planes(planes), [], 0
            for size in sizes:
                ids, _ = gather(flat, starts, lengths, by_number[order[at : at + size]])
                data.append(ids.astype("<u4").tobytes())
                at += size
            out.append(pa.Table.from_arrays([keys.values.cast(schema.field(0).type), pa.array(data, pa.binary())], schema=schema))
        return pa.concat_tables(out)

    return run


def encode(frame: DataFrame, ranks_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The key of each row and ``token_ids``: its text's ids as little-endian unsigned 32-bit integers."""
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = frame.sparkSession
    # The vocabulary is a fixed table that doesn't grow with the texts.
    ranks = spark.sparkContext.broadcast(load_ranks(ranks_path))
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = frame.schema[key].dataType
    layout = StructType([
        StructField("block", LongType()),
        StructField("keys", ArrayType(kind)),
        StructField("positions", BinaryType()),
        StructField("words", ArrayType(BinaryType())),
    ])
    rows = frame.select(frame[key].alias("key"), frame[text].alias("text"))
    blocks = bucketed(rows.mapInArrow(_split(buckets, to_arrow_schema(layout)), layout), "word_blocks", "block")
    words = blocks.select("block", F.posexplode("words").alias("bucket", "words"))
    encoded = words.repartition("bucket").select("block", "words").mapInArrow(_encode_words(ranks), "block long, ids binary")
    result = StructType([StructField(key, kind), StructField("token_ids", BinaryType())])
    return (
        blocks.select("block", "keys", "positions")
        .groupBy("block")
        .cogroup(encoded.groupBy("block"))
        .applyInArrow(_reassemble(to_arrow_schema(result)), result)
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``decoded``: the bytes that the row's ``token_ids`` stand for."""
    from pyspark.sql.pandas.types import to_arrow_schema

    ranks = load_ranks(ranks_path)
    tokens: list[bytes] = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    token_bytes = encoded.sparkSession.sparkContext.broadcast(tokens)
    schema = StructType([*(f for f in encoded.schema if f.name != "decoded"), StructField("decoded", BinaryType())])
    arrow = to_arrow_schema(schema)

    def run(batches):
        look_up = token_bytes.value.__getitem__
        for batch in batches:
            data = [b"".join(map(look_up, np.frombuffer(ids or b"", "<u4").tolist())) for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in arrow.names[:-1]), pa.array(data, pa.binary())], schema=arrow)

    return encoded.mapInArrow(run, schema)


def encode_documents(spark: SparkSession, source_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the bytes they decode to."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    both = decode(encode(table(spark, source_dir, "documents"), path), path)
    return both.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
