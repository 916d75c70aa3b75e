"""A file format for token ids: entropy-coded blocks of documents that decode in parallel.

All blocks share one static frequency table, counted over the whole corpus. A block holds whole
documents and is encoded by itself: its tokens are dealt over interleaved lanes, each a range asymmetric
numeral system state, and the lanes' output words form one stream. Checkpoints keep the states and the
place in the stream at regular steps, so that decoding can begin inside a block; checksums guard the
stream and the decoded ids. Blocks are rows of Parquet files, in ascending order of document.

* null or empty text: the end id alone
* null ids come first; repeated ids keep all their rows, side by side
* empty table: no blocks, no rows
* other columns of the input take no part
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.llm.pretokens import gather, pretokens, spans
from starcube.llm.storage import staged, table

END_ID = 0
SCALE_BITS = 20  # frequencies add up to this power of two
LANES = 1024
CHECKPOINT_STEPS = 512
BLOCK_TOKENS = 1 << 20
BATCH_CHARS = 8_000_000
#: Words that a worker keeps with their ids from task to task; it forgets them all when there are more.
KNOWN_WORDS = 1_500_000

_LOW = np.uint64(1 << 31)  # states stay in [2**31, 2**63)
_WORD = np.uint64(32)
_BITS = np.uint64(SCALE_BITS)
_HEAD = struct.Struct("<4sIIIIII")  # mark, tokens, lanes, words, checkpoints, crc of ids, crc of the rest


@dataclass(frozen=True)
class Frequencies:
    """The shared table: each id's share of ``2**SCALE_BITS`` and where it begins."""

    share: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Frequencies:
        """Every id gets at least 1, so that any text can be encoded; the commonest id takes the rest."""
        room = (1 << SCALE_BITS) - len(counts)
        share = 1 + (counts * (room / max(1, counts.sum()))).astype(np.int64)
        share[int(counts.argmax())] += (1 << SCALE_BITS) - share.sum()
        return cls(share.astype(np.uint64), (np.cumsum(share) - share).astype(np.uint64))

    def symbols(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.share), dtype=np.uint32), self.share.astype(np.int64))


def encode_block(ids: np.ndarray, table_: Frequencies) -> bytes:
    lanes = int(min(LANES, max(1, len(ids) // 64)))
    steps = -(-len(ids) // lanes)
    filler = np.full(steps * lanes - len(ids), table_.share.argmax(), np.int64)
    rows = np.concatenate([ids, filler]).reshape(steps, lanes)
    state = np.full(lanes, _LOW)
    words: list[np.ndarray] = []
    marks = []
    written = 0
    for step in range(steps - 1, -1, -1):
        share, start = table_.share[rows[step]], table_.start[rows[step]]
        full = state >= share << np.uint64(63 - SCALE_BITS)
        out = state[full].astype("<u4")
        words.append(out)
        written += len(out)
        state[full] >>= _WORD
        whole, part = np.divmod(state, share)
        state = (whole << _BITS) + part + start
        if step % CHECKPOINT_STEPS == 0:
            marks.append((written, state.copy()))
    stream = np.concatenate(words[::-1]) if words else np.zeros(0, "<u4")
    # the place in the stream is counted from its beginning, which is written last
    points = b"".join(struct.pack("<I", written - at) + lane.astype("<u8").tobytes() for at, lane in reversed(marks))
    body = points + stream.tobytes()
    return _HEAD.pack(b"RANS", len(ids), lanes, len(stream), len(marks), zlib.crc32(ids.astype("<u4").tobytes()), zlib.crc32(body)) + body


def decode_block(data: bytes, table_: Frequencies, symbols: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of a block, or those from ``first`` to before ``last``, read from the checkpoint before them."""
    mark, count, lanes, n_words, n_marks, ids_crc, body_crc = _HEAD.unpack_from(data)
    body = memoryview(data)[_HEAD.size :]
    if mark != b"RANS" or zlib.crc32(body) != body_crc:
        raise ValueError("damaged block of token ids")
    last = count if last is None else min(last, count)
    if first >= last:
        return np.zeros(0, np.uint32)
    size = 4 + 8 * lanes
    begin = first // lanes // CHECKPOINT_STEPS
    (at,) = struct.unpack_from("<I", body, begin * size)
    state = np.frombuffer(body, "<u8", lanes, begin * size + 4).astype(np.uint64)
    stream = np.frombuffer(body, "<u4", n_words, n_marks * size).astype(np.uint64)
    steps = range(begin * CHECKPOINT_STEPS, -(-last // lanes))
    out = np.empty((len(steps), lanes), np.uint32)
    for row in out:
        slot = state & np.uint64((1 << SCALE_BITS) - 1)
        row[:] = found = symbols[slot]
        state = table_.share[found] * (state >> _BITS) + slot - table_.start[found]
        short = np.flatnonzero(state < _LOW)
        state[short] = state[short] << _WORD | stream[at : at + len(short)]
        at += len(short)
    ids = out.ravel()[first - steps.start * lanes : last - steps.start * lanes]
    if len(ids) == count and zlib.crc32(ids.astype("<u4").tobytes()) != ids_crc:
        raise ValueError("a block of token ids decodes to other ids than were encoded")
    return ids


class _Words(dict):
    """Numbers words as they are first looked up, and keeps the ids of all of them in one array."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode, self.ids, self.ends = encode, array("H"), array("q", [0])

    def __missing__(self, word: str) -> int:
        self.ids.frombytes(self.encode(word))
        self.ends.append(len(self.ids))
        self[word] = number = len(self)
        return number


class _Tokenizer:
    """Encodes by the words that a byte-level tokenizer's model sees, each distinct word once in a while."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(definition).model
        # byte-level models write every byte as a printable character
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in plain]
        self.letters = {b: b for b in plain} | {b: 256 + i for i, b in enumerate(other)}
        self.known = _Words(self.ids)

    def ids(self, word: str) -> bytes:
        return array("H", [t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(self.letters))]).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > KNOWN_WORDS:
            self.known = _Words(self.ids)
        pieces = [pretokens(text) for text in texts]
        order = np.fromiter(map(self.known.__getitem__, chain.from_iterable(pieces)), np.int64)
        ends = np.array(self.known.ends)
        flat, ends = gather(np.array(self.known.ids), ends[:-1], np.diff(ends), order)
        cuts = np.concatenate([[0], ends])[np.cumsum([0, *map(len, pieces)])]
        return [flat[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> _Tokenizer:
    return _Tokenizer(definition)


def _tokenize(definition):
    def run(batches):
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for a, b in spans(texts, BATCH_CHARS):
                data = [np.append(ids, np.uint16(END_ID)).astype("<u2").tobytes() for ids in tokenizer.encode(texts[a:b])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(data, pa.binary())], ["doc_id", "ids"])

    return run


def _count(batches):
    total = np.zeros(1 << 16, np.int64)
    for batch in batches:
        total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u2"), minlength=len(total))
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int64)), pa.array(total[used])], ["id", "n"])


def _write(shared):
    def run(batches):
        part, at = TaskContext.get().partitionId(), 0
        docs: list = []
        ids: list[np.ndarray] = []

        def block():
            nonlocal at, docs, ids
            sizes, flat = [len(x) for x in ids], np.concatenate(ids).astype(np.int64)
            row = {"part": [part], "first": [at], "n_tokens": [len(flat)], "docs": [docs], "sizes": [sizes], "data": [encode_block(flat, shared.value)]}
            at, docs, ids = at + len(flat), [], []
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(row.values(), kinds, strict=True)], list(row))

        waiting = 0
        for batch in batches:
            for doc, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                docs.append(doc)
                ids.append(np.frombuffer(data, "<u2"))
                waiting += len(ids[-1])
                if waiting >= BLOCK_TOKENS:
                    yield block()
                    waiting = 0
        if docs:
            yield block()

    return run


def write_blocks(frame: DataFrame, tokenizer_path: str, text: str = "text", key: str = "doc_id") -> tuple[DataFrame, Frequencies]:
    """Writes every text's ids, in ascending order of the long ``key``; the files' rows and the shared table."""
    from tokenizers import Tokenizer

    context = frame.sparkSession.sparkContext
    tokenizer = Tokenizer.from_file(tokenizer_path)
    definition = context.broadcast(tokenizer.to_str())
    rows = frame.select(frame[key].cast("long").alias("doc_id"), frame[text].alias("text"))
    tokens = staged(rows.mapInArrow(_tokenize(definition), "doc_id long, ids binary"), "token_ids")
    counts = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for i, n in tokens.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").sum().select("id", "sum(n)").collect():
        counts[i] = n  # no more rows than the vocabulary has ids
    shared = Frequencies.of(counts)
    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    layout = "part int, first long, n_tokens long, docs array<long>, sizes array<long>, data binary"
    return staged(ordered.mapInArrow(_write(context.broadcast(shared)), layout), "token_blocks"), shared


def read_blocks(blocks: DataFrame, shared: Frequencies) -> DataFrame:
    """``doc_id``, ``start``, the number of ids before it in all files, and ``token_ids`` of every document."""
    spark = blocks.sparkSession
    table_ = spark.sparkContext.broadcast(shared)
    before, starts = 0, {}
    for part, n in sorted(map(tuple, blocks.groupBy("part").agg(F.sum("n_tokens")).collect())):  # a row for each task that wrote
        starts[part], before = before, before + n

    def run(batches):
        symbols = table_.value.symbols()
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, _, docs, sizes, data = (column[row].as_py() for column in batch.columns)
                ids = decode_block(data, table_.value, symbols).astype("<u4")
                ends = np.cumsum(sizes)
                begins = ends - sizes
                own = [ids[a:b].tobytes() for a, b in zip(begins, ends, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(begins + first + starts[part]), pa.array(own, pa.binary())], ["doc_id", "start", "token_ids"])

    return blocks.mapInArrow(run, "doc_id long, start long, token_ids binary")


def stored_documents(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's place, length and checksum, from the token files that this job writes and reads back."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_blocks(*write_blocks(table(spark, source_dir, "documents"), path)).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )
