"""Token ids equal those of the public libraries, and files and ids give back what went in."""

from __future__ import annotations

import os

import numpy as np
import pytest

from starcube.llm import token_blocks as B
from starcube.llm import word_bpe as W
from starcube.llm.pretokens import SPLIT_PATTERN


def _sorted(rows):
    return sorted(map(tuple, rows), key=repr)


def test_word_bpe_equals_the_library_and_decodes(odd, tokenizers):
    import tiktoken

    path = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    whole = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=W.load_ranks(path), special_tokens={})
    found = W.decode(W.encode(odd, path), path)
    expected = [(r.doc_id, np.array(whole.encode_ordinary(r.text or ""), "<u4").tobytes(), (r.text or "").encode()) for r in odd.collect()]
    assert _sorted((r.doc_id, bytes(r.token_ids), bytes(r.decoded)) for r in found.collect()) == _sorted(expected)
    assert W.encode(odd.limit(0), path).count() == 0


def test_token_files_equal_the_library_in_order(odd, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    blocks, shared = B.write_blocks(odd, path)
    rows = sorted(B.read_blocks(blocks, shared).collect(), key=lambda r: r.start)
    ids = [np.frombuffer(r.token_ids, "<u4").tolist() for r in rows]
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in odd.collect()), key=lambda x: (x is not None, x))
    assert [r.start for r in rows] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    expected = [(r.doc_id, [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]) for r in odd.collect()]
    assert _sorted(zip((r.doc_id for r in rows), ids, strict=True)) == _sorted(expected)
    empty, shared = B.write_blocks(odd.limit(0), path)
    assert B.read_blocks(empty, shared).count() == 0


def test_blocks_decode_from_any_checkpoint_and_show_damage():
    ids = np.random.default_rng(1).zipf(1.3, 700_000) % 5000
    shared = B.Frequencies.of(np.bincount(ids, minlength=5001))
    data, symbols = B.encode_block(ids, shared), shared.symbols()
    assert np.array_equal(B.decode_block(data, shared, symbols), ids)
    for first, last in ((0, 1), (524_288, 524_300), (600_001, 700_000), (5, 5)):
        assert np.array_equal(B.decode_block(data, shared, symbols, first, last), ids[first:last])
    with pytest.raises(ValueError, match="damaged"):
        B.decode_block(data[:-1] + bytes([data[-1] ^ 1]), shared, symbols)
