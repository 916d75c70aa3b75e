"""Texts and files that the tests of the training-data operators share."""

from __future__ import annotations

import os

import pytest

# All texts are made up for the tests: repeated, empty, null, very long, and with unusual characters.
ODD_TEXTS = [
    (1, "The cat sat on the mat, didn't it?  \n\n Yes 123 times."),
    (1, "The cat sat on the mat, didn't it?  \n\n Yes 123 times."),
    (2, None),
    (None, ""),
    (3, " \t\n "),
    (4, "naïve Œuvre ½ Ⅷ 東京タワー 👩‍👩‍👧   x\x1c\x1fy 'S's <|endoftext|> \x00 end"),
    (2, "word " * 30_000 + "a" * 5_000),
    (9_007_199_254_740_993, "an id that a double can't hold"),
]


@pytest.fixture()
def odd(spark):
    """Rows with repeated and null ids, and a column whose name operators use themselves."""
    return spark.createDataFrame([(i, t, "x") for i, t in ODD_TEXTS], "doc_id long, text string, key string")


@pytest.fixture()
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
