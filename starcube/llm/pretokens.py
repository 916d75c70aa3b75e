"""Splitting text into the pieces that byte-level BPE encodes separately."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import regex

#: The split pattern that the byte-level rank files were made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_ANY = regex.compile(SPLIT_PATTERN)
# Texts of these characters alone split alike by a pattern that the faster standard module knows.
_PLAIN_TEXT = re.compile(rf"[\t-\r -~{_LATIN}]*")
_PLAIN = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LATIN}]+| ?[0-9]+| ?[^\s{_LATIN}0-9]+|\s+(?!\S)|\s+"
)


def pretokens(text: str) -> list[str]:
    """The pieces of a text in order; joined, they are the text."""
    return (_PLAIN if _PLAIN_TEXT.fullmatch(text) else _ANY).findall(text)


def spans(texts: list[str], chars: int) -> Iterator[tuple[int, int]]:
    """Cuts a list of texts into ranges of about so many characters; no text is ever split."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def gather(flat, starts, lengths, picks):
    """Concatenates the ragged rows ``picks`` of ``flat``, whose rows begin at ``starts``.

    Returns the concatenation and the position in it where each picked row ends.
    """
    import numpy as np

    sizes = lengths[picks]
    ends = np.cumsum(sizes, dtype=np.int64)
    shift = starts[picks] - (ends - sizes)
    return flat[np.repeat(shift, sizes) + np.arange(ends[-1] if len(ends) else 0)], ends


Encode = Callable[[str], list[int]]
