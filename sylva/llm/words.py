"""Words of UTF-8 texts as 64-bit hashes, computed with numpy for a whole text at a time.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  Each word gets a polynomial hash taken from
one running sum over the text, so no Python loop runs over the words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Bytes hashed at once; longer texts are cut at white space to bound memory.
SEGMENT = 1 << 20

_BREAK = re.compile(rb"[ \t-\r]")
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(WHITE_SPACE)] = False
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.ones(1, dtype=np.uint64)
_INVERSES = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def seeds(n: int, salt: int = 0) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit integers."""
    return mix(np.arange(1 + salt * n, 1 + (salt + 1) * n, dtype=np.uint64) * np.uint64(_BASE))


_EXACT_CODES = seeds(256)
_FOLDED_CODES = _EXACT_CODES.copy()
_FOLDED_CODES[65:91] = _EXACT_CODES[97:123]


def _grow_powers(n: int) -> None:
    global _POWERS, _INVERSES
    if len(_POWERS) < n:
        size = max(n, 2 * len(_POWERS), 1 << 16)
        steps = np.full(size, _BASE, dtype=np.uint64)
        back = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        steps[0] = back[0] = 1
        _POWERS, _INVERSES = np.cumprod(steps), np.cumprod(back)


def _segments(text: bytes) -> Iterator[bytes]:
    start = 0
    while len(text) - start > SEGMENT:
        gap = _BREAK.search(text, start + SEGMENT)
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end
    yield text[start:]


def hash_words(text: bytes, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of ``text`` in order, and the last byte of every word.

    ``fold_case`` gives A-Z the hashes of a-z.
    """
    codes = _FOLDED_CODES if fold_case else _EXACT_CODES
    hashes, endings = [], []
    for part in _segments(text):
        data = np.frombuffer(part, dtype=np.uint8)
        edges = np.flatnonzero(np.diff(_IS_WORD[data], prepend=False, append=False))
        starts, ends = edges[0::2], edges[1::2]
        _grow_powers(len(data))
        running = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(codes[data] * _POWERS[: len(data)], out=running[1:])
        hashes.append(mix((running[ends] - running[starts]) * _INVERSES[starts] + (ends - starts).astype(np.uint64)))
        endings.append(data[ends - 1])
    if len(hashes) == 1:
        return hashes[0], endings[0]
    return np.concatenate(hashes), np.concatenate(endings)


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null counts as the empty text."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]
