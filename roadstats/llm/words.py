"""Words of whole texts as 64-bit hashes, computed for many documents at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  The functions work on the UTF-8 buffer that Arrow
hands to a task, in slices of a few megabytes, so memory stays flat however
many rows a batch has; only a single text longer than a slice exceeds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
#: "exact" tells all bytes apart, "lower" ignores the case of A-Z, "loose" also punctuation after a word.
CODES = {"exact": _BYTE_CODE, "lower": _BYTE_CODE[_LOWER], "loose": np.where(_PUNCTUATION, np.uint64(0), _BYTE_CODE[_LOWER])}
#: Letters and digits that punctuation after them never joins: ASCII ones, and the letters from U+00C0 to U+00FF by their second byte.
_LETTER = np.array([i < 128 and chr(i).isalnum() for i in range(256)])
_LATIN = np.array([0x80 <= i < 0xC0 and i not in (0x97, 0xB7) for i in range(256)])
_MARK = _PUNCTUATION & ~_IS_SPACE & (np.arange(256) > 32) & (np.arange(256) < 127)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2**64; kept for the usual slice size."""
    if n <= SLICE_BYTES:
        n = SLICE_BYTES
    elif n not in _powers:
        return tuple(np.cumprod(np.concatenate(([np.uint64(1)], np.full(n, b)))) for b in (_BASE, _INVERSE))
    if n not in _powers:
        _powers[n] = tuple(np.cumprod(np.concatenate(([np.uint64(1)], np.full(n, b)))) for b in (_BASE, _INVERSE))
    return _powers[n]


class Words:
    """The words of a slice of documents, in order.

    ``hashes`` has one entry per word, ``first[i]:first[i + 1]`` are the words
    of document ``i``, and ``start``/``end`` are their byte positions in ``data``.
    """

    __slots__ = ("data", "end", "first", "hashes", "start")

    def __init__(self, data: np.ndarray, bounds: np.ndarray, code: np.ndarray, apart: bool = False):
        n = len(data)
        space = _IS_SPACE[data]
        before, after = np.ones(n + 1, dtype=bool), np.ones(n + 1, dtype=bool)
        before[1:], after[:n] = space, space
        before[bounds], after[bounds] = True, True
        self.start = np.flatnonzero(~space & before[:n])
        self.end = np.flatnonzero(~space & after[1:]) + 1
        if apart:
            self.start, self.end = punctuation_apart(data, self.start, self.end)
        self.first = np.searchsorted(self.start, bounds)
        self.data = data
        power, inverse = _powers_of_base(n)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(code[data] * power[:n], out=total[1:])
        self.hashes = mix((total[self.end] - total[self.start]) * inverse[self.start])


def punctuation_apart(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions in which ASCII punctuation after a word's last letter or digit is a word of its own."""
    cut = end.copy()
    ends = np.flatnonzero(_MARK[data[end - 1]])
    while len(ends):
        cut[ends] -= 1
        ends = ends[cut[ends] > start[ends]]
        ends = ends[_MARK[data[cut[ends] - 1]]]
    last = data[cut - 1]
    letter = _LETTER[last] | (_LATIN[last] & (data[cut - 2] == 0xC3))
    at = np.flatnonzero((cut > start) & (cut < end) & letter)
    return np.insert(start, at + 1, cut[at]), np.insert(end, at, cut[at])


def slices(texts: pa.Array | pa.ChunkedArray, match: str = "exact", apart: bool = False) -> Iterator[tuple[int, int, Words]]:
    """``(from_row, to_row, words)`` for consecutive slices of a text column; null counts as empty.

    With ``apart``, punctuation at the end of a word becomes a word of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        yield row, to, Words(data[offsets[row]:offsets[to]], offsets[row:to + 1] - offsets[row], CODES[match], apart)
        row = to


def document_of_word(words: Words) -> np.ndarray:
    """Index of the document that each word belongs to."""
    return np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))


def shingles(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` consecutive entries; entry ``i`` covers ``i .. i + k - 1``."""
    n = max(0, len(hashes) - k + 1)
    out = np.zeros(n, dtype=np.uint64)
    for j in range(k):
        out = out * _BASE + hashes[j:j + n]
    return mix(out)
