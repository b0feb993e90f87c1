"""Words of a text and their hashes, computed with numpy one text at a time.

A word is a run of bytes other than the ASCII white space characters (space
and 0x09 to 0x0D).  Hashes are polynomials in wrapping 64-bit arithmetic, so a
hash of every word, or of every window of words, costs a few array
operations.  They depend on nothing but the text: every executor computes the
same values.
"""

from __future__ import annotations

import re

import numpy as np

WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32

_BYTE_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)
_BLOCK = 1 << 20
_SPACE_BYTES = re.compile(rb"[\x20\x09-\x0D]")

_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd ``base`` modulo 2**64, and their inverses."""
    if base not in _tables or len(_tables[base][0]) < n:
        size = 1 << max(12, int(n).bit_length())
        both = []
        for factor in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _tables[base] = (both[0], both[1])
    up, down = _tables[base]
    return up[:n], down[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def word_hashes(text: bytes, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash for each word of UTF-8 ``text``, in order.

    ``fold_case`` treats A-Z as a-z.  Long texts are taken in blocks that end
    at white space, so the working memory stays near one block.
    """
    if len(text) <= _BLOCK:
        return _block_hashes(text, fold_case)
    parts, start = [], 0
    while start < len(text):
        gap = _SPACE_BYTES.search(text, start + _BLOCK)
        end = gap.end() if gap else len(text)
        parts.append(_block_hashes(text[start:end], fold_case))
        start = end
    return np.concatenate(parts)


def _block_hashes(text: bytes, fold_case: bool) -> np.ndarray:
    data = np.frombuffer(text, dtype=np.uint8)
    space = _SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    up, down = _powers(_BYTE_BASE, len(data))
    values = (_FOLD[data] if fold_case else data).astype(np.uint64)
    values += np.uint64(1)
    values[space] = 0
    values *= up
    return mix(np.add.reduceat(values, starts) * down[starts])


def word_endings(text: bytes) -> np.ndarray:
    """The last two bytes of each word of ``text``, letter case A-Z ignored, as a number; one-byte words have 0 before it."""
    data = np.frombuffer(text, dtype=np.uint8)
    space = _SPACE[data]
    last = ~space
    last[:-1] &= space[1:]
    ends = np.flatnonzero(last)
    before = np.where((ends > 0) & ~space[ends - 1], _FOLD[data[ends - 1]], 0) if len(ends) else ends
    return before.astype(np.int64) * 256 + _FOLD[data[ends]]


def window_hashes(words: np.ndarray, size: int, family: int = 0) -> np.ndarray:
    """Rabin-Karp hash of every window of ``size`` consecutive word hashes.

    Two families (0 and 1) give independent hashes of the same windows.
    """
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    up, down = _powers(_WINDOW_BASES[family], len(words))
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up, out=sums[1:])
    return mix((sums[size:] - sums[:n]) * down[:n])


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words, letter case A-Z ignored.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = word_hashes(text, fold_case=True)
    if not len(words):
        return words
    return np.unique(window_hashes(words, min(size, len(words))))
