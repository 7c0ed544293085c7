"""Words and word shingles of whole texts as 64-bit hashes.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, with A-Z lower-cased.  Texts are hashed
with numpy over their UTF-8 bytes, so no Python code runs per word.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


_TABLES: dict[int, tuple[np.ndarray, ...]] = {}


def _tables(size: int) -> tuple[np.ndarray, ...]:
    """Powers of the hash base and of its inverse; byte values; white space."""
    if size in _TABLES:
        return _TABLES[size]
    forward, backward = np.full(size, _BASE, _U), np.full(size, _BASE_INVERSE, _U)
    forward[0] = backward[0] = 1
    value = np.arange(1, 257, dtype=_U)
    value[65:91] += _U(32)
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    _TABLES[size] = np.multiply.accumulate(forward), np.multiply.accumulate(backward), value, space
    return _TABLES[size]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def word_spans(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, end) of every word; positions count bytes."""
    data = np.frombuffer(raw, np.uint8)
    if not len(data):
        return np.zeros(0, _U), np.zeros(0, np.int64), np.zeros(0, np.int64)
    forward, backward, value, space = _tables(1 << max(16, len(data).bit_length()))
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~space[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    total = np.zeros(len(data) + 1, _U)
    np.cumsum(value[data] * forward[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * backward[start]), start, end


def word_hashes(text: str | None) -> np.ndarray:
    return word_spans((text or "").encode("utf-8", "surrogatepass"))[0]


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words (or null) has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    last = len(words) - width + 1
    run = mix(words[:last] + _U(width))
    for k in range(1, width):
        run = mix(run + words[k : last + k])
    run.sort()
    return run[np.concatenate((np.ones(1, bool), run[1:] != run[:-1]))]
