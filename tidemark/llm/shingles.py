"""Hashes of word shingles, computed for many texts at once with numpy.

Words are runs of characters other than ASCII white space, compared without
regard to the case of A-Z.  A text's set holds the 64-bit hashes of its
distinct five-word shingles; a text with fewer words has its whole word
sequence as one shingle, and a text without words has an empty set.
"""

from __future__ import annotations

import numpy as np

WORDS = 5
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]))


with np.errstate(over="ignore"):
    _LETTER = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    _LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1]
    _LETTER[_SPACE] = 0
    _LOW = _powers(0xD6E8FEB86659FD93, _BLOCK)
    _HIGH = _powers(int(_LOW[-1] * _LOW[1]), _BLOCK)
    _PLACE = mix(np.arange(1001, 1001 + WORDS, dtype=np.uint64) * _STEP) | np.uint64(1)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for short arrays faster than ``np.unique``."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every word in an array of bytes."""
    space = _SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    starts_to_end = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, starts_to_end)
    values = _LETTER[data[starts[0] :]] * _LOW[place & (_BLOCK - 1)]
    if starts_to_end.max() > _BLOCK:
        values *= _HIGH[(place >> 16) & (_BLOCK - 1)]
    return starts, mix(np.add.reduceat(values, starts - starts[0]))


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    starts, words = word_hashes(joined)
    cuts = np.searchsorted(starts, ends)
    n = max(0, len(words) - WORDS + 1)
    shingles = np.zeros(n, np.uint64)
    for j in range(WORDS):
        shingles += words[j : j + n] * _PLACE[j]
    shingles = mix(shingles)
    out, a = [], 0
    for b in cuts.tolist():
        if b - a >= WORDS:
            out.append(distinct(shingles[a : b - WORDS + 1]))
        elif b > a:
            few = (words[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mix(np.array([few], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
        a = b
    return out
