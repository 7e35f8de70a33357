"""Matching statistics of short repetitive strings by a run-compressed index.

All suffixes of the strings are sorted and their Burrows-Wheeler transform is
cut into runs of equal letters.  The length of a suffix's match with the one
before it is only computed where a run begins; these samples are enough.  Inside a
run both suffixes continue to the left by the same letter, so one place further
left the match is one longer.  Streaming over the strings from each sample
therefore gives every other length.
"""

from __future__ import annotations

import numpy as np


class RunLengthIndex:
    """``texts``: one zero-padded string per row; ``lengths``: their lengths."""

    def __init__(self, texts: np.ndarray, lengths: np.ndarray):
        n, width = texts.shape
        self.texts, self.lengths, self.width = texts, lengths, width
        inside = np.arange(width) < lengths[:, None]
        self.places = np.flatnonzero(inside)  # row * width + column, in text order
        rank = self._first_ranks(inside)
        step = 8
        while True:
            after = np.zeros_like(rank)
            if step < width:
                after[:, : width - step] = rank[:, step:]
            key = (rank.ravel()[self.places] << np.uint64(32)) | after.ravel()[self.places]
            order = np.argsort(key, kind="stable")
            new = np.ones(len(order), bool)
            new[1:] = key[order[1:]] != key[order[:-1]]
            if step >= width:
                break
            rank = np.zeros(n * width, np.uint64)
            rank[self.places[order]] = np.cumsum(new)
            rank = rank.reshape(n, width)
            step *= 2
        self.order = self.places[order]
        before = np.zeros((n, width), np.uint8)
        before[:, 1:] = texts[:, :-1]
        transform = before.ravel()[self.order]
        self.run_starts = np.ones(len(self.order), bool)
        # A string's start has no letter before it and is always sampled.
        self.run_starts[1:] = (transform[1:] != transform[:-1]) | (transform[1:] == 0)

    def _first_ranks(self, inside: np.ndarray) -> np.ndarray:
        """The first eight letters of every suffix as a dense number."""
        n, width = self.texts.shape
        padded = np.zeros((n, width + 8), np.uint64)
        padded[:, :width] = self.texts
        word = np.zeros((n, width), np.uint64)
        for j in range(8):
            word = (word << np.uint64(8)) | padded[:, j : j + width]
        values = word[inside]
        rank = np.zeros((n, width), np.uint64)
        rank[inside] = np.unique(values, return_inverse=True)[1] + 1
        return rank

    def matches(self) -> np.ndarray:
        """For suffixes in sorted order, how far each matches the one before it."""
        starts = np.flatnonzero(self.run_starts)
        sampled = np.full(self.texts.size, -1, np.int64)
        here, prior = self.order[starts], self.order[np.maximum(starts - 1, 0)]
        length = np.zeros(len(starts), np.int64)
        alive = np.flatnonzero(starts > 0)
        while len(alive):
            a, b = here[alive] + length[alive], prior[alive] + length[alive]
            going = (a // self.width == here[alive] // self.width) & (b // self.width == prior[alive] // self.width)
            alive, a, b = alive[going], a[going], b[going]
            letters = self.texts.ravel()
            alive = alive[(letters[a] == letters[b]) & (letters[a] != 0)]
            length[alive] += 1
        sampled[here] = length
        # Stream from each sample to the right: one letter less at every place.
        known = np.where(sampled[self.places] >= 0, np.arange(len(self.places)), 0)
        last = np.maximum.accumulate(known)
        value = np.zeros(self.texts.size, np.int64)
        value[self.places] = sampled[self.places[last]] - (self.places - self.places[last])
        return value[self.order]

    def least(self, owners: np.ndarray, size: int) -> np.ndarray:
        """For every place of every string, the smallest owner of a string with the same ``size`` letters there."""
        cut = self.matches() < size
        cut[0] = True
        first = np.flatnonzero(cut)
        least = np.minimum.reduceat(owners[self.order // self.width], first)
        out = np.full(self.texts.size, np.iinfo(np.int64).max)
        out[self.order] = np.repeat(least, np.diff(np.append(first, len(cut))))
        return out.reshape(self.texts.shape)
