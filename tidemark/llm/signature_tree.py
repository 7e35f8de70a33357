"""Links between shingle sets, found with a signature tree.

Every set has a bitmap with a bit for each of its hashes.  Sets of similar size
stand side by side in the leaves; a node above holds the OR of its bitmaps and
the range of its sizes.  Two nodes are compared from the root down and left as
soon as no pair below can link: the sizes are too far apart, or the common bits
bound the overlap below what a link needs.  Nodes whose sets are all in one
group already are left as well, since another link would not change it.
Pairs of sets that remain are compared exactly.
"""

from __future__ import annotations

import numpy as np

#: Two sets link when SHARE[1] * intersection >= SHARE[0] * union.
SHARE = (80, 100)
LEAF = 8
FAN = 8


def linked(a: np.ndarray, b: np.ndarray, share: tuple[int, int] = SHARE) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return share[1] * common >= share[0] * (len(a) + len(b) - common)


class SignatureTree:
    def __init__(self, sets: list[np.ndarray], share: tuple[int, int] = SHARE):
        self.share = share
        self.sets = sets
        sizes = np.array([len(s) for s in sets])
        bits = 1 << int(np.clip(np.ceil(np.log2(4 * max(1, np.median(sizes)))), 8, 16))
        maps = np.zeros((len(sets), bits), bool)
        for row, s in zip(maps, sets):
            row[(s & np.uint64(bits - 1)).astype(np.int64)] = True
        packed = np.packbits(maps, axis=1).view(np.uint64)
        # Hashes that share a bit with another of the same set aren't seen in the bitmap.
        hidden = sizes - maps.sum(axis=1)
        self.levels = [(packed, sizes, sizes, hidden)]
        step = LEAF
        while len(self.levels[-1][0]) > 1:
            maps_, least, most, unseen = self.levels[-1]
            cuts = np.arange(0, len(maps_), step)
            self.levels.append((
                np.bitwise_or.reduceat(maps_, cuts), np.minimum.reduceat(least, cuts),
                np.maximum.reduceat(most, cuts), np.maximum.reduceat(unseen, cuts),
            ))
            step = FAN

    def may_link(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For pairs of nodes of a level, whether a link below them is possible."""
        maps, least, most, hidden = self.levels[level]
        part, whole = self.share
        sizes = (whole * most[a] >= part * least[b]) & (whole * most[b] >= part * least[a])
        overlap = np.bitwise_count(maps[a] & maps[b]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[a], hidden[b])
        return sizes & ((part + whole) * overlap >= part * (least[a] + least[b]))

    def groups(self, labels: np.ndarray, only: np.ndarray | None = None) -> np.ndarray:
        """Labels after joining all linked sets; with ``only``, pairs without such a set are left out."""
        labels = labels.copy()
        todo = [(len(self.levels) - 1, 0, 0)]
        while todo:
            level, a, b = todo.pop()
            if level == 0:
                if labels[a] != labels[b] and (only is None or only[a] or only[b]) and linked(self.sets[a], self.sets[b], self.share):
                    labels[labels == labels[b]] = labels[a]
                continue
            span = LEAF * FAN ** (level - 1)
            left, right = labels[a * span : (a + 1) * span], labels[b * span : (b + 1) * span]
            if (left == left[0]).all() and (right == left[0]).all():
                continue
            step, n = LEAF if level == 1 else FAN, len(self.levels[level - 1][0])
            x, y = np.meshgrid(np.arange(a * step, min(n, (a + 1) * step)), np.arange(b * step, min(n, (b + 1) * step)), indexing="ij")
            keep = (x < y) | ((x == y) & (level > 1)) if a == b else np.ones(x.shape, bool)
            x, y = x[keep], y[keep]
            open_ = self.may_link(level - 1, x, y)
            # Near pairs come off the stack first: they join most groups early.
            pairs = sorted(zip(x[open_].tolist(), y[open_].tolist()), key=lambda p: p[0] - p[1])
            todo += [(level - 1, i, j) for i, j in pairs]
        return labels


def link_groups(sets: list[np.ndarray], labels: np.ndarray | None = None, only: np.ndarray | None = None) -> np.ndarray:
    """A label for each set, equal for sets that links join.

    ``labels`` are groups known before; ``only`` marks the sets that still need comparing.
    """
    labels = np.arange(len(sets)) if labels is None else np.unique(labels, return_inverse=True)[1]
    if len(sets) < 2:
        return labels
    # Similar sets of one size have their smallest hashes in common.
    order = np.lexsort(([int(s[0]) if len(s) else 0 for s in sets], [len(s) for s in sets]))
    tree = SignatureTree([sets[i] for i in order])
    out = np.empty(len(sets), np.int64)
    out[order] = tree.groups(labels[order], None if only is None else only[order])
    return out
