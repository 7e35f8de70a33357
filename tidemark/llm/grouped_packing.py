"""Packing whole documents into as few token sequences as possible, by linear grouping.

How documents fill sequences depends only on how many there are of each length,
and a window has few lengths however large the corpus is.  So the plan is made
from the lengths' counts alone:

1. Large lengths are put in order and cut into groups of equally many documents;
   each counts as long as its group's longest, which leaves few sizes.
2. The best mix of configurations (sizes that fit a window together) for these
   sizes is a linear program, solved by column generation: a knapsack over the
   sizes finds the next configuration worth having.
3. Actual documents take the places of their group; what they are shorter is room.
4. Everything else fills up windows by best fit, longest first.

The plan lists runs: so many documents of one length, from one rank on, in
consecutive sequences.  A document finds its place from its length and its rank
among documents of that length, so ranks are all that has to be agreed on
between tasks.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.bpe import shared_text
from tidemark.llm.corpus import map_chunks, stored, texts_as_bytes
from tidemark.llm.token_files import load_tokenizer

WINDOW = 4096
END_TOKEN = 1
#: Numbers of groups to plan with; the plan with the fewest sequences is taken.
GROUPS = (12, 24, 48)
#: Lengths over this share of a window are large.
LARGE = 1 / 4


def best_configuration(sizes: np.ndarray, worth: np.ndarray, window: int) -> tuple[float, np.ndarray]:
    """The most valuable number of each size that fits a window together."""
    best, taken = np.zeros(window + 1), []
    for _ in range(window // int(sizes.min())):
        with_one = np.full((len(sizes), window + 1), -1.0)
        for i, size in enumerate(sizes.tolist()):
            with_one[i, size:] = best[: window + 1 - size] + worth[i]
        choice = with_one.argmax(axis=0)
        value = with_one[choice, np.arange(window + 1)]
        better = value > best + 1e-12
        taken.append(np.where(better, choice, -1))
        best = np.where(better, value, best)
    counts, room = np.zeros(len(sizes), np.int64), window
    for choice in reversed(taken):
        if choice[room] >= 0:
            counts[choice[room]] += 1
            room -= int(sizes[choice[room]])
    return float(best[window]), counts


def configurations(sizes: np.ndarray, demand: np.ndarray, window: int) -> list[tuple[np.ndarray, float]]:
    """Configurations and how often to use each, in fractions, so that all sizes find room in the fewest windows."""
    basis = np.diag(window // sizes).astype(float)
    uses = demand / basis.diagonal()
    for _ in range(40 * len(sizes)):  # every round is a full solution; later ones save less and less
        value, new = best_configuration(sizes, np.linalg.solve(basis.T, np.ones(len(sizes))), window)
        if value <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, new.astype(float))
        ratio = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        uses = np.maximum(uses - ratio[out] * change, 0)
        uses[out] = ratio[out]
        basis[:, out] = new
    return [(column.astype(np.int64), float(n)) for column, n in zip(basis.T.round(), uses)]


class Plan:
    """Runs of documents: (length, first rank, documents, first sequence, documents a sequence, offset)."""

    def __init__(self, counts: dict[int, int], window: int):
        self.window = window
        self.left = Counter(counts)
        self.ranks: Counter[int] = Counter()
        self.runs: list[tuple[int, int, int, int, int, int]] = []
        self.sequences = 0
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, sequences)

    def place(self, length: int, n: int, sequence: int, each: int, offset: int) -> None:
        self.runs.append((length, self.ranks[length], n, sequence, each, offset))
        self.ranks[length] += n
        self.left[length] -= n

    def add_configuration(self, members: list[list[tuple[int, int]]]) -> None:
        """New sequences with one document of each member; a member lists (length, documents) for all of them."""
        ends = [np.cumsum([n for _, n in m]) for m in members]
        done = 0
        for end in np.unique(np.concatenate(ends)).tolist():
            offset = 0
            for m, e in zip(members, ends):
                length = m[int(np.searchsorted(e, done, side="right"))][0]
                self.place(length, end - done, self.sequences, 1, offset)
                offset += length
            self.room[self.window - offset].append((self.sequences, end - done))
            self.sequences, done = self.sequences + end - done, end

    def best_fit(self, length: int) -> None:
        """Put all documents left of one length where the least room remains, then into new sequences."""
        n = self.left[length]
        for room in sorted(r for r in self.room if r >= length):
            while n and self.room[room]:
                n = self._fill(length, n, room)
        if n:
            new = -(-n // (self.window // length))
            self.room[self.window].append((self.sequences, new))
            self.sequences += new
            while n:
                n = self._fill(length, n, self.window)

    def _fill(self, length: int, n: int, room: int) -> int:
        """Fill one entry of ``room`` and return how many documents remain."""
        first, sequences = self.room[room].pop()
        each = room // length
        full = min(sequences, n // each)
        if full:
            self.place(length, full * each, first, each, self.window - room)
            self.room[room - each * length].append((first, full))
            first, sequences, n = first + full, sequences - full, n - full * each
        if sequences and n:
            self.place(length, n, first, n, self.window - room)
            self.room[room - n * length].append((first, 1))
            first, sequences, n = first + 1, sequences - 1, 0
        if sequences:
            self.room[room].append((first, sequences))
        return n


def plan_sequences(counts: dict[int, int], window: int, groups: int) -> Plan:
    """Where all documents go, given how many there are of each length up to ``window``."""
    plan = Plan(counts, window)
    large = sorted((n for n in counts if window * LARGE < n < window), reverse=True)
    total = sum(counts[n] for n in large)
    members: list[list[tuple[int, int]]] = []  # of each group: (length, documents), longest first
    seen = 0
    for length in large:
        left = counts[length]
        while left:
            if seen * groups >= len(members) * total:
                members.append([])
            n = min(left, max(1, -(-len(members) * total // groups) - seen))
            members[-1].append((length, n))
            seen, left = seen + n, left - n
    if members:
        sizes = np.array([m[0][0] for m in members])
        demand = np.array([float(sum(n for _, n in m)) for m in members])
        for configuration, uses in configurations(sizes, demand, window):
            n = int(uses + 1e-6)
            if n and configuration.any():
                plan.add_configuration([_take(members[g], n) for g in np.repeat(np.arange(len(sizes)), configuration).tolist()])
    for length in sorted(counts, reverse=True):
        if plan.left[length]:
            plan.best_fit(length)
    return plan


def _take(members: list[tuple[int, int]], n: int) -> list[tuple[int, int]]:
    """Remove the ``n`` longest documents of a group and return them."""
    taken = []
    while n:
        length, held = members[0]
        used = min(n, held)
        taken.append((length, used))
        members[0] = (length, held - used)
        if used == held:
            members.pop(0)
        n -= used
    return taken


def encoded_pieces(docs: DataFrame, tokenizer_path: str, window: int, end_token: int) -> DataFrame:
    """Documents as token pieces of at most ``window``, numbered by length within each task."""
    spec = shared_text(docs, tokenizer_path)
    end = end_token.to_bytes(4, "little")

    def make():
        tokenizer = load_tokenizer(spec())
        part = TaskContext.get().partitionId()
        ranks: Counter[int] = Counter()

        def apply(rows):
            out = []
            for (doc_id, _), ids in zip(rows, tokenizer.encode([data for _, data in rows])):
                ids += end
                for piece, a in enumerate(range(0, len(ids), 4 * window)):
                    held = ids[a : a + 4 * window]
                    length = len(held) // 4
                    out.append((doc_id, piece, a // 4, length, held, part, ranks[length]))
                    ranks[length] += 1
            yield dict(zip(names, zip(*out)))

        return apply

    names = ("doc_id", "piece", "start", "length", "ids", "part", "rank")
    return map_chunks(texts_as_bytes(docs), make, "doc_id long, piece int, start long, length long, ids binary, part int, rank long")


def pack_tightly(
    docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_token: int = END_TOKEN, groups: tuple[int, ...] = GROUPS
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids, sequence_id, offset.

    Only documents longer than ``window`` tokens are cut, into pieces of
    ``window`` and a rest.  ``start`` counts the document's tokens before the piece,
    ``offset`` the sequence's.  A null or empty text is one piece with the end
    token alone, repeated rows are packed each on its own, and an empty table
    gives no rows.  Sequences are numbered from 0 without gaps.
    """
    pieces = stored(encoded_pieces(docs, tokenizer_path, window, end_token), "token-pieces")
    lengths = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    lengths = stored(lengths.select("part", "length", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "piece-lengths")

    counts = {r.length: r.n for r in lengths.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``window`` rows
    plan = min((plan_sequences(counts, window, n) for n in groups), key=lambda p: p.sequences)
    runs = np.array(sorted(plan.runs), np.int64).reshape(-1, 6)
    shift = 62 - window.bit_length()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = runs[np.searchsorted((runs[:, 0] << shift) + runs[:, 1], (length.to_numpy() << shift) + rank.to_numpy(), side="right") - 1]
        at = rank.to_numpy() - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 3] + at // run[:, 4], "offset": run[:, 5] + at % run[:, 4] * run[:, 0]})

    ranked = pieces.join(lengths.drop("n"), ["part", "length"]).withColumn("at", place("length", F.col("before") + F.col("rank")))
    return ranked.select("doc_id", "piece", "start", "length", "ids", "at.sequence_id", "at.offset")
