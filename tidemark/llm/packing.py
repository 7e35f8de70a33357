"""Packing tokenized documents into training sequences.

Every document is encoded and ended with an end token.  Runs of ``window``
tokens become full sequences at once.  What is left of the documents is cut
into pieces of at most ``piece`` tokens and packed block by block with
Karmarkar-Karp differencing: a partial partition is a list of window loads;
the two with the largest imbalance merge so that the fullest window of one
meets the emptiest of the other, until one partition with near-equal windows
is left.  If its fullest window exceeds the capacity, the block is packed
again with one window more.

Blocks are packed inside the scanning tasks, so no text is shuffled and no task
holds more than one block.  A sequence whose length is a power of two needs no
padding; all others are padded to ``window``.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.bpe import load_bpe, shared_text
from tidemark.llm.corpus import map_chunks, texts_as_bytes

WINDOW = 2048
PIECE = 256
BLOCK_WINDOWS = 32
#: Tokens left free in a block, so that near-equal windows fit.
SLACK = 16 * BLOCK_WINDOWS
END_TOKEN = 1


def near_equal_windows(sizes: list[int], n: int) -> list[list[int]]:
    """Indexes of ``sizes`` in ``n`` groups with near-equal sums."""
    order = itertools.count()
    # (-imbalance, tie-breaker, [(load, members) ascending]); members nest, to merge without copying.
    heap = [(-size, next(order), [(0, None)] * (n - 1) + [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        a = heapq.heappop(heap)[2]
        b = heapq.heappop(heap)[2]
        merged = [
            (x + y, p if q is None else q if p is None else (p, q)) for (x, p), (y, q) in zip(a, reversed(b))
        ]
        merged.sort(key=_load)
        heapq.heappush(heap, (merged[0][0] - merged[-1][0], next(order), merged))
    return [list(_members(m)) for _, m in heap[0][2]] if heap else []


def _load(window: tuple) -> int:
    return window[0]


def _members(nested) -> Iterator[int]:
    todo = [nested]
    while todo:
        x = todo.pop()
        if isinstance(x, tuple):
            todo += x
        elif x is not None:
            yield x


def pack_block(sizes: list[int], window: int = WINDOW) -> list[list[int]]:
    """Groups of pieces that each fit a window."""
    n = -(-sum(sizes) // window)
    while True:
        groups = near_equal_windows(sizes, n)
        if all(sum(sizes[i] for i in g) <= window for g in groups):
            return [g for g in groups if g]
        n += 1


def pack_documents(
    docs: DataFrame, tokenizer_path: str, window: int = WINDOW, piece: int = PIECE, end_token: int = END_TOKEN
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``start`` counts the document's tokens before the piece, ``offset`` the
    sequence's.  A null or empty text is one piece with the end token alone.
    Repeated rows are packed each on its own.  sequence_id is unique, with gaps.
    """
    spec = shared_text(docs, tokenizer_path)
    end = end_token.to_bytes(4, "little")
    full = BLOCK_WINDOWS * window - SLACK

    def make():
        bpe = load_bpe(spec(), library=True)
        sequence = itertools.count(TaskContext.get().partitionId() << 33)
        waiting: list[tuple] = []
        held = 0

        def rows(pieces: list[tuple]) -> Iterator[tuple]:
            for group in pack_block([len(p[2]) // 4 for p in pieces], window):
                number, offset = next(sequence), 0
                for i in sorted(group):
                    yield (*pieces[i], number, offset)
                    offset += len(pieces[i][2]) // 4

        def apply(texts):
            nonlocal held
            out = []
            for doc_id, data in texts or ():
                ids = bpe.encode(data) + end
                total = len(ids) // 4
                whole = total - total % window
                for a in range(0, whole, window):
                    out.append((doc_id, a, ids[4 * a : 4 * (a + window)], total, next(sequence), 0))
                a = whole
                while a < total:
                    b = min(total, a + piece, a + full - held)
                    waiting.append((doc_id, a, ids[4 * a : 4 * b], total))
                    held, a = held + b - a, b
                    if held == full:
                        out += rows(waiting)
                        waiting.clear()
                        held = 0
            if texts is None:
                out += rows(waiting)
            yield {
                "doc_id": [r[0] for r in out],
                "start": [r[1] for r in out],
                "length": [len(r[2]) // 4 for r in out],
                "ids": [r[2] for r in out],
                "doc_tokens": [r[3] for r in out],
                "sequence_id": [r[4] for r in out],
                "offset": [r[5] for r in out],
            }

        return apply

    return map_chunks(
        texts_as_bytes(docs),
        make,
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
        at_end=True,
    )


def padding(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row: sequences, tokens and the padding they need."""
    lengths = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    power = F.bit_count("n") == 1
    return lengths.agg(
        F.count("*").alias("sequences"),
        F.sum("n").alias("tokens"),
        F.sum(F.when(power, 0).otherwise(window - F.col("n"))).alias("padding"),
    )
