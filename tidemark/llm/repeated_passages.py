"""Removal of passages that an earlier document already has.

A byte goes if it lies in a string of ``SIZE`` bytes that also starts in a
document with a smaller doc_id.  Judged on the input and whole texts; stretches
count as equal when their names and 64-bit content hashes are.

1. Every window of ``SIZE`` bytes is named by the smallest hash of the
   ``GRAM``-byte strings in it, so equal windows have equal names wherever they
   stand.  Neighbouring windows with one name form a stretch.
2. Stretches meet by name.  A stretch whose bytes all stand in an earlier
   document is done.  Different stretches with one name may still share windows;
   then they also agree in the ``GRAM`` bytes on one side of the string that
   names them.  Those that do are looked at byte by byte.
3. The differing stretches are dealt, by name, into blocks of bounded size.  Each
   block has a run-compressed index (``run_length_index``), whose matching
   statistics give the earliest document for every window.
4. Where a name has more than one block, the windows that are the earliest of
   their block meet those of the other blocks.
5. The finds return to their documents and the covered bytes are removed.

Stretches that repeat within a chunk of documents are settled there, so a
passage in a third of all documents reaches step 2 once per chunk.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus import map_chunks, shuffle_partitions, stored, text_key
from tidemark.llm.run_length_index import RunLengthIndex
from tidemark.llm.shingles import mix

SIZE, GRAM = 50, 16
SPAN_GRAMS = SIZE - GRAM + 1
#: Most windows in a stretch; longer ones are cut.
STRETCH = 39
#: Most stretches in an index, which needs about a hundred times the memory of its strings.
BLOCK_STRETCHES = 1 << 14
#: Orders rows without a doc_id after all others.
LAST = (1 << 63) - 1
ENTRY = np.dtype([("name", "<u4"), ("content", "<u8"), ("at", "<u4"), ("n", "u1"), ("left", "<u2"), ("right", "<u2")])
#: Side values of a stretch that has no such side, and of one whose name stands in it twice.
NO_SIDE, TWICE = 0, 0xFFFF
SPAN = np.dtype([("doc", "<i8"), ("key", "<i8"), ("at", "<i4"), ("n", "<i4"), ("block", "<i8"), ("open", "?"), ("split", "?")])
_MULTIPLY = np.uint64(0xD6E8FEB86659FD93)
with np.errstate(over="ignore"):
    _BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _double(h: np.ndarray, n: int) -> np.ndarray:
    """Hashes of strings twice as long as the ``n`` bytes behind ``h``."""
    h = h[:-n] * _MULTIPLY + (h[n:] ^ (h[n:] >> np.uint64(29)))
    return h ^ (h >> np.uint64(32))


def stretches(texts: list[bytes]):
    """Text number, first window, number of windows, name, content hash and sides of all stretches."""
    ends = np.cumsum([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < SIZE:
        return tuple(np.zeros(0, np.int64) for _ in range(3)) + tuple(np.zeros(0, np.uint64) for _ in range(4))
    h, n = _BYTE[data], 1
    while n < GRAM:
        h, n = _double(h, n), 2 * n
    long = _double(h, GRAM)  # 32 bytes
    span, least, n = SPAN_GRAMS, h, 1
    while 2 * n <= span:
        least, n = np.minimum(least[:-n], least[n:]), 2 * n
    count = len(data) - SIZE + 1
    least = np.minimum(least[:count], least[span - n : span - n + count])

    window = np.arange(count)
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))[:count]
    whole = window + SIZE <= ends[text]
    new = np.ones(count, bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, count))
    if lengths.max() > STRETCH:
        cuts = -(-lengths // STRETCH)
        piece = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        lengths = np.minimum(STRETCH, np.repeat(lengths, cuts) - piece * STRETCH)
        starts = np.repeat(starts, cuts) + piece * STRETCH
    kept = whole[starts]
    starts, lengths = starts[kept], lengths[kept]
    ends_at = starts + lengths - 1
    tail = SIZE - 32
    content = mix(long[starts] * _MULTIPLY + long[starts + tail])
    content = mix(content * _MULTIPLY + mix(long[ends_at] * _MULTIPLY + long[ends_at + tail]) + lengths.astype(np.uint64))
    begins = (ends - [len(t) for t in texts])[text[starts]]
    left, right = _sides(h, long, least[starts], starts, ends_at, begins, ends[text[starts]])
    return text[starts], starts - begins, lengths, mix(least[starts]), content, left, right


def _sides(grams, long, name, first, last, begin, end) -> tuple[np.ndarray, np.ndarray]:
    """Short hashes of the named string with the bytes before it, and with those after it."""
    at, again = np.full(len(first), -1), np.full(len(first), -1)
    for j in range(SPAN_GRAMS):
        again[grams[last + j] == name] = j
        back = SPAN_GRAMS - 1 - j
        at[grams[first + back] == name] = back
    at, again = first + at, last + again
    has_left, has_right = at - GRAM >= begin, at + 2 * GRAM <= end
    sides = []
    for has, place in ((has_left, at - GRAM), (has_right, at)):
        value = (mix(long[np.where(has, place, 0)]) % np.uint64(TWICE - 1)).astype(np.int64) + 1
        sides.append(np.where(at != again, TWICE, np.where(has, value, NO_SIDE)))
    return sides[0], sides[1]


def _rows(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"), text.cast("binary").alias("data"),
        text_key(F.col("text")).alias("key"), F.col("doc_id").cast("long").alias("doc_id"),
    )


def _first(groups: np.ndarray) -> np.ndarray:
    new = np.ones(len(groups), bool)
    new[1:] = groups[1:] != groups[:-1]
    return new


def _pack_stretches(docs: DataFrame, n_parts: int) -> DataFrame:
    """Per chunk and part of the names: the chunk's documents, its stretches, and those done already."""

    def make():
        def apply(chunk):
            owner = np.array([r[0] for r in chunk])
            keys = np.array([r[2] for r in chunk])
            text, at, n, name, content, left, right = stretches([r[1] for r in chunk])
            order = np.lexsort((owner[text], content, name))
            text, at, n, name, content, left, right = (x[order] for x in (text, at, n, name, content, left, right))
            new = _first(content) | _first(name)
            earliest = owner[text][np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))] if len(new) else text
            repeats = owner[text] > earliest
            done = np.zeros(repeats.sum(), SPAN)
            done["doc"], done["key"] = owner[text[repeats]], keys[text[repeats]]
            done["at"], done["n"] = at[repeats], n[repeats]

            keep = ~repeats
            text, at, n, name, content, left, right = (x[keep] for x in (text, at, n, name, content, left, right))
            entries = np.zeros(len(text), ENTRY)
            entries["name"], entries["content"] = name >> np.uint64(32), content
            entries["n"], entries["left"], entries["right"] = n, left, right
            # Documents are numbered by where their text begins in the chunk.
            begins = np.cumsum([0] + [len(r[1]) + 1 for r in chunk])[:-1]
            entries["at"] = begins[text] + at
            part = (name & np.uint64(0x7FFFFFFF)).astype(np.int64) % n_parts
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(n_parts + 1))
            table = np.stack([owner, keys, begins]).astype("<i8").tobytes()
            used = [p for p in range(n_parts) if cuts[p] < cuts[p + 1]] or [0]
            yield {
                "part": used,
                "documents": [table] * len(used),
                "entries": [entries[order[cuts[p] : cuts[p + 1]]].tobytes() for p in used],
                "done": [done.tobytes(), *[b""] * (len(used) - 1)],
            }

        return apply

    return map_chunks(_rows(docs).drop("doc_id"), make, "part int, documents binary, entries binary, done binary")


SPAN_SCHEMA = "doc long, key long, at int, n int, block long, open boolean, split boolean"


def _meet(packed: pd.DataFrame, block_stretches: int) -> pd.DataFrame:
    """Stretches that stand in an earlier document, and those that must be compared by bytes.

    The latter (``open``) have a block; ``split`` says that their name has several.
    """
    done = np.frombuffer(b"".join(packed["done"]), SPAN)
    entries = [np.frombuffer(e, ENTRY) for e in packed["entries"]]
    owner, key, at = [], [], []
    for table, rows in zip(packed["documents"], entries):
        docs, keys, begins = np.frombuffer(table, "<i8").reshape(3, -1)
        which = np.searchsorted(begins, rows["at"], side="right") - 1
        owner.append(docs[which])
        key.append(keys[which])
        at.append(rows["at"] - begins[which])
    owner, key, at, rows = (np.concatenate(x) for x in (owner, key, at, entries))
    content = rows["content"]
    order = np.lexsort((owner, content, rows["name"]))
    owner, key, at, content, rows = owner[order], key[order], at[order], content[order], rows[order]
    new_name = _first(rows["name"])
    new = new_name | _first(content)
    place = np.arange(len(rows))
    later = owner > owner[np.maximum.accumulate(np.where(new, place, 0))]
    unclear = np.zeros(len(rows), bool)
    unclear[~later] = _may_share(rows[~later], owner[~later])
    keep = later | unclear
    found = np.zeros(keep.sum(), SPAN)
    found["doc"], found["key"], found["at"], found["n"] = owner[keep], key[keep], at[keep], rows["n"][keep]
    found["open"] = unclear[keep]
    name = rows["name"][unclear]
    block = np.arange(len(name)) // block_stretches
    starts = np.flatnonzero(_first(name))
    sizes = np.diff(np.append(starts, len(name)))
    found["block"][found["open"]] = int(packed["part"].iloc[0]) << 32 | block
    found["split"][found["open"]] = np.repeat(block[starts] != block[starts + sizes - 1], sizes)
    return pd.DataFrame(np.concatenate([done, found]))


def _may_share(rows: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Stretches, sorted by name, that agree on a side with one of another document."""
    name = np.cumsum(_first(rows["name"])) - 1
    twice = np.bincount(name, rows["left"] == TWICE)[name] > 0 if len(rows) else np.zeros(0, bool)
    found = np.zeros(len(rows), bool)
    for side in (np.where(twice, TWICE, rows[s].astype(np.int64)) for s in ("left", "right")):
        group = name << 16 | side
        order = np.lexsort((owner, group))
        group, sorted_owner = group[order], owner[order]
        starts = np.flatnonzero(_first(group))
        sizes = np.diff(np.append(starts, len(group)))
        several = np.repeat(sorted_owner[starts] < sorted_owner[starts + sizes - 1], sizes)
        found[order[several & (side[order] != NO_SIDE)]] = True
    return found


def _compare(frame: pd.DataFrame) -> pd.DataFrame:
    """Runs of windows, among a block's stretches, that stand in an earlier document.

    The other windows of split names follow one by one with their bytes.
    """
    texts = frame["text"].tolist()
    distinct = list(dict.fromkeys(texts))
    number = {t: i for i, t in enumerate(distinct)}
    which = np.array([number[t] for t in texts])
    owner = frame["doc"].to_numpy()
    first = np.full(len(distinct), LAST)
    np.minimum.at(first, which, owner)
    lengths = np.array([len(t) for t in distinct])
    letters = np.zeros((len(distinct), STRETCH + SIZE - 1), np.uint8)
    for row, text in zip(letters, distinct):
        row[: len(text)] = np.frombuffer(text, np.uint8)
    # UTF-8 never has the byte 255, so it can stand for 0, which marks a string's end here.
    inside = np.arange(letters.shape[1]) < lengths[:, None]
    letters[(letters == 0) & inside] = 255
    earliest = RunLengthIndex(letters, lengths).least(first, SIZE)[:, :STRETCH]
    whole = np.arange(STRETCH) < frame["n"].to_numpy()[:, None]
    covered = (earliest[which] < owner[:, None]) & whole
    edges = np.diff(np.pad(covered, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, start = np.nonzero(edges == 1)
    end = np.nonzero(edges == -1)[1]
    left, place = np.nonzero(whole & ~covered & (frame["split"].to_numpy() == 1)[:, None])
    windows = [texts[i][j : j + SIZE] for i, j in zip(left.tolist(), place.tolist())]
    row, start, n = np.append(row, left), np.append(start, place), np.append(end - start, np.ones(len(left), int))
    return pd.DataFrame({
        "doc": owner[row], "key": frame["key"].to_numpy()[row], "at": frame["at"].to_numpy()[row] + start, "n": n,
        "window": pd.Series([None] * len(end) + windows, dtype=object),
    })


def _with_places(docs: DataFrame, places: DataFrame, *fields: str) -> DataFrame:
    """Documents with the list of their ``places``."""
    lists = places.groupBy("doc", "key").agg(F.collect_list(F.struct(*fields)).alias("places"))
    lists = lists.select(F.col("doc").alias("place_doc"), F.col("key").alias("place_key"), *(F.col(f"places.{f}").alias(f"all_{f}") for f in fields))
    return docs.join(lists, (docs["doc"] == F.col("place_doc")) & (docs["key"] == F.col("place_key")), "left").drop("place_doc", "place_key")


def find_repeats(docs: DataFrame, block_stretches: int = BLOCK_STRETCHES) -> DataFrame:
    """doc, key, at and n: n windows from byte ``at`` of a document stand in an earlier one."""
    n_parts = shuffle_partitions(docs.sparkSession)
    packed = _pack_stretches(docs, n_parts).groupBy("part")
    met = stored(packed.applyInPandas(lambda part: _meet(part, block_stretches), SPAN_SCHEMA), "stretches")
    fields = ("doc", "key", "at", "n", "block", "split", "text")

    def make():
        def apply(rows):
            out = [
                (doc, key, at, n, block, split, data[at : at + n + SIZE - 1])
                for doc, data, key, places in rows
                for at, n, block, split in zip(*places)
            ]
            yield dict(zip(fields, zip(*out))) if out else {k: [] for k in fields}

        return apply

    opened = met.where("open").withColumn("split", F.col("split").cast("int"))
    unclear = _with_places(_rows(docs), opened, "at", "n", "block", "split").where("all_at is not null")
    unclear = unclear.select("doc", "data", "key", F.array("all_at", "all_n", "all_block", "all_split").alias("places"))
    texts = map_chunks(unclear, make, "doc long, key long, at int, n int, block long, split int, text binary")
    compared = stored(texts.groupBy("block").applyInPandas(_compare, "doc long, key long, at int, n int, window binary"), "compared")

    windows = compared.where("window is not null")
    bounds = windows.groupBy("window").agg(F.min("doc").alias("earliest"), F.max("doc").alias("latest")).where("earliest < latest")
    across = windows.join(bounds, "window").where("doc > earliest")
    found = (met.where("not open"), compared.where("window is null"), across)
    return reduce(DataFrame.unionByName, (f.select("doc", "key", "at", "n") for f in found))


def remove_repeats(docs: DataFrame, block_stretches: int = BLOCK_STRETCHES) -> DataFrame:
    """Every document without its repeated passages.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept
    (the other bytes).  A null text counts as empty.  Rows without a doc_id come
    after all others and, like rows that share one, aren't earlier than each other.
    """

    def make():
        def apply(rows):
            out = []
            for _, data, _, doc_id, at, n in rows:
                gone = np.zeros(len(data) + 1, np.int32)
                if at is not None:
                    np.add.at(gone, at, 1)
                    np.add.at(gone, np.add(at, n) + SIZE - 1, -1)
                gone = np.cumsum(gone)[:-1] > 0
                removed = int(gone.sum())
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if removed else data
                out.append((doc_id, len(data), removed, int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), kept))
            yield dict(zip(("doc_id", "n_bytes", "n_removed", "n_spans", "kept"), zip(*out)))

        return apply

    placed = _with_places(_rows(docs), find_repeats(docs, block_stretches), "at", "n")
    return map_chunks(placed, make, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
