"""Bottom-k document fingerprints.

A fingerprint keeps the k smallest 64-bit hashes of a text's distinct five-word
shingles.  Fingerprints of parts merge into the fingerprint of the whole, and
two of them estimate resemblance, containment and the number of distinct
shingles.  With at most k shingles every estimate is exact.  Equal texts have
equal fingerprints; a null text counts as empty, an empty text has an empty
fingerprint, and two empty fingerprints resemble each other fully.

As text a fingerprint is ``k:`` and the base64 form of its sorted hashes.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus import map_chunks, shuffle_partitions, texts_as_bytes
from tidemark.llm.shingles import distinct, shingle_sets

K = 128


def bottom(hashes: np.ndarray, k: int = K) -> np.ndarray:
    """The fingerprint of a sorted array of distinct hashes."""
    return hashes[:k]


def merge(a: np.ndarray, b: np.ndarray, k: int = K) -> np.ndarray:
    return distinct(np.concatenate([a, b]))[:k]


def resemblance(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of common shingles in the union."""
    union = merge(a, b, k)
    if not len(union):
        return 1.0
    common = np.intersect1d(a, b, assume_unique=True)
    return float(np.isin(union, common, assume_unique=True).sum() / len(union))


def distinct_count(a: np.ndarray, k: int = K) -> float:
    """Estimated number of distinct shingles."""
    if len(a) < k:
        return float(len(a))
    return (k - 1) / ((float(a[-1]) + 1) / 2.0**64)


def containment(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of a's shingles that b has as well."""
    size = distinct_count(a, k)
    if not size:
        return 1.0
    return min(1.0, resemblance(a, b, k) * distinct_count(merge(a, b, k), k) / size)


def to_text(a: np.ndarray, k: int = K) -> str:
    return f"{k}:" + base64.b64encode(a.astype(">u8").tobytes()).decode()


def from_text(text: str) -> tuple[np.ndarray, int]:
    k, _, data = text.partition(":")
    return np.frombuffer(base64.b64decode(data), ">u8").astype(np.uint64), int(k)


def fingerprints(docs: DataFrame, k: int = K) -> DataFrame:
    """doc_id and fingerprint of every document, without a shuffle."""

    def make():
        def apply(rows):
            sets = shingle_sets([data for _, data in rows])
            yield {"doc_id": [r[0] for r in rows], "fingerprint": [to_text(bottom(s, k), k) for s in sets]}

        return apply

    return map_chunks(texts_as_bytes(docs), make, "doc_id long, fingerprint string")


def merged_fingerprints(parts: DataFrame, group: str) -> DataFrame:
    """One fingerprint per ``group`` value from the column ``fingerprint`` of its parts.

    Every task first merges what it reads, so a group reaches its final task as
    one row per input task, however many parts it has.
    """

    def combine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict = {}
        for frame in frames:
            for key, text in zip(frame[group], frame["fingerprint"]):
                hashes, k = from_text(text)
                held[key] = (merge(held[key][0], hashes, k) if key in held else hashes, k)
            if len(held) > 20_000:
                yield table(held)
                held = {}
        yield table(held)

    def table(held: dict) -> pd.DataFrame:
        return pd.DataFrame({group: list(held), "fingerprint": [to_text(*v) for v in held.values()]})

    def finish(frame: pd.DataFrame) -> pd.DataFrame:
        hashes, k = from_text(frame["fingerprint"].iloc[0])
        for text in frame["fingerprint"].iloc[1:]:
            hashes = merge(hashes, from_text(text)[0], k)
        return pd.DataFrame({group: frame[group].iloc[:1], "fingerprint": [to_text(hashes, k)]})

    pairs = parts.select(group, "fingerprint")
    return pairs.mapInPandas(combine, pairs.schema).groupBy(group).applyInPandas(finish, pairs.schema)


def edit_report(docs: DataFrame, k: int = K) -> DataFrame:
    """How fingerprints see an edit, for every document.

    A document's edited text swaps its last half (rounded down, in code points)
    for the beginning of the next document in descending doc_id order, at most
    as many code points as it lost; the last document is followed by the first.
    Null doc_ids come last; repeated doc_ids follow each other by text.

    Documents are dealt into doc_id ranges.  The head of every range also goes
    to the range before it, so each task knows the successor of its last row
    and the texts move once.
    """
    spark = docs.sparkSession
    n_ranges = 4 * shuffle_partitions(spark)
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"))
    steps = [i / n_ranges for i in range(1, n_ranges)]
    bounds = np.unique(np.array([int(b) for b in ids.approxQuantile("doc_id", steps, 0.1 / n_ranges)], np.int64))

    def range_of(doc_ids: pd.Series) -> np.ndarray:
        known = doc_ids.notna().to_numpy()
        places = np.zeros(len(doc_ids), np.int64)
        places[known] = np.searchsorted(bounds, doc_ids[known].to_numpy(np.int64), side="left")
        return places

    @F.pandas_udf("long")
    def own_range(doc_ids: pd.Series) -> pd.Series:
        return pd.Series(range_of(doc_ids))

    # One row per range: the driver holds as many heads as there are ranges.
    heads = sorted(
        (r.part, r.head) for r in ids.groupBy(own_range("doc_id").alias("part")).agg(F.max("doc_id").alias("head")).collect()
    )
    follows = {heads[i][1]: heads[(i + 1) % len(heads)][0] for i in range(len(heads))}

    @F.pandas_udf("array<long>")
    def places(doc_ids: pd.Series) -> pd.Series:
        """The document's range, and for a head the range before it as -1 - range."""
        keys = [None if pd.isna(d) else int(d) for d in doc_ids]
        return pd.Series([[p, -1 - follows[d]] if d in follows else [p] for p, d in zip(range_of(doc_ids).tolist(), keys)])

    placed = (
        texts_as_bytes(docs)
        .withColumn("place", F.explode(places("doc_id")))
        .select("doc_id", "data", F.greatest("place", -1 - F.col("place")).alias("part"), (F.col("place") < 0).alias("copy"))
        .repartition(shuffle_partitions(spark), "part")
        .sortWithinPartitions("part", "copy", F.desc_nulls_last("doc_id"), "data")
    )

    def make():
        held: list = []  # the row that waits for its successor: (row, text, fingerprint)

        def apply(rows):
            pairs = []
            for row, own in zip(rows, shingle_sets([r[1] for r in rows])):
                new = (row, row[1].decode(), bottom(own, k))
                if held and held[0][0][2] == row[2] and not held[0][0][3]:
                    pairs.append((held[0], new))
                held[:] = [new]
            edited = [text[: len(text) - len(text) // 2] + after[: len(text) // 2] for (_, text, _), (_, after, _) in pairs]
            changed = [bottom(s, k) for s in shingle_sets([e.encode() for e in edited])] if pairs else []
            yield {
                "doc_id": [a[0][0] for a, _ in pairs],
                "n_chars": [len(a[1]) for a, _ in pairs],
                "edited_sha256": [hashlib.sha256(e.encode()).hexdigest() for e in edited],
                "fingerprint": [to_text(a[2], k) for a, _ in pairs],
                "edited_fingerprint": [to_text(c, k) for c in changed],
                "near_edited": [resemblance(a[2], c, k) for (a, _), c in zip(pairs, changed)],
                "near_next": [resemblance(a[2], b[2], k) for a, b in pairs],
                "n_shingles_estimate": [distinct_count(a[2], k) for a, _ in pairs],
            }

        return apply

    return map_chunks(
        placed,
        make,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, n_shingles_estimate double",
    )
