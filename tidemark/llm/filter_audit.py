"""How quality filters interact when they run one after the other.

Which filters a document fails is independent of their order, so every part of
the corpus is summed up once, as counts by failed filters: a table with two
entries, pass and fail, along one axis per filter.  What a step of any order
keeps or removes is a contraction of that table: along each axis it takes the
pass entry (an earlier filter), the fail entry (the filter itself) or both
(a later one).  All orders cost one pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus import stored

#: What a selection takes along an axis of pass and fail counts.
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
#: Parts handled at once; bounds the rows built in a task.
PARTS = 50
MEASURES = ("n", "good", "toxic")


def text_failures(text: Column) -> dict[str, Column]:
    """The filters on a single text, each as its failure condition.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: over 2 %
    of the characters are capitals A-Z.  D: holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\f\r", "     "), " "), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: part, good, toxic, and for each filter A to E whether it fails.

    E: the same text stands under a smaller doc_id anywhere in the table.  Only
    digests of texts are compared and moved, and the final join is on digest and
    doc_id, so a text that very many documents share is spread over tasks.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    seen = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        *[failed.alias(name) for name, failed in text_failures(text).items()],
    )
    seen = stored(seen, "filter-failures")
    firsts = seen.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    later = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return seen.join(firsts, ["digest", "doc_id"], "left").join(known, "doc_id", "left").select(
        "part", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"), *"ABCD", later.alias("E")
    )


def selections(filters: Sequence[str]) -> tuple[pd.DataFrame, dict[str, np.ndarray]]:
    """Every step of every order, and per count what to take along each axis.

    The arrays have one row per step, one column per filter, and two entries: pass and fail.
    """
    steps, takes = [], {"kept": [], "removed": [], "failing": [], "unique_fails": []}
    for order in permutations(filters):
        for step, name in enumerate(order):
            steps.append(("".join(order), step + 1, name))
            earlier = order[:step]
            takes["kept"].append([PASS if f in earlier or f == name else ALL for f in filters])
            takes["removed"].append([FAIL if f == name else PASS if f in earlier else ALL for f in filters])
            takes["failing"].append([FAIL if f == name else ALL for f in filters])
            takes["unique_fails"].append([FAIL if f == name else PASS for f in filters])
    return pd.DataFrame(steps, columns=["filter_order", "step", "filter"]), {k: np.array(v) for k, v in takes.items()}


def contract(tables: np.ndarray, take: np.ndarray) -> np.ndarray:
    """Counts of (part, measure, step) from tables of (part, measure, filter axes ...)."""
    axes = "abcdefgh"[: take.shape[1]]
    subscripts = ",".join(["pm" + axes, *("s" + a for a in axes)]) + "->pms"
    return np.einsum(subscripts, tables, *take.transpose(1, 0, 2), optimize=True)


def filter_interactions(failures: DataFrame, filters: Sequence[str] = "ABCDE") -> DataFrame:
    """What each filter does at each step of each order, for every part.

    ``failures`` has part, good, toxic and a boolean column per filter (eight at
    most).  Counts are of documents in the part: kept after the step, removed by
    it, redundant (failing its filter but removed earlier), unique_fails (failing
    no other filter), good_lost and toxic_lost (removed here), and shapley, its
    filter's removals summed over all orders.  An empty table gives no rows.
    """
    shape = (2,) * len(filters)
    cell = sum((F.col(f).cast("int") * (1 << i) for i, f in enumerate(reversed(filters))), F.lit(0))
    counts = failures.groupBy("part", cell.alias("cell")).agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    # At most one entry per combination of failures.
    per_part = counts.groupBy("part").agg(F.collect_list(F.array(F.col("cell").cast("long"), *MEASURES)).alias("cells"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps, takes = selections(filters)
        own = (steps["filter"].to_numpy()[:, None] == steps["filter"].to_numpy()).astype(np.int64)
        for frame in frames:
            for a in range(0, len(frame), PARTS):
                some = frame.iloc[a : a + PARTS]
                tables = np.zeros((len(some), len(MEASURES), 2 ** len(filters)), np.int64)
                for i, cells in enumerate(some["cells"]):
                    for cell, *measures in cells:
                        tables[i, :, cell] = measures
                found = {name: contract(tables.reshape(len(some), -1, *shape), take) for name, take in takes.items()}
                n, good, toxic = found["removed"].transpose(1, 0, 2)
                columns = {
                    "kept": found["kept"][:, 0],
                    "removed": n,
                    "redundant": found["failing"][:, 0] - n,
                    "unique_fails": found["unique_fails"][:, 0],
                    "good_lost": good,
                    "toxic_lost": toxic,
                    "shapley": n @ own,
                }
                out = pd.concat([steps[["filter_order", "step"]]] * len(some), ignore_index=True)
                out.insert(0, "part", np.repeat(some["part"].to_numpy(), len(steps)))
                yield out.assign(**{name: x.reshape(-1) for name, x in columns.items()})

    return per_part.mapInPandas(
        run,
        "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
        "good_lost long, toxic_lost long, shapley long",
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``filter_interactions`` of the filters A to E on every document, by source.

    A null text counts as empty and a null source as the empty one.  Repeated rows
    count each on its own, and don't make each other later copies; a row without
    doc_id is never one.  Documents without a label are neither good nor toxic; of
    repeated labels, one that says so is enough.
    """
    return filter_interactions(document_failures(docs, labels))
