"""Document quality with site-level empirical Bayes.

A logistic classifier on cheap text statistics gives every document evidence of
its own.  Sites add theirs: the share of good documents is estimated for every
host and every path below it, and shrunk, paths towards their host and hosts
towards the corpus, the more the fewer documents they have.  How strongly is
learned from how much the groups differ.  The path's share then replaces the
corpus-wide prior in the document's posterior.
"""

from __future__ import annotations

from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus import map_chunks, stored, text_key
from tidemark.llm.logistic import fit_logistic

#: About the most labelled documents that the classifier is fitted on.
TRAINING_ROWS = 20_000
FEATURES = ("upper", "digit", "mark", "bar", "stop", "line", "repeat", "distinct", "word", "size", "empty")
#: Distinct words are counted in blocks of this many, so that long texts compare with short ones.
BLOCK_WORDS = 200
_CLASS = np.zeros((6, 256), bool)
for _row, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*!@^~<>{}=_\\/+", b"|", b".,;:?", b"\n")):
    _CLASS[_row, list(_bytes)] = True


def text_statistics(data: bytes) -> list[float]:
    """Shares of character classes, repeated and distinct words, and sizes."""
    words = data.split()
    if not words:
        return [0.0] * 10 + [1.0]
    shares = _CLASS @ np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(words)
    return [
        *np.sqrt(shares).tolist(),
        sum(map(eq, words, words[1:])) / len(words),
        sum(len(set(words[a : a + BLOCK_WORDS])) for a in range(0, len(words), BLOCK_WORDS)) / len(words),
        len(data) / len(words) / 10,
        float(np.log10(len(data))),
        0.0,
    ]


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, parent: Column) -> float:
    """How many documents the prior of a group counts as: moments of a beta distribution."""
    rate = F.col("s") / F.col("n")
    spread = parent * (1 - parent)
    row = groups.agg(
        F.sum(F.col("n") * (rate - parent) ** 2).alias("between"), F.sum(spread).alias("noise"),
        F.sum("n").alias("n"), F.sum(F.col("n") * spread).alias("spread"),
    ).first()
    if not row.n or not row.spread:
        return 1.0
    variance = max((row.between - row.noise) / row.n, 1e-9)
    return float(min(max(row.spread / row.n / variance - 1, 1.0), 1e6))


def score_documents(
    docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """doc_id, text_key, document_score, host_rate, path_rate, score and keep of every document.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows with nulls are left
    out, and repeated ones count by their mean.  Without labels of both kinds
    every document is kept.  A null text counts as empty; null hosts and paths
    are groups of their own.
    """
    wide = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).cast("binary"),
        F.col(host).cast("string"), F.col(path).cast("string"), text_key(F.col("text")),
    )

    def make():
        def apply(rows):
            statistics = list(zip(*(text_statistics(data) for _, data, *_ in rows)))
            yield {k: [r[i] for r in rows] for k, i in (("doc_id", 0), ("host", 2), ("path", 3), ("text_key", 4))} | dict(zip(FEATURES, statistics))

        return apply

    schema = "doc_id long, host string, path string, text_key long, " + ", ".join(f"{f} double" for f in FEATURES)
    found = stored(map_chunks(wide, make, schema), "text-statistics")

    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("good"))
    # Every n-th by hash: a sorted limit would send that many rows from each task to the driver.
    share = max(1, -(-known.count() // training_rows))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)
    sample = found.join(chosen, "doc_id").select("doc_id", *FEATURES, "good").toPandas().sort_values(["doc_id", *FEATURES])
    good = (sample["good"].to_numpy(float) >= 0.5).astype(float)
    if not 0 < good.sum() < len(good):
        weights, prior = np.zeros(len(FEATURES) + 1), 1.0
        weights[-1] = 6.0
    else:
        weights, prior = fit_logistic(sample[list(FEATURES)].to_numpy(float), good), float(good.mean())

    line = sum((F.col(f) * float(w) for f, w in zip(FEATURES, weights)), F.lit(float(weights[-1])))
    scored = found.select("doc_id", "text_key", "host", "path", (1 / (1 + F.exp(-line))).alias("document_score"))

    total = {"n": F.sum("n"), "s": F.sum("s")}
    paths = stored(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("document_score").alias("s")), "path-scores")
    hosts = paths.groupBy("host").agg(*(v.alias(k) for k, v in total.items()))
    whole = hosts.agg((F.sum("s") / F.sum("n")).alias("rate")).first().rate or prior
    mean = F.lit(float(whole))
    k = _strength(hosts, mean)
    hosts = hosts.select(F.col("host").alias("site"), ((F.col("s") + k * mean) / (F.col("n") + k)).alias("host_rate"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("site"))).drop("site")
    k = _strength(paths, F.col("host_rate"))
    paths = paths.select(
        F.col("host").alias("site"), F.col("path").alias("part"), "host_rate",
        ((F.col("s") + k * F.col("host_rate")) / (F.col("n") + k)).alias("path_rate"),
    )
    odds = _logit(F.col("document_score")) + _logit(F.col("path_rate")) - _logit(mean)
    return (
        scored.join(paths, F.col("host").eqNullSafe(F.col("site")) & F.col("path").eqNullSafe(F.col("part")))
        .withColumn("score", 1 / (1 + F.exp(-odds)))
        .select("doc_id", "text_key", "document_score", "host_rate", "path_rate", "score", (F.col("score") >= 0.5).alias("keep"))
    )


def judge_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``score_documents`` without the key of the text."""
    return score_documents(docs, labels, **options).drop("text_key")


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that score as good, with all their columns."""
    bad = score_documents(docs, labels, **options).where("not keep").select(
        F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key")
    )
    same = docs["doc_id"].eqNullSafe(bad["bad_id"]) & text_key(docs["text"]).eqNullSafe(bad["bad_key"])
    return docs.join(bad, same, "left_anti")
