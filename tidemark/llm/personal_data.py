"""Personal data by patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Mentions that no pattern takes, such as a phone number repeated without its
country code, are found by the field.  Its nodes are the words with a digit or
an ``@``.  Neighbouring nodes share a potential.  All mentions of the same digits
or mailbox hang on one shared node, however far apart they are, and loopy
message passing gives them one label across the document: that of the patterns
if these found any of them.  The weights are learned from the patterns' own
finds by pseudo-likelihood.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.logistic import fit_logistic

KINDS = ("email", "ip", "card", "phone", "other")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
MAILBOX = re.compile(r"[A-Za-z0-9._%+-]+\Z")
# Starts only where a run of digits does, so a long run is read once.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NODE = re.compile(r"[0-9@]")
DIGITS = re.compile(r"[0-9]+")
CUES = re.compile(r"(?i)(mail|phone|tel|call|fax|card|visa|account|contact|address)\W{0,3}\Z")
SPACE = " \t\n\r\x0b\x0c"
#: About as many documents as the field's weights are learned from.
TRAINING_DOCUMENTS = 5_000
#: Log odds by which a mention and the shared node of its key agree.
SAME = 12.0
#: A node outside the patterns' finds needs this probability.
SURE = 0.9

Span = tuple[int, int, int]  # start, number of the kind, end


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Like searching for the whole pattern, but starting at each ``@``."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, 0, done
        at = text.find("@", at + 1)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the four kinds by start, then kind; matches that fail their check are dropped."""
    found = list(emails(text))
    if DIGITS.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and luhn(digits):
                    found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(map(len, DIGITS.findall(m[0]))) <= 15]
    return sorted(found)


def nodes(text: str) -> list[tuple[int, int]]:
    """Words with a digit or ``@``, cut at ASCII white space."""
    found, m = [], NODE.search(text)
    while m:
        start = m.start()
        floor = found[-1][1] if found else 0
        while start > floor and text[start - 1] not in SPACE:
            start -= 1
        end = m.end()
        while end < len(text) and text[end] not in SPACE:
            end += 1
        found.append((start, end))
        m = NODE.search(text, end)
    return found


def describe(text: str, start: int, end: int) -> tuple[list[float], str]:
    """A node's features, and the key that it shares with other mentions."""
    word = text[start:end]
    digits = "".join(DIGITS.findall(word))
    n = len(digits)
    features = [
        "@" in word, 1 <= n <= 2, 3 <= n <= 6, 7 <= n <= 13, 14 <= n <= 19, n > 19, word.count(".") == 3,
        any(c.isalpha() for c in word), 14 <= n <= 19 and not luhn(digits), bool(CUES.search(text[max(0, start - 16) : start])),
    ]
    key = word.partition("@")[0].lower() if "@" in word else digits[-7:] if n >= 7 else ""
    return [float(f) for f in features], key


def graph(text: str, base: list[Span]):
    """Features, whether a pattern took the node, and the two kinds of edges."""
    places = nodes(text)
    described = [describe(text, a, b) for a, b in places]
    taken, i = [], 0
    by_end = sorted(base, key=lambda s: s[2])
    for a, b in places:
        while i < len(by_end) and by_end[i][2] <= a:
            i += 1
        taken.append(any(s < b for s, _, _ in by_end[i : i + 4]))
    chain = [(j, j + 1) for j in range(len(places) - 1) if places[j + 1][0] - places[j][1] <= 2]
    last: dict[str, int] = {}
    skip = []
    for j, (_, key) in enumerate(described):
        if key:
            if key in last:
                skip.append((last[key], j))
            last[key] = j
    return places, np.array([f for f, _ in described]), np.array(taken, bool), chain, skip


def marginals(unary: np.ndarray, edges: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Probability of label 1 for nodes with log odds ``unary``; ``weight`` rewards equal labels on an edge.

    Messages go round until they stay the same.  Their steps shrink slowly, so
    that this ends on graphs where they would swing for ever.
    """
    if not len(edges):
        return 1 / (1 + np.exp(-np.clip(unary, -30, 30)))
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    strength = np.tanh(np.concatenate([weight, weight]) / 2)
    back = np.concatenate([np.arange(len(edges)) + len(edges), np.arange(len(edges))])
    sent, step, change = np.zeros(len(source)), 0.5, 1.0
    while change > 1e-4:
        total = unary + np.bincount(target, sent, len(unary))
        new = 2 * np.arctanh(strength * np.tanh(np.clip(total[source] - sent[back], -30, 30) / 2) * 0.999999)
        change = step * np.abs(new - sent).max()
        sent += step * (new - sent)
        step *= 0.995
    return 1 / (1 + np.exp(-np.clip(unary + np.bincount(target, sent, len(unary)), -30, 30)))


def shared_nodes(skip: list[tuple[int, int]], taken: np.ndarray) -> tuple[list[tuple[int, int]], list[float]]:
    """Edges from all mentions of a key to its shared node, and the log odds of the shared nodes.

    ``skip`` links each mention to the next one.  A key that a pattern found is certain.
    """
    hub: dict[int, int] = {}
    edges, odds = [], []
    for a, b in skip:
        if a not in hub:
            hub[a] = len(odds)
            odds.append(np.inf if taken[a] else 0.0)
            edges.append((a, len(taken) + hub[a]))
        hub[b] = hub[a]
        edges.append((b, len(taken) + hub[b]))
        if taken[b]:
            odds[hub[b]] = np.inf
    return edges, odds


def all_spans(text: str, base: list[Span], weights: np.ndarray) -> list[Span]:
    """The patterns' spans and those the field adds between them."""
    if not NODE.search(text):
        return base
    places, features, taken, chain, skip = graph(text, base)
    if taken.all():
        return base
    same, odds = shared_nodes(skip, taken)
    unary = np.append(np.where(taken, np.inf, features @ weights[:-3] + weights[-1]), odds)
    edges = np.array(chain + same, np.int64).reshape(-1, 2)
    strength = np.repeat([max(weights[-3], 0.0), SAME], [len(chain), len(same)])
    sure = (marginals(unary, edges, strength)[: len(taken)] > SURE) & ~taken
    added: list[Span] = []
    for start, end in (places[i] for i in np.flatnonzero(sure)):
        if added and start - added[-1][2] <= 1:  # one mention of several words
            start = added.pop()[0]
        added.append((start, 4, end))
    return sorted([*base, *added])


def learn_weights(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights of the features, the chain and the skip edges, and the intercept.

    Learned on every n-th document by the hash of its doc_id.  Only counts of
    equal nodes reach the driver.
    """
    share = max(1, docs.count() // training_documents)

    @F.pandas_udf("array<string>")
    def examples(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            _, features, taken, chain, skip = graph(text, pattern_spans(text))
            sums = np.zeros((2, len(taken)))
            for row, edges in zip(sums, (chain, skip)):
                for a, b in edges:
                    row[a] += 2 * taken[b] - 1
                    row[b] += 2 * taken[a] - 1
            out.append([" ".join(map(str, [*map(int, f), *map(int, s), int(y)])) for f, s, y in zip(features, sums.T, taken)])
        return pd.Series(out)

    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select(F.coalesce("text", F.lit("")).alias("text"))
    counts = chosen.select(F.explode(examples("text")).alias("node")).groupBy("node").count().collect()
    if not counts:
        return np.zeros(13)
    table = np.array([r.node.split() for r in counts], float)
    return fit_logistic(table[:, :-1], table[:, -1], np.array([r["count"] for r in counts], float))


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, the number of pattern spans of each kind, and the spans as text.

    ``base`` lists the patterns' spans and ``spans`` also the field's, each as
    ``kind:start:end`` in code points.  A null text counts as empty, and each
    repeated row has its own result.
    """
    weights = learn_weights(docs)

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base string, spans string")
    def search(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            base = pattern_spans(text)
            kinds = [kind for _, kind, _ in base]
            out.append([*(kinds.count(k) for k in range(4)), written(base), written(all_spans(text, base, weights))])
        return pd.DataFrame(out, columns=["n_email", "n_ip", "n_card", "n_phone", "base", "spans"])

    return docs.select("doc_id", search(F.coalesce("text", F.lit(""))).alias("found")).select("doc_id", "found.*")


def redact(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in brackets; n_chars follows the text."""
    weights = learn_weights(docs)

    @F.pandas_udf("string")
    def cover(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            if text is None:
                out.append(None)
                continue
            parts, done = [], 0
            for start, kind, end in all_spans(text, pattern_spans(text), weights):
                if end > done:
                    parts += [text[done : max(start, done)], f"[{KINDS[kind].upper()}]" if start >= done else ""]
                    done = end
            out.append("".join([*parts, text[done:]]))
        return pd.Series(out, dtype=object)

    changed = {"text": cover("text")}
    if "n_chars" in docs.columns:
        return docs.withColumns(changed).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)
    return docs.withColumns(changed).select(*docs.columns)
