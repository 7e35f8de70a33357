"""Filter steps against filtering the documents one by one in every order."""

import re
from collections import defaultdict
from itertools import permutations

from odd_rows import ROWS

from tidemark.llm.filter_audit import audit_filters

LONG = " ".join(f"w{i}" for i in range(220))
#: Made-up documents: (doc_id, text, source).
DOCS = [(i, t, None if i == 5 else "s" if (i or 0) % 2 else "") for i, t in ROWS] + [
    (30, LONG, "s"), (31, LONG, "t"), (32, LONG + " $", "t"), (33, LONG.upper(), "t"), (34, "same " * 250, "s"), (35, LONG, "s"), (35, LONG, "s"),
    (36, "A b\x0bc\x0cd e", "t"),
]
LABELS = [(30, 1, 0), (31, 1, None), (35, 1, 1), (34, 0, 1), (34, 1, 0), (None, 1, 1), (12, None, 1), (99, 1, 1)]


def failures():
    known = defaultdict(lambda: [False, False])
    for i, good, toxic in LABELS:
        if i is not None:
            known[i][0] |= good == 1
            known[i][1] |= toxic == 1
    texts = [(i, t or "") for i, t, _ in DOCS]
    for i, t, source in DOCS:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        failing = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
            "D": bool(re.search(r"[#$%&*|]", t)),
            "E": i is not None and any(j is not None and j < i and u == t for j, u in texts),
        }
        yield source or "", {f for f, bad in failing.items() if bad}, *(known[i] if i is not None else (False, False))


def test_every_order_step_by_step(spark):
    docs = spark.createDataFrame([(*d, 1, True, "x") for d in DOCS], "doc_id long, text string, source string, part int, good boolean, digest string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(docs.repartition(3), labels).collect()}

    rows = list(failures())
    expected, removals = {}, defaultdict(int)
    for part in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                removals[part, name] += len(gone)
                expected[part, order, step] = (
                    len(left), len(gone), sum(name in r[1] for r in mine) - len(gone), sum(r[1] == {name} for r in mine),
                    sum(r[2] for r in gone), sum(r[3] for r in gone),
                )
    assert found == {key: (*counts, removals[key[0], key[1][key[2] - 1]]) for key, counts in expected.items()}


def test_no_documents(no_docs, spark):
    assert audit_filters(no_docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
