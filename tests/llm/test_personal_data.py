"""The personal data finder: its patterns on long texts, and labels that agree across a document.

All numbers and addresses are made up.
"""

import itertools
import random
import re
import time

import numpy as np
import pytest

from tidemark.llm.personal_data import IP, all_spans, marginals, pattern_spans

#: Log odds of a node by its features, then chain, skip and intercept: digits alone are no evidence.
WEIGHTS = np.array([0.0] * 10 + [0.5, 0.5, -5.0])


@pytest.mark.parametrize("before", [0, 1, 40])
def test_all_mentions_of_a_number_get_one_label(before):
    mention, found = "no2025550143", "+12025550143"
    text = " and so on ".join([mention] * before + [found] + [mention] * 40 + ["no2025559999"])
    added = [s for s in all_spans(text, pattern_spans(text), WEIGHTS) if s[1] == 4]
    assert [text[a:b] for a, _, b in added] == [mention] * (before + 40)


def test_unknown_numbers_stay():
    text = "order 5550143777 and again 5550143777"
    assert all_spans(text, pattern_spans(text), WEIGHTS) == []


def test_marginals_are_exact_on_trees():
    draw = random.Random(5)
    for n in (2, 5, 9):
        unary = np.array([draw.uniform(-4, 4) for _ in range(n)])
        edges = np.array([(draw.randrange(i), i) for i in range(1, n)])
        weight = np.array([draw.uniform(0, 3) for _ in edges])
        total = np.zeros(n + 1)
        for labels in itertools.product([0, 1], repeat=n):
            x = np.array(labels)
            p = np.exp(unary @ x + weight @ (x[edges[:, 0]] == x[edges[:, 1]]))
            total += p * np.append(x, 1)
        assert marginals(unary, edges, weight) == pytest.approx(total[:-1] / total[-1], abs=1e-3)


def test_long_runs_take_no_longer_than_their_length():
    start = time.monotonic()
    for text in ("7" * 1_000_000, "7" * 500_000 + "." + "7" * 500_000, "12 " * 100_000, "a" * 1_000_000 + "@"):
        all_spans(text, pattern_spans(text), WEIGHTS)
    assert time.monotonic() - start < 30


def test_addresses_are_found_as_without_the_shortcut():
    plain, draw = re.compile(IP.pattern.removeprefix("(?<![0-9])")), random.Random(6)
    for _ in range(3000):
        text = "".join(draw.choices("12.. a", k=30))
        assert [m.span() for m in IP.finditer(text)] == [m.span() for m in plain.finditer(text)]
