"""Approximate reports stay within their stated error bounds."""

import math
from collections import defaultdict

import brute
from tidemark.plans import reports


def test_approx_distinct_users_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.1"
    exact = defaultdict(set)
    for r in brute.table(folder, "day_responses", ["user_id", "work_date", "status"]):
        if r["status"] == 200:
            exact[r["work_date"]].add(r["user_id"])
    got = {r.work_date: r.approx_users for r in reports.approx_distinct_users_by_date(spark, folder).collect()}
    assert set(got) == set(exact)
    within5 = sum(1 for d, users in exact.items() if abs(got[d] - len(users)) <= max(round(0.05 * len(users)), 0))
    assert within5 >= 0.95 * len(exact)
    assert all(abs(got[d] - len(u)) <= round(0.10 * len(u)) + 1 for d, u in exact.items())


def test_approx_latency_ranks_within_one_percent(spark, data_root):
    folder = f"{data_root}/sf0.1"
    lat = defaultdict(list)
    seen = set()
    for r in brute.table(folder, "day_responses", ["response_id", "account", "requested_at", "received_at"]):
        if r["received_at"] is None or r["response_id"] in seen:
            continue
        seen.add(r["response_id"])
        lat[r["account"]].append((r["received_at"] - r["requested_at"]).total_seconds() * 1000.0)
    for row in reports.approx_latency_quantiles(spark, folder).collect():
        values = sorted(lat[row.account])
        n = len(values)
        assert row.n == n
        for q, v in ((0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert ranks, f"{v} is not an observed latency"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_sampled_validity_within_bound(spark, data_root):
    folder = f"{data_root}/sf0.1"
    pop = defaultdict(lambda: [0, 0])
    for r in brute.distinct_responses(folder):
        if r["status"] == 200:
            pop[r["account"]][0] += 1
            pop[r["account"]][1] += brute.parse(r["body"]) is brute.INVALID
    for row in reports.sampled_body_validity(spark, folder).collect():
        n, bad = pop[row.account]
        assert row.n_population == n
        if row.n_sampled:
            p = bad / n
            assert abs(row.est_invalid_share - p) <= 3 * math.sqrt(p * (1 - p) / row.n_sampled) + 1 / row.n_sampled
