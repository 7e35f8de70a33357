"""Choosing the requests to send again within a budget."""

import math
import random

import pytest
from pyspark.sql import functions as F

from rows import d, person, response, run
from tidemark.operators import retry as RT
from tidemark.operators.ranking import first_rows
from tidemark.plans import jobs, reports
from tidemark.sources.tables import DAY_RESPONSES, FETCH_RUNS


@pytest.mark.parametrize("k", [0, 1, 700, 1499, 2999, 3000, 4000])
def test_first_rows_without_sorting(spark, k):
    draw = random.Random(k)
    big = [draw.choice([-(2**63), -5, 0, 2**63 - 1]) for _ in range(3000)]
    rows = [(big[i], draw.randrange(10**9) if i % 3 else 4, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a long, b long, c long")
    chosen = df.where(first_rows(df, k, [F.col("a"), F.col("b"), F.col("c")])).collect()
    assert sorted(map(tuple, chosen)) == sorted(rows)[:k]


def test_first_rows_of_nothing(spark):
    df = spark.createDataFrame([], "a long")
    assert df.where(first_rows(df, 3, [F.col("a")])).count() == 0


def loss(pairs):
    return -sum(math.log(max(p if y else 1 - p, 1e-15)) for p, y in pairs) / len(pairs)


def test_budget_is_met_by_the_best_chances(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = jobs.budgeted_retry(spark, folder).collect()
    runs = {r.run_id for r in spark.read.parquet(f"{folder}/fetch_runs.parquet").where(F.col("as_of") >= F.lit(jobs.RETRY_SPLIT)).collect()}
    failed = {(r.run_id, r.user_id, r.work_date) for r in reports.retry_failed_users(spark, folder).where("scope = 'request'").collect()}
    assert {(r.run_id, r.user_id, r.work_date) for r in found} == {k for k in failed if k[0] in runs}
    best = sorted(found, key=lambda r: (-r.p_success, r.run_id, r.user_id, r.work_date))
    assert [r.selected for r in best] == [i < len(found) // 5 for i in range(len(found))]

    later = {}
    for r in spark.read.parquet(f"{folder}/day_responses.parquet").where("attempt > 1").drop("body").collect():
        key = r.run_id, r.user_id, r.work_date
        later[key] = later.get(key, False) or r.status == 200
    known = [later[k] for k in failed if k[0] not in runs and k in later]
    pairs = [(r.p_success, later[k]) for r in found if (k := (r.run_id, r.user_id, r.work_date)) in later]
    constant = sum(known) / len(known)
    assert len(pairs) >= 100 and loss(pairs) <= loss([(constant, y) for _, y in pairs])


def test_without_anything_learned_all_chances_are_equal(spark, tables):
    day = d("2024-03-01")
    folder = tables(
        people=[person(1, "acme", 7)],
        fetch_runs=[run(1, "acme", day)],
        day_responses=[response(i, 1, "acme", 7, day.replace(day=i % 2 + 1), status=s) for i, s in enumerate([None, 500, 500])],
    )
    assert [(r.p_success, r.selected) for r in jobs.budgeted_retry(spark, folder, share=0.5).orderBy("work_date").collect()] == [
        (0.5, True), (0.5, False)]


def test_failed_requests_know_what_happened_later(spark):
    day = d("2024-01-10")
    log = [response(1, 1, "acme", 7, day, status=404), response(2, 1, "acme", 7, day, attempt=2),
           response(3, 1, "acme", 8, day, status=None), response(4, 1, "acme", 9, day), response(5, 1, "acme", 9, day, attempt=2, status=500),
           response(6, 1, "acme", 10, day, attempt=2)]
    users = spark.createDataFrame([("acme", 7)], "account string, user_id long")
    failed = RT.failed_requests(spark.createDataFrame(log, DAY_RESPONSES), spark.createDataFrame([run(1, "acme", day)], FETCH_RUNS), users)
    assert sorted((r.user_id, r.first_status, r.later_ok, r.listed) for r in failed.collect()) == [(7, 404, 1.0, 1.0), (8, 0, None, 0.0)]
