"""Whole extracts against a made-up service: rosters, retries, catalogs, log and rate cap."""

import os

import pytest
from pyspark.sql import functions as F

from rows import d, response, run
from tidemark.operators.catalog import GateFailed
from tidemark.operators.fetch import partitioned_fetch
from tidemark.plans.extract import run_extract, second_pass
from tidemark.sources.tables import DAY_RESPONSES, FETCH_RUNS

BASE = "https://acme.tracker.invalid/"
ROSTER = b'[{"user":{"id":1}},{"user":{"id":2}},{"user":{"id":1}},{"user":{"id":null}}]'


def service(answers, max_rate=None):
    """Answers by the URL's last two parts and the attempt; whatever isn't listed succeeds with its own address as the body."""

    def transport(call):
        return answers.get(call, (200, f'"{call}"'.encode()))

    def fetch(requests):
        called = requests.withColumn("call", F.concat_ws("#", F.substring_index("url", "/", -2), "attempt"))
        return partitioned_fetch(called, transport, 2, max_rate, argument="call").drop("call")

    return fetch


def snapshot(kind):
    return f"acme.tracker.invalid/{kind}#1"


def runs(spark, num_days=2):
    return spark.createDataFrame([run(7, "acme", d("2024-01-02"), num_days)], FETCH_RUNS)


def test_failed_users_are_tried_again(spark, tmp_path):
    answers = {
        snapshot("people"): (200, ROSTER),
        snapshot("tasks"): (500, b"[]"),
        "1/2024?slim=1&of_user=1#1": (500, b"no"),
        "2/2024?slim=1&of_user=1#2": (None, None),
    }
    out = str(tmp_path / "out")
    got = run_extract(runs(spark), service(answers), out).orderBy("user_id", "work_date").collect()
    assert [(r.user_id, r.work_date, r.tries, r.landed_try) for r in got] == [
        (1, d("2024-01-01"), 2, 2), (1, d("2024-01-02"), 2, 1), (2, d("2024-01-01"), 1, 1), (2, d("2024-01-02"), 1, 1),
    ]
    assert bytes(got[1].body) == b'"2/2024?slim=1&of_user=1#1"'
    log = spark.read.parquet(f"{out}/log")
    assert log.count() == log.select("response_id").distinct().count() == 6
    assert spark.read.parquet(f"{out}/verdict").first().all_ok
    catalogs = [os.path.join(f, n) for f, _, names in os.walk(f"{out}/catalogs") for n in names if n.endswith(".parquet")]
    assert spark.read.parquet(*catalogs).count() == 0  # one of the three failed


def test_whole_catalogs_are_stored(spark, tmp_path):
    answers = {snapshot("people"): (200, ROSTER)} | {snapshot(k): (200, b"[]") for k in ("projects", "tasks", "clients")}
    out = str(tmp_path / "out")
    run_extract(runs(spark), service(answers), out)
    assert spark.read.parquet(f"{out}/catalogs/*").count() == 3


@pytest.mark.parametrize("roster", [(500, ROSTER), (200, b"<html>"), (None, None), (200, b'{"message": "no"}'), (200, None)])
def test_nothing_is_written_without_a_roster(spark, tmp_path, roster):
    with pytest.raises(GateFailed):
        run_extract(runs(spark), service({snapshot("people"): roster}), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_whole_extract_keeps_to_the_rate(spark, tmp_path):
    out = str(tmp_path / "out")
    run_extract(runs(spark, 20), service({snapshot("people"): (200, ROSTER)}, max_rate=40), out)
    sent = spark.read.parquet(f"{out}/log").agg(F.count("*"), F.max("requested_at") - F.min("requested_at")).first()
    assert sent[0] == 40
    assert (sent[0] - 2) / sent[1].total_seconds() <= 42


def test_second_pass_keeps_earlier_successes(spark, tmp_path):
    users = spark.createDataFrame([("acme", 1)], "account string, user_id long")
    earlier = spark.createDataFrame(
        [response(5, 7, "acme", 1, d("2024-01-01"), body=b"old"), response(6, 7, "acme", 1, d("2024-01-02"), status=500)], DAY_RESPONSES
    )
    log, landed = str(tmp_path / "log"), str(tmp_path / "landed")
    fetch = service({"1/2024?slim=1&of_user=1#2": (429, b"")})
    got = second_pass(runs(spark), users, earlier, fetch, log, landed).orderBy("work_date").collect()
    assert [(r.attempt, r.status, r.landed_attempt, bytes(r.body)) for r in got] == [
        (2, 429, 1, b"old"), (2, 200, 2, b'"2/2024?slim=1&of_user=1#2"'),
    ]
    so_far = earlier.unionByName(spark.read.schema(DAY_RESPONSES).parquet(log))
    again = second_pass(runs(spark), users, so_far, fetch, log, landed).collect()
    assert {r.attempt for r in again} == {3}
    assert sorted(r.response_id > 6 for r in spark.read.parquet(log).collect()) == [True] * 4
    assert spark.read.parquet(landed).where("attempt = 3").count() == 2
