"""Extracts against the live service: plan, fetch, retry, log, land and report.

``fetch`` stands for the service.  It takes requests (run_id, account, kind,
user_id, work_date, url, attempt) and returns them with status, body,
requested_at and received_at:

    def fetch(requests):
        return partitioned_fetch(requests, HttpTransport(user, password), parallelism=8, max_rate=0.5)

The jobs send one set of requests after the other, so the cap of that function
holds for all of them together.  Answers are written once and read from there:
every action on an unwritten fetch would send its requests again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions import requests as R
from tidemark.operators import audit as A
from tidemark.operators import catalog as C
from tidemark.operators import grid as G
from tidemark.operators import refresh as RF
from tidemark.operators.responses import REQUEST_KEY
from tidemark.plans.jobs import store_snapshots
from tidemark.session import use_utc
from tidemark.sinks.log import append_answers, next_response_id
from tidemark.sinks.tables import LandedTable, write_table
from tidemark.sources.files import ROSTER_ELEMENT
from tidemark.sources.tables import DAY_RESPONSES

Fetch = Callable[[DataFrame], DataFrame]
ROSTER = "people"


def new_runs(runs: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """One run to start per tenant, set up like its latest one and numbered above all earlier runs."""
    ids = runs.agg(F.min("run_id").alias("low"), F.max("run_id").alias("high")).first()
    step = ids.high - ids.low + 1 if ids.high is not None else 1
    return G.latest_runs(runs).withColumns(
        {
            "run_id": F.col("run_id") + F.lit(step),
            "as_of": F.lit(as_of) if as_of else F.col("as_of"),
            "started_at": F.current_timestamp(),
            "finished_at": F.lit(None).cast("timestamp"),
        }
    )


def daily_requests(runs: DataFrame, users: DataFrame) -> DataFrame:
    """The planned requests of ``runs``, one per user and date."""
    url = R.daily_url(F.col("base_url"), F.dayofyear("work_date"), F.year("work_date"), F.col("user_id"))
    return G.user_day_grid(runs, users, G.RUN_COLS + ("base_url",)).select(
        "run_id", "account", F.lit("daily").alias("kind"), "user_id", "work_date", url.alias("url")
    )


def snapshot_requests(runs: DataFrame, *kinds: str) -> DataFrame:
    """One request per run and kind of snapshot."""
    return runs.select("run_id", "account", "base_url", F.explode(F.array(*map(F.lit, kinds))).alias("kind")).select(
        "run_id",
        "account",
        "kind",
        F.lit(None).cast("long").alias("user_id"),
        F.lit(None).cast("date").alias("work_date"),
        R.snapshot_url(F.col("base_url"), F.col("kind")).alias("url"),
        F.lit(1).alias("attempt"),
    )


def best_answers(log: DataFrame) -> DataFrame:
    """Each request's latest successful answer: run_id, user_id, work_date, landed_attempt, body."""
    latest = F.max_by(F.struct("attempt", "body"), F.struct("attempt", "response_id"))
    found = log.where(R.ok_filter(F.col("status"))).groupBy(*REQUEST_KEY).agg(latest.alias("w"))
    return found.select(*REQUEST_KEY, F.col("w.attempt").alias("landed_attempt"), F.col("w.body").alias("body"))


def fetch_users(runs: DataFrame, fetch: Fetch, path: str) -> DataFrame:
    """Fetch the rosters of ``runs`` and write their distinct users.

    Every answer is checked by the write that uses it: unless all rosters came
    with status 200 as JSON arrays, nothing is written and GateFailed is raised.
    """
    rosters = fetch(snapshot_requests(runs, ROSTER))
    passed = R.is_ok(F.col("status")) & F.coalesce(J.as_array(J.parse_bytes(F.col("body"))).isNotNull(), F.lit(False))
    body = C.gated(F.col("body").cast("string"), passed, F.concat(F.lit("roster fetch of run "), F.col("run_id")))
    elements = rosters.select("account", F.explode(F.from_json(body, ROSTER_ELEMENT)).alias("e"))
    users = elements.select("account", F.col("e.user.id").alias("user_id")).where(F.col("user_id").isNotNull())
    with C.gate_failures():
        return write_table(users.distinct(), path)


def refresh_catalogs(runs: DataFrame, fetch: Fetch, log_path: str, store_path: str) -> None:
    """Fetch the catalogs of ``runs``; a tenant's are replaced only if all of them pass both gates."""
    answers = fetch(snapshot_requests(runs, *R.CATALOG_ENTITIES))
    docs = write_table(
        answers.select(
            F.monotonically_increasing_id().alias("doc_id"),
            "run_id",
            "account",
            F.col("kind").alias("entity"),
            "status",
            F.col("body").cast("string").alias("body"),
            F.coalesce("received_at", "requested_at").alias("fetched_at"),
        ),
        log_path,
    )
    passed = docs.where(R.ok_filter(F.col("status")) & J.is_valid_text(F.col("body")))
    whole = passed.groupBy("run_id").agg(F.count_distinct("entity").alias("n")).where(F.col("n") == len(R.CATALOG_ENTITIES))
    store_snapshots(docs.join(whole, "run_id", "left_semi"), store_path)


def run_extract(runs: DataFrame, fetch: Fetch, out: str, catalog_store: str | None = None) -> DataFrame:
    """Carry out new runs from roster to verdict; returns every planned request with its answer.

    Below ``out`` it writes users, requests, log (all answers with their
    attempt), landed (successful bodies by work_date), catalog_log and verdict.
    All requests of a user with any failure are sent a second time, and a
    failure never replaces an earlier success.  Catalogs that fail their gates
    don't stop the daily documents.
    """
    spark = use_utc(runs.sparkSession)
    users = fetch_users(runs, fetch, f"{out}/users")
    requests = write_table(daily_requests(runs, users), f"{out}/requests")
    first = append_answers(fetch(requests.withColumn("attempt", F.lit(1))), f"{out}/log")
    failed = first.where(~R.is_ok(F.col("status"))).select("run_id", "user_id").distinct()
    again = requests.join(failed, ["run_id", "user_id"], "left_semi").withColumn("attempt", F.lit(2))
    append_answers(fetch(again), f"{out}/log", next_response_id(first))
    log = spark.read.schema(DAY_RESPONSES).parquet(f"{out}/log")

    landed = write_table(best_answers(log), f"{out}/landed", ("work_date",))
    refresh_catalogs(runs, fetch, f"{out}/catalog_log", catalog_store or f"{out}/catalogs")
    counts = users.groupBy("account").agg(F.count(F.lit(1)).alias("n_users"))
    write_table(A.run_audit(runs, users, counts, log), f"{out}/verdict")
    tries = log.groupBy(*REQUEST_KEY, "account").agg(F.max("attempt").alias("tries"))
    return tries.join(landed, list(REQUEST_KEY), "left").select(
        "run_id", "account", "user_id", "work_date", "tries", F.col("landed_attempt").alias("landed_try"), "body"
    )


def second_pass(
    runs: DataFrame, users: DataFrame, responses: DataFrame, fetch: Fetch, log_path: str, landed_path: str
) -> DataFrame:
    """Send every request of each tenant's latest run again, as the run's next attempt.

    ``responses`` is the log so far, with what ``log_path`` already holds.  The
    answers are appended there and their successes merged into the landed table.
    Returns one row per request with the new status and the best body so far.
    """
    spark = use_utc(runs.sparkSession)
    latest = G.latest_runs(runs)
    earlier = responses.join(latest.select("run_id"), "run_id", "left_semi")
    last = earlier.groupBy("run_id").agg(F.max("attempt").alias("last"))
    requests = daily_requests(latest, users).join(last, "run_id", "left")
    requests = requests.withColumn("attempt", F.coalesce("last", F.lit(0)) + 1).drop("last")
    answers = append_answers(fetch(requests), log_path, next_response_id(responses))

    table = LandedTable(spark, landed_path)
    if not table.exists():
        table.upsert(RF.keyed_refresh(responses, runs), RF.winners)
    table.upsert(RF.keyed_refresh(answers, runs), RF.winners)
    best = best_answers(earlier.select(*answers.columns).unionByName(answers))
    return answers.drop("body").join(best, list(REQUEST_KEY), "left").select(
        "run_id", "account", "user_id", "work_date", "attempt", "status", "landed_attempt", "body"
    )
