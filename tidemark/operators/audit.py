"""Run audits: planned requests against what the response log holds.

Counting outcomes does not need the request grid.  A run plans
``n_users * num_days`` requests; the log is reduced to bitmaps of the days
delivered per run and user (an aggregate that combines map-side), kept only
where the run planned them (date inside the run's window, user valid for the
run's tenant), and the rest of the plan is "missing" by subtraction.  Only
operators that emit one row per planned request generate the grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import dates as D
from tidemark.functions import requests as R
from tidemark.operators import day_bits as DB
from tidemark.operators import grid as G
from tidemark.operators.responses import REQUEST_KEY

OUTCOMES = ("ok", "http_error", "no_response")


def planned_flags(responses: DataFrame, runs: DataFrame, users: DataFrame) -> DataFrame:
    """Which planned days of each run and user were delivered, as bitmaps by outcome.

    A day is ok if any delivery was, else http_error if any had a status.
    """
    # Only the runs asked for are grouped, not the whole history.
    asked = responses.join(runs.select("run_id"), "run_id", "left_semi")
    day = DB.bit_of(F.col("work_date"))
    status = F.col("status")
    days = DB.merged_days(
        asked,
        ["run_id", "user_id"],
        _ok=F.when(R.is_ok(status), day),
        _answered=F.when(status.isNotNull(), day),
        _sent=day,
    )
    planned = days.join(DB.window_words(runs, "run_id", "account"), ["run_id", "word"]).join(
        users.select("account", "user_id"), ["account", "user_id"], "left_semi"
    )
    outcomes = {
        "ok": F.col("_ok"),
        "http_error": F.col("_answered").bitwiseAND(F.bitwise_not("_ok")),
        "no_response": F.col("_sent").bitwiseAND(F.bitwise_not("_answered")),
    }
    return planned.select(
        "run_id", "account", "user_id", *[bits.bitwiseAND(F.col("planned")).alias(o) for o, bits in outcomes.items()]
    )


def _outcome_counts(flags: DataFrame, keys) -> DataFrame:
    return flags.groupBy(*keys).agg(*[F.sum(F.bit_count(o)).alias(f"n_{o}") for o in OUTCOMES])


def run_audit(runs: DataFrame, users: DataFrame, user_counts: DataFrame, responses: DataFrame) -> DataFrame:
    """Per run: planned requests by outcome, all_ok, and the legacy verdict.

    legacy_ok is the old printed verdict, true when no http_error occurred; it
    overlooks requests that got no answer.
    """
    counts = _outcome_counts(planned_flags(responses, runs, users), ["run_id"])
    base = runs.join(user_counts, "account", "left").select(
        "run_id",
        "account",
        (F.coalesce(F.col("n_users"), F.lit(0)) * F.greatest(F.col("num_days"), F.lit(0))).cast("long").alias("n_requested"),
    )
    out = base.join(counts, "run_id", "left")
    for o in OUTCOMES:
        out = out.withColumn(f"n_{o}", F.coalesce(F.col(f"n_{o}"), F.lit(0)).cast("long"))
    out = out.withColumn("n_missing", F.col("n_requested") - F.col("n_ok") - F.col("n_http_error") - F.col("n_no_response"))
    return out.select(
        "run_id",
        "account",
        "n_requested",
        "n_ok",
        "n_http_error",
        "n_no_response",
        "n_missing",
        (F.col("n_ok") == F.col("n_requested")).alias("all_ok"),
        (F.col("n_http_error") == F.lit(0)).alias("legacy_ok"),
    )


def window_coverage_by_user(runs: DataFrame, users: DataFrame, responses: DataFrame) -> DataFrame:
    """Per valid user: outcomes over the account's latest run window, and completeness."""
    latest = G.latest_runs(runs)
    counts = _outcome_counts(planned_flags(responses, latest, users), ["run_id", "user_id"])
    per_user = latest.select("run_id", "account", "num_days").join(users.select("account", "user_id"), "account")
    out = per_user.join(counts, ["run_id", "user_id"], "left")
    n_days = F.greatest(F.col("num_days"), F.lit(0)).cast("int")
    cols = [F.coalesce(F.col(f"n_{o}"), F.lit(0)).cast("int").alias(f"n_{o}") for o in OUTCOMES]
    out = out.select("account", "run_id", "user_id", n_days.alias("n_days"), *cols)
    return out.withColumn(
        "n_missing", F.col("n_days") - F.col("n_ok") - F.col("n_http_error") - F.col("n_no_response")
    ).withColumn("complete", F.col("n_ok") == F.col("n_days")).select(
        "account", "run_id", "user_id", "n_days", "n_ok", "n_http_error", "n_no_response", "n_missing", "complete"
    )


def run_reconciliation(runs: DataFrame, users: DataFrame, user_counts: DataFrame, responses: DataFrame) -> DataFrame:
    """Per run: planned, answered, unanswered, unplanned keys and repeated deliveries."""
    keys = responses.select(*REQUEST_KEY).distinct()
    valid = users.select("account", "user_id", F.lit(True).alias("_valid"))
    keyed = (
        keys.join(runs.select("run_id", "account", "as_of", "num_days"), "run_id")
        .join(valid, ["account", "user_id"], "left")
        .withColumn(
            "_planned",
            D.in_window(F.col("work_date"), F.col("as_of"), F.col("num_days")) & F.coalesce(F.col("_valid"), F.lit(False)),
        )
    )
    key_counts = keyed.groupBy("run_id").agg(
        F.count_if("_planned").alias("n_answered"), F.count_if(~F.col("_planned")).alias("n_unplanned")
    )
    per_id = responses.groupBy("run_id", "response_id").agg(F.count(F.lit(1)).alias("_c"))
    dups = per_id.groupBy("run_id").agg((F.sum("_c") - F.count(F.lit(1))).cast("long").alias("n_duplicate_rows"))
    base = runs.join(user_counts, "account", "left").select(
        "run_id",
        "account",
        (F.coalesce(F.col("n_users"), F.lit(0)) * F.greatest(F.col("num_days"), F.lit(0))).cast("long").alias("n_planned"),
    )
    out = base.join(key_counts, "run_id", "left").join(dups, "run_id", "left")
    return out.select(
        "run_id",
        "account",
        "n_planned",
        F.coalesce("n_answered", F.lit(0)).cast("long").alias("n_answered"),
        (F.col("n_planned") - F.coalesce("n_answered", F.lit(0))).cast("long").alias("n_unanswered"),
        F.coalesce("n_unplanned", F.lit(0)).cast("long").alias("n_unplanned"),
        F.coalesce("n_duplicate_rows", F.lit(0)).cast("long").alias("n_duplicate_rows"),
    )


def failure_streaks(runs: DataFrame, users: DataFrame, responses: DataFrame) -> DataFrame:
    """Per valid user: failing runs and the longest streak of consecutive failing runs.

    A user fails a run when fewer of their planned requests are ok than the
    window has days.  Windows are per user over that user's runs only.
    """
    ordered = G.run_order(runs)
    ok_counts = _outcome_counts(planned_flags(responses, runs, users), ["run_id", "user_id"]).select(
        "run_id", "user_id", F.col("n_ok").alias("_ok")
    )
    pairs = ordered.select("run_id", "account", "as_of", "num_days", "run_seq").join(
        users.select("account", "user_id"), "account"
    )
    status = pairs.join(ok_counts, ["run_id", "user_id"], "left").withColumn(
        "_failing", F.coalesce(F.col("_ok"), F.lit(0)) < F.greatest(F.col("num_days"), F.lit(0))
    )
    n_runs = ordered.groupBy("account").agg(F.count(F.lit(1)).cast("int").alias("n_runs"))
    failing = status.where("_failing").withColumn(
        "_island",
        F.col("run_seq") - F.row_number().over(Window.partitionBy("account", "user_id").orderBy("run_seq")),
    )
    islands = failing.groupBy("account", "user_id", "_island").agg(F.count(F.lit(1)).alias("_len"))
    per_user = failing.groupBy("account", "user_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_failing_runs"), F.max("as_of").alias("last_failing_as_of")
    )
    longest = islands.groupBy("account", "user_id").agg(F.max("_len").cast("int").alias("longest_streak"))
    return per_user.join(longest, ["account", "user_id"]).join(n_runs, "account").select(
        "account", "user_id", "n_runs", "n_failing_runs", "longest_streak", "last_failing_as_of"
    )


def retry_failed_users(responses: DataFrame) -> DataFrame:
    """Requests to fetch again, in two scopes.

    'user' is the legacy rule: every attempt-1 request of a user who had any
    failed request in the run.  'request' is only the failed requests.  A
    request failed when none of its attempt-1 deliveries is exactly 200.
    """
    first = responses.where(F.col("attempt") == 1)
    req = first.groupBy(*REQUEST_KEY).agg(
        F.first("account").alias("account"), F.bool_or(R.is_ok(F.col("status"))).alias("_ok")
    )
    failed_users = req.where(~F.col("_ok")).select("run_id", "user_id").distinct()
    by_user = req.join(failed_users, ["run_id", "user_id"], "left_semi").select(
        F.lit("user").alias("scope"), "run_id", "account", "user_id", "work_date"
    )
    by_request = req.where(~F.col("_ok")).select(
        F.lit("request").alias("scope"), "run_id", "account", "user_id", "work_date"
    )
    return by_user.unionByName(by_request)


def retry_rounds(runs: DataFrame, users: DataFrame, responses: DataFrame, rounds: int = 3) -> DataFrame:
    """Outcome of each planned request after up to ``rounds`` rounds, where each
    round only retries what is still not ok."""
    aggs = []
    for r in range(1, rounds + 1):
        at = F.col("attempt") == r
        aggs += [
            F.bool_or(at & R.is_ok(F.col("status"))).alias(f"_ok{r}"),
            F.bool_or(at & F.col("status").isNotNull()).alias(f"_st{r}"),
            F.bool_or(at).alias(f"_has{r}"),
        ]
    per_key = responses.where(F.col("attempt").between(1, rounds)).groupBy(*REQUEST_KEY).agg(*aggs)
    grid = G.user_day_grid(runs, users).select("run_id", "user_id", "work_date")
    df = grid.join(per_key, list(REQUEST_KEY), "left")
    used = F.lit(0)
    final = F.lit(None).cast("string")
    ok_round = F.lit(None).cast("int")
    for r in range(1, rounds + 1):
        has = F.coalesce(F.col(f"_has{r}"), F.lit(False))
        res = R.outcome_from_flags(F.col(f"_ok{r}"), F.col(f"_st{r}"), has)
        take = ok_round.isNull() & has
        used = F.when(take, used + F.lit(1)).otherwise(used)
        final = F.when(take, res).otherwise(final)
        ok_round = F.when(take & (res == "ok"), F.lit(r)).otherwise(ok_round)
    return df.select(
        "run_id",
        "user_id",
        "work_date",
        ok_round.alias("first_ok_round"),
        used.cast("int").alias("rounds_used"),
        F.coalesce(final, F.lit("missing")).alias("final_outcome"),
    )


def resume_requests(runs: DataFrame, users: DataFrame, responses: DataFrame) -> DataFrame:
    """Planned requests of stopped runs (no finished_at) that have no delivery at all."""
    stopped = runs.where(F.col("finished_at").isNull())
    sent = responses.join(stopped.select("run_id"), "run_id", "left_semi")
    planned = DB.window_words(stopped, "run_id", "account", "base_url").join(users.select("account", "user_id"), "account")
    unanswered = DB.missing_days(
        planned, DB.merged_days(sent, ["run_id", "user_id"], arrived=DB.bit_of(F.col("work_date"))), ["run_id", "user_id"]
    )
    todo = unanswered.withColumn("_at", F.explode(DB.positions(F.col("missing")))).withColumn("work_date", DB.day_at(F.col("_at")))
    year = F.year("work_date")
    doy = F.dayofyear("work_date")
    return todo.select(
        "run_id",
        "account",
        "user_id",
        "work_date",
        year.alias("year"),
        doy.alias("day_of_year"),
        R.daily_url(F.col("base_url"), doy, year, F.col("user_id")).alias("url"),
    )


def outcome_summary(outcomes: DataFrame, by=()) -> DataFrame:
    """Counts of request outcomes, overall or per the ``by`` columns.

    ``outcomes`` has one row per request with an ``outcome`` column (ok,
    http_error, no_response, missing).  all_ok is true when every request is
    ok, and true for no requests.
    """
    agg = outcomes.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_requested"),
        *[F.count_if(F.col("outcome") == o).alias(f"n_{o}") for o in OUTCOMES + ("missing",)],
    )
    return agg.withColumn("all_ok", F.col("n_ok") == F.col("n_requested"))
