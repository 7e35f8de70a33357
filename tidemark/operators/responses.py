"""The response log: deduplication, outcomes and per-response profiles.

Repeated deliveries share a response_id and are identical rows.  Aggregations
that are idempotent (any/max) read the log as it is; counts deduplicate with an
aggregate on response_id, after projecting to the few columns they need so
that bodies are not shuffled.  Aggregates combine map-side, so even a response
delivered very many times never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import dates as D
from tidemark.functions import json as J
from tidemark.functions import requests as R

LOG_COLS = (
    "response_id",
    "run_id",
    "account",
    "user_id",
    "work_date",
    "url",
    "attempt",
    "status",
    "body",
    "requested_at",
    "received_at",
)
REQUEST_KEY = ("run_id", "user_id", "work_date")


def distinct_responses(responses: DataFrame, *cols: str) -> DataFrame:
    """One row per response_id, keeping ``cols`` (all columns if none given).

    Rows sharing a response_id are identical copies, and ``cols`` must be
    computed from the row alone, so a plain DISTINCT over the projection is one
    row per response.  It runs as a hash aggregate with no buffers and
    combines map-side.
    """
    keep = list(cols) if cols else [c for c in responses.columns if c != "response_id"]
    return responses.select("response_id", *keep).distinct()


def response_dedup(responses: DataFrame) -> DataFrame:
    """Every distinct response once, unchanged, with the number of copies delivered."""
    others = [c for c in LOG_COLS if c != "response_id"]
    return responses.groupBy("response_id").agg(
        *[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("n_copies")
    )


def status_breakdown(responses: DataFrame) -> DataFrame:
    """Counts per (run, attempt, status), null status as its own group.

    n counts distinct responses, n_rows every delivery, share is n over the
    distinct responses of the run and attempt.
    """
    per_id = responses.groupBy("run_id", "attempt", "status", "response_id").agg(
        F.count(F.lit(1)).alias("c"), F.first("account").alias("account")
    )
    per_status = per_id.groupBy("run_id", "attempt", "status").agg(
        F.first("account").alias("account"),
        F.count(F.lit(1)).alias("n"),
        F.sum("c").cast("long").alias("n_rows"),
    )
    totals = per_status.groupBy("run_id", "attempt").agg(F.sum("n").alias("_total"))
    return per_status.join(totals, ["run_id", "attempt"]).select(
        "run_id", "attempt", "status", "account", "n", "n_rows", (F.col("n") / F.col("_total")).alias("share")
    )


def body_json_gate(responses: DataFrame) -> DataFrame:
    """Validity of each distinct non-null body; quarantine = status 200 and invalid.

    Validity is computed before deduplication so only flags are shuffled.
    """
    flagged = responses.where(F.col("body").isNotNull()).select(
        "response_id", "status", J.is_valid_bytes(F.col("body")).alias("is_valid")
    )
    d = distinct_responses(flagged, "status", "is_valid")
    return d.select("response_id", "status", "is_valid", (R.is_ok(F.col("status")) & ~F.col("is_valid")).alias("quarantine"))


def body_size_profile(responses: DataFrame) -> DataFrame:
    """Per account: successful bodies, their byte sizes and the empty-day count."""
    v = J.parse_bytes(F.col("body"))
    entries = J.as_array(J.field(v, "day_entries"))
    slim = responses.where(R.ok_filter(F.col("status")) & F.col("body").isNotNull()).select(
        "response_id",
        "account",
        F.length("body").cast("long").alias("n_bytes"),
        F.coalesce(F.size(entries) == F.lit(0), F.lit(False)).alias("is_empty"),
    )
    d = distinct_responses(slim, "account", "n_bytes", "is_empty")
    return d.groupBy("account").agg(
        F.count(F.lit(1)).alias("n_bodies"),
        F.sum("n_bytes").cast("long").alias("total_bytes"),
        F.max("n_bytes").cast("long").alias("max_bytes"),
        F.avg("n_bytes").alias("mean_bytes"),
        F.count_if(F.col("is_empty")).alias("n_empty_days"),
    )


def rate_limit_by_hour(responses: DataFrame) -> DataFrame:
    """Per account and UTC hour of request: requests, 429 answers and their share."""
    slim = responses.select(
        "response_id",
        "account",
        F.date_trunc("hour", F.col("requested_at")).alias("hour"),
        F.coalesce(F.col("status") == F.lit(429), F.lit(False)).alias("is_429"),
    )
    d = distinct_responses(slim, "account", "hour", "is_429")
    return (
        d.groupBy("account", "hour")
        .agg(F.count(F.lit(1)).alias("n_requests"), F.count_if("is_429").alias("n_429"))
        .withColumn("share_429", F.col("n_429") / F.col("n_requests"))
    )


def latencies(responses: DataFrame, *extra: str) -> DataFrame:
    """Distinct responses with a received_at and their latency in milliseconds."""
    slim = responses.where(F.col("received_at").isNotNull()).select(
        "response_id",
        "account",
        *extra,
        D.millis_between(F.col("requested_at"), F.col("received_at")).alias("latency_ms"),
    )
    return distinct_responses(slim, "account", *extra, "latency_ms")


def status_class(status: F.Column) -> F.Column:
    return F.concat(F.floor(status / F.lit(100)).cast("string"), F.lit("xx"))


def late_responses(responses: DataFrame, ordered_runs: DataFrame, threshold_s: float = 3600.0) -> DataFrame:
    """Responses over ``threshold_s`` late, and whether the tenant's next run had started."""
    slim = responses.where(F.col("received_at").isNotNull()).select(
        "response_id",
        "run_id",
        "account",
        "user_id",
        "work_date",
        "received_at",
        D.seconds_between(F.col("requested_at"), F.col("received_at")).alias("delay_s"),
    )
    late = distinct_responses(
        slim.where(F.col("delay_s") > F.lit(threshold_s)), "run_id", "account", "user_id", "work_date", "received_at", "delay_s"
    )
    nxt = ordered_runs.select("run_id", "next_started_at")
    return late.join(nxt, "run_id", "left").select(
        "response_id",
        "run_id",
        "account",
        "user_id",
        "work_date",
        "delay_s",
        F.coalesce(F.col("received_at") > F.col("next_started_at"), F.lit(False)).alias("arrived_after_next_run"),
    )


def approx_distinct_users_by_date(responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct users with a 200 answer per work date.

    Repeated deliveries hash to the same register, so they never inflate it.
    """
    return (
        responses.where(R.ok_filter(F.col("status")))
        .groupBy("work_date")
        .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("approx_users"))
    )


def approx_latency_quantiles(responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per account p50/p90/p99 latency from a Greenwald-Khanna summary.

    Rank error is at most n / accuracy; every returned value is an observed
    latency, and the summary is merged map-side, so a large tenant costs
    memory proportional to ``accuracy`` only.
    """
    lat = latencies(responses)
    return lat.groupBy("account").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select(
        "account",
        "n",
        F.col("_q")[0].alias("p50_ms"),
        F.col("_q")[1].alias("p90_ms"),
        F.col("_q")[2].alias("p99_ms"),
    )


SAMPLE_SEED = 20240101
SAMPLE_FRACTION = 0.1


def sample_flag(key: F.Column, fraction: float, seed: int) -> F.Column:
    """Deterministic Bernoulli draw per key: the same key is in or out on every run,
    whatever the partitioning, so copies of one response agree."""
    u = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 30)).cast("double") / F.lit(float(1 << 30))
    return u < F.lit(fraction)


def sampled_body_validity(
    responses: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Invalid share of successful bodies per account, estimated from a hash sample.

    Only sampled bodies are parsed.  The population count stays exact.
    """
    picked = sample_flag(F.col("response_id"), fraction, seed)
    slim = responses.where(R.ok_filter(F.col("status"))).select(
        "response_id",
        "account",
        picked.alias("sampled"),
        F.when(picked, ~J.is_valid_bytes(F.col("body"))).alias("invalid"),
    )
    d = distinct_responses(slim, "account", "sampled", "invalid")
    return d.groupBy("account").agg(
        F.count(F.lit(1)).alias("n_population"),
        F.count_if("sampled").alias("n_sampled"),
        (F.count_if(F.col("sampled") & F.col("invalid")) / F.nullif(F.count_if("sampled"), F.lit(0))).alias(
            "est_invalid_share"
        ),
    )


def response_url_mismatches(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct responses whose URL is not the one the run would request for their
    user and date: a check that the log really answers what was planned."""
    expected = R.daily_url(F.col("base_url"), D.day_of_year(F.col("work_date")), D.year_of(F.col("work_date")), F.col("user_id"))
    return (
        responses.select("response_id", "run_id", "account", "user_id", "work_date", "url")
        .join(runs.select("run_id", "base_url"), "run_id")
        .withColumn("expected_url", expected)
        .where(~F.col("url").eqNullSafe(F.col("expected_url")))
        .select("response_id", "run_id", "account", "user_id", "work_date", "url", "expected_url")
        .distinct()
    )
