"""Planning: run windows, the user x day request grid, slots, batches and URLs.

A run plans one request per valid user of its tenant and per date of its
window.  The grid is generated, never joined against a date table: each
(run, user) pair is exploded into its window's offsets inside the task that
holds it, so building it moves no data beyond the run-to-user join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import dates as D
from tidemark.functions import requests as R
from tidemark.operators.ranking import position_within, running_total

RUN_COLS = ("run_id", "account", "as_of", "num_days")


def date_spine(runs: DataFrame) -> DataFrame:
    """Each run's window dates: run_id, work_date, day_offset (0 = as-of date)."""
    return runs.select("run_id", "as_of", D.window_offsets(F.col("num_days")).alias("day_offset")).select(
        "run_id", F.date_sub("as_of", F.col("day_offset")).alias("work_date"), "day_offset"
    )


def run_users(runs: DataFrame, users: DataFrame, run_cols=RUN_COLS) -> DataFrame:
    """Every run paired with every valid user of its account (inner join on account).

    Runs of a tenant with no valid users drop out.  A tenant holding many
    users is a skewed join key; adaptive execution splits that partition.
    """
    user_cols = ["account", "user_id"] + (["user_pos"] if "user_pos" in users.columns else [])
    return runs.select(*run_cols).join(users.select(*user_cols), "account")


def user_day_grid(runs: DataFrame, users: DataFrame, run_cols=RUN_COLS) -> DataFrame:
    """Planned requests: run x valid user x window date, with user_pos and day_offset."""
    # A large tenant's pairs leave the join in one task; dealt out first, its dates don't grow there.
    n = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = run_users(runs, users, run_cols).repartition(n, "run_id", "user_id")
    extra = [c for c in run_cols if c not in RUN_COLS]
    return pairs.select(
        "run_id",
        "account",
        "user_id",
        *(["user_pos"] if "user_pos" in pairs.columns else []),
        "as_of",
        "num_days",
        *extra,
        D.window_offsets(F.col("num_days")).alias("day_offset"),
    ).withColumn("work_date", F.date_sub("as_of", F.col("day_offset")))


def slot(user_pos: F.Column, num_days: F.Column, day_offset: F.Column) -> F.Column:
    """Legacy slot number: users in roster order, each user's dates newest first."""
    return user_pos.cast("long") * num_days.cast("long") + day_offset.cast("long")


def request_sequence(runs: DataFrame, users: DataFrame) -> DataFrame:
    grid = user_day_grid(runs, users)
    return grid.select(
        "run_id", "user_id", "work_date", slot(F.col("user_pos"), F.col("num_days"), F.col("day_offset")).alias("slot")
    )


def day_batches(runs: DataFrame, users: DataFrame) -> DataFrame:
    """Throttled groups of ``batch_size`` days per (run, user), newest group first.

    Groups are generated arithmetically per (run, user) pair, so no per-day
    rows are materialised and no aggregation shuffle is needed.
    """
    pairs = run_users(runs, users, RUN_COLS + ("batch_size",))
    n_groups = F.when(
        (F.col("batch_size") > 0) & (F.col("num_days") > 0),
        F.ceil(F.try_divide(F.col("num_days"), F.col("batch_size"))).cast("int"),
    ).otherwise(F.lit(0))
    exploded = pairs.select(
        "run_id",
        "user_id",
        "as_of",
        "num_days",
        "batch_size",
        D.window_offsets(n_groups).alias("batch_idx"),
    )
    newest = F.col("batch_idx") * F.col("batch_size")
    oldest = F.least(newest + F.col("batch_size"), F.col("num_days")) - F.lit(1)
    return exploded.select(
        "run_id",
        "user_id",
        F.col("batch_idx").cast("int").alias("batch_idx"),
        F.date_sub("as_of", oldest).alias("first_date"),
        F.date_sub("as_of", newest).alias("last_date"),
        (oldest - newest + F.lit(1)).cast("int").alias("n_days"),
    )


def batches_per_user(num_days: F.Column, batch_size: F.Column) -> F.Column:
    return F.when(batch_size > 0, F.ceil(F.try_divide(num_days, batch_size))).cast("int")


def workload_summary(runs: DataFrame, user_counts: DataFrame) -> DataFrame:
    """Run sizes: users, batches per user, batches and requests, reported apart."""
    joined = runs.join(user_counts, "account", "left").withColumn("n_users", F.coalesce("n_users", F.lit(0)).cast("long"))
    bpu = batches_per_user(F.col("num_days"), F.col("batch_size"))
    return joined.select(
        "run_id",
        "account",
        "n_users",
        bpu.alias("batches_per_user"),
        (F.col("n_users") * bpu.cast("long")).alias("n_batches"),
        (F.col("n_users") * F.col("num_days").cast("long")).alias("n_requests"),
        F.lit(len(R.SNAPSHOT_KINDS)).alias("n_snapshot_requests"),
    )


PAUSE_SECONDS = 10


def fetch_schedule(runs: DataFrame, users: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Earliest send time of each request when every batch waits ``pause_seconds`` first.

    Batches run per user in roster order; wave is a request's batch index in
    that order, so earliest_send = started_at + pause * (wave + 1).
    """
    grid = user_day_grid(runs, users, RUN_COLS + ("batch_size", "started_at"))
    wave = F.col("user_pos").cast("long") * batches_per_user(F.col("num_days"), F.col("batch_size")).cast(
        "long"
    ) + F.floor(F.try_divide(F.col("day_offset"), F.col("batch_size"))).cast("long")
    return grid.select("run_id", "user_id", "work_date", wave.alias("wave"), "started_at").select(
        "run_id",
        "user_id",
        "work_date",
        "wave",
        D.add_seconds(F.col("started_at"), (F.col("wave") + F.lit(1)) * F.lit(pause_seconds)).alias("earliest_send"),
    )


def fair_schedule(
    runs: DataFrame, users: DataFrame, turns: DataFrame, batch_size: int = 5, pause_seconds: int = PAUSE_SECONDS
) -> DataFrame:
    """One queue for the requests of all ``runs``, one run per account, in which the accounts take turns.

    The queue takes every account's request 0, then every account's request 1,
    and so on; ``turns`` (account, turn) numbers the accounts in ascending
    order, with gaps or without.  Accounts without further requests drop out,
    so one with n requests is done within n rounds, whatever the others ask
    for.  The whole queue is sent in batches after a pause each.
    """
    asked = request_sequence(runs, users).join(runs.select("run_id", "account"), "run_id").join(turns, "account")
    rounds = running_total(asked.groupBy("slot").agg(F.count(F.lit(1)).alias("n")), "slot", "n", "earlier").drop("n")
    placed = position_within(asked, ["slot"], "turn", "place").join(rounds, "slot")
    position = (F.col("earlier") + F.col("place")).cast("long")
    return placed.select("run_id", "user_id", "work_date", "account", position.alias("position")).withColumn(
        "send_after_s", (F.floor(F.col("position") / batch_size) + 1) * F.lit(pause_seconds).cast("long")
    )


def request_urls(runs: DataFrame, users: DataFrame) -> DataFrame:
    """Daily URLs of the grid plus the four snapshot URLs of every run."""
    grid = user_day_grid(runs, users, RUN_COLS + ("base_url",))
    daily = grid.select(
        "run_id",
        F.lit("daily").alias("kind"),
        "user_id",
        "work_date",
        R.daily_url(F.col("base_url"), D.day_of_year(F.col("work_date")), D.year_of(F.col("work_date")), F.col("user_id")).alias("url"),
    )
    kinds = F.array(*[F.lit(k) for k in R.SNAPSHOT_KINDS])
    snaps = runs.select("run_id", "base_url", F.explode(kinds).alias("kind")).select(
        "run_id",
        "kind",
        F.lit(None).cast("long").alias("user_id"),
        F.lit(None).cast("date").alias("work_date"),
        R.snapshot_url(F.col("base_url"), F.col("kind")).alias("url"),
    )
    return daily.unionByName(snaps)


def ordinal_date(dates: DataFrame, column: str = "work_date") -> DataFrame:
    """Distinct dates with calendar year and 1-based day of year."""
    return dates.select(column).distinct().select(
        column, D.year_of(F.col(column)).alias("year"), D.day_of_year(F.col(column)).alias("day_of_year")
    )


def run_order(runs: DataFrame) -> DataFrame:
    """Runs with their sequence number inside the account, by as_of then run_id,
    and the next run's id and start time.

    The runs table has one row per run, so a per-account window over it is
    small even for a large tenant.
    """
    w = Window.partitionBy("account").orderBy("as_of", "run_id")
    return runs.select(
        "*",
        F.row_number().over(w).alias("run_seq"),
        F.lead("run_id").over(w).alias("next_run_id"),
        F.lead("started_at").over(w).alias("next_started_at"),
    )


def latest_runs(runs: DataFrame) -> DataFrame:
    """Each account's latest run: greatest as_of, then greatest run_id."""
    pick = runs.groupBy("account").agg(F.max(F.struct("as_of", "run_id")).alias("_m"))
    return runs.join(pick.select(F.col("_m.run_id").alias("run_id")), "run_id")
