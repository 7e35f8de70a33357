"""Time entries inside the landed day documents, and reports over them.

A landed body is ``{"for_day": ..., "day_entries": [{...}, ...]}``.  Only
valid UTF-8 JSON objects with a top-level ``day_entries`` array contribute;
every field is read strictly by JSON type, so a field of the wrong type is
null rather than coerced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.operators.ranking import top_k_within

ENTRY_COLS = (
    "entry_id",
    "project_id",
    "task_id",
    "hours",
    "notes",
    "spent_at",
    "is_running",
    "created_at",
    "updated_at",
)


ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIME = ISO_DATE + r"[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?"


def iso_date(text: F.Column) -> F.Column:
    """The date that the whole text states; null for any other text, which Spark might complete or cut."""
    return F.try_to_date(F.when(text.rlike(rf"^{ISO_DATE}\z"), text))


def iso_timestamp(text: F.Column) -> F.Column:
    """The moment that the whole text states, in UTC unless it names an offset; null for any other text."""
    return F.try_to_timestamp(F.when(text.rlike(rf"^{ISO_TIME}\z"), text))


def entries_array(body: F.Column) -> F.Column:
    """The ``day_entries`` array of a body that is a JSON object, else null."""
    v = J.parse_bytes(body)
    return F.when(J.is_object(v), J.as_array(J.field(v, "day_entries")))


def day_entries(landed: DataFrame) -> DataFrame:
    """One typed row per object element of each landed document's day_entries."""
    return positioned_entries(landed).drop("entry_pos")


def positioned_entries(landed: DataFrame, *keep: str) -> DataFrame:
    """``day_entries`` with each entry's position in its array, and the columns ``keep`` of its document."""
    exploded = landed.select(
        "account", "user_id", "work_date", *keep, F.posexplode(entries_array(F.col("body"))).alias("entry_pos", "e")
    )
    objs = exploded.where(J.is_object(F.col("e")))

    def f(name: str) -> F.Column:
        return J.field(F.col("e"), name)

    return objs.select(
        "account",
        "user_id",
        "work_date",
        *keep,
        "entry_pos",
        J.json_int(f("id")).alias("entry_id"),
        J.json_int(f("project_id")).alias("project_id"),
        J.json_int(f("task_id")).alias("task_id"),
        J.json_number(f("hours")).alias("hours"),
        J.json_string(f("notes")).alias("notes"),
        iso_date(J.json_string(f("spent_at"))).alias("spent_at"),
        J.json_bool(f("is_running")).alias("is_running"),
        iso_timestamp(J.json_string(f("created_at"))).alias("created_at"),
        iso_timestamp(J.json_string(f("updated_at"))).alias("updated_at"),
    )


def hours_by_user_day(landed: DataFrame) -> DataFrame:
    """Per landed key with a day_entries array: entries, total hours, running timers.

    Computed per document with higher-order functions, without exploding.
    """
    arr = entries_array(F.col("body"))
    with_arr = landed.select("account", "user_id", "work_date", arr.alias("_a")).where(F.col("_a").isNotNull())
    hours = F.aggregate(
        F.col("_a"), F.lit(0.0), lambda acc, e: acc + F.coalesce(J.json_number(J.field(e, "hours")), F.lit(0.0))
    )
    running = F.size(F.filter(F.col("_a"), lambda e: F.coalesce(J.json_bool(J.field(e, "is_running")), F.lit(False))))
    return with_arr.select(
        "account",
        "user_id",
        "work_date",
        F.size("_a").cast("int").alias("n_entries"),
        hours.alias("total_hours"),
        running.cast("int").alias("n_running"),
    )


def hours_by_project_week(entries: DataFrame, projects: DataFrame) -> DataFrame:
    """Weekly (Monday-based) hours, entries and users per project, with its current name."""
    e = entries.where(F.col("project_id").isNotNull() & F.col("spent_at").isNotNull())
    agg = e.groupBy("account", "project_id", F.trunc("spent_at", "week").alias("week_start")).agg(
        F.sum("hours").alias("hours"),
        F.count(F.lit(1)).alias("n_entries"),
        F.count_distinct("user_id").alias("n_users"),
    )
    names = projects.select("account", F.col("record_id").alias("project_id"), F.col("name").alias("project_name"))
    return agg.join(names, ["account", "project_id"], "left").select(
        "account", "project_id", "week_start", "project_name", "hours", "n_entries", "n_users"
    )


def hours_by_client_month(entries: DataFrame, projects: DataFrame, clients: DataFrame) -> DataFrame:
    """Monthly total and billable hours per client; unknown project or client go to a
    null client group."""
    proj = projects.select(
        "account",
        F.col("record_id").alias("project_id"),
        F.col("client_id").alias("_client_id"),
        F.col("billable").alias("_billable"),
    )
    cl = clients.select(
        "account", F.col("record_id").alias("_client_id"), F.col("name").alias("client_name"), F.lit(True).alias("_known")
    )
    # Entries shrink to one row per project and month before they meet the catalogs.
    sums = entries.groupBy("account", "project_id", F.trunc("spent_at", "month").alias("month")).agg(
        F.sum("hours").alias("hours"), F.count(F.lit(1)).alias("n")
    )
    joined = sums.join(proj, ["account", "project_id"], "left").join(cl, ["account", "_client_id"], "left")
    return (
        joined.withColumn("client_id", F.when(F.col("_known"), F.col("_client_id")))
        .groupBy("account", "client_id", "month")
        .agg(
            F.first("client_name", ignorenulls=True).alias("client_name"),
            F.sum("hours").alias("hours"),
            F.coalesce(F.sum(F.when(F.col("_billable"), F.col("hours"))), F.lit(0.0)).alias("billable_hours"),
            F.sum("n").alias("n_entries"),
        )
    )


def entries_unknown_refs(entries: DataFrame, projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Entries whose project or task is not in the tenant's latest catalog.

    The catalogs are searched once per pair of ids in use, not once per entry.
    """
    pair = ["account", "project_id", "task_id"]
    p = projects.select("account", F.col("record_id").alias("project_id"), F.lit(True).alias("_p"))
    t = tasks.select("account", F.col("record_id").alias("task_id"), F.lit(True).alias("_t"))
    used = entries.select(*pair).distinct().join(p, ["account", "project_id"], "left").join(t, ["account", "task_id"], "left")
    mp = F.col("_p").isNull()
    mt = F.col("_t").isNull()
    missing = F.when(mp & mt, F.lit("both")).when(mp, F.lit("project")).when(mt, F.lit("task"))
    unknown = used.select(*[F.col(c).alias(f"_{c}") for c in pair], missing.alias("missing")).where("missing IS NOT NULL")
    same = [entries[c].eqNullSafe(unknown[f"_{c}"]) for c in pair]
    return entries.join(unknown, same).select("account", "user_id", "work_date", "entry_id", "project_id", "task_id", "missing")


def entry_creation_lag(entries: DataFrame) -> DataFrame:
    """Days from work date to creation, per account, with the cumulative share."""
    e = entries.where(F.col("created_at").isNotNull() & F.col("spent_at").isNotNull())
    lag = F.datediff(F.to_date("created_at"), F.col("spent_at")).cast("int")
    counts = e.groupBy("account", lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("n_entries"))
    w = Window.partitionBy("account")
    return counts.select(
        "account",
        "lag_days",
        "n_entries",
        (
            F.sum("n_entries").over(w.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0))
            / F.sum("n_entries").over(w)
        ).alias("cum_share"),
    )


def top_projects_by_hours(entries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` projects with most hours per account; ties go to the smaller id."""
    totals = (
        entries.where(F.col("project_id").isNotNull())
        .groupBy("account", "project_id")
        .agg(F.sum("hours").alias("hours"))
    )
    ranked = top_k_within(
        totals,
        ["account"],
        [F.col("hours").desc_nulls_last(), F.col("project_id").asc()],
        k,
        rank_col="rank",
        salt_col="project_id",
    )
    return ranked.select("account", F.col("rank").cast("int").alias("rank"), "project_id", "hours")
