"""Landing and refresh: which document is current for each user and day.

A candidate is a 200 delivery whose work date lies inside its own run's
window.  The current document of a key (account, user, date) is the latest
candidate by run as_of, then run_id, attempt and response_id.  The winner is
chosen with ``max_by`` in an aggregate, which combines map-side: copies and
replays collapse before the shuffle, and the result does not depend on
arrival order, so applying runs twice or out of order changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import dates as D
from tidemark.functions import json as J
from tidemark.functions import requests as R
from tidemark.operators import day_bits as DB
from tidemark.operators import grid as G
from tidemark.operators.entries import entries_array

LANDED_KEY = ("account", "user_id", "work_date")
ORDER = ("as_of", "run_id", "attempt", "response_id")
LANDED_COLS = ("account", "user_id", "work_date", "run_id", "attempt", "response_id", "body")


def candidates(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Successful deliveries inside their run's window, with the run's as_of.

    Deliveries of runs absent from ``runs`` are dropped by the inner join.
    """
    return (
        responses.where(R.ok_filter(F.col("status")))
        .join(runs.select("run_id", "as_of", "num_days"), "run_id")
        .where(D.in_window(F.col("work_date"), F.col("as_of"), F.col("num_days")))
        .drop("num_days")
    )


def winners(cands: DataFrame) -> DataFrame:
    """The current document per key among candidates (columns of LANDED_COLS + as_of)."""
    order = F.struct(*[F.col(c) for c in ORDER])
    pick = F.max_by(F.struct("as_of", "run_id", "attempt", "response_id", "body"), order)
    return cands.groupBy(*LANDED_KEY).agg(pick.alias("_w")).select(
        *LANDED_KEY,
        F.col("_w.run_id").alias("run_id"),
        F.col("_w.attempt").alias("attempt"),
        F.col("_w.response_id").alias("response_id"),
        F.col("_w.body").alias("body"),
        F.col("_w.as_of").alias("as_of"),
    )


def keyed_refresh(responses: DataFrame, runs: DataFrame) -> DataFrame:
    return winners(candidates(responses, runs))


def landed_keys(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Landed keys with the winning run, without moving any body.

    For reports that only need which keys are landed (coverage, gaps,
    orphans), the bodies are projected away before the shuffle.
    """
    cands = candidates(responses, runs).select(*LANDED_KEY, *ORDER)
    best = F.max(F.struct(*[F.col(c) for c in ORDER]))
    return cands.groupBy(*LANDED_KEY).agg(best.alias("_w")).select(*LANDED_KEY, F.col("_w.run_id").alias("run_id"))


def retention_filter(landed: DataFrame, runs: DataFrame, retain_days: int) -> DataFrame:
    """Keep landed rows whose date lies in the last ``retain_days`` dates ending on the
    account's latest as_of; keys of accounts without runs are dropped."""
    latest = G.latest_runs(runs).select("account", F.col("as_of").alias("_latest_as_of"))
    return (
        landed.join(latest, "account")
        .where(D.in_window(F.col("work_date"), F.col("_latest_as_of"), F.lit(retain_days)))
        .drop("_latest_as_of")
    )


def first_attempt_landing(responses: DataFrame, runs: DataFrame, users: DataFrame) -> DataFrame:
    """What one extract run lands: its planned requests with an attempt-1 200 answer.

    Two different attempt-1 successes resolve to the greater response_id.  The
    slot (roster order, newest day first) is computed from user_pos and the
    day offset, so the grid is not materialised.
    """
    ok = responses.where((F.col("attempt") == 1) & R.ok_filter(F.col("status")))
    best = ok.groupBy("run_id", "user_id", "work_date").agg(
        F.max_by(F.struct("response_id", "body"), F.col("response_id")).alias("_w")
    )
    planned = (
        best.join(runs.select("run_id", "account", "as_of", "num_days"), "run_id")
        .where(D.in_window(F.col("work_date"), F.col("as_of"), F.col("num_days")))
        .join(users.select("account", "user_id", "user_pos"), ["account", "user_id"])
    )
    return planned.select(
        "run_id",
        "account",
        "user_id",
        "work_date",
        G.slot(F.col("user_pos"), F.col("num_days"), D.day_offset(F.col("as_of"), F.col("work_date"))).alias("slot"),
        F.col("_w.response_id").alias("response_id"),
        F.col("_w.body").alias("body"),
    )


def two_pass_merge(responses: DataFrame) -> DataFrame:
    """Overlay the second full pull on the first: the latest success wins, and a
    failure never erases a success.  passes counts distinct attempts seen."""
    two = responses.where(F.col("attempt").isin(1, 2))
    ok = R.is_ok(F.col("status"))
    pick = F.max_by(
        F.struct("attempt", "status", "body", "response_id"), F.struct(ok, F.col("attempt"), F.col("response_id"))
    )
    merged = two.groupBy("run_id", "user_id", "work_date").agg(
        pick.alias("_w"),
        F.bool_or(F.col("attempt") == 1).alias("_p1"),
        F.bool_or(F.col("attempt") == 2).alias("_p2"),
    )
    return merged.select(
        "run_id",
        "user_id",
        "work_date",
        F.col("_w.attempt").alias("attempt"),
        F.col("_w.status").alias("status"),
        R.outcome(F.col("_w.status")).alias("outcome"),
        F.col("_w.body").alias("body"),
        (F.col("_p1").cast("int") + F.col("_p2").cast("int")).alias("passes"),
    )


def body_versions(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Successive distinct bodies of each user-day document.

    Bodies are reduced to a SHA-256 digest and length before the shuffle; the
    per-key window holds one row per candidate, bounded by the runs whose
    windows cover that date.
    """
    slim = candidates(responses, runs).select(
        *LANDED_KEY, *ORDER, F.sha2(F.col("body"), 256).alias("_h"), F.length("body").cast("int").alias("n_bytes")
    )
    d = slim.groupBy("response_id").agg(*[F.first(c).alias(c) for c in slim.columns if c != "response_id"])
    w = Window.partitionBy(*LANDED_KEY).orderBy(*ORDER)
    first = F.row_number().over(w) == F.lit(1)
    marked = d.withColumn("_new", first | ~F.lag("_h").over(w).eqNullSafe(F.col("_h")))
    marked = marked.withColumn(
        "version", F.sum(F.col("_new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    versions = marked.groupBy(*LANDED_KEY, "version").agg(
        F.min_by("run_id", F.struct(*[F.col(c) for c in ORDER])).alias("first_run_id"),
        F.min("as_of").alias("first_as_of"),
        F.max("as_of").alias("last_as_of"),
        F.first("n_bytes").alias("n_bytes"),
    )
    vw = Window.partitionBy(*LANDED_KEY).orderBy("version")
    return versions.select(
        *LANDED_KEY,
        "version",
        "first_run_id",
        "first_as_of",
        "last_as_of",
        F.lead("first_as_of").over(vw).alias("superseded_as_of"),
        "n_bytes",
    )


def late_corrections(versions: DataFrame) -> DataFrame:
    """Corrections (versions after the first) counted by age in days at first sight."""
    corr = versions.where(F.col("version") > 1).withColumn(
        "age_days", F.datediff("first_as_of", "work_date").cast("int")
    )
    per_key = corr.groupBy("account", "age_days", "user_id", "work_date").agg(F.count(F.lit(1)).alias("_c"))
    return per_key.groupBy("account", "age_days").agg(
        F.sum("_c").cast("long").alias("n_corrections"), F.count(F.lit(1)).alias("n_keys")
    )


def coverage_by_date(runs: DataFrame, people: DataFrame, landed: DataFrame) -> DataFrame:
    """Per account and date of any of its run windows: current users with a landed document."""
    ids = people.where(F.col("user.id").isNotNull()).select("account", F.col("user.id").alias("user_id")).distinct()
    n_users = ids.groupBy("account").agg(F.count(F.lit(1)).alias("n_users"))
    dates = (
        runs.select("account", "as_of", D.window_offsets(F.col("num_days")).alias("_o"))
        .select("account", F.date_sub("as_of", F.col("_o")).alias("work_date"))
        .distinct()
    )
    landed_users = (
        landed.select("account", "user_id", "work_date")
        .join(ids, ["account", "user_id"], "left_semi")
        .groupBy("account", "work_date")
        .agg(F.count(F.lit(1)).alias("n_landed"))
    )
    out = dates.join(n_users, "account", "left").join(landed_users, ["account", "work_date"], "left")
    n = F.coalesce(F.col("n_users"), F.lit(0)).cast("long")
    m = F.coalesce(F.col("n_landed"), F.lit(0)).cast("long")
    return out.select(
        "account",
        "work_date",
        n.alias("n_users"),
        m.alias("n_landed"),
        F.when(n > 0, m / n).alias("share"),
    )


def window_gaps(runs: DataFrame, users: DataFrame, landed: DataFrame) -> DataFrame:
    """Maximal date ranges in the latest run's window with no landed document, per user.

    ``landed`` holds the keys of landed documents, once or repeatedly.
    """
    user = ["account", "user_id"]
    planned = DB.window_words(G.latest_runs(runs), "account").join(users.select(*user), "account")
    arrived = DB.merged_days(landed, user, arrived=DB.bit_of(F.col("work_date")))
    return DB.day_ranges(DB.missing_days(planned, arrived, user), user, "missing")


def orphan_landed_documents(landed: DataFrame, people: DataFrame) -> DataFrame:
    """Landed documents of users no longer in their tenant's roster."""
    ids = people.where(F.col("user.id").isNotNull()).select("account", F.col("user.id").alias("user_id"))
    return landed.join(ids, ["account", "user_id"], "left_anti").select("account", "user_id", "work_date", "run_id")


def version_bodies(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """The body of each version of each user-day document (see body_versions), with
    the as_of where it first appeared and the next version's, or null.

    A body without a list of entries says nothing about them, so it is no
    version here.  Only the digest travels through the per-key window; bodies are joined back
    for the first candidate of each version.
    """
    cands = candidates(responses, runs)
    readable = cands.where(entries_array(F.col("body")).isNotNull())
    slim = readable.select(*LANDED_KEY, *ORDER, F.sha2(F.col("body"), 256).alias("_h")).distinct()
    w = Window.partitionBy(*LANDED_KEY).orderBy(*ORDER)
    first = F.row_number().over(w) == F.lit(1)
    marked = slim.withColumn("_new", first | ~F.lag("_h").over(w).eqNullSafe(F.col("_h")))
    firsts = marked.where("_new").select(
        "response_id",
        F.row_number().over(w).alias("version"),
        F.col("as_of").alias("first_as_of"),
        F.lead("as_of").over(w).alias("next_as_of"),
    )
    bodies = cands.select(*LANDED_KEY, "response_id", "body").join(firsts.select("response_id"), "response_id", "left_semi")
    return bodies.dropDuplicates(["response_id"]).join(firsts, "response_id").drop("response_id")


def entry_edit_churn(versions: DataFrame) -> DataFrame:
    """Per tenant and week of the correction: time entries added, removed or edited
    (hours or project changed) between successive versions of a day document.

    Entries are matched by their integer id; a repeated id inside one version
    keeps its last element.  week_start is the Monday on or before the as_of
    where the newer version first appeared.

    An entry meets its own state in the neighbouring
    versions through a window, and one extra row per version, without an id,
    counts the corrections.
    """
    parsed = F.transform(
        entries_array(F.col("body")),
        lambda e, pos: F.struct(
            J.json_int(J.field(e, "id")).alias("entry_id"),
            F.struct(
                pos.alias("pos"), J.json_number(J.field(e, "hours")).alias("hours"), J.json_int(J.field(e, "project_id")).alias("project_id")
            ).alias("state"),
        ),
    )
    itself = F.array(F.lit(None).cast("struct<entry_id: bigint, state: struct<pos: int, hours: double, project_id: bigint>>"))
    rows = F.concat(F.filter(F.coalesce(parsed, F.array()), lambda e: e["entry_id"].isNotNull()), itself)
    spans = (*LANDED_KEY, "version", "first_as_of", "next_as_of")
    entries = versions.select(*spans, F.explode(rows).alias("e")).groupBy(*spans, F.col("e.entry_id").alias("entry_id")).agg(
        F.max_by("e.state", "e.state.pos").alias("s")
    )
    w = Window.partitionBy(*LANDED_KEY, "entry_id").orderBy("version")
    before = F.lag(F.struct("version", "s.hours", "s.project_id")).over(w)
    near = entries.withColumns({"before": before, "later": F.lead("version").over(w)})

    known = F.coalesce(F.col("before.version") == F.col("version") - 1, F.lit(False))
    same = F.col("s.hours").eqNullSafe(F.col("before.hours")) & F.col("s.project_id").eqNullSafe(F.col("before.project_id"))
    arrival = (
        F.when(F.col("version") == 1, None)
        .when(F.col("entry_id").isNull(), "correction")
        .when(~known, "added")
        .when(~same, "edited")
    )
    stays = F.coalesce(F.col("later") == F.col("version") + 1, F.lit(False))
    leaves = F.col("entry_id").isNotNull() & F.col("next_as_of").isNotNull() & ~stays
    events = F.array(
        F.struct(F.col("first_as_of").alias("as_of"), arrival.alias("what")),
        F.struct(F.col("next_as_of").alias("as_of"), F.when(leaves, "removed").alias("what")),
    )
    seen = near.select("account", F.explode(events).alias("event")).where("event.what IS NOT NULL")
    counts = {"n_corrections": "correction", "n_added": "added", "n_removed": "removed", "n_edited": "edited"}
    return seen.groupBy("account", F.trunc("event.as_of", "week").alias("week_start")).agg(
        *[F.count_if(F.col("event.what") == what).alias(name) for name, what in counts.items()]
    )
