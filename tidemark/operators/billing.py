"""Time entries as billing sees them: the named timesheet, and months that changed after closing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import dates as D
from tidemark.functions import requests as R
from tidemark.operators import grid as G
from tidemark.operators import refresh as RF
from tidemark.operators.entries import positioned_entries
from tidemark.operators.roster import full_name


TIMESHEET_KEY = ["account", "user_id", "work_date", "entry_pos"]
TIMESHEET_VALUES = [
    "entry_id", "person", "project_id", "project_name", "client_id", "client_name", "task_id", "task_name", "billable", "hours", "notes",
]


@dataclass
class Names:
    """What names the parts of time entries, with one row per person, project and task of an account."""

    persons: DataFrame
    projects: DataFrame
    tasks: DataFrame

    @classmethod
    def of(cls, people: DataFrame, records: DataFrame) -> Names:
        """Names from the roster and the current records of all catalogs."""
        projects, clients, tasks = (records.where(F.col("entity") == e) for e in ("projects", "clients", "tasks"))
        persons = (
            people.where(F.col("user.id").isNotNull())
            .groupBy("account", F.col("user.id").alias("user_id"))
            .agg(F.min_by(full_name(F.col("user.first_name"), F.col("user.last_name")), "roster_pos").alias("person"))
        )
        clients = clients.select("account", F.col("record_id").alias("client_id"), F.col("name").alias("client_name"))
        projects = projects.select(
            "account", F.col("record_id").alias("project_id"), F.col("name").alias("project_name"), "client_id", "billable"
        )
        tasks = tasks.select("account", F.col("record_id").alias("task_id"), F.col("name").alias("task_name"))
        return cls(persons, projects.join(clients, ["account", "client_id"], "left"), tasks)

    def add_to(self, entries: DataFrame) -> DataFrame:
        """No entry is dropped or multiplied; what is unknown stays null."""
        return (
            entries.join(self.persons, ["account", "user_id"], "left")
            .join(self.projects, ["account", "project_id"], "left")
            .join(self.tasks, ["account", "task_id"], "left")
            .select(*TIMESHEET_KEY, *TIMESHEET_VALUES)
        )


def timesheet(landed: DataFrame, names: Names) -> DataFrame:
    """Every current time entry with its person, project, client and task named."""
    return names.add_to(positioned_entries(landed))


def changed_documents(responses: DataFrame, runs: DataFrame, new_runs: DataFrame) -> DataFrame:
    """The landed documents that ``new_runs`` (run_id) changed, with their bodies.

    Old and new winners are compared by digest.  Only a response of a new run
    can change a document, so no other body travels, and dates outside the new
    runs' windows are left out before anything is hashed.
    """
    state = [*RF.ORDER, "digest"]
    dates = G.date_spine(runs.join(new_runs, "run_id", "left_semi")).select("work_date").distinct()
    recent = responses.join(F.broadcast(dates), "work_date", "left_semi")
    # One row per tenant goes to the log, so that no body moves to find its run.
    new = F.broadcast(new_runs.select("run_id", F.lit(True).alias("new")))
    known = RF.candidates(recent, runs).join(new, "run_id", "left")
    return (
        known.select(*RF.LANDED_KEY, *RF.ORDER, "new", F.sha2("body", 256).alias("digest"), F.when(F.col("new"), F.col("body")).alias("body"))
        .groupBy(*RF.LANDED_KEY)
        .agg(F.max(F.struct(*state, "body")).alias("now"), F.max(F.when(F.col("new").isNull(), F.struct(*state))).alias("before"))
        .where(~F.col("now.digest").eqNullSafe(F.col("before.digest")))
        .select(*RF.LANDED_KEY, "now.body")
    )


def _differing(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """Keys whose rows aren't the same in both tables."""
    both = before.withColumn("later", F.lit(False)).unionByName(after.withColumn("later", F.lit(True)))
    found = both.groupBy(*before.columns).agg(F.bool_and("later").alias("only_later"), F.bool_or("later").alias("any_later"))
    return found.where("only_later OR NOT any_later").select(*key).distinct()


def touched_entries(stored: DataFrame, documents: DataFrame, before: Names, after: Names) -> DataFrame:
    """The entries of the timesheet ``stored`` that changed documents or names may alter.

    Entries of ``documents`` are marked ``refetched``; the others belong to renamed
    projects, clients or tasks.  The roster is taken to be the same.
    """
    projects = _differing(before.projects, after.projects, ["account", "project_id"])
    tasks = _differing(before.tasks, after.tasks, ["account", "task_id"])
    return (
        stored.join(documents.select(*RF.LANDED_KEY, F.lit(True).alias("refetched")), list(RF.LANDED_KEY), "left")
        .join(projects.withColumn("p", F.lit(True)), ["account", "project_id"], "left")
        .join(tasks.withColumn("t", F.lit(True)), ["account", "task_id"], "left")
        .where("refetched OR p OR t")
        .select(*stored.columns, "refetched")
    )


def timesheet_changes(touched: DataFrame, documents: DataFrame, names: Names) -> DataFrame:
    """What changed ``documents`` and new ``names`` change in the timesheet: its key, the change and the new values.

    ``touched`` holds the stored entries to look at, see ``touched_entries``.
    """
    entries = [*TIMESHEET_KEY, "entry_id", "project_id", "task_id", "hours", "notes"]
    renamed = touched.where("refetched IS NULL")
    new = names.add_to(positioned_entries(documents).select(*entries).unionByName(renamed.select(*entries)))

    values = F.struct(*TIMESHEET_VALUES)
    both = touched.select(*TIMESHEET_KEY, values.alias("old")).join(new.select(*TIMESHEET_KEY, values.alias("new")), TIMESHEET_KEY, "full")
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(*TIMESHEET_KEY, change.alias("change"), "new.*")


def closing_runs(runs: DataFrame) -> DataFrame:
    """The run that closes each month: the tenant's first one after the month's last day."""
    first = F.trunc(D.window_start(F.col("as_of"), F.col("num_days")), "month")
    covered = F.sequence(first, F.trunc("as_of", "month"), F.expr("INTERVAL 1 MONTH"))
    months = runs.where(F.col("num_days") > 0).select("account", F.explode(covered).alias("month")).distinct()
    later = runs.select("account", F.struct("as_of", "run_id").alias("run"))
    return (
        months.join(later, "account")
        .where(F.col("run.as_of") > F.last_day("month"))
        .groupBy("account", "month")
        .agg(F.min("run").alias("closing"))
    )


def month_close_changes(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Hours per tenant, month and project as known at the month's close and as known now.

    Both winners of a document are chosen on narrow columns; only their bodies
    are then fetched, and a body that won both times is parsed once.
    """
    order = F.struct(*RF.ORDER)
    known = F.struct("as_of", "run_id") <= F.col("closing")
    picked = (
        RF.candidates(responses, runs)
        .select(*RF.LANDED_KEY, *RF.ORDER, F.trunc("work_date", "month").alias("month"))
        .join(closing_runs(runs), ["account", "month"])
        .groupBy(*RF.LANDED_KEY)
        .agg(F.max(order)["response_id"].alias("now_id"), F.max(F.when(known, order))["response_id"].alias("close_id"))
    )
    chosen = picked.select(F.explode(F.array_distinct(F.array("now_id", "close_id"))).alias("response_id"), "now_id", "close_id").select(
        "response_id",
        F.col("response_id").eqNullSafe(F.col("now_id")).alias("is_now"),
        F.col("response_id").eqNullSafe(F.col("close_id")).alias("at_close"),
    )
    documents = (
        responses.where(R.ok_filter(F.col("status")))
        .select("response_id", "account", "user_id", "work_date", "body")
        .join(chosen, "response_id")
        .dropDuplicates(["response_id"])
    )

    def hours(flag: str):
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("hours"))), F.lit(0.0))

    return (
        positioned_entries(documents, "is_now", "at_close")
        .groupBy("account", F.trunc("work_date", "month").alias("month"), "project_id")
        .agg(
            hours("at_close").alias("hours_at_close"),
            hours("is_now").alias("hours_now"),
            F.count_if("at_close").alias("n_at_close"),
            F.count_if("is_now").alias("n_now"),
        )
    )
