"""Updating the reporting table of time entries after new runs."""

import json

import pytest

from rows import T0, d, doc, person, response, run
from test_brute_force import expected, folders, rows
from test_history_and_billing import load_timesheet_table
from tidemark.operators import billing as B
from tidemark.operators import grid as G
from tidemark.plans import jobs
from tidemark.plans.context import Extract
from tidemark.session import unique_table_name
from tidemark.sinks.tables import TimesheetTable

KEY = TimesheetTable.KEY


def test_update_gives_the_full_load(spark, data_root):
    for folder in folders(data_root):
        name = unique_table_name("updated")
        changes = jobs.update_timesheet_table(spark, folder, name)
        after = expected(load_timesheet_table(folder))
        columns = jobs.load_timesheet_table(spark, folder).columns
        assert rows(spark.table(name).select(*columns)) == after
        found = {tuple(r[c] for c in KEY): r for r in changes.collect()}
        assert len(found) == changes.count() > 0
        assert jobs.update_timesheet_table(spark, folder, name).isEmpty()
        assert rows(spark.table(name).select(*columns)) == after


def body(*entries):
    """A made-up day document."""
    return json.dumps({"for_day": "x", "day_entries": [{"id": i, "project_id": p, "hours": h} for i, p, h in entries]}).encode()


@pytest.fixture
def folder(tables):
    """The second run edits, adds and removes entries, empties a date and renames project 5."""
    days = [d(f"2024-01-{n:02}") for n in range(10, 15)]
    old = [body((1, 4, 1.0), (2, 4, 2.0)), body((3, 4, 1.0)), body((4, 5, 1.0)), body((5, 4, 1.0)), body()]
    new = [body((1, 4, 9.0)), body(), body((4, 5, 1.0)), body((5, 4, 1.0)) + b" ", body((6, 6, 3.0))]
    log = [response(10 * r + i, r, "acme", 7, day, body=b) for r, bodies in ((1, old), (2, new)) for i, (day, b) in enumerate(zip(days, bodies))]
    names = [[{"project": {"id": 4, "name": "a"}}, {"project": {"id": 5, "name": n}}] for n in ("b", "B")]
    return tables(
        people=[person(1, "acme", 7)],
        fetch_runs=[run(1, "acme", days[-1]), run(2, "acme", d("2024-01-15"))],
        day_responses=log,
        snapshot_docs=[doc(r, r, "acme", "projects", json.dumps(n), fetched=T0.replace(day=r)) for r, n in enumerate(names, 1)],
    )


CHANGES = [
    ("2024-01-10", 0, "update", 9.0, "a"),
    ("2024-01-10", 1, "delete", None, None),
    ("2024-01-11", 0, "delete", None, None),
    ("2024-01-12", 0, "update", 1.0, "B"),
    ("2024-01-14", 0, "insert", 3.0, None),
]


def brief(changes):
    return sorted((str(r.work_date), r.entry_pos, r.change, r.hours, r.project_name) for r in changes.collect())


def entries(spark, name):
    return sorted((str(r.work_date), r.entry_id, r.hours, r.project_name) for r in spark.table(name).collect())


AFTER = [("2024-01-10", 1, 9.0, "a"), ("2024-01-12", 4, 1.0, "B"), ("2024-01-13", 5, 1.0, "a"), ("2024-01-14", 6, 3.0, None)]


def files(spark, name, day):
    return {r.f for r in spark.sql(f"SELECT _metadata.file_path AS f FROM {name}_rows WHERE work_date = DATE'{day}'").collect()}


def test_only_changed_dates_are_rewritten(spark, folder, monkeypatch):
    name = unique_table_name("updated")
    seen = {}
    apply = TimesheetTable.apply

    def watched(table, changes):
        seen.update({day: files(spark, name, day) for day in ("2024-01-12", "2024-01-13")})
        apply(table, changes)

    monkeypatch.setattr(TimesheetTable, "apply", watched)
    assert brief(jobs.update_timesheet_table(spark, folder, name)) == CHANGES
    assert entries(spark, name) == AFTER
    assert files(spark, name, "2024-01-13") == seen["2024-01-13"]
    assert not files(spark, name, "2024-01-12") & seen["2024-01-12"]


def test_a_stopped_update_is_finished(spark, folder, monkeypatch):
    name = unique_table_name("updated")
    apply, insert = TimesheetTable.apply, TimesheetTable._insert

    def stops_halfway(table, rows):
        insert(table, rows.where("work_date = DATE'2024-01-12'"))
        spark.sql(f"ALTER TABLE {table.name} DROP PARTITION (work_date = DATE'2024-01-10')")
        raise RuntimeError("the machine stops here")

    def stopped(table, changes):
        table.replacements.apply = lambda rows: stops_halfway(table, rows)
        apply(table, changes)

    with monkeypatch.context() as m:
        m.setattr(TimesheetTable, "apply", stopped)
        with pytest.raises(RuntimeError, match="stops here"):
            jobs.update_timesheet_table(spark, folder, name)
    assert entries(spark, name) != AFTER
    assert jobs.update_timesheet_table(spark, folder, name).isEmpty()
    assert entries(spark, name) == AFTER


def test_repeated_deliveries_missing_bodies_and_users_without_id(spark, tables):
    """Entries without a user's id match no stored ones: renaming their project removes and adds them."""
    day, later = d("2024-01-10"), d("2024-01-11")
    entry = body((1, 5, 1.0))
    log = [
        response(1, 1, "acme", 7, day, body=entry), response(2, 1, "acme", None, day, body=entry), response(3, 1, "acme", 8, day, body=entry),
        response(4, 2, "acme", 7, day, body=None), response(5, 2, "acme", 8, day, body=body((1, 5, 2.0))),
        response(6, 2, "acme", 8, day, status=500, body=body()), response(7, 2, "acme", 8, later, body=body()),
    ]
    names = [json.dumps([{"project": {"id": 5, "name": n}}]) for n in ("b", "B")]
    folder = tables(
        people=[person(1, "acme", 7), person(2, "acme", 8)],
        fetch_runs=[run(1, "acme", day), run(2, "acme", later)],
        day_responses=log * 2,
        snapshot_docs=[doc(r, r, "acme", "projects", n, fetched=T0.replace(day=r)) for r, n in enumerate(names, 1)],
    )
    changes = jobs.update_timesheet_table(spark, folder)
    found = sorted((r.user_id or 0, r.change, r.hours, r.project_name) for r in changes.collect())
    assert found == [(0, "delete", None, None), (0, "insert", 1.0, "B"), (7, "delete", None, None), (8, "update", 2.0, "B")]


def sources(df, column):
    """How often a plan reads a table that has ``column``."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sum("Relation" in line and f"{column}#" in line for line in plan.splitlines())


def test_log_and_stored_entries_are_read_once(spark, folder, monkeypatch):
    x = Extract(spark, folder)
    documents = B.changed_documents(x.responses, x.runs, G.latest_runs(x.runs).select("run_id"))
    assert sources(documents, "response_id") == 1
    assert sorted(str(r.work_date) for r in documents.collect()) == ["2024-01-10", "2024-01-11", "2024-01-13", "2024-01-14"]

    table = TimesheetTable(spark, unique_table_name("updated"))
    replaced = []
    monkeypatch.setattr(table.replacements, "replace", replaced.append)
    table.load(B.timesheet(x.landed, x.names))
    table.apply(spark.createDataFrame([], f"{table.DDL}, change string"))
    assert [sources(rows, column) for rows, column in zip(replaced, ("response_id", "entry_pos"))] == [1, 1]
    assert sources(B.touched_entries(table.entries(), documents, x.names, x.names), "entry_pos") == 1


def test_dates_outside_new_windows_are_not_compared(spark, tables):
    """Made-up log in which the second run looks back two days only."""
    days = [d(f"2024-01-{n:02}") for n in range(10, 15)]
    log = [response(n, 1, "acme", 7, day, body=body((n, 4, 1.0))) for n, day in enumerate(days)]
    log += [response(10 + n, 2, "acme", 7, day, body=body((n, 4, 2.0))) for n, day in enumerate(days)]
    x = Extract(spark, tables(fetch_runs=[run(1, "acme", days[-1]), run(2, "acme", days[-1], num_days=2)], day_responses=log))
    documents = B.changed_documents(x.responses, x.runs, x.runs.where("run_id = 2").select("run_id"))
    assert sorted(r.work_date for r in documents.collect()) == days[-2:]
    plan = documents._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("sha2") < plan.index("LeftSemi, (work_date")
    assert B.changed_documents(x.responses, x.runs, x.runs.where("run_id = 3").select("run_id")).isEmpty()
