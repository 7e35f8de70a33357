"""Catalog history, timesheet, closed months and legacy migration against plain-Python versions."""

import datetime as dt
import json
import re
from collections import defaultdict

import pytest

import brute
from rows import d, doc, run
from test_brute_force import expected, folders, norm, rows
from tidemark.plans import jobs, reports


def catalog_documents(folder, entity=None):
    """Per catalog, its passing documents in order: (fetched_at, doc_id, records by id)."""
    found = defaultdict(list)
    for r, elements in brute._passing_arrays(folder):
        inner = [brute._unwrap(e)[1] for e in elements]
        records = {x["id"]: x for x in inner if isinstance(x, dict) and brute.is_int(x.get("id"))}
        if entity in (None, r["entity"]):
            found[r["account"], r["entity"]].append((norm(r["fetched_at"]), r["doc_id"], records))
    return {k: sorted(v, key=lambda x: x[:2]) for k, v in found.items()}


def catalog_history(folder):
    out = []
    for catalog, docs in catalog_documents(folder).items():
        for rid in {rid for _, _, records in docs for rid in records}:
            versions, before = [], None
            for i, (at, _, records) in enumerate(docs):
                now = records.get(rid)
                state = now and brute._canon({k: v for k, v in now.items() if k != "updated_at"})
                until = docs[i + 1][0] if i + 1 < len(docs) else None
                if now and state == before:
                    versions[-1][1] = until
                elif now:
                    versions.append([at, until, brute.as_str(now.get("name")), brute.as_bool(now.get("active")), brute._canon(now)])
                before = state
            out += [(*catalog, rid, n, *v) for n, v in enumerate(versions, 1)]
    return out


def catalog_reference_drift(folder):
    catalogs, days = catalog_documents(folder, "projects"), defaultdict(list)
    for e in brute.day_entries(folder):
        account, user, project, hours, spent = e[0], e[1], e[4], e[6], e[8]
        if spent and project is not None:
            midnight = dt.datetime.combine(spent, dt.time())
            before = [records for at, _, records in catalogs.get((account, "projects"), []) if at < midnight]
            if before and before[-1].get(project, {}).get("active") is False:
                days[account, spent].append((project, user, hours or 0.0))
    return [(*k, len(v), len({p for p, _, _ in v}), len({u for _, u, _ in v}), sum(h for _, _, h in v)) for k, v in days.items()]


def positioned(body):
    v = brute.parse(body)
    entries = v.get("day_entries") if isinstance(v, dict) else None
    return [(i, e) for i, e in enumerate(entries) if isinstance(e, dict)] if isinstance(entries, list) else []


def load_timesheet_table(folder):
    projects, clients, tasks = (brute._catalog(folder, e) for e in ("projects", "clients", "tasks"))
    persons = {}
    for p in sorted(brute.table(folder, "people"), key=lambda p: -p["roster_pos"]):
        names = [n for n in (p["user"]["first_name"], p["user"]["last_name"]) if n is not None]
        persons[p["account"], p["user"]["id"]] = " ".join(names) if names else None
    out = []
    for (account, user, day), r in brute.landed(folder).items():
        for i, e in positioned(r["body"]):
            pid, tid = brute.as_int(e.get("project_id")), brute.as_int(e.get("task_id"))
            project, task = projects.get((account, pid), {}), tasks.get((account, tid), {})
            cid = brute.as_int(project.get("client_id"))
            out.append((account, user, day, i, brute.as_int(e.get("id")), persons.get((account, user)), pid, brute.as_str(project.get("name")),
                        cid, brute.as_str(clients.get((account, cid), {}).get("name")), tid, brute.as_str(task.get("name")),
                        brute.as_bool(project.get("billable")), brute.as_num(e.get("hours")), brute.as_str(e.get("notes"))))
    return out


def month_close_changes(folder):
    runs, order_of = brute.runs(folder), defaultdict(list)
    for r in runs.values():
        order_of[r["account"]].append((r["as_of"], r["run_id"]))
    best = ({}, {})
    for r in brute.distinct_responses(folder):
        own, day = runs.get(r["run_id"]), r["work_date"]
        if own and r["status"] == 200 and 0 <= (own["as_of"] - day).days < own["num_days"]:
            next_month = (day.replace(day=1) + dt.timedelta(32)).replace(day=1)
            closing = min((x for x in order_of[r["account"]] if x[0] >= next_month), default=None)
            order = (own["as_of"], r["run_id"], r["attempt"], r["response_id"])
            for known, winners in zip((closing and order[:2] <= closing, closing), best):
                if known:
                    key = (r["account"], r["user_id"], day)
                    winners[key] = max(winners.get(key, (order, r["body"])), (order, r["body"]), key=lambda x: x[0])
    sums = defaultdict(lambda: [0.0, 0.0, 0, 0])
    for side, winners in enumerate(best):
        for (account, _, day), (_, body) in winners.items():
            for _, e in positioned(body):
                total = sums[account, day.replace(day=1), brute.as_int(e.get("project_id"))]
                total[side] += brute.as_num(e.get("hours")) or 0.0
                total[side + 2] += 1
    return [(*k, *v) for k, v in sums.items()]


def migrate_legacy_files(folder):
    files, blocks = [], defaultdict(set)
    for f in brute.table(folder, "entry_files"):
        place, name = f["path"].rsplit("/", 1)
        v = brute.parse(f["content"])
        if re.fullmatch(r"[0-9]+entry\.json", name) and isinstance(v, dict) and isinstance(v.get("day_entries"), list) and brute._date(v.get("for_day")):
            users = {e["user_id"] for _, e in positioned(f["content"]) if brute.is_int(e.get("user_id"))}
            block = (place, int(name[:-10]) // 60)
            blocks[block] |= users
            files.append((f, block, users, brute._date(v["for_day"])))
    rivals = defaultdict(list)
    for f, block, users, day in files:
        users = users or blocks[block]
        if len(users) == 1:
            rivals[f["path"].split("/landing/")[1].split("/")[0], *users, day].append((f["modification_time"], f["path"].encode(), f["content"]))
    return [(*k[:2], max(v)[1].decode(), max(v)[2], len(v), k[2]) for k, v in rivals.items()]


CASES = {
    "catalog_reference_drift": (reports.catalog_reference_drift, catalog_reference_drift),
    "load_timesheet_table": (jobs.load_timesheet_table, load_timesheet_table),
    "month_close_changes": (reports.month_close_changes, month_close_changes),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_python(spark, data_root, name):
    job, plain = CASES[name]
    for folder in folders(data_root):
        assert rows(job(spark, folder)) == expected(plain(folder))


def test_migration_matches_python(spark, data_root):
    columns = ("account", "user_id", "path", "body", "n_files", "work_date")
    for folder in folders(data_root):
        assert rows(jobs.migrate_legacy_files(spark, folder).select(*columns)) == expected(migrate_legacy_files(folder))


def test_history_matches_python(spark, data_root):
    for folder in folders(data_root):
        got = [(*r[:-1], brute._canon(json.loads(r.record))) for r in jobs.catalog_history(spark, folder).collect()]
        assert expected(got) == expected(catalog_history(folder))


def test_returning_record_starts_a_version(spark, tables):
    """Made-up catalogs: a task is edited trivially, vanishes, returns and is renamed."""
    bodies = ['[{"task":{"id":1,"name":"a","rate":1,"updated_at":"x"}}]', '[{"task":{"updated_at":"y","rate":1.0,"name":"a","id":1}}]',
              "[]", '[{"task":{"id":1,"name":"a","rate":1}}]', '[{"task":{"id":1,"name":"b","rate":1}}]', "not json"]
    days = [dt.datetime(2024, 1, i + 1) for i in range(len(bodies))]
    folder = tables(snapshot_docs=[doc(i, 1, "acme", "tasks", b, fetched=days[i]) for i, b in enumerate(bodies)],
                    fetch_runs=[run(1, "acme", d("2024-01-10"))])
    got = jobs.catalog_history(spark, folder).orderBy("version").select("version", "valid_from", "valid_to", "name").collect()
    assert [tuple(r) for r in got] == [(1, days[0], days[2], "a"), (2, days[3], days[4], "a"), (3, days[4], None, "b")]
