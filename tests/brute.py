"""Plain-Python versions of the JSON-based reports, for brute-force comparison.

They read the Parquet tables with pyarrow and follow the reports' rules
row by row: strict JSON (no duplicate keys, no NaN, UTF-8 only, trailing
text ignored) and strict field types.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pyarrow.parquet as pq

INVALID = object()


def _no_dup(pairs):
    out = {}
    for k, v in pairs:
        if k in out:
            raise ValueError("duplicate key")
        out[k] = v
    return out


def _no_const(x):
    raise ValueError("constant")


DECODER = json.JSONDecoder(object_pairs_hook=_no_dup, parse_constant=_no_const)


def parse(value):
    """The JSON value, or INVALID."""
    if value is None:
        return INVALID
    if isinstance(value, (bytes, bytearray)):
        try:
            value = bytes(value).decode("utf-8")
        except UnicodeDecodeError:
            return INVALID
    text = value.lstrip(" \t\n\r")
    try:
        obj, _ = DECODER.raw_decode(text)
    except (ValueError, RecursionError):
        return INVALID
    return obj


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63


def as_int(v):
    return v if is_int(v) else None


def as_num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def as_str(v):
    return v if isinstance(v, str) else None


def as_bool(v):
    return v if isinstance(v, bool) else None


def table(folder, name, columns=None):
    return pq.read_table(f"{folder}/{name}.parquet", columns=columns).to_pylist()


def distinct_responses(folder):
    seen = {}
    for r in table(folder, "day_responses"):
        seen.setdefault(r["response_id"], r)
    return list(seen.values())


def runs(folder):
    return {r["run_id"]: r for r in table(folder, "fetch_runs")}


def landed(folder):
    rs = runs(folder)
    best = {}
    for r in distinct_responses(folder):
        run = rs.get(r["run_id"])
        if run is None or r["status"] != 200:
            continue
        off = (run["as_of"] - r["work_date"]).days
        if not (0 <= off < run["num_days"]):
            continue
        key = (r["account"], r["user_id"], r["work_date"])
        order = (run["as_of"], r["run_id"], r["attempt"], r["response_id"])
        if key not in best or order > best[key][0]:
            best[key] = (order, r)
    return {k: v[1] for k, v in best.items()}


def _date(s):
    if not isinstance(s, str):
        return None
    try:
        return dt.date.fromisoformat(s[:10]) if len(s) == 10 else None
    except ValueError:
        return None


def _ts(s):
    if not isinstance(s, str):
        return None
    try:
        t = dt.datetime.fromisoformat(s)
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def day_entries(folder):
    out = []
    for (account, uid, day), r in landed(folder).items():
        v = parse(r["body"])
        if not isinstance(v, dict) or not isinstance(v.get("day_entries"), list):
            continue
        for e in v["day_entries"]:
            if not isinstance(e, dict):
                continue
            out.append(
                (account, uid, day, as_int(e.get("id")), as_int(e.get("project_id")), as_int(e.get("task_id")),
                 as_num(e.get("hours")), as_str(e.get("notes")), _date(e.get("spent_at")), as_bool(e.get("is_running")),
                 _ts(e.get("created_at")), _ts(e.get("updated_at")))
            )
    return out


def hours_by_user_day(folder):
    out = []
    for (account, uid, day), r in landed(folder).items():
        v = parse(r["body"])
        if not isinstance(v, dict) or not isinstance(v.get("day_entries"), list):
            continue
        arr = v["day_entries"]
        hours = sum(as_num(e.get("hours")) or 0.0 for e in arr if isinstance(e, dict))
        running = sum(1 for e in arr if isinstance(e, dict) and e.get("is_running") is True)
        out.append((account, uid, day, len(arr), hours, running))
    return out


def body_json_gate(folder):
    out = []
    for r in distinct_responses(folder):
        if r["body"] is None:
            continue
        ok = parse(r["body"]) is not INVALID
        out.append((r["response_id"], r["status"], ok, r["status"] == 200 and not ok))
    return out


def body_size_profile(folder):
    acc = defaultdict(list)
    for r in distinct_responses(folder):
        if r["status"] == 200 and r["body"] is not None:
            v = parse(r["body"])
            empty = isinstance(v, dict) and v.get("day_entries") == [] and isinstance(v.get("day_entries"), list)
            acc[r["account"]].append((len(r["body"]), empty))
    return [(a, len(x), sum(n for n, _ in x), max(n for n, _ in x), sum(n for n, _ in x) / len(x), sum(1 for _, e in x if e))
            for a, x in acc.items()]


def snapshot_json_gate(folder):
    return [(r["doc_id"], r["account"], r["entity"], parse(r["body"]) is not INVALID) for r in table(folder, "snapshot_docs")]


def _passing_arrays(folder):
    for r in table(folder, "snapshot_docs"):
        if r["status"] != 200:
            continue
        v = parse(r["body"])
        if isinstance(v, list):
            yield r, v


def _unwrap(e):
    if isinstance(e, dict) and len(e) == 1:
        (k, inner), = e.items()
        return k, inner
    return None, None


def dimension_scan(folder):
    out = []
    for r, arr in _passing_arrays(folder):
        for pos, e in enumerate(arr):
            kind, inner = _unwrap(e)
            rid = as_int(inner.get("id")) if isinstance(inner, dict) else None
            out.append((r["doc_id"], pos, r["run_id"], r["account"], r["entity"], kind, rid))
    return out


def _latest_passing(folder):
    best = {}
    for r, arr in _passing_arrays(folder):
        key = (r["account"], r["entity"])
        order = (r["fetched_at"], r["doc_id"])
        if key not in best or order > best[key][0]:
            best[key] = (order, r, arr)
    return best


def latest_records(folder):
    out = {}
    for (account, entity), (_, r, arr) in _latest_passing(folder).items():
        for e in arr:
            _, inner = _unwrap(e)
            if not isinstance(inner, dict) or not is_int(inner.get("id")):
                continue
            out[(account, entity, inner["id"])] = (inner, r["doc_id"])
    return out


def dimension_latest_records(folder):
    return [(a, ent, rid, as_str(inner.get("name")), as_bool(inner.get("active")), doc)
            for (a, ent, rid), (inner, doc) in latest_records(folder).items()]


def dimension_field_catalog(folder):
    acc = defaultdict(lambda: [0, 0, set()])
    names = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number"}
    for r, arr in _passing_arrays(folder):
        for e in arr:
            _, inner = _unwrap(e)
            if not isinstance(inner, dict):
                continue
            for k, v in inner.items():
                a = acc[(r["entity"], k)]
                a[0] += 1
                if v is None:
                    a[1] += 1
                else:
                    a[2].add(names[type(v)])
    return [(ent, f, n, nn, tuple(sorted(t))) for (ent, f), (n, nn, t) in acc.items()]


def snapshot_dimensions(folder):
    best = {}
    for r in table(folder, "snapshot_docs"):
        if r["status"] != 200:
            continue
        v = parse(r["body"])
        if v is INVALID:
            continue
        key = (r["account"], r["entity"])
        order = (r["fetched_at"], r["doc_id"])
        if key not in best or order > best[key][0]:
            best[key] = (order, r, v)
    return [(a, e, r["doc_id"], r["run_id"], r["fetched_at"].replace(tzinfo=None), r["body"], len(v) if isinstance(v, list) else None)
            for (a, e), (_, r, v) in best.items()]


def _catalog(folder, entity):
    return {(a, rid): inner for (a, ent, rid), (inner, _) in latest_records(folder).items() if ent == entity}


def entries_unknown_refs(folder):
    projects, tasks = _catalog(folder, "projects"), _catalog(folder, "tasks")
    out = []
    for e in day_entries(folder):
        account, pid, tid = e[0], e[4], e[5]
        mp = pid is None or (account, pid) not in projects
        mt = tid is None or (account, tid) not in tasks
        if mp or mt:
            out.append((account, e[1], e[2], e[3], pid, tid, "both" if mp and mt else ("project" if mp else "task")))
    return out


def hours_by_client_month(folder):
    projects, clients = _catalog(folder, "projects"), _catalog(folder, "clients")
    acc = defaultdict(lambda: [None, None, 0.0, 0])
    for e in day_entries(folder):
        account, pid, hours, spent = e[0], e[4], e[6], e[8]
        proj = projects.get((account, pid)) if pid is not None else None
        cid = as_int(proj.get("client_id")) if proj else None
        client = clients.get((account, cid)) if cid is not None else None
        if client is None:
            cid = None
        month = spent.replace(day=1) if spent else None
        a = acc[(account, cid, month)]
        a[0] = as_str(client.get("name")) if client else None
        if hours is not None:
            a[1] = (a[1] or 0.0) + hours
        if proj and proj.get("billable") is True and hours is not None:
            a[2] += hours
        a[3] += 1
    return [(k[0], k[1], k[2], v[0], v[1], v[2], v[3]) for k, v in acc.items()]


def hours_by_project_week(folder):
    projects = _catalog(folder, "projects")
    acc = defaultdict(lambda: [None, 0, set()])
    for e in day_entries(folder):
        account, uid, pid, hours, spent = e[0], e[1], e[4], e[6], e[8]
        if pid is None or spent is None:
            continue
        week = spent - dt.timedelta(days=spent.weekday())
        a = acc[(account, pid, week)]
        if hours is not None:
            a[0] = (a[0] or 0.0) + hours
        a[1] += 1
        a[2].add(uid)
    return [(k[0], k[1], k[2], as_str(projects[(k[0], k[1])].get("name")) if (k[0], k[1]) in projects else None, v[0], v[1], len(v[2]))
            for k, v in acc.items()]


def entry_creation_lag(folder):
    acc = defaultdict(lambda: defaultdict(int))
    for e in day_entries(folder):
        if e[10] is None or e[8] is None:
            continue
        acc[e[0]][(e[10].date() - e[8]).days] += 1
    out = []
    for account, lags in acc.items():
        total = sum(lags.values())
        run = 0
        for lag in sorted(lags):
            run += lags[lag]
            out.append((account, lag, lags[lag], run / total))
    return out


def top_projects_by_hours(folder, k=5):
    acc = defaultdict(lambda: defaultdict(lambda: None))
    for e in day_entries(folder):
        if e[4] is None:
            continue
        cur = acc[e[0]][e[4]]
        if e[6] is not None:
            acc[e[0]][e[4]] = (cur or 0.0) + e[6]
        elif cur is None:
            acc[e[0]][e[4]] = None
    out = []
    for account, projects in acc.items():
        ranked = sorted(projects.items(), key=lambda kv: (kv[1] is None, -(kv[1] or 0.0), kv[0]))
        out += [(account, i + 1, pid, h) for i, (pid, h) in enumerate(ranked[:k])]
    return out


def legacy_slot_mapping(folder):
    import re

    people = table(folder, "people")
    first = {}
    for p in people:
        uid = p["user"]["id"]
        if uid is None:
            continue
        key = (p["account"], uid)
        if key not in first or p["roster_pos"] < first[key]:
            first[key] = p["roster_pos"]
    by_pos = defaultdict(list)
    for (account, uid), pos in first.items():
        by_pos[account].append((pos, uid))
    users = {a: [u for _, u in sorted(v)] for a, v in by_pos.items()}
    latest = {}
    for r in runs(folder).values():
        key = r["account"]
        if key not in latest or (r["as_of"], r["run_id"]) > (latest[key]["as_of"], latest[key]["run_id"]):
            latest[key] = r
    out = []
    for f in table(folder, "entry_files"):
        name = f["path"].rsplit("/", 1)[-1]
        if not re.fullmatch(r"[0-9]+entry\.json", name):
            continue
        slot = int(name[:-10])
        m = re.search(r"/landing/([^/]+)", f["path"])
        account = m.group(1) if m else None
        run = latest.get(account)
        uid = day = None
        if run and run["num_days"] > 0:
            pos, off = divmod(slot, run["num_days"])
            roster = users.get(account, [])
            if pos < len(roster):
                uid, day = roster[pos], run["as_of"] - dt.timedelta(days=off)
        v = parse(f["content"])
        body_day = as_str(v.get("for_day")) if isinstance(v, dict) else None
        matches = None if body_day is None or day is None else body_day == day.isoformat()
        out.append((f["path"], account, slot, uid, day, body_day, matches))
    return out


def account_health(folder, audit_rows):
    """audit_rows: {run_id: all_ok} from the run audit."""
    rs = list(runs(folder).values())
    docs = table(folder, "snapshot_docs")
    people = table(folder, "people")
    latest = {}
    for r in rs:
        if r["account"] not in latest or (r["as_of"], r["run_id"]) > (latest[r["account"]]["as_of"], latest[r["account"]]["run_id"]):
            latest[r["account"]] = r
    out = []
    for account, r in latest.items():
        mine = [dd for dd in docs if dd["run_id"] == r["run_id"]]
        def good(dd):
            return dd["status"] == 200 and parse(dd["body"]) is not INVALID

        ents = {dd["entity"] for dd in mine}
        snaps_ok = {"projects", "tasks", "clients"} <= ents and all(good(dd) for dd in mine)
        n_users = len({p["user"]["id"] for p in people if p["account"] == account and p["user"]["id"] is not None})
        goods = [dd["fetched_at"] for dd in docs if dd["account"] == account and good(dd)]
        last = max(goods).replace(tzinfo=None) if goods else None
        out.append((account, r["run_id"], r["as_of"], r["finished_at"] is not None, audit_rows.get(r["run_id"]), snaps_ok, n_users, last))
    return out


def _canon(v):
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_canon(x) for x in v)
    return v


def snapshot_record_changes(folder):
    groups = defaultdict(list)
    for r, arr in _passing_arrays(folder):
        recs = {}
        for e in arr:
            _, inner = _unwrap(e)
            if isinstance(inner, dict) and is_int(inner.get("id")):
                recs[inner["id"]] = _canon(inner)
        groups[(r["account"], r["entity"])].append(((r["fetched_at"], r["doc_id"]), r["doc_id"], recs))
    out = []
    for (account, entity), docs in groups.items():
        docs.sort()
        for (_, prev_id, old), (_, doc_id, new) in zip(docs, docs[1:]):
            for rid in set(old) | set(new):
                if rid not in old:
                    ch = "added"
                elif rid not in new:
                    ch = "removed"
                elif old[rid] != new[rid]:
                    ch = "changed"
                else:
                    continue
                out.append((doc_id, rid, account, entity, prev_id, ch))
    return out


def snapshot_freshness(folder):
    latest = {}
    for r in runs(folder).values():
        if r["account"] not in latest or (r["as_of"], r["run_id"]) > (latest[r["account"]]["as_of"], latest[r["account"]]["run_id"]):
            latest[r["account"]] = r
    good = {}
    for dd in table(folder, "snapshot_docs"):
        if dd["status"] == 200 and parse(dd["body"]) is not INVALID:
            key = (dd["account"], dd["entity"])
            t = dd["fetched_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            good[key] = max(good.get(key, t), t)
    out = []
    for account, r in latest.items():
        for entity in ("projects", "tasks", "clients"):
            last = good.get((account, entity))
            out.append((account, entity, r["as_of"], last, (r["as_of"] - last.date()).days if last else None))
    return out


def entry_edit_churn(folder):
    rs = runs(folder)
    cands = defaultdict(list)
    for r in distinct_responses(folder):
        run = rs.get(r["run_id"])
        if run is None or r["status"] != 200:
            continue
        if not (0 <= (run["as_of"] - r["work_date"]).days < run["num_days"]):
            continue
        cands[(r["account"], r["user_id"], r["work_date"])].append(((run["as_of"], r["run_id"], r["attempt"], r["response_id"]), r["body"]))

    def entries(body):
        v = parse(body)
        out = {}
        if isinstance(v, dict) and isinstance(v.get("day_entries"), list):
            for e in v["day_entries"]:
                if isinstance(e, dict) and is_int(e.get("id")):
                    out[e["id"]] = (as_num(e.get("hours")), as_int(e.get("project_id")))
        return out

    acc = defaultdict(lambda: [0, 0, 0, 0])
    def readable(body):
        v = parse(body)
        return isinstance(v, dict) and isinstance(v.get("day_entries"), list)

    for key, items in cands.items():
        items = sorted((t for t in items if readable(t[1])), key=lambda t: t[0])
        versions = []
        for i, (order, body) in enumerate(items):
            if i == 0 or body != items[i - 1][1]:
                versions.append((order[0], body))
        for (_, prev), (as_of, cur) in zip(versions, versions[1:]):
            week = as_of - dt.timedelta(days=as_of.weekday())
            a = acc[(key[0], week)]
            old, new = entries(prev), entries(cur)
            a[0] += 1
            a[1] += sum(1 for k in new if k not in old)
            a[2] += sum(1 for k in old if k not in new)
            a[3] += sum(1 for k in new if k in old and new[k] != old[k])
    return [(k[0], k[1], *v) for k, v in acc.items()]
