"""Erasing people and checking legacy files against the landed documents, compared with plain-Python versions."""

import re
from collections import defaultdict

import brute
from rows import T0, d, response, run, user
from test_brute_force import expected, folders, rows
from test_history_and_billing import migrate_legacy_files, positioned
from tidemark.plans import jobs


def erase_people(folder):
    listed, seen = defaultdict(list), set()
    for p in brute.table(folder, "people"):
        if p["user"]["id"] is not None:
            listed[p["account"], p["user"]["id"]].append(p["user"]["is_active"])
    responses = brute.distinct_responses(folder)
    seen = {(r["account"], r["user_id"]) for r in responses} | set(listed)
    gone = {k for k in seen if all(a is False for a in listed.get(k, []))}
    out = [("people", str(p["roster_pos"]), p["account"]) for p in brute.table(folder, "people") if (p["account"], p["user"]["id"]) in gone]
    out += [("day_responses", str(r["response_id"]), r["account"]) for r in responses if (r["account"], r["user_id"]) in gone]
    files, blocks = [], defaultdict(set)
    for f in brute.table(folder, "entry_files"):
        place, name = f["path"].rsplit("/", 1)
        if re.fullmatch(r"[0-9]+entry\.json", name):
            v, users = brute.parse(f["content"]), set()
            if isinstance(v, dict) and isinstance(v.get("day_entries"), list) and brute._date(v.get("for_day")):
                users = {e["user_id"] for _, e in positioned(f["content"]) if brute.is_int(e.get("user_id"))}
            block = place, int(name[:-10]) // 60
            blocks[block] |= users
            files.append((f["path"], block, users))
    for path, block, users in files:
        account = path.split("/landing/")[1].split("/")[0]
        named = users or (blocks[block] if len(blocks[block]) == 1 else set())
        if any((account, u) in gone for u in named):
            out.append(("entry_files", path, account))
    return out


def test_erased_items_match_python(spark, data_root, tmp_path):
    for i, folder in enumerate(folders(data_root)):
        out = str(tmp_path / str(i))
        erased = erase_people(folder)
        assert rows(jobs.erase_people(spark, folder, out)) == expected(erased) and erased
        for name, key in {"people": "roster_pos", "day_responses": "response_id", "entry_files": "path"}.items():
            gone = {item for store, item, _ in erased if store == name}
            kept = [r for r in spark.read.parquet(f"{folder}/{name}.parquet").collect() if str(r[key]) not in gone]
            assert sorted(map(repr, spark.read.parquet(f"{out}/{name}.parquet").collect())) == sorted(map(repr, kept))


def test_who_is_erased(spark, tables):
    """Made-up people: 1 is inactive, 2 listed once as active, 3 unknown to the roster, 4 of unknown state."""
    day = d("2024-01-10")
    people = [(0, "acme", user(1, active=False)), (1, "acme", user(2, active=False)), (2, "acme", user(2)), (3, "acme", user(4, active=None)),
              (4, "acme", user(None, active=False)), (5, "zeta", user(1))]

    def file(slot, *users):
        content = b'{"for_day":"2024-01-10","day_entries":[' + b",".join(b'{"user_id":%d}' % u for u in users) + b"]}"
        return (f"file:/landing/acme/SplitJSON/{slot}entry.json", T0, len(content), content)

    unreadable = ("file:/landing/acme/SplitJSON/3entry.json", T0, 1, b"{")
    files = [file(1, 1), file(2), unreadable, file(60, 1, 2), file(61), file(120, 2), file(121), file(180)]
    folder = tables(people=people, fetch_runs=[run(1, "acme", day)], entry_files=files,
                    day_responses=[response(i, 1, "acme", i, day) for i in range(1, 5)] + [response(9, 1, "zeta", 1, day)])
    got = sorted((r.store, r.item.rsplit("/", 1)[-1]) for r in jobs.erase_people(spark, folder).collect())
    slots = [("entry_files", f"{n}entry.json") for n in (1, 2, 3, 60)]
    assert got == [("day_responses", "1"), ("day_responses", "3"), *slots, ("people", "0")]


def cutover_check(folder):
    runs, known = brute.runs(folder), defaultdict(list)
    for r in brute.distinct_responses(folder):
        own = runs.get(r["run_id"])
        if own and r["status"] == 200 and 0 <= (own["as_of"] - r["work_date"]).days < own["num_days"]:
            order = own["as_of"], r["run_id"], r["attempt"], r["response_id"]
            known[r["account"], r["user_id"], r["work_date"]].append((order, r["body"]))
    for account, uid, path, body, _, day in migrate_legacy_files(folder):
        found = sorted(known[account, uid, day], key=lambda x: x[0])
        state = ("missing" if not found else "equal" if found[-1][1] == body
                 else "outdated" if any(b == body for _, b in found) else "different")
        yield account, uid, day, path, state, found[-1][0][1] if found else None


def test_cutover_matches_python(spark, data_root, tmp_path):
    for i, folder in enumerate(folders(data_root)):
        want = list(cutover_check(folder))
        assert rows(jobs.cutover_check(spark, folder, str(tmp_path / str(i)))) == expected(want)
        ready = {r.account: r.ready for r in spark.read.parquet(f"{tmp_path}/{i}/tenants").collect()}
        assert ready == {a: not any(w[4] in ("different", "missing") for w in want if w[0] == a) for a in {w[0] for w in want}}
