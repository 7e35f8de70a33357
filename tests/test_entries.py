import json

from rows import d, response, run
from tidemark.plans import jobs, reports


def body(entries):
    return json.dumps({"for_day": "2024-01-10", "day_entries": entries}).encode()


E1 = {"id": 1, "user_id": 7, "spent_at": "2024-01-10", "project_id": 10, "task_id": 20, "hours": 1.5, "notes": "",
      "is_running": False, "created_at": "2024-01-12T08:00:00Z", "updated_at": "2024-01-12T09:30:00Z"}
E2 = {"id": 2, "project_id": "10", "task_id": 21, "hours": "2", "notes": None, "is_running": True, "spent_at": "2024-01-10"}


def test_entries_are_typed_strictly(spark, tables):
    # made-up day documents, one with wrong field types and a non-object element
    folder = tables(
        fetch_runs=[run(1, "acme", d("2024-01-15"), 60)],
        day_responses=[
            response(1, 1, "acme", 7, d("2024-01-10"), 200, body([E1, E2, 5, None])),
            response(2, 1, "acme", 7, d("2024-01-11"), 200, b'{"for_day":"2024-01-11","day_entries":[]}'),
            response(3, 1, "acme", 7, d("2024-01-12"), 200, b"[1,2]"),
            response(4, 1, "acme", 7, d("2024-01-13"), 200, b'{"day_entries":[{"id":3,"hours":2}]'),
        ],
    )
    rows = {r.entry_id: r for r in jobs.day_entries(spark, folder).collect()}
    assert set(rows) == {1, 2}
    a, b = rows[1], rows[2]
    assert (a.project_id, a.task_id, a.hours, a.notes, a.spent_at, a.is_running) == (10, 20, 1.5, "", d("2024-01-10"), False)
    assert str(a.created_at) == "2024-01-12 08:00:00"
    assert (b.project_id, b.task_id, b.hours, b.notes, b.is_running, b.created_at) == (None, 21, None, None, True, None)
    per_day = {r.work_date: (r.n_entries, r.total_hours, r.n_running) for r in reports.hours_by_user_day(spark, folder).collect()}
    assert per_day == {d("2024-01-10"): (4, 1.5, 1), d("2024-01-11"): (0, 0.0, 0)}


def test_only_whole_iso_text_is_a_date_or_time(spark, tables):
    # made-up entries whose texts Spark would complete with today's date or cut short
    texts = ["12:30", "2024-02-06 late", "2024", "2024-02", "2024-02-30", "2024-02-06T10:00:00.5+02:00", "2024-02-06", "T10:00"]
    entries = [dict(E1, id=i, spent_at=t, created_at=t) for i, t in enumerate(texts)]
    folder = tables(fetch_runs=[run(1, "acme", d("2024-01-15"), 60)], day_responses=[response(1, 1, "acme", 7, d("2024-01-10"), 200, body(entries))])
    rows = {texts[r.entry_id]: r for r in jobs.day_entries(spark, folder).collect()}
    assert {t: str(r.spent_at) for t, r in rows.items() if r.spent_at} == {"2024-02-06": "2024-02-06"}
    assert {t: str(r.created_at) for t, r in rows.items() if r.created_at} == {"2024-02-06T10:00:00.5+02:00": "2024-02-06 08:00:00.500000"}


def test_top_projects_ties_go_to_smaller_id(spark, tables):
    entries = [dict(E1, id=i, project_id=p, hours=h) for i, (p, h) in enumerate([(5, 2.0), (4, 2.0), (3, 1.0), (2, 1.0), (1, 0.5), (6, 0.1), (7, None)])]
    folder = tables(fetch_runs=[run(1, "acme", d("2024-01-15"), 60)], day_responses=[response(1, 1, "acme", 7, d("2024-01-10"), 200, body(entries))])
    got = [(r.rank, r.project_id) for r in reports.top_projects_by_hours(spark, folder).orderBy("rank").collect()]
    assert got == [(1, 4), (2, 5), (3, 2), (4, 3), (5, 1)]


def test_creation_lag_shares(spark, tables):
    entries = [dict(E1, id=1), dict(E1, id=2, created_at="2024-01-10T23:59:59Z"), dict(E1, id=3, created_at="2024-01-09T10:00:00Z")]
    folder = tables(fetch_runs=[run(1, "acme", d("2024-01-15"), 60)], day_responses=[response(1, 1, "acme", 7, d("2024-01-10"), 200, body(entries))])
    got = {r.lag_days: (r.n_entries, round(r.cum_share, 4)) for r in reports.entry_creation_lag(spark, folder).collect()}
    assert got == {-1: (1, 0.3333), 0: (1, 0.6667), 2: (1, 1.0)}
