"""Builders of small table rows for tests.  All names, ids and bodies are made up."""

import datetime as dt

T0 = dt.datetime(2024, 1, 1, 3, 0, 0)


def user(uid, first="Ann", last="Lee", email=None, active=True):
    return (uid, first, last, email, active, False, False, "Ops", 100.0, T0, T0)


def person(pos, account, uid, first="Ann", last="Lee"):
    return (pos, account, user(uid, first, last))


def run(run_id, account, as_of, num_days=7, batch_size=5, finished=True, base_url=None, started=None):
    base_url = base_url or f"https://{account}.tracker.invalid/"
    started = started or dt.datetime.combine(as_of, dt.time(3, 0))
    return (run_id, account, base_url, as_of, num_days, batch_size, started, started + dt.timedelta(hours=1) if finished else None, "host-a")


def response(rid, run_id, account, uid, work_date, status=200, body=b'{"for_day":"x","day_entries":[]}', attempt=1,
             requested=None, received=None):
    requested = requested or T0
    if received is None and status is not None:
        received = requested + dt.timedelta(milliseconds=250)
    return (rid, run_id, account, uid, work_date, f"https://{account}.tracker.invalid/daily/1/2024?slim=1&of_user={uid}",
            attempt, status, body, requested, received)


def doc(doc_id, run_id, account, entity, body, status=200, fetched=None):
    return (doc_id, run_id, account, entity, status, body, fetched or T0)


def d(s):
    return dt.date.fromisoformat(s)
