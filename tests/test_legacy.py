import datetime as dt

from rows import d, person, run
from tidemark.plans import jobs, reports

T = dt.datetime(2024, 3, 1)


def listing(paths_bodies):
    return [(p, T, len(b), b) for p, b in paths_bodies]


def test_only_numbered_entry_files_qualify(spark, tables):
    root = "file:/landing/acme/SplitJSON/"
    # made-up landing folder contents
    files = [("0entry.json", b"{}"), ("2entry.json", b"{}"), ("10entry.json", b'{\n"a":1\n}'), ("other.json", b"{}"),
             ("3entry.json.bak", b"{}"), ("userData.json", b"[]"), ("notes.txt", b"x"), ("Entry.json", b"{}")]
    folder = tables(entry_files=listing([(root + n, b) for n, b in files]))
    got = {(r.file_name, r.slot, r.n_bytes) for r in jobs.combine_entry_files(spark, folder).collect()}
    assert got == {("0entry.json", 0, 2), ("2entry.json", 2, 2), ("10entry.json", 10, 9)}


def test_slots_map_back_to_user_and_date(spark, tables):
    root = "file:/landing/acme/SplitJSON/"
    folder = tables(
        people=[person(0, "acme", 7), person(1, "acme", 3)],
        fetch_runs=[run(1, "acme", d("2024-01-30"), 7)],
        entry_files=listing([(root + "8entry.json", b'{"for_day":"2024-01-29"}'), (root + "1entry.json", b'{"for_day":"2024-01-01"}'),
                             (root + "99entry.json", b"<html>"), ("file:/elsewhere/5entry.json", b"{}")]),
    )
    got = {r.slot: (r.user_id, r.work_date, r.body_day, r.matches) for r in reports.legacy_slot_mapping(spark, folder).collect()}
    assert got[8] == (3, d("2024-01-29"), "2024-01-29", True)
    assert got[1] == (7, d("2024-01-29"), "2024-01-01", False)
    assert got[99] == (None, None, None, None)
    other = [r for r in reports.legacy_slot_mapping(spark, folder).collect() if r.slot == 5]
    assert other[0].account is None and other[0].user_id is None


def test_slots_beyond_any_user_fit_no_one(spark, tables):
    folder = tables(
        people=[person(0, "acme", 7)],
        fetch_runs=[run(1, "acme", d("2024-01-30"), 7)],
        entry_files=listing([(f"file:/landing/acme/SplitJSON/{n}entry.json", b"{}") for n in ("999999999999999", "9" * 30)]),
    )
    assert [(r.user_id, r.work_date) for r in reports.legacy_slot_mapping(spark, folder).collect()] == [(None, None)] * 2
