"""JSON-based reports against plain-Python versions on the sample tables."""

import math
import os

import pytest

import brute
from tidemark.plans import jobs, reports


def folders(root):
    out = [f"{root}/sf0.01"]
    if os.path.isdir(f"{root}/odd"):
        out.append(f"{root}/odd")
    return out


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def expected(rs):
    return sorted((tuple(norm(x) for x in r) for r in rs), key=repr)


CASES = {
    "day_entries": (jobs.day_entries, brute.day_entries),
    "hours_by_user_day": (reports.hours_by_user_day, brute.hours_by_user_day),
    "body_json_gate": (jobs.body_json_gate, brute.body_json_gate),
    "body_size_profile": (reports.body_size_profile, brute.body_size_profile),
    "snapshot_json_gate": (reports.snapshot_json_gate, brute.snapshot_json_gate),
    "dimension_latest_records": (reports.dimension_latest_records, brute.dimension_latest_records),
    "dimension_field_catalog": (reports.dimension_field_catalog, brute.dimension_field_catalog),
    "snapshot_dimensions": (jobs.snapshot_dimensions, brute.snapshot_dimensions),
    "entries_unknown_refs": (reports.entries_unknown_refs, brute.entries_unknown_refs),
    "hours_by_client_month": (reports.hours_by_client_month, brute.hours_by_client_month),
    "hours_by_project_week": (reports.hours_by_project_week, brute.hours_by_project_week),
    "entry_creation_lag": (reports.entry_creation_lag, brute.entry_creation_lag),
    "top_projects_by_hours": (reports.top_projects_by_hours, brute.top_projects_by_hours),
    "legacy_slot_mapping": (reports.legacy_slot_mapping, brute.legacy_slot_mapping),
    "snapshot_freshness": (reports.snapshot_freshness, brute.snapshot_freshness),
    "entry_edit_churn": (reports.entry_edit_churn, brute.entry_edit_churn),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_python(spark, data_root, name):
    job, ref = CASES[name]
    for folder in folders(data_root):
        got = rows(job(spark, folder))
        want = expected(ref(folder))
        assert len(got) == len(want), f"{name} at {folder}: {len(got)} vs {len(want)}"
        extra = [r for r in got if r not in set(want)][:3]
        missing = [r for r in want if r not in set(got)][:3]
        assert not extra and not missing, f"{name} at {folder}: extra {extra} missing {missing}"


def test_dimension_scan_matches_python(spark, data_root):
    for folder in folders(data_root):
        got = rows(reports.dimension_scan(spark, folder).drop("record"))
        assert got == expected(brute.dimension_scan(folder))


def test_account_health_matches_python(spark, data_root):
    for folder in folders(data_root):
        audit = {r.run_id: r.all_ok for r in reports.run_audit(spark, folder).collect()}
        got = rows(reports.account_health(spark, folder))
        assert got == expected(brute.account_health(folder, audit))


def test_record_changes_match_python(spark, data_root):
    for folder in folders(data_root):
        got = rows(reports.snapshot_record_changes(spark, folder))
        assert got == expected(brute.snapshot_record_changes(folder))


def test_dimension_scan_records_round_trip(spark, data_root):
    import json

    for folder in folders(data_root):
        elements = {}
        for r, arr in brute._passing_arrays(folder):
            for pos, e in enumerate(arr):
                elements[(r["doc_id"], pos)] = e
        got = {(r.doc_id, r.pos): json.loads(r.record) for r in reports.dimension_scan(spark, folder).collect()}
        assert set(got) == set(elements)
        assert all(brute._canon(got[k]) == brute._canon(elements[k]) for k in got)
