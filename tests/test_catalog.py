import datetime as dt

import pytest

from rows import doc
from tidemark.operators import catalog as C
from tidemark.plans import jobs, reports
from tidemark.sources.tables import SNAPSHOT_DOCS

P1 = '[{"project":{"id":1,"name":"Atlas","active":true,"billable":true,"rate":1.5}},{"project":{"id":2,"name":"Beta","active":false}}]'
P2 = '[{"project":{"rate":1.50,"active":true,"billable":true,"name":"Atlas","id":1}},{"project":{"id":3,"name":"Gamma","active":true}}]'
P3 = '[{"project":{"id":1,"name":"Atlas 2","active":true,"billable":true,"rate":1.5}},{"project":{"id":3,"name":"Gamma","active":true}}]'


def ts(h):
    return dt.datetime(2024, 1, 1, h)


def test_status_gate_stops_a_run_with_any_failure(spark, tables, tmp_path):
    # made-up catalog fetches: run 2 has a 500 with a valid JSON error body
    folder = tables(
        snapshot_docs=[
            doc(1, 1, "acme", "projects", P1, 200, ts(1)),
            doc(2, 1, "acme", "tasks", "[]", 200, ts(1)),
            doc(3, 2, "acme", "projects", '{"error":"boom"}', 500, ts(2)),
            doc(4, 2, "acme", "tasks", "[]", 200, ts(2)),
        ]
    )
    gate = {r.doc_id: (r.passed, r.run_ok) for r in jobs.snapshot_status_gate(spark, folder).collect()}
    assert gate == {1: (True, True), 2: (True, True), 3: (False, False), 4: (True, False)}
    gated = C.snapshot_status_gate(spark.read.parquet(f"{folder}/snapshot_docs.parquet").where("run_id = 2"))
    with pytest.raises(C.GateFailed):
        C.require_gates(gated)


def test_failed_fetch_leaves_stored_snapshot_intact(spark, tmp_path):
    store = str(tmp_path / "store")
    good = spark.createDataFrame([doc(1, 1, "acme", "projects", P1, 200, ts(1))], SNAPSHOT_DOCS)
    jobs.store_snapshots(good, store)
    # made-up failed fetches: HTML login page with 200 and a truncated body
    bad = spark.createDataFrame(
        [doc(2, 2, "acme", "projects", "<!DOCTYPE html><html>login</html>", 200, ts(2)), doc(3, 2, "acme", "projects", '[{"project":', 200, ts(3))],
        SNAPSHOT_DOCS,
    )
    stored = jobs.store_snapshots(bad, store).collect()
    assert [(r.doc_id, r.n_records) for r in stored] == [(1, 2)]


def test_latest_records_and_changes(spark, tables):
    folder = tables(
        snapshot_docs=[
            doc(1, 1, "acme", "projects", P1, 200, ts(1)),
            doc(2, 2, "acme", "projects", P2, 200, ts(2)),
            doc(3, 3, "acme", "projects", "<html>", 200, ts(3)),
            doc(4, 4, "acme", "projects", P3, 200, ts(4)),
        ]
    )
    latest = {r.record_id: (r.name, r.doc_id) for r in reports.dimension_latest_records(spark, folder).collect()}
    assert latest == {1: ("Atlas 2", 4), 3: ("Gamma", 4)}
    changes = {(r.doc_id, r.record_id): (r.change, r.prev_doc_id) for r in reports.snapshot_record_changes(spark, folder).collect()}
    # doc 2 only reorders keys and reformats 1.5 as 1.50 for record 1
    assert changes == {(2, 2): ("removed", 1), (2, 3): ("added", 1), (4, 1): ("changed", 2)}


def test_scan_and_field_catalog(spark, tables):
    folder = tables(snapshot_docs=[doc(1, 1, "acme", "projects", P1, 200, ts(1)), doc(2, 1, "acme", "tasks", '[{"task":{"id":9,"rate":null}}, 5]', 200, ts(1))])
    scan = {(r.doc_id, r.pos): (r.kind, r.record_id) for r in reports.dimension_scan(spark, folder).collect()}
    assert scan == {(1, 0): ("project", 1), (1, 1): ("project", 2), (2, 0): ("task", 9), (2, 1): (None, None)}
    cat = {(r.entity, r.field): (r.n_records, r.n_null, list(r.types)) for r in reports.dimension_field_catalog(spark, folder).collect()}
    assert cat[("projects", "billable")] == (1, 0, ["boolean"])
    assert cat[("projects", "active")] == (2, 0, ["boolean"])
    assert cat[("tasks", "rate")] == (1, 1, [])


def test_json_gate_modes(spark):
    df = spark.createDataFrame([(1, "[]"), (2, '{"a":1,"a":2}')], "id int, body string")
    assert [r.is_valid for r in C.json_gate(df, "body").orderBy("id").collect()] == [True, False]
    assert C.json_gate(df.where("id = 1"), "body", "fail").count() == 1
    with pytest.raises(C.InvalidJson):
        C.json_gate(df, "body", "fail")
