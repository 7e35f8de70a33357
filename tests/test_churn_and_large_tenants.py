"""Entry edits between document versions, large tenants, storage used again, and stream partitions."""

import json
from pathlib import Path

from pyspark.sql import functions as F

from rows import d, person, response, run
from tidemark.operators import grid as G
from tidemark.operators import refresh as RF
from tidemark.operators import roster as RO
from tidemark.plans import reports, streams
from tidemark.session import STREAM_PARTITIONS, shared_dir
from tidemark.sinks.tables import LandedTable
from tidemark.sources.tables import DAY_RESPONSES, FETCH_RUNS, PEOPLE


def body(*entries):
    return json.dumps({"day_entries": [{"id": i, "hours": h, "project_id": p} for i, h, p in entries]}).encode()


def test_unreadable_bodies_remove_no_entries(spark, tables):
    # Made-up bodies: one is an HTML page, one is cut off.
    bodies = [
        body((1, 2, 5), (2, 1, 5)), b"<html>login</html>", body((1, 2, 5), (2, 1, 5))[:-9], body((1, 2, 5), (2, 1, 5)),
        body((1, 3, 5), (3, 1, 5), (3, 4, 5), (None, 1, 1)), body(), body((3, 4, 5)),
    ]
    weeks = ["2024-01-15", "2024-01-16", "2024-01-17", "2024-01-18", "2024-01-22", "2024-01-29", "2024-02-05"]
    folder = tables(
        fetch_runs=[run(i, "acme", d(w), 60) for i, w in enumerate(weeks)],
        day_responses=[response(i, i, "acme", 7, d("2024-01-10"), 200, b) for i, b in enumerate(bodies)] * 2,
    )
    got = {(r.week_start, r.n_corrections, r.n_added, r.n_removed, r.n_edited) for r in reports.entry_edit_churn(spark, folder).collect()}
    assert got == {(d("2024-01-22"), 1, 1, 1, 1), (d("2024-01-29"), 1, 0, 2, 0), (d("2024-02-05"), 1, 1, 0, 0)}


def test_large_tenant_is_spread_over_tasks(spark):
    people = spark.createDataFrame([person(i, "acme", i) for i in range(2_000)], PEOPLE)
    runs = spark.createDataFrame([run(1, "acme", d("2024-01-30"), 60)], FETCH_RUNS)
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        grid = G.user_day_grid(runs, RO.valid_users(people))
        counts = [r["count"] for r in grid.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(key, before)
    assert sum(counts) == 120_000 and max(counts) < 60_000


def test_repeated_upserts_use_their_staging_folder_again(spark, tmp_path):
    table = LandedTable(spark, str(tmp_path / "landed"))
    runs = spark.createDataFrame([run(1, "acme", d("2024-01-22"), 60)], FETCH_RUNS)
    work = Path(shared_dir(spark).removeprefix("file:")) / "tidemark"
    seen = []
    for n in range(1, 4):
        rows = spark.createDataFrame([response(n, 1, "acme", 7, d("2024-01-10"), 200, b"v%d" % n)], DAY_RESPONSES)
        table.upsert(RF.keyed_refresh(rows, runs), RF.winners)
        seen.append(set(work.iterdir()) if work.exists() else set())
    assert seen[1] and seen[1] == seen[2]
    assert [bytes(r.body) for r in table.read().collect()] == [b"v3"]


def test_streams_have_their_own_number_of_partitions(spark, tables, tmp_path):
    folder = tables(fetch_runs=[run(1, "acme", d("2024-01-15"), 60)], day_responses=[response(1, 1, "acme", 7, d("2024-01-10"))])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(STREAM_PARTITIONS, "3")
    try:
        streams.streaming_response_dedup(spark, folder, str(tmp_path / "work"))
    finally:
        spark.conf.unset(STREAM_PARTITIONS)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    offsets = (tmp_path / "work" / "checkpoint" / "offsets" / "0").read_text()
    assert '"spark.sql.shuffle.partitions":"3"' in offsets
