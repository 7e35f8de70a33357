"""The archive of day documents: additions, repeats and restoring."""

import pytest
from pyspark.sql import functions as F

from rows import d, response
from tidemark.sinks import archive as A
from tidemark.sinks.archive import BodyArchive
from tidemark.sources.tables import DAY_RESPONSES

DAY = d("2024-01-10")
FIRST = [
    response(1, 1, "acme", 7, DAY, body=b"same"),
    response(1, 1, "acme", 7, DAY, body=b"same"),
    response(2, 1, "acme", 8, DAY, body=b""),
    response(3, 1, "acme", 9, DAY, body=None),
    response(4, 1, "acme", 9, DAY, status=500, body=b"error"),
]
SECOND = [response(5, 2, "zeta", 7, DAY, body=b"same"), response(6, 2, "acme", 8, DAY, body=b"\xff\x00 not text"), FIRST[0]]
WHOLE = [(1, b"same", 4, 2), (2, b"", 0, 1), (6, b"\xff\x00 not text", 11, 1)]


def contents(archive):
    return sorted((r.first_response_id, bytes(r.body), r.n_bytes, r.n_responses) for r in archive.contents().collect())


def test_later_runs_store_only_new_bodies(spark, tmp_path):
    first, second = (spark.createDataFrame(rows, DAY_RESPONSES) for rows in (FIRST, SECOND))
    both = first.unionByName(second)
    for name, steps in {"a": (first, second, first), "b": (second, first), "c": (both, both)}.items():
        archive = BodyArchive(spark, str(tmp_path / name))
        for step in steps:
            archive.add(step)
        assert contents(archive) == WHOLE
        assert archive.bodies.count() == 3 and archive.references.count() == 4
        assert {r.response_id: bytes(r.body) for r in archive.restore().collect()} == {1: b"same", 2: b"", 5: b"same", 6: b"\xff\x00 not text"}
        assert archive.differences(both).isEmpty()


def test_a_stop_between_bodies_and_references_is_made_good(spark, tmp_path):
    first = spark.createDataFrame(FIRST, DAY_RESPONSES)
    archive = BodyArchive(spark, str(tmp_path / "whole"))
    archive.add(first)
    stopped = BodyArchive(spark, str(tmp_path / "stopped"))
    archive.bodies.write.parquet(f"{stopped.path}/bodies")
    stopped.add(first)
    assert contents(stopped) == contents(archive) and stopped.bodies.count() == 2


def test_lost_and_altered_bodies_are_found(spark, tmp_path):
    log = spark.createDataFrame(FIRST, DAY_RESPONSES)
    archive = BodyArchive(spark, str(tmp_path / "whole"))
    archive.add(log)
    damaged = BodyArchive(spark, str(tmp_path / "damaged"))
    archive.references.write.parquet(f"{damaged.path}/references")
    bodies = archive.bodies.where("n_bytes > 0").withColumn("body", F.encode(F.lit("sAme"), "utf-8"))
    bodies.write.parquet(f"{damaged.path}/bodies")
    assert sorted(r.response_id for r in damaged.differences(log).collect()) == [1, 2]


@pytest.mark.parametrize("most_bits, most_kept", [(A.MOST_BITS, 7_000), (A.BITMAP, 9_000)])
def test_bodies_that_nobody_needs_are_left_out_where_they_are_read(spark, monkeypatch, most_bits, most_kept):
    monkeypatch.setattr(A, "MOST_BITS", most_bits)
    rows = spark.range(-20_000, 20_000).withColumnRenamed("id", "response_id")
    ids = rows.where("response_id % 10 = 0")
    kept = A.likely_among(rows, ids, "response_id")
    assert ids.join(kept, "response_id", "left_anti").isEmpty()
    assert 4_000 <= kept.count() < most_kept
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
