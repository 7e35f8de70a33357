"""Streams read whole logs, and replaced tables survive failed writes."""

import pytest
from pyspark.sql import functions as F

from rows import d, response, run
from tidemark.operators import audit as A
from tidemark.plans import jobs, streams
from tidemark.sinks.tables import VersionedTable, publish_table
from tidemark.sources.tables import DAY_RESPONSES, SNAPSHOT_DOCS

STREAMS = [
    streams.streaming_response_dedup,
    streams.incremental_refresh_stream,
    streams.streaming_run_audit,
    streams.streaming_coverage_by_date,
    streams.streaming_late_corrections,
]


def _log():
    return [
        response(1, 1, "acme", 7, d("2024-01-10"), 200, b"v1"),
        response(2, 1, "acme", 7, d("2024-01-11"), 500, b"x"),
        response(3, 2, "acme", 7, d("2024-01-10"), 200, b"v2"),
        response(4, 2, "acme", 8, d("2024-01-11"), 200, b"w2"),
    ]


RUNS = [run(1, "acme", d("2024-01-15"), 60), run(2, "acme", d("2024-01-22"), 60)]


@pytest.mark.parametrize("stream", STREAMS, ids=lambda f: f.__name__)
def test_stream_reads_one_file_and_many_alike(spark, tables, tmp_path, stream):
    folder = tables(fetch_runs=RUNS, day_responses=_log())
    many = sorted(map(str, stream(spark, folder).drop("body").collect()))
    one = tmp_path / "one"
    one.mkdir()
    for path in tmp_path.glob("*.parquet"):
        if path.name != "day_responses.parquet":
            (one / path.name).symlink_to(path)
    spark.createDataFrame(_log(), DAY_RESPONSES).coalesce(1).write.parquet(str(tmp_path / "single"))
    next((tmp_path / "single").glob("part-*.parquet")).rename(one / "day_responses.parquet")
    assert many and sorted(map(str, stream(spark, str(one)).drop("body").collect())) == many


def test_stream_without_a_log_fails(spark, tables, tmp_path):
    folder = tables(fetch_runs=RUNS)
    (tmp_path / "day_responses.parquet").rename(tmp_path / "elsewhere")
    with pytest.raises(FileNotFoundError):
        streams.streaming_run_audit(spark, folder)


def _failing(spark):
    return spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).cast("long").alias("k"))


def test_failed_replacement_keeps_the_last_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), "k long")
    for n in range(4):
        table.replace(spark.range(n + 1).withColumnRenamed("id", "k"), n)
    with pytest.raises(Exception, match="stop"):
        table.replace(_failing(spark), 4)
    again = VersionedTable(spark, str(tmp_path / "t"), "k long")
    assert again.read().count() == 4
    assert again.read(before=3).count() == 3


def test_publishing_replaces_and_survives_failure(spark):
    publish_table(spark.range(5).withColumnRenamed("id", "k"), "published_numbers")
    assert publish_table(spark.range(2).withColumnRenamed("id", "k"), "published_numbers").count() == 2
    with pytest.raises(Exception, match="stop"):
        publish_table(_failing(spark), "published_numbers")
    assert spark.table("published_numbers").count() == 2


def test_older_snapshot_does_not_replace_newer(spark, tmp_path):
    def fetch(doc_id, day):
        return (doc_id, 1, "acme", "tasks", 200, "[]", d(day))

    schema = SNAPSHOT_DOCS
    make = lambda *rows: spark.createDataFrame(rows, "doc_id long, run_id long, account string, entity string, status int, body string, fetched_at date").select(
        *(F.col(f.name).cast(f.dataType) for f in schema.fields)
    )
    store = str(tmp_path / "store")
    jobs.store_snapshots(make(fetch(2, "2024-02-01")), store)
    assert [r.doc_id for r in jobs.store_snapshots(make(fetch(1, "2024-01-01")), store).collect()] == [2]
    assert [r.doc_id for r in jobs.store_snapshots(make(fetch(3, "2024-03-01")), store).collect()] == [3]


def test_run_filter_lies_below_the_first_aggregate(spark):
    responses = spark.createDataFrame(_log(), DAY_RESPONSES)
    runs = spark.createDataFrame(RUNS, "run_id long, account string, base_url string, as_of date, num_days int, batch_size int, started_at timestamp, finished_at timestamp, host string")
    users = spark.createDataFrame([("acme", 7)], "account string, user_id long")
    plan = A.planned_flags(responses, runs.where("run_id = 2"), users)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate") < plan.index("LeftSemi", plan.rindex("Aggregate"))
