"""Tables whose date partitions were being replaced when the machine stopped."""

import shutil

import pytest
from pyspark.sql import functions as F

from rows import d, response, run
from tidemark.operators import refresh as RF
from tidemark.sinks import tables
from tidemark.streaming import responses as S
from tidemark.sources.tables import DAY_RESPONSES, FETCH_RUNS

RUNS = [run(1, "acme", d("2024-01-15"), 60), run(2, "acme", d("2024-01-22"), 60)]
DAYS = ("2024-01-10", "2024-01-11", "2024-01-12")
FIRST = [response(i, 1, "acme", 7, d(day), body=b"old") for i, day in enumerate(DAYS)]
SECOND = [response(10 + i, 2, "acme", u, d(day), body=b"new") for i, (u, day) in enumerate([(7, DAYS[0]), (8, DAYS[1])])]
FULL = [(7, DAYS[0], b"new"), (7, DAYS[1], b"old"), (7, DAYS[2], b"old"), (8, DAYS[1], b"new")]


def winners(spark, log):
    return RF.keyed_refresh(spark.createDataFrame(log, DAY_RESPONSES), spark.createDataFrame(RUNS, FETCH_RUNS))


def contents(df):
    return sorted((r.user_id, str(r.work_date), bytes(r.body)) for r in df.collect())


def stops_after_removal(df, path, partition_col):
    """What a stop leaves: the old date is gone, and the new one isn't there yet."""
    shutil.rmtree(f"{path}/work_date={DAYS[0]}")
    raise RuntimeError("the machine stops here")


def test_landed_table_is_whole_after_a_stop(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "landed")
    tables.LandedTable(spark, path).upsert(winners(spark, FIRST), RF.winners)
    with monkeypatch.context() as m:
        m.setattr(tables, "overwrite_partitions", stops_after_removal)
        with pytest.raises(RuntimeError, match="stops here"):
            tables.LandedTable(spark, path).upsert(winners(spark, SECOND), RF.winners)
    assert contents(spark.read.parquet(path)) == [(7, DAYS[1], b"old"), (7, DAYS[2], b"old")]
    assert contents(tables.LandedTable(spark, path).read()) == FULL
    # Finished work isn't repeated: a later refresh stays as it is.
    third = [response(20, 2, "acme", 7, d(DAYS[0]), attempt=2, body=b"newest")]
    tables.LandedTable(spark, path).upsert(winners(spark, third), RF.winners)
    assert contents(tables.LandedTable(spark, path).read()) == [(7, DAYS[0], b"newest"), *FULL[1:]]


def test_an_unfinished_record_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "landed")
    table = tables.LandedTable(spark, path)
    table.upsert(winners(spark, FIRST), RF.winners)
    bad = winners(spark, SECOND).withColumn("body", F.raise_error(F.lit("stop")).cast("binary"))
    with pytest.raises(Exception, match="stop"):
        table.upsert(bad, lambda rows: rows)
    assert contents(tables.LandedTable(spark, path).read()) == [(7, day, b"old") for day in DAYS]


def test_catalog_table_is_whole_after_a_stop(spark, monkeypatch):
    name = tables.unique_table_name("landed_after_stop")
    tables.CatalogLandedTable(spark, name).upsert(winners(spark, FIRST), RF.winners)

    def stop(self, rows):
        spark.sql(f"ALTER TABLE {name} DROP PARTITION (work_date = DATE'{DAYS[0]}')")
        raise RuntimeError("the machine stops here")

    with monkeypatch.context() as m:
        m.setattr(tables.CatalogLandedTable, "_insert", stop)
        with pytest.raises(RuntimeError, match="stops here"):
            tables.CatalogLandedTable(spark, name).upsert(winners(spark, SECOND), RF.winners)
    assert contents(tables.CatalogLandedTable(spark, name).read()) == FULL


@pytest.mark.parametrize("kind", ["refresh", "corrections"])
def test_streams_resume_after_a_stop_without_loss(spark, tmp_path, monkeypatch, kind):
    runs = spark.createDataFrame(RUNS, FETCH_RUNS)
    source, result, checkpoint = (str(tmp_path / n) for n in ("log", "result", "checkpoint"))

    def step():
        stream = S.response_stream(spark, source)
        if kind == "refresh":
            S.incremental_refresh(stream, runs, result, checkpoint)
        else:
            S.running_corrections(stream, runs, result, checkpoint, str(tmp_path / "staging"))

    # Each day changes twice; the machine stops while the second change replaces the first.
    logs = [FIRST, [response(10 + i, 2, "acme", 7, d(day), body=b"new") for i, day in enumerate(DAYS)],
            [response(20, 2, "acme", 7, d(DAYS[0]), attempt=2, body=b"newest")]]
    for i, log in enumerate(logs):
        spark.createDataFrame(log, DAY_RESPONSES).coalesce(1).write.mode("append").parquet(source)
        if i == 2:
            with monkeypatch.context() as m:
                for module in (tables, S):
                    m.setattr(module, "overwrite_partitions", stops_after_removal)
                with pytest.raises(Exception, match="stops here"):
                    step()
        step()
    found = spark.read.parquet(result).collect()
    if kind == "refresh":
        assert sorted(bytes(r.body) for r in found) == [b"new", b"new", b"newest"]
    else:
        assert sorted((str(r.work_date), r.prev_run_id) for r in found) == [(DAYS[0], 1), (DAYS[0], 2), (DAYS[1], 1), (DAYS[2], 1)]
