import glob
import shutil

from pyspark.sql import functions as F

from rows import d, response, run
from tidemark.operators import refresh as RF
from tidemark.sources.tables import DAY_RESPONSES, FETCH_RUNS
from tidemark.streaming import responses as S


def _rows():
    return [
        response(1, 1, "acme", 7, d("2024-01-10"), 200, b"v1"),
        response(2, 1, "acme", 7, d("2024-01-11"), 500, b"x"),
        response(3, 2, "acme", 7, d("2024-01-10"), 200, b"v2"),
        response(3, 2, "acme", 7, d("2024-01-10"), 200, b"v2"),
        response(4, 2, "acme", 7, d("2024-01-11"), 200, b"w2"),
        response(5, 3, "acme", 7, d("2024-01-10"), 200, b"v1"),
        response(6, 3, "acme", 7, d("2024-02-10"), 200, b"outside"),
    ]


def _runs(spark):
    return spark.createDataFrame(
        [run(1, "acme", d("2024-01-15"), 60), run(2, "acme", d("2024-01-22"), 60), run(3, "acme", d("2024-01-29"), 60)], FETCH_RUNS
    )


def _add_file(spark, tmp_path, folder, name, rows):
    """Write rows as one Parquet file named ``name`` directly inside ``folder``."""
    staging = tmp_path / f"staging-{name}"
    spark.createDataFrame(rows, DAY_RESPONSES).coalesce(1).write.parquet(str(staging))
    folder.mkdir(parents=True, exist_ok=True)
    shutil.copy(glob.glob(str(staging / "part-*.parquet"))[0], str(folder / f"{name}.parquet"))


def _landed(spark, path):
    return {(r.work_date, r.run_id, bytes(r.body)) for r in spark.read.parquet(path).collect()}


def test_refresh_stream_equals_batch_in_any_order_and_across_restarts(spark, tmp_path):
    runs = _runs(spark)
    rows = _rows()
    expected = {(r.work_date, r.run_id, bytes(r.body)) for r in RF.keyed_refresh(spark.createDataFrame(rows, DAY_RESPONSES), runs).collect()}
    assert expected == {(d("2024-01-10"), 3, b"v1"), (d("2024-01-11"), 2, b"w2")}
    # newest run first, then the older runs arrive late, with a stop in between
    src = tmp_path / "src"
    _add_file(spark, tmp_path, src, "newest", [r for r in rows if r[1] == 3])
    root = tmp_path / "out"
    stream = S.response_stream(spark, f"{src}/*.parquet")
    S.incremental_refresh(stream, runs, str(root / "landed"), str(root / "ck"))
    for i, rid in enumerate([2, 1]):
        _add_file(spark, tmp_path, src, f"late{i}", [r for r in rows if r[1] == rid])
        stream = S.response_stream(spark, f"{src}/*.parquet")
        S.incremental_refresh(stream, runs, str(root / "landed"), str(root / "ck"))
    assert _landed(spark, str(root / "landed")) == expected


def test_dedup_stream_writes_each_response_once(spark, tmp_path):
    rows = _rows()
    src = tmp_path / "src"
    _add_file(spark, tmp_path, src, "a", rows[:4])
    S.dedup_to_log(S.response_stream(spark, f"{src}/*.parquet"), str(tmp_path / "log"), str(tmp_path / "ck"))
    _add_file(spark, tmp_path, src, "b", rows[2:])
    S.dedup_to_log(S.response_stream(spark, f"{src}/*.parquet"), str(tmp_path / "log"), str(tmp_path / "ck"))
    log = spark.read.parquet(str(tmp_path / "log"))
    assert sorted(r.response_id for r in log.select("response_id").collect()) == [1, 2, 3, 4, 5, 6]


def test_change_events_ignore_arrival_order(spark, tmp_path):
    runs = _runs(spark)
    rows = _rows()
    src = tmp_path / "src"
    _add_file(spark, tmp_path, src, "a", [r for r in rows if r[1] == 3])
    _add_file(spark, tmp_path, src, "b", [r for r in rows if r[1] != 3])
    root = tmp_path / "out"
    S.running_corrections(
        S.response_stream(spark, f"{src}/*.parquet", max_files=1), runs, str(root / "changes"), str(root / "ck"), str(root / "stage")
    )
    got = {(r.work_date, r.run_id, r.prev_run_id) for r in spark.read.parquet(str(root / "changes")).where(F.col("run_id").isNotNull()).collect()}
    # 2024-01-11 has one success only (run 1 failed), so it never changes
    assert got == {(d("2024-01-10"), 2, 1), (d("2024-01-10"), 3, 2)}
