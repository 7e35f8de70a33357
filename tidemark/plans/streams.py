"""Streaming jobs over the extract's response log, each returning its final table.

The log file in the tables folder is read as a stream; fetch_runs is static.
Checkpoints and result tables live in a fresh folder below the cluster's
shared folder unless the caller passes one; calling again with the same
folder resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.responses import LOG_COLS
from tidemark.plans.context import Extract
from tidemark.session import new_work_dir
from tidemark.sinks.tables import VersionedTable, path_exists
from tidemark.sources.tables import DAY_RESPONSES
from tidemark.streaming import responses as S

# The log is one file, or folders of part files.
LOG_FILES = "day_responses*.parquet"
# Bound each micro-batch so a large backlog is applied in steps of known size.
FILES_PER_BATCH = 256


AUDIT_SCHEMA = "run_id bigint, attempt int, n_delivered bigint, n_ok bigint, n_http_error bigint, n_no_response bigint"
COVERAGE_SCHEMA = "account string, work_date date, n_users_ok bigint"
LANDED_SCHEMA = T.StructType(
    [f for f in DAY_RESPONSES.fields if f.name in ("account", "user_id", "work_date", "run_id", "attempt", "response_id", "body")]
    + [T.StructField("as_of", T.DateType())]
)


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stream's result table; empty with its schema when no batch wrote anything."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _latest(table: VersionedTable) -> DataFrame:
    rows = table.read()
    return table.spark.createDataFrame([], table.schema) if rows is None else rows


def _stream(x: Extract, tables_dir: str) -> DataFrame:
    return S.response_stream(x.spark, f"{tables_dir}/{LOG_FILES}", FILES_PER_BATCH)


def incremental_refresh_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    x = Extract(spark, tables_dir)
    root = work_dir or new_work_dir(spark, "refresh-stream")
    S.incremental_refresh(_stream(x, tables_dir), x.runs, f"{root}/landed", f"{root}/checkpoint")
    return _read(spark, f"{root}/landed", LANDED_SCHEMA).select("account", "user_id", "work_date", "run_id", "attempt", "body")


def streaming_response_dedup(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    x = Extract(spark, tables_dir)
    root = work_dir or new_work_dir(spark, "dedup-stream")
    S.dedup_to_log(_stream(x, tables_dir), f"{root}/log", f"{root}/checkpoint")
    return _read(spark, f"{root}/log", DAY_RESPONSES).select(*LOG_COLS)


def streaming_run_audit(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    x = Extract(spark, tables_dir)
    root = work_dir or new_work_dir(spark, "audit-stream")
    table = VersionedTable(spark, f"{root}/audit", AUDIT_SCHEMA)
    S.running_audit(_stream(x, tables_dir), table, f"{root}/checkpoint")
    return _latest(table).select(
        "run_id", "attempt", "n_delivered", "n_ok", "n_http_error", "n_no_response"
    )


def streaming_coverage_by_date(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    x = Extract(spark, tables_dir)
    root = work_dir or new_work_dir(spark, "coverage-stream")
    table = VersionedTable(spark, f"{root}/coverage", COVERAGE_SCHEMA)
    S.running_coverage(_stream(x, tables_dir), x.runs, table, f"{root}/checkpoint")
    return _latest(table).select("account", "work_date", "n_users_ok")


def streaming_late_corrections(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    x = Extract(spark, tables_dir)
    root = work_dir or new_work_dir(spark, "corrections-stream")
    S.running_corrections(_stream(x, tables_dir), x.runs, f"{root}/changes", f"{root}/checkpoint", f"{root}/staging")
    return (
        _read(spark, f"{root}/changes", S.CHANGE_SCHEMA)
        .where(F.col("run_id").isNotNull())
        .select("account", "user_id", "work_date", "run_id", "as_of", "prev_run_id")
    )
