"""Explicit schemas and readers for the extract's tables.

Every table is read with its declared schema, so a drifting file fails loudly
instead of being re-inferred, and Catalyst can prune columns and push filters
into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_STRUCT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("is_admin", T.BooleanType()),
        T.StructField("is_contractor", T.BooleanType()),
        T.StructField("department", T.StringType()),
        T.StructField("default_hourly_rate", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# Roster elements as received, one row per element.
PEOPLE = T.StructType(
    [
        T.StructField("roster_pos", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("user", USER_STRUCT),
    ]
)

# One row per extract run of one tenant.
FETCH_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("base_url", T.StringType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("num_days", T.IntegerType()),
        T.StructField("batch_size", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("host", T.StringType()),
    ]
)

# The response log of daily fetches; repeated deliveries share a response_id.
DAY_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("work_date", T.DateType()),
        T.StructField("url", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.BinaryType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Catalog fetches (projects, tasks, clients), one whole document per row.
SNAPSHOT_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# A listing of the legacy landing folders, shaped like Spark's binaryFile source.
ENTRY_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SCHEMAS = {
    "people": PEOPLE,
    "fetch_runs": FETCH_RUNS,
    "day_responses": DAY_RESPONSES,
    "snapshot_docs": SNAPSHOT_DOCS,
    "entry_files": ENTRY_FILES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the extract with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


@dataclass
class Tables:
    """Lazy handles on the extract's tables in one folder."""

    spark: SparkSession
    tables_dir: str
    _cache: dict = field(default_factory=dict)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]

    @property
    def people(self) -> DataFrame:
        return self._get("people")

    @property
    def fetch_runs(self) -> DataFrame:
        return self._get("fetch_runs")

    @property
    def day_responses(self) -> DataFrame:
        return self._get("day_responses")

    @property
    def snapshot_docs(self) -> DataFrame:
        return self._get("snapshot_docs")

    @property
    def entry_files(self) -> DataFrame:
        return self._get("entry_files")
