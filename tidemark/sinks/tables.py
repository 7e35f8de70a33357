"""Writers: side tables, date-partitioned landing with keyed upserts, and publishing.

Partitioned writes use the REBALANCE hint on the partition column: adaptive
execution then groups each date's rows into few files while splitting any
oversized date across tasks, so a busy date neither floods one task nor
leaves thousands of tiny files.

Parquet has no row-level upsert, so a keyed refresh merges the stored rows of
the touched work_date partitions with the new candidates in a staging folder
and then overwrites exactly those partitions (dynamic partition overwrite).
Other partitions are not read or rewritten.  Spark removes a partition before
the new one is in place, so the staged rows stay until all are: after a stop,
the next start finishes the replacement from them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_work_dir, shared_dir, unique_table_name


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from storage."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for."""
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system and path objects for ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


class Replacements:
    """Replaces parts of a table so that a stop midway loses nothing.

    The new rows are first written below ``folder``.  Once complete they are the
    record of what is to be done: ``apply`` puts them into the table and may be
    repeated.  ``finish``, called before a table is used, applies what an earlier
    run left.  A table has one writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, schema, partition_col: str, apply: Callable[[DataFrame], None]):
        self.spark, self.folder, self.schema, self.partition_col, self.apply = spark, folder, schema, partition_col, apply

    def replace(self, rows: DataFrame) -> None:
        own = f"{self.folder}/{uuid.uuid4().hex}"
        rows.hint("rebalance", self.partition_col).write.partitionBy(self.partition_col).parquet(own)
        self.apply(self._staged(own, rows.columns))
        fs, path = _file_system(self.spark, own)
        fs.delete(path, True)

    def finish(self) -> None:
        fs, root = _file_system(self.spark, self.folder)
        for found in fs.listStatus(root) if fs.exists(root) else []:
            left = found.getPath().toString()
            if path_exists(self.spark, f"{left}/_SUCCESS") and not path_exists(self.spark, f"{left}/_APPLIED"):
                self.apply(self._staged(left))
                fs.create(_file_system(self.spark, f"{left}/_APPLIED")[1]).close()

    def _staged(self, folder: str, columns: list[str] | None = None) -> DataFrame:
        rows = self.spark.read.schema(self.schema).parquet(folder)
        return rows.select(*columns) if columns else rows


class VersionedTable:
    """A table that is replaced as a whole, version by version.

    Every replacement goes to a folder of its own, and readers take the newest
    one that was written to the end.  A write that fails midway therefore
    leaves the previous content readable.  A replacement numbered like a
    stored one (a replayed micro-batch) starts from the version before it.
    Versions that this object wrote and has replaced twice are removed.
    """

    def __init__(self, spark: SparkSession, path: str, schema):
        self.spark, self.path, self.schema = spark, path, schema
        self._own: list[str] = []

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), root, jvm.org.apache.hadoop.fs.Path

    def _versions(self) -> list[str]:
        fs, root, path = self._fs()
        if not fs.exists(root):
            return []
        names = sorted(f.getPath().getName() for f in fs.listStatus(root))
        return [n for n in names if n.startswith("v") and fs.exists(path(f"{self.path}/{n}/_SUCCESS"))]

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest complete version, or the newest below number ``before``; None without one."""
        found = [n for n in self._versions() if before is None or int(n[1:].split("-")[0]) < before]
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{found[-1]}") if found else None

    def replace(self, rows: DataFrame, number: int | None = None) -> None:
        if number is None:
            last = self._versions()
            number = int(last[-1][1:].split("-")[0]) + 1 if last else 0
        target = f"{self.path}/v{number:012d}-{time.time_ns():020d}"
        rows.write.parquet(target)
        self._own.append(target)
        fs, _, path = self._fs()
        while len(self._own) > 2:
            fs.delete(path(self._own.pop(0)), True)


class LandedTable:
    """The current document per (account, user_id, work_date), partitioned by work_date.

    Rows carry the winner's ordering fields (as_of, run_id, attempt,
    response_id), so a later merge can decide between stored and new rows
    without consulting the runs again.
    """

    KEY = ("account", "user_id", "work_date")
    COLS = ("account", "user_id", "work_date", "run_id", "attempt", "response_id", "as_of", "body")
    SCHEMA = (
        "account string, user_id bigint, work_date date, run_id bigint, attempt int, response_id bigint, as_of date, body binary"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.replacements = Replacements(
            spark, f"{path}-replacing", self.SCHEMA, "work_date", lambda rows: overwrite_partitions(rows, path, "work_date")
        )
        self.replacements.finish()

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self.path).select(*self.COLS)

    def upsert(self, new_winners: DataFrame, merge) -> None:
        """Merge new winners into the touched date partitions with ``merge`` (a function
        from the union of stored and new rows to one row per key)."""
        new_rows = new_winners.select(*self.COLS)
        if not self.exists():
            new_rows.hint("rebalance", "work_date").write.mode("overwrite").partitionBy("work_date").parquet(self.path)
            return
        touched = new_rows.select("work_date").distinct()
        stored = self.read().join(touched, "work_date", "left_semi")
        self.replacements.replace(merge(stored.unionByName(new_rows)).select(*self.COLS))


def publish_table(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Replace what SQL users see under ``name`` with ``df`` and return it from the catalog.

    The rows go to a new table below the shared folder; only when it is
    complete does the view ``name`` switch to it, so a failed publish leaves
    the previous content in place.
    """
    spark = df.sparkSession
    version = unique_table_name(f"{name}_version")
    df.write.option("path", location or new_work_dir(spark, version)).saveAsTable(version)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {version}")
    return spark.table(name)


class DatedTable:
    """A managed catalog table partitioned by work_date, of which whole dates are replaced (see Replacements).

    ``DDL`` names the columns; work_date comes last.
    """

    DDL: str

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({self.DDL}) USING parquet PARTITIONED BY (work_date)")
        self.replacements = Replacements(spark, f"{shared_dir(spark)}/tidemark/replacing-{name}", self.DDL, "work_date", self._insert)
        self.replacements.finish()

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def _insert(self, rows: DataFrame) -> None:
        key = "spark.sql.sources.partitionOverwriteMode"
        previous = self.spark.conf.get(key, None)
        self.spark.conf.set(key, "dynamic")
        try:
            rows.select(*self.read().columns).write.insertInto(self.name, overwrite=True)
        finally:
            self.spark.conf.set(key, previous or "static")


class CatalogLandedTable(DatedTable):
    """The landed table as a catalog table.

    Retention rewrites only the dates that lose rows and drops, through the
    catalog, the dates that lose all of them, so expiring old days never
    rewrites the rest of the table.
    """

    KEY = ("account", "user_id", "work_date")
    DDL = (
        "account STRING, user_id BIGINT, run_id BIGINT, attempt INT, response_id BIGINT, as_of DATE, body BINARY, "
        "work_date DATE"
    )

    def upsert(self, new_winners: DataFrame, merge) -> None:
        touched = new_winners.select("work_date").distinct()
        stored = self.read().join(touched, "work_date", "left_semi")
        self.replacements.replace(merge(stored.unionByName(new_winners.select(*stored.columns))))

    def trim(self, cutoffs: DataFrame) -> None:
        """Drop rows older than their account's cutoff date (``cutoffs``: account, cutoff).

        Rows of accounts without a cutoff are dropped as well.
        """
        rows = self.read().join(cutoffs, "account", "left")
        expired = F.col("cutoff").isNull() | (F.col("work_date") < F.col("cutoff"))
        per_date = rows.groupBy("work_date").agg(
            F.count_if(expired).alias("n_expired"), F.count_if(~expired).alias("n_kept")
        )
        affected = per_date.where(F.col("n_expired") > 0)
        partial = affected.where(F.col("n_kept") > 0).select("work_date")
        kept = rows.where(~expired).join(partial, "work_date", "left_semi").drop("cutoff")
        self.replacements.replace(kept)
        empty = [r.work_date for r in affected.where(F.col("n_kept") == 0).select("work_date").collect()]
        if empty:
            specs = ", ".join(f"PARTITION (work_date = DATE'{d.isoformat()}')" for d in empty)
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {specs}")


class TimesheetTable(DatedTable):
    """The reporting table of time entries, updated date by date.

    SQL users see it under ``view``.  The table below it holds one more row for
    each updated date, without an entry, so that a date that loses all its
    entries can be replaced like any other.
    """

    KEY = ["account", "user_id", "work_date", "entry_pos"]
    DDL = (
        "account STRING, user_id BIGINT, entry_pos INT, entry_id BIGINT, person STRING, project_id BIGINT, project_name STRING, "
        "client_id BIGINT, client_name STRING, task_id BIGINT, task_name STRING, billable BOOLEAN, hours DOUBLE, notes STRING, "
        "work_date DATE"
    )

    def __init__(self, spark: SparkSession, view: str):
        super().__init__(spark, f"{view}_rows")
        self.view = view
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {self.name} WHERE entry_pos IS NOT NULL")

    def entries(self) -> DataFrame:
        return self.spark.table(self.view)

    def load(self, entries: DataFrame) -> None:
        """Put ``entries`` in place of those of the same dates."""
        self.replacements.replace(entries)

    def apply(self, changes: DataFrame) -> None:
        """Carry out stored ``changes``: key, change (insert, update or delete) and new values."""
        dates = changes.select("work_date").distinct()
        kept = self.entries().join(dates, "work_date", "left_semi").join(changes.select(*self.KEY), self.KEY, "left_anti")
        new = changes.where("change <> 'delete'").drop("change")
        self.replacements.replace(kept.unionByName(new).unionByName(dates, allowMissingColumns=True))
