"""Structured Streaming over the response log.

The response log arrives as files.  Each query here reads it with
``readStream``, keeps its progress in a checkpoint below the cluster's
shared folder, and can stop and resume at any point: sinks are either
Spark's exactly-once file sink or ``foreachBatch`` writers whose effect is
idempotent, so a replayed micro-batch changes nothing.

Results never depend on arrival order: conflicts are resolved by the run's
as_of, run_id, attempt and response_id, not by when a row arrived.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import requests as R
from tidemark.operators import refresh as RF
from tidemark.session import stream_partitions
from tidemark.sinks.tables import LandedTable, Replacements, VersionedTable, overwrite_partitions, path_exists, write_table
from tidemark.sources.tables import DAY_RESPONSES

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state off the JVM heap unless a provider is already chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def response_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Stream the response log's Parquet files, in file order.

    ``source`` is a path whose last part may hold wildcards and match files,
    folders of part files, or both.  A source that matches nothing is an error.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    if not found:
        raise FileNotFoundError(f"no response log at {source}")
    reader = spark.readStream.schema(DAY_RESPONSES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def run_to_end(spark: SparkSession, writer, checkpoint: str) -> None:
    """Process everything available now, then stop; a later call resumes from the checkpoint."""
    with stream_partitions(spark):
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise err


def merge_version(table: VersionedTable, updates: DataFrame, key_cols, batch_id: int) -> None:
    """Write the table's next version: the last one with the keys of ``updates`` replaced."""
    keys = list(key_cols)
    stored = table.read(before=batch_id)
    if stored is not None:
        kept = stored.join(updates.select(*keys).distinct(), keys, "left_anti")
        updates = kept.select(*updates.columns).unionByName(updates)
    table.replace(updates, batch_id)


def merge_keyed(spark: SparkSession, path: str, updates: DataFrame, key_cols, partition_col: str) -> None:
    """Replace the rows of the keys present in ``updates`` in the table at ``path``.

    Only the partitions of ``partition_col`` (one of the key columns) that the
    updates touch are read and rewritten, so a micro-batch costs what it
    touches.  After a stop midway, ``keyed_replacements(...).finish()`` completes the table.
    """
    keys = list(key_cols)
    if not path_exists(spark, path):
        updates.hint("rebalance", partition_col).write.partitionBy(partition_col).mode("overwrite").parquet(path)
        return
    stored = spark.read.schema(updates.schema).parquet(path)
    stored = stored.join(updates.select(partition_col).distinct(), partition_col, "left_semi")
    merged = stored.join(updates.select(*keys).distinct(), keys, "left_anti").unionByName(updates.select(*stored.columns))
    keyed_replacements(spark, path, updates.schema, partition_col).replace(merged)


def keyed_replacements(spark: SparkSession, path: str, schema, partition_col: str) -> Replacements:
    return Replacements(spark, f"{path}-replacing", schema, partition_col, lambda rows: overwrite_partitions(rows, path, partition_col))


# Landed table -----------------------------------------------------------------


def incremental_refresh(stream: DataFrame, runs: DataFrame, landed_path: str, checkpoint: str) -> None:
    """Upsert each micro-batch's in-window successes into the landed table.

    The merge keeps the latest candidate per key by (as_of, run_id, attempt,
    response_id), so late rows of older runs never replace newer bodies and
    replays are harmless.
    """
    table = LandedTable(stream.sparkSession, landed_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(RF.keyed_refresh(batch, runs), RF.winners)

    run_to_end(stream.sparkSession, stream.writeStream.foreachBatch(upsert), checkpoint)


# Response log deduplication -----------------------------------------------------


def dedup_to_log(stream: DataFrame, log_path: str, checkpoint: str) -> None:
    """Append every distinct response exactly once to the log.

    The set of seen response ids lives in the state store without a time
    bound, because copies may arrive arbitrarily far apart; the file sink
    commits each batch once, so a restart never writes a response twice.
    """
    prefer_rocksdb_state(stream.sparkSession)
    deduped = stream.dropDuplicates(["response_id"])
    run_to_end(stream.sparkSession, deduped.writeStream.format("parquet").option("path", log_path).outputMode("append"), checkpoint)


# Running counts ----------------------------------------------------------------


def running_audit(stream: DataFrame, table: VersionedTable, checkpoint: str) -> None:
    """Per (run, attempt) outcome counts over distinct responses, kept current."""
    prefer_rocksdb_state(stream.sparkSession)
    counts = (
        stream.dropDuplicates(["response_id"])
        .groupBy("run_id", "attempt")
        .agg(
            F.count(F.lit(1)).alias("n_delivered"),
            F.count_if(R.is_ok(F.col("status"))).alias("n_ok"),
            F.count_if(F.col("status").isNotNull() & ~R.is_ok(F.col("status"))).alias("n_http_error"),
            F.count_if(F.col("status").isNull()).alias("n_no_response"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_version(table, batch, ["run_id", "attempt"], batch_id)

    run_to_end(stream.sparkSession, counts.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def running_coverage(stream: DataFrame, runs: DataFrame, table: VersionedTable, checkpoint: str) -> None:
    """Per (account, work_date) distinct users with an in-window 200 answer.

    The result has one row per tenant and date, so it is kept as one small
    table and merged whole; the per-user state lives in the state store.
    """
    prefer_rocksdb_state(stream.sparkSession)
    ok = RF.candidates(stream, runs).select("account", "work_date", "user_id")
    counts = (
        ok.dropDuplicates(["account", "work_date", "user_id"])
        .groupBy("account", "work_date")
        .agg(F.count(F.lit(1)).alias("n_users_ok"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_version(table, batch, ["account", "work_date"], batch_id)

    run_to_end(stream.sparkSession, counts.writeStream.outputMode("update").foreachBatch(write), checkpoint)


# Change events -------------------------------------------------------------------

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("work_date", T.DateType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("prev_run_id", T.LongType()),
    ]
)
CHANGE_COLS = [f.name for f in CHANGE_SCHEMA.fields]


def change_points(history: DataFrame) -> DataFrame:
    """Successes whose body differs from the one before of the same user and date."""
    w = Window.partitionBy(*RF.LANDED_KEY).orderBy(*RF.ORDER)
    marked = history.withColumns({"prev_run_id": F.lag("run_id").over(w), "prev_digest": F.lag("digest").over(w)})
    changed = F.col("prev_run_id").isNotNull() & ~F.col("digest").eqNullSafe(F.col("prev_digest"))
    return marked.where(changed).select(*CHANGE_COLS)


def running_corrections(stream: DataFrame, runs: DataFrame, result_path: str, checkpoint: str, staging_root: str) -> None:
    """Maintain, per user-day key, the change points between successive distinct bodies.

    Digests of all successes are kept by date beside the result.  Every batch
    adds its own and works out the keys it touches from their whole history, so
    out-of-order arrivals correct earlier output and replays change nothing.  A
    key whose changes disappear gets a marker row with a null run_id.
    """
    spark = stream.sparkSession
    key = list(RF.LANDED_KEY)
    history_path = f"{result_path}-history"
    staging = f"{staging_root}/{uuid.uuid4().hex}"  # its folders are used again by every batch
    cands = RF.candidates(stream, runs).select(*key, *RF.ORDER, F.sha2(F.col("body"), 256).alias("digest"))
    keyed_replacements(spark, history_path, cands.schema, "work_date").finish()
    keyed_replacements(spark, result_path, CHANGE_SCHEMA, "work_date").finish()

    def write(batch: DataFrame, batch_id: int) -> None:
        new = write_table(batch.distinct(), f"{staging}/new")
        merge_keyed(spark, history_path, new, [*key, "response_id"], "work_date")
        touched = new.select(*key).distinct()
        history = spark.read.schema(new.schema).parquet(history_path).join(touched, key, "left_semi")
        changes = change_points(history)
        if path_exists(spark, result_path):
            listed = spark.read.schema(CHANGE_SCHEMA).parquet(result_path).select(*key).distinct().join(touched, key, "left_semi")
            gone = listed.join(changes.select(*key), key, "left_anti")
            changes = changes.unionByName(gone, allowMissingColumns=True)
        merge_keyed(spark, result_path, write_table(changes, f"{staging}/changes"), key, "work_date")

    run_to_end(spark, cands.writeStream.foreachBatch(write), checkpoint)
