"""Session helpers: UTC time zone and the shared working folder."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

TIME_ZONE = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """All feed timestamps are UTC; hour and date truncation must use UTC too."""
    if spark.conf.get("spark.sql.session.timeZone", None) != TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", TIME_ZONE)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate tables.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).  Jobs write their side tables and
    staging data below it, never to a machine-local temporary folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


def unique_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


#: Shuffle partitions of streams.  Every micro-batch runs one task for each of them in each
#: stateful step, and they can't change once a checkpoint exists.
STREAM_PARTITIONS = "spark.tidemark.streamPartitions"


@contextmanager
def stream_partitions(spark: SparkSession):
    """Start streams inside with ``STREAM_PARTITIONS``, where it is set; batch jobs keep their own number."""
    key = "spark.sql.shuffle.partitions"
    before, wanted = spark.conf.get(key), spark.conf.get(STREAM_PARTITIONS, None)
    if wanted:
        spark.conf.set(key, wanted)
    try:
        yield
    finally:
        spark.conf.set(key, before)


# Settings for large clusters.  Adaptive execution sizes shuffle partitions
# from runtime statistics, splits skewed join partitions (a tenant holding a
# large share of rows) and only broadcasts sides whose measured size is small.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.shuffle.partitions": "8000",
    STREAM_PARTITIONS: "400",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": TIME_ZONE,
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.speculation": "false",
}


def configure_for_scale(builder):
    """Apply SCALE_CONF to a SparkSession builder; explicit settings of the caller win
    when applied afterwards."""
    for key, value in SCALE_CONF.items():
        builder = builder.config(key, value)
    return builder
