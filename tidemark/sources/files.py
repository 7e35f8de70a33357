"""Readers for files as the service delivers them: roster and catalog JSON documents.

A roster arrives as one JSON array of ``{"user": {...}}`` elements, and a
catalog as one JSON array of wrapped records.  Elements keep their order, which
roster positions depend on.  Arrays too large for one task can be read by several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import json as J
from tidemark.sources.arrays import read_json_array
from tidemark.sources.tables import USER_STRUCT

ROSTER_ELEMENT = T.ArrayType(T.StructType([T.StructField("user", USER_STRUCT)]))


def read_roster_json(spark: SparkSession, path: str, account: str, large: bool = False) -> DataFrame:
    """Roster elements of one JSON array file, in order, with nothing filtered out.

    Returns the people table's columns: roster_pos, account, user.  One task reads
    the file, unless ``large`` deals it out to several: that costs more work in
    all, but no task holds the whole roster, and a file that isn't one whole array
    stops the job.
    """
    if large:
        elements = read_json_array(spark, path).select(
            F.col("pos").alias("roster_pos"), F.from_json("element", ROSTER_ELEMENT.elementType).alias("el")
        )
    else:
        whole = spark.read.text(path, wholetext=True)
        elements = whole.select(F.posexplode(F.from_json("value", ROSTER_ELEMENT)).alias("roster_pos", "el"))
    return elements.select(
        F.col("roster_pos").cast("long").alias("roster_pos"), F.lit(account).alias("account"), F.col("el.user").alias("user")
    )


def read_roster_json_lines(spark: SparkSession, path: str, account: str, position_col: str = "roster_pos") -> DataFrame:
    """Roster elements stored one per line, each carrying its own position column."""
    schema = T.StructType([T.StructField(position_col, T.LongType()), T.StructField("user", USER_STRUCT)])
    return spark.read.schema(schema).json(path).select(
        F.col(position_col).alias("roster_pos"), F.lit(account).alias("account"), "user"
    )


def read_catalog_files(spark: SparkSession, path: str, account: str, entity: str) -> DataFrame:
    """Stored catalog documents as rows shaped like snapshot_docs.

    A stored file was written only after passing its gates, so it counts as a
    status-200 fetch; fetched_at is the file's modification time.
    """
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        F.xxhash64("path").alias("doc_id"),
        F.lit(None).cast("long").alias("run_id"),
        F.lit(account).alias("account"),
        F.lit(entity).alias("entity"),
        F.lit(200).alias("status"),
        F.col("content").cast("string").alias("body"),
        F.col("modificationTime").alias("fetched_at"),
    )


def read_catalog_elements(spark: SparkSession, path: str, account: str, entity: str) -> DataFrame:
    """The records of stored catalog documents, one row each, for documents too large for one task.

    Columns are those of ``operators.catalog.elements``; see read_catalog_files for their values.
    """
    files = spark.read.format("binaryFile").load(path).select("path", F.col("modificationTime").alias("fetched_at"))
    return read_json_array(spark, path).join(files, "path").select(
        F.xxhash64("path").alias("doc_id"),
        F.lit(None).cast("long").alias("run_id"),
        F.lit(account).alias("account"),
        F.lit(entity).alias("entity"),
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        J.parse_text(F.col("element")).alias("e"),
    )
