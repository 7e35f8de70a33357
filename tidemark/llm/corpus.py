"""Reading corpus tables and writing intermediate tables for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_work_dir
from tidemark.sinks.tables import write_table

#: Texts handled together inside a task; bounds the arrays built for them.
CHUNK_BYTES = 1 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the cluster's shared folder and read back.

    Cuts the lineage, so nothing upstream runs again when an executor is lost.
    """
    return write_table(df, new_work_dir(df.sparkSession, name))


def texts_as_bytes(docs: DataFrame) -> DataFrame:
    """doc_id and the text's UTF-8 bytes; a null text is empty."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data"),
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def chunks(batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES) -> Iterator[list[tuple]]:
    """Rows of (id, bytes, ...) batches in lists of about ``size`` bytes of text."""
    for batch in batches:
        rows, total = [], 0
        for row in zip(*(c if not isinstance(c, pa.Array) else _values(c) for c in batch.columns)):
            rows.append(row)
            total += len(row[1])
            if total >= size:
                yield rows
                rows, total = [], 0
        if rows:
            yield rows


def _values(column: pa.Array) -> Iterator:
    """Python values one by one, so a batch of long texts isn't copied at once."""
    return (v.as_py() for v in column)


def map_chunks(
    df: DataFrame, make: Callable[[], Callable[[list[tuple] | None], Iterator[dict]]], schema: str, at_end: bool = False
) -> DataFrame:
    """Apply a function to lists of rows; it yields column dictionaries.

    ``make`` runs once per task and returns the function, so models are built there.
    With ``at_end`` the function is called once more, with None, after the last rows.
    """
    from pyspark.sql.types import StructType
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for rows in chain(chunks(batches), [None] * at_end):
            for columns in apply(rows):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], type=f.type) for f in arrow], schema=arrow
                )

    return df.mapInArrow(run, schema)


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` named in ``kept`` by doc_id and text_key, each once.

    ``kept`` has a third column, repeated, for rows that stand in ``docs``
    several times with the same doc_id and text; only those are deduplicated.
    """
    names = kept.select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key"), "repeated")

    def chosen(repeated: bool) -> DataFrame:
        same = docs["doc_id"].eqNullSafe(names["kept_id"]) & text_key(docs["text"]).eqNullSafe(names["kept_key"])
        return docs.join(names.where(names["repeated"] == repeated), same, "left_semi")

    if names.where("repeated").isEmpty():
        return chosen(False)
    return chosen(False).unionByName(chosen(True).dropDuplicates(["doc_id", "text"]))


def text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))
