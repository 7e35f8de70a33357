"""The response log: a folder of Parquet files that fetches append to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.responses import LOG_COLS
from tidemark.sources.tables import DAY_RESPONSES


def next_response_id(log: DataFrame) -> int:
    """The first id above all of the log's."""
    return (log.agg(F.max("response_id")).first()[0] or 0) + 1


def append_answers(answers: DataFrame, log_path: str, first_id: int = 1) -> DataFrame:
    """Write fetched answers once to the log at ``log_path`` and return them as stored.

    They are numbered from ``first_id``, which must lie above the ids already there.
    """
    numbered = answers.withColumn("response_id", F.lit(first_id) + F.monotonically_increasing_id())
    numbered.select(*LOG_COLS).write.mode("append").parquet(log_path)
    return answers.sparkSession.read.schema(DAY_RESPONSES).parquet(log_path).where(F.col("response_id") >= first_id)
