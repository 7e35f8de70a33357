"""One JSON array read by several tasks.

Services deliver a roster or a catalog as one array in one file, which a plain
reader parses in one task.  Here Spark cuts the file into byte ranges as it
would cut lines, but at commas.  A comma ends an element if it lies outside
strings, directly in the outer array.  Whether it does depends on all that came
before, so every range first sums up its quotes and brackets, once for a start
inside a string and once for a start outside; the sums of the ranges, one row
each, then tell every range the state it starts in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import json as J

RANGE = ("path", "range_start")


def _count(text: Column, char: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char), F.lit("")))


def _outside_strings(text: Column) -> Column:
    """What lies outside strings, for text without escapes that starts outside; null without brackets."""
    brackets = text.contains("{") | text.contains("}") | text.contains("[") | text.contains("]")
    return F.when(brackets, F.regexp_replace(text, r'"[^"]*("|$)', ""))


def _nesting(plain: Column) -> Column:
    """Brackets opened less brackets closed."""
    deeper = _count(plain, "[") + _count(plain, "{") - _count(plain, "]") - _count(plain, "}")
    return F.coalesce(deeper, F.lit(0))


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text between commas in file order, with its effect on the state.

    odd: it has an odd number of quotes.  outside, inside: how much deeper the
    nesting is after it, by where its range starts; each sums up the range so far.
    """
    read = spark.read.option("lineSep", ",").text(path)
    pieces = read.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("range_start"),
        F.monotonically_increasing_id().alias("n"),
        F.col("value").alias("piece"),
    )
    # A backslash and what it escapes always lie in one piece: no comma is ever escaped.
    piece, text = F.col("piece"), F.col("_text")
    so_far = Window.partitionBy(*RANGE).orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    # One step per column, so that Spark works out each pattern once per piece.
    quotes = (
        pieces.withColumn("_text", F.when(piece.contains("\\"), F.regexp_replace(piece, r"(?s)\\.", "")).otherwise(piece))
        .withColumns({"_a": _outside_strings(text), "_b": _outside_strings(F.concat(F.lit('"'), text))})
        .withColumns({"_q": _count(text, '"'), "_out": _nesting(F.col("_a")), "_in": _nesting(F.col("_b"))})
        .withColumn("odd", F.sum("_q").over(so_far) % 2 == 1)
    )
    turned = F.col("odd") != (F.col("_q") % 2 == 1)  # a string was open before this piece
    return quotes.select(
        *RANGE,
        "n",
        "piece",
        "odd",
        F.sum(F.when(turned, F.col("_in")).otherwise(F.col("_out"))).over(so_far).alias("outside"),
        F.sum(F.when(turned, F.col("_out")).otherwise(F.col("_in"))).over(so_far).alias("inside"),
    )


def _before(value: Column) -> Column:
    """Sum over a file's earlier ranges."""
    earlier = Window.partitionBy("path").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(earlier), F.lit(0))


def _with_state(pieces: DataFrame) -> DataFrame:
    """Pieces with the nesting after them (depth) and whether a string is open there."""
    last = [F.max_by(c, "n").alias(c) for c in ("odd", "outside", "inside")]
    ranges = pieces.groupBy(*RANGE).agg(*last).withColumn("in_string", _before(F.col("odd").cast("int")) % 2 == 1)
    depth = F.when(F.col("in_string"), F.col("inside")).otherwise(F.col("outside"))
    starts = ranges.withColumn("depth_before", _before(depth)).select(*RANGE, "in_string", "depth_before")
    return pieces.join(starts, list(RANGE)).select(
        *RANGE, "n", "piece", (F.col("depth_before") + depth).alias("depth"), (F.col("in_string") != F.col("odd")).alias("open")
    )


def read_json_array(spark: SparkSession, path: str) -> DataFrame:
    """Every element of the JSON array that a file holds: path, pos (from 0) and element (JSON text).

    Any element is kept: objects, null, numbers, repeated ones.  An empty array
    has no rows.  The job stops if a file isn't one whole, valid array, so a
    roster that was cut off never passes for a shorter one.  The file is read
    once for the state of its ranges, once for the positions and once for the text.
    """
    pieces = _with_state(_pieces(spark, path))
    pieces = pieces.withColumn("ends", (~F.col("open") & (F.col("depth") == 1)).cast("int"))
    ranges = pieces.groupBy(*RANGE).agg(
        F.sum("ends").alias("ends"),
        F.count_if(F.col("depth") < 1).alias("closed"),
        F.max_by(F.struct("depth", "open"), "n").alias("state"),
    )
    file = Window.partitionBy("path")
    starts = ranges.select(
        *RANGE,
        _before(F.col("ends")).alias("first_pos"),
        F.sum("ends").over(file).alias("last_pos"),
        # Only the last piece may close the outer array, and it must.
        (
            (F.sum("closed").over(file) == 1)
            & (F.max_by("state", "range_start").over(file) == F.struct(F.lit(0).cast("long").alias("depth"), F.lit(False).alias("open")))
        ).alias("whole"),
    )
    earlier = Window.partitionBy(*RANGE).orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.withColumn("_local", F.coalesce(F.sum("ends").over(earlier), F.lit(0))).join(starts, list(RANGE))
    parts = F.array_sort(F.collect_list(F.struct("range_start", "n", "piece")))
    elements = placed.groupBy("path", (F.col("first_pos") + F.col("_local")).alias("pos")).agg(
        F.array_join(parts["piece"], ",").alias("text"), F.first("whole").alias("whole"), F.first("last_pos").alias("last_pos")
    )
    first, last = F.col("pos") == 0, F.col("pos") == F.col("last_pos")
    text = F.col("text")
    framed = (~first | text.rlike(r"^\s*\[")) & (~last | text.rlike(r"\]\s*$"))
    text = F.when(first, F.regexp_replace(text, r"^\s*\[", "")).otherwise(text)
    text = F.trim(F.when(last, F.regexp_replace(text, r"\]\s*$", "")).otherwise(text), F.lit(" \t\r\n"))
    empty = first & last & (F.col("element") == "")
    valid = F.col("whole") & F.col("framed") & (empty | J.is_valid_text(F.col("element")))
    error = F.raise_error(F.concat(F.lit("not a whole JSON array: "), F.col("path"))).cast("string")
    return (
        elements.select("path", "pos", "last_pos", "whole", framed.alias("framed"), text.alias("element"))
        .select("path", "pos", F.when(~valid, error).when(~empty, F.col("element")).alias("element"))
        .where(F.col("element").isNotNull())
    )
