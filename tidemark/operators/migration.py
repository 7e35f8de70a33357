"""Moving numbered legacy files into a table keyed by user and date.

A file's number says little, as it may hold an older run's document.  The
document itself names its date and, in its entries, its user; a day without
entries belongs to the user whom the other files of the same slots name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.operators import legacy as L
from tidemark.operators import refresh as RF
from tidemark.operators.entries import iso_date

#: Consecutive slots of one folder that belong to one user.
SLOTS_PER_USER = 60


def read_files(listing: DataFrame) -> DataFrame:
    """What each numbered file says about itself: its date and the user ids in its entries.

    work_date and user_ids are null unless the file is valid JSON with a
    ``day_entries`` array and a ``for_day`` calendar date.
    """
    parsed = L.qualifying_files(listing).select(
        "path",
        "folder",
        F.nullif(F.regexp_extract("path", r"/landing/([^/]+)/", 1), F.lit("")).alias("account"),
        F.floor(F.col("slot") / SLOTS_PER_USER).alias("block"),
        "modification_time",
        J.parse_bytes(F.col("content")).alias("v"),
    )
    day = J.json_string(J.field(F.col("v"), "for_day"))
    fields = parsed.select(
        "path", "folder", "account", "block", "modification_time",
        iso_date(day).alias("day"),
        J.as_array(J.field(F.col("v"), "day_entries")).alias("entries"),
    )
    ids = F.array_distinct(F.array_compact(F.transform("entries", lambda e: J.json_int(J.field(e, "user_id")))))
    readable = F.col("day").isNotNull() & F.col("entries").isNotNull()
    return fields.select(
        "path", "folder", "account", "block", "modification_time",
        F.when(readable, F.col("day")).alias("work_date"),
        F.when(readable, ids).alias("user_ids"),
    )


def with_slot_users(files: DataFrame) -> DataFrame:
    """Add only_id: the only user whom the readable files of the same slots name, or null."""
    only = (
        files.select("folder", "block", F.explode("user_ids").alias("id"))
        .groupBy("folder", "block")
        .agg(F.min("id").alias("only_id"), F.max("id").alias("last_id"))
        .where(F.col("only_id") == F.col("last_id"))
        .drop("last_id")
    )
    return files.join(only, ["folder", "block"], "left")


def assign_users(files: DataFrame) -> DataFrame:
    """Add user_id: the file's only one or, if it has none, the only one of its slots; else null."""
    n = F.size("user_ids")
    user = F.when(n == 1, F.get("user_ids", F.lit(0))).when(n == 0, F.col("only_id"))
    return with_slot_users(files).withColumn("user_id", F.when(F.col("account").isNotNull(), user))


def resolve_files(assigned: DataFrame, listing: DataFrame) -> DataFrame:
    """One document per account, user and date: the latest file, then the greater path.

    The winner is chosen without bodies, which are fetched by path afterwards.
    """
    winners = (
        assigned.where(F.col("user_id").isNotNull())
        .groupBy("account", "user_id", "work_date")
        .agg(F.max(F.struct("modification_time", "path"))["path"].alias("path"), F.count(F.lit(1)).alias("n_files"))
    )
    return winners.join(listing.select("path", F.col("content").alias("body")), "path").select(
        "account", "user_id", "work_date", "path", "body", "n_files"
    )


def compare_with_landed(files: DataFrame, responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Whether each file's document is the landed one of its account, user and date.

    ``state`` is equal, outdated (an earlier answer), different or missing.
    Bodies are compared byte for byte by their digests, so none is moved.
    """
    kept = files.select(*RF.LANDED_KEY, "path", F.sha2("body", 256).alias("file_digest"))
    same = F.coalesce(F.col("digest") == F.col("file_digest"), F.lit(False))
    known = (
        RF.candidates(responses, runs)
        .select(*RF.LANDED_KEY, *RF.ORDER, F.sha2("body", 256).alias("digest"))
        .join(kept, list(RF.LANDED_KEY))
        .groupBy(*RF.LANDED_KEY)
        .agg(F.max(F.struct(*RF.ORDER, same.alias("same"))).alias("winner"), F.bool_or(same).alias("seen"))
    )
    state = (
        F.when(F.col("winner").isNull(), "missing")
        .when(F.col("winner.same"), "equal")
        .when(F.col("seen"), "outdated")
        .otherwise("different")
    )
    return kept.join(known, list(RF.LANDED_KEY), "left").select(
        *RF.LANDED_KEY, "path", state.alias("state"), F.col("winner.run_id").alias("landed_run_id")
    )


def switch_report(compared: DataFrame) -> DataFrame:
    """Per tenant: files by state, and whether the old extractor can be switched off."""
    states = ("equal", "outdated", "different", "missing")
    counts = compared.groupBy("account").agg(*[F.count_if(F.col("state") == s).alias(f"n_{s}") for s in states])
    return counts.withColumn("ready", (F.col("n_different") == 0) & (F.col("n_missing") == 0))
