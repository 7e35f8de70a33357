"""Erasing people: who they are, and what the stores hold about them.

People are known by account and user id.  Roster elements and responses carry
both; a legacy file names its people in its entries, and one that names nobody
belongs to whom the other files of its slots name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import migration as M

PERSON = ["account", "user_id"]


def roster_people(people: DataFrame) -> DataFrame:
    return people.withColumn("user_id", F.col("user.id"))


def inactive_people(people: DataFrame, responses: DataFrame) -> DataFrame:
    """Everyone with responses or roster elements, unless an element doesn't say that they are inactive."""
    listed = (
        roster_people(people)
        .where("user_id IS NOT NULL")
        .groupBy(*PERSON)
        .agg(F.bool_and(F.coalesce(~F.col("user.is_active"), F.lit(False))).alias("inactive"))
    )
    seen = responses.where("user_id IS NOT NULL").select(*PERSON).distinct()
    return seen.join(listed, PERSON, "full").where(F.coalesce("inactive", F.lit(True))).select(*PERSON)


def files_of(listing: DataFrame, persons: DataFrame) -> DataFrame:
    """Path and account of the numbered legacy files that hold documents of ``persons``.

    A file that names nobody, or that can't be read, is theirs if all people
    named in the readable files of its slots are one of them.
    """
    files = M.with_slot_users(M.read_files(listing))
    named = F.when(F.size("user_ids") > 0, F.col("user_ids")).otherwise(F.array("only_id"))
    return files.select("path", "account", F.explode(named).alias("user_id")).join(persons, PERSON, "left_semi").select("path", "account").distinct()


def stored_items(people: DataFrame, responses: DataFrame, listing: DataFrame, persons: DataFrame) -> DataFrame:
    """Everything the stores hold about ``persons``: store, item (roster position, response id or path) and account."""

    def items(store: str, rows: DataFrame, item: str) -> DataFrame:
        return rows.select(F.lit(store).alias("store"), F.col(item).cast("string").alias("item"), "account")

    elements = roster_people(people).join(persons, PERSON, "left_semi")
    answers = responses.select("response_id", *PERSON).join(persons, PERSON, "left_semi").distinct()
    return (
        items("people", elements, "roster_pos")
        .unionByName(items("day_responses", answers, "response_id"))
        .unionByName(items("entry_files", files_of(listing, persons), "path"))
    )
