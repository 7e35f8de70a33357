"""Roster intake: scan, flatten, count and quarantine roster elements.

A roster element can repeat a user (two positions), carry a null id, or have
odd names.  Planning uses only *valid users*: non-null ids, each (account, id)
taken once at its lowest roster position, numbered 0.. per account in roster
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ranking import position_within


def full_name(first: F.Column, last: F.Column) -> F.Column:
    """First and last name joined by one space, skipping a null part; null if both are.

    Names are kept exactly as given: no trimming, case change or normalisation.
    """
    return F.when(first.isNull() & last.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws(" ", first, last)
    )


def roster_scan(people: DataFrame) -> DataFrame:
    """Every roster element in roster order; user_pos numbers each account's elements."""
    ranked = position_within(people.select("roster_pos", "account", "user"), ["account"], "roster_pos", "user_pos")
    return ranked.select(
        "roster_pos",
        "account",
        "user_pos",
        F.col("user.id").alias("id"),
        F.col("user.first_name").alias("first_name"),
        F.col("user.last_name").alias("last_name"),
    )


def roster_flatten(people: DataFrame) -> DataFrame:
    """Id text and display name of every element with an id; repeats stay repeated."""
    return people.where(F.col("user.id").isNotNull()).select(
        "roster_pos",
        "account",
        F.col("user.id").alias("user_id"),
        F.col("user.id").cast("string").alias("user_key"),
        full_name(F.col("user.first_name"), F.col("user.last_name")).alias("full_name"),
    )


def _first_positions(people: DataFrame) -> DataFrame:
    """Lowest roster_pos per (account, id), as an aggregate so repeated ids stay cheap."""
    return (
        people.where(F.col("user.id").isNotNull())
        .groupBy("account", F.col("user.id").alias("user_id"))
        .agg(F.min("roster_pos").alias("first_pos"))
    )


def valid_users(people: DataFrame) -> DataFrame:
    """One row per (account, user id) at its first roster position, with user_pos.

    Columns: account, user_id, roster_pos, user_pos, user (the roster struct).
    """
    firsts = _first_positions(people)
    kept = people.join(
        firsts.withColumnRenamed("first_pos", "roster_pos").withColumnRenamed("user_id", "_uid"),
        ["account", "roster_pos"],
    ).where(F.col("user.id") == F.col("_uid"))
    kept = kept.select("account", F.col("_uid").alias("user_id"), "roster_pos", "user")
    return position_within(kept, ["account"], "roster_pos", "user_pos")


def roster_intake(people: DataFrame) -> DataFrame:
    """Clean planning rows: one per kept user, with id text and display name."""
    return valid_users(people).select(
        "account",
        "user_pos",
        "user_id",
        F.col("user_id").cast("string").alias("user_key"),
        full_name(F.col("user.first_name"), F.col("user.last_name")).alias("full_name"),
        F.col("user.email").alias("email"),
        F.col("user.is_active").alias("is_active"),
    )


def roster_quarantine(people: DataFrame) -> DataFrame:
    """Elements that cannot be planned: null ids and later copies of an id."""
    nulls = people.where(F.col("user.id").isNull()).select(
        "roster_pos",
        "account",
        F.lit(None).cast("long").alias("user_id"),
        F.lit("null_id").alias("reason"),
        F.lit(None).cast("long").alias("first_pos"),
    )
    firsts = _first_positions(people)
    repeats = (
        people.where(F.col("user.id").isNotNull())
        .select("roster_pos", "account", F.col("user.id").alias("user_id"))
        .join(firsts, ["account", "user_id"])
        .where(F.col("roster_pos") > F.col("first_pos"))
        .select("roster_pos", "account", "user_id", F.lit("repeated_id").alias("reason"), "first_pos")
    )
    return nulls.unionByName(repeats)


def roster_count(people: DataFrame) -> DataFrame:
    """Per account: elements, null ids, distinct usable ids and extra copies."""
    per_id = people.groupBy("account", F.col("user.id").alias("user_id")).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_id.groupBy("account")
        .agg(
            F.sum("n").cast("long").alias("n_elements"),
            F.coalesce(F.sum(F.when(F.col("user_id").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_null_ids"),
            F.count("user_id").alias("n_users"),
        )
        .withColumn("n_repeated", F.col("n_elements") - F.col("n_null_ids") - F.col("n_users"))
    )


def valid_user_ids(people: DataFrame) -> DataFrame:
    """Distinct (account, user_id) with a non-null id: who a run plans for."""
    return people.where(F.col("user.id").isNotNull()).select("account", F.col("user.id").alias("user_id")).distinct()


def users_per_account(people: DataFrame) -> DataFrame:
    """Distinct non-null user ids per account (accounts with none are absent)."""
    return (
        valid_user_ids(people)
        .groupBy("account")
        .agg(F.count(F.lit(1)).alias("n_users"))
    )
