"""Catalog records over time: their versions, and entries booked on archived projects.

Every passing catalog document shows the tenant's records as they stood when it
was fetched, and holds until the next passing document of the same catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.operators import catalog as C

#: Changes with every edit and says nothing about the record itself.
IGNORED_FIELD = "updated_at"


def document_records(docs: DataFrame, **fields: Column) -> DataFrame:
    """One row per passing document and record id, with ``fields`` read from ``inner``.

    The later element wins if an id repeats in a document.
    """
    found = C.records(docs).where(F.col("record_id").isNotNull())
    values = F.struct(*[value.alias(name) for name, value in fields.items()])
    key = ("doc_id", "account", "entity", "record_id")
    return found.select(*key, "pos", values.alias("v")).groupBy(*key).agg(F.max_by("v", "pos").alias("v")).select(*key, "v.*")


def document_order(docs: DataFrame) -> DataFrame:
    """Passing documents numbered within their catalog, with their neighbours."""
    w = Window.partitionBy("account", "entity").orderBy(*C.DOC_ORDER)
    return C.passing_docs(docs, require_array=True).select(
        "doc_id",
        "fetched_at",
        F.row_number().over(w).alias("place"),
        F.lag("doc_id").over(w).alias("prev_doc_id"),
        F.lead("doc_id").over(w).alias("next_doc_id"),
        F.lead("fetched_at").over(w).alias("next_at"),
    )


def snapshot_record_changes(docs: DataFrame) -> DataFrame:
    """Records added, removed or changed between consecutive passing documents.

    Each record is followed through the documents that hold it, so no
    two documents are joined with each other.
    """
    state = F.sha2(F.to_json(C.record_signature(F.col("inner"))), 256)
    seen = document_records(docs, state=state).join(document_order(docs), "doc_id")
    w = Window.partitionBy("account", "entity", "record_id").orderBy("place")
    stayed = F.lag("place").over(w).eqNullSafe(F.col("place") - 1)
    came = F.when(stayed, F.when(F.lag("state").over(w) != F.col("state"), F.lit("changed"))).otherwise(F.lit("added"))
    stays = F.lead("place").over(w).eqNullSafe(F.col("place") + 1)
    found = seen.select(
        "account", "entity", "record_id", "doc_id", "prev_doc_id", "next_doc_id", came.alias("came"), (~stays).alias("leaves")
    )
    here = F.when(F.col("prev_doc_id").isNotNull() & F.col("came").isNotNull(), F.struct("doc_id", "prev_doc_id", F.col("came").alias("change")))
    after = F.when(
        F.col("next_doc_id").isNotNull() & F.col("leaves"),
        F.struct(F.col("next_doc_id").alias("doc_id"), F.col("doc_id").alias("prev_doc_id"), F.lit("removed").alias("change")),
    )
    events = found.select("account", "entity", "record_id", F.explode(F.array_compact(F.array(here, after))).alias("e"))
    return events.select("e.doc_id", "record_id", "account", "entity", "e.prev_doc_id", "e.change")


def catalog_history(docs: DataFrame) -> DataFrame:
    """Every version of every record, and the time span in which it held.

    A version is a longest series of consecutive documents that hold the record
    with equal fields; one that disappears and returns starts a new version.
    """
    inner = F.col("inner")
    state = F.filter(C.record_signature(inner), lambda field: field["k"] != IGNORED_FIELD)
    seen = document_records(
        docs,
        name=J.json_string(J.field(inner, "name")),
        active=J.json_bool(J.field(inner, "active")),
        record=F.to_json(inner),
        state=F.sha2(F.to_json(state), 256),
    ).join(document_order(docs), "doc_id")
    record = ("account", "entity", "record_id")
    w = Window.partitionBy(*record).orderBy("place")
    goes_on = F.lag("place").over(w).eqNullSafe(F.col("place") - 1) & F.lag("state").over(w).eqNullSafe(F.col("state"))
    versions = seen.withColumn("starts", (~goes_on).cast("int")).withColumn("version", F.sum("starts").over(w).cast("int"))
    return (
        versions.groupBy(*record, "version")
        .agg(
            F.min("fetched_at").alias("valid_from"),
            F.max_by("next_at", "place").alias("valid_to"),
            F.min_by(F.struct("name", "active", "record"), "place").alias("first"),
        )
        .select(*record, "version", "valid_from", "valid_to", "first.*")
    )


def archived_project_entries(entries: DataFrame, docs: DataFrame) -> DataFrame:
    """Per tenant and day, entries on projects that the catalog had archived before that day.

    The catalog of a day is the latest passing document fetched before its
    midnight (UTC), so each document answers for the days after its own fetch
    up to the day of the next one.
    """
    projects = docs.where(F.col("entity") == "projects")
    archived = document_records(projects, active=J.json_bool(J.field(F.col("inner"), "active"))).where(~F.col("active"))
    spans = archived.join(document_order(projects), "doc_id").select(
        "account",
        F.col("record_id").alias("project_id"),
        F.to_date("fetched_at").alias("after"),
        F.to_date("next_at").alias("until"),
    )
    # Busy projects shrink to one row per user and day before they meet the catalog.
    booked = (
        entries.where(F.col("spent_at").isNotNull() & F.col("project_id").isNotNull())
        .groupBy("account", "project_id", "spent_at", "user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("hours").alias("h"))
    )
    holds = (F.col("spent_at") > F.col("after")) & (F.col("until").isNull() | (F.col("spent_at") <= F.col("until")))
    return (
        booked.join(spans, ["account", "project_id"])
        .where(holds)
        .groupBy("account", "spent_at")
        .agg(
            F.sum("n").alias("n_entries"),
            F.count_distinct("project_id").alias("n_projects"),
            F.count_distinct("user_id").alias("n_users"),
            F.coalesce(F.sum("h"), F.lit(0.0)).alias("hours"),
        )
    )
