"""Catalog snapshots (projects, tasks, clients): gates, records and changes.

A catalog fetch may replace the stored snapshot only when its status is
exactly 200 and its body is valid JSON.  A good body is an array of records,
each wrapped in one key such as {"project": {...}}.
"""

from __future__ import annotations

import re
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions import requests as R
from tidemark.operators import grid as G

DOC_ORDER = ("fetched_at", "doc_id")


def snapshot_status_gate(docs: DataFrame) -> DataFrame:
    """passed: status exactly 200.  run_ok: every catalog fetch of the run passed."""
    flagged = docs.select("doc_id", "run_id", "account", "entity", "status", R.is_ok(F.col("status")).alias("passed"))
    per_run = flagged.groupBy("run_id").agg(F.bool_and("passed").alias("run_ok"))
    return flagged.join(per_run, "run_id").select("doc_id", "run_id", "account", "entity", "status", "passed", "run_ok")


class GateFailed(RuntimeError):
    """A catalog fetch failed its gate; nothing of that run may be written."""


def require_gates(gated: DataFrame) -> None:
    """Stop before any write when a fetch of the checked runs failed a gate."""
    bad = gated.where(~F.col("passed")).limit(1).collect()
    if bad:
        row = bad[0]
        raise GateFailed(f"catalog fetch {row['doc_id']} of run {row['run_id']} failed its gate")


GATE_MARK = "gate failed: "


def gated(value: F.Column, passed: F.Column, what: F.Column) -> F.Column:
    """``value``, unless its row fails the gate: then the job that computes it stops."""
    return F.when(passed, value).otherwise(F.raise_error(F.concat(F.lit(GATE_MARK), what)).cast("string"))


@contextmanager
def gate_failures():
    """Report a job that ``gated`` stopped as GateFailed."""
    try:
        yield
    except Exception as error:
        found = re.search(f"{GATE_MARK}(.*)", str(error))
        if not found:
            raise
        raise GateFailed(found[1]) from error


def snapshot_json_gate(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "account", "entity", J.is_valid_text(F.col("body")).alias("is_valid"))


def passing_docs(docs: DataFrame, require_array: bool = False) -> DataFrame:
    """Catalog fetches with status 200 and valid JSON, with the parsed value ``v``."""
    parsed = docs.where(R.ok_filter(F.col("status"))).withColumn("v", J.parse_text(F.col("body")))
    out = parsed.where(F.col("v").isNotNull())
    if require_array:
        out = out.where(J.as_array(F.col("v")).isNotNull())
    return out


def latest_docs(docs: DataFrame) -> DataFrame:
    """Per (account, entity), the document with the latest fetched_at, then doc_id."""
    pick = docs.groupBy("account", "entity").agg(F.max(F.struct(*DOC_ORDER)).alias("_m"))
    return docs.join(pick.select(F.col("_m.doc_id").alias("doc_id")), "doc_id")


def snapshot_dimensions(docs: DataFrame) -> DataFrame:
    """The current snapshot per tenant and entity: latest fetch passing both gates."""
    latest = latest_docs(passing_docs(docs))
    return latest.select(
        "account",
        "entity",
        "doc_id",
        "run_id",
        "fetched_at",
        "body",
        F.size(J.as_array(F.col("v"))).alias("_n"),
        J.as_array(F.col("v")).isNotNull().alias("_is_array"),
    ).select(
        "account", "entity", "doc_id", "run_id", "fetched_at", "body", F.when(F.col("_is_array"), F.col("_n")).cast("int").alias("n_records")
    )


def elements(docs: DataFrame) -> DataFrame:
    """One row per array element (e) of passing array documents, with its place (pos)."""
    arr = passing_docs(docs, require_array=True)
    return arr.select(
        "doc_id", "run_id", "account", "entity", "fetched_at", F.posexplode(J.as_array(F.col("v"))).alias("pos", "e")
    )


def unwrapped(elements: DataFrame) -> DataFrame:
    """Elements with kind (the single wrapper key), inner (the wrapped object) and
    record_id (its integer 'id')."""
    wrapper = J.as_object(F.col("e"))
    single = F.size(wrapper) == F.lit(1)
    with_kind = elements.withColumn("kind", F.when(single, F.map_keys(wrapper)[0])).withColumn(
        "inner", F.when(single, F.map_values(wrapper)[0])
    )
    return with_kind.withColumn("record_id", J.json_int(J.field(F.col("inner"), "id")))


def records(docs: DataFrame) -> DataFrame:
    """One row per array element of passing array documents, see ``unwrapped``."""
    return unwrapped(elements(docs))


def dimension_scan(docs: DataFrame) -> DataFrame:
    """Every record of every passing catalog document, as JSON text with all fields."""
    return scanned_elements(elements(docs))


def scanned_elements(elements: DataFrame) -> DataFrame:
    """The same for elements that were read one by one, as large documents are."""
    return unwrapped(elements).select(
        "doc_id",
        F.col("pos").cast("int").alias("pos"),
        "run_id",
        "account",
        "entity",
        "kind",
        "record_id",
        F.to_json(F.col("e")).alias("record"),
    )


def latest_records(docs: DataFrame) -> DataFrame:
    """Records of the latest passing array document per (account, entity).

    Elements without an integer id are dropped; a repeated id keeps the later
    element.  Keeps the wrapped object as ``inner`` for further fields.
    """
    latest_ids = latest_docs(passing_docs(docs, require_array=True)).select("doc_id")
    recs = records(docs.join(latest_ids, "doc_id", "left_semi")).where(F.col("record_id").isNotNull())
    best = recs.groupBy("doc_id", "record_id").agg(F.max("pos").alias("pos"))
    return recs.join(best, ["doc_id", "record_id", "pos"])


def dimension_latest_records(docs: DataFrame) -> DataFrame:
    recs = latest_records(docs)
    return recs.select(
        "account",
        "entity",
        "record_id",
        J.json_string(J.field(F.col("inner"), "name")).alias("name"),
        J.json_bool(J.field(F.col("inner"), "active")).alias("active"),
        "doc_id",
    )


def dimension_field_catalog(docs: DataFrame) -> DataFrame:
    """Per entity and field of the wrapped records: occurrences, JSON nulls and types."""
    recs = records(docs).where(F.col("inner").isNotNull())
    fields = recs.select("entity", F.explode(J.as_object(F.col("inner"))).alias("field", "val"))
    typed = fields.select(
        "entity", "field", F.is_variant_null("val").alias("_null"), J.json_type_name(F.col("val")).alias("_type")
    )
    return typed.groupBy("entity", "field").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if("_null").alias("n_null"),
        F.array_sort(F.collect_set("_type")).alias("types"),
    )


def record_signature(inner: F.Column) -> F.Column:
    """Sorted (field, canonical value) pairs: equal for records that differ only in
    key order, spacing or number formatting."""
    entries = F.map_entries(J.as_object(inner))
    pairs = F.transform(entries, lambda e: F.struct(e["key"].alias("k"), J.canonical(e["value"]).alias("c")))
    return F.array_sort(pairs)


class InvalidJson(RuntimeError):
    """A body that must replace a stored document is not valid JSON."""


def json_gate(df: DataFrame, column: str, mode: str = "flag") -> DataFrame:
    """Check that ``column`` parses as JSON before it replaces anything.

    mode "flag" adds ``is_valid``; mode "fail" raises InvalidJson when any
    row is invalid and otherwise returns ``df`` unchanged.  Binary columns
    must also be valid UTF-8.
    """
    is_binary = dict(df.dtypes)[column] == "binary"
    check = J.is_valid_bytes(F.col(column)) if is_binary else J.is_valid_text(F.col(column))
    if mode == "flag":
        return df.withColumn("is_valid", check)
    if mode == "fail":
        if df.where(~check).limit(1).count():
            raise InvalidJson(f"column {column} holds a body that is not valid JSON")
        return df
    raise ValueError(f"unknown mode {mode!r}")


def snapshot_freshness(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per tenant and catalog entity: how old the stored snapshot is.

    One row per account with runs and per catalog entity.  last_good_at is
    the latest fetch that passed both gates; days_stale counts days from its
    UTC date to the account's latest as_of, null when nothing ever passed.
    """
    latest = G.latest_runs(runs).select("account", F.col("as_of").alias("latest_as_of"))
    entities = latest.select("account", "latest_as_of", F.explode(F.array(*[F.lit(e) for e in R.CATALOG_ENTITIES])).alias("entity"))
    good = passing_docs(docs).groupBy("account", "entity").agg(F.max("fetched_at").alias("last_good_at"))
    return entities.join(good, ["account", "entity"], "left").select(
        "account",
        "entity",
        "latest_as_of",
        "last_good_at",
        F.datediff("latest_as_of", F.to_date("last_good_at")).alias("days_stale"),
    )
