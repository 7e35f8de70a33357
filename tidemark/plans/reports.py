"""Read-only reports over the extract, one function per report.

Each function takes a SparkSession and the folder holding the extract's
tables and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions import requests as R
from tidemark.operators import audit as A
from tidemark.operators import billing as B
from tidemark.operators import catalog as C
from tidemark.operators import entries as E
from tidemark.operators import grid as G
from tidemark.operators import history as H
from tidemark.operators import legacy as L
from tidemark.operators import model as M
from tidemark.operators import refresh as RF
from tidemark.operators import responses as RS
from tidemark.operators import roster as RO
from tidemark.operators import stats as ST
from tidemark.plans.context import Extract


# Planning ------------------------------------------------------------------


def date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.date_spine(Extract(spark, tables_dir).runs)


def ordinal_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.ordinal_date(Extract(spark, tables_dir).responses)


def user_day_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Extract(spark, tables_dir)
    return G.user_day_grid(x.runs, x.users).select(
        "run_id", "account", "user_id", "user_pos", "work_date", "day_offset"
    )


def request_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Extract(spark, tables_dir)
    return G.request_sequence(x.runs, x.users)


def request_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Extract(spark, tables_dir)
    return G.request_urls(x.runs, x.user_ids)


def day_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Extract(spark, tables_dir)
    return G.day_batches(x.runs, x.user_ids)


def workload_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Extract(spark, tables_dir)
    return G.workload_summary(x.runs, x.user_counts)


def fetch_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Extract(spark, tables_dir)
    return G.fetch_schedule(x.runs, x.users)


def entry_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both names of each landed first-pull document: legacy slot and user/day/year."""
    x = Extract(spark, tables_dir)
    landed = RF.first_attempt_landing(x.responses, x.runs, x.users)
    return landed.select(
        "run_id",
        "user_id",
        "work_date",
        R.slot_key(F.col("slot")).alias("slot_key"),
        R.date_key(F.col("user_id"), F.dayofyear("work_date"), F.year("work_date")).alias("date_key"),
    )


# Roster --------------------------------------------------------------------


def roster_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RO.roster_flatten(Extract(spark, tables_dir).people)


def roster_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RO.roster_count(Extract(spark, tables_dir).people)


# Response log --------------------------------------------------------------


def response_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RS.response_dedup(Extract(spark, tables_dir).responses)


def status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RS.status_breakdown(Extract(spark, tables_dir).responses)


def body_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RS.body_size_profile(Extract(spark, tables_dir).responses)


def rate_limit_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RS.rate_limit_by_hour(Extract(spark, tables_dir).responses)


def late_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Extract(spark, tables_dir)
    return RS.late_responses(x.responses, G.run_order(x.runs))


def fetch_latency_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.fetch_latency_stats(Extract(spark, tables_dir).responses)


def approx_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RS.approx_latency_quantiles(Extract(spark, tables_dir).responses)


def approx_distinct_users_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RS.approx_distinct_users_by_date(Extract(spark, tables_dir).responses)


def sampled_body_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RS.sampled_body_validity(Extract(spark, tables_dir).responses)


# Audits --------------------------------------------------------------------


def run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Extract(spark, tables_dir)
    return A.run_audit(x.runs, x.user_ids, x.user_counts, x.responses)


def window_coverage_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Extract(spark, tables_dir)
    return A.window_coverage_by_user(x.runs, x.user_ids, x.responses)


def run_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Extract(spark, tables_dir)
    return A.run_reconciliation(x.runs, x.user_ids, x.user_counts, x.responses)


def failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Extract(spark, tables_dir)
    return A.failure_streaks(x.runs, x.user_ids, x.responses)


def retry_failed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.retry_failed_users(Extract(spark, tables_dir).responses)


def retry_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Extract(spark, tables_dir)
    return A.retry_rounds(x.runs, x.user_ids, x.responses)


def two_pass_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RF.two_pass_merge(Extract(spark, tables_dir).responses)


def account_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status line per tenant: latest run, its verdict, catalog gates and roster size."""
    x = Extract(spark, tables_dir)
    latest = G.latest_runs(x.runs).select(
        "account", F.col("run_id").alias("latest_run_id"), F.col("as_of").alias("latest_as_of"), "finished_at"
    )
    audit = A.run_audit(G.latest_runs(x.runs), x.user_ids, x.user_counts, x.responses).select(
        F.col("run_id").alias("latest_run_id"), F.col("all_ok").alias("latest_all_ok")
    )
    good = R.is_ok(F.col("status")) & J.is_valid_text(F.col("body"))
    per_run = x.docs.groupBy("run_id").agg(
        F.bool_and(good).alias("_all_good"),
        F.count_if(F.col("entity") == "projects").alias("_np"),
        F.count_if(F.col("entity") == "tasks").alias("_nt"),
        F.count_if(F.col("entity") == "clients").alias("_nc"),
    ).select(
        F.col("run_id").alias("latest_run_id"),
        (F.col("_all_good") & (F.col("_np") > 0) & (F.col("_nt") > 0) & (F.col("_nc") > 0)).alias("_snap_ok"),
    )
    last_good = x.docs.where(good).groupBy("account").agg(F.max("fetched_at").alias("last_good_snapshot_at"))
    return (
        latest.join(audit, "latest_run_id", "left")
        .join(per_run, "latest_run_id", "left")
        .join(x.user_counts, "account", "left")
        .join(last_good, "account", "left")
        .select(
            "account",
            "latest_run_id",
            "latest_as_of",
            F.col("finished_at").isNotNull().alias("finished"),
            "latest_all_ok",
            F.coalesce(F.col("_snap_ok"), F.lit(False)).alias("snapshots_ok"),
            F.coalesce(F.col("n_users"), F.lit(0)).cast("long").alias("n_users"),
            "last_good_snapshot_at",
        )
    )


# Landed documents ----------------------------------------------------------


def coverage_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Extract(spark, tables_dir)
    return RF.coverage_by_date(x.runs, x.people, x.landed_keys)


def window_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Extract(spark, tables_dir)
    return RF.window_gaps(x.runs, x.user_ids, RF.candidates(x.responses, x.runs))


def orphan_landed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Extract(spark, tables_dir)
    return RF.orphan_landed_documents(x.landed_keys, x.people)


def body_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Extract(spark, tables_dir)
    return RF.body_versions(x.responses, x.runs)


def late_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Extract(spark, tables_dir)
    return RF.late_corrections(RF.body_versions(x.responses, x.runs))


# Time entries --------------------------------------------------------------


def _entries(x: Extract) -> DataFrame:
    return E.day_entries(x.landed)


def hours_by_user_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.hours_by_user_day(Extract(spark, tables_dir).landed)


def hours_by_project_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Extract(spark, tables_dir)
    return E.hours_by_project_week(_entries(x), x.catalog("projects"))


def hours_by_client_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Extract(spark, tables_dir)
    return E.hours_by_client_month(_entries(x), x.catalog("projects"), x.catalog("clients"))


def entries_unknown_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Extract(spark, tables_dir)
    return E.entries_unknown_refs(_entries(x), x.catalog("projects"), x.catalog("tasks"))


def entry_creation_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.entry_creation_lag(_entries(Extract(spark, tables_dir)))


def top_projects_by_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.top_projects_by_hours(_entries(Extract(spark, tables_dir)))


def month_close_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours per project and month when the month was closed, against those known now."""
    x = Extract(spark, tables_dir)
    return B.month_close_changes(x.responses, x.runs)


# Catalogs ------------------------------------------------------------------


def catalog_reference_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time entries on projects that were archived before the entry's date."""
    x = Extract(spark, tables_dir)
    return H.archived_project_entries(_entries(x), x.docs)


def snapshot_json_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.snapshot_json_gate(Extract(spark, tables_dir).docs)


def dimension_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.dimension_scan(Extract(spark, tables_dir).docs)


def dimension_latest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.dimension_latest_records(Extract(spark, tables_dir).docs)


def dimension_field_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.dimension_field_catalog(Extract(spark, tables_dir).docs)


def snapshot_record_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.snapshot_record_changes(Extract(spark, tables_dir).docs)


# Legacy folders ------------------------------------------------------------


def legacy_slot_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Extract(spark, tables_dir)
    return L.legacy_slot_mapping(x.entry_files, x.runs, x.users)


def resume_stopped_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned requests of stopped runs with no answer yet: the only ones to fetch again."""
    x = Extract(spark, tables_dir)
    return A.resume_requests(x.runs, x.user_ids, x.responses)


FAILURE_MODEL_SPLIT = "2024-02-26"


def fetch_failure_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure probability of each response of runs from the split date on, learned
    from earlier runs."""
    x = Extract(spark, tables_dir)
    return M.fetch_failure_model(x.responses, x.runs, dt.date.fromisoformat(FAILURE_MODEL_SPLIT))


def response_url_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Extract(spark, tables_dir)
    return RS.response_url_mismatches(x.responses, x.runs)


def snapshot_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Extract(spark, tables_dir)
    return C.snapshot_freshness(x.docs, x.runs)


def entry_edit_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much time entries move between successive versions of day documents."""
    x = Extract(spark, tables_dir)
    return RF.entry_edit_churn(RF.version_bodies(x.responses, x.runs))
