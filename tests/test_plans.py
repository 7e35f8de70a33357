"""Plan shape: no single-partition steps, no pairs of all rows, Python only in the fetch."""

import pytest

from tidemark.plans import jobs, reports

FORBIDDEN = ("SinglePartition", "CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "FlatMapGroupsInPandas")

REPORTS = [
    "run_audit", "window_coverage_by_user", "run_reconciliation", "failure_streaks", "account_health", "coverage_by_date",
    "window_gaps", "status_breakdown", "fetch_latency_stats", "rate_limit_by_hour", "body_size_profile", "hours_by_user_day",
    "hours_by_project_week", "hours_by_client_month", "entries_unknown_refs", "entry_creation_lag", "top_projects_by_hours",
    "dimension_latest_records", "dimension_field_catalog", "snapshot_record_changes", "two_pass_merge", "retry_failed_users",
    "retry_rounds", "body_versions", "late_corrections", "user_day_grid", "request_sequence", "request_url", "day_batches",
    "fetch_schedule", "legacy_slot_mapping", "resume_stopped_runs", "approx_latency_quantiles", "sampled_body_validity",
]


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_single_task_or_python_steps(spark, sf001, name):
    plan = physical(getattr(reports, name)(spark, sf001))
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plan has {word}"


@pytest.mark.parametrize(
    "name", ["run_audit", "coverage_by_date", "window_gaps", "orphan_landed_documents", "status_breakdown", "retry_rounds"]
)
def test_key_only_reports_never_read_bodies(spark, sf001, name):
    plan = physical(getattr(reports, name)(spark, sf001))
    scan = [line for line in plan.splitlines() if "day_responses" in line and "ReadSchema" in line]
    assert scan and all("body" not in line.split("ReadSchema")[1] for line in scan)


def test_scans_push_filters(spark, sf001):
    plan = physical(reports.retry_failed_users(spark, sf001))
    assert "PushedFilters: [IsNotNull(attempt), EqualTo(attempt,1)]" in plan


def test_keyed_refresh_picks_winners_with_an_aggregate(spark, sf001):
    from tidemark.operators import refresh as RF
    from tidemark.plans.context import Extract

    x = Extract(spark, sf001)
    plan = physical(RF.keyed_refresh(x.responses, x.runs))
    assert "Window" not in plan and "max_by" in plan


def test_writing_jobs_read_back_their_output(spark, sf001):
    df = jobs.roster_quarantine(spark, sf001)
    assert "FileScan parquet" in physical(df)


def test_success_filter_reaches_the_scan(spark, sf001):
    from tidemark.operators import refresh as RF
    from tidemark.plans.context import Extract

    x = Extract(spark, sf001)
    plan = physical(RF.keyed_refresh(x.responses, x.runs))
    assert "EqualTo(status,200)" in plan
