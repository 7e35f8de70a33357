"""Jobs that write: side tables, the landed table, snapshots and the warehouse.

Each job writes below a fresh folder in the cluster's shared folder (or a
folder the caller passes), and returns what it wrote, read back from storage.
Reading back both verifies the write and cuts the lineage, so an executor
lost later does not re-run the upstream work.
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
from tidemark.operators import erasure as ER
from tidemark.operators import forecast as FC
from tidemark.operators import grid as G
from tidemark.operators import history as H
from tidemark.operators import legacy as L
from tidemark.operators import migration as M
from tidemark.operators import refresh as RF
from tidemark.operators import responses as RS
from tidemark.operators import retry as RT
from tidemark.operators import roster as RO
from tidemark.operators.fetch import partitioned_fetch
from tidemark.plans.context import Extract, catalog_records
from tidemark.session import new_work_dir, unique_table_name
from tidemark.sinks.archive import BodyArchive
from tidemark.sinks.log import append_answers, next_response_id
from tidemark.sinks.tables import (
    CatalogLandedTable,
    LandedTable,
    TimesheetTable,
    VersionedTable,
    path_exists,
    publish_table,
    write_table,
)


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or new_work_dir(spark, name)


# Roster --------------------------------------------------------------------


def roster_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw roster, read with its declared schema, in roster order."""
    return RO.roster_scan(Extract(spark, tables_dir).people)


def roster_intake(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean users table for planning; null and repeated ids go to the quarantine table."""
    x = Extract(spark, tables_dir)
    out = _out(spark, "roster-intake", out_dir)
    write_table(RO.roster_quarantine(x.people), f"{out}/quarantine")
    return write_table(RO.roster_intake(x.people), f"{out}/users")


def roster_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    x = Extract(spark, tables_dir)
    return write_table(RO.roster_quarantine(x.people), f"{_out(spark, 'roster-quarantine', out_dir)}/quarantine")


# Response log --------------------------------------------------------------


def response_split(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify every distinct response and write ok and rejected rows apart.

    One write puts them in the folders ``lands=true``, with the bodies to land,
    and ``lands=false``, with the failures for audits and retries.
    """
    x = Extract(spark, tables_dir)
    full = RS.distinct_responses(x.responses).select(
        *RS.LOG_COLS, R.outcome(F.col("status")).alias("outcome"), R.is_ok(F.col("status")).alias("lands")
    )
    back = write_table(full, f"{_out(spark, 'response-split', out_dir)}/responses", ("lands",))
    return back.select("response_id", "run_id", "user_id", "work_date", "attempt", "status", "outcome", "lands")


def body_json_gate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validity of delivered bodies; quarantined 200 responses go to a side table.

    The flags are written without bodies, and only the few quarantined rows
    are then fetched with theirs.
    """
    x = Extract(spark, tables_dir)
    out = _out(spark, "body-json-gate", out_dir)
    flags = write_table(RS.body_json_gate(x.responses), f"{out}/flags")
    bad = flags.where("quarantine").select("response_id")
    write_table(RS.distinct_responses(x.responses.join(bad, "response_id", "left_semi")), f"{out}/quarantine")
    return flags


def body_archive(spark: SparkSession, tables_dir: str, archive_path: str | None = None) -> DataFrame:
    """Archive all successful day documents, each distinct body once, and check that all come back.

    Each tenant's latest run is added after the others, as it would arrive.
    """
    log = Extract(spark, tables_dir).responses
    archive = BodyArchive(spark, _out(spark, "body-archive", archive_path))
    # One row per tenant goes to the log, so that no body moves to find its run.
    latest = F.broadcast(log.groupBy("account").agg(F.max("run_id").alias("run_id")))
    archive.add(log.join(latest, ["account", "run_id"], "left_anti"))
    archive.add(log.join(latest, ["account", "run_id"], "left_semi"))
    lost = archive.differences(log).count()
    if lost:
        raise RuntimeError(f"{lost} archived responses differ from the log")
    return archive.contents()


#: Runs from this date on wait for their retries; earlier ones teach the chances.
RETRY_SPLIT = dt.date(2024, 2, 26)


def budgeted_retry(
    spark: SparkSession, tables_dir: str, split: dt.date = RETRY_SPLIT, share: float = 0.2, out_dir: str | None = None
) -> DataFrame:
    """The failed requests of recent runs, with those to send again if only ``share`` of them can be."""
    x = Extract(spark, tables_dir)
    out = _out(spark, "budgeted-retry", out_dir)
    failed = write_table(RT.failed_requests(x.responses, x.runs, x.user_ids), f"{out}/failed")
    chances = write_table(RT.retry_chances(failed, split), f"{out}/chances")
    return RT.within_budget(chances, int(chances.count() * share))


def fair_fetch_schedule(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """When to send each request of all tenants' latest runs, if they share one rate cap fairly."""
    x = Extract(spark, tables_dir)
    latest = G.latest_runs(x.runs)
    in_order = latest.select("account").orderBy("account").withColumn("turn", F.monotonically_increasing_id())
    turns = write_table(in_order, f"{_out(spark, 'fair-schedule', out_dir)}/turns")
    return G.fair_schedule(latest, x.users, turns)


# Catalog snapshots ---------------------------------------------------------


def snapshot_status_gate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gate each catalog fetch on status; only runs whose fetches all passed write
    their snapshots, so a failing run writes nothing."""
    x = Extract(spark, tables_dir)
    out = _out(spark, "snapshot-status-gate", out_dir)
    gated = write_table(C.snapshot_status_gate(x.docs), f"{out}/gate")
    ok_runs = gated.where("run_ok").select("run_id").distinct()
    write_table(x.docs.join(ok_runs, "run_id", "left_semi"), f"{out}/snapshots", ("entity",))
    return gated


def store_snapshots(docs: DataFrame, store_path: str) -> DataFrame:
    """Keep the latest passing fetch of every (account, entity) in the store.

    New fetches are merged with the stored ones by fetch time, then doc_id, so
    applying an older fetch changes nothing, and entities without a passing
    fetch keep their snapshot.
    """
    current = C.snapshot_dimensions(docs)
    table = VersionedTable(docs.sparkSession, store_path, current.schema)
    stored = table.read()
    if stored is not None:
        rest = [c for c in current.columns if c not in ("account", "entity")]
        both = current.unionByName(stored.select(*current.columns))
        newest = both.groupBy("account", "entity").agg(F.max_by(F.struct(*rest), F.struct("fetched_at", "doc_id")).alias("s"))
        current = newest.select("account", "entity", "s.*")
    table.replace(current)
    return table.read()


def snapshot_dimensions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    x = Extract(spark, tables_dir)
    stored = store_snapshots(x.docs, f"{_out(spark, 'snapshots', out_dir)}/store")
    return stored.select("account", "entity", "doc_id", "run_id", "fetched_at", "body", "n_records")


def catalog_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of every catalog record with the time span in which it held."""
    x = Extract(spark, tables_dir)
    return write_table(H.catalog_history(x.docs), f"{_out(spark, 'catalog-history', out_dir)}/history")


# Landed documents ----------------------------------------------------------


def keyed_refresh(spark: SparkSession, tables_dir: str, landed_path: str | None = None) -> DataFrame:
    """Apply every run's successes to the landed table, touching only their date partitions."""
    x = Extract(spark, tables_dir)
    table = LandedTable(spark, landed_path or f"{new_work_dir(spark, 'landed')}/landed")
    table.upsert(RF.keyed_refresh(x.responses, x.runs), RF.winners)
    return table.read().select(*RF.LANDED_COLS)


RETAIN_DAYS = 60


def retention_trim(
    spark: SparkSession, tables_dir: str, table_name: str | None = None, retain_days: int = RETAIN_DAYS
) -> DataFrame:
    """Keyed refresh of retained dates into a catalog table, then drop stored dates outside each
    tenant's latest look-back: dates that lose some rows are rewritten, dates
    that lose all rows are dropped as partitions."""
    x = Extract(spark, tables_dir)
    table = CatalogLandedTable(spark, table_name or unique_table_name("tidemark_landed"))
    table.upsert(RF.retention_filter(RF.keyed_refresh(x.responses, x.runs), x.runs, retain_days), RF.winners)
    cutoffs = G.latest_runs(x.runs).select(
        "account", F.date_sub("as_of", F.lit(retain_days - 1)).alias("cutoff")
    )
    table.trim(cutoffs)
    return table.read().select(*RF.LANDED_COLS)


def day_entries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed time entries of the current landed documents, written by work_date."""
    x = Extract(spark, tables_dir)
    entries = E.day_entries(x.landed)
    back = write_table(entries, f"{_out(spark, 'day-entries', out_dir)}/entries", ("work_date",))
    return back.select(*entries.columns)


def publish_landed_entries(spark: SparkSession, tables_dir: str, table_name: str = "tidemark_landed_entries") -> DataFrame:
    """Replace the warehouse's view of the landed documents with the current ones."""
    x = Extract(spark, tables_dir)
    current = x.landed.select("account", "user_id", "work_date", "run_id", "attempt", "body")
    return publish_table(current, table_name)


def load_timesheet_table(spark: SparkSession, tables_dir: str, table_name: str = "tidemark_timesheet") -> DataFrame:
    """Replace the reporting table of all current time entries, with everything in them named."""
    x = Extract(spark, tables_dir)
    return publish_table(B.timesheet(x.landed, x.names), table_name)


def update_timesheet_table(
    spark: SparkSession, tables_dir: str, table_name: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Bring the reporting table up to date after each tenant's latest run; returns what changed.

    A new table first gets the entries of all earlier runs.  The changes are
    stored before they are carried out, and only dates that have one are rewritten.
    """
    x = Extract(spark, tables_dir)
    latest = G.latest_runs(x.runs).select("run_id")

    def earlier(rows: DataFrame) -> DataFrame:
        return rows.join(latest, "run_id", "left_anti")

    table = TimesheetTable(spark, table_name or unique_table_name("tidemark_timesheet_current"))
    out = _out(spark, "timesheet-update", out_dir)
    before, after = (
        B.Names.of(x.people, write_table(catalog_records(docs), f"{out}/{name}"))
        for name, docs in {"records_before": earlier(x.docs), "records": x.docs}.items()
    )
    if table.read().isEmpty():
        table.load(B.timesheet(RF.keyed_refresh(earlier(x.responses), earlier(x.runs)), before))
    documents = write_table(B.changed_documents(x.responses, x.runs, latest), f"{out}/documents")
    touched = write_table(B.touched_entries(table.entries(), documents, before, after), f"{out}/touched")
    changes = write_table(B.timesheet_changes(touched, documents, after), f"{out}/changes")
    table.apply(changes)
    return changes


#: The last date whose runs the forecast knows.
FORECAST_DATE = dt.date(2024, 2, 11)


def late_hours_forecast(
    spark: SparkSession, tables_dir: str, last_date: dt.date = FORECAST_DATE, out_dir: str | None = None
) -> DataFrame:
    """Hours of recent days as known on ``last_date`` and as expected once everyone has logged their time."""
    x = Extract(spark, tables_dir)
    runs = x.runs.where(F.col("as_of") <= F.lit(last_date))
    changes = write_table(FC.hour_changes(x.responses, runs), f"{_out(spark, 'late-hours', out_dir)}/changes")
    return FC.late_hours_forecast(changes, runs)


def erase_people(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Erase everyone who is inactive from all stores and return what was erased.

    The remaining people, day_responses and entry_files are written under their
    names, otherwise unchanged, with the landed documents of those who remain.
    The job fails if anything of the erased is left there.
    """
    x = Extract(spark, tables_dir)
    out = _out(spark, "erase-people", out_dir)
    gone = write_table(ER.inactive_people(x.people, x.responses), f"{out}/erased_people")
    erased = write_table(ER.stored_items(x.people, x.responses, x.entry_files, gone), f"{out}/erased")
    people = ER.roster_people(x.people).join(gone, ER.PERSON, "left_anti").select(*x.people.columns)
    people = write_table(people, f"{out}/people.parquet")
    log = write_table(x.responses.join(gone, ER.PERSON, "left_anti").select(*x.responses.columns), f"{out}/day_responses.parquet")
    paths = erased.where("store = 'entry_files'").select(F.col("item").alias("path"))
    files = write_table(x.entry_files.join(paths, "path", "left_anti").select(*x.entry_files.columns), f"{out}/entry_files.parquet")
    landed = write_table(RF.keyed_refresh(log, x.runs), f"{out}/landed", ("work_date",))
    left = ER.stored_items(people, log, files, gone).count() + landed.join(gone, ER.PERSON, "left_semi").count()
    if left:
        raise RuntimeError(f"{left} items of erased people are left")
    return erased


# Legacy folders ------------------------------------------------------------


def migrate_legacy_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Numbered legacy files as a landed table by user and date; files that fit nobody are set aside."""
    x = Extract(spark, tables_dir)
    out = _out(spark, "legacy-migration", out_dir)
    assigned = write_table(M.assign_users(M.read_files(x.entry_files)), f"{out}/files")
    write_table(assigned.where("user_id IS NULL").select("path", "folder", "work_date", "user_ids"), f"{out}/set_aside")
    return write_table(M.resolve_files(assigned, x.entry_files), f"{out}/landed", ("work_date",))


def cutover_check(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare the legacy files with the landed documents before the old extractor is switched off.

    Also written: ``tenants``, with who can be switched over, and
    ``migration/set_aside``, the files that can't be compared.
    """
    x = Extract(spark, tables_dir)
    out = _out(spark, "cutover-check", out_dir)
    files = migrate_legacy_files(spark, tables_dir, f"{out}/migration")
    compared = write_table(M.compare_with_landed(files, x.responses, x.runs), f"{out}/compared")
    write_table(M.switch_report(compared), f"{out}/tenants")
    return compared


def combine_entry_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gather numbered day documents from the landing listing into one table."""
    x = Extract(spark, tables_dir)
    return write_table(L.combine_entry_files(x.entry_files), f"{_out(spark, 'combined-entries', out_dir)}/combined")


# The extractor's main job -----------------------------------------------------


def land_daily_entries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Plan, log, land and report, as one extract run does, for every run at once.

    Steps, each written before the next reads it:
      users     roster read with its schema; null and repeated ids quarantined
      requests  the planned user-day grid of every run, with slot and URL
      log       the response log, one row per response, written once
      landed    attempt-1 successes of planned requests, bodies byte for byte,
                partitioned by work_date
      verdict   per-run audit of the plan against the log
      resume    requests of stopped runs that still lack an answer, so a
                restart fetches only those
    """
    x = Extract(spark, tables_dir)
    out = _out(spark, "land-daily-entries", out_dir)
    write_table(RO.roster_quarantine(x.people), f"{out}/quarantine")
    users = write_table(RO.valid_users(x.people).drop("user"), f"{out}/users")
    grid = G.user_day_grid(x.runs, users, G.RUN_COLS + ("base_url",))
    planned = grid.select(
        "run_id",
        "account",
        "user_id",
        "work_date",
        G.slot(F.col("user_pos"), F.col("num_days"), F.col("day_offset")).alias("slot"),
        R.daily_url(F.col("base_url"), F.dayofyear("work_date"), F.year("work_date"), F.col("user_id")).alias("url"),
    )
    write_table(planned, f"{out}/requests")
    log = write_table(RS.distinct_responses(x.responses), f"{out}/log")
    landed = RF.first_attempt_landing(log, x.runs, users).drop("response_id")
    landed = write_table(landed, f"{out}/landed", ("work_date",))
    user_counts = users.groupBy("account").agg(F.count(F.lit(1)).alias("n_users"))
    write_table(A.run_audit(x.runs, users, user_counts, log), f"{out}/verdict")
    write_table(A.resume_requests(x.runs, users, log), f"{out}/resume")
    return landed.select("run_id", "account", "user_id", "work_date", "slot", "body")


def resume_stopped_runs_fetch(
    spark: SparkSession, tables_dir: str, transport, log_path: str, parallelism: int = 8, max_rate: float | None = None
) -> DataFrame:
    """Fetch only the unanswered requests of stopped runs and append them to a response log.

    Requests answered in the extract's log or in the log appended to are not
    sent again, so calling twice fetches nothing new.

    Returns the newly fetched rows as stored in the log; their response ids lie
    above all earlier ones.
    """
    x = Extract(spark, tables_dir)
    answered = x.responses
    if path_exists(spark, log_path):
        appended = spark.read.schema(answered.schema).parquet(log_path)
        answered = answered.unionByName(appended.select(*answered.columns))
    todo = A.resume_requests(x.runs, x.users, answered)
    requests = todo.select("run_id", "account", "user_id", "work_date", "url", F.lit(1).alias("attempt"))
    return append_answers(partitioned_fetch(requests, transport, parallelism, max_rate), log_path, next_response_id(answered))
