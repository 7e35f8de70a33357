"""Request URLs, legacy file names and response outcomes.

The URL layout and file names are what the tenant's service and the legacy
landing folders use, so they are fixed text formats.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OK_STATUS = 200

# Request paths of the service: the daily document and the four snapshots.
DAILY_PATH = "daily/"
DAILY_QUERY = "?slim=1&of_user="
SNAPSHOT_KINDS = ("people", "projects", "tasks", "clients")
CATALOG_ENTITIES = ("projects", "tasks", "clients")

# Legacy landing file names: "<slot>entry.json" as stored,
# "<user>_<day of year>_<year>.json" as documented.
SLOT_FILE_SUFFIX = "entry.json"
SLOT_FILE_PATTERN = r"^[0-9]+entry\.json\z"


def daily_url(base_url: Column, day_of_year: Column, year: Column, user_id: Column) -> Column:
    """``{base}daily/{day_of_year}/{year}?slim=1&of_user={id}`` with unpadded numbers."""
    return F.concat(
        base_url,
        F.lit(DAILY_PATH),
        day_of_year.cast("string"),
        F.lit("/"),
        year.cast("string"),
        F.lit(DAILY_QUERY),
        user_id.cast("string"),
    )


def snapshot_url(base_url: Column, kind: Column) -> Column:
    return F.concat(base_url, kind)


def slot_key(slot: Column) -> Column:
    return F.concat(slot.cast("string"), F.lit(SLOT_FILE_SUFFIX))


def date_key(user_id: Column, day_of_year: Column, year: Column) -> Column:
    return F.concat(
        user_id.cast("string"), F.lit("_"), day_of_year.cast("string"), F.lit("_"), year.cast("string"), F.lit(".json")
    )


def is_ok(status: Column) -> Column:
    """Exactly 200; a null status (no answer) is not ok."""
    return F.coalesce(status == F.lit(OK_STATUS), F.lit(False))


def ok_filter(status: Column) -> Column:
    """Exactly 200, as a filter condition.

    In a WHERE clause a null status already drops the row, and the plain
    comparison can be pushed into the Parquet scan to skip row groups.
    """
    return status == F.lit(OK_STATUS)


def outcome(status: Column) -> Column:
    """'no_response' for a null status, 'ok' for 200, 'http_error' for anything else."""
    return (
        F.when(status.isNull(), F.lit("no_response"))
        .when(status == F.lit(OK_STATUS), F.lit("ok"))
        .otherwise(F.lit("http_error"))
    )


def outcome_from_flags(any_ok: Column, any_status: Column, any_row: Column) -> Column:
    """Outcome of a request from all its deliveries: ok beats http_error beats no_response."""
    return (
        F.when(any_ok, F.lit("ok"))
        .when(any_status, F.lit("http_error"))
        .when(any_row, F.lit("no_response"))
        .otherwise(F.lit("missing"))
    )
