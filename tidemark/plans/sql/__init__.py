"""Reference SQL of the reports, one file per query, for DuckDB over the same tables.

Each file states in plain SQL what its report returns; tests run it over views
named like the tables and compare with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
