"""tidemark: Spark jobs that plan, land, refresh and audit per-user, per-day JSON feeds.

A time-tracking service answers one JSON document per user per day.  The jobs in
this package turn a tenant roster and a trailing date window into a request
table, classify and land the answers byte for byte, keep the newest good
document per user and day, snapshot the tenant catalogs behind status and JSON
gates, and report coverage, failures and latency.  Everything is expressed as
DataFrame operations so that Catalyst plans it and the work scales out.

Layout:
  functions/  column expressions (dates, JSON checks, URLs, outcomes)
  sources/    table readers with explicit schemas, file scans
  operators/  DataFrame -> DataFrame building blocks
  sinks/      writers: landed table upserts, side tables, warehouse publish
  plans/      end-to-end jobs taking (spark, tables_dir)
  streaming/  Structured Streaming variants of the refresh and audits
"""

__version__ = "0.1.0"
