"""Shared inputs of the jobs: tables, valid users, user counts and catalogs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.operators import billing as B
from tidemark.operators import catalog as C
from tidemark.operators import refresh as RF
from tidemark.operators import roster as RO
from tidemark.session import use_utc
from tidemark.sources.tables import Tables


def catalog_records(docs: DataFrame) -> DataFrame:
    """Latest records of every catalog in ``docs`` with the fields reports use."""
    inner = F.col("inner")
    return C.latest_records(docs).select(
        "account",
        "entity",
        "record_id",
        J.json_string(J.field(inner, "name")).alias("name"),
        J.json_bool(J.field(inner, "active")).alias("active"),
        J.json_int(J.field(inner, "client_id")).alias("client_id"),
        J.json_bool(J.field(inner, "billable")).alias("billable"),
    )


class Extract:
    """The extract's tables in one folder plus the derived inputs most jobs share."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = use_utc(spark)
        self.tables = Tables(spark, tables_dir)

    @property
    def people(self) -> DataFrame:
        return self.tables.people

    @property
    def runs(self) -> DataFrame:
        return self.tables.fetch_runs

    @property
    def responses(self) -> DataFrame:
        return self.tables.day_responses

    @property
    def docs(self) -> DataFrame:
        return self.tables.snapshot_docs

    @property
    def entry_files(self) -> DataFrame:
        return self.tables.entry_files

    @cached_property
    def users(self) -> DataFrame:
        return RO.valid_users(self.people)

    @cached_property
    def user_ids(self) -> DataFrame:
        """Valid (account, user_id) pairs without positions, for audits that only
        need to know whether a user is planned."""
        return RO.valid_user_ids(self.people)

    @cached_property
    def user_counts(self) -> DataFrame:
        return RO.users_per_account(self.people)

    @cached_property
    def landed(self) -> DataFrame:
        """Current landed documents computed from the whole response log."""
        return RF.keyed_refresh(self.responses, self.runs)

    @cached_property
    def landed_keys(self) -> DataFrame:
        """Landed (account, user_id, work_date) keys and winning run_id, without bodies."""
        return RF.landed_keys(self.responses, self.runs)

    @cached_property
    def names(self) -> B.Names:
        """What names the parts of time entries."""
        return B.Names.of(self.people, catalog_records(self.docs))

    def catalog(self, entity: str) -> DataFrame:
        """Latest records of one catalog entity with the fields reports use."""
        return catalog_records(self.docs.where(F.col("entity") == entity)).drop("entity")
