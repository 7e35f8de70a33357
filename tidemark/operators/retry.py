"""Which failed requests to send again when only some can be.

A failed request's chance of success is learned from earlier runs: how often
requests that ended with the same status, and those of the same tenant, came
through later, whether its user is still in the roster, and how much of the
user's window failed with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import requests as R
from tidemark.operators.model import group_odds
from tidemark.operators.ranking import first_rows
from tidemark.operators.responses import REQUEST_KEY

FEATURES = ["status_odds", "tenant_odds", "listed", "failed_share"]
#: Chances are rounded to this unit, so that equal ones are equal in every run.
UNIT = 10**9


def failed_requests(responses: DataFrame, runs: DataFrame, users: DataFrame) -> DataFrame:
    """Every request whose first attempt failed, with what is known then and whether a later attempt succeeded.

    ``later_ok`` is 1 or 0, or null without a later attempt.  ``users`` are the
    (account, user_id) of the roster.
    """
    ok, first = R.is_ok(F.col("status")), F.col("attempt") == 1
    asked = responses.groupBy(*REQUEST_KEY).agg(
        F.min("account").alias("account"),
        F.bool_or(F.when(first, ok)).alias("first_ok"),
        F.max(F.when(first, F.coalesce("status", F.lit(0)))).alias("first_status"),
        F.max(F.when(F.col("attempt") > 1, ok.cast("double"))).alias("later_ok"),
    ).where("first_ok IS NOT NULL")
    shares = asked.groupBy("run_id", "user_id").agg(F.avg((~F.col("first_ok")).cast("double")).alias("failed_share"))
    listed = users.select("account", "user_id", F.lit(1.0).alias("listed"))
    return (
        asked.where(~F.col("first_ok"))
        .join(runs.select("run_id", "as_of"), "run_id")
        .join(shares, ["run_id", "user_id"])
        .join(listed, ["account", "user_id"], "left")
        .withColumn("listed", F.coalesce("listed", F.lit(0.0)))
        .drop("first_ok")
    )


def retry_chances(failed: DataFrame, split: dt.date) -> DataFrame:
    """Chance of success, ``p_success``, of the failed requests of runs from ``split`` on.

    Without both successes and failures in earlier runs it is the same for all.
    """
    new = failed.where(F.col("as_of") >= F.lit(split))
    known = failed.where((F.col("as_of") < F.lit(split)) & F.col("later_ok").isNotNull())
    n, good = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("later_ok"), F.lit(0.0))).first()
    if good in (0, n):
        chance = F.lit((good + 0.5) / (n + 1))
    else:
        by_status, usual = group_odds(known, "first_status", "later_ok", "status_odds", prior=10)
        by_tenant, _ = group_odds(known, "account", "later_ok", "tenant_odds", prior=10)

        def features(rows: DataFrame) -> DataFrame:
            rows = rows.join(by_status, "first_status", "left").join(by_tenant, "account", "left")
            return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.fillna(usual, ["status_odds", "tenant_odds"]))

        model = LogisticRegression(labelCol="later_ok", regParam=1e-2).fit(features(known))
        new = model.transform(features(new))
        chance = vector_to_array("probability")[1]
    return new.select(*REQUEST_KEY, "account", (F.round(chance * UNIT) / UNIT).alias("p_success"))


def within_budget(chances: DataFrame, budget: int) -> DataFrame:
    """Mark exactly ``budget`` requests (or all, if there are fewer) as ``selected``, those with the best chances.

    Ties go to the lower run_id, user_id and work_date.  ``chances`` is read
    several times and should be stored.
    """
    best_first = F.round(-F.col("p_success") * UNIT).cast("long")
    order = [best_first, F.col("run_id"), F.col("user_id"), F.unix_date("work_date")]
    return chances.withColumn("selected", first_rows(chances, budget, order))
