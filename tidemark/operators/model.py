"""A fetch-failure model: the chance that a daily request fails.

Only what is known before sending is used: how often the tenant's requests
failed before, the attempt, the hour and weekday of the request, and how old
the requested date is relative to the run's as-of date.  A logistic regression
is trained with Spark ML, so both fitting and scoring run distributed, and its
size doesn't depend on the number of tenants.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import requests as R
from tidemark.operators.responses import distinct_responses


def failure_examples(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per distinct response with pre-send features, the run's as_of and the label."""
    slim = responses.select("response_id", "run_id", "account", "attempt", "status", "work_date", "requested_at")
    d = distinct_responses(slim, "run_id", "account", "attempt", "status", "work_date", "requested_at")
    age = F.datediff("as_of", "work_date")
    return d.join(runs.select("run_id", "as_of"), "run_id").select(
        "response_id",
        "account",
        "as_of",
        F.col("attempt").cast("double").alias("attempt_f"),
        F.hour("requested_at").cast("double").alias("hour_f"),
        F.dayofweek("requested_at").cast("double").alias("weekday_f"),
        F.greatest(age, F.lit(0)).cast("double").alias("age_f"),
        (~R.is_ok(F.col("status"))).cast("double").alias("failed"),
    )


#: A tenant's failure rate starts as that of all, weighing as much as this many requests.
PRIOR_REQUESTS = 100


def group_odds(train: DataFrame, group: str, label: str, name: str, prior: float) -> tuple[DataFrame, float]:
    """Log odds of ``label`` in each group of ``train``, as column ``name``, and those of all rows for new groups.

    Each group's rate starts as that of all, weighing as much as ``prior`` rows.
    """
    groups = train.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("f"))
    whole = groups.agg(F.sum("f") + 0.5, F.sum("n") + 1).first()
    rate = whole[0] / whole[1]
    p = (F.col("f") + prior * rate) / (F.col("n") + prior)
    return groups.select(group, F.log(p / (1 - p)).alias(name)), math.log(rate / (1 - rate))


def failure_model() -> Pipeline:
    onehot = OneHotEncoder(
        inputCols=["attempt_f", "hour_f", "weekday_f", "age_f"],
        outputCols=["attempt_v", "hour_v", "weekday_v", "age_v"],
        handleInvalid="keep",
    )
    assemble = VectorAssembler(
        inputCols=["tenant_odds", "attempt_v", "hour_v", "weekday_v", "age_v", "age_f"], outputCol="features"
    )
    lr = LogisticRegression(featuresCol="features", labelCol="failed", maxIter=100, regParam=1e-3)
    return Pipeline(stages=[onehot, assemble, lr])


def fetch_failure_model(responses: DataFrame, runs: DataFrame, split_date: dt.date) -> DataFrame:
    """Fit on runs before ``split_date`` and score every later response: p_fail in [0, 1]."""
    ex = failure_examples(responses, runs)
    train = ex.where(F.col("as_of") < F.lit(split_date))
    test = ex.where(F.col("as_of") >= F.lit(split_date))
    if train.isEmpty():
        # Nothing to learn from: every later request gets an uninformative 0.5.
        return test.select("response_id", F.lit(0.5).alias("p_fail"))
    odds, usual = group_odds(train, "account", "failed", "tenant_odds", PRIOR_REQUESTS)

    def with_odds(rows: DataFrame) -> DataFrame:
        return rows.join(odds, "account", "left").fillna(usual, ["tenant_odds"])

    scored = failure_model().fit(with_odds(train)).transform(with_odds(test))
    return scored.select("response_id", vector_to_array("probability")[1].alias("p_fail"))
