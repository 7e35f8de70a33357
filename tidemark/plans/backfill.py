"""Fetching tenants' whole history again, after their store was lost.

The service refuses requests when they come too fast, so they are sent again
until they get through, at the pace that the fetch finds out.  The history is
fetched in slices of dates.  Each slice is in the log as a whole or not at all,
and a restart begins with the first request that the log doesn't settle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import dates as D
from tidemark.operators import grid as G
from tidemark.operators.fetch import REFUSED
from tidemark.operators.responses import REQUEST_KEY
from tidemark.plans.extract import Fetch, daily_requests, new_runs
from tidemark.session import use_utc
from tidemark.sinks.log import append_answers, next_response_id
from tidemark.sinks.tables import path_exists, write_table
from tidemark.sources.tables import DAY_RESPONSES

#: Dates in a slice; what a stop can cost at most.
SLICE_DAYS = 30


def history_runs(runs: DataFrame) -> DataFrame:
    """One new run per tenant whose window reaches over all windows of its runs."""
    spans = runs.where("num_days > 0").groupBy("account").agg(
        F.max("as_of").alias("last"), F.min(D.window_start(F.col("as_of"), F.col("num_days"))).alias("first")
    )
    days = (F.datediff("last", "first") + 1).cast("int")
    return new_runs(runs).join(spans, "account").withColumns({"as_of": F.col("last"), "num_days": days}).drop("first", "last")


def settled(log: DataFrame) -> DataFrame:
    """Requests whose latest answer isn't a refusal; failures are final too."""
    return log.where(~F.col("status").eqNullSafe(REFUSED)).select(*REQUEST_KEY).distinct()


def outcomes(log: DataFrame) -> DataFrame:
    """Per settled request, how often it was refused and its final status and body."""
    refused = F.col("status").eqNullSafe(REFUSED)
    final = F.max_by(F.struct("status", "body"), F.when(~refused, F.struct("attempt", "response_id")))
    found = log.groupBy(*REQUEST_KEY, "account").agg(F.count_if(refused).cast("int").alias("n_refused"), final.alias("w"), F.bool_or(~refused).alias("done"))
    return found.where("done").select("run_id", "account", "user_id", "work_date", "n_refused", "w.status", "w.body")


def backfill_history(runs: DataFrame, users: DataFrame, fetch: Fetch, out: str, slice_days: int = SLICE_DAYS) -> DataFrame:
    """Fetch every valid user's every date that any run of the tenant covered.

    ``fetch`` resends refused requests and gives their number before each answer
    as ``refusals`` (partitioned_fetch with resend_refused).  Below ``out`` it
    writes the requests, the log of all answers, refusals included, and the
    successful bodies by work_date.  Called again with the same ``out`` after a
    stop, it keeps the planned requests and sends only those not settled yet.
    """
    spark = use_utc(runs.sparkSession)
    if path_exists(spark, f"{out}/requests/_SUCCESS"):
        requests = spark.read.parquet(f"{out}/requests")
    else:
        requests = write_table(daily_requests(history_runs(runs), users), f"{out}/requests", ("work_date",))

    # A few thousand dates at most, however many users there are.
    days = sorted(r.work_date for r in requests.select("work_date").distinct().collect())
    for i in range(0, len(days), slice_days):
        part = requests.where(F.col("work_date").between(days[i], days[min(i + slice_days, len(days)) - 1]))
        first_id = 1
        if path_exists(spark, f"{out}/log"):
            log = spark.read.schema(DAY_RESPONSES).parquet(f"{out}/log")
            part = part.join(settled(log), list(REQUEST_KEY), "left_anti")
            first_id = next_response_id(log)
        if not part.isEmpty():
            append_answers(fetch(part).withColumn("attempt", F.col("refusals") + 1), f"{out}/log", first_id)

    if not days:
        return outcomes(spark.createDataFrame([], DAY_RESPONSES))
    done = outcomes(spark.read.schema(DAY_RESPONSES).parquet(f"{out}/log"))
    write_table(done.where("status = 200"), f"{out}/landed", ("work_date",))
    return done
