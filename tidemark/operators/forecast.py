"""How many hours recent days will hold once everyone has logged their time.

Hours known after a run are compared with those known after the tenant's next
run, which tells what share of a day's hours is in at each age.  What is
still missing is then that share of the tenant's usual hours on such a
weekday, so a day on which nobody has logged anything yet isn't taken for a
day without work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.operators import grid as G
from tidemark.operators import refresh as RF
from tidemark.operators.entries import entries_array


def hour_changes(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """By how much each run changed the hours known of an account's date: account, work_date, run_id, change."""
    hours = F.aggregate(
        F.coalesce(entries_array(F.col("body")), F.array()),
        F.lit(0.0),
        lambda total, e: total + F.coalesce(J.json_number(J.field(e, "hours")), F.lit(0.0)),
    )
    documents = RF.candidates(responses, runs).select(*RF.LANDED_KEY, *RF.ORDER, hours.alias("hours")).distinct()
    before = F.lag("hours", 1, 0.0).over(Window.partitionBy(*RF.LANDED_KEY).orderBy(*RF.ORDER))
    changes = documents.withColumn("change", F.col("hours") - before)
    return changes.groupBy("account", "work_date", "run_id").agg(F.sum("change").alias("change"))


def shares_known(changes: DataFrame, runs: DataFrame) -> dict[int, float]:
    """The share of a day's final hours that is known, by the day's age in days at the run.

    It is the product of the shares from one run to the next, until the day has
    left the window.  There is at most one entry for each age in the longest window.

    Only dates after the account's first run count.  Older ones were all new to
    that run, and the gaps that it left grow closed later at any age.
    """
    firsts = runs.groupBy("account").agg(F.min("as_of").alias("first_as_of"))
    dates = G.date_spine(runs).join(runs.select("run_id", "account", "as_of"), "run_id").join(firsts, "account")
    dates = dates.where(F.col("work_date") > F.col("first_as_of"))
    order = Window.partitionBy("account", "work_date").orderBy("as_of", "run_id")
    known = dates.join(changes, ["account", "work_date", "run_id"], "left").withColumns(
        {"known": F.sum(F.coalesce("change", F.lit(0.0))).over(order), "next_as_of": F.lead("as_of").over(order)}
    )
    steps = known.withColumn("next_known", F.lead("known").over(order)).where("next_as_of IS NOT NULL")
    ages = steps.groupBy("day_offset").agg(
        F.sum("known").alias("known"),
        F.sum("next_known").alias("next"),
        F.avg(F.datediff("next_as_of", "as_of")).alias("step"),
    )
    found = {r.day_offset: r for r in ages.collect()}
    shares = {}
    for age in sorted(found, reverse=True):
        r = found[age]
        step = min(r.known / r.next, 1.0) if r.next > 0 else 1.0
        shares[age] = max(step, 0.0) * shares.get(age + max(1, round(r.step)), 1.0)
    return shares


def late_hours_forecast(changes: DataFrame, runs: DataFrame) -> DataFrame:
    """Known and expected hours of each account and date in the window of its latest run.

    ``changes`` are the ``hour_changes`` of ``runs``, which are read twice.
    """
    shares = shares_known(changes, runs)
    share = F.lit(1.0)
    if shares:
        table = F.create_map(*[F.lit(v) for pair in shares.items() for v in pair])
        share = F.coalesce(F.try_element_at(table, F.col("day_offset")), F.lit(1.0))
    latest = G.latest_runs(runs)
    totals = changes.groupBy("account", "work_date").agg(F.greatest(F.sum("change"), F.lit(0.0)).alias("hours"))
    days = (
        G.date_spine(latest)
        .join(latest.select("run_id", "account"), "run_id")
        .join(totals, ["account", "work_date"], "left")
        .select("account", "work_date", F.coalesce("hours", F.lit(0.0)).alias("hours_known"), share.alias("share"))
    )
    alike = Window.partitionBy("account", F.dayofweek("work_date"))
    usual = F.coalesce(F.try_divide(F.sum("hours_known").over(alike), F.sum("share").over(alike)), F.lit(0.0))
    return days.select("account", "work_date", "hours_known", (F.col("hours_known") + (1 - F.col("share")) * usual).alias("hours_expected"))
