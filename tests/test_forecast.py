"""The forecast of late hours against what was logged in the end."""

import pytest
from pyspark.sql import functions as F

import brute
from tidemark.plans import jobs


def totals(folder, last_date=None):
    """Hours by account and date in the documents landed from runs up to ``last_date``."""
    runs, best = brute.runs(folder), {}
    for r in brute.distinct_responses(folder):
        own = runs.get(r["run_id"])
        usable = own and (last_date is None or own["as_of"] <= last_date)
        if usable and r["status"] == 200 and 0 <= (own["as_of"] - r["work_date"]).days < own["num_days"]:
            key, order = (r["account"], r["user_id"], r["work_date"]), (own["as_of"], r["run_id"], r["attempt"], r["response_id"])
            if key not in best or order > best[key][0]:
                best[key] = order, r["body"]
    sums = {}
    for (account, _, day), (_, body) in best.items():
        v = brute.parse(body)
        entries = v.get("day_entries") if isinstance(v, dict) else None
        hours = [brute.as_num(e.get("hours")) or 0.0 for e in entries if isinstance(e, dict)] if isinstance(entries, list) else []
        sums[account, day] = sums.get((account, day), 0.0) + sum(hours)
    return sums


def test_forecast_beats_the_known_hours(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = jobs.late_hours_forecast(spark, folder).collect()
    known, final = totals(folder, jobs.FORECAST_DATE), totals(folder)
    for r in found:
        assert r.hours_known == pytest.approx(known.get((r.account, r.work_date), 0.0)) and r.hours_expected >= 0
    last = [final.get((r.account, r.work_date), 0.0) for r in found]

    def squares(column):
        return sum((r[column] - f) ** 2 for r, f in zip(found, last))

    def miss(column):
        return abs(sum(r[column] for r in found) - sum(last))

    assert len(found) >= 1000
    assert squares("hours_expected") <= squares("hours_known")
    assert miss("hours_expected") <= miss("hours_known") / 2


def test_later_runs_are_not_used(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    early = str(tmp_path)
    spark.read.parquet(f"{folder}/fetch_runs.parquet").where(F.col("as_of") <= F.lit(jobs.FORECAST_DATE)).write.parquet(f"{early}/fetch_runs.parquet")
    spark.read.parquet(f"{folder}/day_responses.parquet").write.parquet(f"{early}/day_responses.parquet")
    whole, cut = (sorted((r.account, r.work_date, round(r.hours_expected, 9)) for r in jobs.late_hours_forecast(spark, f).collect()) for f in (folder, early))
    assert whole == cut
