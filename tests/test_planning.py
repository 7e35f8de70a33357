import datetime as dt

from pyspark.sql import functions as F

from rows import d, person, run
from tidemark.operators import grid as G
from tidemark.operators import roster as RO
from tidemark.plans import reports
from tidemark.sources.tables import FETCH_RUNS, PEOPLE


def runs_df(spark, *rows):
    return spark.createDataFrame(list(rows), FETCH_RUNS)


def test_calendar_windows_cross_year_ends_and_leap_days(spark):
    cases = [
        ("2017-06-30", 60, "2017-05-02"),
        ("2017-02-07", 60, "2016-12-10"),
        ("2024-03-01", 60, "2024-01-02"),
        ("2018-01-10", 60, "2017-11-12"),
        ("2017-01-03", 60, "2016-11-05"),
        ("2017-01-10", 400, "2015-12-08"),
    ]
    runs = runs_df(spark, *[run(i, "acme", d(a), n) for i, (a, n, _) in enumerate(cases)])
    spine = G.date_spine(runs)
    got = {r.run_id: (r.n, r.oldest, r.max_off) for r in spine.groupBy("run_id").agg(
        F.count("*").alias("n"), F.min("work_date").alias("oldest"), F.max("day_offset").alias("max_off")).collect()}
    for i, (_, n, oldest) in enumerate(cases):
        assert got[i] == (n, d(oldest), n - 1)


def test_empty_window_gives_no_rows(spark):
    assert G.date_spine(runs_df(spark, run(1, "acme", d("2024-01-30"), 0))).count() == 0


def test_ordinal_date_is_calendar_day_of_year(spark):
    df = spark.createDataFrame([(d("2023-12-31"),), (d("2024-12-31"),), (d("2024-02-29"),), (d("2024-01-01"),)], "work_date date")
    got = {r.work_date: (r.year, r.day_of_year) for r in G.ordinal_date(df).collect()}
    assert got[d("2023-12-31")] == (2023, 365)
    assert got[d("2024-12-31")] == (2024, 366)
    assert got[d("2024-02-29")] == (2024, 60)
    assert got[d("2024-01-01")] == (2024, 1)


def test_batches_cut_newest_first_with_remainder_last(spark):
    people = spark.createDataFrame([person(0, "acme", 7)], PEOPLE)
    users = RO.valid_users(people)
    for days, expected in [(60, [5] * 12), (7, [5, 2]), (5, [5]), (3, [3])]:
        runs = runs_df(spark, run(1, "acme", d("2024-01-30"), days))
        got = [r.n_days for r in G.day_batches(runs, users).orderBy("batch_idx").collect()]
        assert got == expected
    runs = runs_df(spark, run(1, "acme", d("2024-01-30"), 7))
    b = G.day_batches(runs, users).orderBy("batch_idx").collect()
    assert (b[0].first_date, b[0].last_date) == (d("2024-01-26"), d("2024-01-30"))
    assert (b[1].first_date, b[1].last_date) == (d("2024-01-24"), d("2024-01-25"))


def test_workload_reports_batches_and_requests_apart(spark):
    people = spark.createDataFrame([person(0, "acme", 7), person(1, "acme", 3)], PEOPLE)
    runs = runs_df(spark, run(1, "acme", d("2024-01-30"), 7), run(2, "empty", d("2024-01-30"), 7))
    got = {r.run_id: r for r in G.workload_summary(runs, RO.users_per_account(people)).collect()}
    assert (got[1].n_users, got[1].batches_per_user, got[1].n_batches, got[1].n_requests) == (2, 2, 4, 14)
    assert (got[2].n_users, got[2].batches_per_user, got[2].n_batches, got[2].n_requests) == (0, 2, 0, 0)
    assert got[1].n_snapshot_requests == 4


def test_slots_follow_roster_order_newest_day_first(spark):
    people = spark.createDataFrame([person(0, "acme", 7), person(1, "acme", 3)], PEOPLE)
    runs = runs_df(spark, run(1, "acme", d("2024-01-30"), 7))
    seq = {(r.user_id, r.work_date): r.slot for r in G.request_sequence(runs, RO.valid_users(people)).collect()}
    assert sorted(v for (u, _), v in seq.items() if u == 7) == list(range(0, 7))
    assert sorted(v for (u, _), v in seq.items() if u == 3) == list(range(7, 14))
    assert seq[(7, d("2024-01-30"))] == 0 and seq[(7, d("2024-01-24"))] == 6


def test_url_and_legacy_names(spark):
    from tidemark.functions import requests as R

    df = spark.createDataFrame([("https://acme.tracker.invalid/", 7, d("2017-02-07"))], "base string, uid long, day date")
    r = df.select(
        R.daily_url(F.col("base"), F.dayofyear("day"), F.year("day"), F.col("uid")).alias("url"),
        R.date_key(F.col("uid"), F.dayofyear("day"), F.year("day")).alias("key"),
        R.slot_key(F.lit(12)).alias("slot"),
    ).first()
    assert r.url == "https://acme.tracker.invalid/daily/38/2017?slim=1&of_user=7"
    assert r.key == "7_38_2017.json"
    assert r.slot == "12entry.json"


def test_fetch_schedule_pauses_before_every_batch(spark, tables):
    folder = tables(
        people=[person(0, "acme", 7), person(1, "acme", 3)],
        fetch_runs=[run(1, "acme", d("2024-01-30"), 7, started=dt.datetime(2024, 1, 30, 3, 0, 0))],
    )
    got = {(r.user_id, r.work_date): (r.wave, r.earliest_send) for r in reports.fetch_schedule(spark, folder).collect()}
    assert got[(7, d("2024-01-30"))] == (0, dt.datetime(2024, 1, 30, 3, 0, 10))
    assert got[(7, d("2024-01-24"))] == (1, dt.datetime(2024, 1, 30, 3, 0, 20))
    assert got[(3, d("2024-01-30"))] == (2, dt.datetime(2024, 1, 30, 3, 0, 30))


def test_grid_has_users_times_days_unique_keys(spark, sf001):
    grid = reports.user_day_grid(spark, sf001)
    n = grid.count()
    assert grid.select("run_id", "user_id", "work_date").distinct().count() == n
    workload = reports.workload_summary(spark, sf001).agg(F.sum("n_requests")).first()[0]
    assert n == workload
