"""Fetching a tenant's whole history again, with refusals and a stop in between."""

from collections import Counter

import pytest

from rows import d, run
from tidemark.operators.fetch import partitioned_fetch
from tidemark.plans.backfill import backfill_history
from tidemark.sources.tables import FETCH_RUNS


def service(fails_on=None):
    """Made-up service: refuses user 2 twice and has no answer for 3 January; stops the job at ``fails_on``."""
    asked = Counter()

    def transport(url):
        asked[url] += 1
        if fails_on and fails_on in url:
            raise RuntimeError("the machine stops here")
        if url.endswith("=2") and asked[url] < 3:
            return 429, b"wait"
        return (None, None) if "/3/2024" in url else (200, url.encode())

    sent = []

    def fetch(requests):
        sent.append(requests.count())
        return partitioned_fetch(requests, transport, 2, resend_refused=True)

    return fetch, sent


@pytest.fixture
def tables_of_two(spark):
    runs = [run(1, "acme", d("2023-12-31"), 2), run(2, "acme", d("2024-01-04"), 3), run(3, "beta", d("2024-01-01"), 1)]
    users = spark.createDataFrame([("acme", 1), ("acme", 2), ("gone", 5)], "account string, user_id long")
    return spark.createDataFrame(runs, FETCH_RUNS), users


def expected():
    days = {"364/2023": "2023-12-30", "365/2023": "2023-12-31"} | {f"{i}/2024": f"2024-01-0{i}" for i in range(1, 5)}
    for user in (1, 2):
        for path, day in days.items():
            url = f"https://acme.tracker.invalid/daily/{path}?slim=1&of_user={user}".encode()
            known = (None, None) if day == "2024-01-03" else (200, url)
            yield (user, d(day), 2 * (user == 2), *known)


def rows(df):
    return sorted((r.user_id, r.work_date, r.n_refused, r.status, r.body and bytes(r.body)) for r in df.collect())


def test_history_is_fetched_across_refusals(spark, tables_of_two, tmp_path):
    fetch, sent = service()
    out = str(tmp_path / "out")
    assert rows(backfill_history(*tables_of_two, fetch, out)) == sorted(expected())
    log = spark.read.parquet(f"{out}/log").collect()
    assert len({r.response_id for r in log}) == len(log) == 12 + 2 * 6
    assert spark.read.parquet(f"{out}/landed").count() == 10
    assert rows(backfill_history(*tables_of_two, fetch, out)) == sorted(expected()) and sent == [12]


def test_a_stopped_backfill_goes_on_where_it_stopped(tables_of_two, tmp_path):
    out = str(tmp_path / "out")
    fetch, sent = service(fails_on="/2/2024")
    with pytest.raises(Exception, match="the machine stops here"):
        backfill_history(*tables_of_two, fetch, out, slice_days=2)
    assert sent == [4, 4]
    fetch, sent = service()
    assert rows(backfill_history(*tables_of_two, fetch, out, slice_days=3)) == sorted(expected())
    assert sent == [2, 6]


def test_no_users(spark, tables_of_two, tmp_path):
    runs, users = tables_of_two
    assert backfill_history(runs, users.where("false"), service()[0], str(tmp_path / "out")).collect() == []
