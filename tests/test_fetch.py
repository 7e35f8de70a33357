import datetime as dt
import sys
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle

from tidemark.operators.fetch import Pace, answers, body_pause, header_pause, partitioned_fetch


class FakeService:
    """An in-process stand-in for the tenant's service; answers are made up."""

    def __call__(self, url):
        if url.endswith("of_user=3"):
            return None, None
        if "daily/2/" in url:
            return 429, b'{"message":"slow down"}'
        return 200, b'{"day_entries":[]}'


def test_fetch_resolves_every_request_once(spark, tmp_path):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    rows = [(1, u, dt.date(2024, 1, day), f"https://acme.tracker.invalid/daily/{day}/2024?slim=1&of_user={u}") for u in (1, 2, 3) for day in (1, 2, 3)]
    req = spark.createDataFrame(rows, "run_id long, user_id long, work_date date, url string")
    out = partitioned_fetch(req, FakeService(), parallelism=3)
    out.write.parquet(str(tmp_path / "log"))
    log = spark.read.parquet(str(tmp_path / "log")).collect()
    assert len(log) == 9
    by = {(r.user_id, r.work_date.day): (r.status, r.received_at is None) for r in log}
    assert by[(3, 1)] == (None, True)
    assert by[(1, 2)] == (429, False)
    assert by[(2, 3)] == (200, False)


def test_pace_spaces_calls():
    import time

    pace = Pace(50.0)
    t0 = time.monotonic()
    for _ in range(6):
        pace.wait()
    assert time.monotonic() - t0 >= 5 / 50.0 - 1e-3


class MadeUpClock:
    """Time that passes only by sleeping."""

    def __init__(self):
        self.time = 0.0

    def now(self):
        return self.time

    def sleep(self, seconds):
        self.time += seconds


class ThrottlingService:
    """Grants ``rate`` requests a second, saved up for a second at most; made up for these tests."""

    def __init__(self, clock, rate, pause=None):
        self.clock, self.rate, self.pause = clock, rate, pause
        self.saved, self.at = rate, 0.0
        self.sent = []

    def __call__(self, request):
        now = self.clock.now()
        self.saved, self.at = min(self.rate, self.saved + (now - self.at) * self.rate), now
        self.sent.append((now, request))
        if self.saved < 1:
            return 429, b"", self.pause
        self.saved -= 1
        return 200, b"{}"


class FixedPace(Pace):
    def refused(self, pause):
        pass


def send(pace_type, share, **service):
    clock = MadeUpClock()
    asked = ThrottlingService(clock, **service)
    with ThreadPoolExecutor(1) as pool:
        found = list(answers(range(2000), asked, pace_type(share, clock), pool, 1, True))
    assert sorted(i for i, _, (status, *_) in found if status == 200) == list(range(2000))
    return asked.sent, sum(status == 429 for _, _, (status, *_) in found), clock.time


def test_refusals_slow_a_task_down():
    _, fixed, _ = send(FixedPace, 100.0, rate=20)
    sent, refused, took = send(Pace, 100.0, rate=20)
    assert refused < fixed / 5
    assert took < 2 * 2000 / 20  # and little of the quota is left unused
    gaps = [b[0] - a[0] for a, b in zip(sent, sent[1:])]
    assert min(gaps) >= 1 / 100 - 1e-9  # never above the share


def test_a_task_recovers_after_a_refusal():
    pace = Pace(100.0, MadeUpClock())
    pace.refused(0)
    assert pace.rate == 50
    for _ in range(25):
        pace.answered()
    assert pace.rate == 100


def test_asked_pauses_are_kept():
    sent, refused, _ = send(Pace, 100.0, rate=50, pause=7.0)
    assert refused
    seen, times = set(), [t for t, _ in sent]
    for (a, request), b in zip(sent, times[1:]):
        if sum(r == request for _, r in sent) > 1 and request not in seen:  # its first try was refused
            assert b - a >= 7 - 1e-9
        seen.add(request)


def test_pauses_are_read_from_header_or_body():
    assert header_pause("12") == 12 and header_pause(None) is None and header_pause("soon") is None
    assert header_pause("Wed, 21 Oct 2015 07:28:00 GMT") == 0
    assert body_pause(b'{"retry_after": 3.5}') == 3.5
    assert [body_pause(b) for b in (None, b"", b"<html>", b"[]", b'{"retry_after": null}', b'{"retry_after": -1}')] == [0] * 6


class RefusesFirst:
    """Refuses every request of user 2 twice; made up for this test."""

    def __init__(self):
        self.asked = {}

    def __call__(self, url):
        self.asked[url] = self.asked.get(url, 0) + 1
        return (429, b"wait") if url.endswith("=2") and self.asked[url] < 3 else (200, b"{}")


def test_every_answer_of_a_refused_request_is_a_row(spark, tmp_path):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    req = spark.createDataFrame([(u, f"https://acme.tracker.invalid/daily/1/2024?slim=1&of_user={u}") for u in (1, 2, 3)], "user_id long, url string")
    partitioned_fetch(req, RefusesFirst(), parallelism=2, resend_refused=True).write.parquet(str(tmp_path / "log"))
    rows = sorted((r.user_id, r.refusals, r.status) for r in spark.read.parquet(str(tmp_path / "log")).collect())
    assert rows == [(1, 0, 200), (2, 0, 429), (2, 1, 429), (2, 2, 200), (3, 0, 200)]


def test_a_fetch_leaves_the_rest_of_the_package_alone(spark):
    from tidemark.functions import json as J

    partitioned_fetch(spark.createDataFrame([("x",)], "url string"), FakeService(), parallelism=1)
    assert len(cloudpickle.dumps(J.json_string)) < 200  # by name, not by value


def test_resume_fetches_only_unanswered_requests(spark, tables, tmp_path):
    from rows import d, person, response, run
    from tidemark.plans import jobs

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    folder = tables(
        people=[person(0, "acme", 1), person(1, "acme", 2)],
        fetch_runs=[run(1, "acme", d("2024-01-03"), 3, finished=False), run(2, "acme", d("2024-01-10"), 3)],
        day_responses=[response(10, 1, "acme", 1, d("2024-01-03"), 200), response(11, 1, "acme", 1, d("2024-01-02"), None, None)],
    )
    log = str(tmp_path / "log")
    fetched = jobs.resume_stopped_runs_fetch(spark, folder, FakeService(), log, parallelism=2).collect()
    keys = sorted((r.user_id, r.work_date.day) for r in fetched)
    assert keys == [(1, 1), (2, 1), (2, 2), (2, 3)]
    assert all(r.response_id > 11 for r in fetched) and len({r.response_id for r in fetched}) == 4
    assert all(r.run_id == 1 and r.attempt == 1 for r in fetched)


class SlowService:
    """Answers after a short delay, like a remote service; answers are made up."""

    def __call__(self, url):
        import time

        time.sleep(0.1)
        return 200, b"{}"


def test_requests_overlap_inside_a_task(spark, tmp_path):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    rows = [(i, f"https://acme.tracker.invalid/daily/{i}/2024?slim=1&of_user=1") for i in range(1, 11)]
    req = spark.createDataFrame(rows, "user_id long, url string")
    partitioned_fetch(req, SlowService(), parallelism=1, concurrency=5).write.parquet(str(tmp_path / "log"))
    sent = sorted(r.requested_at for r in spark.read.parquet(str(tmp_path / "log")).collect())
    # ten calls of 0.1 s each, five at a time: the last is sent well before 1 s
    assert (sent[-1] - sent[0]).total_seconds() < 0.6
