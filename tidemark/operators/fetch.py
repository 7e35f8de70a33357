"""Parallel fetch of planned requests from the tenant's service.

The only step that leaves Spark: each task sends its share of requests
through a ``transport`` and records status, body and timing.  The request
table is spread over ``parallelism`` tasks, and a global rate cap is split
evenly between them, because more executors cannot raise a remote quota.
Below its share every task finds its own pace: a refusal (status 429) halves
it and is waited out for as long as the service asks, answers raise it again
step by step.  Tasks that share a quota so settle on it without talking to
each other.

A fetch has side effects, so its result must be written once (the response
log) and every later step must read that log, never re-run the fetch: each
action on an unwritten fetch would send the requests again.
"""

from __future__ import annotations

import base64
import json
import sys
import time
import urllib.error
import urllib.request
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from datetime import datetime, timezone
from email.utils import parsedate_to_datetime

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Gives status and body of a request and, if it knows, the seconds to wait before the next one.
Transport = Callable[[object], "tuple[int | None, bytes | None] | tuple[int | None, bytes | None, float | None]"]

REFUSED = 429
#: Answers in one batch of rows.
BATCH = 1000

FETCH_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
]


class HttpTransport:
    """GET with basic auth and JSON headers; a transport failure gives (None, None).

    An HTTP error status is an answer, not a failure: its status and body are kept.
    """

    def __init__(self, username: str = "", password: str = "", timeout: float = 30.0, user_agent: str = "tidemark"):
        self.username = username
        self.password = password
        self.timeout = timeout
        self.user_agent = user_agent

    def _request(self, url: str) -> urllib.request.Request:
        req = urllib.request.Request(url)
        req.add_header("Accept", "application/json")
        req.add_header("Content-Type", "application/json")
        req.add_header("User-Agent", self.user_agent)
        if self.username or self.password:
            token = base64.b64encode(f"{self.username}:{self.password}".encode()).decode()
            req.add_header("Authorization", f"Basic {token}")
        return req

    def __call__(self, url: str):
        try:
            with urllib.request.urlopen(self._request(url), timeout=self.timeout) as resp:
                return int(resp.status), resp.read()
        except urllib.error.HTTPError as err:
            return int(err.code), err.read(), header_pause(err.headers.get("Retry-After"))
        except Exception:
            return None, None


def header_pause(value: str | None) -> float | None:
    """Seconds that a Retry-After header asks for, as a number or a date."""
    if value is None:
        return None
    try:
        return max(0.0, float(value))
    except ValueError:
        pass
    try:
        return max(0.0, (parsedate_to_datetime(value) - datetime.now(timezone.utc)).total_seconds())
    except (TypeError, ValueError):
        return None


def body_pause(body: bytes | None) -> float:
    """Seconds that a refusal's JSON body asks for in ``retry_after``; 0 if it doesn't."""
    try:
        return max(0.0, float(json.loads(body)["retry_after"]))
    except (TypeError, ValueError, KeyError):
        return 0.0


class WallClock:
    now = staticmethod(time.monotonic)
    sleep = staticmethod(time.sleep)


class Pace:
    """When one task may send its next request.

    ``share`` is the most requests a second it may send; None for no limit, and
    then refusals are only waited out.  A refusal halves the rate, down to a
    64th of the share, and each answer gives back a 50th of the share.
    """

    def __init__(self, share: float | None, clock=WallClock):
        self.share = self.rate = share
        self.clock = clock
        self.next_at = 0.0

    def wait(self) -> None:
        now = self.clock.now()
        if now < self.next_at:
            self.clock.sleep(self.next_at - now)
            now = self.next_at
        if self.rate:
            self.next_at = now + 1.0 / self.rate

    def refused(self, pause: float) -> None:
        if self.rate:
            self.rate = max(self.rate / 2, self.share / 64)
        self.next_at = max(self.next_at, self.clock.now() + pause)

    def answered(self) -> None:
        if self.rate:
            self.rate = min(self.share, self.rate + self.share / 50)


def _timed_call(transport: Transport, request):
    sent = pd.Timestamp.now(tz="UTC")
    status, body, *pause = transport(request)
    got = pd.Timestamp.now(tz="UTC") if status is not None else None
    return (status, body, sent, got), pause[0] if pause else None


def answers(
    requests: Iterable, transport: Transport, pace: Pace, pool: ThreadPoolExecutor, concurrency: int, resend: bool
) -> Iterator[tuple[int, int, tuple]]:
    """Each answer as it comes: the request's position, its refusals so far, and (status, body, sent, received).

    With ``resend`` a refused request is sent again, after those still waiting, until it isn't refused.
    """
    todo = deque((i, request, 0) for i, request in enumerate(requests))
    flying = {}
    while todo or flying:
        while todo and len(flying) < concurrency:
            i, request, refusals = todo.popleft()
            pace.wait()
            flying[pool.submit(_timed_call, transport, request)] = i, request, refusals
        for done in wait(flying, return_when=FIRST_COMPLETED).done:
            i, request, refusals = flying.pop(done)
            answer, pause = done.result()
            yield i, refusals, answer
            if answer[0] != REFUSED:
                pace.answered()
                continue
            pace.refused(body_pause(answer[1]) if pause is None else pause)
            if resend:
                todo.append((i, request, refusals + 1))


def _fetch_partitions(transport: Transport, share: float | None, concurrency: int, argument: str, resend: bool, clock):
    def rows(pdf: pd.DataFrame, found: list[tuple[int, int, tuple]]) -> pd.DataFrame:
        out = pdf.iloc[[i for i, _, _ in found]].reset_index(drop=True)
        status, body, sent, received = zip(*[answer for _, _, answer in found])
        out["status"] = pd.array(status, dtype="Int32")
        out["body"] = body
        out["requested_at"] = pd.to_datetime(pd.Series(sent), utc=True)
        out["received_at"] = pd.to_datetime(pd.Series(received), utc=True)
        return out.assign(refusals=[n for _, n, _ in found]) if resend else out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pace = Pace(share, clock)
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for pdf in batches:
                found = []
                for answer in answers(pdf[argument], transport, pace, pool, max(1, concurrency), resend):
                    found.append(answer)
                    if len(found) == BATCH:
                        yield rows(pdf, found)
                        found = []
                if found:
                    yield rows(pdf, found)

    return run


def partitioned_fetch(
    requests: DataFrame,
    transport: Transport,
    parallelism: int,
    max_rate: float | None = None,
    concurrency: int = 5,
    argument: str = "url",
    resend_refused: bool = False,
    clock=WallClock,
) -> DataFrame:
    """Resolve each request row to status, body and times.

    The transport is called with the value of the column ``argument``.

    ``max_rate`` is requests per second for the whole job; each of the
    ``parallelism`` tasks gets an equal share and keeps up to ``concurrency``
    requests in flight, so waiting on the network overlaps.  Tasks go slower
    after refusals and never faster than their share.

    A refused request is final, with one row per request, unless
    ``resend_refused`` is set.  Then it is sent again until it isn't refused, and
    every answer is a row, with the request's earlier ``refusals``.

    Speculative execution should stay off so that no request is sent twice on
    purpose; task retries can still repeat a GET, which is safe for reads.
    ``clock`` has now() and sleep(seconds).
    """
    # Executors need no installation of this module: what tasks use of it travels with them.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    fields = FETCH_FIELDS + [T.StructField("refusals", T.IntegerType())] * resend_refused
    schema = T.StructType([f for f in requests.schema.fields if f.name not in {x.name for x in fields}] + fields)
    share = (max_rate / parallelism) if max_rate else None
    base = requests.select(*[f.name for f in schema.fields if f.name in requests.columns])
    run = _fetch_partitions(transport, share, concurrency, argument, resend_refused, clock)
    return base.repartition(parallelism).mapInPandas(run, schema)
