"""The fetch job: forecast requests, answered in written rounds.

The requests are written once, each with its own number. Every round asks the service for the
requests that have no success so far and writes all answers, failures included, before the next
round starts. A finished task's answers stay on shared storage, so a lost executor repeats only the
calls of its unfinished tasks, and a restarted job goes on with the first unfinished round.

A service is a function ``(requests, attempt) -> answers``: the request rows with ``answered_at``,
``http_status`` and ``body``. A request that got no answer has a null status.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from . import published

Service = Callable[[DataFrame, int], DataFrame]
#: One call: the request and a time limit in seconds give a status and a body.
Transport = Callable[[dict, float], tuple[int, str]]

TIMEOUT_S = 30.0
ATTEMPTS = 4
RETRY_DELAY_S = 60.0
#: Calls of one task; so many are repeated at most when an executor is lost.
CALLS_PER_TASK = 16

_ANSWER = "answered_at timestamp, http_status int, body string"


def http_transport(base_url: str) -> Transport:
    """A transport issuing ``GET base_url?...`` with the request's parameters."""

    def call(request: dict, timeout_s: float) -> tuple[int, str]:
        names = ("latitude", "longitude", "daily", "past_days", "forecast_days", "timezone")
        url = f"{base_url}?{urllib.parse.urlencode({name: request[name] for name in names})}"
        try:
            with urllib.request.urlopen(url, timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")

    return call


def calling_service(transport: Transport, timeout_s: float = TIMEOUT_S, calls_per_task: int = CALLS_PER_TASK) -> Service:
    """A service that calls ``transport`` once for each request, on the executors.

    A call that raises an error got no answer; the error's text becomes the body.
    """

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for requests in batches:
            for request in requests.to_dict("records"):
                try:
                    status, body = transport(request, timeout_s)
                except Exception as exc:
                    status, body = None, f"{type(exc).__name__}: {exc}"
                answer = {"answered_at": dt.datetime.now(dt.timezone.utc), "http_status": status, "body": body}
                yield pd.DataFrame([{**request, **answer}]).astype({"http_status": "Int32"})

    def service(requests: DataFrame, attempt: int) -> DataFrame:
        tasks = -(-requests.count() // calls_per_task)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in requests.schema)
        return requests.repartition(max(tasks, 1), "request").mapInPandas(call, f"{columns}, {_ANSWER}")

    return service


def recorded_service(answers: DataFrame) -> Service:
    """A service that repeats recorded answers, to rehearse a load without a network.

    ``answers`` holds ``city``, ``attempt``, ``answered_at``, ``http_status`` and ``body``. A
    city's n-th request gets its answer of attempt n, or none.
    """

    def service(requests: DataFrame, attempt: int) -> DataFrame:
        given = answers.where(F.col("attempt") == attempt).select("city", "answered_at", "http_status", "body")
        return requests.join(given, "city", "left")

    return service


def fetch_forecasts(requests: DataFrame, run_id: str, service: Service, folder: str, attempts: int = ATTEMPTS,
                    retry_delay_s: float = RETRY_DELAY_S) -> DataFrame:
    """Ask for every request until it succeeds, ``attempts`` times at most; returns all answers.

    Answers have the columns of landed responses and their ``attempt``. ``folder`` keeps the
    requests and the rounds. Called again with the same folder, the job repeats no finished round.
    """
    spark = requests.sparkSession
    asked_dir = os.path.join(folder, "requests")
    asked = published.read_current(spark, asked_dir)
    if asked is None:  # equal locations are requests of their own
        published.publish(requests.withColumn("request", F.monotonically_increasing_id()), asked_dir)
        asked = published.read_current(spark, asked_dir)
    rounds: list[DataFrame] = []
    for attempt in range(1, attempts + 1):
        round_dir = os.path.join(folder, f"round-{attempt}")
        answers = published.read_current(spark, round_dir)
        if answers is None:
            waiting = asked
            if rounds:
                failed = rounds[-1].where(~F.col("http_status").eqNullSafe(200)).select("request")
                waiting = asked.join(failed, "request", "left_semi")
                if waiting.isEmpty():
                    break
                time.sleep(retry_delay_s)
            published.publish(service(waiting, attempt).withColumn("attempt", F.lit(attempt)), round_dir)
            answers = published.read_current(spark, round_dir)
        rounds.append(answers)
    landed = rounds[0]
    for answers in rounds[1:]:
        landed = landed.unionByName(answers)
    named = {
        "response_id": F.xxhash64(F.lit(run_id), "request", "attempt"), "run_id": F.lit(run_id), "requested_at": F.col("answered_at"),
    }
    columns = [named.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in schemas.API_RESPONSES.fields]
    return landed.select(*columns, "attempt")
