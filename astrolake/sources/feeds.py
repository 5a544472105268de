"""Fetching the public feeds: request plans per feed, and a data source that sends them.

Every request is a partition of its own, so Spark spreads them over tasks and a lost task repeats
only its request. A request is sent again after a failure that may pass; if it never succeeds, it
becomes a row with its error, never a failed job. The API key is added at request time and stripped
from every stored URL and error text. Responses are meant to be archived once and everything else
derived from the archive, since Spark may run a stage twice.

Recorded answers, one row per attempt, can take the network's place (:func:`replay`).
"""

from __future__ import annotations

import datetime as dt
import time
from typing import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from astrolake.operators.calendar import date_chunks, date_spine
from astrolake.session import ship_with_tasks

ship_with_tasks()

# Public endpoints of the three feeds.
APOD_URL = "https://api.nasa.gov/planetary/apod"
MARS_URL = "https://api.nasa.gov/mars-photos/api/v1/rovers/curiosity/photos"
NEO_URL = "https://api.nasa.gov/neo/rest/v1/feed"

RESPONSE_SCHEMA = ("feed string, start_date string, end_date string, url string, "
                   "http_status int, body string, error string, requested_at timestamp, attempts int")
REQUEST_COLUMNS = ["feed", "start_date", "end_date", "url"]

#: Answers after which a request is worth sending again: too many requests, or a server's failure.
PASSING_FAILURES = (429, 500, 502, 503, 504)

# A transport maps a URL to (HTTP status, body text); it raises on network failure.
Transport = Callable[[str], tuple]


def http_transport(timeout: float = 30.0) -> Transport:
    """A transport over ``requests`` that gives up after ``timeout`` seconds."""
    def fetch(url: str) -> tuple:
        import requests

        resp = requests.get(url, timeout=timeout)
        return resp.status_code, resp.text
    return fetch


def plan_requests(spark: SparkSession, start: str, end: str) -> DataFrame:
    """The requests of one run: APOD once for the range (with thumbnails), Mars once per
    day, NEO once per seven-day chunk. Columns: feed, start_date, end_date, url."""
    rng = spark.createDataFrame([(dt.date.fromisoformat(start), dt.date.fromisoformat(end))],
                                "start date, end date")
    apod = rng.select(F.lit("apod").alias("feed"), F.col("start").cast("string").alias("start_date"),
                      F.col("end").cast("string").alias("end_date"))
    apod = apod.withColumn("url", F.concat(F.lit(APOD_URL + "?start_date="), "start_date",
                                           F.lit("&end_date="), "end_date", F.lit("&thumbs=True")))
    mars = date_spine(rng).select(F.lit("mars").alias("feed"),
                                  F.col("day").cast("string").alias("start_date"),
                                  F.col("day").cast("string").alias("end_date"))
    mars = mars.withColumn("url", F.concat(F.lit(MARS_URL + "?earth_date="), "start_date"))
    neo = date_chunks(rng).select(F.lit("neo").alias("feed"),
                                  F.col("start_date").cast("string").alias("start_date"),
                                  F.col("end_date").cast("string").alias("end_date"))
    neo = neo.withColumn("url", F.concat(F.lit(NEO_URL + "?start_date="), "start_date",
                                         F.lit("&end_date="), "end_date"))
    return apod.unionByName(mars).unionByName(neo)


def _with_key(url: str, api_key: str | None) -> str:
    if not api_key:
        return url
    return url + ("&" if "?" in url else "?") + "api_key=" + api_key


class Requests(InputPartition):
    """Requests that one task sends, one after the other."""


class FeedReader(DataSourceReader):
    def __init__(self, requests: list[Row], transport: Transport, api_key: str | None, tasks: int,
                 attempts: int, wait: float):
        self.requests, self.transport, self.api_key, self.tasks = requests, transport, api_key, tasks
        self.attempts, self.wait = attempts, wait

    def partitions(self) -> list[Requests]:
        return [Requests(tuple(map(tuple, self.requests[i::self.tasks]))) for i in range(self.tasks)]

    def read(self, partition: Requests) -> Iterator[tuple]:
        for request in partition.value:
            yield (*request, *self.answer(request[-1]))

    def answer(self, url: str) -> tuple:
        """Status, body, error, time and number of the last attempt: the first that succeeds, fails for
        good, or is the last one allowed."""
        for attempt in range(1, self.attempts + 1):
            at = dt.datetime.now(dt.timezone.utc)
            try:
                status, body = self.transport(_with_key(url, self.api_key))
                status, error = int(status), None if 200 <= int(status) < 300 else f"status {status}"
            except Exception as failure:
                text = str(failure) or type(failure).__name__
                status, body, error = None, None, text.replace(self.api_key, "***") if self.api_key else text
            if attempt == self.attempts or status is not None and status not in PASSING_FAILURES:
                return status, body, error, at, attempt
            time.sleep(self.wait * attempt)


def fetch(requests_df: DataFrame, transport: Transport | None = None, api_key: str | None = None,
          parallelism: int | None = None, attempts: int = 3, wait: float = 2.0) -> DataFrame:
    """Fetch every planned request; one row per request with status, body or error.

    ``parallelism`` bounds how many requests are sent at once; by default each has a task of its own.
    The plan holds a few rows per day of its range.
    """
    requests = requests_df.select(*REQUEST_COLUMNS).collect()
    tasks = max(1, min(parallelism or len(requests), len(requests)))
    reader = FeedReader(requests, transport or http_transport(), api_key, tasks, attempts, wait)

    class FeedSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "space_feeds"

        def schema(self) -> str:
            return RESPONSE_SCHEMA

        def reader(self, schema) -> FeedReader:
            return reader

    requests_df.sparkSession.dataSource.register(FeedSource)
    return requests_df.sparkSession.read.format(FeedSource.name()).load()


def replay(requests_df: DataFrame, answers: DataFrame, attempts: int = 3) -> DataFrame:
    """What :func:`fetch` would give if the recorded ``answers`` (``feed``, ``start_date``, ``end_date``,
    ``attempt``, ``http_status``, ``body``) came over the network.

    A request takes its first success; without one, its last answer. One that was never answered stays
    as a row with an error. Answers to other requests are ignored.
    """
    keys = ["feed", "start_date", "end_date"]
    failed = F.when(F.col("http_status") == 200, 0).otherwise(1)
    order = F.struct(failed.alias("failed"), F.when(failed == 0, F.col("attempt")).otherwise(-F.col("attempt")).alias("turn"))
    final = (answers.where(F.col("attempt") <= attempts).groupBy(*keys)
             .agg(F.min_by(F.struct("http_status", "body", "attempt"), order).alias("last")))
    status = F.col("last.http_status")
    error = F.when(status.isNull(), F.lit("no answer")).when(~status.between(200, 299), F.concat(F.lit("status "), status.cast("string")))
    return (requests_df.select(*REQUEST_COLUMNS).join(final, keys, "left")
            .select(*REQUEST_COLUMNS, status.alias("http_status"), "last.body", error.alias("error"),
                    F.lit(None).cast("timestamp").alias("requested_at"), F.col("last.attempt").cast("int").alias("attempts")))
