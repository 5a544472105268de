"""Day spines and request chunks."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from astrolake.operators import calendar
from astrolake.operators.calendar import date_chunks, date_spine


def test_chunks_of_sixteen_days(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 1, 16))], "start date, end date")
    rows = date_chunks(df).orderBy("chunk").collect()
    assert [(r.chunk, r.start_date.day, r.end_date.day) for r in rows] == [
        (1, 1, 7), (2, 8, 14), (3, 15, 16)]
    assert date_spine(df).count() == 16


def test_reversed_range_gives_nothing(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 5), dt.date(2024, 1, 1))], "start date, end date")
    assert date_chunks(df).count() == 0
    assert date_spine(df).count() == 0


@settings(max_examples=15, deadline=None)
@given(st.dates(dt.date(2016, 1, 1), dt.date(2026, 12, 31)), st.integers(0, 60))
def test_chunks_cover_range_once(spark, start, length):
    end = start + dt.timedelta(days=length)
    df = spark.createDataFrame([(start, end)], "start date, end date")
    rows = date_chunks(df).orderBy("chunk").collect()
    days = []
    for r in rows:
        assert (r.end_date - r.start_date).days <= 6
        days += [r.start_date + dt.timedelta(days=i) for i in range((r.end_date - r.start_date).days + 1)]
    assert days == [start + dt.timedelta(days=i) for i in range(length + 1)]


def test_backfill_requests_cover_each_missing_day_once(spark):
    day = dt.date(2024, 1, 1)
    have = {"neo": {0, 1, 20}, "mars": {3, 4, 6}, "apod": {10}}
    rows = [(feed, day + dt.timedelta(d)) for feed, days in have.items() for d in days]
    dates = spark.createDataFrame(rows, "feed string, day date")
    got = calendar.backfill_requests(calendar.missing_ranges(dates, dates)).collect()
    asked = sorted((r.feed, (r.start_date - day).days, (r.end_date - day).days) for r in got)
    assert [a for a in asked if a[0] != "mars"] == [("apod", 11, 20), ("neo", 2, 8), ("neo", 9, 15), ("neo", 16, 19)]
    assert [a for a in asked if a[0] == "mars"] == [("mars", d, d) for d in range(3, 21) if d not in have["mars"]]
    assert calendar.missing_ranges(dates.limit(0), dates).count() == 0


def test_backfill_plan_of_landed_feeds(spark, data_dir):
    from astrolake.plans import feeds, ingest, neo

    root = os.path.join(data_dir, "sf0.01")
    covered = {"neo": neo.bronze_neo(spark, root).select(F.col("feed_date").cast("string")),
               "mars": spark.read.parquet(f"{root}/mars_pages.parquet").select("earth_date"),
               "apod": feeds.bronze_apod(spark, root).select("date")}
    plan = [tuple(r) for r in ingest.backfill_plan(spark, root).collect()]
    for feed, days in covered.items():
        have = {r[0] for r in days.distinct().collect()}
        asked = [str(start + dt.timedelta(i)) for f, start, end in plan if f == feed for i in range((end - start).days + 1)]
        assert len(asked) == len(set(asked)) and not have & set(asked)
        every = sorted(d for d in have | set(asked) if "/" not in d)
        first, last = (dt.date.fromisoformat(every[i]) for i in (0, -1))
        assert len(every) == (last - first).days + 1
    assert len(plan) > 10
