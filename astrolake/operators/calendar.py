"""Request planning over date ranges: day spines and fixed-size chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Days per request of the near-Earth-object feed.
NEO_CHUNK_DAYS = 7


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_spine(ranges: DataFrame, start: str = "start", end: str = "end",
               out: str = "day") -> DataFrame:
    """Every day of each inclusive ``[start, end]`` range (none when end < start)."""
    return (ranges.where(_c(start) <= _c(end))
            .select("*", F.explode(F.sequence(_c(start), _c(end))).alias(out)))


def date_chunks(ranges: DataFrame, days: int = NEO_CHUNK_DAYS, start: str = "start",
                end: str = "end") -> DataFrame:
    """Consecutive ``days``-long chunks anchored at each range start, numbered from 1;
    the last may be short. Chunks cover the range exactly once."""
    n_chunks = F.floor(F.datediff(_c(end), _c(start)) / F.lit(days)).cast("int") + 1
    chunked = (ranges.where(_c(start) <= _c(end))
               .select("*", F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("_k")))
    chunk_start = F.date_add(_c(start), F.col("_k") * F.lit(days))
    return chunked.select(
        (F.col("_k") + 1).cast("int").alias("chunk"),
        chunk_start.alias("start_date"),
        F.least(F.date_add(chunk_start, days - 1), _c(end)).alias("end_date"))


def missing_ranges(dates: DataFrame, covered: DataFrame) -> DataFrame:
    """``feed``, ``start`` and ``end`` of every unbroken run of days that a feed lacks.

    ``dates`` and ``covered`` have ``feed`` and ``day``. A feed must cover every day from its own first
    date to the last date of any feed; one without dates lacks nothing.
    """
    # One row per feed is left when the window looks for the last date of all.
    spans = (dates.groupBy("feed").agg(F.min("day").alias("start"), F.max("day").alias("last")).where("start is not null")
             .select("feed", "start", F.max("last").over(Window.partitionBy()).alias("end")))
    missing = date_spine(spans).select("feed", "day").join(covered.select("feed", "day").distinct(), ["feed", "day"], "left_anti")
    # Within a run, the day and its number among the missing ones grow alike.
    run = F.date_sub("day", F.row_number().over(Window.partitionBy("feed").orderBy("day")))
    return (missing.withColumn("run", run).groupBy("feed", "run")
            .agg(F.min("day").alias("start"), F.max("day").alias("end")).select("feed", "start", "end"))


def backfill_requests(ranges: DataFrame) -> DataFrame:
    """The requests that fetch each ``feed``'s range of days: pictures all at once, rover photos day by
    day, asteroids in chunks counted from the range's first day."""
    columns = ["feed", "start_date", "end_date"]
    whole = ranges.where("feed = 'apod'").toDF(*columns)
    days = date_spine(ranges.where("feed = 'mars'")).select("feed", F.col("day").alias("start_date"), F.col("day").alias("end_date"))
    return whole.unionByName(days).unionByName(
        date_chunks(ranges.where("feed = 'neo'")).select(F.lit("neo").alias("feed"), "start_date", "end_date"))
