"""The raw response archive: every landed response kept exactly as received.

Responses are stored by the date range they asked for (one folder per start and end), so
writing the same responses again replaces their folder instead of adding copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolake.session import path_exists

ARCHIVE_SCHEMA = ("request_id bigint, requested_at timestamp, http_status int, body string, "
                  "start_date string, end_date string")


def write_archive(responses: DataFrame, path: str) -> None:
    """Store responses unchanged, partitioned by requested range, replacing those ranges.

    Each range gets a file of its own, which takes longer than writing its rows, so ranges are
    dealt in date order over all shuffle partitions, however small they are.
    """
    spark = responses.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = (responses.select("request_id", "requested_at", "http_status", "body", "start_date",
                            "end_date")
           .repartitionByRange(parts, "start_date", "end_date", F.xxhash64("request_id")).write)
    if path_exists(spark, path):
        out = out.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    out.partitionBy("start_date", "end_date").parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived responses, with the range columns as the text they were stored as."""
    return (spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
            .select("request_id", "start_date", "end_date", "http_status", "body",
                    "requested_at"))


def in_range(start_col: str, end_col: str, start: str | None, end: str | None):
    """Responses whose requested range overlaps ``[start, end]`` (text dates)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(end_col) >= F.lit(str(start)))
    if end is not None:
        cond = cond & (F.col(start_col) <= F.lit(str(end)))
    return cond
