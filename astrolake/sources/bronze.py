"""Bronze files laid out one folder per date.

Raw feed records are kept as newline-delimited JSON text. Reading them as text keeps every
record exactly as landed (unknown fields included); the date comes from the folder and
the landing time and source file from the file metadata, which gives the
``(feed_date, line, landed_at, source_file)`` shape the NEO jobs read.

Two layouts are read: ``{feed}/date={d}/{kind}/`` (kind folders inside date folders, as
older landings are stored) and ``{feed}/{kind}/date={d}/`` (what Spark's partitioned
writer produces, used by :func:`write_lines`). Both are read through a glob with
``basePath``, so filters on the date prune folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolake.session import path_exists


def scan_lines(spark: SparkSession, root: str, feed: str, kind: str = "data") -> DataFrame:
    """Every line of the feed's ``kind`` files (``data`` or ``meta``), one row per line:
    ``feed_date`` (folder date as text), ``line``, ``landed_at``, ``source_file``."""
    feed_root = f"{root.rstrip('/')}/{feed}"
    if path_exists(spark, f"{feed_root}/{kind}"):
        base, pattern = f"{feed_root}/{kind}", f"{feed_root}/{kind}/date=*"
    else:
        base, pattern = feed_root, f"{feed_root}/date=*/{kind}"
    df = (spark.read.format("text").option("basePath", base)
          .option("pathGlobFilter", "*").load(pattern))
    return df.select(
        F.col("date").cast("string").alias("feed_date"), F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_path").alias("source_file"))


def write_lines(df: DataFrame, root: str, feed: str, date_col: str = "feed_date",
                line_col: str = "line", kind: str = "data") -> None:
    """Write records as newline-delimited text under ``{root}/{feed}/{kind}/date={d}/``,
    one record per line, replacing the dates written."""
    (df.select(F.col(line_col).alias("value"), F.col(date_col).cast("string").alias("date"))
     .hint("rebalance", "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").text(f"{root.rstrip('/')}/{feed}/{kind}"))
