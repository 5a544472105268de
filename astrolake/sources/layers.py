"""Bronze, silver, gold and serving layers: Parquet tables partitioned by date.

Writes replace whole date partitions (dynamic partition overwrite), so rerunning a date
never adds copies. A run over a date range must also clear dates of that range whose new
output is empty; for each such date that already holds rows, the writer adds one
placeholder row, so Spark's own overwrite replaces the old partition. Readers drop
placeholders, so they are invisible to every job.
"""

from __future__ import annotations

from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from astrolake.session import path_exists

PLACEHOLDER = "_placeholder"


def list_folders_together(spark: SparkSession) -> None:
    """Let one task list many date folders. Spark otherwise starts a task for each, which for
    thousands of dates takes much longer than the listing itself."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    tasks = min(int(spark.conf.get(setting)), int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set(setting, str(tasks))


def _in_range(c, start: str | None, end: str | None):
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c.cast("string") >= F.lit(str(start)))
    if end is not None:
        cond = cond & (c.cast("string") <= F.lit(str(end)))
    return cond


def _with_placeholders(df: DataFrame, path: str, date_col: str, start: str | None,
                       end: str | None) -> DataFrame:
    rows = df.withColumn(PLACEHOLDER, F.lit(False))
    spark = df.sparkSession
    if start is None or end is None or not path_exists(spark, path):
        return rows
    date_type = dict(df.dtypes)[date_col]
    # Dates in the range begin as both its ends do, so a short rerun lists few of the date folders.
    begin = commonprefix([str(start), str(end)])
    list_folders_together(spark)
    try:
        existing = spark.read.option("basePath", path).parquet(f"{path}/{date_col}={begin}*")
    except AnalysisException:
        return rows  # no folder of such a date: nothing stored to clear
    stored = (existing.select(F.col(date_col).cast(date_type).alias(date_col))
              .where(_in_range(F.col(date_col), start, end)).distinct())
    emptied = stored.join(df.select(date_col).distinct(), date_col, "left_anti")
    blanks = emptied.select(
        *[(F.col(date_col) if c == date_col else F.lit(None).cast(t)).alias(c)
          for c, t in df.dtypes],
        F.lit(True).alias(PLACEHOLDER))
    return rows.unionByName(blanks)


def _spread(df: DataFrame, date_col: str) -> DataFrame:
    """Rows in date order over all shuffle partitions: neighbouring small dates share a task,
    and a large date is split by a hash of its rows."""
    plain = [c for c, t in df.dtypes if not any(x in t for x in ("map<", "variant"))]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(parts, F.col(date_col), F.xxhash64(*plain))


def write_layer(df: DataFrame, path: str, date_col: str = "date", start: str | None = None,
                end: str | None = None, mode: str = "replace") -> None:
    """Write ``df`` partitioned by ``date_col``.

    ``mode='replace'`` overwrites the dates present and, given ``start`` and ``end``,
    clears stored dates of that range that have no new rows; ``mode='append'`` adds
    files. Rows are spread in date order, so many small dates are written by many tasks.
    """
    if mode == "append":
        (_spread(df.withColumn(PLACEHOLDER, F.lit(False)), date_col)
         .write.mode("append").partitionBy(date_col).parquet(path))
        return
    if mode != "replace":
        raise ValueError(f"unknown write mode {mode!r}")
    if not path_exists(df.sparkSession, path):
        # A new layer has nothing to replace: write it directly, without the staging and
        # per-partition renames of a dynamic overwrite.
        (_spread(df.withColumn(PLACEHOLDER, F.lit(False)), date_col)
         .write.mode("errorifexists").partitionBy(date_col).parquet(path))
        return
    out = _spread(_with_placeholders(df, path, date_col, start, end), date_col)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col).parquet(path))


def read_layer(spark: SparkSession, path: str, date_col: str = "date",
               start: str | None = None, end: str | None = None) -> DataFrame:
    """Read a layer, optionally for an inclusive date range (pruned to those partitions)."""
    list_folders_together(spark)
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        raise FileNotFoundError(f"no rows stored in layer {path}") from None
    if PLACEHOLDER in df.columns:
        df = df.where(~F.col(PLACEHOLDER)).drop(PLACEHOLDER)
    if start is not None or end is not None:
        df = df.where(_in_range(F.col(date_col), start, end))
    return df


def write_text_lines(df: DataFrame, path: str, line_col: str, date_col: str) -> None:
    """Newline-delimited text files, one folder per date, replacing the dates written."""
    (_spread(df.select(F.col(line_col).alias("value"), date_col), date_col)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col).text(path))
