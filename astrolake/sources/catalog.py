"""Catalog registration of the lake's layers: one table per feed and layer.

Schemas are inferred from the stored Parquet files, merging compatible schemas across
partitions (a column added on later dates becomes a nullable column of the table), and
the date partitions are registered so queries on the table prune by date.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from astrolake.sources.layers import list_folders_together

# Tables registered at the same time: each mostly waits for listings and the catalog.
TABLES_AT_ONCE = 4


def register_table(spark: SparkSession, path: str, name: str) -> None:
    """Register the Parquet dataset at ``path`` as external table ``name`` with a merged,
    inferred schema, and record its partitions.

    An existing external table of that name gets a new entry, so it follows the data to a new
    place and takes new columns; its files stay as they are. A table that owns its files is an
    error."""
    location = path.replace("'", "\\'")
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} owns its files; register the layer under another name")
    if exists:
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet OPTIONS (mergeSchema 'true') LOCATION '{location}'")
    if _partitioned(spark, name):
        spark.catalog.recoverPartitions(name)


def register_layers(spark: SparkSession, layers: dict[str, str], database: str) -> DataFrame:
    """Register each ``{table name: path}`` in ``database``; returns one row per table
    with its location, column count and number of registered partitions. A layer that
    holds no rows yet has no schema to infer and is left out."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    list_folders_together(spark)

    def register(name: str) -> tuple | None:
        path, full = layers[name], f"{database}.{name}"
        try:
            spark.read.parquet(path).schema
        except AnalysisException:
            return None
        register_table(spark, path, full)
        columns = len(spark.table(full).columns)
        parts = spark.sql(f"SHOW PARTITIONS {full}").count() if _partitioned(spark, full) else 0
        return database, name, path, columns, parts

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(register), name) for name in sorted(layers)]
    summary = [row for run in running if (row := run.result()) is not None]
    return spark.createDataFrame(
        summary, "database string, table string, location string, columns int, partitions long")


def _partitioned(spark: SparkSession, name: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(name))
