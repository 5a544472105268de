"""Incremental jobs over the landed tables, each drained into a fresh work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from astrolake.plans.neo import GOLD_NEO_CTE
from astrolake.session import new_work_dir
from astrolake.sources import tables
from astrolake.streaming import incremental


def incremental_neo(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """NEO lines streamed through bronze, silver and gold; returns the gold layer."""
    work = new_work_dir(spark, "incremental-neo")
    incremental.run_neo(spark, tables.table_path(root, "neo_lines"), work, max_files)
    return incremental.neo_gold(spark, work)


def incremental_mars(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Rover pages and manifests streamed through silver and gold; returns gold."""
    work = new_work_dir(spark, "incremental-mars")
    incremental.run_mars(spark, tables.table_path(root, "mars_pages"),
                         tables.table_path(root, "mars_manifest"),
                         tables.image_files(spark, root), work, max_files)
    return incremental.mars_gold(spark, work)


def incremental_apod(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Picture responses and manifests streamed through silver and gold; returns gold."""
    work = new_work_dir(spark, "incremental-apod")
    incremental.run_apod(spark, tables.table_path(root, "apod_responses"),
                         tables.table_path(root, "apod_manifest"),
                         tables.image_files(spark, root), work, max_files)
    return incremental.apod_gold(spark, work)


def threat_alerts(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """NEO lines watched as they land; returns one alert for each high-threat approach."""
    work = new_work_dir(spark, "threat-alerts")
    incremental.run_alerts(spark, tables.table_path(root, "neo_lines"), work, max_files)
    return incremental.threat_alerts(spark, work)


# Reference SQL (DuckDB, landed tables as views of their names).

THREAT_ALERTS_SQL = GOLD_NEO_CTE + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY asteroid_id, close_approach_date
                               ORDER BY first_landed_at NULLS LAST, threat_score DESC, miss_distance_km, asteroid_name) AS place
  FROM banded WHERE band = 'high')
SELECT asteroid_id, close_approach_date, first_landed_at AS alerted_at, asteroid_name, threat_score, miss_distance_km
FROM ranked WHERE place = 1
"""
