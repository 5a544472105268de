"""Landed input tables, one Parquet dataset per name under a root folder.

* ``neo_lines``       one object of the NEO feed under one feed date, as JSON text
* ``mars_pages``      one landed response page of the rover feed for one earth date
* ``mars_manifest``   one stored rover photo
* ``apod_responses``  one landed response of the picture-of-the-day feed for a date range
* ``apod_manifest``   one stored picture-of-the-day image
* ``image_files``     stored image objects, shaped like a binary-file listing
* ``mosaic_requests`` one request for a photo mosaic of an uploaded image
* ``labelled_images`` pictures whose scene is known
* ``feed_answers``    one recorded answer of a feed for each attempt of a request
* ``web_images``      the recorded answer of an image host for each URL

Columns are selected explicitly by the jobs, so Parquet scans read only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from astrolake.session import accept_repeated_keys

LANDED_TABLES = (
    "neo_lines", "mars_pages", "mars_manifest", "apod_responses", "apod_manifest",
    "image_files", "mosaic_requests", "labelled_images", "feed_answers", "web_images",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from ``root``."""
    accept_repeated_keys(spark)
    return spark.read.parquet(table_path(root, name))


def neo_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "neo_lines")


def mars_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mars_pages")


def mars_manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mars_manifest")


def apod_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "apod_responses")


def apod_manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "apod_manifest")


def image_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "image_files")


def mosaic_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mosaic_requests")


def labelled_images(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "labelled_images")


def feed_answers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_answers")


def web_images(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_images")
