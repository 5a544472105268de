"""Ingestion: fetch the feeds for a date range and land them in the shape the other jobs
read (responses, NEO lines, rover pages), then download the planned images.

Responses are fetched once and archived by feed and requested range; every landed table is
derived from that archive, so a stage that Spark runs twice never fetches twice. Image
downloads write under fixed keys, and manifests list only the images that were stored.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolake.functions.dates import parse_date
from astrolake.operators import apod, calendar, extract, mars, neo, reports
from astrolake.schemas import PHOTO
from astrolake.session import materialize, new_work_dir, path_exists
from astrolake.sources import bronze, feeds, storage, tables

log = logging.getLogger(__name__)

RESPONSE_ARCHIVE_SCHEMA = ("url string, http_status int, body string, error string, "
                           "requested_at timestamp, feed string, start_date string, "
                           "end_date string")


def archive_responses(responses: DataFrame, path: str) -> None:
    """Store responses unchanged by feed and requested range. A failed one never takes the place of an
    answer that is already there."""
    spark = responses.sparkSession
    if path_exists(spark, path):
        ranges = ["feed", "start_date", "end_date"]
        answered = materialize(spark.read.schema(RESPONSE_ARCHIVE_SCHEMA).parquet(path)
                               .where("http_status = 200").select(*ranges).distinct())
        good = F.coalesce(F.col("http_status") == 200, F.lit(False))
        responses = responses.where(good).unionByName(responses.where(~good).join(answered, ranges, "left_anti")
                                                      .select(*responses.columns))
    (responses.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("feed", "start_date", "end_date").parquet(path))


def land_feeds(spark: SparkSession, start: str, end: str, archive_path: str,
               transport: feeds.Transport | None = None, api_key: str | None = None,
               parallelism: int | None = None) -> dict[str, DataFrame]:
    """Fetch all three feeds for ``[start, end]``, archive every response (failures
    included) by feed and range, and return the landed tables derived from the archive:
    ``responses``, ``apod_responses``, ``neo_lines`` and ``mars_pages``."""
    fetched = materialize(feeds.fetch(feeds.plan_requests(spark, start, end), transport, api_key, parallelism))
    archive_responses(fetched, archive_path)
    responses = (spark.read.schema(RESPONSE_ARCHIVE_SCHEMA).parquet(archive_path)
                 .where((F.col("start_date") <= F.lit(end)) & (F.col("end_date") >= F.lit(start))))
    request_id = F.abs(F.xxhash64("feed", "url", "requested_at"))
    apod_responses = responses.where(F.col("feed") == "apod").select(
        request_id.alias("request_id"), "start_date", "end_date", "requested_at",
        F.coalesce("http_status", F.lit(0)).alias("http_status"), "body")
    neo_lines = _neo_lines(responses, archive_path)
    pages = responses.where((F.col("feed") == "mars") & (F.col("http_status") == 200)).select(
        request_id.alias("response_id"), F.col("start_date").alias("earth_date"),
        F.lit(1).alias("page"), F.col("requested_at").alias("landed_at"),
        F.from_json("body", f"struct<photos:array<{PHOTO}>>")["photos"].alias("photos"))
    return {"responses": responses, "apod_responses": apod_responses, "neo_lines": neo_lines,
            "mars_pages": pages}


def _neo_lines(responses: DataFrame, archive_path: str) -> DataFrame:
    folder = F.concat(F.lit(archive_path.rstrip("/") + "/feed=neo/start_date="), "start_date", F.lit("/end_date="), "end_date")
    return extract.feed_records(responses.where("feed = 'neo'")).select(
        F.col("date").alias("feed_date"), F.col("record").alias("line"), F.col("requested_at").alias("landed_at"),
        folder.alias("source_file"))


def download_planned_images(spark: SparkSession, apod_responses: DataFrame, mars_pages: DataFrame,
                            base_uri: str, downloader: storage.Downloader | None = None,
                            parallelism: int | None = None) -> dict[str, DataFrame]:
    """Download every planned picture and rover image to ``base_uri`` under its fixed key;
    returns ``stored`` (one row per attempt), the two manifests and ``image_files``."""
    bronze = apod.bronze_entries(apod_responses)
    plan = apod.image_plan(bronze).join(
        bronze.select("date", F.try_variant_get(F.try_parse_json("entry"), "$.media_type",
                                                "string").alias("media_type")), "date")
    planned = (plan.select(F.lit("apod").alias("source"), "date", F.lit(None).cast("bigint").alias("id"),
                           F.col("media_url").alias("image_url"), "content_type", "object_key")
               .unionByName(mars.bronze_photos(mars_pages).select(
                   F.lit("mars").alias("source"), F.col("earth_date").alias("date"),
                   F.col("photo_id").alias("id"), F.col("img_src").alias("image_url"),
                   "content_type", "object_key"))
               .where(F.col("image_url").isNotNull()))
    stored = materialize(storage.download_images(planned, base_uri, downloader, parallelism))
    ok = storage.manifests(stored)
    apod_manifest = (ok.where(F.col("source") == "apod")
                     .join(plan.select("date", "media_type"), "date")
                     .select("date", F.col("object_key").alias("filename"), "s3_path",
                             "media_type", "image_url", "stored_at"))
    mars_manifest = ok.where(F.col("source") == "mars").select(
        "id", F.col("date").alias("earth_date"), "s3_path", "content_type", "image_url",
        "stored_at")
    return {"stored": stored, "apod_manifest": apod_manifest, "mars_manifest": mars_manifest,
            "image_files": storage.list_files(spark, base_uri)}


def recorded_responses(spark: SparkSession, root: str) -> DataFrame:
    """The response to every request for the days that the recorded answers cover, with failures."""
    answers = tables.feed_answers(spark, root)
    span = answers.agg(F.min("start_date"), F.max("end_date")).first()
    if span[0] is None:
        return spark.createDataFrame([], feeds.RESPONSE_SCHEMA)
    return feeds.replay(feeds.plan_requests(spark, *span), answers)


def fetch_feed_responses(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Request all three feeds for the recorded days and archive each response unchanged. Returns one
    row per request; one that failed has its error."""
    responses = materialize(recorded_responses(spark, root))
    archive_responses(responses, path or new_work_dir(spark, "responses"))
    return responses.drop("requested_at")


def extract_feeds(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """The whole extract stage over the recorded answers: fetch, archive, and write bronze records.

    Records are stored as lines per feed and date under ``lake_root``. A date's records replace
    earlier ones; where a request fails, what was stored before stays, and the failure is logged.
    """
    lake = (lake_root or new_work_dir(spark, "extract")).rstrip("/")
    responses = materialize(recorded_responses(spark, root))
    archive_responses(responses, f"{lake}/archive")
    records = materialize(extract.feed_records(responses).select("feed", "date", "record"))
    for feed in ("apod", "mars", "neo"):
        bronze.write_lines(records.where(F.col("feed") == feed), f"{lake}/bronze", feed, "date", "record")
    for failed in extract.problems(responses).collect():
        log.warning("%s %s..%s: %s", *failed)
    return records


def planned_images(spark: SparkSession, root: str) -> DataFrame:
    """Every picture and rover image that the landed feeds name, with its key in storage."""
    plan = apod.image_plan(apod.bronze_entries(tables.apod_responses(spark, root)))
    photos = mars.bronze_photos(tables.mars_pages(spark, root))
    return reports.planned_images(plan, photos).where("image_url is not null")


def download_feed_images(spark: SparkSession, root: str, base_uri: str | None = None) -> DataFrame:
    """Store every planned image from the recorded answers of its host; one row per planned image,
    with where it was stored or why it wasn't."""
    target = base_uri or new_work_dir(spark, "images")
    stored = materialize(storage.store_answers(planned_images(spark, root), tables.web_images(spark, root), target))
    return stored.select("source", "date", "id", F.col("image_url").alias("url"), "object_key", "content_type", "s3_path", "error")


def backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    """The requests that fetch every day missing from the three landed feeds."""
    lines = tables.neo_lines(spark, root).select("feed_date", "line", "landed_at")
    responses, pages = tables.apod_responses(spark, root), tables.mars_pages(spark, root)

    def days(df: DataFrame, feed: str, column) -> DataFrame:
        return df.select(F.lit(feed).alias("feed"), parse_date(column).alias("day")).distinct()

    photos = days(pages, "mars", "earth_date")
    asked = responses.select(F.explode(F.array("start_date", "end_date")).alias("date"))
    dates = days(lines, "neo", "feed_date").unionByName(photos).unionByName(days(asked, "apod", "date"))
    covered = (days(neo.bronze_records(lines), "neo", F.col("feed_date").cast("string"))
               .unionByName(photos).unionByName(days(apod.response_entries(responses), "apod", "date")))
    return calendar.backfill_requests(materialize(calendar.missing_ranges(dates, covered)))
