"""Dashboard aggregates and data-quality checks over the layers and landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrolake.functions.dates import month_start, parse_date
from astrolake.functions.urls import s3_bucket, s3_key, s3_to_https

# A record is late when it lands more than this many hours after its date's midnight.
LATE_AFTER_HOURS = 48


def rover_activity(gold_mars: DataFrame) -> DataFrame:
    """Rover photos per date and camera, and how many of them got image features."""
    return (gold_mars.groupBy("date", "camera_full_name")
            .agg(F.count(F.lit(1)).alias("photos"),
                 F.count("average_color_r").alias("enriched")))


def apod_trends(gold_apod: DataFrame) -> DataFrame:
    """Pictures per month and media type with their mean average colour."""
    return (gold_apod.where(F.col("date").isNotNull())
            .groupBy(month_start("date").alias("month"), "media_type")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.avg("average_color_r").alias("avg_r"),
                 F.avg("average_color_g").alias("avg_g"),
                 F.avg("average_color_b").alias("avg_b")))


def enrichment_coverage(unified: DataFrame) -> DataFrame:
    """Per source and month: served rows, rows enriched (image features or a threat
    score) and image rows missing a stored reference."""
    is_neo = F.col("source") == "neo"
    enriched = F.when(is_neo, F.col("threat_score").isNotNull()).otherwise(
        F.col("average_color_r").isNotNull())
    missing = ~is_neo & (F.col("s3_path").isNull() | (F.col("s3_path") == ""))
    return (unified.groupBy("source", month_start("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(enriched, 1)).alias("enriched"),
                 F.count(F.when(missing, 1)).alias("missing_ref")))


def cleaning_audit(apod_records: DataFrame, apod_silver: DataFrame, mars_pages: DataFrame,
                   mars_silver: DataFrame, neo_records: DataFrame, neo_silver: DataFrame
                   ) -> DataFrame:
    """Per feed: bronze records read, silver rows written and records giving no row."""
    def tally(feed: str, df: DataFrame, measure: str) -> DataFrame:
        return df.select(F.lit(feed).alias("feed"), F.lit(measure).alias("measure"))

    empty_pages = mars_pages.where(F.col("photos").isNull() | (F.size("photos") == 0))
    no_approaches = neo_records.where(
        F.coalesce(F.size(F.try_variant_get(F.try_parse_json("line"), "$.close_approach_data",
                                            "array<variant>")), F.lit(0)) <= 0)
    parts = [tally("apod", apod_records, "records"), tally("apod", apod_silver, "silver_rows"),
             tally("mars", mars_pages, "records"), tally("mars", mars_silver, "silver_rows"),
             tally("mars", empty_pages, "dropped"), tally("neo", neo_records, "records"),
             tally("neo", neo_silver, "silver_rows"), tally("neo", no_approaches, "dropped")]
    feeds = apod_records.sparkSession.createDataFrame(
        [("apod",), ("mars",), ("neo",)], "feed string")
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counts = rows.groupBy("feed").agg(
        *[F.count(F.when(F.col("measure") == m, 1)).alias(m)
          for m in ("records", "silver_rows", "dropped")])
    return (feeds.join(counts, "feed", "left")
            .select("feed", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m)
                              for m in ("records", "silver_rows", "dropped")]))


def late_arrivals(neo_lines: DataFrame, mars_pages: DataFrame,
                  late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per feed and date: records, records landed late, and the largest lag in hours."""
    records = (neo_lines.select(F.lit("neo").alias("feed"), parse_date("feed_date").alias("date"),
                                "landed_at")
               .unionByName(mars_pages.select(F.lit("mars").alias("feed"),
                                              parse_date("earth_date").alias("date"),
                                              "landed_at")))
    # Midnight UTC of the date in microseconds, independent of the session time zone.
    midnight = F.unix_date("date").cast("long") * F.lit(86_400_000_000)
    lag = (F.unix_micros("landed_at") - midnight) / F.lit(3.6e9)
    return (records.withColumn("_lag", lag)
            .groupBy("feed", "date")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("_lag") > late_after_hours, 1)).alias("late_records"),
                 F.max("_lag").cast("double").alias("max_lag_hours")))


def feed_freshness(neo_lines: DataFrame, mars_pages: DataFrame, apod_responses: DataFrame
                   ) -> DataFrame:
    """Each feed's latest data date and landing, and failed picture requests."""
    neo = neo_lines.agg(F.max(parse_date("feed_date")).alias("latest_date"),
                        F.max("landed_at").alias("latest_landing"),
                        F.lit(0).cast("bigint").alias("failed_requests"))
    mars = mars_pages.agg(F.max(parse_date("earth_date")).alias("latest_date"),
                          F.max("landed_at").alias("latest_landing"),
                          F.lit(0).cast("bigint").alias("failed_requests"))
    ok = F.col("http_status") == 200
    apod = apod_responses.agg(
        F.max(F.when(ok, parse_date("end_date"))).alias("latest_date"),
        F.max(F.when(ok, F.col("requested_at"))).alias("latest_landing"),
        F.count(F.when(~ok, 1)).alias("failed_requests"))
    return (neo.select(F.lit("neo").alias("feed"), "*")
            .unionByName(mars.select(F.lit("mars").alias("feed"), "*"))
            .unionByName(apod.select(F.lit("apod").alias("feed"), "*")))


def manifest_rows(apod_manifest: DataFrame, mars_manifest: DataFrame) -> DataFrame:
    """Both image manifests as (source, date text, s3_path)."""
    return (apod_manifest.select(F.lit("apod").alias("source"), F.col("date"), "s3_path")
            .unionByName(mars_manifest.select(F.lit("mars").alias("source"),
                                              F.col("earth_date").alias("date"), "s3_path")))


def manifest_coverage(apod_manifest: DataFrame, mars_manifest: DataFrame, files: DataFrame
                      ) -> DataFrame:
    """Each distinct manifest entry with whether its stored file exists, and its size."""
    entries = manifest_rows(apod_manifest, mars_manifest).distinct()
    stored = files.select(F.col("path").alias("_path"), "length")
    return (entries.join(stored, F.col("s3_path") == F.col("_path"), "left")
            .select("source", "date", "s3_path", F.col("_path").isNotNull().alias("has_file"),
                    "length"))


def orphan_files(apod_manifest: DataFrame, mars_manifest: DataFrame, files: DataFrame
                 ) -> DataFrame:
    """Stored files no manifest points to (exact, case-sensitive path comparison)."""
    referenced = manifest_rows(apod_manifest, mars_manifest).select(
        F.col("s3_path").alias("_ref")).where(F.col("_ref").isNotNull())
    return (files.select("path", "length", "modification_time")
            .join(referenced, F.col("path") == F.col("_ref"), "left_anti"))


def planned_images(apod_plan: DataFrame, mars_bronze: DataFrame) -> DataFrame:
    """Every image the bronze layer planned to download: (source, date, id, key, type, url)."""
    return (apod_plan.select(F.lit("apod").alias("source"), "date",
                             F.lit(None).cast("bigint").alias("id"), "object_key",
                             "content_type", F.col("media_url").alias("image_url"))
            .unionByName(mars_bronze.select(F.lit("mars").alias("source"),
                                            F.col("earth_date").alias("date"),
                                            F.col("photo_id").alias("id"), "object_key",
                                            "content_type", F.col("img_src").alias("image_url"))))


def rebuild_manifests(planned: DataFrame, files: DataFrame, bucket: str | None = None
                      ) -> DataFrame:
    """Manifest rows for planned images whose file exists in storage.

    The stored path is ``s3://BUCKET/<object key>``; without a ``bucket`` every bucket of
    the stored files is accepted, matched on the key.
    """
    stored = files.select(F.col("path").alias("s3_path"), s3_bucket("path").alias("_bucket"),
                          s3_key("path").alias("_key"))
    if bucket is not None:
        stored = stored.where(F.col("_bucket") == bucket)
    return (planned.join(stored, F.col("object_key") == F.col("_key"))
            .select("source", "date", "id", "s3_path", "content_type", "image_url"))


def image_links(pool: DataFrame) -> DataFrame:
    """Bucket, key and public HTTPS link of each pool image's object URI."""
    return pool.select("source", "id", s3_bucket("s3_path").alias("bucket"),
                       s3_key("s3_path").alias("key"), s3_to_https("s3_path").alias("https_url"))


def daily_digest(view: DataFrame) -> DataFrame:
    """One row per date of the unified ``view``: the picture's title (the smallest of several), distinct
    rover photos and asteroids, the closest approach, and the asteroid with the highest threat score
    (the smallest id of equal ones). Rows without a date are left out; repeated rows change nothing."""
    miss, score = F.col("miss_distance_km"), F.col("threat_score")
    top = F.min(F.when(score.isNotNull(), F.struct((-score).alias("minus"), "asteroid_id")))
    return (view.where("date is not null").groupBy("date")
            .agg(F.min("title").alias("title"), F.countDistinct("photo_id").alias("photos"),
                 F.countDistinct("asteroid_id").alias("asteroids"), F.min(F.when(miss > 0, miss)).alias("closest_km"),
                 F.max(score).alias("top_threat"), top.alias("top"))
            .select("date", "title", "photos", "asteroids", "closest_km", "top_threat", F.col("top.asteroid_id").alias("top_asteroid_id")))
