"""Rover-photo feed: landed pages -> bronze photos -> silver rows -> gold.

A page is one landed response for one earth date, holding an array of photos. A photo id
can be listed on several pages or dates, and stored more than once; silver keeps every
listing and every manifest match, as served.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrolake.functions.dates import parse_date
from astrolake.functions.urls import content_type, object_key, url_extension

SILVER_COLUMNS = ["date", "photo_id", "sol", "camera_id", "camera_full_name", "img_src",
                  "rover_name", "rover_status", "s3_path"]


def listings(pages: DataFrame) -> DataFrame:
    """One row per photo element of every page (NULL or empty arrays give none), with
    the page's ``earth_date``, ``landed_at``, ``response_id`` and the photo as ``p``."""
    return pages.select("response_id", "earth_date", "landed_at",
                        F.explode("photos").alias("p"))


def bronze_photos(pages: DataFrame) -> DataFrame:
    """One record per distinct (earth date, photo id), from the latest page listing it
    (by ``landed_at``, then ``response_id``), with its planned download key."""
    latest = (listings(pages).where(F.col("p.id").isNotNull())
              .groupBy("earth_date", F.col("p.id").alias("photo_id"))
              .agg(F.max_by(F.col("p"), F.struct("landed_at", "response_id")).alias("p")))
    ext = url_extension(F.col("p.img_src"))
    return latest.select(
        "earth_date", "photo_id", F.col("p.img_src").alias("img_src"),
        ext.alias("extension"), content_type(ext).alias("content_type"),
        object_key("mars", F.col("earth_date"), ext, F.col("photo_id")).alias("object_key"))


def flatten(pages: DataFrame) -> DataFrame:
    """Photo, camera and rover fields lifted to typed columns (ids as int, NULL when out
    of range), names trimmed of spaces."""
    return listings(pages).select(
        parse_date("earth_date").alias("date"),
        F.col("p.id").try_cast("int").alias("photo_id"),
        F.col("p.sol").try_cast("int").alias("sol"),
        F.col("p.camera.id").try_cast("int").alias("camera_id"),
        F.trim(F.col("p.camera.full_name")).alias("camera_full_name"),
        F.col("p.img_src").alias("img_src"),
        F.trim(F.col("p.rover.name")).alias("rover_name"),
        F.col("p.rover.status").alias("rover_status"))


def silver(pages: DataFrame, manifest: DataFrame) -> DataFrame:
    """Flattened photos left-joined to every manifest row with the same id, ignoring the
    date (so an id stored under two dates gives two rows).

    Paths compress well, so Spark takes the manifest for a small table from its file size and
    might broadcast every path; hence the merge join."""
    meta = manifest.select(F.col("id").alias("_mid"), "s3_path").hint("merge")
    return (flatten(pages)
            .join(meta, F.col("photo_id") == F.col("_mid"), "left")
            .select(*SILVER_COLUMNS))


def duplicate_photos(pages: DataFrame, manifest: DataFrame) -> DataFrame:
    """Photo ids listed under several dates, listed more than once, or stored more than
    once. Both sides are aggregated by id before the join, so it joins one row per id."""
    listed = (listings(pages).where(F.col("p.id").isNotNull())
              .groupBy(F.col("p.id").alias("photo_id"))
              .agg(F.countDistinct("earth_date").alias("dates"),
                   F.count(F.lit(1)).alias("listings")))
    stored = manifest.groupBy(F.col("id").alias("photo_id")).agg(
        F.count(F.lit(1)).alias("manifest_rows"))
    joined = listed.join(stored, "photo_id", "left").fillna(0, ["manifest_rows"])
    return (joined.where((F.col("dates") > 1) | (F.col("listings") > 1)
                         | (F.col("manifest_rows") > 1))
            .select("photo_id", "dates", "listings", "manifest_rows"))


def request_days(pages: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last earth date, with the pages and
    photos landed for it (0 and 0 for a day to backfill)."""
    per_day = (pages.groupBy(parse_date("earth_date").alias("day"))
               .agg(F.count(F.lit(1)).alias("pages"),
                    F.sum(F.when(F.col("photos").isNull(), F.lit(0))
                          .otherwise(F.size("photos"))).alias("photos")))
    span = per_day.agg(F.min("day").alias("s"), F.max("day").alias("e"))
    days = span.where(F.col("s").isNotNull()).select(
        F.explode(F.sequence("s", "e")).alias("day"))
    return (days.join(per_day, "day", "left")
            .select("day", F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
                    F.coalesce("photos", F.lit(0)).cast("bigint").alias("photos")))
