"""Repair of the image store: planned images whose file is missing or broken are fetched again.

Repaired files go under their own keys in the lake's image folder and take the place of the landed
ones there, so the next run finds only what is still broken. Their dates then get new manifests
and new gold rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolake.functions.dates import parse_date
from astrolake.functions.urls import image_ref, s3_bucket
from astrolake.operators import apod, gold, images, mars, reports
from astrolake.plans.ingest import planned_images
from astrolake.session import broadcast_if_small, materialize, new_work_dir, path_exists
from astrolake.sources import storage, tables
from astrolake.sources.layers import write_layer

#: Folder of repaired files in the lake.
REPAIRED = "repaired-images"
OUTPUT = ["source", "date", "id", "url", "object_key", "problem", "repaired", "image_width", "image_height",
          "average_color_r", "average_color_g", "average_color_b"]


def _files(spark: SparkSession, root: str, lake: str, bucket: str) -> DataFrame:
    """``path`` and ``content`` of stored images, repaired ones in place of the landed."""
    landed = tables.image_files(spark, root).select("path", "content")
    if not path_exists(spark, f"{lake}/{REPAIRED}"):
        return landed
    key = F.substring_index("path", f"/{REPAIRED}/", -1)
    renewed = storage.list_files(spark, f"{lake}/{REPAIRED}").select(F.concat(F.lit(f"s3://{bucket}/"), key).alias("path"), "content")
    return landed.join(renewed.select("path"), "path", "left_anti").unionByName(renewed)


def with_problems(planned: DataFrame, found: DataFrame) -> DataFrame:
    """The ``planned`` images (with their ``path``) that have no intact file, and the ``problem``:
    ``missing``, ``empty`` or ``undecodable``. ``found`` holds the features of the stored files."""
    stored = found.select(F.col("path").alias("_stored"), "reason")
    problem = F.when(F.col("_stored").isNull(), F.lit("missing")).otherwise(F.col("reason"))
    return (planned.join(stored, F.col("path") == F.col("_stored"), "left")
            .withColumn("problem", problem).where("problem is not null").drop("_stored", "reason"))


def _renew_manifests(manifest: DataFrame, repaired: DataFrame, lake: str) -> None:
    """Write the manifest of each date that got an image, in place of the earlier one."""
    renewed = materialize(manifest.join(repaired.select("source", "date").distinct(), ["source", "date"], "left_semi"))
    for source in ("apod", "mars"):
        write_layer(renewed.where(F.col("source") == source).drop("source"), f"{lake}/manifest/{source}", "date")


def _renew_gold(spark: SparkSession, root: str, lake: str, manifest: DataFrame, repaired: DataFrame, features: DataFrame) -> None:
    """Write the gold rows of each date that got an image, in place of the earlier ones."""
    days = repaired.select("source", "date").distinct()
    entries = apod.bronze_entries(tables.apod_responses(spark, root)).join(days.where("source = 'apod'"), "date", "left_semi")
    stored = manifest.where("source = 'apod'").withColumn("stored_at", F.lit(None).cast("timestamp"))
    pictures = apod.silver(entries, stored, keep_entry_date=True).withColumn("_ref", image_ref("s3_path", "image_url"))
    write_layer(materialize(images.attach_features(pictures, features, "_ref").select(*gold.APOD_GOLD, "entry_date")),
                f"{lake}/gold/apod", "entry_date")
    # Dates that can't be parsed share one partition, which is written as a whole.
    dates = days.where("source = 'mars'").select(parse_date("date").alias("_day")).distinct()
    pages = tables.mars_pages(spark, root).join(dates, parse_date("earth_date").eqNullSafe(F.col("_day")), "left_semi")
    photos = mars.silver(pages, manifest.where("source = 'mars'"))
    write_layer(materialize(gold.gold_mars(photos, features)), f"{lake}/gold/mars", "date")


def repair_missing_images(spark: SparkSession, root: str, lake_root: str | None = None, bucket: str | None = None) -> DataFrame:
    """Find planned images without an intact file, and store those that their host now delivers whole.

    Returns one row per such image with its problem, whether it is repaired, and the size and average
    colour of the new file. ``bucket`` is by default the one that most stored files are in. A later
    run on the same ``lake_root`` finds the images that this one left unrepaired.
    """
    lake = (lake_root or new_work_dir(spark, "repair")).rstrip("/")
    if bucket is None:
        bucket = tables.image_files(spark, root).agg(F.mode(s3_bucket("path"), True)).first()[0] or "images"
    planned = materialize(planned_images(spark, root).where("object_key is not null")
                          .withColumn("path", F.concat(F.lit(f"s3://{bucket}/"), "object_key")))
    # Few bytes choose the files, so that images needn't shuffle.
    files = _files(spark, root, lake, bucket).join(broadcast_if_small(planned.select("path")), "path", "left_semi")
    found = materialize(images.image_features(files))
    broken = materialize(with_problems(planned, found))

    urls = broken.select(F.col("image_url").alias("url")).distinct()
    answers = tables.web_images(spark, root).where("http_status = 200").join(broadcast_if_small(urls), "url", "left_semi")
    whole = materialize(images.image_features(answers, path="url").where("reason is null"))
    ready = broken.join(whole.select(F.col("path").alias("image_url")), "image_url", "left_semi")
    stored = materialize(storage.store_answers(ready, answers, f"{lake}/{REPAIRED}")).where("error is null")
    new = whole.withColumnRenamed("path", "image_url")
    repaired = materialize(broken.join(stored.select("object_key"), "object_key", "left_semi").join(new, "image_url"))

    features = found.join(repaired.select("path"), "path", "left_anti").unionByName(repaired.select(*found.columns))
    manifest = materialize(reports.rebuild_manifests(planned, features, bucket))
    _renew_manifests(manifest, repaired, lake)
    _renew_gold(spark, root, lake, manifest, repaired, features)
    known = repaired.select("object_key", F.lit(True).alias("_done"), *OUTPUT[7:])
    return (broken.join(known, "object_key", "left").withColumn("repaired", F.coalesce("_done", F.lit(False)))
            .withColumnRenamed("image_url", "url").select(*OUTPUT))
