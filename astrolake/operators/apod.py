"""Picture-of-the-day feed: landed responses -> bronze entries -> silver -> gold.

A response is a JSON array of daily entries for the date range it asked for. Ranges
overlap, so one date can arrive in several responses; bronze keeps the entry of the
latest response per date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from astrolake.functions.dates import parse_date
from astrolake.functions.json import json_array, json_text
from astrolake.functions.urls import content_type, object_key, url_extension

UNKNOWN = "Unknown"
OK_STATUS = 200

SILVER_COLUMNS = ["date", "title", "copyright", "explanation", "media_type", "image_url",
                  "s3_path"]
# Text fields trimmed of leading and trailing spaces (only U+0020), then defaulted.
TRIMMED = ["title", "copyright", "explanation"]
DEFAULTED = ["title", "copyright", "explanation", "media_type"]


def media_url(media_type: Column, url: Column, thumbnail_url: Column) -> Column:
    """The image to download: ``url`` for images, ``thumbnail_url`` for videos, else NULL."""
    return F.when(media_type == "image", url).when(media_type == "video", thumbnail_url)


def response_entries(responses: DataFrame) -> DataFrame:
    """Every entry of every successful response whose body is a JSON array.

    An entry is an array element that is a JSON object with a non-empty text ``date``.
    Columns: ``request_id``, ``requested_at``, ``date`` (text as written), ``entry``
    (the element as JSON text) and ``_v`` (the element as VARIANT).
    """
    ok = responses.where(F.col("http_status") == OK_STATUS).select(
        "request_id", "requested_at", json_array("body").alias("_arr"))
    elems = ok.select("request_id", "requested_at",
                      F.explode(F.try_variant_get("_arr", "$", "array<variant>")).alias("_v"))
    return (elems
            .where(F.schema_of_variant("_v").startswith("OBJECT"))
            .select("request_id", "requested_at", json_text(F.col("_v"), "$.date").alias("date"),
                    F.to_json("_v").alias("entry"), "_v")
            .where(F.col("date").isNotNull() & (F.col("date") != "")))


def bronze_entries(responses: DataFrame) -> DataFrame:
    """One bronze record per entry date: the entry of the latest response (by
    ``requested_at``, then ``request_id``), with its ``media_url``."""
    return latest_entries(response_entries(responses))


def latest_entries(entries: DataFrame) -> DataFrame:
    """Per entry date, the entry of the latest response, with its ``media_url``.

    A grouped ``max_by`` (with a map-side partial step), not a window, so a date listed
    by many responses never gathers all its copies in one place before reduction.
    """
    latest = (entries.groupBy("date")
              .agg(F.max_by(F.struct("request_id", "entry"),
                            F.struct("requested_at", "request_id")).alias("_w"))
              .select("date", F.col("_w.request_id").alias("request_id"),
                      F.col("_w.entry").alias("entry")))
    v = F.try_parse_json("entry")
    return latest.select(
        "date", "request_id", "entry",
        media_url(F.try_variant_get(v, "$.media_type", "string"),
                  F.try_variant_get(v, "$.url", "string"),
                  F.try_variant_get(v, "$.thumbnail_url", "string")).alias("media_url"))


def image_plan(bronze: DataFrame) -> DataFrame:
    """Extension, content type and storage key of each entry image to download."""
    ext = url_extension(F.col("media_url"))
    return (bronze.where(F.col("media_url").isNotNull())
            .select("date", "media_url", ext.alias("extension"),
                    content_type(ext).alias("content_type"),
                    object_key("apod", F.col("date"), ext).alias("object_key")))


def entry_fields(bronze: DataFrame) -> DataFrame:
    """Typed entry fields of bronze records (``date`` stays text)."""
    v = F.try_parse_json("entry")
    return bronze.select(
        "date",
        *[F.try_variant_get(v, f"$.{f}", "string").alias(f)
          for f in ("title", "copyright", "explanation", "media_type")])


def clean(df: DataFrame) -> DataFrame:
    """Parse the date, trim text fields of spaces, then default missing ones to Unknown.

    Trimming runs first, so a blank title becomes empty text, not Unknown.
    """
    out = df.withColumn("date", parse_date("date"))
    out = out.withColumns({c: F.trim(F.col(c)) for c in TRIMMED})
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in DEFAULTED})


def silver(bronze: DataFrame, manifest: DataFrame, dedup: bool = False,
           keep_entry_date: bool = False) -> DataFrame:
    """Entries left-joined to their stored-image manifest rows on the date text.

    Two manifest rows for a date give two rows; none gives one row without paths. With
    ``dedup`` rows without a date are dropped and one row per date remains: the one whose
    manifest row was stored last (then the smallest path); an entry without a manifest
    match survives only when its date has no other row.
    """
    meta = manifest.select(F.col("date").alias("_mdate"), "s3_path", "image_url",
                           "stored_at")
    joined = (entry_fields(bronze)
              .withColumn("entry_date", F.col("date"))
              .join(meta, F.col("date") == F.col("_mdate"), "left")
              .drop("_mdate"))
    cleaned = clean(joined)
    if not dedup:
        return cleaned.select(*SILVER_COLUMNS, *(["entry_date"] if keep_entry_date else []))
    best = (cleaned.where(F.col("date").isNotNull())
            .groupBy("date")
            .agg(F.min_by(F.struct(*[F.col(c) for c in SILVER_COLUMNS[1:]]),
                          _dedup_rank()).alias("_w")))
    return best.select("date", *[F.col(f"_w.{c}").alias(c) for c in SILVER_COLUMNS[1:]])


def _dedup_rank() -> Column:
    """Smaller wins: rows with a manifest match first, then the latest ``stored_at``, then
    the smallest ``s3_path``; the remaining columns only make the choice independent of
    row order."""
    return F.struct(
        F.when(F.col("stored_at").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("unmatched"),
        (-F.unix_micros("stored_at")).alias("newest_first"),
        *[F.col(c) for c in ("s3_path", "image_url", "title", "copyright", "explanation",
                             "media_type")])


def revisions(responses: DataFrame) -> DataFrame:
    """Entry dates whose entry differs between successful responses.

    Entries compare as parsed JSON: the variant form is rendered canonically (keys sorted)
    before counting distinct versions.
    """
    entries = response_entries(responses).select(
        "date", "request_id", "requested_at",
        F.to_json(F.parse_json(F.to_json("_v"))).alias("_canon"),
        F.coalesce(F.to_json(F.try_variant_get("_v", "$.title", "variant")),
                   F.lit("<missing>")).alias("_title"))
    per_date = entries.groupBy("date").agg(
        F.countDistinct("_canon").alias("versions"),
        F.countDistinct("request_id").alias("responses"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
        (F.countDistinct("_title") > 1).alias("title_changed"))
    return per_date.where(F.col("versions") > 1)
