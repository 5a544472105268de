"""Picture-of-the-day and rover-photo jobs: bronze, silver, gold and their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolake.operators import apod, gold, images, mars
from astrolake.session import broadcast_if_small, materialize
from astrolake.sources import tables


def image_features(spark: SparkSession, root: str) -> DataFrame:
    """Size, average colour, perceptual hash and class of every stored image file."""
    return images.image_features(tables.image_files(spark, root)).drop("reason")


def _features(spark: SparkSession, root: str) -> DataFrame:
    return images.image_features(tables.image_files(spark, root))


def bronze_apod(spark: SparkSession, root: str) -> DataFrame:
    """One bronze entry per date, the latest response winning."""
    return apod.bronze_entries(tables.apod_responses(spark, root))


def apod_image_plan(spark: SparkSession, root: str) -> DataFrame:
    """Extension, content type and storage key of each entry image."""
    return apod.image_plan(bronze_apod(spark, root))


def silver_apod(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned entries with their stored-image paths, one row per manifest match."""
    return apod.silver(bronze_apod(spark, root), tables.apod_manifest(spark, root))


def silver_apod_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The picture silver job with deduplication on: one row per date."""
    return apod.silver(bronze_apod(spark, root), tables.apod_manifest(spark, root),
                       dedup=True)


def gold_apod(spark: SparkSession, root: str) -> DataFrame:
    """Silver pictures with the features of their stored image.

    Only the pictures' own images are decoded. Their references go into a semi-join with the
    image store and are broadcast when they are measured to be small, so that image bytes
    don't shuffle.
    """
    silver = materialize(silver_apod(spark, root))
    refs = (silver.select(F.col("s3_path").alias("path"))
            .unionByName(silver.select(F.col("image_url").alias("path")))
            .where(F.col("path").isNotNull() & (F.col("path") != "")).distinct())
    files = tables.image_files(spark, root).join(broadcast_if_small(refs), "path", "left_semi")
    return gold.gold_apod(silver, images.image_features(files))


def apod_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Entry dates whose entry changed between successful responses."""
    return apod.revisions(tables.apod_responses(spark, root))


def bronze_mars(spark: SparkSession, root: str) -> DataFrame:
    """One bronze photo per (earth date, id) with its planned storage key."""
    return mars.bronze_photos(tables.mars_pages(spark, root))


def silver_mars(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed photo and manifest match, typed and trimmed."""
    return mars.silver(tables.mars_pages(spark, root), tables.mars_manifest(spark, root))


def gold_mars(spark: SparkSession, root: str) -> DataFrame:
    """Silver rover photos with the features of their stored image."""
    return gold.gold_mars(silver_mars(spark, root), _features(spark, root))


def mars_duplicate_photos(spark: SparkSession, root: str) -> DataFrame:
    """Photo ids listed under several dates, listed twice, or stored twice."""
    return mars.duplicate_photos(tables.mars_pages(spark, root),
                                 tables.mars_manifest(spark, root))


def mars_request_days(spark: SparkSession, root: str) -> DataFrame:
    """Every day of the rover feed's range with its landed pages and photos."""
    return mars.request_days(tables.mars_pages(spark, root))


def undecodable_images(spark: SparkSession, root: str) -> DataFrame:
    """Stored files whose bytes are empty or cannot be decoded."""
    return images.undecodable(tables.image_files(spark, root))


def perceptual_hashes(spark: SparkSession, root: str) -> DataFrame:
    """The DCT perceptual hash of every decodable stored image."""
    return (_features(spark, root).where(F.col("reason").isNull())
            .select("path", "image_hash"))


def archive_raw_responses(spark: SparkSession, root: str, path: str | None = None
                          ) -> DataFrame:
    """Keep every picture response exactly as received, keyed by its requested range.

    The archive is written twice to show that a rerun replaces instead of duplicating.
    """
    from astrolake.session import new_work_dir
    from astrolake.sources import archive

    target = path or new_work_dir(spark, "apod-archive")
    responses = tables.apod_responses(spark, root)
    archive.write_archive(responses, target)
    archive.write_archive(responses, target)
    return archive.read_archive(spark, target).drop("requested_at")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, landed tables as views of their names).

_MARS_LISTINGS = """
WITH listings AS (
  SELECT response_id, earth_date, landed_at, unnest(photos) AS p FROM mars_pages
  WHERE photos IS NOT NULL)
"""

SILVER_MARS_SQL = _MARS_LISTINGS + """
SELECT TRY_CAST(TRY_STRPTIME(l.earth_date, '%Y-%m-%d') AS DATE) AS date,
       TRY_CAST(l.p.id AS INT) AS photo_id, TRY_CAST(l.p.sol AS INT) AS sol,
       TRY_CAST(l.p.camera.id AS INT) AS camera_id,
       trim(l.p.camera.full_name, ' ') AS camera_full_name, l.p.img_src AS img_src,
       trim(l.p.rover.name, ' ') AS rover_name, l.p.rover.status AS rover_status, m.s3_path
FROM listings l LEFT JOIN mars_manifest m ON TRY_CAST(l.p.id AS INT) = m.id
"""

MARS_DUPLICATE_PHOTOS_SQL = _MARS_LISTINGS + """
, listed AS (
  SELECT p.id AS photo_id, CAST(count(DISTINCT earth_date) AS BIGINT) AS dates,
         CAST(count(*) AS BIGINT) AS listings
  FROM listings WHERE p.id IS NOT NULL GROUP BY p.id),
stored AS (SELECT id AS photo_id, CAST(count(*) AS BIGINT) AS manifest_rows FROM mars_manifest GROUP BY id)
SELECT l.photo_id, l.dates, l.listings, coalesce(s.manifest_rows, 0) AS manifest_rows
FROM listed l LEFT JOIN stored s USING (photo_id)
WHERE l.dates > 1 OR l.listings > 1 OR coalesce(s.manifest_rows, 0) > 1
"""

MARS_REQUEST_DAYS_SQL = """
WITH per_day AS (
  SELECT CAST(earth_date AS DATE) AS day, CAST(count(*) AS BIGINT) AS pages,
         CAST(sum(coalesce(len(photos), 0)) AS BIGINT) AS photos
  FROM mars_pages GROUP BY 1),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM per_day)
SELECT CAST(d.day AS DATE) AS day, coalesce(p.pages, 0) AS pages, coalesce(p.photos, 0) AS photos
FROM days d LEFT JOIN per_day p ON CAST(d.day AS DATE) = p.day
"""

_URL_PARTS = """
  regexp_extract({url}, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?(?://[^/?#]*)?([^?#]*)', 1)
"""

BRONZE_MARS_SQL = _MARS_LISTINGS + """
, latest AS (
  SELECT earth_date, p.id AS photo_id, arg_max(p.img_src, (landed_at, response_id)) AS img_src
  FROM listings WHERE p.id IS NOT NULL GROUP BY earth_date, p.id),
parts AS (
  SELECT *, CASE WHEN img_src IS NULL THEN NULL ELSE string_split(""" + _URL_PARTS.format(url="img_src") + """, '.')[-1] END AS extension
  FROM latest)
SELECT earth_date, photo_id, img_src, extension,
       CASE WHEN extension IN ('jpg', 'jpeg') THEN 'image/jpeg' WHEN extension = 'png' THEN 'image/png'
            WHEN extension = 'gif' THEN 'image/gif' ELSE 'application/octet-stream' END AS content_type,
       'mars/date=' || earth_date || '/image/image_' || CAST(photo_id AS VARCHAR) || '.'
         || CASE WHEN regexp_full_match(coalesce(extension, ''), '[A-Za-z0-9]+') THEN extension ELSE 'bin' END AS object_key
FROM parts
"""

_APOD_ENTRIES = """
WITH ok AS (
  SELECT request_id, requested_at, body FROM apod_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
elems AS (SELECT request_id, requested_at, unnest(json_extract(body, '$[*]')) AS e FROM ok),
entries AS (
  SELECT request_id, requested_at, json_extract_string(e, '$.date') AS date, e
  FROM elems
  WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.date') = 'VARCHAR'
    AND json_extract_string(e, '$.date') <> '')
"""

BRONZE_APOD_SQL = _APOD_ENTRIES + """
, latest AS (
  SELECT date, arg_max(request_id, (requested_at, request_id)) AS request_id,
         arg_max(e, (requested_at, request_id)) AS e
  FROM entries GROUP BY date)
SELECT date, request_id, CAST(e AS VARCHAR) AS entry,
       CASE WHEN json_extract_string(e, '$.media_type') = 'image' THEN json_extract_string(e, '$.url')
            WHEN json_extract_string(e, '$.media_type') = 'video' THEN json_extract_string(e, '$.thumbnail_url')
       END AS media_url
FROM latest
"""

SILVER_APOD_SQL = _APOD_ENTRIES + """
, latest AS (SELECT date, arg_max(e, (requested_at, request_id)) AS e FROM entries GROUP BY date)
SELECT TRY_CAST(TRY_STRPTIME(l.date, '%Y-%m-%d') AS DATE) AS date,
       coalesce(trim(json_extract_string(l.e, '$.title'), ' '), 'Unknown') AS title,
       coalesce(trim(json_extract_string(l.e, '$.copyright'), ' '), 'Unknown') AS copyright,
       coalesce(trim(json_extract_string(l.e, '$.explanation'), ' '), 'Unknown') AS explanation,
       coalesce(json_extract_string(l.e, '$.media_type'), 'Unknown') AS media_type,
       m.image_url, m.s3_path
FROM latest l LEFT JOIN apod_manifest m ON l.date = m.date
"""

APOD_IMAGE_PLAN_SQL = BRONZE_APOD_SQL.replace("SELECT date, request_id, CAST(e AS VARCHAR) AS entry,", """
, bronze AS (SELECT date, request_id, CAST(e AS VARCHAR) AS entry,""").rstrip() + """),
parts AS (
  SELECT date, media_url,
         string_split(""" + _URL_PARTS.format(url="media_url") + """, '.')[-1] AS extension
  FROM bronze WHERE media_url IS NOT NULL)
SELECT date, media_url, extension,
       CASE WHEN extension IN ('jpg', 'jpeg') THEN 'image/jpeg' WHEN extension = 'png' THEN 'image/png'
            WHEN extension = 'gif' THEN 'image/gif' ELSE 'application/octet-stream' END AS content_type,
       'apod/date=' || date || '/image/image.'
         || CASE WHEN regexp_full_match(extension, '[A-Za-z0-9]+') THEN extension ELSE 'bin' END AS object_key
FROM parts
"""

SILVER_APOD_DEDUP_SQL = _APOD_ENTRIES + """
, latest AS (SELECT date, arg_max(e, (requested_at, request_id)) AS e FROM entries GROUP BY date),
rows AS (
  SELECT TRY_CAST(TRY_STRPTIME(l.date, '%Y-%m-%d') AS DATE) AS date,
         coalesce(trim(json_extract_string(l.e, '$.title'), ' '), 'Unknown') AS title,
         coalesce(trim(json_extract_string(l.e, '$.copyright'), ' '), 'Unknown') AS copyright,
         coalesce(trim(json_extract_string(l.e, '$.explanation'), ' '), 'Unknown') AS explanation,
         coalesce(json_extract_string(l.e, '$.media_type'), 'Unknown') AS media_type,
         m.image_url, m.s3_path, m.stored_at
  FROM latest l LEFT JOIN apod_manifest m ON l.date = m.date),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY stored_at IS NULL, stored_at DESC,
                                s3_path, image_url, title, copyright, explanation, media_type) AS rn
  FROM rows WHERE date IS NOT NULL)
SELECT date, title, copyright, explanation, media_type, image_url, s3_path FROM ranked WHERE rn = 1
"""

REBUILD_IMAGE_MANIFESTS_SQL = """
WITH apod_plan AS (""" + APOD_IMAGE_PLAN_SQL + """),
mars_plan AS (""" + BRONZE_MARS_SQL + """),
planned AS (
  SELECT 'apod' AS source, date, CAST(NULL AS BIGINT) AS id, object_key, content_type,
         media_url AS image_url FROM apod_plan
  UNION ALL
  SELECT 'mars', earth_date, photo_id, object_key, content_type, img_src FROM mars_plan),
stored AS (
  SELECT path, regexp_extract(path, '^s3://([^/]+)/(.*)$', 2) AS key FROM image_files
  WHERE regexp_matches(path, '^s3://([^/]+)/(.*)$'))
SELECT p.source, p.date, p.id, s.path AS s3_path, p.content_type, p.image_url
FROM planned p JOIN stored s ON p.object_key = s.key
"""
