"""Serving tables, the unified view, the image pool and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolake.functions.dates import parse_date
from astrolake.functions.urls import image_ref
from astrolake.operators import apod, fields, gold, images, mars, neo, reports, serving
from astrolake.plans import feeds
from astrolake.plans import neo as neo_jobs
from astrolake.session import materialize, new_work_dir
from astrolake.sources import tables


class Gold:
    """Gold frames of one landed root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._features = None

    @property
    def features(self) -> DataFrame:
        """Image features of the whole store, computed once (on first use) and stored."""
        if self._features is None:
            self._features = materialize(
                images.image_features(tables.image_files(self.spark, self.root)))
        return self._features

    def apod(self) -> DataFrame:
        """Gold pictures. Jobs that read nothing else use :func:`astrolake.plans.feeds.gold_apod`,
        which decodes only the pictures' own images."""
        return gold.gold_apod(feeds.silver_apod(self.spark, self.root), self.features)

    def mars(self) -> DataFrame:
        """Gold rover photos."""
        silver = mars.silver(tables.mars_pages(self.spark, self.root),
                             tables.mars_manifest(self.spark, self.root))
        return gold.gold_mars(silver, self.features)

    def neo(self) -> DataFrame:
        """Gold close approaches."""
        lines = tables.neo_lines(self.spark, self.root).select("feed_date", "line", "landed_at")
        return neo.gold(neo.silver_from_lines(lines))


def _served(gold_rows: DataFrame) -> DataFrame:
    # Numbering reads its input twice (group counts, then ranks); a checkpoint keeps the
    # gold computation to one pass.
    return serving.assign_ids(materialize(gold_rows))


def serving_apod(spark: SparkSession, root: str) -> DataFrame:
    """Gold pictures with a table-wide integer id."""
    return _served(feeds.gold_apod(spark, root)).select(*serving.APOD_SERVING)


def serving_mars(spark: SparkSession, root: str) -> DataFrame:
    """Gold rover photos with a table-wide integer id."""
    return _served(Gold(spark, root).mars()).select(*serving.MARS_SERVING)


def serving_neo(spark: SparkSession, root: str) -> DataFrame:
    """Gold close approaches with a table-wide integer id."""
    return _served(Gold(spark, root).neo()).select(*serving.NEO_SERVING)


def unified_view(spark: SparkSession, root: str) -> DataFrame:
    """The three serving tables in one 37-column view tagged by source."""
    g = Gold(spark, root)
    return serving.unified_view(_served(g.apod()), _served(g.mars()), _served(g.neo()))


def image_pool(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Pictures and rover photos with their colours, as mosaics draw them; stored
    range-partitioned and sorted by colour, and returned as stored."""
    g = Gold(spark, root)
    target = path or new_work_dir(spark, "image-pool")
    serving.write_pool(serving.image_pool(_served(g.apod()), _served(g.mars())), target)
    return spark.read.parquet(target)


def enrichment_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per source and month, served rows with image features or a threat score."""
    return reports.enrichment_coverage(unified_view(spark, root))


def rover_activity(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard: rover photos per date and camera."""
    return reports.rover_activity(Gold(spark, root).mars())


def apod_trends(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard: pictures per month and media type with their mean colour."""
    return reports.apod_trends(feeds.gold_apod(spark, root))


def enrichment_errors(spark: SparkSession, root: str) -> DataFrame:
    """Served pictures and rover photos without image features, each with the reason."""
    features = Gold(spark, root).features
    pictures = feeds.silver_apod(spark, root).withColumn("image_ref", image_ref("s3_path", "image_url"))
    photos = feeds.silver_mars(spark, root).withColumn("image_ref", image_ref("s3_path"))
    columns = ["source", "date", "photo_id", "image_ref", "error"]
    return (images.without_features(pictures, features, "image_ref")
            .select(F.lit("apod").alias("source"), "date", F.lit(None).cast("int").alias("photo_id"), "image_ref", "error")
            .unionByName(images.without_features(photos, features, "image_ref")
                         .withColumn("source", F.lit("mars")).select(*columns)))


def daily_digest(spark: SparkSession, root: str) -> DataFrame:
    """One row per day with its picture, rover photos and asteroids."""
    return reports.daily_digest(serving.unified_view(
        feeds.silver_apod(spark, root), feeds.silver_mars(spark, root), Gold(spark, root).neo()))


def feed_field_history(spark: SparkSession, root: str) -> DataFrame:
    """When each field of the JSON feeds, nested ones included, was first and last seen, by type."""
    lines = neo.bronze_records(tables.neo_lines(spark, root).select("feed_date", "line", "landed_at"))
    entries = apod.bronze_entries(tables.apod_responses(spark, root))
    return fields.field_history(
        lines.select(F.lit("neo").alias("feed"), F.col("feed_date").alias("date"), F.col("line").alias("record"))
        .unionByName(entries.select(F.lit("apod").alias("feed"), parse_date("date").alias("date"), F.col("entry").alias("record"))))


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: bronze records read, silver rows written, records giving no row."""
    apod_bronze = apod.bronze_entries(tables.apod_responses(spark, root))
    apod_silver = apod.silver(apod_bronze, tables.apod_manifest(spark, root))
    pages = tables.mars_pages(spark, root)
    mars_silver = mars.silver(pages, tables.mars_manifest(spark, root))
    lines = tables.neo_lines(spark, root).select("feed_date", "line", "landed_at")
    neo_bronze = neo.bronze_records(lines)
    neo_silver = neo.silver(neo.approaches(neo.parse_objects(neo_bronze)))
    return reports.cleaning_audit(apod_bronze, apod_silver, pages, mars_silver, neo_bronze,
                                  neo_silver)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and date: records landed late and how late."""
    return reports.late_arrivals(tables.neo_lines(spark, root), tables.mars_pages(spark, root))


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Each feed's latest data date and landing."""
    return reports.feed_freshness(tables.neo_lines(spark, root), tables.mars_pages(spark, root),
                                  tables.apod_responses(spark, root))


def manifest_image_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Each manifest entry checked against storage."""
    return reports.manifest_coverage(tables.apod_manifest(spark, root),
                                     tables.mars_manifest(spark, root),
                                     tables.image_files(spark, root))


def orphan_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Stored files that no manifest points to."""
    return reports.orphan_files(tables.apod_manifest(spark, root),
                                tables.mars_manifest(spark, root),
                                tables.image_files(spark, root))


def rebuild_image_manifests(spark: SparkSession, root: str, bucket: str | None = None
                            ) -> DataFrame:
    """Manifests rebuilt from planned keys and the files storage holds."""
    plan = apod.image_plan(apod.bronze_entries(tables.apod_responses(spark, root)))
    photos = mars.bronze_photos(tables.mars_pages(spark, root))
    return reports.rebuild_manifests(reports.planned_images(plan, photos),
                                     tables.image_files(spark, root), bucket)


def image_links(spark: SparkSession, root: str) -> DataFrame:
    """Bucket, key and HTTPS link of each pool image."""
    return reports.image_links(image_pool(spark, root))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, landed tables as views of their names).

LATE_ARRIVALS_SQL = """
WITH records AS (
  SELECT 'neo' AS feed, TRY_CAST(TRY_STRPTIME(feed_date, '%Y-%m-%d') AS DATE) AS date, landed_at FROM neo_lines
  UNION ALL
  SELECT 'mars', TRY_CAST(TRY_STRPTIME(earth_date, '%Y-%m-%d') AS DATE), landed_at FROM mars_pages),
lagged AS (
  SELECT feed, date,
         (epoch_us(landed_at) - epoch_us(CAST(date AS TIMESTAMP))) / 3.6e9 AS lag
  FROM records)
SELECT feed, date, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE lag > 48) AS BIGINT) AS late_records,
       CAST(max(lag) AS DOUBLE) AS max_lag_hours
FROM lagged GROUP BY feed, date
"""

FEED_FRESHNESS_SQL = """
SELECT 'neo' AS feed, max(TRY_CAST(TRY_STRPTIME(feed_date, '%Y-%m-%d') AS DATE)) AS latest_date,
       max(landed_at) AS latest_landing, CAST(0 AS BIGINT) AS failed_requests FROM neo_lines
UNION ALL
SELECT 'mars', max(TRY_CAST(TRY_STRPTIME(earth_date, '%Y-%m-%d') AS DATE)), max(landed_at),
       CAST(0 AS BIGINT) FROM mars_pages
UNION ALL
SELECT 'apod', max(CASE WHEN http_status = 200 THEN TRY_CAST(TRY_STRPTIME(end_date, '%Y-%m-%d') AS DATE) END),
       max(CASE WHEN http_status = 200 THEN requested_at END),
       CAST(count(*) FILTER (WHERE http_status <> 200) AS BIGINT) FROM apod_responses
"""

ORPHAN_IMAGE_FILES_SQL = """
SELECT path, length, modification_time FROM image_files f
WHERE NOT EXISTS (SELECT 1 FROM apod_manifest a WHERE a.s3_path = f.path)
  AND NOT EXISTS (SELECT 1 FROM mars_manifest m WHERE m.s3_path = f.path)
"""

MANIFEST_IMAGE_COVERAGE_SQL = """
WITH entries AS (
  SELECT DISTINCT 'apod' AS source, date, s3_path FROM apod_manifest
  UNION
  SELECT DISTINCT 'mars', earth_date, s3_path FROM mars_manifest)
SELECT e.source, e.date, e.s3_path, f.path IS NOT NULL AS has_file, f.length
FROM entries e LEFT JOIN image_files f ON e.s3_path = f.path
"""

CLEANING_AUDIT_SQL = """
WITH apod_records AS (""" + "SELECT count(*) AS n FROM (" + feeds.BRONZE_APOD_SQL + """)),
apod_silver AS (SELECT count(*) AS n FROM (""" + feeds.SILVER_APOD_SQL + """)),
mars_silver AS (SELECT count(*) AS n FROM (""" + feeds.SILVER_MARS_SQL + """)),
neo_bronze AS (SELECT count(*) AS n FROM (""" + neo_jobs.BRONZE_NEO_SQL + """)),
neo_silver AS (SELECT count(*) AS n FROM (""" + neo_jobs.SILVER_NEO_SQL + """)),
neo_dropped AS (SELECT count(*) AS n FROM (""" + neo_jobs.BRONZE_NEO_SQL + """) b
                WHERE coalesce(json_array_length(b.line, '$.close_approach_data'), 0) = 0
                   OR json_type(b.line, '$.close_approach_data') <> 'ARRAY')
SELECT 'apod' AS feed, CAST((SELECT n FROM apod_records) AS BIGINT) AS records,
       CAST((SELECT n FROM apod_silver) AS BIGINT) AS silver_rows, CAST(0 AS BIGINT) AS dropped
UNION ALL
SELECT 'mars', CAST(count(*) AS BIGINT), CAST((SELECT n FROM mars_silver) AS BIGINT),
       CAST(count(*) FILTER (WHERE photos IS NULL OR len(photos) = 0) AS BIGINT) FROM mars_pages
UNION ALL
SELECT 'neo', CAST((SELECT n FROM neo_bronze) AS BIGINT), CAST((SELECT n FROM neo_silver) AS BIGINT),
       CAST((SELECT n FROM neo_dropped) AS BIGINT)
"""

DAILY_DIGEST_SQL = """
WITH view AS (
  SELECT date, title, NULL::INT AS photo_id, NULL AS asteroid_id, NULL::DOUBLE AS km, NULL::DOUBLE AS score
  FROM (""" + feeds.SILVER_APOD_SQL + """)
  UNION ALL SELECT date, NULL, photo_id, NULL, NULL, NULL FROM (""" + feeds.SILVER_MARS_SQL + """)
  UNION ALL SELECT date, NULL, NULL, asteroid_id, miss_distance_km, threat_score FROM (""" + neo_jobs.GOLD_NEO_SQL + """))
SELECT date, min(title) AS title, CAST(count(DISTINCT photo_id) AS BIGINT) AS photos,
       CAST(count(DISTINCT asteroid_id) AS BIGINT) AS asteroids, min(km) FILTER (WHERE km > 0) AS closest_km,
       max(score) AS top_threat, arg_min(asteroid_id, (-score, asteroid_id)) FILTER (WHERE score IS NOT NULL) AS top_asteroid_id
FROM view WHERE date IS NOT NULL GROUP BY date
"""

FEED_FIELD_HISTORY_SQL = r"""
WITH records AS (
  SELECT 'neo' AS feed, feed_date AS date, line AS record FROM (""" + neo_jobs.BRONZE_NEO_SQL + r""")
  UNION ALL
  SELECT 'apod', TRY_CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE), entry FROM (""" + feeds.BRONZE_APOD_SQL + r""")),
numbered AS (SELECT row_number() OVER () AS n, * FROM records),
found AS (
  SELECT n, feed, date, regexp_replace(regexp_replace(t.fullkey, '\[[0-9]+\]', '[]', 'g'), '^\$\.', '') AS path,
         CASE t.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                     WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS type
  FROM numbered, json_tree(CAST(record AS JSON)) t WHERE t.fullkey <> '$')
SELECT feed, replace(path, '"', '') AS path, type, CAST(count(DISTINCT n) AS BIGINT) AS records,
       min(date) AS first_date, max(date) AS last_date
FROM found GROUP BY ALL
"""
