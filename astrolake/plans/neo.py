"""Near-Earth-object jobs: bronze, silver and gold approaches and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolake.operators import asteroids, calendar, neo
from astrolake.session import new_work_dir
from astrolake.sources import tables
from astrolake.sources.layers import write_text_lines


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return tables.neo_lines(spark, root).select("feed_date", "line", "landed_at")


def bronze_neo(spark: SparkSession, root: str) -> DataFrame:
    """One bronze record per distinct (feed date, line) of valid landed lines."""
    return neo.bronze_records(_lines(spark, root))


def neo_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines that cannot enter bronze, with the reason."""
    return neo.quarantine(_lines(spark, root))


def silver_neo(spark: SparkSession, root: str, start: str | None = None,
               end: str | None = None) -> DataFrame:
    """One typed, defaulted row per close approach of the feed dates in range."""
    return neo.silver_from_lines(_lines(spark, root), start, end)


def gold_neo(spark: SparkSession, root: str, start: str | None = None,
             end: str | None = None) -> DataFrame:
    """Silver approaches with their threat score."""
    return neo.gold(silver_neo(spark, root, start, end))


def threat_levels(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard: approaches, distinct asteroids and top score per threat band."""
    return asteroids.threat_levels(gold_neo(spark, root))


def threat_level_trend(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard: approaches per month of approach date and threat band."""
    return asteroids.threat_level_trend(gold_neo(spark, root))


def threat_score_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Every approach left without a score, with the first reason that applies."""
    return neo.score_rejections(gold_neo(spark, root))


def neo_value_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Approaches whose velocity or miss-distance text is not a usable positive number."""
    raw = neo.approaches(neo.parse_objects(neo.bronze_records(_lines(spark, root))))
    return neo.value_quarantine(raw)


def asteroid_approach_history(spark: SparkSession, root: str) -> DataFrame:
    """Per asteroid: distinct approaches, span, closest distance and top threat."""
    return asteroids.approach_history(gold_neo(spark, root))


def closest_approaches_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The five closest distinct approaches of each month."""
    return asteroids.closest_approaches_monthly(gold_neo(spark, root))


def approx_distinct_asteroids_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct asteroids per month, from mergeable sketches."""
    return asteroids.approx_distinct_monthly(gold_neo(spark, root))


def approx_miss_distance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile miss distance per month."""
    return asteroids.approx_miss_quantiles(gold_neo(spark, root))


def neo_preview(spark: SparkSession, root: str) -> DataFrame:
    """A three-row look at flattened approaches."""
    return asteroids.preview(silver_neo(spark, root))


def export_neo_json_lines(spark: SparkSession, root: str, path: str | None = None
                          ) -> DataFrame:
    """Silver approaches exported as newline-delimited JSON files, one folder per date,
    with every field written out; returns the lines as stored."""
    target = path or new_work_dir(spark, "neo-json-lines")
    silver = silver_neo(spark, root)
    write_text_lines(neo.json_lines(silver).withColumn("date", F.get_json_object("line", "$.date")),
                     target, "line", "date")
    return spark.read.text(target).select(F.col("value").alias("line"))


def schema_drift_neo(spark: SparkSession, root: str) -> DataFrame:
    """Per feed date, top-level fields that differ from the declared object schema."""
    return neo.schema_drift(bronze_neo(spark, root))


def asteroid_catalog_upsert(spark: SparkSession, root: str, path: str | None = None
                            ) -> DataFrame:
    """One current record per asteroid, kept in a stored catalog table.

    Bronze records are applied run by run (one run per year of feed dates here); each
    run upserts its records into the stored catalog by asteroid id and writes the next
    version of the table.
    """
    target = path or new_work_dir(spark, "asteroid-catalog")
    lines = tables.neo_lines(spark, root)
    span = lines.agg(F.min("feed_date"), F.max("feed_date")).first()
    if span[0] is None:
        return asteroids.catalog_view(asteroids.catalog_state(bronze_neo(spark, root)))
    stored = None
    for version, year in enumerate(range(int(span[0][:4]), int(span[1][:4]) + 1)):
        # A filter on the landed text reaches the scan, so a run reads its own year only.
        records = neo.bronze_records(lines.where(F.col("feed_date").startswith(f"{year:04d}-")))
        incoming = asteroids.catalog_state(records)
        merged = incoming if stored is None else asteroids.merge_catalog_state(stored, incoming)
        merged.write.mode("overwrite").parquet(f"{target}/v{version}")
        stored = spark.read.parquet(f"{target}/v{version}")
    return asteroids.catalog_view(stored)


def neo_request_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day request chunks covering the feed's whole date range."""
    span = (tables.neo_lines(spark, root)
            .agg(F.min("feed_date").alias("start"), F.max("feed_date").alias("end"))
            .select(F.to_date("start").alias("start"), F.to_date("end").alias("end")))
    return calendar.date_chunks(span)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, landed tables as views of their names), used as an independent
# statement of what the jobs above return.

GOLD_NEO_CTE = """
WITH distinct_lines AS (
  SELECT feed_date, line, count(*) AS copies, min(landed_at) AS first_landed_at
  FROM neo_lines GROUP BY feed_date, line),
bronze AS (
  SELECT CAST(feed_date AS DATE) AS feed_date, json_extract_string(line, '$.id') AS asteroid_id,
         line, copies, first_landed_at
  FROM distinct_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
    AND json_type(line, '$.id') = 'VARCHAR' AND json_extract_string(line, '$.id') <> ''),
approaches AS (
  SELECT b.feed_date, b.asteroid_id, b.line, b.first_landed_at,
         unnest(json_extract(b.line, '$.close_approach_data[*]')) AS ap
  FROM bronze b WHERE json_type(b.line, '$.close_approach_data') = 'ARRAY'),
raw AS (
  SELECT feed_date AS date, asteroid_id,
         json_extract_string(line, '$.name') AS asteroid_name,
         TRY_CAST(json_extract(line, '$.absolute_magnitude_h') AS DOUBLE) AS absolute_magnitude_h,
         TRY_CAST(json_extract(line, '$.estimated_diameter.kilometers.estimated_diameter_min') AS DOUBLE) AS diameter_min_km,
         TRY_CAST(json_extract(line, '$.estimated_diameter.kilometers.estimated_diameter_max') AS DOUBLE) AS diameter_max_km,
         TRY_CAST(json_extract(line, '$.is_potentially_hazardous_asteroid') AS BOOLEAN) AS hazardous,
         json_extract_string(ap, '$.close_approach_date') AS close_approach_date,
         CASE WHEN json_type(ap, '$.relative_velocity.kilometers_per_hour') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT')
              THEN json_extract_string(ap, '$.relative_velocity.kilometers_per_hour') END AS kph_text,
         CASE WHEN json_type(ap, '$.miss_distance.kilometers') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT')
              THEN json_extract_string(ap, '$.miss_distance.kilometers') END AS miss_text,
         json_extract_string(ap, '$.orbiting_body') AS orbiting_body,
         TRY_CAST(json_extract(line, '$.is_sentry_object') AS BOOLEAN) AS is_sentry_object,
         json_extract_string(line, '$.sentry_data') AS sentry_data, first_landed_at
  FROM approaches),
silver AS (
  SELECT date, coalesce(asteroid_id, 'Unknown') AS asteroid_id,
         coalesce(asteroid_name, 'Unknown') AS asteroid_name, absolute_magnitude_h,
         diameter_min_km, diameter_max_km, hazardous, close_approach_date,
         CASE WHEN TRY_CAST(kph_text AS DOUBLE) IS NULL OR isnan(TRY_CAST(kph_text AS DOUBLE))
              THEN 0e0 ELSE TRY_CAST(kph_text AS DOUBLE) END AS velocity_kph,
         CASE WHEN TRY_CAST(miss_text AS DOUBLE) IS NULL OR isnan(TRY_CAST(miss_text AS DOUBLE))
              THEN 0e0 ELSE TRY_CAST(miss_text AS DOUBLE) END AS miss_distance_km,
         coalesce(orbiting_body, 'Unknown') AS orbiting_body, is_sentry_object,
         coalesce(sentry_data, 'Unknown') AS sentry_data, first_landed_at
  FROM raw),
scored AS (
  SELECT *,
    3e-1 * least(1e0, (diameter_min_km + diameter_max_km) / 2e0)
      + 2e-1 * least(1e0, velocity_kph / 1e5)
      + 2e-1 * least(1e0, 1e0 / CASE WHEN miss_distance_km = 0 THEN NULL ELSE miss_distance_km END)
      + CASE WHEN hazardous THEN 3e-1 ELSE 0e0 END AS raw_score,
    CASE WHEN diameter_min_km IS NULL OR diameter_max_km IS NULL OR velocity_kph IS NULL
              OR miss_distance_km IS NULL OR hazardous IS NULL THEN 'missing_input'
         WHEN NOT (isfinite(diameter_min_km) AND isfinite(diameter_max_km)
                   AND isfinite(velocity_kph) AND isfinite(miss_distance_km)) THEN 'not_finite'
         WHEN miss_distance_km = 0 THEN 'zero_distance' END AS pre_reason
  FROM silver),
gold AS (
  SELECT date, asteroid_id, asteroid_name, absolute_magnitude_h, diameter_min_km,
         diameter_max_km, hazardous, close_approach_date, velocity_kph, miss_distance_km,
         orbiting_body, is_sentry_object, sentry_data, first_landed_at,
         CASE WHEN pre_reason IS NULL AND raw_score >= 0 THEN least(1e0, raw_score) END AS threat_score,
         coalesce(pre_reason, CASE WHEN raw_score < 0 THEN 'negative_score' END) AS reason
  FROM scored),
banded AS (
  SELECT *, CASE WHEN threat_score IS NULL THEN 'unscored' WHEN threat_score < 3e-1 THEN 'low'
                 WHEN threat_score < 6e-1 THEN 'medium' ELSE 'high' END AS band
  FROM gold)
"""

GOLD_NEO_SQL = GOLD_NEO_CTE + """
SELECT date, asteroid_id, asteroid_name, absolute_magnitude_h, diameter_min_km, diameter_max_km,
       hazardous, close_approach_date, velocity_kph, miss_distance_km, orbiting_body,
       is_sentry_object, sentry_data, threat_score
FROM gold
"""

SILVER_NEO_SQL = GOLD_NEO_CTE + "SELECT * EXCLUDE (first_landed_at) FROM silver"

BRONZE_NEO_SQL = GOLD_NEO_CTE + """
SELECT feed_date, asteroid_id, line, CAST(copies AS BIGINT) AS copies, first_landed_at FROM bronze
"""

THREAT_LEVELS_SQL = GOLD_NEO_CTE + """
SELECT band, CAST(count(*) AS BIGINT) AS approaches,
       CAST(count(DISTINCT asteroid_id) AS BIGINT) AS asteroids, max(threat_score) AS max_score
FROM banded GROUP BY band
"""

THREAT_LEVEL_TREND_SQL = GOLD_NEO_CTE + """
SELECT CAST(date_trunc('month', TRY_CAST(TRY_STRPTIME(close_approach_date, '%Y-%m-%d') AS DATE)) AS DATE) AS month,
       band, CAST(count(*) AS BIGINT) AS approaches
FROM banded GROUP BY ALL
"""

THREAT_SCORE_REJECTIONS_SQL = GOLD_NEO_CTE + """
SELECT date, asteroid_id, close_approach_date, reason FROM gold WHERE threat_score IS NULL
"""

ASTEROID_APPROACH_HISTORY_SQL = GOLD_NEO_CTE + """
, per_approach AS (
  SELECT asteroid_id, close_approach_date, miss_distance_km, velocity_kph,
         max(threat_score) AS top, bool_or(hazardous) AS hz
  FROM gold GROUP BY ALL)
SELECT asteroid_id, CAST(count(*) AS BIGINT) AS approaches,
       min(close_approach_date) AS first_approach, max(close_approach_date) AS last_approach,
       min(CASE WHEN miss_distance_km > 0 THEN miss_distance_km END) AS min_miss_km,
       max(top) AS max_threat, coalesce(bool_or(hz), false) AS ever_hazardous
FROM per_approach GROUP BY asteroid_id
"""

CLOSEST_APPROACHES_MONTHLY_SQL = GOLD_NEO_CTE + """
, cand AS (
  SELECT asteroid_id, close_approach_date, miss_distance_km, min(asteroid_name) AS asteroid_name,
         CAST(date_trunc('month', CAST(TRY_STRPTIME(close_approach_date, '%Y-%m-%d') AS DATE)) AS DATE) AS month
  FROM gold
  WHERE miss_distance_km > 0 AND TRY_STRPTIME(close_approach_date, '%Y-%m-%d') IS NOT NULL
  GROUP BY asteroid_id, close_approach_date, miss_distance_km),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month
                 ORDER BY miss_distance_km, asteroid_id, close_approach_date) AS INT) AS rank
  FROM cand)
SELECT month, rank, asteroid_id, asteroid_name, close_approach_date, miss_distance_km
FROM ranked WHERE rank <= 5
"""

NEO_QUARANTINE_SQL = """
SELECT feed_date, line, landed_at,
       CASE WHEN line IS NULL OR trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 'empty'
            WHEN NOT json_valid(line) OR json_type(line) <> 'OBJECT' THEN 'malformed'
            ELSE 'no_id' END AS reason
FROM neo_lines
WHERE line IS NULL OR NOT json_valid(line) OR json_type(line) <> 'OBJECT'
   OR json_type(line, '$.id') IS DISTINCT FROM 'VARCHAR' OR json_extract_string(line, '$.id') = ''
"""

NEO_REQUEST_CHUNKS_SQL = """
WITH span AS (SELECT CAST(min(feed_date) AS DATE) AS s, CAST(max(feed_date) AS DATE) AS e FROM neo_lines),
ks AS (SELECT s, e, unnest(range(0, (e - s) // 7 + 1)) AS k FROM span)
SELECT CAST(k + 1 AS INT) AS chunk, CAST(s + CAST(7 * k AS INT) AS DATE) AS start_date,
       CAST(least(s + CAST(7 * k + 6 AS INT), e) AS DATE) AS end_date
FROM ks
"""

NEO_VALUE_QUARANTINE_SQL = GOLD_NEO_CTE + """
, fields AS (
  SELECT date, asteroid_id, close_approach_date, 'velocity_kph' AS field, kph_text AS raw_value,
         TRY_CAST(kph_text AS DOUBLE) AS v, false AS zero_bad FROM raw
  UNION ALL
  SELECT date, asteroid_id, close_approach_date, 'miss_distance_km', miss_text,
         TRY_CAST(miss_text AS DOUBLE), true FROM raw)
SELECT date, coalesce(asteroid_id, 'Unknown') AS asteroid_id, close_approach_date, field, raw_value
FROM fields
WHERE raw_value IS NULL OR v IS NULL OR isnan(v) OR isinf(v) OR v < 0 OR (zero_bad AND v = 0)
"""

SCHEMA_DRIFT_NEO_SQL = GOLD_NEO_CTE + """
, declared AS (
  SELECT unnest(['links', 'id', 'neo_reference_id', 'name', 'absolute_magnitude_h',
                 'estimated_diameter', 'is_potentially_hazardous_asteroid',
                 'close_approach_data', 'is_sentry_object', 'sentry_data']) AS field),
keyed AS (SELECT feed_date, line, list_distinct(json_keys(line)) AS keys FROM bronze),
added AS (
  SELECT feed_date, unnest(keys) AS field FROM keyed),
changes AS (
  SELECT feed_date, field, 'added' AS change FROM added
  WHERE field NOT IN (SELECT field FROM declared)
  UNION ALL
  SELECT k.feed_date, d.field, 'missing' FROM keyed k, declared d
  WHERE NOT list_contains(k.keys, d.field))
SELECT feed_date, field, change, CAST(count(*) AS BIGINT) AS n FROM changes GROUP BY ALL
"""

ASTEROID_CATALOG_UPSERT_SQL = GOLD_NEO_CTE + """
, cur AS (
  SELECT asteroid_id, arg_max(line, (feed_date, first_landed_at, line)) AS line,
         min(feed_date) AS first_seen, max(feed_date) AS last_seen,
         CAST(count(*) AS BIGINT) AS records
  FROM bronze GROUP BY asteroid_id)
SELECT asteroid_id, json_extract_string(line, '$.name') AS asteroid_name,
       TRY_CAST(json_extract(line, '$.absolute_magnitude_h') AS DOUBLE) AS absolute_magnitude_h,
       TRY_CAST(json_extract(line, '$.estimated_diameter.kilometers.estimated_diameter_min') AS DOUBLE) AS diameter_min_km,
       TRY_CAST(json_extract(line, '$.estimated_diameter.kilometers.estimated_diameter_max') AS DOUBLE) AS diameter_max_km,
       TRY_CAST(json_extract(line, '$.is_potentially_hazardous_asteroid') AS BOOLEAN) AS hazardous,
       TRY_CAST(json_extract(line, '$.is_sentry_object') AS BOOLEAN) AS is_sentry_object,
       json_extract_string(line, '$.sentry_data') AS sentry_data,
       first_seen, last_seen, records
FROM cur
"""

NEO_PREVIEW_SQL = GOLD_NEO_CTE + """
SELECT asteroid_id, close_approach_date FROM silver
ORDER BY asteroid_id NULLS FIRST, close_approach_date NULLS FIRST
LIMIT 3
"""
