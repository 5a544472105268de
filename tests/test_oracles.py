"""Spark jobs against their reference SQL run by DuckDB over the same landed tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import pytest

from astrolake.plans import feeds, incremental, neo, serving
from conftest import duckdb_views

CASES = [
    ("threat_levels", neo.threat_levels, neo.THREAT_LEVELS_SQL),
    ("threat_level_trend", neo.threat_level_trend, neo.THREAT_LEVEL_TREND_SQL),
    ("threat_score_rejections", neo.threat_score_rejections, neo.THREAT_SCORE_REJECTIONS_SQL),
    ("asteroid_approach_history", neo.asteroid_approach_history, neo.ASTEROID_APPROACH_HISTORY_SQL),
    ("closest_approaches_monthly", neo.closest_approaches_monthly, neo.CLOSEST_APPROACHES_MONTHLY_SQL),
    ("gold_neo", neo.gold_neo, neo.GOLD_NEO_SQL),
    ("silver_neo", neo.silver_neo, neo.SILVER_NEO_SQL),
    ("bronze_neo", neo.bronze_neo, neo.BRONZE_NEO_SQL),
    ("neo_quarantine", neo.neo_quarantine, neo.NEO_QUARANTINE_SQL),
    ("neo_request_chunks", neo.neo_request_chunks, neo.NEO_REQUEST_CHUNKS_SQL),
    ("neo_preview", neo.neo_preview, neo.NEO_PREVIEW_SQL),
    ("silver_mars", feeds.silver_mars, feeds.SILVER_MARS_SQL),
    ("mars_duplicate_photos", feeds.mars_duplicate_photos, feeds.MARS_DUPLICATE_PHOTOS_SQL),
    ("mars_request_days", feeds.mars_request_days, feeds.MARS_REQUEST_DAYS_SQL),
    ("bronze_mars", feeds.bronze_mars, feeds.BRONZE_MARS_SQL),
    ("bronze_apod", feeds.bronze_apod, feeds.BRONZE_APOD_SQL),
    ("silver_apod", feeds.silver_apod, feeds.SILVER_APOD_SQL),
    ("late_arrivals", serving.late_arrivals, serving.LATE_ARRIVALS_SQL),
    ("daily_digest", serving.daily_digest, serving.DAILY_DIGEST_SQL),
    ("neo_value_quarantine", neo.neo_value_quarantine, neo.NEO_VALUE_QUARANTINE_SQL),
    ("schema_drift_neo", neo.schema_drift_neo, neo.SCHEMA_DRIFT_NEO_SQL),
    ("asteroid_catalog_upsert", neo.asteroid_catalog_upsert, neo.ASTEROID_CATALOG_UPSERT_SQL),
    ("apod_image_plan", feeds.apod_image_plan, feeds.APOD_IMAGE_PLAN_SQL),
    ("silver_apod_dedup", feeds.silver_apod_dedup, feeds.SILVER_APOD_DEDUP_SQL),
    ("cleaning_audit", serving.cleaning_audit, serving.CLEANING_AUDIT_SQL),
    ("rebuild_image_manifests", serving.rebuild_image_manifests,
     feeds.REBUILD_IMAGE_MANIFESTS_SQL),
    ("feed_freshness", serving.feed_freshness, serving.FEED_FRESHNESS_SQL),
    ("orphan_image_files", serving.orphan_image_files, serving.ORPHAN_IMAGE_FILES_SQL),
    ("manifest_image_coverage", serving.manifest_image_coverage,
     serving.MANIFEST_IMAGE_COVERAGE_SQL),
    ("feed_field_history", serving.feed_field_history, serving.FEED_FIELD_HISTORY_SQL),
    ("threat_alerts", incremental.threat_alerts, incremental.THREAT_ALERTS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _json(v):
    return v if v is None else json.dumps(json.loads(v), sort_keys=True)


def rows_of(records, json_cols=()):
    return Counter(tuple(_json(v) if i in json_cols else _norm(v) for i, v in enumerate(r))
                   for r in records)


# Columns holding JSON text, compared as parsed JSON.
JSON_COLUMNS = {"bronze_apod": (2,)}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_reference_sql(spark, data_dir, folder, name, job, sql):
    root = os.path.join(data_dir, folder)
    got_df = job(spark, root)
    cols = JSON_COLUMNS.get(name, ())
    got = rows_of((tuple(r) for r in got_df.collect()), cols)
    con = duckdb_views(root)
    want = rows_of(con.execute(sql).fetchall(), cols)
    assert sum(got.values()) == sum(want.values()), name
    missing = want - got
    extra = got - want
    assert not missing and not extra, (name, list(missing.items())[:3], list(extra.items())[:3])


def test_late_arrivals_do_not_depend_on_the_session_time_zone(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = rows_of(tuple(r) for r in serving.late_arrivals(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = rows_of(duckdb_views(root).execute(serving.LATE_ARRIVALS_SQL).fetchall())
    assert got == want
