"""Dashboard aggregates and exports on small rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from astrolake.operators import mars, neo, reports
from astrolake.session import broadcast_if_small

JAN, FEB = dt.date(2024, 1, 31), dt.date(2024, 2, 1)


def test_rover_activity(spark):
    rows = [(JAN, "Mast", 10), (JAN, "Mast", None), (JAN, None, 3), (FEB, "Mast", None)]
    gold = spark.createDataFrame(rows, "date date, camera_full_name string, average_color_r int")
    assert {tuple(r) for r in reports.rover_activity(gold).collect()} == {
        (JAN, "Mast", 2, 1), (JAN, None, 1, 1), (FEB, "Mast", 1, 0)}


def test_picture_trends(spark):
    rows = [(JAN, "image", 10, 0, 4), (dt.date(2024, 1, 1), "image", 20, 1, 8), (JAN, "video", None, None, None),
            (None, "image", 1, 1, 1)]
    gold = spark.createDataFrame(rows, "date date, media_type string, average_color_r int, average_color_g int, "
                                       "average_color_b int")
    month = dt.date(2024, 1, 1)
    got = {(r.month if isinstance(r.month, dt.date) else dt.date.fromisoformat(str(r.month)[:10]), *r[1:])
           for r in reports.apod_trends(gold).collect()}
    assert got == {(month, "image", 2, 15.0, 0.5, 6.0), (month, "video", 1, None, None, None)}


def test_enrichment_coverage(spark):
    rows = [("neo", JAN, 0.5, None, None), ("neo", JAN, None, None, None), ("apod", FEB, None, 7, "s3://b/k"),
            ("apod", FEB, None, None, ""), ("mars", FEB, None, None, None)]
    served = spark.createDataFrame(rows, "source string, date date, threat_score double, average_color_r int, s3_path string")
    got = {r.source: (r["rows"], r.enriched, r.missing_ref) for r in reports.enrichment_coverage(served).collect()}
    assert got == {"neo": (2, 1, 0), "apod": (2, 1, 1), "mars": (1, 0, 1)}


def test_json_lines_hold_every_field(spark):
    row = spark.range(1).select(*[F.lit(None).cast("string").alias(c) for c in neo.SILVER_COLUMNS])
    row = row.withColumn("date", F.lit(JAN)).withColumn("asteroid_id", F.lit('7 "x"'))
    line = json.loads(neo.json_lines(row).first().line)
    assert line == {**dict.fromkeys(neo.SILVER_COLUMNS), "date": "2024-01-31", "asteroid_id": '7 "x"'}


def test_an_id_beyond_the_column_type_has_no_stored_path(spark):
    pages = spark.range(1).select(
        F.lit("2024-01-31").alias("earth_date"), F.lit(1).alias("response_id"), F.lit(None).cast("timestamp").alias("landed_at"),
        F.expr("""transform(array(5L, 5000000000L), i -> named_struct('id', i, 'sol', 1, 'img_src', 'u',
                  'camera', named_struct('id', 1, 'full_name', ' Mast '),
                  'rover', named_struct('name', 'R', 'status', 'active')))""").alias("photos"))
    manifest = spark.createDataFrame([(5, "a"), (5000000000, "b")], "id long, s3_path string")
    got = {(r.photo_id, r.s3_path, r.camera_full_name) for r in mars.silver(pages, manifest).collect()}
    assert got == {(5, "a", "Mast"), (None, None, "Mast")}


def test_only_measured_small_sides_are_broadcast(spark):
    paths = spark.createDataFrame([("a" * 50,), (None,)], "path string")
    hinted = [broadcast_if_small(paths, limit)._jdf.queryExecution().analyzed().toString() for limit in (81, 82)]
    assert ["strategy=broadcast" in h for h in hinted] == [False, True]


def test_every_gold_row_has_features_or_a_reason(spark, data_dir):
    from astrolake.plans import feeds, serving

    root = os.path.join(data_dir, "odd")
    errors = serving.enrichment_errors(spark, root).cache()
    for source, gold in (("apod", feeds.gold_apod(spark, root)), ("mars", feeds.gold_mars(spark, root))):
        assert errors.where(F.col("source") == source).count() == gold.where("average_color_r is null").count()
    files = {r.path: r.length for r in spark.read.parquet(f"{root}/image_files.parquet").select("path", "length").collect()}
    broken = {r.path for r in feeds.undecodable_images(spark, root).collect()}
    for r in errors.collect():
        expected = ("no_reference" if not r.image_ref else "not_found" if r.image_ref not in files
                    else "empty" if not files[r.image_ref] else "undecodable")
        assert r.error == expected and (expected in ("no_reference", "not_found") or r.image_ref in broken)
    assert {"no_reference", "not_found"} < {r.error for r in errors.select("error").distinct().collect()}


def test_daily_digest_of_repeated_and_tied_rows(spark):
    rows = [(JAN, "B", None, None, None, None), (JAN, "A", None, None, None, None), (JAN, None, 5, None, None, None),
            (JAN, None, 5, None, None, None), (JAN, None, None, "10", -1.0, 0.5), (JAN, None, None, "09", 7.0, 0.5),
            (FEB, None, None, "1", 0.0, None), (None, "C", 1, None, None, None)]
    view = spark.createDataFrame(rows, "date date, title string, photo_id int, asteroid_id string, "
                                       "miss_distance_km double, threat_score double")
    assert {tuple(r) for r in reports.daily_digest(view).collect()} == {
        (JAN, "A", 1, 2, 7.0, 0.5, "09"), (FEB, None, 0, 1, None, None, None)}
