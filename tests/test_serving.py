"""Serving ids, the unified view, the image pool and reruns of the daily run."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from astrolake.operators import serving
from astrolake.plans import daily
from astrolake.sources.layers import read_layer


def test_ids_are_gap_free_with_repeats_and_null_dates(spark):
    rows = [(dt.date(2024, 1, 1 + i % 5) if i % 7 else None, f"v{i % 13}") for i in range(500)]
    df = spark.createDataFrame(rows, "date date, v string")
    ids = [r.id for r in serving.assign_ids(df, buckets=4).collect()]
    assert sorted(ids) == list(range(1, 501))


def test_ids_do_not_depend_on_partitioning(spark):
    rows = [(dt.date(2024, 1, 1 + i % 3), i % 11, f"x{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "date date, a int, b string")
    one = {(r.date, r.a, r.b): r.id for r in serving.assign_ids(df.repartition(1)).collect()}
    many = {(r.date, r.a, r.b): r.id for r in serving.assign_ids(df.repartition(7)).collect()}
    assert one == many


def test_unified_view_and_pool_columns(spark):
    apod = spark.createDataFrame([(1, dt.date(2024, 1, 1), "T", "s3://b/a.png", "https://a")],
                                 "id int, date date, title string, s3_path string, image_url string")
    mars = spark.createDataFrame([(1, dt.date(2024, 1, 2), 5, "https://m.jpg", None)],
                                 "id int, date date, photo_id int, img_src string, s3_path string")
    neo = spark.createDataFrame([(1, dt.date(2024, 1, 3), "77", 0.5)],
                                "id int, date date, asteroid_id string, threat_score double")
    view = serving.unified_view(apod, mars, neo)
    assert [c for c, _ in serving.UNIFIED_COLUMNS] == view.columns and len(view.columns) == 37
    got = {r.source: r for r in view.collect()}
    assert got["mars"].img_src == "https://m.jpg" and got["mars"].image_url is None
    assert got["apod"].image_url == "https://a" and got["neo"].threat_score == 0.5
    pool = serving.image_pool(apod, mars)
    assert len(pool.columns) == 11
    assert {r.source: r.image_url for r in pool.collect()} == {"apod": "https://a", "mars": "https://m.jpg"}


def test_daily_run_rerun_matches_one_run(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    lake = os.path.join(scratch, "lake-rerun")
    first = daily.daily_run(spark, root, "2026-12-01", "2026-12-31", lake)
    n1 = first.count()
    again = daily.daily_run(spark, root, "2026-12-01", "2026-12-31", lake)
    assert again.count() == n1 > 0
    gold = read_layer(spark, os.path.join(lake, "gold", "neo")).count()
    served = read_layer(spark, os.path.join(lake, "serving", "neo")).count()
    assert gold == served > 0
    # An empty range gives no rows and leaves stored dates alone.
    assert daily.daily_run(spark, root, "2030-01-01", "2030-01-02", lake).count() == 0
    assert daily.daily_run(spark, root, "2026-12-01", "2026-12-31", lake).count() == n1
    ids = [r.id for r in first.where(F.col("source") == "neo").collect()]
    assert len(set(ids)) == len(ids)


def test_daily_run_over_the_span_equals_the_unified_view(spark, data_dir):
    from astrolake.plans import serving as serving_jobs

    root = os.path.join(data_dir, "sf0.001")
    cols = ["source", "date", "title", "photo_id", "asteroid_id", "s3_path", "average_color_r",
            "average_color_g", "average_color_b", "threat_score"]
    run = daily.daily_run_landed_span(spark, root).select(*cols)
    view = serving_jobs.unified_view(spark, root).select(*cols)
    assert run.count() == view.count() > 0
    assert run.exceptAll(view).count() == 0 and view.exceptAll(run).count() == 0


def test_one_day_equals_that_day_of_a_longer_run(spark, data_dir, scratch):
    """Also for a day without asteroid lines, on a new lake, with photos stored under other dates."""
    from astrolake.plans import feeds

    root = os.path.join(data_dir, "sf0.01")
    days = {r[0] for r in spark.read.parquet(f"{root}/neo_lines.parquet").select("feed_date").distinct().collect()}
    silver = feeds.silver_mars(spark, root).groupBy("date").count().collect()
    quiet = [(r["count"], r["date"].isoformat()) for r in silver if r["date"].isoformat() not in days]
    rows, day = max(quiet)
    lake = os.path.join(scratch, "lake-day")
    got = daily.daily_run(spark, root, day, day, lake)
    expected = feeds.silver_mars(spark, root).where(F.col("date") == day).select("photo_id", "s3_path")
    photos = got.where("source = 'mars'").select("photo_id", "s3_path")
    assert photos.count() == rows > 0
    assert photos.exceptAll(expected).count() == 0 and expected.exceptAll(photos).count() == 0
