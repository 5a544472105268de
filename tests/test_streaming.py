"""Incremental runs in several batches, with a stop and restart, equal the batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from astrolake.operators import neo
from astrolake.streaming import incremental


def _land_in_batches(df, folder, order_col, n):
    """Split a table into ``n`` files in landing order, one landing after another."""
    ranked = df.withColumn("_slot", F.ntile(n).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, n + 1):
        path = os.path.join(folder, f"part{i}")
        ranked.where(F.col("_slot") == i).drop("_slot").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _multiset_equal(a, b):
    cols = a.columns
    return (a.select(*cols).exceptAll(b.select(*cols)).count() == 0
            and b.select(*cols).exceptAll(a.select(*cols)).count() == 0)


@pytest.mark.parametrize("folder", ["odd"])
def test_neo_stream_equals_batch(spark, data_dir, scratch, folder):
    lines = spark.read.parquet(os.path.join(data_dir, folder, "neo_lines.parquet"))
    landing = os.path.join(scratch, "landing-neo")
    parts = _land_in_batches(lines, landing, "landed_at", 3)
    inbox = os.path.join(scratch, "inbox-neo")
    state = os.path.join(scratch, "state-neo")
    os.makedirs(inbox)
    # First two landings, stop, then the third: the checkpoint resumes the stream.
    for p in parts[:2]:
        os.rename(p, os.path.join(inbox, os.path.basename(p)))
    incremental.run_neo(spark, inbox + "/*", state, max_files=1)
    os.rename(parts[2], os.path.join(inbox, os.path.basename(parts[2])))
    incremental.run_neo(spark, inbox + "/*", state, max_files=1)
    got = incremental.neo_gold(spark, state)
    want = neo.gold(neo.silver_from_lines(lines.select("feed_date", "line", "landed_at")))
    assert _multiset_equal(got, want)
    quarantined = spark.read.parquet(os.path.join(state, "quarantine")).count()
    assert quarantined == neo.quarantine(lines).count()


def test_mars_stream_with_late_manifests_equals_batch(spark, data_dir, scratch):
    from astrolake.operators import gold, images, mars

    root = os.path.join(data_dir, "odd")
    pages = spark.read.parquet(os.path.join(root, "mars_pages.parquet"))
    manifest = spark.read.parquet(os.path.join(root, "mars_manifest.parquet"))
    files = spark.read.parquet(os.path.join(root, "image_files.parquet"))
    page_parts = _land_in_batches(pages, os.path.join(scratch, "landing-pages"), "landed_at", 2)
    meta_parts = _land_in_batches(manifest, os.path.join(scratch, "landing-meta"), "stored_at", 2)
    pages_in = os.path.join(scratch, "inbox-pages")
    meta_in = os.path.join(scratch, "inbox-meta")
    os.makedirs(pages_in)
    os.makedirs(meta_in)
    state = os.path.join(scratch, "state-mars")
    # All pages first; the manifests land in two later runs.
    for p in page_parts:
        os.rename(p, os.path.join(pages_in, os.path.basename(p)))
    incremental.run_mars(spark, pages_in + "/*", meta_in + "/*", files, state, max_files=1)
    for p in meta_parts:
        os.rename(p, os.path.join(meta_in, os.path.basename(p)))
        incremental.run_mars(spark, pages_in + "/*", meta_in + "/*", files, state, max_files=1)
    got = incremental.mars_gold(spark, state)
    want = gold.gold_mars(mars.silver(pages, manifest), images.image_features(files)).select(
        *got.columns)
    assert _multiset_equal(got, want)


def test_alerts_do_not_depend_on_batches_or_restarts(spark, data_dir, scratch):
    from astrolake.operators import alerts

    lines = spark.read.parquet(os.path.join(data_dir, "odd", "neo_lines.parquet")).select("feed_date", "line", "landed_at", "source_file")
    # Made-up landing times: many lines land at the same instant, some at an unknown one.
    slot = F.pmod(F.xxhash64("line"), F.lit(7))
    lines = lines.withColumn("landed_at", F.when(slot > 0, F.timestamp_seconds(slot * 1000))).orderBy("landed_at")
    want = alerts.alerts(lines)
    assert want.count() > 20
    inbox, state = os.path.join(scratch, "inbox-alerts"), os.path.join(scratch, "state-alerts")
    os.makedirs(inbox)
    parts = _land_in_batches(lines, os.path.join(scratch, "landing-alerts"), "landed_at", 4)
    for p in (parts[1], parts[0], parts[3], parts[2]):
        os.rename(p, os.path.join(inbox, os.path.basename(p)))
        incremental.run_alerts(spark, inbox + "/*", state, max_files=1)
    assert _multiset_equal(incremental.threat_alerts(spark, state), want)
    stored = spark.read.parquet(os.path.join(state, "alerts")).count()
    # Lines that land again raise nothing.
    lines.coalesce(1).write.parquet(os.path.join(inbox, "again"))
    incremental.run_alerts(spark, inbox + "/*", state)
    assert spark.read.parquet(os.path.join(state, "alerts")).count() == stored
    assert _multiset_equal(incremental.threat_alerts(spark, state), want)


def test_neo_stream_parses_each_line_once_per_output(spark, scratch, monkeypatch):
    # Made-up object with one close approach.
    line = ('{"id": "7", "name": "Made up", "close_approach_data": [{"close_approach_date": "2024-01-02", '
            '"relative_velocity": {"kilometers_per_hour": "10"}, "miss_distance": {"kilometers": "20"}}]}')
    landing = os.path.join(scratch, "landing-parse-once")
    spark.createDataFrame([("2024-01-02", line)], "feed_date string, line string").withColumn(
        "landed_at", F.lit("2024-01-03").cast("timestamp")).write.parquet(landing)
    parse, parsed = neo.parse_once, []
    monkeypatch.setattr(neo, "parse_once", lambda *args: parsed.append(args[1]) or parse(*args))
    state = os.path.join(scratch, "state-parse-once")
    incremental.run_neo(spark, landing, state)
    assert [(r.asteroid_id, r.velocity_kph) for r in incremental.neo_gold(spark, state).collect()] == [("7", 10.0)]
    # One parse for the quarantine and one for silver.
    assert parsed == ["line", "line"]
