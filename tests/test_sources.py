"""Sources and sinks: feed fetching, image downloads, listings, archive, catalog and
per-row enrichment, with made-up transports in place of the network."""

from __future__ import annotations

import json
import os
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from astrolake.operators.enrich import enrich_rows
from astrolake.operators.images import ImageClassifier, image_features
from astrolake.session import work_root
from astrolake.operators import extract
from astrolake.sources import archive, feeds, storage
from astrolake.sources.catalog import register_layers
from astrolake.sources.layers import read_layer, write_layer
from png_writer import encode_png


def test_plan_requests_per_feed(spark):
    plan = feeds.plan_requests(spark, "2024-01-01", "2024-01-16")
    counts = {r.feed: r["count"] for r in plan.groupBy("feed").count().collect()}
    assert counts == {"apod": 1, "mars": 16, "neo": 3}
    neo = sorted((r.start_date, r.end_date) for r in plan.where("feed = 'neo'").collect())
    assert neo == [("2024-01-01", "2024-01-07"), ("2024-01-08", "2024-01-14"),
                   ("2024-01-15", "2024-01-16")]


def test_fetch_keeps_failures_as_rows_and_hides_the_key(spark):
    key = "SECRET123"  # made-up key for the test

    def transport(url):
        if "earth_date=2024-01-02" in url:
            raise ConnectionError(f"refused {url}")
        if "planetary" in url:
            return 503, '{"error": "busy"}'
        # made-up feed body for the test
        return 200, json.dumps({"near_earth_objects": {"2024-01-01": [{"id": "1"}, {"id": "2"}]}})

    plan = feeds.plan_requests(spark, "2024-01-01", "2024-01-03")
    got = feeds.fetch(plan, transport, api_key=key, parallelism=2, wait=0).collect()
    assert len(got) == plan.count()
    failed = [r for r in got if r.http_status is None]
    assert len(failed) == 1 and key not in failed[0].error and "***" in failed[0].error
    assert all(key not in (r.url or "") for r in got)
    apod = [r for r in got if r.feed == "apod"][0]
    assert apod.http_status == 503 and apod.error == "status 503"
    records = extract.feed_records(spark.createDataFrame(got, feeds.RESPONSE_SCHEMA))
    assert records.where("feed = 'neo' and date = '2024-01-01'").count() == 2


def test_download_writes_fixed_keys_and_lists_back(spark, scratch):
    base = "file://" + os.path.join(scratch, "bucket")
    img = encode_png(np.full((3, 4, 3), 9, np.uint8), 2)
    planned = spark.createDataFrame(
        [("apod", "2024-01-01", None, "https://x.example/a.png", "image/png",
          "apod/date=2024-01-01/image/image.png"),
         ("mars", "2024-01-01", 7, "https://x.example/broken.jpg", "image/jpeg",
          "mars/date=2024-01-01/image/image_7.jpg")],
        "source string, date string, id long, image_url string, content_type string, "
        "object_key string")

    def download(url):
        if "broken" in url:
            raise IOError("404")
        return img

    stored = storage.download_images(planned, base, download).collect()
    ok = [r for r in stored if r.error is None]
    assert len(ok) == 1 and ok[0].s3_path.endswith("apod/date=2024-01-01/image/image.png")
    assert storage.manifests(spark.createDataFrame(stored)).count() == 1
    files = storage.list_files(spark, base)
    feats = image_features(files).collect()
    assert len(feats) == 1 and feats[0].average_color_r == 9


def test_archive_rerun_replaces(spark, scratch, data_dir):
    path = os.path.join(scratch, "archive")
    responses = spark.read.parquet(os.path.join(data_dir, "odd", "apod_responses.parquet"))
    archive.write_archive(responses, path)
    archive.write_archive(responses, path)
    back = archive.read_archive(spark, path)
    assert back.count() == responses.count()
    cols = ["request_id", "start_date", "end_date", "http_status", "body"]
    assert back.select(*cols).exceptAll(responses.select(*cols)).count() == 0


def test_layer_rerun_and_clearing(spark, scratch):
    path = os.path.join(scratch, "layer")
    df = spark.createDataFrame([("2024-01-01", 1), ("2024-01-02", 2), ("2024-01-02", 3)],
                               "d string, v int").withColumn("date", F.to_date("d")).drop("d")
    write_layer(df, path)
    write_layer(df, path)
    assert read_layer(spark, path).count() == 3
    # Rerun of the range with no rows for 2024-01-02 clears that date.
    write_layer(df.where("v = 1"), path, "date", "2024-01-01", "2024-01-02")
    assert sorted(r.v for r in read_layer(spark, path).collect()) == [1]


def test_clearing_dates_leaves_files_of_other_months_unread(spark, scratch):
    path = os.path.join(scratch, "months")
    df = spark.sql("SELECT 1 AS v, DATE'2024-02-01' AS date UNION ALL SELECT 2, DATE'2024-02-02'")
    write_layer(df, path)
    other = os.path.join(path, "date=2024-01-01")
    os.mkdir(other)
    with open(os.path.join(other, "part-0.parquet"), "wb") as f:
        f.write(b"broken on purpose for this test")
    write_layer(df.where("v = 1"), path, "date", "2024-02-01", "2024-02-02")
    kept = spark.read.option("basePath", path).parquet(f"{path}/date=2024-02-*").where("not _placeholder")
    assert [r.v for r in kept.collect()] == [1]


def test_many_date_folders_are_listed_by_few_tasks(spark, scratch):
    path = os.path.join(scratch, "many-dates")
    write_layer(spark.range(60).select("id", F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("date")), path)
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    for look in (lambda: read_layer(spark, path), lambda: register_layers(spark, {"many": path}, "astrolake_test")):
        spark.conf.unset(setting)
        before = set(spark.sparkContext.statusTracker().getJobIdsForGroup())
        look()
        status = spark.sparkContext.statusTracker()
        stages = [status.getStageInfo(s) for job in set(status.getJobIdsForGroup()) - before for s in status.getJobInfo(job).stageIds]
        assert stages and max(s.numTasks for s in stages if s) <= 8
    assert read_layer(spark, path).count() == 60
    assert spark.table("astrolake_test.many").where("date > '2024-01-31'").count() == 29


def test_catalog_registration(spark, scratch):
    path = os.path.join(scratch, "cat")
    df = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-02")], "v int, d string")
    df.withColumn("date", F.to_date("d")).write.partitionBy("date").parquet(path)
    summary = register_layers(spark, {"demo": path}, "astrolake_test").collect()
    assert summary[0].partitions == 2
    assert spark.table("astrolake_test.demo").where("date = '2024-01-02'").count() == 1


def test_a_moved_layer_is_read_from_its_new_place(spark, scratch):
    old, new = (os.path.join(scratch, f"moved-{x}") for x in ("old", "new"))
    spark.sql("SELECT 1 AS v, DATE'2024-01-01' AS date").write.partitionBy("date").parquet(old)
    spark.sql("SELECT 2 AS v, 'x' AS w, DATE'2024-01-01' AS date").write.partitionBy("date").parquet(new)
    for path in (old, new):
        register_layers(spark, {"moved": path}, "astrolake_test")
    assert [tuple(r) for r in spark.table("astrolake_test.moved").select("v", "w").collect()] == [(2, "x")]
    assert spark.read.parquet(old).count() == 1


def test_a_cluster_needs_a_shared_work_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_root(SimpleNamespace(sparkContext=context, conf={}))


def test_enrich_rows_reports_values_of_another_type(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    fields = StructType([StructField("y", DoubleType())])
    out = enrich_rows(df, lambda r: {"y": "much" if r["x"] == 1 else 0.5}, fields, keep_errors=True)
    rows = {r.x: r for r in out.collect()}
    assert rows[1].y is None and rows[1].enrichment_error and (rows[2].y, rows[2].enrichment_error) == (0.5, None)


def test_enrich_rows_keeps_rows_on_error(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (None,)], "x double")
    out = enrich_rows(df, lambda r: {"inv": 1.0 / r["x"]},
                      StructType([StructField("inv", DoubleType())]), keep_errors=True).collect()
    assert out[0].inv == 1.0 and out[0].enrichment_error is None
    assert out[1].inv is None and "ZeroDivisionError" in out[1].enrichment_error
    assert out[2].inv is None and out[2].enrichment_error is not None


def test_classifier_runs_and_failures_blank_only_the_class(spark):
    img = np.zeros((20, 30, 3), np.uint8)
    img[..., 0] = 200
    files = spark.createDataFrame([("s3://b/red.png", bytearray(encode_png(img, 2)))],
                                  "path string, content binary")

    def factory():
        # A made-up linear model for the test: logits from mean channel values.
        return lambda batch: batch.mean(axis=(2, 3))

    got = image_features(files, ImageClassifier(factory, ["red", "green", "blue"])).first()
    assert got.classification == "red" and 0.33 < got.classification_confidence <= 1.0

    def broken():
        def fail(batch):
            raise RuntimeError("model failed")
        return fail

    got = image_features(files, ImageClassifier(broken, ["a"])).first()
    assert got.classification is None and got.average_color_r == 200


def test_bronze_lines_in_both_layouts(spark, scratch):
    from astrolake.sources import bronze

    # Made-up objects for the test, in folders per date with the kind folder inside.
    root = os.path.join(scratch, "bronze-old")
    for day, objs in (("2024-01-01", ['{"id": "1"}', '{"id": "2"}']), ("2024-01-02", ['{"id": "3"}'])):
        folder = os.path.join(root, "neo", f"date={day}", "data")
        os.makedirs(folder)
        with open(os.path.join(folder, "data.json"), "w") as fh:
            fh.write("\n".join(objs) + "\n")
    old = bronze.scan_lines(spark, root, "neo")
    assert sorted((r.feed_date, r.line) for r in old.collect()) == [
        ("2024-01-01", '{"id": "1"}'), ("2024-01-01", '{"id": "2"}'), ("2024-01-02", '{"id": "3"}')]
    assert old.where("feed_date = '2024-01-02'").count() == 1
    new_root = os.path.join(scratch, "bronze-new")
    bronze.write_lines(old, new_root, "neo")
    bronze.write_lines(old, new_root, "neo")
    again = bronze.scan_lines(spark, new_root, "neo")
    assert sorted((r.feed_date, r.line) for r in again.collect()) == sorted(
        (r.feed_date, r.line) for r in old.collect())
    assert again.where("source_file is null or landed_at is null").count() == 0


def test_small_ranges_are_archived_by_several_tasks(spark, scratch):
    days = spark.range(60).select(
        F.col("id").alias("request_id"), F.current_timestamp().alias("requested_at"), F.lit(200).alias("http_status"),
        F.lit("[]").alias("body"), F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("start_date"))
    path = os.path.join(scratch, "archive-small-ranges")
    archive.write_archive(days.withColumn("end_date", F.col("start_date")), path)
    files = [name for _, _, names in os.walk(path) for name in names if name.startswith("part-")]
    assert len(files) == 60 and len({name[:10] for name in files}) > 1
    assert archive.read_archive(spark, path).count() == 60
