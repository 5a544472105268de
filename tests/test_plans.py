"""Physical plans: partition pruning, no shuffles or Python where none is needed."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from astrolake.operators import neo
from astrolake.sources.layers import read_layer, write_layer


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_layer_range_reads_prune_partitions(spark, data_dir, scratch):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "neo_lines.parquet"))
    path = os.path.join(scratch, "bronze-plan")
    write_layer(neo.bronze_records(lines.select("feed_date", "line", "landed_at")), path,
                "feed_date")
    df = read_layer(spark, path, "feed_date", "2020-01-01", "2020-12-31")
    plan = _plan(df)
    assert "PartitionFilters: [" in plan and "feed_date" in plan.split("PartitionFilters: [")[1]


def test_silver_and_gold_from_bronze_stay_in_the_jvm_without_shuffles(spark, data_dir, scratch):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "neo_lines.parquet"))
    path = os.path.join(scratch, "bronze-plan2")
    write_layer(neo.bronze_records(lines.select("feed_date", "line", "landed_at")), path,
                "feed_date")
    bronze = read_layer(spark, path, "feed_date")
    gold = neo.gold(neo.silver(neo.approaches(neo.parse_objects(bronze))))
    plan = _plan(gold)
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInArrow" not in plan


def test_top_k_per_month_limits_before_the_shuffle(spark, data_dir):
    from astrolake.plans import neo as jobs

    df = jobs.closest_approaches_monthly(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_a_quarantined_line_is_parsed_once(spark):
    lines = spark.createDataFrame([], "feed_date string, line string, landed_at timestamp")
    once = neo.quarantine(lines.repartition(2))
    plan = once._jdf.queryExecution().analyzed().toString()
    assert plan.count("parse_json(") == 1


def test_vector_search_never_broadcasts_repeated_query_blocks(spark):
    from astrolake.llm import topk_search

    vectors = spark.range(20).select("id", F.array(F.col("id").cast("double"), F.lit(1.0)).alias("v"))
    assert "Broadcast" not in _plan(topk_search.top_k(vectors.where("id % 5 = 0"), vectors))


def test_colour_probes_are_never_broadcast(spark):
    from astrolake.operators.mosaic import _probe

    colours = spark.range(9).select(F.col("id").cast("int").alias("rgb"))
    pool = spark.range(9).select(F.col("id").cast("int").alias("prgb"), F.col("id").alias("tie"))
    assert "Broadcast" not in _plan(_probe(colours, pool, 16))


def test_hash_look_ups_are_never_broadcast(spark):
    from astrolake.operators.similar import nearest_hashes

    hashes = spark.range(9).select(F.col("id").alias("bits"), F.col("id").cast("string").alias("first"))
    assert "Broadcast" not in _plan(nearest_hashes(hashes, hashes, 10, 4))


def test_photo_manifests_are_never_broadcast(spark):
    from astrolake.operators import mars

    pages = spark.createDataFrame([], "response_id long, landed_at timestamp, earth_date string, "
                                  "photos array<struct<id: bigint, sol: bigint, "
                                  "camera: struct<id: bigint, full_name: string>, img_src: string, "
                                  "rover: struct<name: string, status: string>>>")
    manifest = spark.range(9).select("id", F.lit("path").alias("s3_path"))
    assert "Broadcast" not in _plan(mars.silver(pages, manifest))
