"""Repairs of the image store, run twice on one lake."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from astrolake.operators import images
from astrolake.plans import ingest, repair
from astrolake.sources import tables
from astrolake.sources.layers import read_layer


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_second_run_finds_what_the_first_left(spark, data_dir, tmp_path, folder):
    root, lake = os.path.join(data_dir, folder), str(tmp_path / "lake")
    first = repair.repair_missing_images(spark, root, lake).collect()
    keys = [r.object_key for r in first]
    assert len(keys) == len(set(keys)) and {r.repaired for r in first} == {True, False}

    # Each planned image is in the list exactly if no intact file has its key.
    good = {r.path.split("/", 3)[3] for r in images.image_features(tables.image_files(spark, root), with_hash=False)
            .where("reason is null").collect()}
    planned = {r.object_key for r in ingest.planned_images(spark, root).collect()}
    assert set(keys) == planned - good
    hosts = {r.path: r for r in images.image_features(tables.web_images(spark, root).where("http_status = 200"), path="url").collect()}
    for r in first:
        new = hosts.get(r.url)
        assert r.repaired == (new is not None and new.reason is None)
        assert (r.image_width, r.average_color_g) == ((new.image_width, new.average_color_g) if r.repaired else (None, None))

    # Manifests and gold rows of the repaired images are there, with features.
    sources = {r.source for r in first if r.repaired}
    paths = {p for s in sources for (p,) in read_layer(spark, f"{lake}/manifest/{s}").select("s3_path").collect()}
    done = {r.object_key for r in first if r.repaired}
    assert done <= {p.split("/", 3)[3] for p in paths}
    gold = {r.s3_path.split("/", 3)[3]: r.average_color_r for s in sources
            for r in read_layer(spark, f"{lake}/gold/{s}", "date").where(F.col("s3_path").isNotNull()).collect()}
    assert all(gold[r.object_key] == r.average_color_r for r in first if r.repaired)

    second = repair.repair_missing_images(spark, root, lake)
    left = sorted((r.object_key, r.problem) for r in first if not r.repaired)
    assert sorted((r.object_key, r.problem) for r in second.collect()) == left
    assert second.where("repaired").count() == 0
