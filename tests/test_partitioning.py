"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from astrolake.plans import feeds, neo

JOBS = [neo.gold_neo, neo.asteroid_approach_history, neo.closest_approaches_monthly,
        neo.asteroid_catalog_upsert, feeds.silver_mars, feeds.bronze_apod]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_for_any_shuffle_partitions(spark, data_dir, job):
    root = os.path.join(data_dir, "odd")
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(Counter(tuple(r) for r in job(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
