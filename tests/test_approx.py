"""Approximate monthly statistics against exact answers computed by DuckDB."""

from __future__ import annotations

import os

import pytest

from astrolake.plans import neo
from conftest import duckdb_views

EXACT_DISTINCT = neo.GOLD_NEO_CTE + """
SELECT CAST(date_trunc('month', CAST(TRY_STRPTIME(close_approach_date, '%Y-%m-%d') AS DATE)) AS DATE) AS month,
       count(DISTINCT asteroid_id) AS n
FROM gold WHERE TRY_STRPTIME(close_approach_date, '%Y-%m-%d') IS NOT NULL GROUP BY 1
"""

MONTH_DISTANCES = neo.GOLD_NEO_CTE + """
SELECT CAST(date_trunc('month', CAST(TRY_STRPTIME(close_approach_date, '%Y-%m-%d') AS DATE)) AS DATE) AS month,
       list(miss_distance_km ORDER BY miss_distance_km) AS d
FROM gold WHERE miss_distance_km > 0 AND TRY_STRPTIME(close_approach_date, '%Y-%m-%d') IS NOT NULL
GROUP BY 1
"""


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_distinct_estimates(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r.month: r.asteroids for r in neo.approx_distinct_asteroids_monthly(spark, root).collect()}
    want = dict(duckdb_views(root).execute(EXACT_DISTINCT).fetchall())
    assert set(got) == set(want)
    for month, exact in want.items():
        if exact < 100:
            assert got[month] == exact, month
        else:
            assert abs(got[month] - exact) <= 0.05 * exact, month


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quantile_ranks(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r.month: r for r in neo.approx_miss_distance_quantiles(spark, root).collect()}
    want = dict(duckdb_views(root).execute(MONTH_DISTANCES).fetchall())
    assert set(got) == set(want)
    for month, dist in want.items():
        n = len(dist)
        row = got[month]
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, d in enumerate(dist) if d == value]
            assert ranks, (month, q, value)
            target = q * n
            # Ranks are integers, so for a small month no value can lie within 1% of the
            # row count of a fractional target; there the nearest integer rank must be hit.
            assert min(abs(r - target) for r in ranks) < max(0.01 * n + 1e-9, 1.0), (month, q)
