"""The threat score, its validation and bands, on hand-built rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from astrolake.functions.threat import threat_band, threat_rejection, threat_score

# (dmin, dmax, kph, miss_km, hazardous, expected score, expected rejection)
CASES = [
    (0.2, 0.4, 50000.0, 1e6, False, 0.1900002, None),
    (0.2, 0.4, 50000.0, 1e6, True, 0.4900002, None),
    (2.0, 4.0, 200000.0, 0.5, True, 1.0, None),
    (0.2, 0.4, 0.0, 1e6, False, 0.0900002, None),
    (0.2, 0.4, 50000.0, 0.0, True, None, "zero_distance"),
    (None, 0.4, 50000.0, 1e6, False, None, "missing_input"),
    (0.2, 0.4, 50000.0, 1e6, None, None, "missing_input"),
    (0.0, 0.0, 0.0, -1.0, False, None, "negative_score"),
    (0.2, 0.4, float("nan"), 1e6, False, None, "not_finite"),
    (0.2, float("inf"), 1.0, 1e6, False, None, "not_finite"),
]
SCHEMA = "dmin double, dmax double, kph double, miss double, hz boolean"


@pytest.fixture(scope="module")
def scored(spark):
    rows = [c[:5] for c in CASES]
    df = spark.createDataFrame(rows, SCHEMA)
    args = ("dmin", "dmax", "kph", "miss", "hz")
    return df.select(threat_score(*args).alias("score"),
                     threat_rejection(*args).alias("reason")).collect()


def test_scores_match_formula(scored):
    for case, row in zip(CASES, scored):
        expected = case[5]
        if expected is None:
            assert row.score is None, case
        else:
            assert math.isclose(row.score, expected, abs_tol=1e-12), (case, row.score)


def test_rejection_reasons(scored):
    for case, row in zip(CASES, scored):
        assert row.reason == case[6], case


def test_score_in_unit_interval_when_present(spark):
    df = spark.range(2000).select(
        (F.rand(1) * 3).alias("dmin"), (F.rand(2) * 3).alias("dmax"),
        (F.rand(3) * 300000 - 1000).alias("kph"), (F.rand(4) * 2 - 0.5).alias("miss"),
        (F.rand(5) > 0.5).alias("hz"))
    out = df.select(threat_score("dmin", "dmax", "kph", "miss", "hz").alias("s"))
    bad = out.where(F.col("s").isNotNull() & ((F.col("s") < 0) | (F.col("s") > 1))).count()
    assert bad == 0


def test_bands(spark):
    df = spark.createDataFrame([(None,), (0.0,), (0.29,), (0.3,), (0.59,), (0.6,), (1.0,)],
                               "s double")
    got = [r.b for r in df.select(threat_band("s").alias("b")).collect()]
    assert got == ["unscored", "low", "low", "medium", "medium", "high", "high"]


def test_preview_takes_first_rows_by_id_then_date(spark):
    from astrolake.operators.asteroids import preview

    rows = [("b", "2024-01-01", 1.0), ("a", "2024-01-03", 2.0), ("a", "2024-01-02", 3.0),
            ("c", "2024-01-01", 4.0), ("a", "2024-01-02", 0.5)]
    df = spark.createDataFrame(rows, "asteroid_id string, close_approach_date string, v double")
    got = [tuple(r) for r in preview(df).collect()]
    assert got == [("a", "2024-01-02"), ("a", "2024-01-02"), ("a", "2024-01-03")]
