"""Fingerprints estimate the generalised Jaccard similarity of weighted words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from astrolake.llm import fingerprints

SCHEMA = "doc_id long, text string, word int"


def test_equal_samples_estimate_the_similarity(spark):
    rng, rows = random.Random(2), []
    for i in range(150):
        words = [f"{i}w{j}" for j in range(60)]
        text = rng.choices(words, k=200)
        cut = rng.randrange(200)
        rows += [(2 * i, " ".join(text), 0), (2 * i + 1, " ".join(text[:cut] + rng.choices(words, k=rng.randrange(200))), 0)]
    made = fingerprints.fingerprints(spark.createDataFrame(rows, SCHEMA))
    pairs = made.withColumn("pair", F.floor(F.col("doc_id") / 2)).groupBy("pair").agg(F.sort_array(F.collect_list("fingerprint")).alias("f"))
    got = dict(pairs.select("pair", fingerprints.likeness(F.col("f")[0], F.col("f")[1])).collect())
    errors = []
    for i in range(150):
        a, b = (Counter(rows[2 * i + k][1].split()) for k in (0, 1))
        errors.append(got[i] - (a & b).total() / (a | b).total())
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.08


def test_drawn_values_follow_the_gamma_distribution():
    steps = fingerprints.gamma_steps()
    assert abs(steps.mean() - 2) < 0.01 and abs(steps.var() - 2) < 0.05 and (np.diff(steps) > 0).all()


def test_odd_texts(spark):
    rows = [(1, "Same words  here", 1), (2, "same WORDS\nhere ", 2), (3, None, 3), (4, "", 4), (5, " \n", 5),
            (6, "long " * 20_000, 6), (7, "a", 7), (7, "a", 7), (7, "b", 7), (None, "a", 8)]
    got = fingerprints.fingerprints(spark.createDataFrame(rows, SCHEMA)).collect()
    of = {r.doc_id: r.fingerprint for r in got if r.doc_id != 7}
    assert of[1] == of[2] and of[3] == of[4] == of[5] != of[1]
    assert all(len(f) == fingerprints.SAMPLES * fingerprints.DIGITS for f in of.values())
    sevens = [r.fingerprint for r in got if r.doc_id == 7]
    assert len(sevens) == 2 and of[None] in sevens
    assert fingerprints.fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0


def test_samples_come_from_spark_functions_alone(spark):
    made = fingerprints.fingerprints(spark.createDataFrame([(1, "a b", 1)], SCHEMA))
    plan = made._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
