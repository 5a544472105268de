"""Document fingerprints by consistent weighted sampling, in Spark's own functions.

A document is its words, each weighted by how often it occurs. For every sample, a word and its
weight get a random rank that depends on nothing else, built from two gamma-distributed numbers and
one uniform one; the document's sample is its lowest rank. Two documents share a sample with a
probability that equals their generalised Jaccard similarity: the sum of the smaller weights over
the sum of the larger ones. A fingerprint is 64 samples of 16 bits, so the share of equal samples
estimates that similarity with a standard error of 0.06 at most.

In detail, a weight ``w`` falls on the grid ``exp(r * (t - b))`` of whole ``t``, with ``r`` gamma and
``b`` uniform, and the rank is ``c / (y * exp(r))`` for the grid point ``y`` below ``w`` and gamma
``c``. Ranks are compared by their logarithms. A rank belongs to one word and grid point, so equal
ranks stand for equal samples and the winning word need not be kept.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Samples of a fingerprint: so many rows for each word, of so many samples each.
ROWS, ROW_SAMPLES = 8, 8
SAMPLES = ROWS * ROW_SAMPLES
#: Hex digits of one sample.
DIGITS = 4
#: Steps in which gamma-distributed numbers are drawn, as a power of two.
STEP_BITS = 10


def gamma_steps(bits: int = STEP_BITS) -> np.ndarray:
    """Equally likely values of the gamma distribution of shape 2 and scale 1: where its
    distribution function ``1 - (1 + x) * exp(-x)`` passes the middle of each step."""
    share = (np.arange(1 << bits) + 0.5) / (1 << bits)
    low, high = np.zeros(len(share)), np.full(len(share), 64.0)
    for _ in range(64):
        middle = (low + high) / 2
        below = 1 - (1 + middle) * np.exp(-middle) < share
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return high


def lowest_ranks(words: DataFrame, keys: list[str]) -> DataFrame:
    """``s0`` .. ``s7`` for each of the ``keys``: the logarithm of the lowest rank of any ``word``
    with its ``log_weight``, in the samples of a ``row``. A text without words has null ranks."""
    steps, mask, n = gamma_steps(), F.lit((1 << STEP_BITS) - 1), range(ROW_SAMPLES)

    def drawn(values, bits):
        return F.get(F.lit(values), bits.bitwiseAND(mask).cast("int"))

    # Numbers that are used twice are columns of their own, so that each is worked out once.
    bits = words.select("*", *(F.xxhash64("word", F.col("row") * ROW_SAMPLES + i).alias(f"h{i}") for i in n))
    grid = bits.select("*", *(drawn(steps, F.col(f"h{i}")).alias(f"r{i}") for i in n), *(
        (F.shiftrightunsigned(f"h{i}", 2 * STEP_BITS) * F.lit(2.0 ** (2 * STEP_BITS - 64))).alias(f"b{i}") for i in n))

    def rank(i):
        r, b = F.col(f"r{i}"), F.col(f"b{i}")
        return drawn(np.log(steps), F.shiftright(f"h{i}", STEP_BITS)) - r * (F.floor(F.col("log_weight") / r + b) - b + 1)

    return grid.groupBy(*keys).agg(*(F.min(rank(i)).alias(f"s{i}") for i in n))


def fingerprints(docs: DataFrame, keys: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The fingerprint of each text, with the columns ``keys`` that name it.

    Words are runs of everything but ASCII white space and control characters, lowered. Equal texts
    have equal fingerprints; so have all texts without words, null ones included. Rows that are
    equal in keys and text give one row; null keys and rows that share keys but not the text stay
    apart. Other columns are ignored. If ``docs`` is already partitioned by one of the keys, nothing
    is shuffled; otherwise only the samples are.
    """
    named = [F.col(k).alias(f"k{i}") for i, k in enumerate(keys)]
    ids = [f"k{i}" for i in range(len(keys))]
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x20]+"), lambda w: w != "")
    sorted_words = docs.select(*named, F.xxhash64(text).alias("same"), F.sort_array(F.transform(words, lambda w: F.xxhash64(w))).alias("words"))
    first = F.transform("words", lambda w, i: F.when((i == 0) | (w != F.get("words", i - 1)), i))
    firsts = sorted_words.withColumn("firsts", F.array_compact(first))
    count = F.coalesce(F.get("firsts", F.col("at") + 1), F.size("words")) - F.col("first")
    weighted = (firsts.select("*", F.posexplode_outer("firsts").alias("at", "first"))
                .select(*ids, "same", F.get("words", F.col("first")).alias("word"), F.ln(count).alias("log_weight")))
    rows = weighted.select("*", F.explode(F.lit(np.arange(ROWS, dtype=np.int32))).alias("row"))
    sampled = lowest_ranks(rows, [*ids, "same", "row"])
    digits = [F.lpad(F.lower(F.hex(F.xxhash64(f"s{i}").bitwiseAND(F.lit((1 << 4 * DIGITS) - 1)))), DIGITS, "0")
              for i in range(ROW_SAMPLES)]
    parts = F.sort_array(F.collect_list(F.struct("row", F.concat(*digits).alias("digits"))))
    return (sampled.groupBy(*ids, "same").agg(F.array_join(parts["digits"], "").alias("fingerprint"))
            .select(*(F.col(i).alias(k) for i, k in zip(ids, keys)), "fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal samples of two fingerprints, from 0 to 1; null if one is null."""
    def sample(fingerprint, i):
        return F.substring(fingerprint, i * DIGITS + 1, F.lit(DIGITS))

    equal = F.filter(F.lit(np.arange(SAMPLES, dtype=np.int32)), lambda i: sample(a, i) == sample(b, i))
    return F.when(a.isNotNull() & b.isNotNull(), F.size(equal) / F.lit(SAMPLES))
