"""Differences between sources against plain counting in Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from astrolake.llm import source_audit

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "text string, lang string, source string, value int"


def expected(rows, least, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, _ in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang, held in documents.items():
        kept = [t for t in held if held[t] >= least]
        groups = [g for g in counts if g[0] == lang]

        def rates(of):
            size = sum(of[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (of[t] + 5) // size for t in kept}

        whole, each = rates(sum((counts[g] for g in groups), Counter())), {g: rates(counts[g]) for g in groups}
        for g in groups:
            pairs = [(-sum(abs(each[g][t] - each[h][t]) for t in kept), h[1].encode()) for h in groups if h != g]
            terms = [(whole[t] - each[g][t], t.encode()) for t in kept if counts[g][t] and each[g][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(*g, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)}
    return out


def test_differences_equal_plain_counting(spark):
    rng = random.Random(3)
    words = ["the", "The", "of", "été", "ÉTÉ", "漢字", "x-ray", "a1b", *(f"w{chr(97 + i)}" for i in range(12))]
    rows = [(" ".join(rng.choices(words[:rng.randint(1, 20)], k=rng.randint(0, 30))), rng.choice(["en", "de", None]),
             rng.choice(["a", "b", "c", "ä", None]), 1) for _ in range(150)]
    rows += [(None, "en", "silent", 1), ("...", "en", "dots", 1), ("only here", "xx", "p", 1), (None, "xx", "q", 1),
             ("long " * 5000, "en", "a", 1), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = source_audit.audit_sources(docs, least_documents=4, top=3)
    assert {tuple(r) for r in got.collect()} == expected(rows, 4, 3)


def test_stripes_written_early_merge_to_the_same_counts(spark):
    docs = spark.createDataFrame([("a b a", "en", "s", 1), ("a c", "en", "t", 1), ("b", "en", "s", 1)], SCHEMA).coalesce(1)
    rows = source_audit.fold_documents(docs, held=0).groupBy("term", "source").sum("n").collect()
    got = {(r["term"], r["source"]): r["sum(n)"] for r in rows}
    assert got["a", "s"] == 2 and got["a", None] == 2 and got["b", None] == 2 and got["c", "t"] == 1 and got[None, "t"] == 0


@pytest.mark.parametrize("count, total, terms", [(0, 0, 1), (7, 10**6, 3000), (4 * 10**13, 9 * 10**13, 10**6)])
def test_rates_of_large_counts_are_exact(spark, count, total, terms):
    import numpy as np
    from pyspark.sql import functions as F

    exact = 1 + 10**9 * (count + 5) // (total + 5 * terms)
    assert source_audit.rates(np.array([[count]]), np.array([total]), terms)[0, 0] == exact
    columns = [F.lit(v).cast("long") for v in (count, total, terms)]
    assert spark.range(1).select(source_audit.rate(*columns)).first()[0] == exact


def test_no_documents(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
