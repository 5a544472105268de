"""The toxicity chain on tables with odd rows; the texts are made up."""

from __future__ import annotations

import numpy as np

from astrolake.llm import toxicity


def test_tables_with_odd_rows(spark):
    filler = [" ".join(f"w{(i * 7 + k * k) % 97}" for k in range(30)) for i in range(240)]
    rows = [(i, t + (" grumble" if i % 4 == 0 else "")) for i, t in enumerate(filler)]
    docs = spark.createDataFrame([*rows, rows[0], (900, None), (901, ""), (902, "grumble " * 20_000), (None, "w1")], "doc_id long, text string")
    marks = [(i, int(i % 4 == 0)) for i in range(200)]
    labels = spark.createDataFrame([*marks, marks[0], (900, 0), (201, None), (None, 1)], "doc_id long, toxic int")
    got = toxicity.score(docs, toxicity.train(docs, labels, ["toxic"])).collect()
    assert len(got) == docs.count()
    assert all((r.toxic > 0.5) == (r.doc_id % 4 == 0) for r in got if r.doc_id is not None and r.doc_id < 240)
    odd = {r.doc_id: r.toxic for r in got if r.doc_id in (900, 901, 902)}
    assert odd[900] == odd[901] < 0.5 < odd[902]
    # Without labels nothing is toxic.
    chain = toxicity.train(docs, labels.limit(0), ["toxic"])
    assert max(r.toxic for r in toxicity.score(docs, chain).collect()) < 0.001
    assert toxicity.score(docs.limit(0), chain).count() == 0


def test_earlier_predictions_have_not_seen_their_labels():
    """Labels that no word explains: held-out predictions carry nothing, so the next model leans on none."""
    rng = np.random.default_rng(8)
    rows = [np.unique(rng.integers(0, 4000, 60)) for _ in range(600)]
    y = (rng.random(600) < 0.5).astype(float)
    chain = toxicity.fit_chain(rows, {"a": y, "b": y})
    assert abs(chain.links[1][2][-2]) < 1.5
