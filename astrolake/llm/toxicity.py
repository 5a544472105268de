"""Toxicity by a classifier chain: one linear model per category, in a fixed order.

Each model sees which words and word stems a text holds, once or repeatedly, and what the
earlier models said about it. While
training, those earlier probabilities come from models that did not see the row (out-of-fold
predictions), so later models learn how far to trust them.

The models are fitted on a bounded sample of labelled texts (``SAMPLE_ROWS``); every whole
text is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrolake.llm.texts import WordHasher, map_texts, mixed

SAMPLE_ROWS = 8_000
BUCKET_BITS = 18
FOLDS = 5
#: Evidence (G statistic) that a word must give about a category to be a feature; chance
#: alone gives it to less than one of 2**18 words.
LEAST_EVIDENCE = 25.0
#: Features of a model: those with the most evidence.
MOST_FEATURES = 512


class Features:
    """What the models see of texts: buckets of their words and of the words' first bytes, and
    further buckets for those that stand there at least two and four times."""

    STEMS = (5, 7)
    SIZE = 3 << BUCKET_BITS

    def __init__(self, wanted: np.ndarray | None = None):
        self.hasher = WordHasher("symbols")
        self.wanted = None
        if wanted is not None:
            self.wanted = np.zeros(1 << BUCKET_BITS, bool)
            self.wanted[wanted & (1 << BUCKET_BITS) - 1] = True

    def rows(self, texts: pa.Array) -> list[np.ndarray]:
        words = self.hasher.words(texts)
        at, buckets = [], []
        for k, hashes in enumerate((words.hashes, *(self.hasher.openings(words, n) for n in self.STEMS))):
            own = (mixed(hashes + np.uint64(k)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
            place = np.arange(len(own)) if self.wanted is None else np.flatnonzero(self.wanted[own])
            at.append(place)
            buckets.append(own[place])
        cuts = [np.searchsorted(p, words.bounds) for p in at]
        out = []
        for i in range(len(texts)):
            own, n = np.unique(np.concatenate([b[c[i]:c[i + 1]] for b, c in zip(buckets, cuts)]), return_counts=True)
            out.append(np.concatenate((own, own[n >= 2] + (1 << BUCKET_BITS), own[n >= 4] + (2 << BUCKET_BITS))))
        return out


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression (the last is the constant), by Newton's method."""
    x = np.column_stack((x, np.ones(len(x))))
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = _sigmoid(x @ w)
        slope = x.T @ (p - y) + penalty * w
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty), slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def telling_words(rows: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """Buckets that say the most about a category: at most ``MOST_FEATURES``, strongest first."""
    n, n1 = len(y), y.sum()
    size = Features.SIZE
    used, inside = np.zeros(size), np.zeros(size)
    for row, label in zip(rows, y):
        used[row] += 1
        inside[row] += label
    at = np.flatnonzero((used >= 3) & (used < n))
    cells = [(inside[at], n1), (used[at] - inside[at], n - n1)]
    g = np.zeros(len(at))
    for k, total in cells:
        for part, whole in ((k, used[at]), (total - k, n - used[at])):
            with np.errstate(divide="ignore", invalid="ignore"):
                g += np.where(part > 0, 2 * part * np.log(part * n / (whole * total)), 0)
    best = np.argsort(-g, kind="stable")[:MOST_FEATURES]
    return at[best[g[best] >= LEAST_EVIDENCE]]


def _matrix(rows: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    column = np.full(Features.SIZE, -1)
    column[words] = np.arange(len(words))
    out = np.zeros((len(rows), len(words)))
    for i, row in enumerate(rows):
        c = column[row]
        out[i, c[c >= 0]] = 1
    return out


@dataclass
class Chain:
    """Fitted models: per category its name, word buckets and weights."""

    links: list[tuple[str, np.ndarray, np.ndarray]]

    def probabilities(self, rows: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(rows), 0))
        for _, words, w in self.links:
            out = np.column_stack((out, _apply_link(rows, out, words, w)))
        return out


def _fit_link(rows: list[np.ndarray], earlier: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that one category's model uses, and its weights."""
    if not len(y):
        return np.empty(0, np.int64), np.array([0.0] * earlier.shape[1] + [-30.0])
    words = telling_words(rows, y) if 0 < y.sum() < len(y) else np.empty(0, np.int64)
    return words, fit_linear(np.column_stack((_matrix(rows, words), earlier)), y)


def _apply_link(rows: list[np.ndarray], earlier: np.ndarray, words: np.ndarray, w: np.ndarray) -> np.ndarray:
    return _sigmoid(np.column_stack((_matrix(rows, words), earlier)) @ w[:-1] + w[-1])


def fit_chain(rows: list[np.ndarray], labels: dict[str, np.ndarray]) -> Chain:
    """One link per category. A category without both kinds of rows gets its constant rate, and
    without any rows a probability of nearly 0."""
    links, earlier = [], np.zeros((len(rows), 0))
    fold = np.arange(len(rows)) % FOLDS
    for name, y in labels.items():
        links.append((name, *_fit_link(rows, earlier, y)))
        held = np.zeros(len(rows))
        for f in range(FOLDS):
            # Words are chosen anew without the fold, whose labels must not show in its predictions.
            own, rest = np.flatnonzero(fold == f), np.flatnonzero(fold != f)
            if len(own) and len(rest):
                link = _fit_link([rows[i] for i in rest], earlier[rest], y[rest])
                held[own] = _apply_link([rows[i] for i in own], earlier[own], *link)
        earlier = np.column_stack((earlier, held))
    return Chain(links)


def train(docs: DataFrame, labels: DataFrame, categories: list[str], rows: int = SAMPLE_ROWS) -> Chain:
    """Fit the chain on at most ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` holds ``doc_id`` and a 0/1 column per category; rows with a null label or
    text are left out.
    """
    sample = (labels.dropna(subset=["doc_id", *categories]).dropDuplicates(["doc_id"])
              .select("doc_id", F.array(*(F.col(c).cast("double") for c in categories)).alias("y"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    known = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def make():
        features = Features()
        return lambda batch: [batch.column(0), batch.column(2),
                              [r.astype(np.int32) for r in features.rows(batch.column(1))]]

    got = (map_texts(known.select("doc_id", "text", "y"), "doc_id long, y array<double>, words array<int>", make)
           .toArrow().sort_by("doc_id").combine_chunks())
    y = np.array(got["y"].to_pylist()).reshape(-1, len(categories))
    return fit_chain([np.array(w, np.int64) for w in got["words"].to_pylist()],
                     {c: y[:, i] for i, c in enumerate(categories)})


def score(docs: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id`` and each category's probability for every whole text. Null and empty texts
    hold no words and get the probability of such a text; repeated rows are scored alike."""
    def make():
        features = Features(np.concatenate([words for _, words, _ in chain.links]))

        def rate(batch):
            return [batch.column(0), *(pa.array(p) for p in chain.probabilities(features.rows(batch.column(1))).T)]

        return rate

    columns = ", ".join(f"`{name}` double" for name, _, _ in chain.links)
    return map_texts(docs.select("doc_id", "text"), f"doc_id long, {columns}", make)
