"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a word's bytes forwards and backwards and gives every byte a probability for
each language; a document's probabilities are the mean over all its bytes. It starts afresh at
each word, so a word gets the same labels wherever it stands: a task runs the network once for
each distinct word and still labels every position of every whole text.

It is trained in NumPy by backpropagation through time, on a bounded sample of labelled texts
(``ROWS_PER_LANGUAGE`` of each language).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from astrolake.llm.texts import WordHasher, kept_columns, map_texts

ROWS_PER_LANGUAGE = 250
#: Parts of a language that are ranked apart while its sample is chosen.
RANKED_PARTS = 32
UNITS = 12
#: Bytes read before the network starts afresh inside a very long word.
SEGMENT = 24
#: Distinct words whose labels a task remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
UNDETERMINED = "und"


def _sigmoid(x):
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Direction:
    """A gated recurrent layer over bytes: update gate, reset gate, candidate."""

    def __init__(self, rng, units: int):
        self.x = rng.normal(0, 0.3, (256, 3 * units)).astype(np.float32)
        self.h = rng.normal(0, units ** -0.5, (units, 3 * units)).astype(np.float32)

    def run(self, codes: np.ndarray, keep: bool = False):
        """States after each byte, for ``codes`` (steps x words), and what training needs."""
        n = self.h.shape[0]
        state = np.zeros((codes.shape[1], n), np.float32)
        states, trace = [], []
        for step in codes:
            x = self.x[step]
            gates = _sigmoid(x[:, :2 * n] + state @ self.h[:, :2 * n])
            update, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(x[:, 2 * n:] + (reset * state) @ self.h[:, 2 * n:])
            if keep:
                trace.append((step, state, update, reset, new))
            state = state + update * (new - state)
            states.append(state)
        return states, trace

    def learn(self, trace, slopes):
        """Gradients of ``x`` and ``h`` from those of the states, back through time."""
        n = self.h.shape[0]
        gx, gh = np.zeros_like(self.x), np.zeros_like(self.h)
        later = np.zeros_like(slopes[0])
        for (step, state, update, reset, new), slope in zip(reversed(trace), reversed(slopes)):
            d = slope + later
            d_new = d * update * (1 - new * new)
            d_held = d_new @ self.h[:, 2 * n:].T
            d_gates = np.hstack((d * (new - state) * update * (1 - update), d_held * state * reset * (1 - reset)))
            gh[:, 2 * n:] += (reset * state).T @ d_new
            gh[:, :2 * n] += state.T @ d_gates
            np.add.at(gx, step, np.hstack((d_gates, d_new)))
            later = d * (1 - update) + d_held * reset + d_gates @ self.h[:, :2 * n].T
        return gx, gh


class ByteTagger:
    """The network: two directions and a softmax over the languages at every byte."""

    def __init__(self, languages: list[str], units: int = UNITS, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.forward, self.backward = Direction(rng, units), Direction(rng, units)
        self.out = rng.normal(0, 0.2, (2 * units + 1, len(languages))).astype(np.float32)

    def _layers(self):
        return [self.forward.x, self.forward.h, self.backward.x, self.backward.h, self.out]

    def _labels(self, codes, keep=False):
        ahead, trace_a = self.forward.run(codes, keep)
        back, trace_b = self.backward.run(codes[::-1], keep)
        both = np.concatenate((np.stack(ahead), np.stack(back[::-1]),
                               np.ones((*codes.shape, 1), np.float32)), axis=2)
        scores = both @ self.out
        scores -= scores.max(axis=2, keepdims=True)
        p = np.exp(scores)
        return p / p.sum(axis=2, keepdims=True), both, trace_a, trace_b

    def fit(self, words: list[np.ndarray], language: np.ndarray, steps: int = 700, batch: int = 256) -> None:
        """Adam on random batches of words of one length; each language counts alike."""
        rng = np.random.default_rng(11)
        sizes = np.array([len(w) for w in words])
        weight = 1 / np.bincount(language, minlength=len(self.languages))[language]
        groups = [np.flatnonzero(sizes == n) for n in np.unique(sizes)]
        chance = np.array([weight[g].sum() * sizes[g[0]] for g in groups])
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self._layers()]
        n = self.forward.h.shape[0]
        for t in range(1, steps + 1):
            g = groups[rng.choice(len(groups), p=chance / chance.sum())]
            own = rng.choice(g, batch, p=weight[g] / weight[g].sum())
            codes = np.stack([words[i] for i in own]).T
            p, both, trace_a, trace_b = self._labels(codes, keep=True)
            p[:, np.arange(batch), language[own]] -= 1
            p /= p.shape[0] * batch
            slope = p @ self.out[:-1].T
            slopes = [*self.forward.learn(trace_a, list(slope[:, :, :n])),
                      *self.backward.learn(trace_b, list(slope[::-1, :, n:])),
                      np.einsum("tbi,tbl->il", both, p)]
            rate = 0.02 * (1 - t / (steps + 1)) + 0.001
            for w, d, (m, v) in zip(self._layers(), slopes, moments):
                m += 0.1 * (d - m)
                v += 0.001 * (d * d - v)
                w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)

    def label(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Per word of ``data``, the sum of its bytes' probabilities."""
        out = np.zeros((len(starts), len(self.languages)))
        pieces = -(-sizes // SEGMENT)
        word = np.repeat(np.arange(len(starts)), pieces)
        piece = np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = starts[word] + piece * SEGMENT
        size = np.minimum(SEGMENT, sizes[word] - piece * SEGMENT)
        order = np.argsort(size, kind="stable")
        for n in np.unique(size):
            own = order[np.searchsorted(size, n, sorter=order):np.searchsorted(size, n, "right", sorter=order)]
            for at in range(0, len(own), 4096):
                some = own[at:at + 4096]
                p = self._labels(data[begin[some] + np.arange(n)[:, None]])[0].sum(axis=0)
                np.add.at(out, word[some], p)
        return out


def train(docs: DataFrame, rows: int = ROWS_PER_LANGUAGE) -> ByteTagger | None:
    """A network fitted on at most ``rows`` texts of each ``lang``, chosen by a hash of their
    text; ``None`` when no row has both a language and words."""
    # Rank hashes, not texts, so that a frequent language moves little data; copies count once.
    known = (docs.where("lang is not null and text is not null")
             .select("lang", F.xxhash64("text").alias("code"), "text"))
    # The smallest of each part first, so that no task ranks a whole frequent language.
    chosen = known.select("lang", "code").distinct()
    for group in (["lang", F.pmod("code", F.lit(RANKED_PARTS))], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("code"))
        chosen = chosen.withColumn("k", rank).where(F.col("k") <= rows).select("lang", "code")
    sample = (known.join(F.broadcast(chosen), ["lang", "code"]).groupBy("lang", "code")
              .agg(F.min("text").alias("text")).orderBy("lang", "code").toArrow())
    hasher, words, language = WordHasher("symbols"), [], []
    names = sorted(set(sample["lang"].to_pylist()))
    for name in names:
        own = sample.filter(pc.equal(sample["lang"], name))["text"].combine_chunks()
        found = hasher.words(own)
        _, first, counts = np.unique(found.hashes, return_index=True, return_counts=True)
        # A word counts as often as it stands there, up to the square root.
        for i, c in zip(first, np.sqrt(counts).astype(int)):
            text = found.data[found.starts[i]:found.ends[i]]
            segments = [text[k:k + SEGMENT] for k in range(0, len(text), SEGMENT)] * c
            words += segments
            language += [names.index(name)] * len(segments)
    if not words:
        return None
    tagger = ByteTagger(names)
    tagger.fit(words, np.array(language))
    return tagger


def identify(docs: DataFrame, tagger: ByteTagger | None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of every whole text, beside ``doc_id``. With ``keep``,
    the text and the columns it names pass through. A null text, or one without a letter, is
    ``und`` with score 0; repeated rows are labelled alike."""
    chosen, columns = kept_columns(docs, keep)
    passed = len(chosen.columns) if keep else 1
    def make():
        hasher = WordHasher("symbols")
        known, labels = np.empty(0, np.uint64), np.empty((0, len(tagger.languages) + 1) if tagger else (0, 1))

        def run(batch):
            nonlocal known, labels
            texts, n = batch.column(1), batch.num_rows
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(False)
            if tagger is None or not lettered.any():
                return [*batch.columns[:passed], [UNDETERMINED] * n, [0.0] * n]
            words = hasher.words(texts)
            distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            if len(known) > REMEMBERED_WORDS:
                known, labels = known[:0], labels[:0]
            at = np.searchsorted(known, distinct)
            new = np.ones(len(distinct), bool)
            inside = at < len(known)
            new[inside] = known[at[inside]] != distinct[inside]
            if new.any():
                sizes = (words.ends - words.starts)[first[new]]
                own = np.column_stack((tagger.label(words.data, words.starts[first[new]], sizes), sizes))
                known, labels = np.insert(known, at[new], distinct[new]), np.insert(labels, at[new], own, axis=0)
            rows = labels[np.searchsorted(known, distinct)][which]
            sums = np.vstack((np.zeros(rows.shape[1]), np.cumsum(rows, axis=0)))
            total = sums[words.bounds[1:]] - sums[words.bounds[:-1]]
            share = total[:, :-1] / np.maximum(total[:, -1:], 1)
            best = share.argmax(axis=1)
            names = [tagger.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
            return [*batch.columns[:passed], names, np.where(lettered, np.clip(share.max(axis=1), 0, 1), 0.0)]

        return run

    return map_texts(chosen, f"{columns if keep else 'doc_id long'}, lang_pred string, score double", make, size=2 << 20)
