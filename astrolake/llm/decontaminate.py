"""Benchmark decontamination with spaced seeds.

A seed is a fixed mask over neighbouring words; its hash ignores the masked-out places, so a
passage still hits after single words were replaced. Every place of every text is hashed with
every mask and looked up among the benchmark's hashes. Around a hit the two texts are compared
word by word, and a passage counts when enough of an aligned stretch agrees.

The benchmark travels with the tasks in blocks of ``BLOCK_CHARS``; a larger one takes more
passes over the texts, never more memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from astrolake.llm.texts import WordHasher, map_texts, spaced

#: Places that count in each mask; at most two replaced words in any 16 leave one mask whole.
MASKS = ([0, 1, 2, 3, 4, 5], [0, 1, 3, 6, 7, 9], [0, 2, 4, 5, 9, 10], [0, 1, 5, 7, 8, 11])
BLOCK_CHARS = 8_000_000


class Seeds:
    """The hashes of one benchmark block, and the comparison around a hit."""

    def __init__(self, items: list[tuple[int, str]], least: int, share: float):
        self.hasher, self.least, self.share = WordHasher("symbols"), least, share
        texts = pa.array([t for _, t in items], pa.string())
        words = self.hasher.words(texts)
        self.ids = [i for i, _ in items]
        self.hashes, self.bounds = words.hashes, words.bounds
        self.item_of = np.repeat(np.arange(len(items)), np.diff(words.bounds))
        # Items shorter than the longest mask are also sought as a whole.
        sizes = np.diff(words.bounds)
        self.short = sorted({int(n) for n in sizes if 0 < n <= MASKS[-1][-1]})
        self.masks = [*MASKS, *(list(range(n)) for n in self.short)]
        self.tables = []
        for m, mask in enumerate(self.masks):
            codes = spaced(self.hashes, mask)
            at = np.arange(len(codes))
            inside = self.item_of[at] == self.item_of[at + mask[-1]]
            if m >= len(MASKS):
                inside &= sizes[self.item_of[at]] == len(mask)
            at = at[inside]
            order = np.argsort(codes[at], kind="stable")
            seen = np.zeros(1 << 20, bool)
            seen[codes[at] >> np.uint64(44)] = True
            self.tables.append((codes[at][order], at[order], seen))

    def hits(self, hashes: np.ndarray):
        """Places of ``hashes`` and of the benchmark whose seeds are alike."""
        for mask, (codes, places, seen) in zip(self.masks, self.tables):
            own = spaced(hashes, mask)
            at = np.flatnonzero(seen[own >> np.uint64(44)])
            low, high = (np.searchsorted(codes, own[at], side) for side in ("left", "right"))
            for a, i, j in zip(at[high > low], low[high > low], high[high > low]):
                for k in range(i, j):
                    yield int(a), int(places[k])

    def passage(self, hashes, first, last, at, place):
        """The longest overlap with an item where a hit aligns it: (start, words, equal words), or None."""
        item = self.item_of[place]
        lo, hi = self.bounds[item], self.bounds[item + 1]
        back, ahead = min(at - first, place - lo), min(last - at, hi - place)
        same = hashes[at - back:at + ahead] == self.hashes[place - back:place + ahead]
        gain = np.concatenate(([0.0], np.cumsum(np.where(same, 1 - self.share, -self.share))))
        # The longest stretch that holds the share asked for: its gain doesn't fall from start to end.
        highest = np.maximum.accumulate(gain[::-1])[::-1]
        ends = np.searchsorted(-highest, 1e-9 - gain, "right") - 1
        begin = int(np.argmax(ends - np.arange(len(gain))))
        end, least = int(ends[begin]), min(self.least, hi - lo)
        if end - begin < least:
            return None
        # Words around a quote that don't agree are no part of it, unless it is too short without.
        while end - begin > least and not same[end - 1]:
            end -= 1
        while end - begin > least and not same[begin]:
            begin += 1
        return at - back + begin, end - begin, int(same[begin:end].sum())


def find_overlaps(docs: DataFrame, benchmark: DataFrame, least_words: int = 13, share: float = 0.75) -> DataFrame:
    """Documents that quote a benchmark item: ``doc_id``, ``item_id``, ``first_word``,
    ``n_words`` and ``n_equal`` of the longest overlap of each pair.

    An overlap is a stretch of at least ``least_words`` words (or the whole item, if shorter)
    of which the share ``share`` agrees place by place. Case and punctuation don't matter.
    Null and empty texts overlap with nothing; repeated rows of a document give one row.
    """
    size = F.sum(F.length("text")).over(Window.partitionBy("part").orderBy("item_id", "text"))
    parts = -(-(benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) // (BLOCK_CHARS // 2)) or 1
    items = (benchmark.where(F.length("text") > 0).select("item_id", "text").distinct()
             .withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
             .withColumn("block", F.floor(size / BLOCK_CHARS)))
    found = None
    for part, block in items.select("part", "block").distinct().orderBy("part", "block").collect():
        chosen = items.where((F.col("part") == part) & (F.col("block") == block))
        one = _overlaps(docs, [(r.item_id, r.text) for r in chosen.select("item_id", "text").collect()],
                        least_words, share)
        found = one if found is None else found.unionAll(one)
    if found is None:
        found = _overlaps(docs, [], least_words, share)
    best = F.max(F.struct("n_equal", (-F.col("first_word")).alias("before"), "n_words")).alias("b")
    return (found.groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", (-F.col("b.before")).alias("first_word"), "b.n_words", "b.n_equal"))


def _overlaps(docs: DataFrame, items: list[tuple[int, str]], least: int, share: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def make():
        seeds = Seeds(shared.value, least, share)

        def find(batch):
            words = seeds.hasher.words(batch.column(1))
            b, rows, done = words.bounds, [], set()
            for at, place in seeds.hits(words.hashes):
                doc = int(np.searchsorted(b, at, "right")) - 1
                key = (doc, at - place, seeds.item_of[place])
                if key in done:
                    continue
                done.add(key)
                got = seeds.passage(words.hashes, b[doc], b[doc + 1], at, place)
                if got:
                    rows.append((doc, seeds.ids[seeds.item_of[place]], int(got[0] - b[doc]), got[1], got[2]))
            docs_at, *rest = map(list, zip(*rows)) if rows else ([],) * 5
            return [batch.column(0).take(pa.array(docs_at, pa.int64())), *rest]

        return find

    return map_texts(docs.select("doc_id", "text"),
                     "doc_id long, item_id long, first_word long, n_words long, n_equal long", make)
