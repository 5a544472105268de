"""License scan: an exact set-similarity join of text blocks with license templates.

The templates' words are ordered by how often the whole corpus uses them, rarest first. A
block that holds the share ``threshold`` of a template's ``s`` distinct words misses at most
``s - ceil(threshold * s)`` of them, so it must hold one of that many plus one rarest words
(prefix filter). Only around those places are blocks compared, and only in documents long
enough (length filter); a block is dropped once the template words left in it cannot reach
the threshold (positional filter). Templates are few and fixed, so they travel with the tasks
and no text is shuffled.
"""

from __future__ import annotations

import bisect
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrolake.llm.texts import WordHasher, map_texts

#: Phrases that name a license; their words must stand next to each other, in order.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

#: Openings of common license notices, matched as word sets.
NOTICES = {
    "apache-notice": "licensed under the apache license version 2 0",
    "gpl-notice": "licensed under the gnu general public license version 3",
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy "
                  "of this software and associated documentation files",
    "bsd-notice": "redistribution and use in source and binary forms with or without "
                  "modification are permitted provided that the following conditions are met",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license",
}

#: Words that tell one license from another with nearly the same notice. A block must hold those
#: of its template, and none of the others.
TELLING = ("affero", "apache", "gnu", "lesser", "library", "mozilla", "nc", "nd", "organization", "sa")

MAX_TEMPLATE_WORDS = 100_000
#: What is told of each block.
BLOCK = ("first_word", "kind", "template", "n_words", "share")


def template_words(*groups: dict[str, str]) -> list[str]:
    words = sorted({w for g in groups for text in g.values() for w in text.split()})
    if len(words) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"license templates hold {len(words)} words; {MAX_TEMPLATE_WORDS} travel with tasks")
    return words


class _Finder:
    """Places of the templates' words in a batch of texts."""

    def __init__(self, words: list[str]):
        self.hasher = WordHasher("symbols")
        self.codes = self.hasher.of(*words) if words else np.empty(0, np.uint64)
        self.order = np.argsort(self.codes)
        self.sorted = self.codes[self.order]
        self.seen = np.zeros(1 << 16, bool)
        self.seen[self.codes >> np.uint64(48)] = True

    def places(self, texts):
        """Words of the texts, and position and template word number of each place."""
        words = self.hasher.words(texts)
        at = np.flatnonzero(self.seen[words.hashes >> np.uint64(48)])
        if not len(self.codes):
            return words, at[:0], at[:0]
        near = np.minimum(np.searchsorted(self.sorted, words.hashes[at]), len(self.sorted) - 1)
        real = self.sorted[near] == words.hashes[at]
        return words, at[real], self.order[near[real]]


def corpus_counts(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """How often the whole corpus uses each of ``words``."""
    def make():
        finder = _Finder(words)

        def count(batch):
            _, _, which = finder.places(batch.column(0))
            counts = np.bincount(which, minlength=len(words))
            used = np.flatnonzero(counts)
            return used, counts[used]

        return count

    counts = map_texts(docs.select("text"), "word int, n long", make).groupBy("word").agg(F.sum("n").alias("n"))
    return {words[r.word]: r.n for r in counts.collect()}


def matching_blocks(at: np.ndarray, which: np.ndarray, span: int, need: int, rare: np.ndarray,
                    telling: set[int], foreign: np.ndarray) -> list[tuple[int, int, int]]:
    """Every passage where ``span`` consecutive words hold ``need`` different words of a
    template: (start, end, words held), in reading order. Of blocks that overlap, the fullest
    and then the shortest stands for the passage. ``at`` and ``which`` are the places of the
    template's words and their numbers; ``rare`` marks the places of its prefix words. A block
    holds all words of ``telling`` and ends before the next place in ``foreign``."""
    anchors = at[rare]
    if len(at) < need or not len(anchors):
        return []
    after = np.searchsorted(anchors, at)
    near = np.minimum(np.abs(anchors[np.minimum(after, len(anchors) - 1)] - at),
                      np.abs(anchors[np.maximum(after - 1, 0)] - at)) < span
    at, which = at[near], which[near]
    # A block starts at a template word and ends with the last one that it didn't hold yet.
    stops = np.append(foreign, at[-1:] + span)[np.searchsorted(foreign, at)]
    ends = np.searchsorted(at, np.minimum(at + span, stops))
    enough = np.flatnonzero(ends - np.arange(len(at)) >= need)
    places, numbers, found = at.tolist(), which.tolist(), []
    for a, end in zip(enough.tolist(), ends[enough].tolist()):
        held = {}
        for k in range(a, end):
            held.setdefault(numbers[k], places[k])
        if len(held) >= need and telling <= held.keys():
            found.append((-len(held), max(held.values()) + 1 - places[a], places[a]))
    passages = []
    for held, size, start in sorted(found):
        i = bisect.bisect(passages, (start,))
        if (i == 0 or passages[i - 1][1] <= start) and (i == len(passages) or start + size <= passages[i][0]):
            passages.insert(i, (start, start + size, -held))
    return passages


def find_blocks(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                threshold: float = 0.8, telling: tuple[str, ...] = TELLING) -> DataFrame:
    """Every block of every whole text of ``docs`` (``doc_id``, ``text``) that names or quotes a
    license.

    One row per document: ``n_words`` and ``blocks``, in reading order, each with its ``kind``
    (``phrase`` or ``notice``), ``template``, ``first_word``, ``n_words`` and ``share`` of the
    template's words. A notice's block holds the share ``threshold`` of its template's words and,
    of the words in ``telling``, exactly those of the template. A null or empty text has no words and no blocks; repeated rows are scanned
    each by itself.
    """
    words = template_words(phrases, notices, {"telling": " ".join(telling)})
    counts = corpus_counts(docs, words)
    rank = {w: r for r, w in enumerate(sorted(words, key=lambda w: (counts.get(w, 0), w)))}
    number = {w: i for i, w in enumerate(words)}
    ordered = []
    for label, text in sorted(phrases.items()):
        parts = text.split()
        anchor = min(range(len(parts)), key=lambda i: rank[parts[i]])
        ordered.append((label, [number[w] for w in parts], anchor))
    sets = []
    for label, text in sorted(notices.items()):
        parts = sorted(set(text.split()), key=rank.get)
        need = math.ceil(threshold * len(parts) - 1e-9)
        sets.append((label, len(text.split()), need, [number[w] for w in parts],
                     {number[w] for w in telling if w in parts}, [number[w] for w in telling if w not in parts]))

    def make():
        finder = _Finder(words)

        def scan(batch):
            found, at, which = finder.places(batch.column(1))
            b = found.bounds
            rows = []
            lows = np.searchsorted(at, b)
            full = np.full(len(found.hashes) + 1, -1, np.int32)
            full[at] = which
            for i in range(batch.num_rows):
                p, w = at[lows[i]:lows[i + 1]], which[lows[i]:lows[i + 1]]
                blocks = []
                if len(p):
                    for label, parts, anchor in ordered:
                        s = p[w == parts[anchor]] - anchor
                        s = s[(s >= b[i]) & (s + len(parts) <= b[i + 1])]
                        for k, part in enumerate(parts):
                            s = s[full[s + k] == part]
                        blocks += [(int(a - b[i]), "phrase", label, len(parts), 1.0) for a in s]
                    for label, span, need, parts, told, others in sets:
                        if b[i + 1] - b[i] < need:
                            continue
                        rare = np.isin(w, parts[:len(parts) - need + 1])
                        if rare.any():
                            own = np.isin(w, parts)
                            blocks += [(int(a - b[i]), "notice", label, int(end - a), held / len(parts))
                                       for a, end, held in matching_blocks(p[own], w[own], span, need, rare[own],
                                                                           told, p[np.isin(w, others)])]
                rows.append((int(b[i + 1] - b[i]), [dict(zip(BLOCK, x)) for x in sorted(blocks)]))
            return [batch.column(0), *map(list, zip(*rows))]

        return scan

    return map_texts(docs.select("doc_id", "text"),
                     "doc_id long, n_words long, blocks array<struct<first_word:long,kind:string,template:string,"
                     "n_words:long,share:double>>", make)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  threshold: float = 0.8) -> DataFrame:
    """Licenses named or quoted in every whole text of ``docs``, summed up from its blocks.

    One row per document: ``n_words``; ``n_base``, ``first_word``, ``last_word`` (count,
    smallest and largest start of the places where a phrase stands; null without one);
    ``base_labels`` and ``labels`` (distinct, sorted, comma-joined; empty without one) and
    ``score``, the largest share of a template found in one block of its length.
    """
    def each(blocks, field):
        return F.transform(blocks, lambda b: b[field])

    def labels(blocks):
        return F.array_join(F.array_sort(F.array_distinct(each(blocks, "template"))), ",")

    blocks = F.col("blocks")
    base = F.filter(blocks, lambda b: b["kind"] == "phrase")
    return find_blocks(docs, phrases, notices, threshold).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(each(base, "first_word")).alias("first_word"), F.array_max(each(base, "first_word")).alias("last_word"),
        labels(base).alias("base_labels"), labels(blocks).alias("labels"),
        F.coalesce(F.array_max(each(blocks, "share")), F.lit(0.0)).alias("score"))
