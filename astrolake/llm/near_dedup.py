"""Near-duplicate documents: banded MinHash candidates, odd sketches, checks on full sets.

A document's set holds its distinct five-word shingles. Documents with equal sets form a class
of copies first; from then on one row stands for each class. Every class gets 128 MinHash
samples, used twice: in bands of four they name buckets where likely partners meet, and folded
into a 512-bit parity bitmap (an odd sketch) they estimate a pair's similarity from the number
of bits that differ, which is sharpest for very similar pairs. Pairs that the sketch does not
rule out are compared on their full sets.

No bucket is expanded into all its pairs. First every member is compared with its buckets'
first members and the links found are joined to components. Members that their bucket's
component does not hold yet meet one more member, if possible from that component, and only
those that stay outside are then compared with the rest of the bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from astrolake.llm.texts import WordHasher, map_texts, mixed, spaced, stored

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 4
SKETCH_WORDS = 8
#: Differing sketch bits beyond which a pair is ruled out. Two sets of similarity 0.75 differ
#: in 57 on average, and in more than this less than once in 100,000 pairs.
MOST_BITS = 100
#: The same for the finer sketches of documents whose bucket stays open: 512 samples in 2,048 bits.
#: Sets of similarity 0.75 differ in 227 bits on average, with a standard deviation of 17.
FINE_SAMPLES, FINE_WORDS, FINE_BITS = 512, 32, 310
#: Bits of the filter that keeps rows without a partner out of a shuffle: at most 131,072 longs.
FILTER_BITS = 1 << 23


class Shingler:
    """The distinct shingle hashes of whole texts."""

    def __init__(self, words: int = SHINGLE_WORDS):
        self.hasher, self.offsets = WordHasher("space"), list(range(words))

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Per text its sorted distinct shingles; of a text with fewer words, the one sequence
        of all its words; of a text without words, nothing."""
        words, n = self.hasher.words(texts), len(self.offsets)
        codes, b = spaced(words.hashes, self.offsets), words.bounds.tolist()
        out = []
        for first, last in zip(b, b[1:]):
            if last - first >= n:
                out.append(np.unique(codes[first:last - n + 1]))
            elif last > first:
                out.append(spaced(words.hashes[first:last], list(range(last - first))) + np.uint64(last - first))
            else:
                out.append(codes[:0])
        return out


class Sampler:
    """MinHash samples of sets, and odd sketches of the samples."""

    def __init__(self, samples: int):
        seeds = mixed(np.arange(1, samples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.factors = (seeds >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        self.shifts = seeds.astype(np.uint32)
        self.number = np.arange(samples, dtype=np.uint64) << np.uint64(32)

    def samples(self, sets: list[np.ndarray]) -> np.ndarray:
        """One row of samples for each of the sets, none of which is empty."""
        first = np.cumsum([0, *(len(s) for s in sets[:-1])])
        codes = np.concatenate(sets).astype(np.uint32)
        low = np.empty((len(sets), len(self.number)), np.uint64)
        for i, (shift, factor) in enumerate(zip(self.shifts, self.factors)):
            low[:, i] = np.minimum.reduceat((codes ^ shift) * factor, first)
        return mixed(low + self.number)

    @staticmethod
    def sketch(samples: np.ndarray, words: int) -> np.ndarray:
        """Bitmaps of ``words`` longs: each sample flips one bit."""
        bits = np.zeros((len(samples), words * 64), np.uint8)
        at = (samples % np.uint64(words * 64)).astype(np.int64)
        np.bitwise_xor.at(bits, (np.arange(len(samples))[:, None], at), 1)
        return np.packbits(bits, axis=1).view(np.int64)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1])


def signatures(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, whole: bool = False) -> DataFrame:
    """Per document: size and identity of its set, band keys, odd sketch and, if asked for, a finer sketch
    and the whole set."""
    def make():
        shingler, sampler = Shingler(shingle_words), Sampler(BANDS * ROWS)
        finer = Sampler(FINE_SAMPLES)
        band = np.arange(BANDS, dtype=np.uint64)

        def sign(batch):
            sets = shingler.sets(batch.column(1))
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            ids = np.zeros((len(sets), 2), np.int64)
            keys = np.zeros((len(sets), BANDS), np.int64)
            sketch = np.zeros((len(sets), SKETCH_WORDS), np.int64)
            if len(full):
                own = [sets[i] for i in full]
                for i, codes in zip(full, own):
                    ids[i] = [int(mixed(codes + np.uint64(salt)).sum().view(np.int64)) for salt in (1, 2)]
                samples = sampler.samples(own)
                keys[full] = mixed(samples.reshape(len(full), BANDS, ROWS).sum(axis=2) + band).view(np.int64)
                sketch[full] = sampler.sketch(samples, SKETCH_WORDS)
            columns = [batch.column(0), sizes, ids[:, 0], ids[:, 1], _lists(keys), _lists(sketch)]
            if whole:
                fine = np.zeros((len(sets), FINE_WORDS), np.int64)
                if len(full):
                    fine[full] = finer.sketch(finer.samples(own), FINE_WORDS)
                columns.append(_lists(fine))
                columns.append(pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())))
            return columns

        return sign

    return map_texts(docs.select("doc_id", "text"), "doc_id long, n_shingles long, set_a long, set_b long, "
                     "bands array<long>, sketch array<long>" + ", fine array<long>, shingles array<long>" * whole, make)


def differing_bits(a: Column, b: Column) -> Column:
    """How many bits of two odd sketches differ."""
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SKETCH_WORDS)), F.lit(0))


def likely(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` may be in ``wanted`` (one column of keys).

    The keys' hashes set bits of a bitmap of fixed size, which is broadcast, so that most other
    rows go before a join moves them. With more keys than bits it lets more rows through.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64(`{key}`), 64) as int))")
    bitmap = (wanted.toDF(key).groupBy(F.floor(place / 64).alias("_place")).agg(F.bit_or(bit).alias("_bits")))
    return (df.withColumn("_place", F.floor(place / 64)).join(F.broadcast(bitmap), "_place")
            .where(F.col("_bits").bitwiseAND(bit) != 0).drop("_place", "_bits"))


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of the documents named in ``ids`` (``doc_id``), stored, so that later joins
    move these and not the whole corpus."""
    return stored(likely(docs.select("doc_id", "text"), "doc_id", ids).join(ids.distinct(), "doc_id").dropDuplicates(["doc_id"]), "texts")


def linked(pairs: DataFrame, docs: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets share at least ``percent`` per cent.

    One pass over the documents fetches both sides. Texts of ``b`` then travel to their ``a``
    once; that side's rows are stored without repeats, so a busy ``a`` can be split.
    """
    wanted = (pairs.select(F.col("b").alias("doc_id"), F.col("a").alias("partner"))
              .unionAll(pairs.select(F.col("a").alias("doc_id"), F.lit(None).cast("long")).distinct()))
    texts = stored(likely(docs.select("doc_id", "text"), "doc_id", wanted.select("doc_id")).join(wanted, "doc_id"), "texts")
    first = stored(texts.where("partner is null").select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
                   .dropDuplicates(["a"]), "texts")
    both = (texts.where("partner is not null").select(F.col("partner").alias("a"), F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
            .join(first, "a").select("a", "b", "text_a", "text_b"))

    def make():
        shingler = Shingler(shingle_words)

        def compare(batch):
            keep = []
            for i, (x, y) in enumerate(zip(shingler.sets(batch.column(2)), shingler.sets(batch.column(3)))):
                common = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * common >= percent * (len(x) + len(y) - common):
                    keep.append(i)
            keep = pa.array(keep, pa.int64())
            return [batch.column(0).take(keep), batch.column(1).take(keep)]

        return compare

    return map_texts(both, "a long, b long", make, ("text_a", "text_b"))


def components(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in the links ``a``, ``b``.
    ``known`` are the components of a part of the links, from which to go on.

    Each turn hands the smallest known id to all neighbours and then looks up what that id has
    itself reached, so long chains shorten by halves.
    """
    links = stored(links.select("a", "b").unionAll(links.select("b", "a")).distinct(), "links")
    labels = links.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("component"))
    if known is not None:
        labels = labels.unionAll(known).groupBy("id").agg(F.min("component").alias("component"))
    labels = stored(labels, "labels")
    before = None
    while True:
        total = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels
        before = total
        heard = (links.join(labels.withColumnRenamed("id", "a"), "a").select(F.col("b").alias("id"), "component")
                 .unionAll(labels).groupBy("id").agg(F.min("component").alias("component")))
        further = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        labels = stored(heard.join(further, "component").select("id", F.least("component", "next").alias("component")), "labels")


def unsettled(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members (``bucket``, ``id``, ``component``) of buckets that hold several components, and
    whether they are ``outside`` their head's. Heads have met everybody and are left out."""
    named = stored(members.where("n > 2 and id <> head").join(found, "id", "left")
                   .withColumn("component", F.coalesce("component", "id"))
                   .join(found.toDF("head", "head_component"), "head", "left")
                   .select("bucket", "id", "component", (F.col("component") != F.coalesce("head_component", "head")).alias("outside")),
                   "members")
    parts = named.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return stored(named.join(parts.where("low <> high").select("bucket"), "bucket"), "open")


def near_duplicates(docs: DataFrame, percent: int = 75, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Words are split at ASCII white space and lowered. Documents are linked when their sets share
    at least ``percent`` per cent of their union; a component holds all that links reach, is
    named after its smallest ``doc_id``, and keeps that document. A null or empty text is linked
    with nothing. Repeated rows give repeated rows of one component.
    """
    signed = stored(signatures(docs, shingle_words), "signatures")
    first = F.min(F.struct("doc_id", "bands", "sketch")).alias("s")
    classes = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b", "n_shingles")
                     .agg(first).select("set_a", "set_b", "n_shingles", F.col("s.doc_id").alias("id"), "s.bands", "s.sketch"),
                     "classes")
    members = classes.select("id", F.explode("bands").alias("bucket"))
    buckets = stored(members.groupBy("bucket").agg(F.min("id").alias("head"), F.count("*").alias("n"))
                     .where("n > 1"), "buckets")
    members = stored(likely(members, "bucket", buckets.select("bucket")).join(buckets, "bucket"), "members")

    sketches = classes.select("id", "sketch", "n_shingles")
    near = differing_bits(F.col("x.sketch"), F.col("y.sketch")) <= MOST_BITS
    sized = 100 * F.least("x.n_shingles", "y.n_shingles") >= percent * F.greatest("x.n_shingles", "y.n_shingles")
    tried = (members.where("id <> head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
             .join(sketches.alias("x"), F.col("a") == F.col("x.id")).join(sketches.alias("y"), F.col("b") == F.col("y.id"))
             .where(near & sized).select("a", "b"))
    tried = stored(tried, "pairs")
    links = stored(linked(tried, docs, percent, shingle_words), "links")
    found = components(links)

    rest = unsettled(members, found)
    open_texts = texts_of(docs, rest.select(F.col("id").alias("doc_id")))
    whole = stored(signatures(open_texts, shingle_words, whole=True)
                   .select(F.col("doc_id").alias("id"), "n_shingles", "bands", "sketch", "fine", "shingles"), "sets")
    ordered = F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")
    apart = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") != F.col("y.component"))

    guide = F.min(F.struct("outside", F.xxhash64("id"), "id", "component")).alias("guide")
    guides = stored(rest.groupBy("bucket").agg(guide).select("bucket", "guide.id", "guide.component"), "guides")
    # Each outsider tries only the nearest of its guides; what that leaves open is settled below.
    bits = differing_bits(F.col("x.sketch"), F.col("y.sketch"))
    slim = whole.select("id", "sketch", "n_shingles")
    met = (rest.where("outside").alias("x").join(guides.alias("y"), apart).select(F.col("x.id").alias("outsider"), *ordered)
           .distinct().join(tried, ["a", "b"], "left_anti")
           .join(slim.alias("x"), F.col("a") == F.col("x.id")).join(slim.alias("y"), F.col("b") == F.col("y.id"))
           .where(sized & near).groupBy("outsider").agg(F.min(F.struct(bits.alias("bits"), "a", "b")).alias("best"))
           .select("best.a", "best.b").distinct())
    met = stored(met, "pairs")
    newly = stored(linked(met, open_texts, percent, shingle_words), "links")
    if not newly.isEmpty():
        links = links.unionAll(newly)
        found = components(links, found)

    # Pairs that the sketches leave open are compared on their whole sets within the join, so that only
    # those that are alike come out of it.
    # Each word of the finer sketches is a column of its own, which is far faster than array elements.
    # Both sides together stay below the 100 columns for which Spark compiles a join.
    words = [f"w{i}" for i in range(FINE_WORDS)]
    rest = (unsettled(members, found).join(whole, "id")
            .select("*", *(F.coalesce(F.col("fine")[i], F.lit(0)).alias(w) for i, w in enumerate(words))).drop("fine", "sketch"))
    nearer = sum((F.bit_count(F.col(f"x.{w}").bitwiseXOR(F.col(f"y.{w}"))) for w in words), F.lit(0)) <= FINE_BITS
    first_meeting = F.get(F.array_intersect("x.bands", "y.bands"), F.lit(0)) == F.col("x.bucket")
    common = F.size(F.array_intersect("x.shingles", "y.shingles"))
    alike = 100 * common >= percent * (F.col("x.n_shingles") + F.col("y.n_shingles") - common)
    late = stored(rest.where("outside").alias("x").join(rest.alias("y"), apart & sized & nearer & first_meeting & alike)
                  .select(*ordered).distinct(), "links")
    if not late.isEmpty():
        found = components(links.unionAll(late), found)

    of_set = classes.join(found, "id", "left").select("set_a", "set_b", "n_shingles",
                                                      F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return (signed.select("doc_id", "n_shingles", "set_a", "set_b")
            .join(of_set, ["set_a", "set_b", "n_shingles"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))
