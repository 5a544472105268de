"""How far the sources of a language differ in the words they use.

Each task folds its whole documents into stripes: for a term, the number of documents that hold it
and its occurrences per source. A task writes its stripes out whenever they fill their share of
memory, and Spark merges them by language and term. A frequent term so moves once per task and
source, not once per occurrence. Merged stripes then give the divergences directly: every stripe
holds all that is to be known about its term, and what remains is to add up over the terms.

All arithmetic is in whole numbers. A term's rate in a group of documents is
``1 + floor(10**9 * (count + 5) / (total + 5 * terms))``: occurrences in a thousand million, with
five added to each count so that a rare term says little.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from astrolake.llm.texts import stored

#: Documents of a language that must hold a term for it to count.
LEAST_DOCUMENTS = 30
#: Terms that a source is listed with, of those it uses more than its language does.
TOP_TERMS = 50
ADDED = 5
#: Entries (term and source) that a task holds before it writes its stripes out.
HELD_ENTRIES = 400_000
#: Sums that a task holds for pairs of sources before it hands them on.
HELD_SUMS = 1 << 21
#: A term is a run of ASCII letters and other non-ASCII characters; these are its bytes in UTF-8.
TERM = re.compile(rb"[a-z\x80-\xff]+")


class Stripes:
    """Counts of one task: per language the documents of each term, per source its occurrences."""

    def __init__(self, held: int = HELD_ENTRIES):
        self.held, self.documents, self.counts = held, {}, {}

    def add(self, lang: str, source: str, text: bytes) -> None:
        terms = TERM.findall(text.lower())
        self.counts.setdefault((lang, source), Counter()).update(terms)
        self.documents.setdefault(lang, Counter()).update(set(terms))

    def full(self) -> bool:
        return sum(map(len, self.counts.values())) > self.held

    def taken(self) -> list[list]:
        """Columns ``lang``, ``term``, ``source``, ``n`` of all entries; then nothing is held.

        An entry without a source has the number of documents. One without a term tells that its
        source occurs, so sources without any term are known too.
        """
        out = [[], [], [], []]
        for lang, terms in self.documents.items():
            self._append(out, lang, None, terms)
        for (lang, source), terms in self.counts.items():
            self._append(out, lang, source, terms)
            self._append(out, lang, source, {None: 0})
        self.documents, self.counts = {}, {}
        return out

    @staticmethod
    def _append(out, lang, source, terms) -> None:
        for column, values in zip(out, ([lang] * len(terms), terms, [source] * len(terms), terms.values())):
            column.extend(values)


def fold_documents(docs: DataFrame, held: int = HELD_ENTRIES) -> DataFrame:
    """Entries of the stripes that each task makes of its documents."""
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    schema = pa.schema([("lang", pa.string()), ("term", pa.string()), ("source", pa.string()), ("n", pa.int64())])

    def taken(stripes):
        lang, term, source, n = stripes.taken()
        # Terms are whole runs of UTF-8 bytes, so the bytes of each are a text.
        return pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(term, pa.binary()).cast(pa.string()),
                                           pa.array(source, pa.string()), pa.array(n, pa.int64())], schema=schema)

    def run(batches):
        stripes = Stripes(held)
        for batch in batches:
            langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            texts = batch.column(2).cast(pa.large_binary())
            for lang, source, text in zip(langs, sources, texts):
                stripes.add(lang, source, text.as_py())
                if stripes.full():
                    yield taken(stripes)
        if stripes.counts:
            yield taken(stripes)

    return named.mapInArrow(run, "lang string, term string, source string, n long")


def merged_stripes(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """The kept terms' stripes (``lang``, ``term``, ``n`` and ``sources``: an array of ``source``,
    ``n``), and every occurring group (``lang``, ``source``)."""
    entries = (fold_documents(docs).repartition("lang", "term").groupBy("lang", "term", "source")
               .agg(F.sum("n").alias("n")))
    of_source = F.col("source").isNotNull()
    stripes = stored(entries.groupBy("lang", "term").agg(
        F.sum(F.when(~of_source, F.col("n"))).alias("documents"),
        F.coalesce(F.sum(F.when(of_source, F.col("n"))), F.lit(0)).alias("n"),
        F.collect_list(F.when(of_source, F.struct("source", "n"))).alias("sources"))
        .where(F.col("term").isNull() | (F.col("documents") >= least_documents)), "stripes")
    groups = stripes.where("term is null").select("lang", F.explode("sources.source").alias("source"))
    return stripes.where("term is not null").select("lang", "term", "n", "sources"), groups


def rate(count: Column, total: Column, terms: Column) -> Column:
    """The rate of a count. The division takes five digits first and four then, so that a long holds
    every step for up to 9 * 10**13 occurrences."""
    size = total + ADDED * terms
    first = (count + ADDED) * 100_000
    rest = F.call_function("mod", first, size) * 10_000
    return 1 + F.call_function("div", first, size) * 10_000 + F.call_function("div", rest, size)


def rates(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """:func:`rate` of a matrix of counts, one column for each total."""
    first, rest = np.divmod((counts + ADDED) * 100_000, totals + ADDED * terms)
    return 1 + first * 10_000 + rest * 10_000 // (totals + ADDED * terms)


def group_totals(stripes: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``total`` and ``lang_total`` (occurrences of kept terms) and ``terms``
    (kept in the language) of every group."""
    held = (stripes.select("lang", F.explode("sources").alias("s")).groupBy("lang", F.col("s.source").alias("source"))
            .agg(F.sum("s.n").alias("total")))
    langs = stripes.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("terms"))
    return (groups.join(held, ["lang", "source"], "left").join(langs, "lang", "left")
            .select("lang", "source", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "lang_total", "terms"))))


def source_distances(stripes: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value``: how far their rates differ,
    added up over all kept terms.

    The tasks get each group's total. These are as many as there are groups; the result has a row
    for every pair of a language's groups, so it outgrows them in any case.
    """
    known: dict[str, dict] = {}
    for r in totals.collect():
        known.setdefault(r["lang"], {"terms": r["terms"], "of": {}})["of"][r["source"]] = r["total"]
    shared = stripes.sparkSession.sparkContext.broadcast(known)

    def run(batches):
        langs = {lang: (sorted(k["of"]), k) for lang, k in shared.value.items()}
        places = {lang: {s: i for i, s in enumerate(names)} for lang, (names, _) in langs.items()}
        sums: dict[tuple[str, int], np.ndarray] = {}

        def taken():
            for (lang, i), row in sums.items():
                names = langs[lang][0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(row), pa.string()), pa.array([names[i]] * len(row), pa.string()),
                     pa.array(names, pa.string()), pa.array(row)], ["lang", "source", "item", "value"])
            sums.clear()

        for batch in batches:
            by_lang: dict[str, list] = {}
            for lang, entries in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_lang.setdefault(lang, []).append(entries)
            for lang, rows in by_lang.items():
                names, k = langs[lang]
                total = np.array([k["of"][s] for s in names], np.int64)
                step = max(1, HELD_SUMS // len(names))
                for a in range(0, len(rows), step):
                    counts = np.zeros((len(rows[a:a + step]), len(names)), np.int64)
                    for t, entries in enumerate(rows[a:a + step]):
                        for e in entries:
                            counts[t, places[lang][e["source"]]] = e["n"]
                    rate_of = rates(counts, total, k["terms"])
                    for i in range(len(names)):
                        sums[lang, i] = sums.get((lang, i), 0) + np.abs(rate_of - rate_of[:, i:i + 1]).sum(axis=0)
                        if len(sums) * len(names) > HELD_SUMS:
                            yield from taken()
        yield from taken()

    found = (stripes.select("lang", "sources").mapInArrow(run, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    # Languages without a kept term have no stripe; their groups differ by nothing.
    bare = totals.where("terms = 0")
    alike = bare.select("lang", "source").join(bare.select("lang", F.col("source").alias("item")), "lang")
    return found.unionByName(alike.withColumn("value", F.lit(0).cast("long"))).where("source <> item")


def typical_terms(stripes: DataFrame, totals: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``item`` (a term), ``value`` and ``rank``: the terms whose rate in the
    source exceeds that in its language most."""
    entries = (stripes.select("lang", "term", F.col("n").alias("lang_n"), F.explode("sources").alias("s"))
               .select("lang", "term", "lang_n", "s.source", "s.n").where("n > 0").join(totals, ["lang", "source"]))
    above = rate(F.col("n"), F.col("total"), F.col("terms")) - rate(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (entries.select("lang", "source", F.col("term").alias("item"), above.alias("value")).where("value > 0")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How the sources of each language differ, as rows of two kinds.

    ``part`` is ``pair``, with every other source of the language as ``item`` and the summed
    difference of all rates as ``value``, or ``term``, with the ``top`` terms that the source uses
    more than its language does. ``rank`` counts from 1 within a source and part, the largest value
    first, then by ``item``. ``docs`` has ``text``, ``lang`` and ``source``; nulls are read as
    empty, other columns are ignored. Repeated rows count each time. A source without terms is
    compared like the others; a language without kept terms has distances of 0 and no terms. No
    documents give no rows.
    """
    stripes, groups = merged_stripes(docs, least_documents)
    totals = stored(group_totals(stripes, groups), "totals")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_distances(stripes, totals).withColumn("rank", F.row_number().over(order))
    columns = "lang", "source", "part", "item", "value", "rank"
    return (pairs.withColumn("part", F.lit("pair")).select(*columns)
            .unionByName(typical_terms(stripes, totals, top).withColumn("part", F.lit("term")).select(*columns)))
