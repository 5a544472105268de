"""From raw documents to token ids, in stages that each work on all that the last one kept.

A stage takes the session, the documents and the folder of the input tables. Between stages the
documents are written to the shared work folder, so a lost executor never repeats a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolake.llm import bpe_automaton, decontaminate, language_id, near_dedup, queries, surrogates, texts

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

#: Workers also hold what earlier stages left, so encoding remembers fewer words here.
REMEMBERED_WORDS = 150_000


def keep_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are in no language: without text, or without a letter. A document
    that came without a language gets the one identified, or none if no document came with one."""
    found = language_id.identify(docs, language_id.train(docs), keep=COLUMNS)
    identified = F.nullif("lang_pred", F.lit(language_id.UNDETERMINED))
    return (found.where(F.col("text").rlike(r"\p{L}"))
            .withColumn("lang", F.coalesce("lang", identified)).select(*COLUMNS))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    groups = near_dedup.near_duplicates(docs)
    dropped = texts.stored(groups.where(~F.col("kept")).select("doc_id"), "dropped")
    return docs.select(*COLUMNS).join(dropped, "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    found = decontaminate.find_overlaps(docs, texts.read(spark, root, "benchmark", "item_id", "text"))
    leaks = texts.stored(found.select("doc_id").distinct(), "leaks")
    return docs.select(*COLUMNS).join(leaks, "doc_id", "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    replaced = surrogates.replace_entities(docs, queries.surrogate_key(), keep=COLUMNS)
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each document."""
    encoded = bpe_automaton.encode_texts(docs, queries.tokenizer_file("word_bpe_49k.json"), REMEMBERED_WORDS)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language_id", keep_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a folder; returns what the last one gives."""
    docs = texts.read(spark, root, "documents", *COLUMNS)
    for name, stage in STAGES:
        docs = texts.stored(stage(spark, docs, root), name)
    return docs
