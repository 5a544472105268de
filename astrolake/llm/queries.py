"""The operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolake.llm import (bpe_automaton, decontaminate, language_id, license_scan, near_dedup, source_audit, surrogates,
                           texts, token_files, topk_search, toxicity, whitening)
from astrolake.session import new_work_dir

#: Key of the surrogates when the caller names none: a new one in each process.
OWN_KEY = secrets.token_hex(32)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def surrogate_key() -> str:
    """The key that SURROGATE_KEY holds. Unless it is set, no later run gives the same surrogates."""
    return os.environ.get("SURROGATE_KEY") or OWN_KEY


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    return license_scan.scan_licenses(texts.read(spark, root, "documents", "doc_id", "text"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best partners, by inner product, of every fiftieth vector."""
    vectors = texts.read(spark, root, "embeddings", F.col("vec_id").alias("id"), F.col("embedding").alias("v"))
    return topk_search.top_k(vectors.where("id % 50 = 0"), vectors)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are nearly alike, and the one that stays of each."""
    return near_dedup.near_duplicates(texts.read(spark, root, "documents", "doc_id", "text"))


def personal_data_replaced(spark: SparkSession, root: str) -> DataFrame:
    """Every document with surrogates for its personal data."""
    return surrogates.replace_entities(texts.read(spark, root, "documents", "doc_id", "text"), surrogate_key())


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that the chain finds toxic, with its probabilities."""
    docs = texts.read(spark, root, "documents", "doc_id", "text")
    labels = texts.read(spark, root, "labels", "doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    chain = toxicity.train(docs, labels, ["poor", "toxic"])
    return (toxicity.score(docs, chain).where("toxic >= 0.5")
            .select("doc_id", F.lit(True).alias("is_toxic"), F.col("toxic").alias("p_toxic"), F.col("poor").alias("p_poor")))


def token_shards(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's ids stand in the token files, and their checksum."""
    path = new_work_dir(spark, "token-files")
    token_files.write_shards(texts.read(spark, root, "documents", "doc_id", "text"),
                             tokenizer_file("byte_bpe_50k.json"), path)
    return token_files.read_documents(spark, path, ids=False)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that quote benchmark items, with the longest overlap of each pair."""
    return decontaminate.find_overlaps(texts.read(spark, root, "documents", "doc_id", "text"),
                                       texts.read(spark, root, "benchmark", "item_id", "text"))


def tokens_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    definition = tokenizer_file("word_bpe_49k.json")
    encoded = bpe_automaton.encode_texts(texts.read(spark, root, "documents", "doc_id", "text"), definition)
    return bpe_automaton.decode_texts(encoded, definition, digests=True)


def learning_rows(docs: DataFrame) -> DataFrame:
    """The three quarters of the documents that languages are learned from."""
    return docs.where("crc32(cast(doc_id as string)) % 4 <> 2")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = texts.read(spark, root, "documents", "doc_id", "text", "lang")
    found = language_id.identify(docs, language_id.train(learning_rows(docs)))
    return found.select("doc_id", F.expr("crc32(cast(doc_id as string)) % 4 = 2").alias("held_out"), "lang_pred", "score")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on its first four principal components, each scaled to variance 1."""
    vectors = texts.read(spark, root, "embeddings", F.col("vec_id").alias("id"), F.col("embedding").alias("v"))
    return whitening.whiten(vectors).withColumnRenamed("id", "vec_id")


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_audit.audit_sources(texts.read(spark, root, "documents", "text", "lang", "source"))
