"""Runs each operator of this package over the delivered tables.

Every function takes a session and the folder that holds ``<table>.parquet``, and returns one row per
document, page, query or as its operator says.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwright.llm import (credential_scan, decontamination, importance_resampling, language_id, maxscore_search,
                             pseudonyms, sentencepiece_codec, sharding, simhash_dedup, site_quality, toxicity, warc_archive)
from vaultwright.llm.frames import id_remainder
from vaultwright.session import work_dir

SHARDS = 24
PSEUDONYM_KEY = "corpus-pseudonyms-v1"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size; equal texts lie together unless very frequent or long."""
    text = F.coalesce("text", F.lit(""))
    records = table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"))
    return sharding.shard_by_size(records, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document's token ids, decoded text and byte spans."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return sentencepiece_codec.encoding_digests(docs, tokenizer_model()).drop("text")


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data exchanged for pseudonyms of the same format."""
    return pseudonyms.pseudonymise(table(spark, root, "documents"), PSEUDONYM_KEY).select("doc_id", "text", "n_replaced")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages as WARC archives and lists the records that reading them back gives."""
    records = table(spark, root, "pages").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    path = work_dir(spark, "warc")
    warc_archive.write_archives(warc_archive.with_revisits(records), path, warc_archive.train_dictionary(records))
    return warc_archive.read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of the ids never takes part in learning."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder("doc_id", 3) == 1
    learnable = docs.where(~held_out)
    model = toxicity.fit(learnable, table(spark, root, "labels"), language_id.fit(learnable))
    return toxicity.score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten greatest inner products for every hundredth vector among all others."""
    vectors = maxscore_search.quantised(table(spark, root, "embeddings"), "vec_id", "embedding")
    return maxscore_search.top_k(vectors.where(F.col("id") % 100 == 0), vectors, k=10)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items each document repeats, and how many of its words that concerns."""
    found = decontamination.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        "contaminated", "n_near")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints chain within four bits."""
    return simhash_dedup.near_duplicate_groups(table(spark, root, "documents"), shingle_words=4, max_bits=4)


def identified_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of the ids never takes part in learning."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder("doc_id", 4) == 2
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def site_quality_of(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with their quality. The source is the host; its language sections are the paths."""
    model = site_quality.fit(docs, table(spark, root, "labels"))
    return site_quality.classify_by_site(docs, model, F.col("source"), F.col("lang"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document from its text and its site."""
    docs = table(spark, root, "documents").select("doc_id", "text", "source", "lang")
    return site_quality_of(spark, docs, root).drop("text")


def importance_sampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """The tenth of the documents whose words are likest the benchmark's, drawn with seeded noise."""
    return importance_resampling.resample(table(spark, root, "documents"), table(spark, root, "benchmark"))


def documents_with_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: how many of each strong kind, and where all of them lie."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = credential_scan.find_credentials(docs)
    strong = [part.kind for part in credential_scan.STRONG]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("credentials", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in strong],
        F.sha2(listed(F.filter("credentials", lambda s: s["kind"].isin(strong))), 256).alias("base_sha256"), listed(F.col("credentials")).alias("spans"))
