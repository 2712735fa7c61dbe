"""A training corpus from raw documents: filter, deduplicate, decontaminate, pseudonymise, tokenise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwright.llm import decontamination, pseudonyms, queries, sentencepiece_codec, simhash_dedup, site_quality
from vaultwright.llm.frames import carried, inner_name, restored, stored


def document_key() -> Column:
    """Tells documents apart by id and text, since ids may be null or repeated. Null ids come last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("content"))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for those whose key is in the ``document`` column of ``dropped``."""
    return carried(docs, document=document_key()).join(dropped.select("document"), "document", "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = site_quality.fit(docs, queries.table(spark, sf_dir, "labels"))
    host, path, text = (inner_name(docs, c) for c in ("source", "lang", "text"))
    rated = site_quality.classify_by_site(carried(docs), model, F.col(host), F.col(path), text)
    return restored(rated.where("accepted"), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the least id (one row, if it is repeated).

    Different texts under one id, or without an id, are different documents.
    """
    keyed = docs.select(document_key().alias("document"), "text")
    groups = simhash_dedup.near_duplicate_groups(keyed, "document", shingle_words=4, max_bits=4)
    kept = without(docs, groups.where("document <> component_id")).dropDuplicates(["document"])
    return restored(kept, docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no window of a benchmark item."""
    keyed = docs.select(document_key().alias("document"), "text")
    found = decontamination.contamination(keyed, queries.table(spark, sf_dir, "benchmark"), "document")
    return restored(without(docs, found.where("contaminated")), docs)


def pseudonymise_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data exchanged for pseudonyms; ``n_chars`` follows the new text."""
    text, size = inner_name(docs, "text"), inner_name(docs, "n_chars")
    changed = pseudonyms.pseudonymise(carried(docs), queries.PSEUDONYM_KEY, text)
    length = F.when(F.col("n_replaced") > 0, F.length(text).cast(docs.schema["n_chars"].dataType)).otherwise(F.col(size))
    return restored(changed.withColumn(size, length), docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document with each piece's bytes in its text."""
    return sentencepiece_codec.encode_texts(docs.select("doc_id", "text"), queries.tokenizer_model()).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", pseudonymise_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages in turn to ``documents``; each one's result is stored before the next reads it."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
