"""Stages of the corpus pipeline on small made-up documents: odd rows, and columns named like an operator's own."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vaultwright.llm import language_id, pseudonyms, queries, sentencepiece_codec, sharding
from vaultwright.session import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, document string, accepted string, found string, p string, n_replaced string"
WORDS = [a + b for a in "bdfgklmnprst" for b in ("ado", "eki", "imu", "ola", "uri")]


def prose(seed: int, count: int = 80) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, count))


def row(doc_id, text, source="site"):
    return doc_id, text, "en", source, len(text or ""), "a", "b", "c", "d", "e"


@pytest.fixture(scope="module")
def tables(spark):
    """A folder with the benchmark and label tables that the stages read."""
    root = work_dir(spark, "tables")
    spark.createDataFrame([("q1", prose(900, 12))], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    return root


def texts(df):
    return sorted((r["doc_id"] is None, r["doc_id"] or 0, r["text"] or "") for r in df.collect())


def test_one_of_each_group_stays_and_unlike_texts_share_ids_safely(spark, tables):
    a, b, c, d = (prose(i) for i in range(4))
    docs = spark.createDataFrame([row(1, a), row(2, a), row(2, b), row(3, c), row(3, c), row(None, d), row(None, c), row(None, prose(5))], SCHEMA)
    out = corpus_pipeline.keep_one_of_near_copies(spark, docs, tables)
    assert out.schema == docs.schema
    assert texts(out) == sorted([(False, 1, a), (False, 2, b), (False, 3, c), (True, 0, d), (True, 0, prose(5))])


def test_benchmark_passages_go_and_namesakes_stay(spark, tables):
    leak = f"{prose(1)} {prose(900, 12)} {prose(2)}"
    docs = spark.createDataFrame([row(1, leak), row(1, prose(3)), row(None, leak), row(None, prose(4)), row(5, None), row(6, "")], SCHEMA)
    out = corpus_pipeline.drop_benchmark_passages(spark, docs, tables)
    assert out.schema == docs.schema
    assert texts(out) == sorted([(False, 1, prose(3)), (True, 0, prose(4)), (False, 5, ""), (False, 6, "")])


def test_quality_keeps_good_documents_and_their_columns(spark, tables):
    docs = spark.createDataFrame([row(i, prose(i) if i % 4 else "#### $$ !! " * 20, "good" if i % 4 else "bad") for i in range(200)], SCHEMA)
    out = corpus_pipeline.keep_good_quality(spark, docs, tables)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, docs.where("doc_id % 4 > 0").collect()))


def test_personal_data_changes_only_text_and_its_length(spark, tables):
    docs = spark.createDataFrame([row(1, "born 1984-02-29"), row(2, None), row(3, "plain")], SCHEMA)
    out = {r["doc_id"]: r for r in corpus_pipeline.pseudonymise_personal_data(spark, docs, tables).collect()}
    for before in docs.collect():
        after = out[before["doc_id"]]
        assert (after["text"] != before["text"]) == (before["doc_id"] == 1)
        assert before.asDict() | {"text": after["text"]} == after.asDict()


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_empty_table(spark, tables, name, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), tables).count() == 0


def test_results_replace_columns_of_the_same_name(spark):
    docs = spark.createDataFrame([(1, "born 1984-02-29", 5, "x", "y")], "doc_id long, text string, size long, p string, d string")
    model = language_id.fit(docs.select("text", F.lit("en").alias("lang")))
    tokens = sentencepiece_codec.encode_texts(docs.withColumn("token_ids", F.lit("old")), queries.tokenizer_model())
    assert tokens.columns == [*docs.columns, "token_ids", "token_starts", "token_ends"] and tokens.first()["token_ids"]
    assert language_id.identify(docs.withColumn("score", F.lit("old")), model).first()["lang_pred"] == "en"
    assert sentencepiece_codec.encoding_digests(docs, queries.tokenizer_model()).first()["d"] == "y"
    assert pseudonyms.pseudonymise(docs.withColumn("n_replaced", F.lit("old")), "k").first()["n_replaced"] == 1
    sharded = sharding.shard_by_size(docs.withColumns({"range": F.lit(1), "place": F.lit(2), "shard": F.lit("old")}), 2, key="doc_id").first()
    assert (sharded["range"], sharded["place"], sharded["slot"]) == (1, 2, 0) and sharded["shard"] in (0, 1)
