"""Each operator against a plain version on small rows that the tests make up, odd rows included."""

import hashlib
import os
import re
import zlib
from base64 import b32encode
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from vaultwright.llm import (decontamination, language_id, maxscore_search, pseudonyms, sentencepiece_codec, sharding,
                             simhash_dedup, site_quality, toxicity, warc_archive)
from vaultwright.session import work_dir

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty kelp larch maple north ocean pearl quartz river stone tulip".split()


def sentence(seed: int, count: int) -> str:
    """Made-up text of random words."""
    return " ".join(np.random.default_rng(seed).choice(WORDS, count))


ODD_TEXTS = [None, "", " ", "  a  b ", "x", "ÀÉ é ▁ \x00\t\n", "日本語 text", "🙂🙂", sentence(1, 30_000), "same words here", "same words here"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "site", i) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row long")


# ---------------------------------------------------------------- sharding


def test_shards_are_even_and_gapless_with_a_hot_key(spark):
    rows = [(i, int(s), 7 if i % 3 == 0 else i) for i, s in enumerate(np.random.default_rng(0).integers(1, 400, 3000))]
    rows += [(5000, 40_000, 1), (5001, None, None), (5002, 5, 2), (5002, 5, 2)]
    out = sharding.shard_by_size(spark.createDataFrame(rows, "doc_id long, size long, key long"), 8).toPandas()
    assert len(out) == len(rows)
    sizes = out.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 2 * sizes.mean() / sharding.HEAVY_PARTS + 1
    for _, slots in out.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_only_rows_of_a_hot_key_are_dealt_singly(spark):
    """Every other key lies in one shard, or in two where a shard ends within it."""
    rows = [(i, 100, 500 if i % 3 == 0 else i // 4) for i in range(8000)]
    out = sharding.shard_by_size(spark.createDataFrame(rows, "doc_id long, size long, key long"), 8).toPandas()
    assert sorted(out.groupby("shard").size()) == [1000] * 8
    shards = out.groupby("key")["shard"].nunique()
    assert shards.drop(500).max() <= 2 and (shards.drop(500) == 2).sum() <= 7


def test_empty_table_has_no_shards(spark):
    assert sharding.shard_by_size(spark.createDataFrame([], "doc_id long, size long, key long"), 4).count() == 0


# ---------------------------------------------------------------- tokens


def test_encoding_equals_the_library_and_spans_rebuild_the_text():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    encoder = sentencepiece_codec.OffsetEncoder(Path(MODEL).read_bytes(), cached_segments=50)
    assert encoder.by_segment
    for text in [*ODD_TEXTS, "trailing ", " leading", "a   b", "▁", "▁a", "tab\tand\r\nlines  ", "<s> </s> <unk> <0x0A>"]:
        found, source = encoder.encode(text), (text or "").encode()
        assert found.ids.tolist() == library.encode(text or "")
        assert b"".join(source[a:b] for a, b in zip(found.starts, found.ends, strict=True)) == source
        assert encoder.decode(found.ids) == library.decode(library.encode(text or ""))


def test_character_map_equals_the_library_normaliser():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    proto = sentencepiece_codec.sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto())
    encoder = object.__new__(sentencepiece_codec.OffsetEncoder)
    encoder.rules, encoder.map = proto.normalizer_spec, sentencepiece_codec.CharacterMap(proto.normalizer_spec.precompiled_charsmap)
    for text in ["ﬁne ① ｆｕｌｌ", "é Å ½", "a\tb　c", "plain"]:
        normalised, origin = encoder.normalise(text)
        assert normalised.decode() == library.normalize(text)
        assert len(origin) == len(normalised) + 1 and origin[-1] == len(text.encode())
        assert (np.diff(origin) >= 0).all()


def test_encoded_rows_keep_their_columns(odd_docs):
    out = sentencepiece_codec.encode_texts(odd_docs, MODEL, part_bytes=10).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert sorted((r["row"] is None, r["row"] or 0) for r in out) == sorted((r["row"] is None, r["row"] or 0) for r in odd_docs.collect())
    assert all(r["token_ids"] == library.encode(r["text"] or "") for r in out)


# ---------------------------------------------------------------- pseudonyms

#: Invented for the test: none belongs to anybody.
PERSONAL = ["4539 1488 0343 6467", "4539148803436467", "+1 (212) 555-0147", "192.0.2.44", "1984-02-29", "29/02/1984", "29.02.1984",
            "anna.b-77@mail.example.com", "24be64439e3e49cf46b2d7c90f3602a3d0b907ff",
            "743 555 3824", "+1 743 555 3824", "+17435553824", "17435553824", "7435553824", "(743)5553824", "(743)-555-3824", "743-5553824",
            "03/25/1984"]
HARMLESS = ["1234567890123456", "1984-02-31", "999.1.2.3", "1.2.3.4.5", "12-34", "@home", "version 3.11", "0000-00-00",
            "1.4142135623", "0.7435553824", "0.17435553824", "7435553824.5", "1435553824", "743 155 3824", "02/30/1984", "13/25/1984"]


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    rows = [(i, f"x {v}, y {v}!") for i, v in enumerate(PERSONAL)] + [(100 + i, f"x {v} y") for i, v in enumerate(HARMLESS)]
    rows += [(200, None), (201, ""), (202, "only words")]
    out = {r["id"]: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "id int, text string"), "k").collect()}
    for i, value in enumerate(PERSONAL):
        first, second = re.fullmatch(r"x (.*), y (.*)!", out[i]["text"]).groups()
        assert first == second != value and out[i]["n_replaced"] == 2
        if value != "192.0.2.44":
            shape = lambda v: re.sub("[0-9]", "9", re.sub("[a-z]", "a", v)) if len(v) != 40 else len(v)
            assert shape(first) == shape(value)
    for i, text in rows[len(PERSONAL):]:
        assert out[i]["text"] == text and out[i]["n_replaced"] == 0


def test_a_value_has_one_pseudonym_however_it_is_written(spark):
    """The values are invented for the test."""
    text = "+1 (743) 555-3824; 743 555 3824; 7435553824; 1984-03-25; 03/25/1984; 25.03.1984"
    out = pseudonyms.pseudonymise(spark.createDataFrame([(text,)], "text string"), "k").first()["text"].split("; ")
    assert len({re.sub("[^0-9]", "", v)[-10:] for v in out[:3]}) == 1
    year, month, day = out[3].split("-")
    assert out[4:] == [f"{month}/{day}/{year}", f"{day}.{month}.{year}"]


def test_number_permutation_is_one_to_one(spark):
    out = spark.range(17 * 23).select(pseudonyms.permute_number(F.col("id"), (17, 23), "k", "t").alias("v"))
    assert sorted(r["v"] for r in out.collect()) == list(range(17 * 23))


# ---------------------------------------------------------------- archives


def test_archives_return_what_was_written(spark):
    pages = [(i, f"http://e.example/{i}", (sentence(i % 7, 200) if i % 5 else "")) for i in range(300)] + [(900, None, None), (901, "u", "\r\n\r\n"), (None, "v", "alone")]
    records = spark.createDataFrame(pages, "page_id long, url string, html string").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    path = work_dir(spark, "test-warc")
    warc_archive.write_archives(warc_archive.with_revisits(records), path, warc_archive.train_dictionary(records), archive_bytes=5000)
    found = warc_archive.read_archives(spark, path).collect()
    assert len(found) == len(pages)
    payload = {i: (h or "").encode() for i, _, h in pages}
    last = {}
    for i, data in payload.items():
        last[data] = i if i is None else max(i, last.get(data) or 0)
    for r in found:
        data, kept = payload[r["page_id"]], last[payload[r["page_id"]]]
        assert r["payload_digest"] == b32encode(hashlib.sha1(data).digest()).decode() and r["payload_bytes"] == len(data)
        assert (r["record_type"], r["refers_to"]) == (("response", None) if kept == r["page_id"] else ("revisit", kept))
        assert r["payload"] == (data if r["record_type"] == "response" else None)


def test_dictionary_without_or_with_few_payloads(spark):
    empty = spark.createDataFrame([], "payload binary")
    assert warc_archive.train_dictionary(empty) == b""
    assert warc_archive.train_dictionary(spark.createDataFrame([(bytearray(b"one"),)], "payload binary")) == b"one"


# ---------------------------------------------------------------- classifiers


def test_toxicity_on_held_out_texts(spark):
    rows = [(i, sentence(i, 40) + (" vile grubby" if i % 4 == 0 else "") + " " + sentence(i + 9000, 40), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 500], "doc_id long, toxic int")
    languages = language_id.fit(docs.withColumn("lang", F.lit("en")))
    model = toxicity.fit(docs, labels, languages)
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([found[i]["predicted"] == t for i, _, t in rows if i >= 500]) > 0.97
    odd = toxicity.score_toxicity(spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string"), model).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in odd)
    none = toxicity.fit(docs, labels.where("toxic = 0"), languages)
    assert {r["score"] for r in toxicity.score_toxicity(docs.limit(3), none).collect()} == {0.0}


def test_toxicity_is_learnt_from_every_labelled_text(spark):
    """All toxic texts are long, and several tasks learn; the thresholds count all texts."""
    rows = [(i, sentence(i, 3600 if i % 4 == 0 else 60) + (" vile grubby" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    assert min(len(text) for _, text, toxic in rows if toxic) > 20_000
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.where("doc_id < 300"), language_id.fit(docs.withColumn("lang", F.lit("en"))), texts_per_task=100)
    found = toxicity.score_toxicity(docs, model).where("doc_id >= 300").collect()
    assert np.mean([r["predicted"] == r["toxic"] for r in found]) > 0.97 and "en" in model.thresholds


def test_threshold_gives_the_highest_f1():
    logits, toxic, texts = np.array([2.0, -1.0, 0.0, 1.0]), np.array([5, 0, 1, 3]), np.array([5, 90, 9, 4])
    assert toxicity.best_threshold(logits, toxic, texts) == 0.5


def test_scores_of_long_texts_equal_those_in_one_piece():
    model = toxicity.ConvolutionalClassifier.start(seed=5)
    model.embeddings *= 500
    text = sentence(3, toxicity.CHUNK * 2 + 17)
    ids = toxicity.padded_buckets(text)
    best = np.maximum(model.pooled(ids, model.tables())[0], 0)
    assert toxicity.TextScorer(model).logit(text) == pytest.approx(float(best @ model.output + model.bias), abs=1e-2)


def test_languages_on_held_out_texts(spark):
    # Invented words with typical endings stand for two languages.
    texts = [(i, " ".join(w + ("ung" if i % 2 else "azione") for w in sentence(i, 12).split()), "de" if i % 2 else "it") for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 100"))
    assert docs.where("doc_id >= 100").count() == language_id.identify(docs.where("doc_id >= 100"), model).where("lang = lang_pred").count()
    assert model.predict(None) == model.predict("12 !?") == ("und", 0.0)
    assert language_id.fit(docs.limit(0)).predict("text") == ("und", 0.0)


def test_languages_are_counted_over_all_texts(spark):
    texts = [(sentence(i, 5), "en") for i in range(2500)] + [(sentence(1, 5000), "it"), ("12", "xx"), ("", "yy"), (None, "zz"), ("no language", None)]
    model = language_id.fit(spark.createDataFrame(texts, "text string, lang string").repartition(4), held_languages=1)
    assert model.languages == ["en", "it", "xx"]
    for k, name in enumerate(model.languages):
        counts = 0.5 + sum(c for t, lang in texts if lang == name and (c := language_id.trigram_counts(t)) is not None)
        assert np.allclose(model.weights[:, k], np.log(np.broadcast_to(counts, 1 << language_id.BUCKET_BITS) / np.sum(np.broadcast_to(counts, 1 << language_id.BUCKET_BITS))))


def test_quality_uses_text_and_site(spark):
    poor = lambda i: "BUY!! " * 30 if i % 2 else "### $$$ word " * 20
    rows = [(i, poor(i) if i % 5 == 0 else sentence(i, 60) + ".", "bad" if i % 5 == 0 else "good", None if i % 7 else "p") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 400, 2)], "doc_id long, quality int")
    model = site_quality.fit(docs, labels)
    out = site_quality.classify_by_site(docs, model, F.col("host"), F.col("path")).collect()
    assert len(out) == 400 and all(r["accepted"] == (r["doc_id"] % 5 > 0) for r in out)
    site = {r["host"]: r["site_rate"] for r in out}
    assert site["bad"] < site["good"]
    empty = site_quality.classify_by_site(docs.limit(0), model, F.col("host"), F.col("path"))
    assert empty.count() == 0


# ---------------------------------------------------------------- search


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(int(i), rng.normal(0, 0.2, 24).tolist()) for i in range(600)]
    rows += [(601, None), (602, [None] * 24), (603, [float("nan")] * 24), (604, [1.0]), (605, []), (606, rows[0][1]), (607, rows[0][1])]
    rows += [(50, rows[50][1]), (50, [-9.0])]                                  # an id again: the greater vector counts
    vectors = maxscore_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    out = maxscore_search.top_k(vectors.where("id % 50 = 0"), vectors, k=5, shard_rows=100, query_rows=4).collect()
    rows.pop()
    whole = {i: np.floor(1024 * np.pad(np.array(v, float), (0, 24 - len(v)))) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    for q in [i for i in whole if i % 50 == 0]:
        expected = sorted(((-int(whole[q] @ v), i) for i, v in whole.items() if i != q))[:5]
        assert [(-r["score"], r["vec_id"]) for r in sorted(out, key=lambda r: r["rank"]) if r["query_id"] == q] == expected


# ---------------------------------------------------------------- benchmark passages


def test_contamination_equals_scanning_every_window(spark, odd_docs):
    items = [(1, sentence(50, 25)), (2, "Same  WORDS"), (3, None), (4, "..."), (5, sentence(50, 25)), (6, "É é")]
    docs = [(100, sentence(9, 40) + " " + sentence(50, 25).upper() + "! " + sentence(8, 5)), (101, " ".join(sentence(50, 25).split()[:9])), (102, "é É"), (103, "É, é. É é")]
    table = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(docs, "doc_id long, text string"))
    out = {r["doc_id"]: r for r in decontamination.contamination(table, spark.createDataFrame(items, "item_id long, text string")).collect()}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {(str(i), tuple(w[k:k + 10])) for i, t in items if (w := split(t)) for k in range(max(1, len(w) - 9))}
    assert len(out) == len({(r["doc_id"], r["text"]) for r in table.collect()})
    for r in table.collect():
        w, hit, found = split(r["text"]), set(), set()
        for item, window in windows:
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found.add(item)
        got = out[r["doc_id"]]
        assert (got["n_words"], got["n_hit"], got["items"], got["contaminated"]) == (len(w), len(hit), sorted(found), bool(hit))


def test_each_row_has_a_result_even_if_repeated(spark):
    item = "amber birch cedar delta ember fjord grove heath inlet jetty"
    near = item.replace("cedar", "changed")
    docs = [(1, near), (1, near), (None, near), (None, near), (None, item), (2, None), (2, None), (2, ""), (3, "x"), (3, "x")]
    out = decontamination.contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                        spark.createDataFrame([(1, item)], "item_id long, text string"))
    found = [(r["doc_id"] or 0, r["n_near"], r["contaminated"]) for r in out.collect()]
    assert sorted(found) == sorted((i or 0, int(t == near), t == item) for i, t in docs)


def test_proximity_matches_are_reported_apart(spark):
    item = "amber birch cedar delta ember fjord grove heath inlet jetty"
    near = "amber birch cedar delta ember fjord heath grove inlet jetty"
    out = decontamination.contamination(spark.createDataFrame([(1, near)], "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string")).first()
    assert not out["contaminated"] and out["n_near"] == 1


def test_proximity_matches_whichever_words_were_exchanged(spark):
    """Copies with one or two words exchanged, made up for the test; with three it is no match."""
    item = "amber birch cedar delta ember fjord grove heath inlet jetty".split()
    without = lambda *gone: " ".join("changed" if k in gone else w for k, w in enumerate(item))
    pairs = [(a, b) for a in range(10) for b in range(a, 10)]
    docs = [(i, without(a, b), 1) for i, (a, b) in enumerate(pairs)]
    docs += [(100, without(0, 1, 2), 0), (101, " ".join(item), 0), (102, without(0) + " and so on " + without(4, 9), 2)]
    out = decontamination.contamination(spark.createDataFrame([d[:2] for d in docs], "doc_id long, text string"),
                                        spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r["doc_id"]: (r["n_near"], r["contaminated"]) for r in out.collect()} == {i: (n, i == 101) for i, _, n in docs}


# ---------------------------------------------------------------- near copies


def plain_simhash(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("long_posting", [1024, 3])
def test_groups_equal_all_pairs(spark, monkeypatch, long_posting):
    monkeypatch.setattr(simhash_dedup, "LONG_POSTING", long_posting)
    texts = [*ODD_TEXTS[:-3]]
    for g in range(12):
        base = sentence(g, 150).split()
        for v in range(5):
            texts.append(" ".join([*base[:v * 20], *(["changed"] * (v > 0)), *base[v * 20:]]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r["doc_id"]: r for r in simhash_dedup.near_duplicate_groups(docs).collect()}
    prints = [plain_simhash(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [(out[i]["fingerprint"], out[i]["component_id"]) for i in range(len(texts))] == [(f"{p:016x}", g) for p, g in zip(prints, group, strict=True)]


def test_every_close_pair_shares_an_index_key():
    for max_bits in (2, 4, 6):
        keys = simhash_dedup._covering_keys(max_bits)
        rng = np.random.default_rng(max_bits)
        for _ in range(300):
            changed = set(rng.integers(0, 64, max_bits) // 8)
            assert any(not changed & set(k) for k in keys)


def test_crc_folds(spark):
    from vaultwright.llm.frames import id_remainder
    rows = spark.range(50).select("id", id_remainder("id", 3).alias("r")).collect()
    assert all(r["r"] == zlib.crc32(str(r["id"]).encode()) % 3 for r in rows)
