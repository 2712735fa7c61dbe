"""Near-duplicate documents by SimHash fingerprints and an inverted index on their bytes."""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultwright.llm.frames import small_batches, stored
from vaultwright.operators.graph import connected_components

#: A-Z to a-z; every other byte of UTF-8 text stays.
LOWER = bytes(range(256)).translate(bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"))
FINGERPRINT_BYTES = 8
#: Postings with more fingerprints than this are linked through shared midpoints.
LONG_POSTING = 1024
CHUNK = 1 << 18


def simhash(text: bytes | None, shingle_words: int = 4, seed: int = 42) -> int:
    """64-bit SimHash of lower-cased word shingles: a bit is set if over half of the hashes have it.

    Words are runs of bytes other than ASCII white space. A text with fewer words is one
    shingle; a text without words (or null) has fingerprint zero.
    """
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, "int64")
    hashed = partial(xxhash.xxh64_digest, seed=seed)
    for at in range(0, count, CHUNK):
        stop = min(count, at + CHUNK)
        if count == 1:
            shingles = iter([b" ".join(words)])
        else:
            shingles = map(b" ".join, zip(*(words[at + k:stop + k] for k in range(shingle_words)), strict=True))
        digests = np.frombuffer(b"".join(map(hashed, shingles)), "uint8").reshape(-1, FINGERPRINT_BYTES)
        ones += np.unpackbits(digests, axis=1).sum(axis=0, dtype="int64")
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big")


def with_fingerprint(df: DataFrame, text: str = "text", shingle_words: int = 4) -> DataFrame:
    """``df`` with ``simhash``: the fingerprint's 64 bits as a (signed) long."""
    small_batches(df.sparkSession)

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], "uint64").view("int64"))

    return df.withColumn("simhash", fingerprints(F.col(text).cast("binary")))


def _close_in_posting(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one posting as all pairs within ``max_bits`` would.

    Per pair, the equal bytes at equal positions are tallied; ``max_bits`` flipped
    bits spoil at most as many bytes, so only pairs with the remaining number
    of matches are verified bit by bit.
    """
    raw = prints.astype("int64").view("uint64")
    parts = raw.view("uint8").reshape(-1, FINGERPRINT_BYTES)
    label, links = np.arange(len(raw)), []
    for i in range(len(raw) - 1):
        shared = (parts[i + 1:] == parts[i]).sum(axis=1)
        rest = np.flatnonzero(shared >= FINGERPRINT_BYTES - max_bits) + i + 1
        for j in rest[np.bitwise_count(raw[rest] ^ raw[i]) <= max_bits]:
            if label[i] != label[j]:
                label[label == label[j]] = label[i]
                links.append((int(prints[i]), int(prints[j])))
    return links


def _covering_keys(max_bits: int) -> list[tuple[int, ...]]:
    """Byte positions to index together, so that any two fingerprints within ``max_bits`` meet.

    They share at least 8 - max_bits bytes. The positions are dealt to two halves; greedily,
    triples are kept until each possible set of shared positions holds one.
    """
    shared = FINGERPRINT_BYTES - max_bits
    if shared < 1:
        raise ValueError("the byte index needs fewer flipped bits than the fingerprint has bytes")
    open_sets = [set(c) for c in combinations(range(FINGERPRINT_BYTES), shared)]
    keys = []
    while open_sets:
        best = max(combinations(range(FINGERPRINT_BYTES), min(3, shared)),
                   key=lambda k: sum(s.issuperset(k) for s in open_sets))
        keys.append(best)
        open_sets = [s for s in open_sets if not s.issuperset(best)]
    return keys


def _midpoint_masks(max_bits: int) -> np.ndarray:
    """All ways to flip up to half of ``max_bits`` (rounded up) of 64 bits."""
    masks = [0]
    for n in range(1, (max_bits + 1) // 2 + 1):
        masks += [sum(1 << b for b in c) for c in combinations(range(64), n)]
    return np.array(masks, "uint64").view("int64")


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) whose connected components are those of all pairs within ``max_bits``.

    ``prints``: distinct ``simhash`` values. Each is posted under combined byte
    positions and their values. A posting is compared inside one task and returns
    fewer links than it has members. A posting too long for that (very many
    distinct near copies) is linked without comparing pairs: two fingerprints
    within an even ``max_bits`` of each other have a common midpoint at half that distance.
    """
    keys = _covering_keys(max_bits)
    byte = [F.shiftrightunsigned("simhash", 8 * k).bitwiseAND(F.lit(255)) for k in range(FINGERPRINT_BYTES)]
    posted = prints.select("simhash", F.explode(F.array(*[
        sum((F.shiftleft(byte[p], 8 * n) for n, p in enumerate(key)), F.lit(number << 8 * len(key)).cast("long"))
        for number, key in enumerate(keys)])).alias("posting"))
    counted = posted.withColumn("members", F.count("*").over(Window.partitionBy("posting"))).where("members > 1")
    counted = stored(counted, "simhash-postings")

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def close(postings: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in _close_in_posting(np.asarray(p), max_bits)] for p in postings])

    short = (counted.where(F.col("members") <= LONG_POSTING).groupBy("posting")
             .agg(F.collect_list("simhash").alias("prints"))
             .select(F.explode(close("prints")).alias("link")).select("link.*"))
    crowded = counted.where(F.col("members") > LONG_POSTING).select("simhash").distinct()
    if crowded.isEmpty():
        return short.distinct()
    if max_bits % 2:
        raise ValueError("midpoints are exact for even distances only")
    masks = _midpoint_masks(max_bits)

    @F.pandas_udf("array<long>")
    def midpoints(values: pd.Series) -> pd.Series:
        return pd.Series([v ^ masks for v in values.to_numpy()])

    near = crowded.select("simhash", F.explode(midpoints("simhash")).alias("midpoint"))
    centre = near.groupBy("midpoint").agg(F.min("simhash").alias("a"), F.count("*").alias("n")).where("n > 1")
    long = near.join(centre, "midpoint").select("a", F.col("simhash").alias("b")).where("a <> b")
    return short.unionByName(long).distinct()


def near_duplicate_groups(df: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 4,
                          max_bits: int = 4) -> DataFrame:
    """One row per row of ``df``: id, ``fingerprint`` (16 hex digits), ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the least id reachable over links. Equal
    fingerprints are merged first, so exact copies cost one row. Null ids are
    kept, but never name a component unless all its ids are null.
    """
    marked = stored(with_fingerprint(df.select(F.col(id).alias("id"), F.col(text).alias("text")), "text", shingle_words)
                    .select("id", "simhash"), "simhash")
    classes = stored(marked.groupBy("simhash").agg(F.min("id").alias("first")), "simhash-classes")
    links = fingerprint_links(classes.select("simhash"), max_bits)
    linked = connected_components(links.select(F.explode(F.array("a", "b")).alias("node")), links)
    grouped = classes.join(linked.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn(
        "component", F.coalesce("component", "simhash"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(least, "component").select("simhash", "component_id")
    return marked.join(named, "simhash").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
