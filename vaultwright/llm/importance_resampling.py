"""Importance resampling: draws the documents whose word runs are likest those of a target collection.

Runs of words are features, hashed to buckets. A document's weight is the log ratio of its features'
probability in the target to that in the source; adding Gumbel noise and keeping the highest sums draws
documents without replacement with a chance in proportion to the ratio.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.llm.frames import placed, small_batches, stored

#: Per UTF-8 byte: A-Z in lower case, other ASCII than letters and digits a space, the rest as it is.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


@lru_cache
def run_of(words: int) -> regex.Pattern:
    """Matches a run of that many whole words in a line with a space before, between and after its words."""
    return regex.compile(rb" \K[^ ]++(?: [^ ]++){%d}(?= )" % (words - 1))


def features(text: bytes, longest: int = 1) -> Iterator[bytes]:
    """Every run of 1 to ``longest`` consecutive words of a UTF-8 text, repeats included, single words first."""
    line = b" ".join([b"", *text.translate(FOLDED).split(), b""])
    for words in range(1, longest + 1):
        for match in run_of(words).finditer(line, overlapped=True):
            yield match.group()


def with_buckets(df: DataFrame, text: str, longest: int, buckets: int) -> DataFrame:
    """``df`` with ``found``: the bucket of each feature of ``text``, in the order of ``features``."""
    @F.arrow_udf("array<int>")
    def hashed(texts: pa.Array) -> pa.Array:
        found = [np.fromiter(map(crc32, features(t.as_py() or b"", longest)), "uint32") % np.uint32(buckets) for t in texts]
        ends = np.cumsum([0, *map(len, found)], dtype="int32")
        return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0), *found]).astype("int32")))

    return df.withColumn("found", hashed(F.col(text).cast("binary")))


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows fall in each bucket."""
    counts = np.zeros(buckets, "int64")
    for row in hashed.select(F.explode("found").alias("bucket")).groupBy("bucket").count().collect():
        counts[row["bucket"]] = row["count"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed share in the target to that in the source, rounded down."""
    all_source, all_target = (float(counts.sum() + len(counts)) for counts in (source, target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], "int64")


def total_gain(df: DataFrame, gains: np.ndarray) -> F.Column:
    """The sum of ``gains`` over the buckets in ``found``."""
    shared = df.sparkSession.sparkContext.broadcast(gains)

    @F.arrow_udf("long")
    def add(found: pa.Array) -> pa.Array:
        sums = np.append(0, np.cumsum(shared.value[found.flatten().to_numpy()]))
        ends = np.append(0, np.cumsum(found.value_lengths().to_numpy()))
        return pa.array(np.diff(sums[ends]))

    return add("found")


def resample(source: DataFrame, target: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 10,
             least_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """(id, n_features, weight, score, rank) for every row of ``source``.

    Of the rows with at least ``least_words`` words, ``percent`` of a hundred are drawn: those with the highest
    score, ties to the smaller id; ``rank`` counts them from 1 and is null for the others. The noise depends
    on ``seed`` and the id only, so a draw can be repeated. Null and empty texts have weight 0. Rows that
    share an id share their noise, and each has its own rank. An empty target has no preference but for buckets
    that the source uses little; an empty source gives no rows.
    """
    small_batches(source.sparkSession)
    wanted = bucket_counts(with_buckets(target, text, longest, buckets), buckets)
    hashed = stored(with_buckets(source, text, longest, buckets).select(id, "found"), "resampling-features")
    gains = bucket_gains(bucket_counts(hashed, buckets), wanted)
    least_features = sum(max(0, least_words - k) for k in range(longest))

    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(id).cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = hashed.select(id, F.size("found").cast("long").alias("n_features"), total_gain(hashed, gains).alias("weight"))
    scored = stored(scored.select("*", (F.col("weight") + noise).alias("score"),
                                  (F.col("n_features") >= least_features).alias("eligible")), "resampling-scores")
    drawn = scored.where("eligible").count() * percent // 100
    ordered = placed(scored, F.desc("eligible"), F.desc("score"), F.col(id))
    return ordered.select(id, "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))
