"""Exact top-k by inner product with MaxScore: dimensions are terms, shards of vectors hold their postings."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultwright.llm.frames import stored

#: float64 adds products of integers exactly below this bound.
EXACT = 2.0 ** 53


def quantised(df: DataFrame, id: str, vector: str, scale: int = 1024) -> DataFrame:
    """(id, vector) with components floor(scale * x), one row per id.

    Rows with a null id, vector or component, or a non-finite one, are left out. Of rows that share an id, that
    with the greatest vector stays.
    """
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return df.where(F.col(id).isNotNull() & x.isNotNull() & finite).groupBy(F.col(id).cast("long").alias("id")).agg(
        F.max(F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long"))).alias("vector"))


def _blocks(rows: DataFrame, count: int, name: str) -> DataFrame:
    """Rows dealt evenly to ``count`` blocks, each packed into one row."""
    return (rows.withColumn(name, F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(count)).cast("int"))
            .groupBy(name).agg(F.collect_list(F.struct("id", "vector")).alias(f"{name}_rows")))


def _matrix(rows, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors; shorter vectors end in zeros."""
    rows = sorted(rows, key=lambda r: r["id"])
    out = np.zeros((len(rows), width))
    for k, r in enumerate(rows):
        out[k, :len(r["vector"])] = r["vector"]
    return np.array([r["id"] for r in rows], "int64"), out


def top_in_shard(query: np.ndarray, own_id: int, ids: np.ndarray, postings: np.ndarray, low: np.ndarray, high: np.ndarray,
                 k: int, first_terms: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """The k best (id, score) of one shard. ``postings``: a row per dimension, a column per vector.

    A dimension can add at most what its least or greatest posting gives. Dimensions with high bounds are
    essential: their postings are traversed for all vectors. The others are probed from the highest bound
    down, and only for vectors that can still reach the k-th best score known so far.
    """
    bounds = np.maximum(query * low, query * high)
    spread = bounds - np.minimum(query * low, query * high)
    order = np.argsort(-spread, kind="stable")
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0.0)
    alive = np.flatnonzero(ids != own_id)
    if len(alive) > k:
        seeds_from = query[order[:first_terms]] @ postings[order[:first_terms]]
        partial = seeds_from[alive]
        seeds = alive[np.argpartition(-partial, k)[:k]]
        least = (query @ postings[:, seeds]).min()
        done = first_terms
        while True:
            keep = partial + rest[min(done, len(order))] >= least
            alive, partial = alive[keep], partial[keep]
            if done >= len(order):
                break
            terms = order[done:done + first_terms]
            partial = partial + query[terms] @ postings[np.ix_(terms, alive)]
            done += first_terms
    else:
        partial = query @ postings[:, alive]
    best = np.lexsort((ids[alive], -partial))[:k]
    return ids[alive][best], partial[best]


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10, shard_rows: int = 16_384, query_rows: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k greatest integer inner products, ties to the smaller id.

    Both inputs are as from ``quantised``. A vector with the query's own id is no candidate. Shards of
    candidates meet blocks of queries, so a task holds one of each, however many there are; the shards' best
    are merged by query. Raises if scores could exceed 2^53, beyond which they would not be exact.
    """
    candidates, queries = stored(candidates, "search-vectors"), stored(queries, "search-queries")
    size = candidates.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"),
                          F.max(F.array_max(F.transform("vector", F.abs))).alias("most")).first()
    asked = queries.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"),
                        F.max(F.array_max(F.transform("vector", F.abs))).alias("most")).first()
    width = max(size["width"] or 0, asked["width"] or 0, 1)
    if (size["most"] or 0) * (asked["most"] or 0) * width >= EXACT:
        raise ValueError("components are too large for exact scores")
    shards, blocks = (max(1, math.ceil(n / per)) for n, per in ((size["n"], shard_rows), (asked["n"], query_rows)))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    pairs = _blocks(candidates, shards, "shard").withColumn("block", each(blocks)).join(
        _blocks(queries, blocks, "block").withColumn("shard", each(shards)), ["shard", "block"])

    def search(parts):
        for rows in parts:
            for r in rows.itertuples(index=False):
                ids, vectors = _matrix(r.shard_rows, width)
                postings = np.ascontiguousarray(vectors.T)
                low, high = postings.min(axis=1), postings.max(axis=1)
                found = []
                for own, query in zip(*_matrix(r.block_rows, width), strict=True):
                    best, scores = top_in_shard(query, own, ids, postings, low, high, k)
                    found.append(pd.DataFrame({"query_id": own, "vec_id": best, "score": scores.astype("int64")}))
                yield pd.concat(found)

    found = pairs.select("shard_rows", "block_rows").repartition(max(shards * blocks, 1)).mapInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
