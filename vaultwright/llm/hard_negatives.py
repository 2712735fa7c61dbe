"""Hard negatives from vectors: near rows of another label, found with R-trees packed by sort-tile-recursion.

The rows are dealt to shards, and each shard is packed once into a tree of bounding boxes. A box bounds the
inner product of its rows with a query, coordinate by coordinate, so a best-first search leaves out boxes
that can't hold a row in the wanted score window, or none better than those found.
"""

from __future__ import annotations

import heapq
import io
import math
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultwright.llm.frames import small_batches, stored

#: float64 adds products of integers exactly below this bound.
EXACT = 2.0 ** 53
LEAF_ROWS, FANOUT = 128, 8


def quantised(df: DataFrame, id: str, vector: str, label: str, scale: int = 256) -> DataFrame:
    """(id, label, vector) with components floor(scale * x), one row per id.

    Rows with a null id, label, vector or component, or a non-finite one, are left out. Of rows that share an
    id, that with the greatest label, then vector, stays.
    """
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    rows = df.where(F.col(id).isNotNull() & F.col(label).isNotNull() & x.isNotNull() & finite).select(
        F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("vector"))
    return rows.groupBy("id").agg(F.max(F.struct("label", "vector")).alias("r")).select("id", "r.*")


def _tiles(vectors: np.ndarray, rows: np.ndarray, axes: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf: slabs along the first axis, each of them cut along the next, and so on."""
    leaves = math.ceil(len(rows) / LEAF_ROWS)
    if leaves <= 1:
        return [rows]
    slab = math.ceil(leaves / math.ceil(leaves ** (1 / len(axes)))) * LEAF_ROWS
    rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")]
    return [leaf for at in range(0, len(rows), slab) for leaf in _tiles(vectors, rows[at:at + slab], axes[1:] if len(axes) > 1 else axes)]


@dataclass
class PackedTree:
    """An R-tree in arrays. Leaves come first among the nodes, the root last.

    ``first`` and ``last`` bound a leaf's rows or another node's children. ``low`` and ``high`` are the
    boxes; their last column is the label.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    leaves: np.ndarray
    first: np.ndarray
    last: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def pack(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> PackedTree:
        """Rows of one label lie together, so that most leaves have a single label."""
        axes = np.argsort(-vectors.var(axis=0), kind="stable")
        tiles = [t for label in np.unique(labels) for t in _tiles(vectors, np.flatnonzero(labels == label), axes)]
        order, ends = np.concatenate(tiles), np.cumsum([len(t) for t in tiles])
        ids, labels, vectors = ids[order], labels[order], vectors[order]
        first, last = np.append(0, ends[:-1]), ends
        points = np.column_stack([vectors, labels])
        low, high = np.minimum.reduceat(points, first), np.maximum.reduceat(points, first)
        level, leaves = 0, len(first)
        while len(first) - level > 1:
            heads = np.arange(level, len(first), FANOUT)
            boxes = np.minimum.reduceat(low[level:], heads - level), np.maximum.reduceat(high[level:], heads - level)
            level, first, last = len(first), np.append(first, heads), np.append(last, np.minimum(heads + FANOUT, len(first)))
            low, high = np.vstack([low, boxes[0]]), np.vstack([high, boxes[1]])
        return cls(ids, labels, vectors, np.array(leaves), first, last, low, high)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **asdict(self))
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> PackedTree:
        return cls(**np.load(io.BytesIO(data)))

    def best(self, query: np.ndarray, own_id: int, label: int, same_label: bool, low: np.ndarray, high: np.ndarray,
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window ``low`` to ``high`` of scores, the k best (scores, ids), ties to the smaller id.

        Only rows of the same label, or of any other one, and never the row ``own_id``.
        """
        plus, minus = np.maximum(query, 0), np.minimum(query, 0)
        least = self.low[:, :-1] @ plus + self.high[:, :-1] @ minus
        most = self.high[:, :-1] @ plus + self.low[:, :-1] @ minus
        label_low, label_high = self.low[:, -1], self.high[:, -1]
        usable = (label_low <= label) & (label <= label_high) if same_label else (label_low != label) | (label_high != label)
        meets = usable[:, None] & (most[:, None] >= low) & (least[:, None] <= high)
        # The best score that a node can give each window.
        offer = np.where(meets, np.minimum(most[:, None], high), -np.inf)
        found = [(np.empty(0), np.empty(0, "int64"))] * len(low)
        kth = np.full(len(low), np.finfo("float64").min)

        root = len(self.first) - 1
        queue, batch = [(-most[root], root)], 1
        while queue:
            # Leaves are read in growing runs, the best first, since each read costs more than its rows.
            leaves = []
            while queue and len(leaves) < batch:
                node = heapq.heappop(queue)[1]
                if not (offer[node] >= kth).any():
                    continue
                if node < self.leaves:
                    leaves.append(slice(self.first[node], self.last[node]))
                else:
                    for child in range(self.first[node], self.last[node]):
                        heapq.heappush(queue, (-most[child], child))
            if not leaves:
                break
            batch *= 2
            scores = np.concatenate([self.vectors[rows] @ query for rows in leaves])
            ids, labels = (np.concatenate([column[rows] for rows in leaves]) for column in (self.ids, self.labels))
            allowed = ((labels == label) == same_label) & (ids != own_id)
            scores, ids = scores[allowed], ids[allowed]
            for w in range(len(low)):
                fits = np.flatnonzero((scores >= max(low[w], kth[w])) & (scores <= high[w]))
                if len(fits) > k:
                    fits = fits[scores[fits] >= np.partition(scores[fits], -k)[-k]]
                if len(fits):
                    score, id = np.append(found[w][0], scores[fits]), np.append(found[w][1], ids[fits])
                    top = np.lexsort((id, -score))[:k]
                    found[w] = score[top], id[top]
                    if len(top) == k:
                        kth[w] = score[top[-1]]
        return found


def _padded(vectors, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for k, v in enumerate(vectors):
        out[k, :len(v)] = v
    return out


def packed_shards(rows: DataFrame, shards: int, width: int) -> DataFrame:
    """(shard, tree): the rows of ``quantised`` dealt evenly to trees, which are stored."""
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        tree = PackedTree.pack(group["id"].to_numpy(), group["label"].to_numpy(), _padded(group["vector"], width))
        return pd.DataFrame({"shard": [group["shard"].iloc[0]], "tree": [tree.to_bytes()]})

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    return stored(dealt.groupBy("shard").applyInPandas(pack, "shard int, tree binary"), "vector-trees")


def search(trees: DataFrame, shards: int, anchors: DataFrame, width: int, same_label: bool, k: int, block_rows: int = 1024) -> DataFrame:
    """(anchor_id, key, id, score): the k best rows in each of the ``windows`` (key, low, high) of every anchor.

    Blocks of anchors meet every tree; a task holds one of each. Each tree gives its own k best, which are
    merged by window.
    """
    blocks = max(1, math.ceil(anchors.count() / block_rows))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = (anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
             .groupBy("block").agg(F.collect_list(F.struct("id", "label", "vector", "windows")).alias("anchors")))
    pairs = trees.withColumn("block", each(blocks)).join(dealt.withColumn("shard", each(shards)), ["shard", "block"])

    def run(parts):
        for part in parts:
            for data, block in zip(part["tree"], part["anchors"], strict=True):
                tree, found = PackedTree.from_bytes(data), []
                for a, query in zip(block, _padded([a["vector"] for a in block], width), strict=True):
                    low, high = (np.array([w[end] for w in a["windows"]], "float64") for end in ("low", "high"))
                    best = tree.best(query, a["id"], a["label"], same_label, low, high, k)
                    found += [(a["id"], w["key"], id, score) for w, (scores, ids) in zip(a["windows"], best, strict=True)
                              for score, id in zip(scores.astype("int64"), ids, strict=True)]
                yield pd.DataFrame(found, columns=["anchor_id", "key", "id", "score"])

    found = pairs.select("tree", "anchors").repartition(shards * blocks).mapInPandas(run, "anchor_id long, key long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def percent_of(score: Column, percent: int, up: bool) -> Column:
    """``percent`` hundredths of an integer, rounded up or down exactly."""
    part, hundred = score * percent, F.lit(100)
    return F.call_function("div", part + F.pmod(-part, hundred) if up else part - F.pmod(part, hundred), hundred)


def mine(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95,
         shard_rows: int = 16_384) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the ``rows`` of ``quantised``.

    An anchor's positives are its best other rows of the same label by inner product. Each positive's
    negatives are the best rows of other labels that score between the two percentages of the positive. Ties go to the
    smaller id. Positives without such a row, and so those with a negative score, give none. Raises if
    scores could exceed 2^53, beyond which they would not be exact.
    """
    small_batches(rows.sparkSession)
    rows = stored(rows, "vectors")
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"),
                    F.max(F.array_max(F.transform("vector", F.abs))).alias("most")).first()
    width = max(size["width"] or 0, 1)
    if (size["most"] or 0) ** 2 * width >= EXACT:
        raise ValueError("components are too large for exact scores")
    shards = max(1, math.ceil(size["n"] / shard_rows))
    trees = packed_shards(rows, shards, width)

    asked = rows.where(anchors)
    anywhere = F.array(F.struct(F.lit(0).cast("long").alias("key"), F.lit(-np.inf).alias("low"), F.lit(np.inf).alias("high")))
    near = stored(search(trees, shards, asked.withColumn("windows", anywhere), width, True, positives)
                  .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    window = F.struct(F.col("positive_id").alias("key"), percent_of(F.col("positive_score"), least_percent, True).cast("double").alias("low"),
                      percent_of(F.col("positive_score"), most_percent, False).cast("double").alias("high"))
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window).alias("windows"))
    found = search(trees, shards, asked.join(windows, "id"), width, False, negatives)
    return (found.select("anchor_id", F.col("key").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(near, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
