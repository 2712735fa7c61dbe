"""Even shards by size-weighted key samples, quantile ranges and exact running sums."""

from __future__ import annotations

import heapq
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultwright.llm.frames import carried, inner_name, restored, stored

#: A record heavier than this part of a shard is placed on its own; there are
#: at most ``shards * HEAVY_PARTS`` of them, whatever the input.
HEAVY_PARTS = 64


def _range_of(key: Column, boundaries: np.ndarray) -> Column:
    """How many of the sorted ``boundaries`` are at or below ``key``, by binary search."""
    if not len(boundaries):
        return F.lit(0)
    sorted_keys = F.lit(boundaries.tolist())
    steps = F.lit([1 << k for k in reversed(range(len(boundaries).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(sorted_keys, at + step - 1) <= key, at + step).otherwise(at))


def _place_heavy(rows, shards: int) -> tuple[list[tuple[int, int, int]], list[int]]:
    """Largest first onto the emptiest shard: (row, shard, place in shard) and bytes held."""
    heap, counts, held, placed = [(0, s) for s in range(shards)], [0] * shards, [0] * shards, []
    for r in sorted(rows, key=lambda r: (-r["size"], r["row"])):
        size, s = heapq.heappop(heap)
        placed.append((r["row"], s, counts[s]))
        counts[s] += 1
        held[s] = size + r["size"]
        heapq.heappush(heap, (held[s], s))
    return placed, held


def _fill_level(held: list[int], rest: int) -> np.ndarray:
    """Bytes each shard still takes so that all reach one level (held ones above it take none)."""
    order = np.argsort(np.array(held, dtype=float), kind="stable")
    sorted_held = np.array(held, dtype=float)[order]
    for k in range(len(held), 0, -1):
        level = (rest + sorted_held[:k].sum()) / k
        if level >= sorted_held[k - 1]:
            break
    room = np.zeros(len(held))
    room[order[:k]] = level - sorted_held[:k]
    return room


def shard_by_size(records: DataFrame, shards: int, key: str = "key", size: str = "size",
                  order: str = "doc_id", samples_per_range: int = 32,
                  rows_per_range: int = 1_000_000) -> DataFrame:
    """``records`` with ``shard`` (0..shards-1) and ``slot`` (gapless from 0 within a shard).

    Sizes of shards differ by at most one light record plus what a single
    record above 1/64 of a shard forces. Keys are sampled with a chance in proportion to
    their size; quantiles of the sample cut the key space into ranges. A key that
    fills several quantiles has a range of its own, which is subdivided by row; any
    other overfull range is subdivided by key. Running sums within ranges, offset by
    the sums of earlier ranges, then cut the order exactly. So records with equal
    keys follow each other, but for those of such hot keys and for heavy records.

    ``records`` should hold narrow columns: they are shuffled once. ``key`` is
    a long; null keys count as one key, null sizes as 0. An empty table gives no rows.
    """
    spark = records.sparkSession
    work = carried(records)
    own = work.columns
    wide = stored(work.select(
        *own, F.monotonically_increasing_id().alias("row"),
        F.coalesce(inner_name(records, key), F.lit(0)).cast("long").alias("range_key"),
        F.coalesce(inner_name(records, size), F.lit(0)).cast("long").alias("range_size")), "shard-records")
    total = wide.agg(F.count("*").alias("n"), F.coalesce(F.sum("range_size"), F.lit(0)).alias("bytes")).first()
    heavy_from = max(1, total["bytes"] // (shards * HEAVY_PARTS)) + 1
    heavy = wide.where(F.col("range_size") >= heavy_from).select("row", F.col("range_size").alias("size")).collect()
    placed, held = _place_heavy(heavy, shards)
    light = wide.where(F.col("range_size") < heavy_from)
    light_bytes = total["bytes"] - sum(held)

    n_ranges = max(4 * shards, math.ceil(total["n"] / rows_per_range))
    chance = F.col("range_size") * F.lit(n_ranges * samples_per_range / max(1, light_bytes))
    sample = np.sort(np.array([r[0] for r in light.where(F.rand(11) < chance).select("range_key").collect()], dtype="int64"))
    quantiles, repeats = np.unique(sample[::samples_per_range], return_counts=True)
    hot = quantiles[(repeats > 1) & (quantiles < np.iinfo("int64").max)]
    boundaries = np.union1d(quantiles, hot + 1)

    ranged = light.withColumn("range", _range_of(F.col("range_key"), boundaries))
    sums = ranged.groupBy("range").agg(F.count("*").alias("n"), F.sum("range_size").alias("bytes")).collect()
    fair_rows, fair_bytes = max(1, total["n"] / n_ranges), max(1, light_bytes / n_ranges)
    hot_ranges = set(np.searchsorted(boundaries, hot, "right").tolist())
    parts = [(r["range"], math.ceil(max(r["n"] / fair_rows, r["bytes"] / fair_bytes) / 2), r["range"] in hot_ranges) for r in sums]
    part_table = spark.createDataFrame(parts, "range int, parts int, one_key boolean")
    cells = stored(ranged.join(F.broadcast(part_table), "range")
                   .withColumn("part", F.pmod(F.xxhash64(F.when(F.col("one_key"), F.col("row")).otherwise(F.col("range_key"))), F.col("parts")).cast("int")),
                   "shard-cells")

    offsets, rows_before, bytes_before = [], 0, 0
    for r in sorted(cells.groupBy("range", "part").agg(F.count("*").alias("n"), F.sum("range_size").alias("bytes")).collect()):
        offsets.append((r["range"], r["part"], rows_before, bytes_before))
        rows_before, bytes_before = rows_before + r["n"], bytes_before + r["bytes"]
    offset_table = spark.createDataFrame(offsets, "range int, part int, rows_before long, bytes_before long")

    ends = np.cumsum(_fill_level(held, light_bytes))
    cell = Window.partitionBy("range", "part").orderBy("range_key", inner_name(records, order), "row")
    running = F.sum("range_size").over(cell.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = (F.col("bytes_before") + running) * 2 - F.col("range_size")
    ordered = stored(cells.join(F.broadcast(offset_table), ["range", "part"])
                     .withColumn("place", F.col("rows_before") + F.row_number().over(cell) - 1)
                     .withColumn("middle", middle)
                     .withColumn("shard", _range_of(F.col("middle"), (ends[:-1] * 2).astype("int64")))
                     .select(*own, "shard", "place"), "shard-order")

    heavy_count = {s: max(p for _, t, p in placed if t == s) + 1 for s in {t for _, t, _ in placed}}
    firsts = [(r["shard"], r["first"] - heavy_count.get(r["shard"], 0))
              for r in ordered.groupBy("shard").agg(F.min("place").alias("first")).collect()]
    first_table = spark.createDataFrame(firsts, "shard int, first long")
    placed_table = spark.createDataFrame(placed, "row long, shard int, slot long")
    lights = ordered.join(F.broadcast(first_table), "shard").withColumn("slot", F.col("place") - F.col("first"))
    heavies = wide.where(F.col("range_size") >= heavy_from).join(F.broadcast(placed_table), "row")
    return restored(lights.select(*own, "shard", "slot").unionByName(heavies.select(*own, "shard", "slot")), records, "shard", "slot")
