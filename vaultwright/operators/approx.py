"""Sketch-based estimates for very large staging snapshots.

Distinct counts use HLL sketches (``hll_sketch_agg``, exact below a few
hundred values per group, then about 1.04/sqrt(2^lgK) relative error), and
quantiles use ``percentile_approx``. Both keep a bounded buffer per group
that merges map-side, so hot groups cost no more than cold ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.functions.text import episode_pieces

# Sketch sizes (log2 of the register count): about 0.2% relative error for
# whole-table counts and 0.8% per group.
GLOBAL_LG_K = 18
GROUP_LG_K = 14


def _distinct(c, lg_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_distinct_characters(stg: DataFrame, hub: DataFrame) -> DataFrame:
    """Distinct ids in staging, in the character hub, and in both together.

    One sketch per source; the union estimate merges the two sketches.
    """
    s = stg.agg(F.hll_sketch_agg(F.col("id"), GLOBAL_LG_K).alias("s"))
    h = hub.agg(F.hll_sketch_agg(F.col("character_business_key").cast("bigint"), GLOBAL_LG_K).alias("h"))
    both = s.unionByName(h, allowMissingColumns=True).agg(F.max("s").alias("s"), F.max("h").alias("h"))
    return both.select(
        F.hll_sketch_estimate("s").alias("est_staging"), F.hll_sketch_estimate("h").alias("est_hub"),
        F.hll_sketch_estimate(F.hll_union("s", "h")).alias("est_union"))


def approx_distinct_characters_per_location(stg: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL ids per raw current location name."""
    return stg.groupBy("location_name").agg(
        F.coalesce(_distinct("id", GROUP_LG_K), F.lit(0)).cast("bigint").alias("est_characters"))


def approx_top_current_locations(stg: DataFrame, k: int = 20) -> DataFrame:
    """The k most populated non-NULL current locations.

    Counting is a hash aggregation with map-side combining (one pass over
    staging, one row per distinct name shuffled); the counts are exact, which
    is within any error bound, and ties at the cut are broken by name.
    """
    counts = (stg.where(F.col("location_name").isNotNull()).groupBy("location_name")
              .agg(F.count(F.lit(1)).alias("est_rows")))
    return counts.orderBy(F.col("est_rows").desc(), F.col("location_name")).limit(k)


def approx_episode_count_quantiles(stg: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the number of episodes per staging row (rank error 1/accuracy)."""
    n = F.size(episode_pieces("episode")).cast("bigint")
    q = stg.agg(F.percentile_approx(n, list(quantiles), accuracy).alias("_q"))
    return q.select(F.inline(F.arrays_zip(F.array(*[F.lit(float(x)) for x in quantiles]).alias("quantile"),
                                          F.col("_q").alias("episode_count"))))

