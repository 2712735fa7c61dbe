"""Distributed graph operators: chain ordering by pointer doubling, connected components.

Both run as a logarithmic number of joins over DataFrames; no group or
chain is ever gathered into one task. Each round's result is checkpointed to
the shared checkpoint folder so lineage stays short and a lost executor
only recomputes one round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.functions.keys import fold_key
from vaultwright.operators.relational import explode_roles
from vaultwright.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def chain_hops(successor: DataFrame, starts: DataFrame, max_length: int) -> DataFrame:
    """Distance of every node reachable from its start along a functional graph.

    ``successor``: (node, next) with at most one row per node; ``starts``:
    (node) hop-0 nodes. Returns (node, hop) with the first-visit distance, so
    a cycle stops the walk at the first repeated node.

    Pointer doubling: J_k maps a node to its 2^k-th successor, and the set of
    (node, position) pairs reached from the starts doubles its covered range
    each round, so ceil(log2(max_length + 1)) rounds cover any chain.
    """
    rounds = max(1, math.ceil(math.log2(max_length + 1)))
    jump = _cut(successor.select("node", "next").where(F.col("next").isNotNull()))
    reached = _cut(starts.select("node", F.lit(0).cast("long").alias("pos")))
    for k in range(rounds):
        step = 1 << k
        advanced = reached.join(jump, "node", "inner").select(
            F.col("next").alias("node"), (F.col("pos") + F.lit(step)).alias("pos"))
        reached = _cut(reached.unionByName(advanced).distinct())
        if k + 1 < rounds:
            a, b = jump.alias("a"), jump.alias("b")
            jump = _cut(a.join(b, F.col("a.next") == F.col("b.node"), "inner")
                        .select(F.col("a.node").alias("node"), F.col("b.next").alias("next")))
    return reached.groupBy("node").agg(F.min("pos").alias("hop"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node that points to another (a to b) points to one only, and none points to it."""
    ends = edges.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")),
                                         F.struct(F.col("b").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into")))))
    ends = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return ends.where("out > 0 AND out + into > 1").count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) with the component's least node, by alternating large/small star.

    ``edges``: (a, b) undirected. Follows the large-star / small-star scheme of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014),
    iterated until the edges form one star per component, centred on its least
    node. Edges that do so from the start need no round.
    """
    def both_ways(e: DataFrame) -> DataFrame:
        return e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            e.select(F.col("b").alias("u"), F.col("a").alias("v")))

    def large_star(e: DataFrame) -> DataFrame:
        n = both_ways(e)
        m = n.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        return (n.join(m, "u").where(F.col("v") > F.col("u"))
                .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())

    def small_star(e: DataFrame) -> DataFrame:
        n = both_ways(e).where(F.col("v") < F.col("u"))
        m = n.groupBy("u").agg(F.min("v").alias("m"))
        to_centre = n.join(m, "u").where(F.col("v") != F.col("m")).select(
            F.col("v").alias("a"), F.col("m").alias("b"))
        return to_centre.unionByName(m.select(F.col("u").alias("a"), F.col("m").alias("b"))).distinct()

    e = _cut(edges.select("a", "b").where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _are_stars(e):
        e = _cut(small_star(large_star(e)))
    centre = e.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return (nodes.select("node").distinct()
            .join(centre, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def location_migration_components(stg: DataFrame) -> DataFrame:
    """Connected components of folded location keys joined by characters' moves."""
    pairs = stg.select(fold_key("origin_name").alias("a"), fold_key("location_name").alias("b"))
    nodes = explode_roles(pairs, {"o": {"node": F.col("a")}, "c": {"node": F.col("b")}}).select("node").distinct()
    cc = connected_components(nodes, pairs.where(F.col("a") != F.col("b")).distinct())
    sizes = cc.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return cc.join(sizes, "component", "inner").select(
        F.col("node").alias("location_key"), "component", "component_size")
