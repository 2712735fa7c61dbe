"""Graph operators against brute-force answers on small random graphs."""

import random


from tests.fixtures import edge_staging
from vaultwright.operators import graph
from vaultwright.operators.graph import chain_hops, connected_components, location_migration_components


def brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_random(spark):
    rng = random.Random(7)
    for trial in range(3):
        nodes = [f"n{i:03d}" for i in range(60)]
        edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(45)]
        ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
        edf = spark.createDataFrame(edges, "a string, b string")
        got = {r.node: r.component for r in connected_components(ndf, edf).collect()}
        assert got == brute_components(nodes, edges), trial


def brute_hops(succ, starts):
    out = {}
    for s in starts:
        node, hop = s, 0
        while node is not None and node not in out:
            out[node] = hop
            node, hop = succ.get(node), hop + 1
    return out


def test_chain_hops_random(spark):
    rng = random.Random(3)
    for trial in range(3):
        n = 40
        succ = {i: rng.randrange(n) for i in range(n) if rng.random() < 0.9}
        starts = [0, 17]
        sdf = spark.createDataFrame(list(succ.items()), "node long, next long")
        got = {r.node: r.hop for r in chain_hops(sdf, spark.createDataFrame([(s,) for s in starts], "node long"),
                                                  n).collect()}
        want = {}
        for s in starts:
            for node, hop in brute_hops(succ, [s]).items():
                want[node] = min(hop, want.get(node, hop))
        assert got == want, trial


def test_location_components_on_edge_rows(spark):
    rows = {r.location_key: (r.component, r.component_size)
            for r in location_migration_components(edge_staging(spark)).collect()}
    assert rows["terra"] == ("luna", 3) and rows["unknown"] == ("luna", 3) and rows["luna"] == ("luna", 3)
    assert rows["mars"] == ("mars", 1)


def test_stars_need_no_round(spark, monkeypatch):
    """Pairs and stars, the usual links of near copies, are stored once and not joined with themselves."""
    cuts, cut = [], graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df: cuts.append(1) or cut(df))
    edges = spark.createDataFrame([(2, 1), (3, 1), (4, 5), (7, 6)], "a int, b int")
    nodes = spark.range(1, 9).selectExpr("int(id) node")
    assert dict(connected_components(nodes, edges).collect()) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 6, 8: 8}
    assert len(cuts) == 1
    chain = spark.createDataFrame([(n, n + 1) for n in range(1, 8)], "a int, b int")
    assert dict(connected_components(nodes, chain).collect()) == dict.fromkeys(range(1, 9), 1)
