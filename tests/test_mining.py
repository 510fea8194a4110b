"""Company graph against brute force, components against union-find, clusters and sketches."""

from __future__ import annotations

import itertools
import random

from loglens.operators import components, graph
from loglens.session import cut_lineage


def visits_df(spark, pairs):
    return spark.createDataFrame(pairs, "ip string, cik string")


def brute_graph(pairs, cap):
    by_ip = {}
    for ip, cik in set(pairs):
        by_ip.setdefault(ip, set()).add(cik)
    weights = {}
    for ciks in by_ip.values():
        if len(ciks) > cap:
            continue
        for a, b in itertools.combinations(sorted(ciks), 2):
            weights[(a, b)] = weights.get((a, b), 0) + 1
    return weights


def test_company_graph_equals_brute_force_with_small_blocks(spark):
    rng = random.Random(3)
    pairs = [(f"ip{rng.randrange(30)}", f"c{rng.randrange(40):02d}") for _ in range(600)]
    pairs += [("crawler", f"c{i:02d}") for i in range(40)]
    df = graph.distinct_visits(visits_df(spark, pairs))
    got = {(r.cik_a, r.cik_b): r.n_ips for r in graph.company_graph(df, max_ciks_per_ip=30, block_size=4).collect()}
    assert got == brute_graph(pairs, 30)


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_equal_union_find(spark):
    rng = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges += [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(40)]  # a long path
    df = spark.createDataFrame([(a, b, 1) for a, b in edges if a != b], "cik_a string, cik_b string, n_ips bigint")
    got = {r.cik: (r.component, r.size) for r in graph.company_graph_components(df).collect()}
    comp = union_find([(a, b) for a, b in edges if a != b])
    sizes = {}
    for root in comp.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert got == {n: (root, sizes[root]) for n, root in comp.items()}


def test_components_of_a_dense_graph_carry_few_edges(spark, monkeypatch):
    sizes = []

    def counted(df):
        sizes.append(df.count())
        return cut_lineage(df)

    monkeypatch.setattr(components, "cut_lineage", counted)
    dense = [(f"{group}{a:02}", f"{group}{b:02}") for group in "xy" for a in range(40) for b in range(a)]
    edges = spark.createDataFrame([*dense, ("x07", "z"), ("w", "w"), (None, "y01")], "a string, b string")
    found = {r.node: r.component for r in components.connected_components(edges, "a", "b").collect()}
    assert found == {f"{group}{n:02}": f"{group}00" for group in "xy" for n in range(40)} | {"z": "x00"}
    assert max(sizes) <= 2 * len(found)
