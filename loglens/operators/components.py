"""Connected components of an undirected graph, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import broadcast_if_small, cut_lineage, stored

#: Up to so many nodes are joined to the edges by a broadcast.
MAX_BROADCAST_NODES = 2_000_000


def _contracted(edges: DataFrame) -> DataFrame:
    """Far fewer edges (u < v) with the same components, if many of ``edges`` (u < v) meet in few nodes.

    Every node stands for itself or for its smallest smaller neighbour: it keeps an edge to
    that one, and all other edges are replaced by those between the nodes they stand for.
    """
    smallest = cut_lineage(edges.groupBy("v").agg(F.min("u").alias("m")))
    joined = broadcast_if_small(smallest, MAX_BROADCAST_NODES)
    for end in ("u", "v"):
        stands = joined.select(F.col("v").alias(end), F.col("m").alias(f"m_{end}"))
        edges = edges.join(stands, end, "left")
    a, b = F.coalesce("m_u", "u"), F.col("m_v")
    between = edges.select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v")).where("u != v")
    return smallest.select(F.col("m").alias("u"), "v").unionByName(between).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Components of the graph whose edges are the pairs (``a``, ``b``); columns node, component.

    ``component`` is the smallest node reachable.  Alternates the large-star and
    small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014) until the edges stop changing; they then form one star per
    component around its smallest node.  Each step is a grouped minimum and a
    join; a checkpoint after every round cuts the lineage.  A dense graph is
    contracted first, so the rounds do not carry all its edges.  Nodes without an
    edge to another node are not returned.
    """
    e = edges.select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v")).where("u != v")
    e = cut_lineage(_contracted(stored(e, "graph-edges")))
    while True:
        # Large star: link every larger neighbour of x to the smallest node around x.
        sym = e.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
            e.select(F.col("v").alias("x"), F.col("u").alias("y"))
        )
        around = sym.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
        large = (
            sym.where(F.col("y") > F.col("x"))
            .join(around, "x")
            .select(F.col("m").alias("u"), F.col("y").alias("v"))
            .distinct()
        )
        # Small star: link every node to the smallest of its smaller neighbours.
        smallest = large.groupBy("v").agg(F.min("u").alias("m"))
        linked = large.join(smallest, "v")
        small = (
            linked.select(F.col("m").alias("u"), F.col("u").alias("v"))
            .where(F.col("u") != F.col("v"))
            .unionByName(linked.select(F.col("m").alias("u"), F.col("v").alias("v")))
            .distinct()
        )
        small = cut_lineage(small)
        if small.count() == e.count() and small.subtract(e).isEmpty():
            break
        e = small
    members = e.select(F.col("v").alias("node"), F.col("u").alias("component"))
    centres = e.select(F.col("u").alias("node"), F.col("u").alias("component"))
    return members.unionByName(centres).groupBy("node").agg(F.min("component").alias("component"))
