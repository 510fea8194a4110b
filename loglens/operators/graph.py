"""Company relations through shared visitors, and the clusters they form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.components import connected_components

# Companies per address handled by one join task; busier addresses are split into blocks.
DEFAULT_BLOCK_SIZE = 128


def distinct_visits(requests: DataFrame) -> DataFrame:
    """Distinct (ip, cik) pairs with both present: who requested which company, once."""
    return requests.where(F.col("ip").isNotNull() & F.col("cik").isNotNull()).select("ip", "cik").distinct()


def company_graph(visits: DataFrame, max_ciks_per_ip: int = 1000, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Edge weights between companies: the number of addresses that requested both.

    Addresses with more than ``max_ciks_per_ip`` companies (crawlers) are left
    out entirely.  The self-join on the address is salted: an address with k
    companies has its companies hashed into ceil(k / block_size) blocks, and
    each block pair meets under its own join key, so a busy address spreads
    over many tasks instead of loading one.  Each pair of companies of an
    address meets exactly once and is kept once (cik_a < cik_b), and the weights
    are summed map-side before the final shuffle.
    """
    per_ip = visits.groupBy("ip").agg(F.count(F.lit(1)).alias("_k"))
    kept = visits.join(per_ip.where(F.col("_k") <= max_ciks_per_ip), "ip")
    n_blocks = F.greatest(F.ceil(F.col("_k") / F.lit(block_size)), F.lit(1)).cast("int")
    blocked = kept.select(
        "ip", "cik", n_blocks.alias("_n"), F.pmod(F.xxhash64("cik"), n_blocks).cast("int").alias("_blk")
    )
    all_blocks = F.sequence(F.lit(0), F.col("_n") - 1)
    left = blocked.select(
        "ip", F.col("cik").alias("cik_a"), F.col("_blk").alias("_lb"), F.explode(all_blocks).alias("_rb")
    )
    right = blocked.select(
        "ip", F.col("cik").alias("cik_b"), F.explode(all_blocks).alias("_lb"), F.col("_blk").alias("_rb")
    )
    pairs = left.join(right, ["ip", "_lb", "_rb"]).where(F.col("cik_a") < F.col("cik_b"))
    return pairs.groupBy("cik_a", "cik_b").agg(F.count(F.lit(1)).alias("n_ips"))


def company_graph_components(edges: DataFrame, min_weight: int = 1) -> DataFrame:
    """Companies grouped into connected clusters of edges with at least ``min_weight`` shared addresses.

    Columns: cik, component (smallest cik reachable), size (companies in the component).
    """
    linked = edges.where(F.col("n_ips") >= min_weight)
    comp = connected_components(linked, "cik_a", "cik_b")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("cik"), "component", "size")
