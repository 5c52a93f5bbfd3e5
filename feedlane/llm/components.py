"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlane.llm.tables import saved


def components(links: DataFrame, max_rounds: int = 40) -> DataFrame:
    """Give every linked node the smallest node that its links reach.

    ``links`` has two columns ``a, b`` of one type; direction and repeats do not matter. Returns
    ``node, component`` for each node with a link to another node; an empty table gives no rows.

    Each round hangs every node's larger neighbours, then its smaller ones, under the smallest node
    it sees. A hub's rows only meet in sums and joins that Spark can split, so one node may hold a
    large part of all links. The number of rounds grows with the logarithm of the longest chain.
    """
    edges = _ordered(links.select("a", "b"))
    before = None
    for _ in range(max_rounds):
        edges = saved(_small_star(_large_star(edges)), "components")
        # One row that changes whenever the set of edges does.
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
    raise RuntimeError(f"links did not settle within {max_rounds} rounds")


def _ordered(pairs: DataFrame) -> DataFrame:
    """Larger node first, no repeats, no node linked to itself."""
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    return pairs.where(F.col("a") != F.col("b")).select(larger, smaller).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()
