"""Connected components of a table of links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import Scratch


def _pulled(edges: DataFrame, near: DataFrame) -> DataFrame:
    """Links every node's neighbours to the smallest one in reach of that node."""
    return edges.join(near.withColumnRenamed("a", "_a"), F.col("a") == F.col("_a")).select(F.col("b").alias("a"), F.col("low").alias("b"))


def smallest_reachable(links: DataFrame, scratch: Scratch) -> DataFrame:
    """node and component (the smallest node in reach) for every node of ``links`` (a, b).

    Each round links larger neighbours of a node to its smallest neighbour, then smaller ones likewise,
    until each component is a star around its smallest node. Rounds grow with the logarithm of the links.
    """
    edges = scratch.keep(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links-0")
    state, turn = None, 0
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state, turn = now, turn + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = scratch.keep(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low")), f"near-{turn}")
        larger = scratch.keep(_pulled(both.filter("b > a"), near).distinct(), f"larger-{turn}")
        low = scratch.keep(larger.groupBy("a").agg(F.min("b").alias("low")), f"low-{turn}")
        smaller = _pulled(larger, low).unionByName(low.select("a", F.col("low").alias("b"))).filter("a != b").distinct()
        edges = scratch.keep(smaller, f"links-{turn}")
        scratch.drop(f"links-{turn - 1}", f"near-{turn}", f"larger-{turn}", f"low-{turn}")
