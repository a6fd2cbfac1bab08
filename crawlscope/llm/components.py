"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.storage import stored


def _to_least(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) with ``m``, the smallest of a and its neighbours b; busy nodes are pre-aggregated."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return edges.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node but the roots.

    ``links`` has columns ``a`` and ``b``; order, repeats and loops do not matter.
    """
    edges = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        near = _to_least(large)
        small = near.select("a", F.col("m").alias("b")).unionAll(near.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = stored(small.distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
