"""Connected components of a large graph whose nodes are texts or numbers.

Every node is hung under the smallest node it knows of, first by the larger
ends of its links and then by the smaller ones.  Paths halve in each round, so
long chains and cycles need few rounds, and no task sees a whole component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.config import materialize


def _hung(links: DataFrame, larger: bool) -> DataFrame:
    """Hang the neighbours of each node ``x`` that are larger (or smaller, and ``x`` itself) under its smallest one."""
    if larger:
        links = links.unionAll(links.select(F.col("y").alias("x"), F.col("x").alias("y")))
    least = links.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("least"))
    met = links.join(least, "x")
    if larger:
        moved = met.filter("y > x").select(F.col("y").alias("x"), F.col("least").alias("y"))
    else:
        moved = met.select("x", F.col("least").alias("y")).unionAll(met.select(F.col("y").alias("x"), F.col("least").alias("y")))
    return moved.filter("x != y").distinct()


def families(links: DataFrame, left: str, right: str) -> DataFrame:
    """``member`` and ``head``, the smallest member of its component, for every linked node but the heads.

    Links with a null end, links of a node to itself and repeated links change nothing.
    """
    x, y = F.col(left), F.col(right)
    links = links.filter(x != y).select(F.greatest(x, y).alias("x"), F.least(x, y).alias("y")).distinct()
    before = None
    while True:
        links = materialize(_hung(_hung(links, larger=True), larger=False))
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("x", "y"))).first()
        if now == before:
            return links.select(F.col("x").alias("member"), F.col("y").alias("head"))
        before = now
