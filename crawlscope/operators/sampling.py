"""Bounded per-key samples.

``bottom_k`` keeps the ``k`` keys with the smallest seeded hash (a bottom-k
sketch).  It is mergeable -- the bottom-k of a union is the bottom-k of the
parts' bottom-k -- and independent of arrival order, so a stream can keep one
per shard and merge them.  A key in the sample has been in it since its
first event (the threshold only falls), so its count is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.functions.posts import sample_hash

DEFAULT_SEED = 42


def key_counts(events: DataFrame, key: str = "user_id", name: str = "count") -> DataFrame:
    """Events per key (map-side combined)."""
    return events.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def bottom_k(counts: DataFrame, k: int, key: str = "user_id", seed: int = DEFAULT_SEED) -> DataFrame:
    """The ``k`` rows of ``counts`` with the smallest seeded hash of ``key``.

    Plans as ``TakeOrderedAndProject``: every task keeps at most ``k`` rows.
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    h = sample_hash(key, seed)
    return counts.withColumn("_h", h).orderBy("_h", key).limit(k).drop("_h")
