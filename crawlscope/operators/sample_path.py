"""When does each key enter and leave a bottom-k sample over time?

Keys arrive at their first position ``f``.  The bottom-k sample at position
``i`` holds the ``k`` smallest sort keys among keys with ``f <= i``.  A key
therefore stays from ``f`` until the position ``e`` at which the ``k``-th key
with a smaller sort key has arrived; ``e`` is the ``k``-th smallest ``f``
among all keys that sort before it (no eviction when fewer than ``k`` do),
and the key ever enters only when ``e > f``.

Computing ``e`` for every key is a running ``k``-th order statistic along the
sort order.  Keys are range partitioned by sort key into buckets; each
bucket needs the ``k`` smallest ``f`` of all earlier buckets, built for all
buckets at once by a log-step prefix merge of the buckets' own ``k`` smallest
values (every step keeps at most ``k`` rows per bucket).  A small per-bucket
pandas function then walks its keys in order with a heap of ``k`` values.
Work per task is bounded by the bucket size plus ``k``.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlscope.config import materialize


def _smallest_per_bucket(df: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("bucket").orderBy("f")
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")


def eviction_positions(keys: DataFrame, k: int, buckets: int | None = None) -> DataFrame:
    """Add ``evict``: the position at which each key leaves the sample (null if never).

    ``keys`` has one row per key with ``key_id`` (string), ``sort_key``
    (string) and ``f`` (its first position, long).  Ties in ``sort_key`` are
    broken by ``key_id``.
    """
    spark = keys.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored once so that the prefix and the per-bucket walk see the same buckets.
    ranged = materialize(
        keys.repartitionByRange(n, "sort_key", "key_id").withColumn("bucket", F.spark_partition_id())
    )
    local = materialize(_smallest_per_bucket(ranged.select("bucket", "f"), k))
    # Inclusive prefix merge by doubling: after step j each bucket holds the
    # k smallest f of buckets (b - 2^(j+1), b].
    prefix = local
    step = 1
    while step < n:
        shifted = prefix.select((F.col("bucket") + step).alias("bucket"), "f").filter(F.col("bucket") < n)
        # Both inputs are the step before; stored, a step adds one merge to the plan instead of doubling it.
        prefix = materialize(_smallest_per_bucket(prefix.unionByName(shifted), k))
        step *= 2
    # Exclusive prefix: what all earlier buckets hold.
    before = prefix.select((F.col("bucket") + 1).alias("earlier_bucket"), F.col("f").alias("earlier_f")).filter(
        F.col("earlier_bucket") < n
    )

    def walk(users: pd.DataFrame, earlier: pd.DataFrame) -> pd.DataFrame:
        if users.empty:
            return pd.DataFrame({"key_id": pd.Series([], dtype=str), "f": pd.Series([], dtype="int64"),
                                 "evict": pd.Series([], dtype="Int64")})
        heap = [-int(v) for v in earlier["earlier_f"].tolist()]
        heapq.heapify(heap)
        users = users.sort_values(["sort_key", "key_id"], kind="mergesort")
        evict = []
        for first in users["f"].tolist():
            evict.append(-heap[0] if len(heap) >= k else None)
            if len(heap) < k:
                heapq.heappush(heap, -first)
            elif first < -heap[0]:
                heapq.heapreplace(heap, -first)
        return pd.DataFrame({
            "key_id": users["key_id"].tolist(),
            "f": users["f"].astype("int64").tolist(),
            "evict": pd.array(evict, dtype="Int64"),
        })

    return (
        ranged.select("bucket", "key_id", "sort_key", "f")
        .groupBy("bucket")
        .cogroup(before.groupBy("earlier_bucket"))
        .applyInPandas(walk, "key_id string, f long, evict long")
    )
