"""Counting and top-k ranking.

``count_by`` is a hash aggregate with map-side partial aggregation, so a
key that holds a large share of the rows is combined inside each task before
the shuffle.  ``top_k`` plans as ``TakeOrderedAndProject``: every task keeps
its own best ``k`` and a single final merge sees at most ``k`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: list[str | Column], name: str = "frequency") -> DataFrame:
    """Rows per key, repeats counted."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, key: str, score: str = "frequency", k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest ``score``; ties by ``key`` in byte order."""
    if k < 0:
        raise ValueError("k must be non-negative")
    return df.orderBy(F.col(score).desc(), F.col(key).asc()).limit(k)


def ranked_counts(df: DataFrame, key: Column, key_name: str, k: int, name: str = "frequency") -> DataFrame:
    """Count rows per derived key and keep the ``k`` most frequent."""
    return top_k(count_by(df, [key.alias(key_name)], name), key_name, name, k)
