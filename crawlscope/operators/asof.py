"""The latest value up to a point, for many points and long histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = 100_000


def running_latest(points: DataFrame, history: DataFrame, group: str, place: str, value: str, bucket: int = BUCKET) -> DataFrame:
    """``points`` with the greatest ``value`` in the ``history`` of their ``group`` at ``place`` or before.

    Both sides have a whole number ``place``.  It is cut into buckets of
    ``bucket`` places, so a busy group spreads over many tasks; what earlier
    buckets hold is one row each.  The value is null for points without a
    place and where the history begins later.
    """
    kept = F.struct(*points.columns)
    unplaced = points.filter(F.col(place).isNull()).withColumn(value, F.lit(None).cast(history.schema[value].dataType))
    points = points.filter(F.col(place).isNotNull())
    events = history.filter(F.col(place).isNotNull()).groupBy(group, place).agg(F.max(value).alias("__value"))
    events = events.select(F.col(group).alias("__group"), F.col(place).alias("__place"), "__value", F.lit(None).cast(points.select(kept).schema[0].dataType).alias("__point"))
    asked = points.select(F.col(group).alias("__group"), F.col(place).alias("__place"), F.lit(None).cast(history.schema[value].dataType).alias("__value"), kept.alias("__point"))
    both = events.unionByName(asked).withColumn("__bucket", F.floor(F.col("__place") / bucket))
    before = Window.partitionBy("__group").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = both.groupBy("__group", "__bucket").agg(F.max("__value").alias("__most"))
    buckets = buckets.withColumn("__earlier", F.max("__most").over(before)).drop("__most")
    # Rows of one place count for all points at it.
    inside = Window.partitionBy("__group", "__bucket").orderBy("__place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = both.withColumn("__within", F.max("__value").over(inside)).filter("__point is not null")
    found = placed.join(buckets, ["__group", "__bucket"], "left")
    return found.select("__point.*", F.greatest("__within", "__earlier").alias(value)).unionByName(unplaced)
