"""Global arrival positions and running totals without a single-partition window.

A window ordered over the whole table (``Window.orderBy(...)`` with no
partition) moves every row into one task.  Instead the rows are range
partitioned on the order key into balanced buckets, numbered and summed
inside each bucket, and shifted by the totals of the earlier buckets -- a
table with one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlscope.config import materialize

FIRST_COPY = "first_copy"


def with_positions(
    df: DataFrame,
    order: list[str],
    running: dict[str, Column] | None = None,
    buckets: int | None = None,
    position: str = "position",
    keep_values: bool = False,
) -> DataFrame:
    """Add a 1-based global ``position`` in ``order`` and running sums.

    ``running`` maps an output name to a numeric Column expression; the
    output is its sum over all rows up to and including this one.  Rows with
    equal order keys are numbered consecutively in an arbitrary order, so
    ``order`` should identify a row up to identical copies.  The expressions
    may use the boolean column ``first_copy``, true on the first row of each
    run of equal order keys (equal keys share a range bucket).  With
    ``keep_values`` each expression's own per-row value is kept as
    ``<name>_value``.
    """
    running = running or {}
    spark = df.sparkSession
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Bucket numbers come from the range partitioning, so the bucketed rows
    # are stored once: the per-bucket totals and the rows must agree on them.
    ranged = materialize(df.repartitionByRange(n_buckets, *order).withColumn("__wp_bucket", F.spark_partition_id()))
    w = Window.partitionBy("__wp_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_order = Window.partitionBy("__wp_bucket").orderBy(*order)
    key = F.struct(*order)
    local = ranged.withColumn("__wp_row", F.row_number().over(by_order)).withColumn(
        FIRST_COPY, F.coalesce(F.lag(key).over(by_order) != key, F.lit(True))
    )
    for name, column in running.items():
        local = local.withColumn(f"__wp_val_{name}", column).withColumn(f"__wp_run_{name}", F.sum(f"__wp_val_{name}").over(w))
    totals = local.groupBy("__wp_bucket").agg(
        F.count(F.lit(1)).alias("__wp_n"), *[F.sum(f"__wp_val_{name}").alias(f"__wp_tot_{name}") for name in running]
    )
    # Offsets of each bucket: totals of all earlier buckets.  One row per bucket.
    before = Window.orderBy("__wp_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__wp_bucket",
        F.coalesce(F.sum("__wp_n").over(before), F.lit(0)).alias("__wp_off"),
        *[F.coalesce(F.sum(f"__wp_tot_{name}").over(before), F.lit(0)).alias(f"__wp_off_{name}") for name in running],
    )
    out = local.join(F.broadcast(offsets), "__wp_bucket").withColumn(position, F.col("__wp_off") + F.col("__wp_row"))
    for name in running:
        out = out.withColumn(name, F.col(f"__wp_off_{name}") + F.col(f"__wp_run_{name}"))
        if keep_values:
            out = out.withColumnRenamed(f"__wp_val_{name}", f"{name}_value")
    helper = ["__wp_bucket", "__wp_row", "__wp_off", FIRST_COPY]
    helper += [f"__wp_{kind}_{n}" for n in running for kind in ("val", "run", "off")]
    return out.drop(*helper)
