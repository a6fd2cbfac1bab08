"""Reading the monitor's channel: decoded points, a JSON feed, the latest window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlscope.functions.metrics import decode_float, decode_long, metric_fields

LATEST_POINTS = 20
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def decode_metrics(feed: DataFrame) -> DataFrame:
    """Decoded points of 'message' rows; control rows and malformed data dropped.

    Three fields give surprise, users and count; two give surprise and users
    with a null count.  Any other field count, or a field of the wrong type,
    drops the row.  Works the same on a streaming feed.
    """
    fields = F.col("_fields")
    n = F.size(fields)
    record = F.struct(
        n.alias("_n"),
        decode_float(F.get(fields, 0)).alias("surprise_number"),
        decode_long(F.get(fields, 1)).alias("num_unique_users"),
        F.when(n == 3, decode_long(F.get(fields, 2))).alias("stream_count"),
    )
    # The split is computed once; the generator keeps the validity filter
    # from being inlined back into (and re-evaluated by) the scan.
    decoded = (
        feed.filter(F.col("kind") == "message")
        .select("channel", "received_at", metric_fields(F.col("data")).alias("_fields"))
        .select("channel", "received_at", F.inline(F.array(record)))
    )
    valid = (
        F.col("_n").isin(2, 3)
        & F.col("surprise_number").isNotNull()
        & F.col("num_unique_users").isNotNull()
        & ((F.col("_n") == 2) | F.col("stream_count").isNotNull())
    )
    return decoded.filter(valid).drop("_n")


def metrics_json_feed(points: DataFrame) -> DataFrame:
    """Each point as a JSON record for a live chart, stamped with its UTC arrival time.

    Non-finite surprise numbers and missing counts become JSON null; every
    record has all four keys.
    """
    finite = F.when(~F.isnan("surprise_number") & (F.abs("surprise_number") != float("inf")), F.col("surprise_number"))
    record = F.struct(
        F.col("received_at").alias("time"),
        finite.alias("surprise_number"),
        "num_unique_users",
        "stream_count",
    )
    options = {"ignoreNullFields": "false", "timestampFormat": TIME_FORMAT, "timeZone": "UTC"}
    return points.select("channel", "received_at", F.to_json(record, options).alias("json"))


def latest_metrics(points: DataFrame, n: int = LATEST_POINTS) -> DataFrame:
    """The ``n`` latest points of each channel.

    Planned as a window-group limit: each task keeps at most ``n`` rows per
    channel before the shuffle, so a very busy channel does not move its
    whole history into one task.
    """
    w = Window.partitionBy("channel").orderBy(
        F.col("received_at").desc(),
        F.col("stream_count").desc_nulls_last(),
        F.col("surprise_number").desc(),
        F.col("num_unique_users").desc(),
    )
    return points.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")
