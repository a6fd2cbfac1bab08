"""Publishing monitor messages to a channel sink.

A channel is a folder of Parquet files partitioned by channel name; each
publish replaces that channel's messages, so re-running a job is harmless.
A caller with a message bus can instead pass the DataFrame to its own
``foreachBatch`` publisher.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish(messages: DataFrame, sink_path: str, channel: str) -> None:
    """Send (stream_count, message) rows to ``channel`` under ``sink_path``."""
    (
        messages.select("stream_count", "message")
        .withColumn("channel", F.lit(channel))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("channel")
        .parquet(sink_path)
    )


def read_channel(spark: SparkSession, sink_path: str, channel: str) -> DataFrame:
    """Messages published to ``channel``."""
    stored = spark.read.schema("stream_count BIGINT, message STRING, channel STRING").parquet(sink_path)
    return stored.filter(F.col("channel") == channel).select("stream_count", "message")
