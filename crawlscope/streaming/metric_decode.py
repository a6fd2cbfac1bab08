"""Decoding the monitor's channel feed as it lands.

The same native decoding as the batch report runs on a stream of landed
feed files and appends decoded points to a Parquet sink (exactly once,
through the sink's own commit log and the query checkpoint).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crawlscope.plans.metric_reports import decode_metrics
from crawlscope.schemas import METRIC_POINT


def start_metric_decode(feed: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append decoded points of a streaming channel feed to ``sink_path``."""
    writer = decode_metrics(feed).writeStream.format("parquet").option("path", sink_path).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_decoded(spark: SparkSession, sink_path: str) -> DataFrame:
    """Points written by the decode stream."""
    return spark.read.schema(METRIC_POINT).parquet(sink_path)
