"""Messages read from the monitor's pub/sub channels, landed as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlscope.schemas import METRIC_FEED, MONITOR_INTAKE


def read_metric_feed(spark: SparkSession, path: str) -> DataFrame:
    """Channel messages (received_at, channel, kind, data)."""
    return spark.read.schema(METRIC_FEED).parquet(path)


def read_monitor_intake(spark: SparkSession, path: str) -> DataFrame:
    """Posts that the monitors counted (channel, position, received_at)."""
    return spark.read.schema(MONITOR_INTAKE).parquet(path)


def stream_metric_feed(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Channel messages as a stream of landed Parquet files."""
    reader = spark.readStream.schema(METRIC_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern in the path matches single files and tables stored as folders of part files.
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")
