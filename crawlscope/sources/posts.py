"""Landed social posts, read in batch or as a stream of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlscope.schemas import POSTS


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Posts stored as Parquet, with the fixed post schema."""
    return spark.read.schema(POSTS).parquet(path)


def stream_posts(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Posts as an unbounded stream of Parquet files landing in ``folder``.

    The schema is fixed (never inferred); ``max_files_per_trigger`` bounds
    each micro-batch.
    """
    reader = spark.readStream.schema(POSTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern in the path matches single files and tables stored as folders of part files.
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")
