"""The log table laid out by downloader, so one downloader's lookups prune files.

Rows are written to a fixed number of folders by a hash of the downloader id.
A filter on one downloader becomes a partition filter, so the scan reads only
that folder, and within it only the row groups that can hold the id.  However
many downloaders there are, the number of folders stays the same.

Before writing, rows are rebalanced by folder: Spark splits large folders
over several tasks and joins small ones, so tasks follow the size of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlscope.schemas import LOG, LOG_COLUMNS

BUCKET = "downloader_bucket"
BUCKETS = 64
MAX_RECORDS_PER_FILE = 2_000_000
STORED = T.StructType(LOG.fields + [T.StructField(BUCKET, T.IntegerType())])


def downloader_bucket(downloader: Column) -> Column:
    """Folder number of a downloader id."""
    return F.pmod(F.xxhash64(downloader), F.lit(BUCKETS)).cast("int")


def write_layout(logs: DataFrame, path: str) -> None:
    """Store ``logs`` organised by downloader (replacing ``path``)."""
    keyed = logs.select(*LOG_COLUMNS, downloader_bucket(F.col("downloader_id")).alias(BUCKET))
    (
        keyed.hint("rebalance", BUCKET)
        .sortWithinPartitions(BUCKET, "downloader_id")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(BUCKET)
        .parquet(path)
    )


def read_layout(spark: SparkSession, path: str) -> DataFrame:
    """All stored rows, five columns."""
    return spark.read.schema(STORED).parquet(path).select(*LOG_COLUMNS)


def read_downloader(spark: SparkSession, path: str, downloader: str) -> DataFrame:
    """Only one downloader's rows; the plan shows a partition filter on the bucket."""
    stored = spark.read.schema(STORED).parquet(path)
    return stored.filter(
        (F.col(BUCKET) == downloader_bucket(F.lit(downloader))) & (F.col("downloader_id") == downloader)
    ).select(*LOG_COLUMNS)
