"""Continuous ingest of landed crawler log files.

Each micro-batch is parsed once with the same native expressions as the
batch ingest; kept rows are appended to the log table and refused rows to
the quarantine, both keyed by batch id so that a replayed batch replaces its
own output.  The query checkpoint records which files were consumed, so a
restart resumes without losing or repeating lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlscope.schemas import CRAWL_LOG, LOG_COLUMNS
from crawlscope.sources.crawl_log import parse_log_lines
from crawlscope.streaming.sinks import read_batches, write_batch


def stream_crawl_log(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed log lines (value, file_name, line_no) as a stream of Parquet files."""
    reader = spark.readStream.schema(CRAWL_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern in the path matches single files and tables stored as folders of part files.
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")


def start_log_ingest(
    lines: DataFrame,
    log_path: str,
    quarantine_path: str,
    checkpoint: str,
    strict: bool = False,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest query over a streaming DataFrame of landed lines."""

    def load(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_log_lines(batch, strict)
        write_batch(parsed.filter(F.col("reject_reason").isNull()).select(*LOG_COLUMNS), log_path, batch_id)
        write_batch(
            parsed.filter(F.col("reject_reason").isNotNull()).select(
                "file_name", "line_no", "value", F.col("reject_reason").alias("reason")
            ),
            quarantine_path,
            batch_id,
        )

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, log_path: str) -> DataFrame:
    """The log table written by the ingest query (five columns)."""
    ddl = ", ".join(f"{c} STRING" for c in LOG_COLUMNS) + ", batch_id BIGINT"
    df = read_batches(spark, log_path, ddl)
    if df is None:
        return spark.createDataFrame([], ", ".join(f"{c} STRING" for c in LOG_COLUMNS))
    return df.select(*LOG_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The refused lines written by the ingest query."""
    ddl = "file_name STRING, line_no BIGINT, value STRING, reason STRING, batch_id BIGINT"
    df = read_batches(spark, quarantine_path, ddl)
    if df is None:
        return spark.createDataFrame([], "file_name STRING, line_no BIGINT, value STRING, reason STRING")
    return df.drop("batch_id")
