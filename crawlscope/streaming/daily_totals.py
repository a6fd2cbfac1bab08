"""Daily totals of the crawler log, kept up to date while its files land.

Every delivery of a file may repeat lines.  The stream remembers each line by
file and number, so a line counts once however late it comes again.  That
memory grows by one small key a line; for a long log, let Spark keep it on
disk (``spark.sql.streaming.stateStore.providerClass``, RocksDB).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlscope.functions.logtext import is_failed, log_date
from crawlscope.sources.crawl_log import parse_log_lines
from crawlscope.streaming.sinks import BATCH, read_batches, write_batch

KEYS = ["date", "downloader_id", "retrieval_stage", "logging_level"]
_FIELDS = ", ".join(f"{k} STRING" for k in KEYS) + ", lines BIGINT, failed_lines BIGINT"


def start_daily_totals(lines: DataFrame, totals_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count kept lines and failed ones by date, downloader, stage and level; each batch stores the totals it changed."""
    kept = parse_log_lines(lines).filter(F.col("reject_reason").isNull()).dropDuplicates(["file_name", "line_no"])
    totals = kept.groupBy(log_date("timestamp").alias("date"), *KEYS[1:]).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(is_failed("operation_part")).alias("failed_lines")
    )
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, totals_path, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_daily_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The latest stored totals."""
    updates = read_batches(spark, totals_path, f"{_FIELDS}, {BATCH} BIGINT")
    if updates is None:
        return spark.createDataFrame([], _FIELDS)
    latest = F.max_by(F.struct("lines", "failed_lines"), BATCH).alias("latest")
    return updates.groupBy(*KEYS).agg(latest).select(*KEYS, "latest.*")
