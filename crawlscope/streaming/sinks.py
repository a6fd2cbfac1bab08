"""Idempotent micro-batch sinks and stream runners.

``foreachBatch`` may run a batch again after a failure.  Every write here is
keyed by the batch id and replaces only that batch's partition, so a replay
overwrites instead of appending twice; together with the query checkpoint
(source offsets and operator state) this gives exactly-once results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the ``batch_id`` partition of the table at ``path`` with ``df``."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema_ddl: str | None = None) -> DataFrame | None:
    """All committed batches of a batch-keyed table, or None before the first one."""
    try:
        reader = spark.read
        if schema_ddl:
            reader = reader.schema(schema_ddl)
        return reader.parquet(path)
    except AnalysisException:
        return None


def read_batch(spark: SparkSession, path: str, batch_id: int, schema_ddl: str) -> DataFrame | None:
    """One committed batch of a batch-keyed table, read from its own folder (no listing of others)."""
    try:
        return spark.read.schema(schema_ddl).parquet(f"{path}/{BATCH}={batch_id}")
    except AnalysisException:
        return None


def run_available(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input, then surface any failure."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError("stream did not finish in time")
    err = query.exception()
    if err is not None:
        raise err
