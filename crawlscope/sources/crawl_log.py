"""Crawler log source: landed lines to the validated five-column log table.

A line is ``<level>, <timestamp>, <downloader> -- <stage>.rb: <message>``.
It is kept only when '.rb: ' occurs exactly once, the text before it has
exactly two ', ' separators and its last piece exactly one ' -- ', and the
level is one of DEBUG, INFO, WARN, ERROR (case-sensitive).  Nothing is
trimmed or converted.  The strict mode adds the relational schema's checks:
a known stage and width limits on the timestamp and downloader id.

Parsing is a handful of native string expressions, so a scan of the raw
table, the parse and every report's filters fuse into one codegen stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crawlscope.functions.logtext import (
    DOWNLOADER_WIDTH,
    FIELD_SEP,
    LOG_LEVELS,
    LOG_STAGES,
    STAGE_MARK,
    STAGE_SEP,
    TIMESTAMP_WIDTH,
)
from crawlscope.schemas import CRAWL_LOG, LOG, LOG_COLUMNS, REJECTED

LOG_PART = "log"
QUARANTINE_PART = "quarantine"


def read_crawl_log(spark: SparkSession, path: str) -> DataFrame:
    """Landed log lines stored as Parquet (value, file_name, line_no)."""
    return spark.read.schema(CRAWL_LOG).parquet(path)


def scan_log_text(lines: DataFrame) -> DataFrame:
    """One row per landed line, byte for byte, repeats kept."""
    return lines.select("value")


def read_log_files(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Read landed plain-text log files, one row per line.

    Only ``line_sep`` ends a line, so carriage returns stay in the text.
    The source file of each line is kept as ``file_name``.
    """
    return (
        spark.read.option("lineSep", line_sep)
        .text(path)
        .select("value", F.col("_metadata.file_path").alias("file_name"))
    )


def _find(token: str, text: Column, after: Column) -> Column:
    """1-based position of ``token`` in ``text`` at or after ``after`` (0 if absent)."""
    return F.call_function("locate", F.lit(token), text, after)


def parse_log_lines(lines: DataFrame, strict: bool = False, value_col: str = "value") -> DataFrame:
    """Add the five log columns and ``reject_reason`` (null when the line is kept).

    Separators are located with ``instr``/``locate`` on the UTF-8 text (no
    regular expressions, no conversion to JVM strings), searching on from
    the end of the previous match exactly like a left-to-right split.  The
    positions are lateral column aliases of one projection, which the
    analyzer turns into a chain where each is computed once per row.
    """
    cols = lines.columns
    value = F.col(value_col)
    c = F.col
    mark, field, stage = len(STAGE_MARK), len(FIELD_SEP), len(STAGE_SEP)
    steps = [
        F.instr(value, STAGE_MARK).alias("_m1"),
        F.when(c("_m1") > 0, _find(STAGE_MARK, value, c("_m1") + mark)).alias("_m2"),
        value.substr(F.lit(1), c("_m1") - 1).alias("_head"),
        value.substr(c("_m1") + mark, F.length(value) + 1).alias("_op"),
        F.instr(c("_head"), FIELD_SEP).alias("_c1"),
        _find(FIELD_SEP, c("_head"), c("_c1") + field).alias("_c2"),
        _find(FIELD_SEP, c("_head"), c("_c2") + field).alias("_c3"),
        c("_head").substr(F.lit(1), c("_c1") - 1).alias("_level"),
        c("_head").substr(c("_c1") + field, c("_c2") - c("_c1") - field).alias("_ts"),
        c("_head").substr(c("_c2") + field, F.length(c("_head")) + 1).alias("_rest"),
        F.instr(c("_rest"), STAGE_SEP).alias("_d1"),
        _find(STAGE_SEP, c("_rest"), c("_d1") + stage).alias("_d2"),
        c("_rest").substr(F.lit(1), c("_d1") - 1).alias("_downloader"),
        c("_rest").substr(c("_d1") + stage, F.length(c("_rest")) + 1).alias("_stage"),
    ]
    reason = (
        F.when(value.isNull(), "null line")
        .when(c("_m1") == 0, "missing '.rb: ' marker")
        .when(c("_m2") > 0, "repeated '.rb: ' marker")
        .when((c("_c1") == 0) | (c("_c2") == 0) | (c("_c3") > 0), "wrong ', ' field count")
        .when((c("_d1") == 0) | (c("_d2") > 0), "missing or repeated ' -- ' separator")
        .when(~c("_level").isin(LOG_LEVELS), "unknown level")
    )
    if strict:
        reason = (
            reason.when(~c("_stage").isin(LOG_STAGES), "unknown stage")
            .when(F.length(F.rtrim(c("_ts"), F.lit(" "))) > TIMESTAMP_WIDTH, "timestamp too long")
            .when(F.length(F.rtrim(c("_downloader"), F.lit(" "))) > DOWNLOADER_WIDTH, "downloader id too long")
        )
    record = F.struct(
        c("_level").alias("logging_level"), c("_ts").alias("timestamp"), c("_downloader").alias("downloader_id"),
        c("_stage").alias("retrieval_stage"), c("_op").alias("operation_part"), reason.alias("reject_reason"),
    )
    parsed = lines.select(*cols, *steps, record.alias("_record"))
    # A generator ends the chain: filters on the parsed fields stay above it
    # instead of being inlined (and re-evaluated) down to the scan.
    return parsed.select(*cols, F.inline(F.array("_record")))


def ingest_logs(lines: DataFrame, strict: bool = False) -> DataFrame:
    """The log table: one row per kept line, repeats kept, five text columns."""
    return parse_log_lines(lines, strict).filter(F.col("reject_reason").isNull()).select(*LOG_COLUMNS)


def rejected_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Every refused line with its file, position and the first failed check."""
    return (
        parse_log_lines(lines, strict)
        .filter(F.col("reject_reason").isNotNull())
        .select("file_name", "line_no", "value", F.col("reject_reason").alias("reason"))
    )


def write_ingested(lines: DataFrame, path: str, strict: bool = False) -> None:
    """Parse each line once and store it under ``path``: in the log table or, with its reason, in the quarantine."""
    parsed = parse_log_lines(lines, strict)
    kept = F.col("reject_reason").isNull()
    refused = ["file_name", "line_no", "value"]
    routed = parsed.select(
        *[F.when(kept, F.col(c)).alias(c) for c in LOG_COLUMNS], *[F.when(~kept, F.col(c)).alias(c) for c in refused],
        F.col("reject_reason").alias("reason"), F.when(kept, LOG_PART).otherwise(QUARANTINE_PART).alias("part"),
    )
    routed.write.partitionBy("part").parquet(path)


def _read_part(spark: SparkSession, path: str, part: str, columns: StructType) -> DataFrame:
    schema = StructType([*columns, StructField("part", StringType())])
    return spark.read.schema(schema).parquet(path).filter(F.col("part") == part).drop("part")


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """The log table that ``write_ingested`` stored under ``path``."""
    return _read_part(spark, path, LOG_PART, LOG)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The refused lines that ``write_ingested`` stored under ``path``, with their reasons."""
    return _read_part(spark, path, QUARANTINE_PART, REJECTED)
