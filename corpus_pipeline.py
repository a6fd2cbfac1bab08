"""The corpus pipeline: from raw documents to a training mix, one stage after another.

Each stage takes (spark, docs, data_dir) and returns what it keeps.  ``run``
stores every stage's result and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlscope.config import table_path
from crawlscope.llm import contamination, jobs, line_templates, mixing, near_duplicates, quality_rules
from crawlscope.llm.storage import stored


def _keyed(docs: DataFrame) -> DataFrame:
    """Each whole ``row`` with its ``text`` and a ``row_key`` of id and text: ids may repeat or be missing.  Missing ids come last in order."""
    number = F.coalesce("doc_id", F.lit(0)).alias("number")
    key = F.struct(F.col("doc_id").isNull().alias("missing"), number, F.xxhash64("text").alias("digest"))
    return docs.select(F.struct(*docs.columns).alias("row"), "text", key.alias("row_key"))


def quality_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break a quality rule; null and empty texts break the one on length, equal rows fare alike."""
    return quality_rules.kept_documents(docs)


def line_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut boilerplate lines out of the texts; every row stays, null texts as they are or empty."""
    cut = line_templates.without_boilerplate(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def near_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Rows without an id come last in that order.  Of rows with equal id and
    text, one stays.
    """
    keyed = _keyed(docs)
    copies = near_duplicates.near_duplicates(keyed, "row_key").filter("row_key != component_id").select("row_key").distinct()
    return keyed.dropDuplicates(["row_key"]).join(copies, "row_key", "left_anti").select("row.*")


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark; null and empty texts hold none, equal rows fare alike."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    keyed = _keyed(docs)
    leaks = contamination.benchmark_passages(keyed, benchmark, "row_key").select("row_key").distinct()
    return keyed.join(leaks, "row_key", "left_anti").select("row.*")


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose the training mix; ``copies`` says how often each document is read."""
    return mixing.mixed(jobs.with_domain(docs), weights=jobs.MIX_WEIGHTS)


STAGES = [
    ("quality rules", quality_filter),
    ("line dedup", line_deduplication),
    ("near-duplicate join", near_deduplication),
    ("benchmark decontamination", decontamination),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
