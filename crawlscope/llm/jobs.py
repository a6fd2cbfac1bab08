"""Corpus jobs over a folder of Parquet tables: ``(spark, data_dir)`` to a result DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlscope.config import table_path
from crawlscope.llm import (
    contamination, filter_audit, language_id, line_templates, mixing, near_duplicates, personal_data, quality_model, quality_rules, repeated_passages, token_counts, toxicity,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def toxic_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = _table(spark, data_dir, "documents")
    return toxicity.severities(docs, toxicity.fit_severity(docs, _table(spark, data_dir, "labels")))


def learned_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality score of every document; a fifth of the ids is never used for learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    labels = _table(spark, data_dir, "labels").filter(~held_out)
    scores = quality_model.quality_scores(_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it is kept."""
    judged = quality_rules.judged(_table(spark, data_dir, "documents"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base = F.exists("failed_rules", lambda r: r.isin("length", "repeated_words"))
    return judged.select(
        "doc_id", *[F.col(f"quality.{c}").alias(c) for c in counts],
        base.alias("base_failed"), (F.size("failed_rules") == 0).alias("kept"), "failed_rules",
    )


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its boilerplate lines."""
    return line_templates.without_boilerplate(_table(spark, data_dir, "documents").select("doc_id", "text"))


#: Shares of the mix by length of document, language and source; what is not named weighs 1.
MIX_WEIGHTS = {"domain": {"long": 2.0, "medium": 2.0, "short": 1.0}, "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}


def with_domain(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``domain`` of the mixing tree: notes, articles and long reads are written differently."""
    size = F.char_length(F.coalesce(F.col("text"), F.lit("")))
    return docs.withColumn("domain", F.when(size < 1000, "short").when(size < 5000, "medium").otherwise("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a mix with half the tokens of the corpus, and how often each is read."""
    docs = with_domain(_table(spark, data_dir, "documents"))
    return mixing.mixed(docs, weights=MIX_WEIGHTS).select("doc_id", "domain", "lang", "source", "copies")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the item and the place."""
    return contamination.benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document; ``vocabulary`` is a file of ranked pieces, by default one in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts.token_counts(_table(spark, data_dir, "documents"), token_counts.ranked_vocabulary(path))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps when passages of 400 repeated bytes are removed."""
    found = repeated_passages.repeated_passages(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, all spans as text, and a digest of the pattern-based ones."""
    found = personal_data.personal_data(_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "secret")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts[:-1], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), counts[-1])


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove per language, in every order of applying them."""
    cells = filter_audit.failure_cells(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return filter_audit.interactions(cells)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is never used for learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    docs = _table(spark, data_dir, "documents")
    found = language_id.languages(docs, language_id.fit_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
