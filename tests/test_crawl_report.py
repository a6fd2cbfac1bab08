"""The joint report gives what the single reports give, from every kind of store."""

from __future__ import annotations

import uuid

import pytest
from landed import data_dir
from crawlscope.plans.crawl_report import _answers, crawl_report
from crawlscope.schemas import LOG, WATCHLIST_TYPED


def test_report_of_nothing(spark):
    found = crawl_report(spark.createDataFrame([], LOG), spark.createDataFrame([], WATCHLIST_TYPED)).collect()
    assert len(found) == 7 and all(r.n == 0 and r.item is None for r in found)


def test_report_scans_the_log_once_for_all_counts_and_rankings(spark, tmp_path):
    rows = [("WARN", "2019-02-01T00:00:02", "d-1", "api_client", "Failed request. URL: https://api.example.test/repos/a/b, Access: k1")]
    spark.createDataFrame(rows, LOG).write.parquet(str(tmp_path / "log"))
    found = crawl_report(spark.read.parquet(str(tmp_path / "log")), spark.createDataFrame([], WATCHLIST_TYPED))
    # What is left is the lookup of one downloader.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [logging_level") == 1


def test_answers_are_found_with_generated_code(spark):
    plan = _answers(spark.createDataFrame([], LOG), "d-1")._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate explode" in plan and "lambda" not in plan
