"""Plan shape: batch reports stay in the JVM and scans read only what they need."""

from __future__ import annotations

import pytest
from landed import data_dir

from crawlscope.plans import jobs

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]

BATCH_REPORTS = [
    jobs.record_count, jobs.top_clients, jobs.top_failing_access_keys, jobs.distinct_repos,
    jobs.busiest_hour, jobs.repo_request_counts, jobs.late_log_lines, jobs.watchlist_hits,
    jobs.most_failed_watched_repo, jobs.containment_join, jobs.unwatched_repos,
    jobs.surprise_number, jobs.hashtag_hits, jobs.latest_metrics, jobs.metrics_json_feed,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_REPORTS, ids=[j.__name__ for j in BATCH_REPORTS])
def test_no_python_in_batch_reports(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_log_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.top_clients(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<value:string,file_name:string,line_no:bigint>" in plan or \
        "ReadSchema: struct<value:string>" in plan
    plan = _plan(jobs.watchlist_count(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<>" in plan


def test_watchlist_join_broadcasts_small_url_side(spark):
    plan = _plan(jobs.watchlist_hits(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
