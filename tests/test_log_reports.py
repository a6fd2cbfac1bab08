"""Crawler-log and watchlist reports against their DuckDB SQL."""

from __future__ import annotations

import pytest
from landed import data_dir
from oracle import assert_same

from crawlscope.plans import jobs
from crawlscope.plans import log_sql as S

CASES = [
    (jobs.scan_log_text, S.SCAN_LOG_TEXT_SQL),
    (jobs.ingest_logs, S.INGEST_LOGS_SQL),
    (jobs.ingest_logs_strict, S.INGEST_LOGS_STRICT_SQL),
    (jobs.rejected_lines, S.REJECTED_LINES_SQL),
    (jobs.scan_watchlist_csv, S.SCAN_WATCHLIST_CSV_SQL),
    (jobs.record_count, S.RECORD_COUNT_SQL),
    (jobs.warning_count, S.WARNING_COUNT_SQL),
    (jobs.distinct_repos, S.DISTINCT_REPOS_SQL),
    (jobs.top_clients, S.TOP_CLIENTS_SQL),
    (jobs.top_failing_clients, S.TOP_FAILING_CLIENTS_SQL),
    (jobs.top_failing_clients_prefix, S.TOP_FAILING_CLIENTS_PREFIX_SQL),
    (jobs.busiest_hour, S.BUSIEST_HOUR_SQL),
    (jobs.hourly_counts, S.HOURLY_COUNTS_SQL),
    (jobs.level_stage_counts, S.LEVEL_STAGE_COUNTS_SQL),
    (jobs.daily_downloader_counts, S.DAILY_DOWNLOADER_COUNTS_SQL),
    (jobs.downloader_failure_rates, S.DOWNLOADER_FAILURE_RATES_SQL),
    (jobs.most_warned_repo, S.MOST_WARNED_REPO_SQL),
    (jobs.top_repos, S.TOP_REPOS_SQL),
    (jobs.repo_keys, S.REPO_KEYS_SQL),
    (jobs.repo_request_counts, S.REPO_REQUEST_COUNTS_SQL),
    (jobs.top_failing_access_keys, S.TOP_FAILING_ACCESS_KEYS_SQL),
    (jobs.top_failing_access_keys_prefix, S.TOP_FAILING_ACCESS_KEYS_PREFIX_SQL),
    (jobs.failing_access_key_counts, S.FAILING_ACCESS_KEY_COUNTS_SQL),
    (jobs.client_repos_full_scan, S.CLIENT_REPOS_SQL),
    (jobs.duplicate_log_lines, S.DUPLICATE_LOG_LINES_SQL),
    (jobs.late_log_lines, S.LATE_LOG_LINES_SQL),
    (jobs.watchlist_count, S.WATCHLIST_COUNT_SQL),
    (jobs.watchlist_duplicate_urls, S.WATCHLIST_DUPLICATE_URLS_SQL),
    (jobs.watchlist_overlapping_urls, S.WATCHLIST_OVERLAPPING_URLS_SQL),
    (jobs.watchlist_hits, S.WATCHLIST_HITS_SQL),
    (jobs.most_failed_watched_repo, S.MOST_FAILED_WATCHED_REPO_SQL),
    (jobs.most_failed_watched_repo_prefix, S.MOST_FAILED_WATCHED_REPO_PREFIX_SQL),
    (jobs.containment_join, S.CONTAINMENT_JOIN_SQL),
    (jobs.watched_repo_activity, S.WATCHED_REPO_ACTIVITY_SQL),
    (jobs.unwatched_repos, S.UNWATCHED_REPOS_SQL),
    (jobs.failing_access_key_trend, S.FAILING_ACCESS_KEY_TREND_SQL),
    (jobs.watchlist_hits_by_day, S.WATCHLIST_HITS_BY_DAY_SQL),
    (jobs.late_lines_by_file_hour, S.LATE_LINES_BY_FILE_HOUR_SQL),
    (jobs.downloader_activity_span, S.DOWNLOADER_ACTIVITY_SPAN_SQL),
    (jobs.rate_limit_waits, S.RATE_LIMIT_WAITS_SQL),
    (jobs.cache_hit_share, S.CACHE_HIT_SHARE_SQL),
    (jobs.failure_status_codes, S.FAILURE_STATUS_CODES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), d, sql)


def test_approx_distinct_repos_within_five_percent(spark):
    d = data_dir("sf0.01")
    exact = jobs.distinct_repos(spark, d).first()["n"]
    approx = jobs.approx_distinct_repos(spark, d).first()["n"]
    assert abs(approx - exact) <= 0.05 * exact


def test_request_latency_by_downloader(spark):
    from oracle import duck_rows

    d = data_dir("sf0.01")
    got = {r["downloader_id"]: r for r in jobs.request_latency_by_downloader(spark, d).collect()}
    _, exact = duck_rows(d, S._with(
        "SELECT downloader_id, CAST(regexp_extract(operation_part, 'Total: (\\d+) ms', 1) AS BIGINT) AS ms "
        "FROM logs WHERE retrieval_stage = 'api_client' AND regexp_matches(operation_part, 'Total: \\d+ ms')"
    ))
    times = {}
    for downloader, ms in exact:
        times.setdefault(downloader, []).append(ms)
    assert set(got) == set(times)
    for downloader, values in times.items():
        values.sort()
        row = got[downloader]
        assert row["requests"] == len(values) and row["max_ms"] == values[-1]
        assert row["mean_ms"] == pytest.approx(sum(values) / len(values))
        for q, name in [(0.5, "p50_ms"), (0.95, "p95_ms")]:
            lo = values[max(0, int(q * len(values)) - 2)]
            hi = values[min(len(values) - 1, int(q * len(values)) + 1)]
            assert lo <= row[name] <= hi, (downloader, name)
