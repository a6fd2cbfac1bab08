"""Runnable jobs: each takes a session and the folder of landed tables.

A data folder holds one Parquet table per name (``crawl_log.parquet``,
``repo_watchlist.parquet``, ``posts.parquet``, ``metric_feed.parquet``).
Every job reads the whole tables it needs, parses them with native
expressions and returns the result DataFrame; jobs that store tables or run
streams write under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlscope.config import new_work_dir, table_path
from crawlscope.operators.pseudonyms import shareable
from crawlscope.plans import log_reports as R
from crawlscope.plans import metric_reports as M
from crawlscope.plans import post_reports as P
from crawlscope.plans import upkeep_reports as U
from crawlscope.schemas import LOG
from crawlscope.sources.crawl_log import ingest_logs as _ingest
from crawlscope.sources.crawl_log import read_crawl_log, read_log_table, read_quarantine, write_ingested
from crawlscope.sources.crawl_log import scan_log_text as _scan_text
from crawlscope.sources.metric_feed import read_metric_feed, read_monitor_intake
from crawlscope.sources.posts import read_posts
from crawlscope.sources.watchlist import read_watchlist


def crawl_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw crawler log of a data folder."""
    return read_crawl_log(spark, table_path(data_dir, "crawl_log"))


def crawl_logs(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The parsed crawler log of a data folder."""
    return _ingest(crawl_lines(spark, data_dir), strict)


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw watchlist of a data folder."""
    return read_watchlist(spark, table_path(data_dir, "repo_watchlist"))


# --- ingest ---------------------------------------------------------------------

def scan_log_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan_text(crawl_lines(spark, data_dir))


def _ingested(spark: SparkSession, data_dir: str, strict: bool, path: str | None) -> str:
    """Store the log table and the quarantine under ``path``, or in a fresh work folder; returns where they are."""
    path = path or new_work_dir(spark, "ingest")
    write_ingested(crawl_lines(spark, data_dir), path, strict)
    return path


def ingest_logs(spark: SparkSession, data_dir: str, strict: bool = False, path: str | None = None) -> DataFrame:
    """Write the log table and the quarantine in one pass; returns the stored log table."""
    return read_log_table(spark, _ingested(spark, data_dir, strict, path))


def ingest_logs_strict(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Like ``ingest_logs``, with the checks of the relational schema."""
    return ingest_logs(spark, data_dir, True, path)


def rejected_lines(spark: SparkSession, data_dir: str, strict: bool = False, path: str | None = None) -> DataFrame:
    """Write the log table and the quarantine in one pass; returns the stored quarantine."""
    return read_quarantine(spark, _ingested(spark, data_dir, strict, path))


def scan_watchlist_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return watchlist(spark, data_dir)


# --- log reports ----------------------------------------------------------------

def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.record_count(crawl_logs(spark, data_dir))


def warning_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.warning_count(crawl_logs(spark, data_dir))


def distinct_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distinct_repos(crawl_logs(spark, data_dir))


def approx_distinct_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_repos(crawl_logs(spark, data_dir))


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_clients(crawl_logs(spark, data_dir))


def top_failing_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_failing_clients(crawl_logs(spark, data_dir), match="contains")


def top_failing_clients_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_failing_clients(crawl_logs(spark, data_dir), match="prefix")


def busiest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.busiest_hour(crawl_logs(spark, data_dir))


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hourly_counts(crawl_logs(spark, data_dir))


def level_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.level_stage_counts(crawl_logs(spark, data_dir))


def daily_downloader_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_downloader_counts(crawl_logs(spark, data_dir))


def downloader_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.downloader_failure_rates(crawl_logs(spark, data_dir))


def request_latency_by_downloader(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.request_latency_by_downloader(crawl_logs(spark, data_dir))


def rate_limit_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rate_limit_waits(crawl_logs(spark, data_dir))


def failure_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.failure_status_codes(crawl_logs(spark, data_dir))


def cache_hit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cache_hit_share(crawl_logs(spark, data_dir))


def most_warned_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.most_warned_repo(crawl_logs(spark, data_dir))


def top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_repos(crawl_logs(spark, data_dir))


def repo_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.repo_keys(crawl_logs(spark, data_dir))


def repo_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.repo_request_counts(crawl_logs(spark, data_dir))


def top_failing_access_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_failing_access_keys(crawl_logs(spark, data_dir), match="contains")


def top_failing_access_keys_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_failing_access_keys(crawl_logs(spark, data_dir), match="prefix")


def failing_access_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.failing_access_key_counts(crawl_logs(spark, data_dir))


def failing_access_key_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.failing_access_key_trend(crawl_logs(spark, data_dir))


def client_repos_full_scan(spark: SparkSession, data_dir: str, downloader: str = "ghtorrent-22") -> DataFrame:
    return R.client_repos(crawl_logs(spark, data_dir), downloader)


def duplicate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_log_lines(crawl_lines(spark, data_dir))


def late_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.late_log_lines(crawl_lines(spark, data_dir))


def late_lines_by_file_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.late_lines_by_file_hour(crawl_lines(spark, data_dir))


def downloader_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.downloader_activity_span(crawl_logs(spark, data_dir))


# --- watchlist reports ------------------------------------------------------------

def watchlist_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.watchlist_count(watchlist(spark, data_dir))


def watchlist_duplicate_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.watchlist_duplicate_urls(watchlist(spark, data_dir))


def watchlist_overlapping_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.watchlist_overlapping_urls(watchlist(spark, data_dir))


def watchlist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.watchlist_hits(crawl_logs(spark, data_dir), watchlist(spark, data_dir))


def most_failed_watched_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.most_failed_watched_repo(crawl_logs(spark, data_dir), watchlist(spark, data_dir), "contains")


def most_failed_watched_repo_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.most_failed_watched_repo(crawl_logs(spark, data_dir), watchlist(spark, data_dir), "prefix")


def containment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.watchlist_pairs(crawl_logs(spark, data_dir), watchlist(spark, data_dir))


def watched_repo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.watched_repo_activity(crawl_logs(spark, data_dir), watchlist(spark, data_dir))


def watchlist_hits_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.watchlist_hits_by_day(crawl_logs(spark, data_dir), watchlist(spark, data_dir))


def unwatched_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unwatched_repos(crawl_logs(spark, data_dir), watchlist(spark, data_dir))


# --- posts ------------------------------------------------------------------------

def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed posts of a data folder."""
    return read_posts(spark, table_path(data_dir, "posts"))


def kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts the skew monitor counts."""
    return P.kept_posts(posts(spark, data_dir))


def track_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.track_hashtags(posts(spark, data_dir))


def drop_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.drop_reposts(posts(spark, data_dir))


def kept_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept(spark, data_dir)


def hashtag_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.hashtag_hits(kept(spark, data_dir))


def posts_per_hour_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.posts_per_hour_by_tag(kept(spark, data_dir))


def top_posting_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.top_posting_users(kept(spark, data_dir))


def user_second_moment(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.user_second_moment(kept(spark, data_dir))


def duplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_posts(posts(spark, data_dir))


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.sample_users(kept(spark, data_dir))


def surprise_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.surprise_number(kept(spark, data_dir))


def stream_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.stream_counters(kept(spark, data_dir))


def surprise_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.surprise_series(kept(spark, data_dir))


# --- monitor channel -----------------------------------------------------------------

def metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded points of the landed channel messages."""
    return M.decode_metrics(read_metric_feed(spark, table_path(data_dir, "metric_feed")))


def decode_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_points(spark, data_dir)


def metrics_json_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.metrics_json_feed(metric_points(spark, data_dir))


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.latest_metrics(metric_points(spark, data_dir))


def monitor_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each published point was behind the newest post it counts."""
    return U.monitor_lag(metric_points(spark, data_dir), read_monitor_intake(spark, table_path(data_dir, "monitor_intake")))


# --- upkeep of the crawl ---------------------------------------------------------------

def refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The URLs to ask for again: nothing but failures since their last success."""
    return U.refetch_list(crawl_logs(spark, data_dir))


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each landed log file is complete."""
    return U.landed_file_audit(crawl_lines(spark, data_dir))


def fork_family_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """API requests spent on each family of forked repositories."""
    return U.fork_family_traffic(crawl_logs(spark, data_dir), watchlist(spark, data_dir))


def shared_cache_savings(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """How many API requests a cache would save each downloader."""
    return U.shared_cache_savings(crawl_logs(spark, data_dir), hours)


def message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kinds of messages that each crawler stage writes; the log is parsed once and stored, since it is read several times."""
    return U.message_templates(ingest_logs(spark, data_dir))


def shareable_log(spark: SparkSession, data_dir: str, salt: str = "", path: str | None = None) -> DataFrame:
    """Write a copy of the log without access keys and network addresses, and read it back.

    The log is parsed once and stored, since it is read several times.
    """
    path = path or new_work_dir(spark, "shareable-log")
    shareable(ingest_logs(spark, data_dir), salt=salt).write.parquet(path)
    return spark.read.schema(LOG).parquet(path)
