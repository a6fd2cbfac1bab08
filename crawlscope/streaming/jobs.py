"""Runnable streaming jobs over a folder of landed tables.

Each job streams the landed files of one table (``crawl_log*.parquet`` or
``posts*.parquet``) with an ``availableNow`` trigger, keeps its checkpoint,
state and sinks in the folder ``work``, waits for the input to drain and
returns the final result read back from its sink.  A second run with the same
``work`` resumes where the first one stopped; without it, each run starts in a
fresh folder of ``spark.checkpoint.dir``.
The ``start_*`` functions they wrap take any streaming DataFrame and can
run continuously instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlscope.config import new_work_dir
from crawlscope.plans.post_reports import DEFAULT_CAPACITY, encode_points, kept_posts, surprise_series
from crawlscope.sources.posts import read_posts, stream_posts
from crawlscope.config import table_path
from crawlscope.streaming import channel, daily_totals, live_channel, log_ingest, post_monitor
from crawlscope.streaming import recent_skew as skew
from crawlscope.streaming.sinks import run_available

DEFAULT_CHANNEL = "skew-monitor"


def _posts(spark: SparkSession, data_dir: str, max_files: int | None) -> DataFrame:
    return stream_posts(spark, data_dir, "posts*.parquet", max_files)


def crawl_log_stream_ingest(spark: SparkSession, data_dir: str, max_files: int | None = None, work: str | None = None) -> DataFrame:
    """Ingest the landed log files as a stream; returns the resulting log table."""
    work = work or new_work_dir(spark, "log-ingest")
    lines = log_ingest.stream_crawl_log(spark, data_dir, "crawl_log*.parquet", max_files)
    run_available(log_ingest.start_log_ingest(lines, f"{work}/log", f"{work}/quarantine", f"{work}/checkpoint"))
    return log_ingest.read_ingested(spark, f"{work}/log")


def stream_user_ids(spark: SparkSession, data_dir: str, max_files: int | None = None, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "user-ids")
    run_available(post_monitor.start_user_ids(_posts(spark, data_dir, max_files), f"{work}/sink", f"{work}/checkpoint"))
    return spark.read.schema("post_id BIGINT, received_at TIMESTAMP, user_id STRING").parquet(f"{work}/sink")


def stream_user_counts(spark: SparkSession, data_dir: str, max_files: int | None = None, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "user-counts")
    run_available(
        post_monitor.start_user_counts(_posts(spark, data_dir, max_files), f"{work}/updates", f"{work}/checkpoint")
    )
    return post_monitor.read_user_counts(spark, f"{work}/updates")


def stream_surprise_monitor(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_CAPACITY, max_files: int | None = None,
    work: str | None = None,
) -> DataFrame:
    work = work or new_work_dir(spark, "monitor")
    query = post_monitor.start_surprise_monitor(
        _posts(spark, data_dir, max_files), f"{work}/state", f"{work}/points", f"{work}/checkpoint", k=k
    )
    run_available(query)
    return post_monitor.read_latest_point(spark, f"{work}/points")


def ams_second_moment(spark: SparkSession, data_dir: str, max_files: int | None = None, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "ams")
    run_available(
        post_monitor.start_ams_sketch(_posts(spark, data_dir, max_files), f"{work}/sketch", f"{work}/checkpoint")
    )
    return post_monitor.read_ams_estimate(spark, f"{work}/sketch")


def approx_distinct_post_users(spark: SparkSession, data_dir: str, max_files: int | None = None, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "distinct-users")
    run_available(
        post_monitor.start_distinct_users(_posts(spark, data_dir, max_files), f"{work}/estimate", f"{work}/checkpoint")
    )
    return post_monitor.read_distinct_users(spark, f"{work}/estimate")


def publish_metrics(
    spark: SparkSession, data_dir: str, channel_name: str = DEFAULT_CHANNEL, k: int = DEFAULT_CAPACITY,
    with_count: bool = True,
) -> DataFrame:
    """Encode every surprise point and publish it to a channel; returns what was sent."""
    work = new_work_dir(spark, "channel")
    series = surprise_series(kept_posts(read_posts(spark, table_path(data_dir, "posts"))), k)
    channel.publish(encode_points(series, with_count), work, channel_name)
    return channel.read_channel(spark, work, channel_name)


def publish_metrics_two_field(spark: SparkSession, data_dir: str, channel_name: str = DEFAULT_CHANNEL) -> DataFrame:
    """The simpler variant: 'surprise|users' messages without the count."""
    return publish_metrics(spark, data_dir, channel_name, with_count=False)


def live_metrics_channel(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_CAPACITY, with_count: bool = True, max_files: int | None = None, work: str | None = None
) -> DataFrame:
    """Announce every kept post on a channel while the stream runs; returns the channel's decoded messages."""
    work = work or new_work_dir(spark, "live-channel")
    query = live_channel.start_live_channel(
        _posts(spark, data_dir, max_files), f"{work}/channel", f"{work}/totals", f"{work}/checkpoint", k, with_count
    )
    run_available(query)
    return live_channel.decoded(live_channel.read_live_channel(spark, f"{work}/channel"))


def live_crawl_totals(spark: SparkSession, data_dir: str, max_files: int | None = None, work: str | None = None) -> DataFrame:
    """Keep daily totals of the crawler log while its files land; returns the stored totals."""
    work = work or new_work_dir(spark, "daily-totals")
    lines = log_ingest.stream_crawl_log(spark, data_dir, "crawl_log*.parquet", max_files)
    run_available(daily_totals.start_daily_totals(lines, f"{work}/totals", f"{work}/checkpoint"))
    return daily_totals.read_daily_totals(spark, f"{work}/totals")


def recent_skew(spark: SparkSession, data_dir: str, max_files: int | None = None, work: str | None = None) -> DataFrame:
    """Publish the author skew of the last hour every five minutes; returns the last point of every window."""
    work = work or new_work_dir(spark, "recent-skew")
    run_available(skew.start_recent_skew(_posts(spark, data_dir, max_files), f"{work}/counts", f"{work}/points", f"{work}/checkpoint"))
    return skew.read_recent_skew(spark, f"{work}/points")
