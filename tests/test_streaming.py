"""Streams equal their batch forms for any batching, also across a restart."""

from __future__ import annotations

import os
import shutil
from datetime import datetime

import pytest
from landed import data_dir
from pyspark.sql import functions as F

from crawlscope.plans import jobs
from crawlscope.plans import post_reports as P
from crawlscope.plans.metric_reports import decode_metrics
from crawlscope.schemas import CRAWL_LOG, METRIC_FEED, POSTS
from crawlscope.sources.crawl_log import rejected_lines
from crawlscope.sources.metric_feed import read_metric_feed, stream_metric_feed
from crawlscope.sources.posts import stream_posts
from crawlscope.streaming import live_channel, log_ingest, post_monitor
from crawlscope.streaming.metric_decode import read_decoded, start_metric_decode
from crawlscope.streaming.sinks import run_available


def _same_bag(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split_table(spark, src, dest, name, parts, schema):
    """Write ``src`` as ``parts`` files into a staging folder and return their paths in order."""
    staging = f"{dest}-staging"
    spark.read.schema(schema).parquet(src).repartition(parts).write.parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    return [(os.path.join(staging, f), f"{name}-{i:03d}.parquet") for i, f in enumerate(files)]


def _land(files, folder):
    os.makedirs(folder, exist_ok=True)
    for path, name in files:
        shutil.copy(path, os.path.join(folder, name))


def test_log_ingest_survives_restart(spark, tmp_path):
    files = _split_table(spark, f"{data_dir('odd')}/crawl_log.parquet", str(tmp_path / "split"), "crawl_log", 6,
                         CRAWL_LOG)
    landing = str(tmp_path / "landing")
    out, quarantine, ckpt = str(tmp_path / "log"), str(tmp_path / "quarantine"), str(tmp_path / "ckpt")
    _land(files[:2], landing)
    lines = log_ingest.stream_crawl_log(spark, landing, "crawl_log*.parquet", max_files_per_trigger=1)
    run_available(log_ingest.start_log_ingest(lines, out, quarantine, ckpt))
    _land(files[2:], landing)
    lines = log_ingest.stream_crawl_log(spark, landing, "crawl_log*.parquet", max_files_per_trigger=2)
    run_available(log_ingest.start_log_ingest(lines, out, quarantine, ckpt))
    batch_lines = jobs.crawl_lines(spark, data_dir("odd"))
    assert _same_bag(log_ingest.read_ingested(spark, out), jobs.crawl_logs(spark, data_dir("odd")))
    assert _same_bag(log_ingest.read_quarantine(spark, quarantine), rejected_lines(batch_lines))


@pytest.fixture(scope="module")
def post_files(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("posts")
    return _split_table(spark, f"{data_dir('sf0.01')}/posts.parquet", str(root / "split"), "posts", 5, POSTS)


def _run_in_two_parts(spark, post_files, tmp_path, start):
    landing = str(tmp_path / "landing")
    _land(post_files[:2], landing)
    run_available(start(stream_posts(spark, landing, "posts*.parquet", 1)))
    _land(post_files[2:], landing)
    run_available(start(stream_posts(spark, landing, "posts*.parquet", 2)))


def test_user_counts_stream(spark, post_files, tmp_path):
    upd, ckpt = str(tmp_path / "updates"), str(tmp_path / "ckpt")
    _run_in_two_parts(spark, post_files, tmp_path, lambda s: post_monitor.start_user_counts(s, upd, ckpt))
    kept = jobs.kept(spark, data_dir("sf0.01"))
    assert _same_bag(post_monitor.read_user_counts(spark, upd), P.user_counts(kept))


@pytest.mark.parametrize("k", [7, 10_000])
def test_surprise_monitor_stream(spark, post_files, tmp_path, k):
    state, points, ckpt = str(tmp_path / "state"), str(tmp_path / "points"), str(tmp_path / "ckpt")
    _run_in_two_parts(
        spark, post_files, tmp_path, lambda s: post_monitor.start_surprise_monitor(s, state, points, ckpt, k=k)
    )
    got = post_monitor.read_latest_point(spark, points).first()
    want = P.surprise_number(jobs.kept(spark, data_dir("sf0.01")), k).first()
    assert got["stream_count"] == want["stream_count"]
    assert got["num_unique_users"] == want["num_unique_users"]
    assert got["surprise_number"] == pytest.approx(want["surprise_number"])
    published = post_monitor.read_points(spark, points).orderBy("batch_id").collect()
    assert len(published) >= 2
    surprise, users, count = published[-1]["message"].split("|")
    assert (float(surprise), int(users), int(count)) == pytest.approx(
        (want["surprise_number"], want["num_unique_users"], want["stream_count"])
    )


def test_sketches_stream(spark, post_files, tmp_path):
    sketch, est = str(tmp_path / "sketch"), str(tmp_path / "est")
    _run_in_two_parts(
        spark, post_files, tmp_path,
        lambda s: post_monitor.start_ams_sketch(s, sketch, str(tmp_path / "ckpt1")),
    )
    exact = P.user_second_moment(jobs.kept(spark, data_dir("sf0.01"))).first()
    got = post_monitor.read_ams_estimate(spark, sketch).first()
    assert got["stream_count"] == exact["stream_count"]
    assert abs(got["estimate"] - exact["second_moment"]) <= 0.1 * exact["second_moment"]
    batch = post_monitor.ams_estimate(post_monitor.ams_sketch(jobs.kept(spark, data_dir("sf0.01")))).first()
    assert batch["estimate"] == got["estimate"]
    landing = str(tmp_path / "landing")
    run_available(post_monitor.start_distinct_users(stream_posts(spark, landing, "posts*.parquet"), est,
                                                    str(tmp_path / "ckpt2")))
    d = post_monitor.read_distinct_users(spark, est).first()["distinct_users"]
    assert abs(d - exact["distinct_users"]) <= 0.05 * exact["distinct_users"]


def test_metric_decode_stream_equals_batch(spark, tmp_path):
    src = f"{data_dir('odd')}/metric_feed.parquet"
    files = _split_table(spark, src, str(tmp_path / "split"), "metric_feed", 4, METRIC_FEED)
    landing, sink, ckpt = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _land(files[:1], landing)
    run_available(start_metric_decode(stream_metric_feed(spark, landing, "metric_feed*.parquet", 1), sink, ckpt))
    _land(files[1:], landing)
    run_available(start_metric_decode(stream_metric_feed(spark, landing, "metric_feed*.parquet", 1), sink, ckpt))
    assert _same_bag(read_decoded(spark, sink), decode_metrics(read_metric_feed(spark, src)))


@pytest.mark.parametrize("k", [10_000, 5])
def test_live_channel_numbers_every_post_once(spark, post_files, tmp_path, k):
    paths = [str(tmp_path / name) for name in ("channel", "totals", "checkpoint")]
    _run_in_two_parts(spark, post_files, tmp_path, lambda posts: live_channel.start_live_channel(posts, *paths, k=k))
    rows = live_channel.decoded(live_channel.read_live_channel(spark, paths[0])).orderBy("stream_count").collect()
    kept = jobs.kept_posts(spark, data_dir("sf0.01"))
    authors = kept.select("user_id").distinct().count()
    assert [r.stream_count for r in rows] == list(range(1, kept.count() + 1))
    users = [r.num_unique_users for r in rows]
    assert users[0] == 1 and users[-1] == min(authors, k)
    assert all(b - a in (0, 1) for a, b in zip(users, users[1:]))
    for r in rows:
        if r.num_unique_users < k:
            assert r.surprise_number == r.stream_count * (2 * r.stream_count - r.num_unique_users) / r.num_unique_users


def test_live_channel_batch_that_runs_again(spark, tmp_path):
    """The second run of a batch replaces its messages; copies of a post count, their author once."""
    paths = [str(tmp_path / name) for name in ("channel", "totals")]
    first = spark.sql("select 'u' user_id, timestamp'2020-01-01' received_at, 1L post_id, false known union all select 'u', timestamp'2020-01-01', 1L, false")
    second = spark.sql("select 'u' user_id, timestamp'2020-01-02' received_at, 2L post_id, true known union all select 'w', timestamp'2020-01-01', 3L, false")
    for batch, number in ((first, 0), (second, 1), (second, 1)):
        live_channel._announce(batch, number, *paths, 10, False)
    sent = {r.stream_count: r.message for r in live_channel.read_live_channel(spark, paths[0]).collect()}
    assert sent == {1: "1.0|1", 2: "6.0|1", 3: "6.0|2", 4: "12.0|2"}


def test_live_channel_reads_posts_once_without_python(spark, post_files, tmp_path, capsys):
    """Whether an author is known is kept by Spark's own state, from the scan and shuffle that bring the posts."""
    paths = [str(tmp_path / name) for name in ("channel", "totals", "checkpoint")]
    _land(post_files[:1], str(tmp_path / "landing"))
    query = live_channel.start_live_channel(stream_posts(spark, str(tmp_path / "landing")), *paths)
    run_available(query)
    capsys.readouterr()
    query.explain()
    plan = capsys.readouterr().out
    assert "Pandas" not in plan and plan.count("FileScan") == 1


def test_live_channel_with_missing_times_and_copies(spark, tmp_path):
    """Made-up posts: one without time and id, copies of one post, and no author; authors stay known in the next batch."""
    paths = [str(tmp_path / name) for name in ("channel", "totals", "checkpoint")]
    landing, text = str(tmp_path / "landing"), "new figures #covid19"
    day = datetime(2020, 3, 1)
    deliveries = [
        [(None, None, "u"), (1, day, "v"), (1, day, "v"), (2, day, None), (3, day, "")],
        [(4, None, "v"), (None, day, "w"), (5, day, "u")],
    ]
    for rows in deliveries:
        posts = spark.createDataFrame([(*row, text) for row in rows], "post_id LONG, received_at TIMESTAMP, author STRING, text STRING")
        posts = posts.select("post_id", "received_at", "text", F.struct(F.col("author").alias("id_str")).alias("user"))
        posts.coalesce(1).write.mode("append").parquet(landing)
        run_available(live_channel.start_live_channel(stream_posts(spark, landing), *paths, with_count=False))
    sent = {r.stream_count: r.message for r in live_channel.read_live_channel(spark, paths[0]).collect()}
    assert sent == {1: "1.0|1", 2: "2.0|2", 3: "6.0|2", 4: "12.0|2", 5: "11.666666666666666|3", 6: "18.0|3"}


def test_monitor_state_stays_bounded(spark, tmp_path):
    state, points = str(tmp_path / "state"), str(tmp_path / "points")
    for number in range(7):
        batch = spark.range(5).selectExpr(f"concat('u', id * {number}) user_id")
        for _ in range(1 + number % 2):  # every other batch runs twice
            post_monitor.monitor_step(batch, number, state, points, 4, 42)
    assert len([f for f in os.listdir(state) if f.startswith("batch_id")]) == 2
    last = post_monitor.read_latest_point(spark, points).first()
    assert (last.num_unique_users, last.stream_count) == (4, 35)
