"""Daily totals and hourly skew of streams: brute force, any batching, repeated delivery and a restart."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from landed import data_dir
from test_streaming import _land, _split_table

from crawlscope.plans import jobs
from crawlscope.schemas import CRAWL_LOG, POSTS
from crawlscope.sources.crawl_log import parse_log_lines
from crawlscope.streaming import jobs as stream_jobs


def run_with_a_repeat(spark, tmp_path, table, schema, job):
    """Run ``job`` on a part of the table's files, then on all, of which two are delivered again."""
    files = _split_table(spark, f"{data_dir('odd')}/{table}.parquet", str(tmp_path / "split"), table, 4, schema)
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _land(files[:2], landing)
    job(spark, landing, max_files=1, work=work)
    _land(files[2:] + [(path, f"{table}-again-{name}") for path, name in files[1:3]], landing)
    return job(spark, landing, max_files=2, work=work)


def total_lines(spark):
    """Lines and failed lines per key, each line counted once."""
    kept = parse_log_lines(jobs.crawl_lines(spark, data_dir("odd"))).filter("reject_reason is null").collect()
    lines, failed = Counter(), Counter()
    for r in {(r.file_name, r.line_no): r for r in kept}.values():
        key = (r.timestamp[:10], r.downloader_id, r.retrieval_stage, r.logging_level)
        lines[key] += 1
        failed[key] += "Failed" in r.operation_part
    return Counter((*key, n, failed[key]) for key, n in lines.items())


def hourly_skew(spark):
    """Posts, authors, second moment and surprise number of each window, from every kept post."""
    windows = defaultdict(lambda: defaultdict(set))
    five = dt.timedelta(minutes=5)
    for r in jobs.kept(spark, data_dir("odd")).collect():
        end = dt.datetime.min + (r.received_at - dt.datetime.min) // five * five
        for k in range(1, 13):
            windows[end + k * five][r.user_id].add(r.post_id)
    points = Counter()
    for end, users in windows.items():
        counts = [len(ids) for ids in users.values()]
        posts, n = sum(counts), len(counts)
        points[(end, posts, n, sum(c * c for c in counts), float(posts) * (2.0 * posts - n) / n)] = 1
    return points


@pytest.mark.parametrize("table, schema, job, expected", [
    ("crawl_log", CRAWL_LOG, stream_jobs.live_crawl_totals, total_lines),
    ("posts", POSTS, stream_jobs.recent_skew, hourly_skew),
])
def test_streamed_totals(spark, tmp_path, table, schema, job, expected):
    want = expected(spark)
    assert want and Counter(map(tuple, job(spark, data_dir("odd")).collect())) == want
    assert Counter(map(tuple, run_with_a_repeat(spark, tmp_path, table, schema, job).collect())) == want
