"""Streams over tables stored as folders of part files, restarts, and scans that only read."""

from __future__ import annotations

from crawlscope.config import table_path
from crawlscope.plans import post_reports
from crawlscope.sources.crawl_log import ingest_logs
from crawlscope.sources.watchlist import type_watchlist
from crawlscope.streaming import jobs

from landed import data_dir


def _as_folders(spark, tmp_path):
    for table in ("posts", "crawl_log"):
        rows = spark.read.parquet(table_path(data_dir("sf0.001"), table))
        rows.repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    return str(tmp_path)


def test_streams_read_folders_and_resume(spark, tmp_path):
    folder, single = _as_folders(spark, tmp_path / "tables"), data_dir("sf0.001")
    logs = ingest_logs(spark.read.parquet(table_path(single, "crawl_log"))).count()
    assert jobs.crawl_log_stream_ingest(spark, folder).count() == logs > 0
    expected = sorted(map(tuple, jobs.stream_user_counts(spark, single).collect()))
    assert sorted(map(tuple, jobs.stream_user_counts(spark, folder).collect())) == expected
    work = str(tmp_path / "work")
    first = jobs.stream_user_ids(spark, folder, work=work).count()
    assert first == jobs.stream_user_ids(spark, single).count() > 0
    more = spark.read.parquet(table_path(single, "posts"))
    more.write.mode("append").parquet(str(tmp_path / "tables" / "posts.parquet"))
    assert jobs.stream_user_ids(spark, folder, work=work).count() == 2 * first


def test_tag_with_a_quote(spark):
    posts = spark.createDataFrame([("so #it's on",), ("no",)], "text string")
    assert [r.tag for r in post_reports.hashtag_hits(posts, ["#it's"]).collect()] == ["#it's"]


def test_time_with_a_line_break_is_no_time(spark):
    raw = spark.read.parquet(table_path(data_dir("sf0.001"), "repo_watchlist")).limit(1)
    times = [raw.selectExpr(*[f"'{t}' as created_at" if c == "created_at" else c for c in raw.columns]) for t in ("2019-01-01 00:00:00\\n", "2019-01-01 00:00:00")]
    assert [type_watchlist(t).first().created_at is None for t in times] == [True, False]
