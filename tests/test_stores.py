"""Round trips through the relational, document, layout and watchlist stores."""

from __future__ import annotations

import os
import uuid

from landed import data_dir

from crawlscope.plans import jobs
from crawlscope.plans import log_reports as R
from crawlscope.schemas import LOG
from crawlscope.sources import documents, layout
from crawlscope.sources.watchlist import (
    read_stored_watchlist,
    read_watchlist_csv,
    store_watchlist,
    type_watchlist,
    write_watchlist_csv,
)


def _same_bag(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_documents_round_trip_with_missing_fields(spark, tmp_path):
    logs = jobs.crawl_logs(spark, data_dir("odd"))
    path = str(tmp_path / "collection")
    documents.write_collection(logs, path)
    assert _same_bag(documents.read_collection(spark, LOG, path), logs)
    sparse = spark.createDataFrame([("INFO", None)], "logging_level string, timestamp string")
    documents.write_collection(sparse, path)
    back = documents.read_collection(spark, LOG, path).collect()
    assert len(back) == 1 and back[0]["timestamp"] is None and back[0]["operation_part"] is None


def test_layout_of_many_downloaders_has_few_folders(spark, tmp_path):
    logs = spark.range(20_000).selectExpr("'INFO' logging_level", "'t' timestamp", "concat('d', id) downloader_id", "'s' retrieval_stage", "'m' operation_part")
    path = str(tmp_path / "many")
    layout.write_layout(logs, path)
    assert len([f for f in os.listdir(path) if f.startswith(layout.BUCKET)]) == layout.BUCKETS
    assert layout.read_downloader(spark, path, "d77").count() == 1


def test_layout_prunes_to_one_downloader(spark, tmp_path):
    logs = jobs.crawl_logs(spark, data_dir("odd"))
    path = str(tmp_path / "layout")
    layout.write_layout(logs, path)
    assert _same_bag(layout.read_layout(spark, path), logs)
    one = layout.read_downloader(spark, path, "ghtorrent-22")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(downloader_bucket" in plan
    assert _same_bag(one, logs.filter("downloader_id = 'ghtorrent-22'"))
    assert R.client_repos(one).first()["n"] == R.client_repos(logs).first()["n"]


def test_layout_keeps_unusual_downloader_ids(spark, tmp_path):
    ids = ["", "a/b", "x=1", "  padded ", "é" * 80, "ghtorrent-1"]
    rows = [("INFO", "t", d, "api_client", f"m{i}") for i, d in enumerate(ids)]
    logs = spark.createDataFrame(rows, LOG)
    path = str(tmp_path / "odd-layout")
    layout.write_layout(logs, path)
    assert _same_bag(layout.read_layout(spark, path), logs)
    for d in ids:
        assert [r["downloader_id"] for r in layout.read_downloader(spark, path, d).collect()] == [d]


def test_watchlist_csv_round_trip_and_types(spark, tmp_path):
    raw = jobs.watchlist(spark, data_dir("odd"))
    path = str(tmp_path / "watchlist.csv")
    write_watchlist_csv(raw, path)
    assert _same_bag(read_watchlist_csv(spark, path), raw)
    typed_path = str(tmp_path / "typed")
    store_watchlist(type_watchlist(raw), typed_path)
    store_watchlist(type_watchlist(raw.limit(5)), typed_path)
    assert read_stored_watchlist(spark, typed_path).count() == 5


def test_typed_watchlist_values(spark):
    rows = [
        ("1", "u", "o", "n", "l", "2015-01-01 00:00:00", None, "1", "0000-00-00 00:00:00"),
        ("2", "u", "o", "n", "l", "0000-00-00 00:00:00", "7", "0", "x"),
        ("3", "u", "o", "n", "l", "2015-02-30 00:00:00", None, "yes", None),
        ("4", "u", "o", "n", "l", "2015-01-01T00:00:00", None, None, None),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in
                                                ["id", "url", "owner_id", "name", "language", "created_at",
                                                 "forked_from", "deleted", "updated_at"]))
    got = {r["id"]: r for r in type_watchlist(raw).collect()}
    assert str(got["1"]["created_at"]) == "2015-01-01 00:00:00" and got["1"]["deleted"] is True
    assert got["2"]["created_at"] is None and got["2"]["deleted"] is False
    assert got["3"]["created_at"] is None and got["3"]["deleted"] is None
    assert got["4"]["created_at"] is None
    assert got["1"]["updated_at"] == "0000-00-00 00:00:00"
