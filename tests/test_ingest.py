"""Line grammar, quarantine law, repository key and text-file reading."""

from __future__ import annotations

import os

import pytest
from landed import data_dir

from crawlscope.functions.logtext import access_key, hour_of_day, repo_key
from crawlscope.plans import jobs
from crawlscope.sources.crawl_log import ingest_logs, read_log_files, read_log_table, read_quarantine, rejected_lines, write_ingested

TS = "2017-03-23T10:00:00+00:00"

# (line, kept by default, kept in strict mode); all lines are made up for the test.
GRAMMAR = [
    (f"INFO, {TS}, ghtorrent-1 -- api_client.rb: a, b -- c", True, True),
    (f"INFO, {TS}, ghtorrent-1 -- api_client.rb: ", True, True),
    ("", False, False),
    (f"INFO, {TS}, ghtorrent-1 -- api_client.rb: at x.rb: 3", False, False),
    (f"INFO, {TS}, x, ghtorrent-1 -- api_client.rb: a", False, False),
    (f"INFO, {TS}, ghtorrent-1 api_client.rb: a", False, False),
    (f"info, {TS}, ghtorrent-1 -- api_client.rb: a", False, False),
    (f"INFO, {TS}, ghtorrent-1 -- other.rb: a", True, False),
    (f"INFO, {TS}, ghtorrent-123456 -- api_client.rb: a", True, False),
    ("INFO, yesterday, ghtorrent-1 -- api_client.rb: a", True, True),
    (f"WARN, {TS}, ghtorrent-1 -- -- api_client.rb: a", True, False),
    (f"WARN, {TS}, g -- x -- api_client.rb: a", False, False),
    (f"TRACE, {TS}, ghtorrent-1 -- api_client.rb: a", False, False),
    (f"ERROR, {TS}, ghtorrent-1 -- api_client.rb: trailing\r", True, True),
    (f"DEBUG, {TS}, ghtorrent-1       -- api_client.rb: padded id", True, True),
]


def _lines(spark, values):
    rows = [(v, "crawl/2019-02-01/00/batch-1.log", i + 1) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value string, file_name string, line_no bigint")


@pytest.mark.parametrize("strict", [False, True])
def test_grammar_cases(spark, strict):
    lines = _lines(spark, [g[0] for g in GRAMMAR])
    kept = {r["operation_part"] for r in ingest_logs(lines, strict).collect()}
    rejected = {r["value"] for r in rejected_lines(lines, strict).collect()}
    for value, default_keep, strict_keep in GRAMMAR:
        expect = strict_keep if strict else default_keep
        assert (value in rejected) != expect, value
    assert len(kept) > 0


def test_fields_are_not_trimmed(spark):
    line = f"ERROR, {TS}, ghtorrent-1 -- api_client.rb: trailing\r"
    row = ingest_logs(_lines(spark, [line])).first()
    assert row.asDict() == {
        "logging_level": "ERROR", "timestamp": TS, "downloader_id": "ghtorrent-1",
        "retrieval_stage": "api_client", "operation_part": "trailing\r",
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kept_plus_rejected_is_input(spark, folder):
    lines = jobs.crawl_lines(spark, data_dir(folder))
    total = lines.count()
    assert ingest_logs(lines).count() + rejected_lines(lines).count() == total
    strict = ingest_logs(lines, strict=True)
    assert strict.exceptAll(ingest_logs(lines)).count() == 0


def test_every_rejection_has_a_reason(spark):
    rej = rejected_lines(jobs.crawl_lines(spark, data_dir("odd")), strict=True)
    assert rej.filter("reason IS NULL").count() == 0


REPO_KEYS = [
    ("URL: https://h/repos/o/r/commits?p=1", "https://h/repos/o/r"),
    ("URL: https://h/repos/o/r?p=1", "https://h/repos/o/r"),
    ("URL: https://h/repos/o/repo", "https://h/repos/o/rep"),
    ("URL: https://h/repos/o/r, Status: 404", "https://h/repos/o/r, Status: 40"),
    ("a/b https://h/repos/o/r/x", "https://h/repos/o"),
    ("URL: https://h/repos/o/r?sha=a/b", "https://h/repos/o/r?sha=a"),
    ("why? https://h/repos/o/r", ""),
    ("repos/o/r", ""),
    ("", ""),
    (None, None),
]


def test_repo_key_cases(spark):
    df = spark.createDataFrame([(m,) for m, _ in REPO_KEYS], "m string")
    got = [r["k"] for r in df.select(repo_key("m").alias("k")).collect()]
    assert got == [k for _, k in REPO_KEYS]


def test_hour_and_access_key_without_markers(spark):
    df = spark.createDataFrame(
        # Made-up messages; the hex strings are not real credentials.
        [("2019-02-03T14:05:09+00:00", "Failed request. URL: x, Access: 0123456789abcdef, IP: 1"),
         ("2019-02-03 14:05:09", "Failed request. URL: https://h/x")],
        "ts string, m string",
    )
    rows = df.select(hour_of_day("ts").alias("h"), access_key("m").alias("k")).collect()
    assert rows[0]["h"] == "14" and rows[0]["k"] == "0123456789a"
    assert rows[1]["h"] == "20" and rows[1]["k"] == "request. UR"


def test_text_files_round_trip(spark, tmp_path):
    values = ["INFO, a, b -- c.rb: x\r", "", "  leading", "Unicode é ünï", "trailing  "]
    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "batch-1.log").write_bytes(("\n".join(values) + "\n").encode("utf-8"))
    df = read_log_files(spark, str(folder))
    assert sorted(r["value"] for r in df.collect()) == sorted(values)
    assert all(os.path.basename(r["file_name"]) == "batch-1.log" for r in df.collect())


@pytest.mark.parametrize("strict", [False, True])
def test_write_ingested_stores_both_tables(spark, tmp_path, strict):
    lines = jobs.crawl_lines(spark, data_dir("odd"))
    path = str(tmp_path / "ingested")
    write_ingested(lines, path, strict)
    for stored, expected in (
        (read_log_table(spark, path), ingest_logs(lines, strict)), (read_quarantine(spark, path), rejected_lines(lines, strict)),
    ):
        assert stored.columns == expected.columns
        assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_write_ingested_without_bad_lines(spark, tmp_path):
    lines = spark.createDataFrame([("INFO, t, d -- s.rb: x", "f", 1)], "value string, file_name string, line_no long")
    for name, some in (("good", lines), ("none", lines.limit(0))):
        write_ingested(some, str(tmp_path / name))
        assert read_log_table(spark, str(tmp_path / name)).count() == some.count()
        assert read_quarantine(spark, str(tmp_path / name)).count() == 0
