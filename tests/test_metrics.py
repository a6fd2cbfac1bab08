"""Decoding monitor messages, the JSON feed and the latest-points window."""

from __future__ import annotations

import datetime as dt
import json
import math

from crawlscope.plans import metric_reports as M

T0 = dt.datetime(2020, 3, 10, 0, 14, 10)
FEED_DDL = "received_at timestamp, channel string, kind string, data string"

# (data, expected decode or None when dropped); messages are made up for the test.
CASES = [
    ("1.0|1|1", (1.0, 1, 1)),
    ("18.0|3", (18.0, 3, None)),
    ("1.3233333333333334e+07|12|99", (13233333.333333334, 12, 99)),
    (" -2.5E-3 | +4 | 7 ", (-0.0025, 4, 7)),
    ("nan|2|3", ("nan", 2, 3)),
    ("-Infinity|2|3", (-math.inf, 2, 3)),
    ("INF|2", (math.inf, 2, None)),
    (".5|1|1", (0.5, 1, 1)),
    ("", None),
    ("nan", None),
    ("1|2|3|4", None),
    ("1|x|3", None),
    ("1|2.0|3", None),
    ("1d|2|3", None),
    ("0x1p3|2|3", None),
    ("1|99999999999999999999|3", None),
    ("error: channel closed", None),
]


def _feed(spark, rows):
    return spark.createDataFrame(rows, FEED_DDL)


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def test_decode_cases(spark):
    rows = [(T0 + dt.timedelta(seconds=i), "skew-monitor-0", "message", d) for i, (d, _) in enumerate(CASES)]
    rows += [(T0, "skew-monitor-0", "subscribe", "1"), (T0, "skew-monitor-0", "unsubscribe", "0")]
    got = {
        r["received_at"]: (_norm(r["surprise_number"]), r["num_unique_users"], r["stream_count"])
        for r in M.decode_metrics(_feed(spark, rows)).collect()
    }
    for i, (_, want) in enumerate(CASES):
        key = T0 + dt.timedelta(seconds=i)
        if want is None:
            assert key not in got, CASES[i]
        else:
            assert got[key][1:] == want[1:], CASES[i]
            assert got[key][0] == want[0] or abs(got[key][0] - want[0]) < 1e-9, CASES[i]


def test_json_feed_keys_and_nulls(spark):
    rows = [(T0, "c", "message", "nan|2|3"), (T0, "c", "message", "18.0|3")]
    feed = M.metrics_json_feed(M.decode_metrics(_feed(spark, rows)))
    records = [json.loads(r["json"]) for r in feed.collect()]
    for rec in records:
        assert set(rec) == {"time", "surprise_number", "num_unique_users", "stream_count"}
        assert rec["time"] == "2020-03-10 00:14:10"
    by_users = {rec["num_unique_users"]: rec for rec in records}
    assert by_users[2]["surprise_number"] is None and by_users[2]["stream_count"] == 3
    assert by_users[3]["surprise_number"] == 18.0 and by_users[3]["stream_count"] is None


def test_latest_points_per_channel(spark):
    rows = [(T0 + dt.timedelta(seconds=i), f"c{i % 2}", "message", f"{i}.0|{i}|{i}") for i in range(30)]
    latest = M.latest_metrics(M.decode_metrics(_feed(spark, rows)), n=4).collect()
    per = {}
    for r in latest:
        per.setdefault(r["channel"], []).append(r["stream_count"])
    assert sorted(per["c0"]) == [22, 24, 26, 28]
    assert sorted(per["c1"]) == [23, 25, 27, 29]
