"""Post filters, the author sample, the surprise number and its series."""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import pytest
from landed import data_dir
from pyspark.sql import functions as F

from crawlscope.plans import jobs
from crawlscope.plans import post_reports as P

POSTS_DDL = (
    "post_id bigint, created_at timestamp, received_at timestamp, lang string, text string, "
    "user struct<id_str:string, screen_name:string, followers_count:bigint>"
)
T0 = dt.datetime(2020, 3, 10, 0, 0, 0)


def _posts(spark, rows):
    """rows: (post_id, seconds after T0, text, user id); all made up for the test."""
    data = [
        (pid, T0, T0 + dt.timedelta(seconds=s), "en", text, None if uid is None else (uid, "n", 1))
        for pid, s, text, uid in rows
    ]
    return spark.createDataFrame(data, POSTS_DDL)


TAG_CASES = [
    ("#COVID19! now", True),
    ("see #Covid19…", True),
    ("#coronavirus", True),
    ("x#covid19", False),
    ("#covid19uk", False),
    ("#covid_19", False),
    ("＃covid19", False),
    ("#coronavirusoutbreak", False),
    ("#covid19uk and #covid19", True),
    ("no tags", False),
]


def test_tracked_tags(spark):
    posts = _posts(spark, [(i, i, text, "u") for i, (text, _) in enumerate(TAG_CASES)])
    kept = {r["post_id"] for r in P.track_hashtags(posts).collect()}
    assert kept == {i for i, (_, hit) in enumerate(TAG_CASES) if hit}


def test_reposts_and_authors(spark):
    posts = _posts(spark, [
        (1, 1, "RT @a: #covid19", "u1"),
        (2, 2, "rt @a: #covid19", "u1"),
        (3, 3, "hello RT @b #covid19", "u2"),
        (4, 4, "#covid19", ""),
        (5, 5, "#covid19", None),
        (6, 6, None, None),
        (7, 7, "Rt @x #coronavirus", "u3"),
    ])
    assert {r["post_id"] for r in P.kept_posts(posts).collect()} == {2, 7}
    assert {r["post_id"] for r in P.drop_reposts(posts).collect()} == {2, 4, 5, 7}


def test_series_example(spark):
    users = ["a", "b", "a", "c", "a", "b"]
    posts = _posts(spark, [(i, i, "#covid19", u) for i, u in enumerate(users)])
    rows = P.surprise_series(P.kept_posts(posts), k=3).orderBy("stream_count").collect()
    assert [r["surprise_number"] for r in rows] == pytest.approx(
        [1.0, 2.0, 6.0, 6.666666666666667, 11.666666666666666, 18.0]
    )
    assert [r["num_unique_users"] for r in rows] == [1, 2, 2, 3, 3, 3]
    last = P.encode_points(P.surprise_series(P.kept_posts(posts), k=3)).orderBy("stream_count").collect()[-1]
    surprise, users_, count = last["message"].split("|")
    assert (float(surprise), int(users_), int(count)) == (18.0, 3, 6)


def test_series_with_copies_and_many_buckets(spark):
    rows = []
    for i in range(40):
        rows.append((i, i, "#covid19", f"u{i % 7}"))
        if i % 5 == 0:
            rows.append((i, i, "#covid19", f"u{i % 7}"))  # delivered twice
    kept = P.kept_posts(_posts(spark, rows))
    got = P.surprise_series(kept).orderBy("stream_count").collect()
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    seen, expect = set(), []
    for i, r in enumerate(order, start=1):
        seen.add(r[3])
        d = len(seen)
        expect.append((i, d, i * (2 * i - d) / d))
    assert [(r["stream_count"], r["num_unique_users"]) for r in got] == [(e[0], e[1]) for e in expect]
    assert [r["surprise_number"] for r in got] == pytest.approx([e[2] for e in expect])


@pytest.mark.parametrize("k", [1, 5, 32, 10_000])
def test_sample_properties(spark, k):
    kept = jobs.kept(spark, data_dir("sf0.01"))
    counts = {r["user_id"]: r["count"] for r in P.user_counts(kept).collect()}
    sample = P.sample_users(kept, k).collect()
    assert len(sample) == min(len(counts), k)
    assert all(counts[r["user_id"]] == r["count"] for r in sample)
    n = sum(counts.values())
    w = sum(2 * r["count"] - 1 for r in sample)
    point = P.surprise_number(kept, k).first()
    assert point["stream_count"] == n
    assert point["num_unique_users"] == len(sample)
    assert point["surprise_number"] == pytest.approx(n * w / len(sample))
    counters = P.stream_counters(kept, k).first()
    assert (counters["stream_count"], counters["num_unique_users"]) == (n, min(len(counts), k))


def test_closed_form_when_all_authors_fit(spark):
    kept = jobs.kept(spark, data_dir("sf0.01"))
    m = P.user_second_moment(kept).first()
    n, d = m["stream_count"], m["distinct_users"]
    assert P.surprise_number(kept).first()["surprise_number"] == pytest.approx(n * (2 * n - d) / d)


def test_empty_input(spark):
    kept = P.kept_posts(_posts(spark, [(1, 1, "no tag", "u")]))
    assert P.surprise_number(kept).count() == 0
    assert P.stream_counters(kept).first().asDict() == {"stream_count": 0, "num_unique_users": 0}
    assert P.user_second_moment(kept).first().asDict() == {"second_moment": 0, "stream_count": 0, "distinct_users": 0}
    assert {r["tag"]: r["posts"] for r in P.hashtag_hits(kept).collect()} == {"#coronavirus": 0, "#covid19": 0}


def _brute_series(order, k, seed=42):
    """Bottom-k sample by md5('<seed>:<user>') after every post, recomputed from scratch."""
    def key(u):
        return (hashlib.md5(f"{seed}:{u}".encode()).hexdigest(), u)

    counts, out = {}, []
    for i, u in enumerate(order, start=1):
        counts[u] = counts.get(u, 0) + 1
        sample = sorted(counts, key=key)[:k]
        w = sum(2 * counts[v] - 1 for v in sample)
        out.append((i, len(sample), i * w / len(sample)))
    return out


@pytest.mark.parametrize("k", [1, 3, 8])
def test_series_above_capacity_matches_brute_force(spark, k):
    rng = random.Random(k)
    users = [f"u{min(int(rng.paretovariate(1.2)), 25)}" for _ in range(120)]
    posts = _posts(spark, [(i, i // 3, "#covid19", u) for i, u in enumerate(users)])
    got = P.surprise_series(P.kept_posts(posts), k=k).orderBy("stream_count").collect()
    order = [u for _, u in sorted(((i // 3, i), u) for i, u in enumerate(users))]
    want = _brute_series(order, k)
    assert [(r["stream_count"], r["num_unique_users"]) for r in got] == [(w[0], w[1]) for w in want]
    assert [r["surprise_number"] for r in got] == pytest.approx([w[2] for w in want])


def test_series_ends_at_surprise_number(spark):
    kept = jobs.kept(spark, data_dir("sf0.01"))
    last = P.surprise_series(kept, k=32).orderBy(F.desc("stream_count")).first()
    point = P.surprise_number(kept, k=32).first()
    assert last["stream_count"] == point["stream_count"]
    assert last["num_unique_users"] == point["num_unique_users"]
    assert last["surprise_number"] == pytest.approx(point["surprise_number"])
