"""The substring-containment join against a brute-force nested loop."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from crawlscope.operators.containment import (
    BROADCAST_ROW_LIMIT,
    containment_join,
    count_containing,
    matching_text_values,
    profile_patterns,
    starts,
)

U = "https://h/repos/o"


def _pairs(spark, texts, patterns):
    t = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "tid int, text string")
    p = spark.createDataFrame([(j, x) for j, x in enumerate(patterns)], "pid int, pat string")
    return Counter((r["tid"], r["pid"]) for r in containment_join(t, "text", p, "pat").collect())


def _brute(texts, patterns):
    return Counter(
        (i, j)
        for i, t in enumerate(texts)
        for j, p in enumerate(patterns)
        if t is not None and p is not None and p in t
    )


def test_documented_cases(spark):
    assert sum(_pairs(spark, [f"{U}/r11/x"], [f"{U}/r1", f"{U}/r11"]).values()) == 2
    assert sum(_pairs(spark, [f"{U}/r1 then {U}/r1"], [f"{U}/r1"]).values()) == 1
    assert sum(_pairs(spark, [f"{U}/r1"], [f"{U}/r1", f"{U}/r1"]).values()) == 2
    assert sum(_pairs(spark, [f"{U}/r1", f"{U}/r1"], [f"{U}/r1"]).values()) == 2
    assert sum(_pairs(spark, [f"{U}/r1"], [f"{U}/R1", None]).values()) == 0


def test_empty_and_unanchored_patterns(spark):
    texts = ["abc http://x/y", "no anchor here", "", None]
    patterns = ["", "anchor", " http://x", "http://x/y", "zzz", None]
    assert _pairs(spark, texts, patterns) == _brute(texts, patterns)


def test_random_against_brute_force(spark):
    rng = random.Random(7)
    alphabet = "htp:/ab"

    def word(lo, hi):
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(lo, hi)))

    texts = [word(0, 30) for _ in range(60)] + ["http" + word(0, 10) for _ in range(20)]
    patterns = [word(1, 4) for _ in range(10)] + ["http" + word(0, 3) for _ in range(10)] + ["", None]
    assert _pairs(spark, texts, patterns) == _brute(texts, patterns)


def test_forced_shuffle_join_matches_broadcast(spark):
    texts = [f"{U}/r{i % 7}/x?y" for i in range(50)]
    patterns = [f"{U}/r{i}" for i in range(10)]
    t = spark.createDataFrame([(x,) for x in texts], "text string")
    p = spark.createDataFrame([(x,) for x in patterns], "pat string")
    a = containment_join(t, "text", p, "pat").count()
    b = containment_join(t, "text", p, "pat", broadcast_row_limit=0).count()
    assert a == b == sum(_brute(texts, patterns).values())


def test_matching_text_values(spark):
    texts = ["a http://x", "a http://x", "b http://y", "c"]
    t = spark.createDataFrame([(x,) for x in texts], "text string")
    p = spark.createDataFrame([("http://x",), ("http://x",)], "pat string")
    got = sorted(r["text"] for r in matching_text_values(t, "text", p, "pat").collect())
    assert got == ["a http://x"]


def test_count_containing_both_paths(spark):
    texts = [f"{U}/r1/x", f"{U}/r1/x", f"{U}/r2", f"{U}/r2 {U}/r1", f"{U}/r2", "no url", "", None, None]
    patterns = [f"{U}/r1", f"{U}/r1", None]
    t = spark.createDataFrame([(k, i % 2, x) for k in (None, 1) for i, x in enumerate(texts)], "k int, odd int, text string")
    p = spark.createDataFrame([(x,) for x in patterns], "pat string")
    hits = [x is not None and any(q in x for q in patterns if q is not None) for x in texts]
    want = Counter((k, i % 2, hit) for k in (None, 1) for i, hit in enumerate(hits))
    for limit in (BROADCAST_ROW_LIMIT, 0):
        got = count_containing(t, "text", ["k", "odd"], p, "pat", "hit", broadcast_row_limit=limit).collect()
        assert len(got) == len(want) and {(r["k"], r["odd"], r["hit"]): r["frequency"] for r in got} == want, limit


def test_patterns_of_every_length(spark):
    rng = random.Random(5)
    long = "".join(rng.choice("ab/") for _ in range(6000))
    texts = [long, "x http" + long, long[:700] + " " + long[:700], "http" + long[:50] + "http" + long[:90], "é" * 20 + long[300:900]]
    patterns = [long[a : a + n] for n in range(1, 5200, 61) for a in (0, 300)] + ["http" + long[:n] for n in range(0, 5200, 47)]
    t = spark.createDataFrame(list(enumerate(texts)), "tid int, text string")
    p = spark.createDataFrame(list(enumerate(patterns)), "pid int, pat string")
    for limit in (BROADCAST_ROW_LIMIT, 0):
        rows = containment_join(t, "text", p, "pat", broadcast_row_limit=limit).select("tid", "pid").collect()
        assert Counter(map(tuple, rows)) == _brute(texts, patterns), limit


def test_places_are_ruled_out_before_rows_are_made(spark):
    patterns = [f"{U}/repository-{k}" for k in range(300)] + ["github.com/o/r"]
    texts = [f"URL: https://h/users/u{k}/events, Total: {k} ms" for k in range(500)]
    profile = profile_patterns(spark.createDataFrame([(x,) for x in patterns], "pat string"), "pat")
    t = spark.createDataFrame([(x,) for x in texts], "text string")
    assert t.select(F.explode(starts(F.col("text"), profile))).count() < len(texts) / 2
