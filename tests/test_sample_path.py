"""When authors leave a small sample, with far more buckets than keys in them."""

from __future__ import annotations

import random

from crawlscope.operators.sample_path import eviction_positions


def test_many_buckets(spark):
    rng = random.Random(9)
    k, n = 3, 400
    first = rng.sample(range(10 * n), n)
    keys = [(f"u{i}", f"{rng.random():.9f}", f) for i, f in enumerate(first)]
    found = eviction_positions(spark.createDataFrame(keys, "key_id string, sort_key string, f long"), k, buckets=300)
    assert len(found._jdf.queryExecution().optimizedPlan().toString()) < 20_000
    expected = {}
    for name, order, f in keys:
        before = sorted(g for _, other, g in keys if other < order)
        expected[name] = before[k - 1] if len(before) >= k else None
    assert {r.key_id: r.evict for r in found.collect()} == expected
