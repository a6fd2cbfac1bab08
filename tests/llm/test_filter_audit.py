"""The filter audit against a simulation that applies the filters one after another."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from crawlscope.llm import filter_audit


def simulated(docs, labels):
    """All rows of the audit, by filtering lists of documents."""
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    parts = defaultdict(list)
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        later = (i is None, i or 0)
        fails = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((j is None, j or 0) < later and (t or "") == text for j, t, _ in docs),
        }
        parts[lang or ""].append((i, {f for f, failed in fails.items() if failed}))
    rows = {}
    for part, members in parts.items():
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [m for m in left if f in m[1]]
                left = [m for m in left if f not in m[1]]
                shapley[f] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in m[1] for m in members) - len(gone), sum(m[1] == {f} for m in members),
                    sum(m[0] in good for m in gone), sum(m[0] in toxic for m in gone),
                ]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in rows.items()}


def test_audit_equals_simulation(spark, documents):
    shouting = spark.createDataFrame([(900, "LOUD WORDS " * 60, "en"), (901, "few # signs", "xx"), (902, "few # signs", "en")], "doc_id long, text string, lang string")
    docs = documents.drop("quality").unionByName(shouting, allowMissingColumns=True)
    labels = docs.select("doc_id").distinct().selectExpr("doc_id", "doc_id % 2 quality", "if(doc_id % 5 = 0, 1, null) toxic", "1 good")
    found = filter_audit.interactions(filter_audit.failure_cells(docs, labels)).collect()
    expected = simulated(docs.select("doc_id", "text", "lang").collect(), labels.select("doc_id", "quality", "toxic").filter("doc_id is not null").collect())
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected
    assert len(found) == len(expected)


def test_walk_visits_every_subset():
    cells = np.random.default_rng(1).integers(0, 50, (32, 2))
    masks = np.arange(32)
    expected = [cells[(masks & subset) == 0].sum(0) for subset in range(32)]
    assert np.array_equal(filter_audit.survivors(cells), expected)


def test_empty_table(documents):
    cells = filter_audit.failure_cells(documents.limit(0), documents.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")))
    assert filter_audit.interactions(cells).count() == 0
