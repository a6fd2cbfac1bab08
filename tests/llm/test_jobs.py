"""The corpus jobs and the pipeline over whole folders of small made-up tables."""

from __future__ import annotations

import binascii
import hashlib
import random
import re

import pytest

import corpus_pipeline
from crawlscope.llm import jobs

WORD = r"[^\x20\x09-\x0D]+"


def prose(rng, n):
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with copies, leaks and odd rows, and a column whose name the pipeline uses inside."""
    rng = random.Random(12)
    # Made-up addresses.
    texts = [None, "", "mail a@b.co or 1.2.3.4, card 4111 1111 1111 1111", "x@y.z " * 3, "same words here " * 30]
    stop = ["the", "of", "and"]
    texts += [" ".join(w for pair in zip(prose(rng, 60).split(), rng.choices(stop, k=60)) for w in pair) for _ in range(60)]
    item = " ".join(texts[10].split()[5:45])
    texts += [texts[20], texts[21] + " end", texts[22] + " " + item]
    docs = [(k, t, "en" if k % 2 else None, "s", None if t is None else len(t), f"own {k}") for k, t in enumerate(texts)]
    path = tmp_path_factory.mktemp("tables")
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(str(path / f"{name}.parquet"))
    write(docs, "doc_id long, text string, lang string, source string, n_chars long, row_key string", "documents")
    write([(k, int(k > 4), int(k % 7 == 0)) for k in range(60)], "doc_id long, quality int, toxic int", "labels")
    write([(1, item), (2, None)], "item_id int, text string", "benchmark")
    return str(path), {d[0]: d for d in docs}


def held_out(doc_id, parts, rest):
    return binascii.crc32(str(doc_id).encode()) % parts == rest


def test_quality_scores(spark, tables):
    path, docs = tables
    rows = jobs.learned_quality(spark, path).collect()
    assert {r.doc_id for r in rows} == set(docs) and len(rows) == len(docs)
    assert all(r.held_out == held_out(r.doc_id, 5, 0) and r.predicted == int(r.score >= 0.3) and 0 <= r.score <= 1 for r in rows)


def test_rules_and_languages(spark, tables):
    path, docs = tables
    for r in jobs.rule_quality(spark, path).collect():
        words = re.findall(WORD, docs[r.doc_id][1] or "")
        assert r.n_words == len(words)
        assert r.base_failed == (len(words) < 10 or 100 * r.n_repeat_words > 20 * len(words))
        assert not (r.base_failed and r.kept)
    found = jobs.document_languages(spark, path).collect()
    assert all(r.held_out == held_out(r.doc_id, 4, 2) for r in found)
    assert {r.lang_pred for r in found} == {"und", "en"}


def test_personal_data_digest(spark, tables):
    path, _ = tables
    rows = {r.doc_id: r for r in jobs.personal_data_spans(spark, path).collect()}
    base = "email:5:11,ip:15:22,card:29:48"
    assert rows[2].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert (rows[2].n_email, rows[2].n_ip, rows[2].n_card, rows[2].n_phone) == (1, 1, 1, 0)
    assert rows[0].base_sha256 == hashlib.sha256(b"").hexdigest() and rows[0].spans == ""


def test_pipeline(spark, tables):
    path, docs = tables
    stages = dict(corpus_pipeline.STAGES)
    kept = spark.read.parquet(f"{path}/documents.parquet")
    for name in ("quality rules", "line dedup", "near-duplicate join", "benchmark decontamination"):
        columns = kept.columns
        kept = stages[name](spark, kept, path)
        assert kept.columns == columns
    rows = {r.doc_id: r for r in kept.collect()}
    # Short texts, the later copies, and the two texts with the benchmark's passage are gone.
    assert set(rows) == set(range(5, 65)) - {10}
    assert all(r.row_key == docs[k][5] for k, r in rows.items())
    mixed = corpus_pipeline.run(spark, path).collect()
    assert mixed and {r.doc_id for r in mixed} <= set(rows)


def test_stages_of_an_empty_table(spark, tables):
    path, _ = tables
    empty = spark.read.parquet(f"{path}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, path).count() == 0
