"""Language identification: gradients, windows over whole texts, and accuracy on texts not learned from."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from crawlscope.llm import language_id
from crawlscope.llm.byte_gru import WINDOW, ByteTagger
from crawlscope.llm.textbytes import chunks

# Three made-up languages: each has its own syllables, and all share some.
SYLLABLES = {"aa": ["tho", "wer", "ing", "an"], "bb": ["ü", "sch", "ung", "an"], "cc": ["eau", "oi", "é", "an"]}


def speech(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_gradients_match_differences():
    rng = np.random.default_rng(2)
    codes, label = rng.integers(0, 256, (9, 5)), np.array([0, 1, 2, 1, 0])
    inside = np.arange(9)[:, None] < np.array([9, 4, 9, 1, 7])
    tagger = ByteTagger(3)
    _, grads = tagger.gradients(codes, inside, label)
    for weights, grad in zip(tagger.weights, grads):
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        losses = []
        for move in (0.01, -0.02):
            weights[at] += move
            losses.append(tagger.gradients(codes, inside, label)[0])
        weights[at] += 0.01
        assert np.isclose((losses[0] - losses[1]) / 0.02, grad[at], rtol=0.05)


def test_windows_cover_every_byte():
    column = pa.array(["", "x" * (WINDOW + 1), None, "é" * 500, "y"])
    for _, texts in chunks(column):
        begin, size, own = language_id.windows(texts)
        places = np.concatenate([np.arange(b, b + n) for b, n in zip(begin, size)])
        assert np.array_equal(places, np.arange(len(texts.data)))
        assert own.tolist() == [1] * 2 + [3] * 16 + [4]


def test_languages_of_new_texts(spark):
    rng = random.Random(8)
    rows = [(k, speech(rng, lang, 3 + k % 60), lang if k % 3 else None) for k in range(600) for lang in [("aa", "bb", "cc")[k // 3 % 3]]]
    odd = [(1000, None, "aa"), (1001, "", "bb"), (1002, "12 34 !!", "cc"), (None, speech(rng, "bb", 9000), None)]
    docs = spark.createDataFrame(rows + odd + rows[:1], "doc_id long, text string, lang string").selectExpr("*", "1 as score", "2 as id")
    model = language_id.fit_languages(docs, texts_per_language=100)
    assert model.names == ["aa", "bb", "cc"]
    out = language_id.languages(docs, model)
    assert out.columns == ["doc_id", "lang_pred", "score"]
    found = out.collect()
    assert len(found) == len(rows) + 5
    by_id = {r.doc_id: r for r in found}
    new = [k for k, _, lang in rows if lang is None]
    assert np.mean([by_id[k].lang_pred == ("aa", "bb", "cc")[k // 3 % 3] for k in new]) > 0.98
    assert [(by_id[k].lang_pred, by_id[k].score) for k in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert by_id[None].lang_pred == "bb"
    assert all(0 <= r.score <= 1 for r in found)


def test_nothing_to_learn_from(documents):
    model = language_id.fit_languages(documents.limit(0))
    assert {r.lang_pred for r in language_id.languages(documents, model).collect()} == {"und"}
    assert language_id.languages(documents.limit(0), model).count() == 0
