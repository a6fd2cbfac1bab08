"""Learned quality score: boosted trees over statistics of each whole document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.boosted_trees import Trees, fit
from crawlscope.llm.storage import stored
from crawlscope.llm.textbytes import SPACE, Texts, chunks

# Byte classes whose share of the text is a feature.
CLASSES = {
    "space": b" ", "line_break": b"\n", "stop": b".", "comma": b",", "shout": b"!?", "table": b"|",
    "symbol": b"#$%&*<>@^~_=+/\\{}[]", "quote": b"\"'()-:;", "digit": b"0123456789",
    "upper": bytes(range(65, 91)), "lower": bytes(range(97, 123)), "other": bytes(range(128, 256)),
}
NAMES = [
    "log_bytes", "log_words", "word_bytes", "long_words", "distinct_words", "same_neighbour", "same_second",
    "line_bytes", "distinct_lines", "capital_words", "end_marks", *CLASSES,
]
_CLASS = np.full(256, len(CLASSES), np.uint8)
for _k, _members in enumerate(CLASSES.values()):
    _CLASS[list(_members)] = _k

# At most this many labelled documents are collected for fitting (about 200 bytes each).
SAMPLE_ROWS = 20_000


def _distinct(keys: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """How many different keys each text has."""
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return np.bincount(owner[new], minlength=texts)


def statistics(texts: Texts) -> np.ndarray:
    """One row of features per text, in the order of ``NAMES``; all zero shares for an empty text."""
    n = len(texts.offsets) - 1
    size = np.diff(texts.offsets)
    owner = np.repeat(np.arange(n), size)
    kinds = len(CLASSES) + 1
    shares = np.bincount(owner * kinds + _CLASS[texts.data], minlength=n * kinds).reshape(n, kinds)[:, :-1]
    starts, ends, first = texts.words()
    word, words = texts.hashes(starts, ends), np.diff(first)
    of = np.repeat(np.arange(n), words)
    count = lambda mask: np.bincount(of[: len(mask)][mask], minlength=n)
    same = lambda gap: count((word[gap:] == word[:-gap]) & (of[gap:] == of[:-gap]))
    breaks = np.flatnonzero(texts.data == 10)
    edges = np.unique(np.concatenate([texts.offsets, breaks + 1]))
    left, right = edges[:-1], edges[1:]
    right = right - (texts.data[right - 1] == 10) if len(right) else right
    left, right = left[right > left], right[right > left]
    line_of = np.searchsorted(texts.offsets, left, "right") - 1
    lines = np.bincount(line_of, minlength=n)
    head, tail = texts.data[starts], texts.data[ends - 1]
    some, per_word, per_line = np.maximum(size, 1), np.maximum(words, 1), np.maximum(lines, 1)
    letters = np.bincount(owner[~SPACE[texts.data]], minlength=n)
    return np.column_stack([
        np.log1p(size), np.log1p(words), letters / per_word, count(ends - starts > 16) / per_word,
        _distinct(word, of, n) / per_word, same(1) / per_word, same(2) / per_word,
        size / per_line, _distinct(texts.hashes(left, right), line_of, n) / per_line,
        count((head >= 65) & (head <= 90)) / per_word, count((tail == 46) | (tail == 33)) / per_word,
        shares / some[:, None],
    ])


def with_features(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and an array column ``features`` for every document; null texts count as empty."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for first, texts in chunks(batch.column(1)):
                table = statistics(texts)
                arrays = pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), table.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first : first + len(table)], arrays], [key, "features"])

    slim = docs.select(key, text)
    return slim.mapInArrow(batches, f"`{key}` {slim.schema[key].dataType.simpleString()}, features array<double>")


def fit_quality(features: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality") -> Trees:
    """Fit the trees on labelled feature rows.

    Fits on all rows up to ``SAMPLE_ROWS``; beyond that on those with the
    smallest hashes of their key.  Rows with a null label are not used.
    """
    known = labels.filter(F.col(label).isNotNull()).select(key, F.col(label).alias("__label"))
    rows = features.join(known, key).orderBy(F.xxhash64(key), key).limit(SAMPLE_ROWS).toArrow()
    x = np.array(rows["features"].to_pylist(), float).reshape(len(rows), len(NAMES))
    return fit(x, np.array(rows["__label"].to_pylist(), float))


def scored(features: DataFrame, trees: Trees, key: str = "doc_id") -> DataFrame:
    """``key`` and ``score``, the probability that a document is of good quality."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(NAMES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(trees.probability(x))], [key, "score"])

    return features.mapInArrow(batches, f"`{key}` {features.schema[key].dataType.simpleString()}, score double")


def quality_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Score every document by trees fitted on ``labels`` (``key``, ``quality``).

    The features are stored once; fitting and scoring both read them.
    """
    features = stored(with_features(docs, key), "quality-features")
    return scored(features, fit_quality(features, labels, key), key)
