"""Severity of toxic language: an ordinal regression on sparse text features.

A cumulative-link model has one weight per feature and one threshold per
step between grades: ``P(grade > k) = sigmoid(w . x - t_k)``.  All steps
share the weights.  The expected severity is the sum of those probabilities.

Features are words and word beginnings, hashed into a fixed table, so
inflected and compound forms of a word count as well as the word itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.textbytes import Texts, chunks

TABLE_BITS = 20
BEGINNINGS = (4, 5, 6)
# Bounds of what fitting collects: labelled documents, and features that get a weight.
SAMPLE_ROWS = 30_000
FEATURES = 4_096


class Severity(NamedTuple):
    """``weights`` by table slot; ``thresholds`` between neighbouring grades, ascending."""

    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, total: np.ndarray) -> np.ndarray:
        return (1 / (1 + np.exp(np.clip(self.thresholds[None, :] - total[:, None], -60, 60)))).sum(1)


def _trimmed(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words without ASCII punctuation around them, and the text that each belongs to."""
    starts, ends, first = texts.words()
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    plain = np.ones(256, bool)
    plain[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = False
    for _ in range(3):
        starts = starts + ((starts < ends) & ~plain[texts.data[np.minimum(starts, len(texts.data) - 1)]])
        ends = ends - ((starts < ends) & ~plain[texts.data[ends - 1]])
    some = ends > starts
    return starts[some], ends[some], owner[some]


def slots(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of all features of the (lower-cased) texts, and the text that each belongs to."""
    starts, ends, owner = _trimmed(texts)
    found, of = [texts.hashes(starts, ends)], [owner]
    for k in BEGINNINGS:
        long = ends - starts > k
        found.append(texts.hashes(starts[long], starts[long] + k) + np.uint64(k))
        of.append(owner[long])
    return (np.concatenate(found) >> np.uint64(64 - TABLE_BITS)).astype(np.int64), np.concatenate(of)


def fit_ordinal(
    rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, width: int, steps: int = 400, rate: float = 0.05,
    ridge: float = 1e-4,
) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and ascending thresholds of present features, by Adam on the ordinal likelihood.

    ``rows`` and ``columns`` name the features that are present; ``grades``
    holds 0 to K per row.
    """
    levels = max(1, int(grades.max(initial=0)))
    above = (grades[:, None] > np.arange(levels)).astype(float)
    share = np.clip(above.mean(0) if len(above) else np.zeros(levels), 1e-4, 1 - 1e-4)
    value = np.concatenate([np.zeros(width), np.log((1 - share) / share)])
    first, second = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1 if len(grades) else 1):
        total = np.bincount(rows, value[:width][columns], len(grades))
        error = 1 / (1 + np.exp(np.clip(value[width:] - total[:, None], -60, 60))) - above
        slope = np.concatenate([
            np.bincount(columns, error.sum(1)[rows], width) / len(grades) + ridge * value[:width],
            -error.mean(0),
        ])
        first += 0.1 * (slope - first)
        second += 0.001 * (slope**2 - second)
        value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return value[:width], np.sort(value[width:])


def _labelled(docs: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Texts of the sampled labelled documents; the sample is bounded, so it is broadcast."""
    sample = labels.select(key, F.col("toxic").cast("int").alias("__toxic")).dropna().distinct()
    sample = sample.orderBy(F.xxhash64(key), key, "__toxic").limit(SAMPLE_ROWS)
    return docs.select(key, "text").join(F.broadcast(sample), key).select("text", "__toxic")


def _slot_counts(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: in how many clean and toxic documents each slot occurs."""
    counts = np.zeros((2, 1 << TABLE_BITS), np.int64)
    for batch in rows:
        toxic = batch.column(1).to_numpy(zero_copy_only=False)
        for first, texts in chunks(batch.column(0), lower=True):
            slot, of = slots(texts)
            once = np.unique(of << TABLE_BITS | slot)
            kind = toxic[first + (once >> TABLE_BITS)]
            for k in (0, 1):
                counts[k] += np.bincount(once[kind == k] & ((1 << TABLE_BITS) - 1), minlength=1 << TABLE_BITS)
    used = np.flatnonzero(counts.sum(0))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], ["slot", "clean", "toxic"])


def fit_severity(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> Severity:
    """Fit on at most ``SAMPLE_ROWS`` labelled documents (``key``, ``toxic`` 0 or 1).

    The labels only say whether a document is toxic.  The grades among toxic
    documents come from the text: grade 2 where features that mark toxic
    documents are denser than in the middle toxic document, else grade 1.
    """
    sample = _labelled(docs, labels, key)
    totals = sample.agg(F.sum(1 - F.col("__toxic")).alias("clean"), F.sum("__toxic").alias("toxic")).first()
    clean, toxic = totals["clean"] or 0, totals["toxic"] or 0
    counts = sample.mapInArrow(_slot_counts, "slot long, clean long, toxic long").groupBy("slot").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    a, b = (F.col("toxic") + 0.5) / (toxic + 1), (F.col("clean") + 0.5) / (clean + 1)
    gain = a * F.log(a / b) + (1 - a) * F.log((1 - a) / (1 - b))
    chosen = counts.filter(F.col("toxic") + F.col("clean") >= 3).select("slot", gain.alias("gain"), (a > b).alias("marks"))
    chosen = chosen.orderBy(F.desc("gain"), "slot").limit(FEATURES).toArrow()
    picked, marks = chosen["slot"].to_numpy(), chosen["marks"].to_numpy()
    order = np.argsort(picked)
    picked, marks = picked[order], marks[order] & (chosen["gain"].to_numpy()[order] > 0.01)
    number = np.full(1 << TABLE_BITS, -1, np.int32)
    number[picked] = np.arange(len(picked))

    def present(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for first, texts in chunks(batch.column(0), lower=True):
                slot, of = slots(texts)
                held = number[slot] >= 0
                hits = np.bincount(of[held & marks[np.maximum(number[slot], 0)]] if len(marks) else of[:0], minlength=len(texts.offsets) - 1)
                density = hits / np.maximum(np.bincount(of, minlength=len(hits)), 1)
                once = np.unique(of[held] << TABLE_BITS | number[slot[held]])
                places = np.searchsorted(once >> TABLE_BITS, np.arange(len(hits) + 1))
                features = pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(once & ((1 << TABLE_BITS) - 1), pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(1)[first : first + len(hits)], pa.array(density), features], ["toxic", "density", "features"])

    rows = sample.mapInArrow(present, "toxic int, density double, features array<int>").toArrow()
    grade, density = rows["toxic"].to_numpy().astype(int), rows["density"].to_numpy()
    if grade.any():
        grade = grade + (grade & (density > np.median(density[grade == 1])))
    lists = rows["features"].combine_chunks()
    lengths = np.asarray(lists.value_lengths()) if len(rows) else np.zeros(0, int)
    columns = np.asarray(lists.flatten()) if len(rows) else np.zeros(0, int)
    weights, thresholds = fit_ordinal(np.repeat(np.arange(len(rows)), lengths), columns, grade, len(picked))
    table = np.zeros(1 << TABLE_BITS, np.float32)
    table[picked] = weights
    return Severity(table, thresholds)


def severities(docs: DataFrame, model: Severity, key: str = "doc_id") -> DataFrame:
    """``key``, expected ``severity`` and ``toxic`` (severity of at least 0.5) of every document.

    Null texts and texts without words have severity 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        severity = shared.value
        for batch in rows:
            for first, texts in chunks(batch.column(1), lower=True):
                slot, of = slots(texts)
                once = np.unique((of << TABLE_BITS | slot)[severity.weights[slot] != 0])
                total = np.bincount(once >> TABLE_BITS, severity.weights[once & ((1 << TABLE_BITS) - 1)], len(texts.offsets) - 1)
                value = np.where(np.bincount(of, minlength=len(total)) > 0, severity.expected(total), 0.0)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first : first + len(value)], pa.array(value), pa.array(value >= 0.5)], [key, "severity", "toxic"])

    slim = docs.select(key, "text")
    return slim.mapInArrow(batches, f"`{key}` {slim.schema[key].dataType.simpleString()}, severity double, toxic boolean")
