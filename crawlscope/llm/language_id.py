"""Language of whole texts: a recurrent network labels every byte, and a document pools its labels.

Nothing is cut off: a text is read in windows side by side, all of them, so
long texts cost time in proportion and memory for one block of windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlscope.llm.byte_gru import WINDOW, ByteTagger
from crawlscope.llm.textbytes import Texts, chunks

UNKNOWN = "und"
BLOCK = 2048  # windows read at once


class LanguageModel(NamedTuple):
    """Language names, and the network that tells them apart; without languages, none."""

    names: list[str]
    tagger: ByteTagger | None


def windows(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, length and text number of the windows that together cover all texts."""
    sizes = np.diff(texts.offsets)
    many = -(-sizes // WINDOW)
    own = np.repeat(np.arange(len(sizes)), many)
    nth = np.arange(len(own)) - np.repeat(np.cumsum(many) - many, many)
    return texts.offsets[own] + nth * WINDOW, np.minimum(WINDOW, sizes[own] - nth * WINDOW), own


def _codes(texts: Texts, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows' bytes, places x windows, and which of them are inside the text."""
    place = np.arange(WINDOW)[:, None]
    inside = place < size
    return np.where(inside, texts.data[np.minimum(first + place, len(texts.data) - 1)], 0).astype(np.intp), inside


def _sampled(per_text: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Windows from all over each text (label, text), ``per_text`` at most."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for first, texts in chunks(batch.column(1)):
                begin, size, own = windows(texts)
                many = np.bincount(own, minlength=len(texts.offsets) - 1)
                nth = np.arange(len(own)) - np.repeat(np.cumsum(many) - many, many)
                step = np.maximum(1, many // per_text)[own]
                pick = (nth % step == step // 2) & (nth // step < per_text)
                pieces = [texts.data[b : b + n].tobytes() for b, n in zip(begin[pick], size[pick])]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(first + own[pick])), pa.array(pieces, pa.binary())], ["label", "piece"])

    return run


def fit_languages(
    docs: DataFrame, lang: str = "lang", text: str = "text", key: str = "doc_id", texts_per_language: int = 400, windows_per_text: int = 8, steps: int = 200
) -> LanguageModel:
    """Learn the languages named in ``docs``.

    Each language gives at most ``texts_per_language`` texts, chosen by a hash
    of their key, and each text ``windows_per_text`` windows, spread over all
    of it.  This bounds what is learned from, whatever the size of ``docs``.
    Rows without a language or without a letter are left out.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(lang).cast("string").alias("label"), F.col(text).alias("text"))
    rows = rows.filter(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # Ranks over keys alone; the texts of the chosen few are read after that.
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    chosen = rows.select("id", "label").withColumn("n", F.row_number().over(order)).filter(F.col("n") <= texts_per_language)
    chosen = chosen.select("id", F.col("label").alias("known")).distinct()
    few = rows.join(F.broadcast(chosen), rows["id"].eqNullSafe(chosen["id"]) & (F.col("label") == F.col("known")), "left_semi")
    found = few.select("label", "text").mapInArrow(_sampled(windows_per_text), "label string, piece binary").toPandas()
    found = found.sort_values(["label", "piece"])
    names = sorted(set(found["label"]))
    if not names:
        return LanguageModel([], None)
    pieces = found["piece"].tolist()
    size = np.array([len(p) for p in pieces])
    codes = np.stack([np.frombuffer(bytes(p).ljust(WINDOW, b"\0"), np.uint8) for p in pieces], axis=1).astype(np.intp)
    label = np.searchsorted(names, found["label"].to_numpy(object).astype(str))
    # Every language gets the same say, however many texts it has.
    each = np.bincount(label)
    rng = np.random.default_rng(0)
    pick = np.concatenate([rng.choice(np.flatnonzero(label == k), each.max()) for k in range(len(names))])
    tagger = ByteTagger(len(names))
    tagger.train(codes[:, pick], (np.arange(WINDOW)[:, None] < size)[:, pick], label[pick], steps)
    return LanguageModel(names, tagger)


def pooled(texts: Texts, tagger: ByteTagger, labels: int) -> np.ndarray:
    """Mean probability of each label over all positions of each text."""
    begin, size, own = windows(texts)
    total = np.zeros((len(texts.offsets) - 1, labels))
    for k in range(0, len(begin), BLOCK):
        part = slice(k, k + BLOCK)
        codes, inside = _codes(texts, begin[part], size[part])
        each = np.einsum("tlb,tb->bl", tagger.probabilities(codes), inside.astype(np.float32))
        np.add.at(total, own[part], each)
    return total / np.maximum(1, np.diff(texts.offsets))[:, None]


def languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score``, the pooled probability of that language, for every document.

    Texts that are null or have no letter are ``und`` with a score of 0, and so
    is everything if the model knows no language.  Equal texts get equal answers.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("written"), F.col(text).alias("text"))
    names, tagger = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            written = batch.column(1).to_numpy(zero_copy_only=False)
            best, score = np.full(len(written), UNKNOWN, object), np.zeros(len(written))
            for first, texts in chunks(batch.column(2)) if names else ():
                share = pooled(texts, tagger, len(names))
                part = slice(first, first + len(share))
                best[part], score[part] = np.array(names, object)[share.argmax(1)], np.minimum(1, share.max(1))
            best[~written], score[~written] = UNKNOWN, 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", key)
