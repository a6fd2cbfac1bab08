"""Exact removal of passages that occur more than once in a corpus, byte for byte.

A byte is removed if a string of ``LENGTH`` bytes that covers it starts
anywhere else too.  Testing every position of every text would shuffle far
more than the corpus, so the search narrows down:

1.  Every window of ``LENGTH`` bytes has an anchor: the position of the
    smallest hash among its 64-byte strings.  Equal windows have equal anchors
    at equal distances.  Anchors that occur once rule out all their windows.
2.  The windows of a repeated anchor are taken in blocks by distance.  If all
    that a block covers is repeated, so is each of its windows.  If the part
    that its windows have in common is not repeated, none of them is.  Other
    blocks are cut into smaller ones, down to single windows.

So only the edges of repeated passages are looked at closely.  A block that
is settled already is cut along with an open one that may match a part of it;
one stands for all equal ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.storage import stored
from crawlscope.llm.textbytes import Texts, chunks

LENGTH = 400
GRAM = 64
STEPS = (64, 8, 1)
#: Strings with more rows than this are busy; so many of the busiest go to every task.
BUSY_ROWS = 1000
BUSIEST = 1000
_PLACE = np.uint64((1 << 30) - 1)


def anchors(texts: Texts) -> tuple[np.ndarray, ...]:
    """Text number, anchor place in the text, nearest and farthest window start before it, and the anchor's hash."""
    width = LENGTH - GRAM + 1
    n = len(texts.data) - GRAM + 1
    none = np.zeros(0, np.int64)
    if n < width:
        return none, none, none, none, none.astype(np.uint64)
    at = np.arange(n)
    grams = texts.hashes(at, at + GRAM)
    keys = (grams & ~_PLACE) | at.astype(np.uint64)
    padded = np.full(-(-n // width) * width, 2**64 - 1, np.uint64)
    padded[:n] = keys
    blocks = padded.reshape(-1, width)
    up = np.minimum.accumulate(blocks, axis=1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.arange(n - width + 1)
    anchor = (np.minimum(down[starts], up[starts + width - 1]) & _PLACE).astype(np.int64)
    owner = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(texts.offsets))[starts]
    whole = starts + LENGTH <= texts.offsets[owner + 1]
    starts, anchor, owner = starts[whole], anchor[whole], owner[whole]
    if not len(starts):
        return none, none, none, none, none.astype(np.uint64)
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])]))
    last = np.append(first[1:], len(starts)) - 1
    a, own = anchor[first], owner[first]
    return own, a - texts.offsets[own], a - starts[last], a - starts[first], grams[a]


def _anchor_rows(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        nodes = batch.column(0).to_numpy()
        for first, texts in chunks(batch.column(1)):
            own, place, near, far, gram = anchors(texts)
            columns = (nodes[first + own], place.astype(np.int32), near.astype(np.int16), far.astype(np.int16), gram.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "place", "near", "far", "gram"])


def _block_rows(step: int):
    """Cut each open block (place, near, far) of a text into blocks of ``step`` distances, with two hashes each."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            nodes, opened = batch.column(0).to_numpy(), batch.column(2)
            for first, texts in chunks(batch.column(1)):
                part = opened[first : first + len(texts.offsets) - 1]
                own = np.repeat(np.arange(len(part)), np.asarray(part.value_lengths()))
                place, near, far = (part.flatten().field(k).to_numpy().astype(np.int64) for k in range(3))
                many = far // step - near // step + 1
                row = np.repeat(np.arange(len(own)), many)
                block = (near // step)[row] + np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
                own, place = own[row], place[row]
                low, high = np.maximum(block * step, near[row]), np.minimum(block * step + step - 1, far[row])
                begin, end = texts.offsets[own], texts.offsets[own + 1]
                left, right = begin + place - block * step, begin + place - (block * step + step - 1)
                # The common part lies inside every window of the block, so inside the text.
                common = texts.hashes(left, right + LENGTH) + block.astype(np.uint64)
                inside = (right >= begin) & (left + LENGTH <= end)
                cover = texts.hashes(np.where(inside, right, begin), np.where(inside, left + LENGTH, begin)) + block.astype(np.uint64)
                columns = [pa.array(c) for c in (nodes[first + own], place.astype(np.int32), low.astype(np.int16), high.astype(np.int16), common.view(np.int64))]
                columns.append(pa.array(cover.view(np.int64), mask=~inside))
                yield pa.RecordBatch.from_arrays(columns, ["node", "place", "near", "far", "common", "cover"])

    return run


def _cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What remains of each text (node, text, spans of starts and ends)."""
    for batch in rows:
        out = []
        for text, spans in zip(batch.column(1), batch.column(2)):
            data = text.as_py().encode()
            pairs = spans.values
            starts, ends = (np.sort(pairs.field(k).to_numpy()) for k in (0, 1))
            new = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]]))
            left, right = starts[new], ends[np.append(new[1:], len(ends)) - 1]
            digest, before = hashlib.sha256(), 0
            for a, b in zip(left.tolist(), right.tolist()):
                digest.update(data[before:a])
                before = b
            digest.update(data[before:])
            out.append((int((right - left).sum()), len(left), digest.hexdigest(), left, right))
        removed, many, sha, lefts, rights = zip(*out) if out else ((),) * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(removed, pa.int64()), pa.array(many, pa.int64()), pa.array(sha, pa.string()),
             pa.array(lefts, pa.list_(pa.int64())), pa.array(rights, pa.list_(pa.int64()))],
            ["node", "n_removed", "n_spans", "kept_sha256", "starts", "ends"],
        )


def _marked(rows: DataFrame, key: str, name: str, among: DataFrame | None = None) -> DataFrame:
    """``rows`` and a flag ``name``: whether more than one row of ``among`` (by default ``rows``) has this ``key``.

    All rows of a common passage would meet in one task.  So the busiest keys
    are sent to every task, and their rows are dealt out evenly by the column
    ``deal``, which is the key for all others.  A null key is never flagged.
    """
    often = (rows if among is None else among).filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1")
    busy = often.filter(F.col("count") > BUSY_ROWS).orderBy(F.desc("count")).limit(BUSIEST).select(key, F.lit(True).alias("busy"))
    alone = F.col("busy").isNotNull() | F.col(key).isNull()
    dealt = rows.join(F.broadcast(busy), key, "left").withColumn("deal", F.when(alone, F.monotonically_increasing_id()).otherwise(F.col(key)))
    found = dealt.join(often.select(F.col(key).alias("deal"), F.lit(True).alias("more")), "deal", "left")
    flag = F.col("busy").isNotNull() | (F.col(key).isNotNull() & F.col("more").isNotNull())
    return found.withColumn(name, flag).drop("busy", "more")


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What each document loses and keeps when repeated passages are removed.

    Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``
    and the removed spans as byte offsets, ``starts`` and ``ends``.  Matches
    never cross documents, and may overlap inside one.  Null texts are empty.
    Of a text that occurs twice, all is removed if it has ``LENGTH`` bytes.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("__key"), F.xxhash64(body).alias("node"), body.alias("text"))
    long = rows.filter(F.octet_length("text") >= LENGTH).select("node", "text")

    found = stored(long.mapInArrow(_anchor_rows, "node long, place int, near short, far short, gram long"), "passage-anchors")
    opened = _marked(found, "gram", "again").filter("again").select("node", "place", "near", "far")
    by_text = opened.distinct().groupBy("node").agg(F.collect_list(F.struct("place", "near", "far")).alias("opened"))
    texts = stored(long.dropDuplicates(["node"]).join(by_text, "node"), "passage-texts")
    blocks, repeated = texts, None
    for step in STEPS:
        cut = stored(
            blocks.select("node", "text", "opened").mapInArrow(
                _block_rows(step), "node long, place int, near short, far short, common long, cover long"
            ),
            "passage-blocks",
        )
        rest = _marked(_marked(cut, "common", "again").filter("again").select(*cut.columns), "cover", "whole", among=cut)
        rest = stored(rest.select(*cut.columns, "whole"), "passage-tests")
        sure = rest.filter("whole").select("node", (F.col("place") - F.col("far")).cast("long").alias("start"), (F.col("place") - F.col("near") + LENGTH).cast("long").alias("end"))
        repeated = sure if repeated is None else repeated.unionAll(sure)
        part = rest.filter("not whole")
        low = (F.floor(F.col("near") / step) * step).cast("short")
        one = F.min(F.struct("node", "place", low.alias("near"), (low + F.lit(step - 1)).cast("short").alias("far"))).alias("one")
        settled = rest.filter("whole").groupBy("cover").agg(F.min("common").alias("common"), one)
        settled = settled.join(part.select("common").distinct(), "common", "left_semi")
        part = part.select("node", "place", "near", "far").unionAll(settled.select("one.*"))
        again = part.groupBy("node").agg(F.collect_list(F.struct("place", "near", "far")).alias("opened"))
        blocks = texts.drop("opened").join(again, "node")
    spans = repeated.groupBy("node").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cut = texts.select("node", "text").join(spans, "node").select("node", "text", "spans").mapInArrow(
        _cut, "node long, n_removed long, n_spans long, kept_sha256 string, starts array<long>, ends array<long>"
    )
    size = F.octet_length("text").cast("long")
    sized = rows.select("__key", "node", size.alias("n_bytes"), F.sha2("text", 256).alias("sha"))
    joined = _marked(sized, "node", "twice").join(cut.withColumnRenamed("node", "deal"), "deal", "left")
    copied = F.col("twice") & (F.col("n_bytes") >= LENGTH)
    none = F.lit(0).cast("long")
    return joined.select(
        F.col("__key").alias(key), "n_bytes",
        F.when(copied, F.col("n_bytes")).otherwise(F.coalesce("n_removed", none)).alias("n_removed"),
        F.when(copied, F.lit(1).cast("long")).otherwise(F.coalesce("n_spans", none)).alias("n_spans"),
        F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha")).alias("kept_sha256"),
        F.when(copied, F.array(none)).otherwise(F.coalesce("starts", F.array().cast("array<bigint>"))).alias("starts"),
        F.when(copied, F.array("n_bytes")).otherwise(F.coalesce("ends", F.array().cast("array<bigint>"))).alias("ends"),
    )
