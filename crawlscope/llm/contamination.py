"""Benchmark contamination: passages of benchmark items inside documents, with a few edits allowed.

Both sides are compared in lower case with every white-space character as a
space.  Items are cut into overlapping windows.  If a window of ``n`` bytes
occurs with at most ``e`` edits, the two share at least
``n + 1 - q * (e + 1)`` q-grams near one diagonal.  Shared q-grams are
counted in overlapping diagonal bands; regions that reach this bound are
verified by a banded alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from crawlscope.llm.textbytes import LOWER, SPACE, Texts, chunks

Q = 12
WINDOW = 96
STEP = 48
EDIT_RATE = 0.05
# Benchmark bytes searched for in one scan; a larger benchmark takes several scans.
BLOCK_BYTES = 8 << 20
_FOLD = LOWER.copy()
_FOLD[SPACE] = 32
_BITS = 22


def folded(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with white space as spaces, and A-Z and the Latin-1 capitals (U+00C0 to U+00DE) in lower case."""
    out = _FOLD[data]
    capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    out[1:][capital] += 0x20
    return out


class Windows(NamedTuple):
    """Benchmark windows and an index from q-grams to the windows that hold them."""

    item: np.ndarray  # number of the item of each window
    text: list[bytes]
    edits: np.ndarray
    grams: np.ndarray  # sorted hashes
    window: np.ndarray  # window and place of each hash
    place: np.ndarray
    seen: np.ndarray  # table of hash beginnings, to skip most positions quickly


def _index(items: list[bytes]) -> Windows:
    owner, text = [], []
    for k, item in enumerate(items):
        plain = folded(np.frombuffer(item, np.uint8)).tobytes()
        last = max(0, len(plain) - WINDOW)
        for start in sorted({*range(0, last, STEP), last}):
            if len(plain) >= Q:
                owner.append(k)
                text.append(plain[start : start + WINDOW])
    size = np.array([len(t) for t in text], np.int64)
    edits = np.minimum((size * EDIT_RATE).astype(np.int64), (size - Q) // Q)
    begins = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    many = np.maximum(size - Q + 1, 0)
    window = np.repeat(np.arange(len(text)), many)
    place = np.arange(len(window)) - np.repeat(np.cumsum(many) - many, many)
    at = begins[window] + place
    grams = Texts(np.frombuffer(b"".join(text), np.uint8), begins).hashes(at, at + Q)
    order = np.argsort(grams)
    seen = np.zeros(1 << _BITS, bool)
    seen[grams >> np.uint64(64 - _BITS)] = True
    return Windows(np.array(owner, np.int64), text, edits, grams[order], window[order], place[order], seen)


def aligned(window: bytes, region: bytes, centre: int, edits: int) -> tuple[int, int] | None:
    """Fewest edits that turn ``window`` into a part of ``region``, and where that part ends.

    The part begins within ``2 * edits`` of ``centre``; only diagonals in that
    band are filled in.  None if it takes more than ``edits``.
    """
    width, far = 4 * edits + 1, edits + 1
    cost = [0] * width
    for i, byte in enumerate(window):
        new, left = [far] * width, far
        for k in range(width):
            j = centre - 2 * edits + k + i
            best = min(left + 1, cost[k + 1] + 1 if k + 1 < width else far)
            if 0 <= j < len(region):
                best = min(best, cost[k] + (region[j] != byte))
            new[k] = left = min(best, far)
        cost = new
        if min(cost) >= far:
            return None
    best = min(cost)
    return best, centre - 2 * edits + cost.index(best) + len(window)


def _found(texts: Texts, index: Windows) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, item, start, end, edits) of each verified window."""
    at = np.arange(max(0, len(texts.data) - Q + 1))
    grams = texts.hashes(at, at + Q)
    at = at[index.seen[grams >> np.uint64(64 - _BITS)]]
    grams = grams[at]
    low, high = np.searchsorted(index.grams, grams, "left"), np.searchsorted(index.grams, grams, "right")
    many = high - low
    hit = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    at, window, place = np.repeat(at, many), index.window[hit], index.place[hit]
    doc = np.searchsorted(texts.offsets, at, "right") - 1
    inside = at + Q <= texts.offsets[doc + 1]
    at, window, place, doc = at[inside], window[inside], place[inside], doc[inside]
    edits = index.edits[window]
    band = 2 * edits + 1
    diagonal = at - place + WINDOW
    done = set()
    for shift in (0, 1):  # every run of edits + 1 diagonals lies in a band of one of the two grids
        group = (diagonal + shift * (edits + 1)) // band
        order = np.lexsort((at, group, window))
        g, w, d = group[order], window[order], doc[order]
        need = np.array([len(t) for t in index.text], np.int64)[w] + 1 - Q * (edits[order] + 1) if len(w) else w
        new = np.flatnonzero(np.concatenate([[True], (g[1:] != g[:-1]) | (w[1:] != w[:-1]) | (d[1:] != d[:-1])])) if len(w) else w
        size = np.diff(np.append(new, len(w)))
        for first in new[size >= need[new]] if len(w) else ():
            k = order[first]
            text, own = int(doc[k]), int(window[k])
            start, end = int(texts.offsets[text]), int(texts.offsets[text + 1])
            centre = int(at[k] - place[k])
            if (text, own, centre) in done:
                continue
            done.add((text, own, centre))
            e, length = int(edits[k]), len(index.text[own])
            left = max(start, centre - 2 * e)
            verified = aligned(index.text[own], texts.data[left : min(end, centre + length + 2 * e)].tobytes(), centre - left, e)
            if verified:
                stop = left + verified[1] - start
                yield text, int(index.item[own]), max(0, stop - length), min(stop, end - start), verified[0]


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[tuple[list, list[bytes]]]:
    names, texts, size = [], [], 0
    for row in benchmark.select(item, text).dropna().distinct().toLocalIterator():
        names.append(row[0])
        texts.append(row[1].encode())
        size += len(texts[-1])
        if size >= BLOCK_BYTES:
            yield names, texts
            names, texts, size = [], [], 0
    yield names, texts


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it.

    ``start`` and ``end`` are byte offsets of the stretch that the found
    windows cover, ``windows`` counts them and ``edits`` is the smallest
    number of edits of one.  Null and empty texts contain nothing; items
    shorter than a q-gram are never found.
    """
    slim = docs.select(key, text)
    key_type, item_type = slim.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    item_arrow = to_arrow_type(benchmark.schema[item].dataType)
    schema = f"`{key}` {key_type}, `{item}` {item_type}, start long, end long, windows long, edits long"

    def scan(names: list, items: list[bytes]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast((names, _index(items)))

        def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, index = shared.value
            for batch in rows:
                found: dict[tuple[int, int], list[int]] = {}
                for first, texts in chunks(batch.column(1)):
                    for t, own, start, end, edits in _found(Texts(folded(texts.data), texts.offsets), index):
                        old = found.get((first + t, own), [start, end, 0, edits])
                        found[first + t, own] = [min(start, old[0]), max(end, old[1]), old[2] + 1, min(edits, old[3])]
                if found:
                    at, own = zip(*found)
                    columns = [batch.column(0).take(pa.array(at)), pa.array([names[k] for k in own], item_arrow)]
                    columns += [pa.array(c, pa.int64()) for c in zip(*found.values())]
                    yield pa.RecordBatch.from_arrays(columns, [key, item, "start", "end", "windows", "edits"])

        return slim.mapInArrow(batches, schema)

    return reduce(DataFrame.unionAll, [scan(names, items) for names, items in _blocks(benchmark, item, text)])
