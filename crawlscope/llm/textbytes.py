"""Words, shingles and substring hashes of many texts at once, over their UTF-8 bytes.

Words are maximal runs without the six ASCII white-space characters
(space and U+0009 to U+000D).  All of these are single bytes in UTF-8, so
texts are never decoded.  Hashes are 64-bit; equal hashes are taken as
equal strings, which fails for one pair in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of the hash base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        row = np.full(1 << bits, base, np.uint64)
        row[0] = 1
        out.append(np.cumprod(row))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Texts:
    """Some whole texts: their bytes end to end, and where each begins (one offset more than texts)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data = LOWER[data] if lower else data
        self.offsets = offsets
        self._sums: np.ndarray | None = None

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each start to its end (exclusive), in constant time each."""
        power, inverse = _powers(max(16, int(len(self.data)).bit_length()))
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_CODES[self.data] * power[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and the number of the first word of each text (one more than texts)."""
        space = SPACE[self.data]
        before = np.ones(len(space) + 1, bool)
        before[1:] = space
        before[self.offsets] = True  # a text ends a word
        inside = ~space
        starts = np.flatnonzero(inside & before[:-1])
        after = np.ones(len(space) + 1, bool)
        after[:-1] = space
        after[self.offsets] = True
        ends = np.flatnonzero(inside & after[1:]) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


def chunks(column: pa.Array, limit: int = CHUNK_BYTES, lower: bool = False) -> Iterator[tuple[int, Texts]]:
    """Runs of rows with about ``limit`` bytes of text, as (first row, texts); null is an empty text.

    A text is never split, so memory follows the longest text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, places, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield first, Texts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], lower)
        first = last


def shingles(texts: Texts, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and the number of the first one of each text.

    A text with fewer words, but at least one, has its whole word sequence as one shingle.
    """
    starts, ends, first = texts.words()
    word = texts.hashes(starts, ends)
    counts = np.diff(first)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(counts)), sizes)
    at = first[owner] + np.arange(begins[-1]) - begins[owner]
    stop = first[owner + 1]
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        here = at + k
        out = mix(out + np.where(here < stop, word[np.minimum(here, len(word) - 1)], np.uint64(k)) if len(word) else out)
    return out, begins
