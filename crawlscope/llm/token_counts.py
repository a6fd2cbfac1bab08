"""Token counts of documents under a unigram model of a given vocabulary.

Each pre-token (a word with the space before it, or other white space) is
split into the vocabulary's pieces with the highest total score.  The
distinct pre-tokens form a trie, and the best score up to a place is worked
out once per trie node, so words with the same beginning share the work.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crawlscope.llm.textbytes import SPACE, Texts, chunks

# A path's value is its score times this, less one per piece: equal scores prefer fewer pieces.
_PIECE = 1 << 24
_NEVER = -(1 << 60)
# Counts of pre-tokens that a task remembers; beyond it starts afresh.
_MEMORY = 1_000_000


class Vocabulary(NamedTuple):
    """Sorted hashes of the pieces, their values and the piece lengths that occur."""

    hashes: np.ndarray
    values: np.ndarray
    lengths: np.ndarray


def vocabulary(scores: Mapping[bytes, int]) -> Vocabulary:
    """From integer log-scores of pieces.  Every single byte must be among them."""
    pieces = list(scores)
    size = np.array([len(p) for p in pieces], np.int64)
    begins = np.concatenate([[0], np.cumsum(size)])
    hashes = Texts(np.frombuffer(b"".join(pieces), np.uint8), begins).hashes(begins[:-1], begins[1:])
    order = np.argsort(hashes)
    values = np.array([scores[p] for p in pieces], np.int64) * _PIECE - 1
    return Vocabulary(hashes[order], values[order], np.unique(size))


def ranked_vocabulary(path: str) -> dict[bytes, int]:
    """Scores from a file of ranked pieces (base64 text and rank per line).

    Such a file has no probabilities.  Ranks follow frequency, so the score
    is that of Zipf's law, ``-1000 * ln(rank + 1)``, rounded.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return {piece: -round(1000 * float(np.log(rank + 2))) for piece, rank in ranks.items()}


def pre_tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and texts of all pre-tokens; together they cover every byte."""
    starts, ends, first = texts.words()
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    before = np.maximum(starts - 1, 0)
    starts = starts - ((starts > texts.offsets[owner]) & (texts.data[before] == 32))
    edge = np.zeros(len(texts.data) + 1, bool)
    edge[starts] = edge[ends] = edge[texts.offsets] = True
    edges = np.flatnonzero(edge)
    return edges[:-1], edges[1:], np.searchsorted(texts.offsets, edges[:-1], "right") - 1


def piece_counts(texts: Texts, starts: np.ndarray, ends: np.ndarray, pieces: Vocabulary) -> np.ndarray:
    """Number of pieces in the best split of each (distinct) pre-token."""
    length = ends - starts
    base = np.cumsum(length + 1) - (length + 1)
    node = np.zeros(int((length + 1).sum()), np.int64)
    best = np.zeros(len(node) + 1, np.int64)
    made = 1  # node 0 is the root
    out = np.zeros(len(starts), np.int64)
    order = np.argsort(-length, kind="stable")
    longest = length[order]
    for depth in range(1, int(length.max(initial=0)) + 1):
        alive = order[: np.searchsorted(-longest, -depth, "right")]
        _, example, number = np.unique(texts.hashes(starts[alive], starts[alive] + depth), return_index=True, return_inverse=True)
        word = alive[example][:, None]
        sizes = pieces.lengths[pieces.lengths <= depth][None, :]
        end = starts[word] + depth
        hashes = texts.hashes(end - sizes, end)
        at = np.minimum(np.searchsorted(pieces.hashes, hashes), len(pieces.hashes) - 1)
        value = np.where(pieces.hashes[at] == hashes, pieces.values[at], _NEVER)
        best[made : made + len(word)] = (best[node[base[word] + depth - sizes]] + value).max(1)
        node[base[alive] + depth] = made + number
        done = length[alive] == depth
        out[alive[done]] = -best[made + number[done]] % _PIECE
        made += len(word)
    return out


def token_counts(docs: DataFrame, scores: Mapping[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_tokens`` and ``n_bytes`` of every document; null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary(scores))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in rows:
            for first, texts in chunks(batch.column(1)):
                starts, ends, owner = pre_tokens(texts)
                kinds, example, number = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
                at = np.minimum(np.searchsorted(known, kinds), max(0, len(known) - 1))
                new = known[at] != kinds if len(known) else np.ones(len(kinds), bool)
                found = np.zeros(len(kinds), np.int64)
                found[~new] = counts[at[~new]] if len(known) else 0
                found[new] = piece_counts(texts, starts[example[new]], ends[example[new]], shared.value)
                n = np.bincount(owner, found[number], len(texts.offsets) - 1).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first : first + len(n)], pa.array(n), pa.array(np.diff(texts.offsets))], [key, "n_tokens", "n_bytes"]
                )
                if len(known) > _MEMORY:
                    known, counts = kinds, found
                else:
                    known, counts = np.concatenate([known, kinds[new]]), np.concatenate([counts, found[new]])
                    order = np.argsort(known, kind="stable")
                    known, counts = known[order], counts[order]

    slim = docs.select(key, text)
    return slim.mapInArrow(batches, f"`{key}` {slim.schema[key].dataType.simpleString()}, n_tokens long, n_bytes long")
