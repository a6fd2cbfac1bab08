"""Repair of chat transcripts: find broken turns, and edit each conversation into an alternating one.

A task reads its conversations twice in one pass: first a few numbers for each
turn, from which the edits follow, then the texts one by one.  So it holds
about 300 bytes a turn and one batch of texts, never a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlscope.llm.turn_edits import ASSISTANT, BLANK, DUPLICATE, FINE, OTHER, SYSTEM, TRUNCATED, USER, cheapest_edits

SPACES = " \t\n\x0b\x0c\r"
CHUNK_TURNS = 50_000  # turns whose edits are searched at once; a longer conversation stands alone
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _twice(rows: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """All turns by conversation in order, without their texts, and then again with them."""
    said = rows.select(
        F.col(key).alias("id"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    order = Window.partitionBy("id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    said = said.withColumn("place", F.row_number().over(order)).withColumn("part", F.explode(F.array(F.lit(0), F.lit(1))))
    first, last = F.substring("role", 1, 1), F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    initial = F.when(first == "u", USER).when(first == "a", ASSISTANT).when(first == "s", SYSTEM).otherwise(OTHER)
    fault = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), FINE).otherwise(TRUNCATED)
    brief = F.col("part") == 0
    numbers = F.when(brief, F.struct(initial.alias("role"), fault.alias("fault"), F.xxhash64("role", "text").alias("h"), F.xxhash64(F.lit(1), "role", "text").alias("g")))
    return said.select(
        "part", "id", "place", "turn", numbers.alias("numbers"),
        F.when(~brief, F.col("role")).alias("role"), F.when(~brief, F.col("text")).alias("text"),
    ).sortWithinPartitions("part", "id", "place")


def _judged(place: np.ndarray, turn: np.ndarray, known: np.ndarray, role: np.ndarray, fault: np.ndarray, h: np.ndarray, g: np.ndarray):
    """Offsets, counts and edits of the conversations whose turns these are; a conversation starts at place 1."""
    starts = np.flatnonzero(place == 1)
    offsets = np.append(starts, len(place))
    own = np.cumsum(place == 1) - 1
    order = np.lexsort((place, g, h, own))
    again = np.zeros(len(place), bool)
    same = (own[order[1:]] == own[order[:-1]]) & (h[order[1:]] == h[order[:-1]]) & (g[order[1:]] == g[order[:-1]])
    again[order[1:][same]] = True
    fault = np.where(again & (fault != BLANK), DUPLICATE, fault)
    before = np.where(place[1:] > 1, role[:-1], -1)
    legal = ((before == SYSTEM) | (before == ASSISTANT)) & (role[1:] == USER) | (before == USER) & (role[1:] == ASSISTANT)
    illegal = np.append(False, (before >= 0) & ~legal)
    new = known & np.append(True, (place[1:] == 1) | (turn[1:] != turn[:-1]) | ~known[:-1])
    low = np.minimum.reduceat(np.where(known, turn, np.iinfo(np.int64).max), starts)
    high = np.maximum.reduceat(np.where(known, turn, np.iinfo(np.int64).min), starts)
    some = np.logical_or.reduceat(known, starts)

    def total(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask.astype(np.int64), starts)

    edits = cheapest_edits(np.diff(offsets), role, fault)
    gaps = np.where(some, np.where(some, high - low, 0) + 1 - total(new), 0)
    return [gaps, total(fault == BLANK), total(fault == DUPLICATE), total(fault == TRUNCATED), total(illegal), edits.cost], edits


def _plans(columns: list[np.ndarray]) -> Iterator[tuple[str, list[int]]]:
    """Edit letters and counts of each conversation, in order."""
    starts = np.append(np.flatnonzero(columns[0] == 1), len(columns[0]))
    k = 0
    while k < len(starts) - 1:
        stop = max(k + 1, int(np.searchsorted(starts, starts[k] + CHUNK_TURNS, "right")) - 1)
        counts, edits = _judged(*(c[starts[k] : starts[stop]] for c in columns))
        letters = edits.letters.tobytes().decode()
        for n in range(stop - k):
            yield letters[edits.offsets[n] : edits.offsets[n + 1]], [int(c[n]) for c in counts]
        k = stop


def _numbers(batch: pa.RecordBatch) -> list[np.ndarray]:
    turn, numbers = batch.column(3), batch.column(4)
    return [
        batch.column(2).to_numpy().astype(np.int64), turn.fill_null(0).to_numpy(), turn.is_valid().to_numpy(zero_copy_only=False),
        *(numbers.field(k).to_numpy().astype(np.int64) for k in range(4)),
    ]


def _repaired(letters: str, turns: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """Letter, role and text of every turn that the edits leave."""
    last = ""
    for letter in letters:
        _, role, text = next(turns) if letter != "I" else (None, "", "")
        if letter == "D":
            continue
        if letter != "K":
            role = "assistant" if last == "u" else "user"
        last = role[:1]
        yield letter, role, text


def _reader(emit: Callable, close: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn a task's rows into those that ``emit`` makes of each conversation; ``close`` packs them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, texts = [], None
        for batch in batches:
            split = int(np.searchsorted(batch.column(0).to_numpy(), 1))
            if split:
                numbers.append(_numbers(batch.slice(0, split)))
            if split < len(batch):
                texts = batch.slice(split)
                break
        if texts is None:
            return

        said = (tuple(v.as_py() for v in row) for part in chain([texts], batches) for row in zip(part.column(1), part.column(5), part.column(6)))
        done, size = [], 0
        for letters, counts in _plans([np.concatenate(c) for c in zip(*numbers)]):
            head = next(said)
            for row in emit(head[0], letters, counts, _repaired(letters, chain([head], said))):
                done.append(row)
                size += len(row[-1])
                if len(done) >= 10_000 or size > 16 << 20:
                    yield close(done)
                    done, size = [], 0
        yield close(done)

    return run


def _packed(schema: pa.Schema) -> Callable[[list[tuple]], pa.RecordBatch]:
    return lambda rows: pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _summary(key: object, letters: str, counts: list[int], turns: Iterator[tuple[str, str, str]]) -> Iterator[tuple]:
    digest = hashlib.sha256()
    for k, (_, role, text) in enumerate(turns):
        digest.update(("\n" if k else "").encode() + f"{role}:{text}".encode())
    yield (key, *counts, digest.hexdigest(), letters)


def _turns(key: object, letters: str, counts: list[int], turns: Iterator[tuple[str, str, str]]) -> Iterator[tuple]:
    for k, (letter, role, text) in enumerate(turns):
        yield key, k, letter, role, text


def _key_type(rows: DataFrame, key: str) -> tuple[str, pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type

    kind = rows.schema[key].dataType
    return kind.simpleString(), to_arrow_type(kind)


def audits(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, its cheapest edits and a digest of what they leave.

    Turns stand by ``turn``, missing numbers first, equal ones by role and text.
    A turn is ``blank``, a ``duplicate`` of an earlier one, or ``truncated``;
    the first that applies counts.  ``gaps`` are missing turn numbers and
    ``illegal`` neighbours whose roles may not follow each other.  ``audit``
    holds the letters of the edits (see ``turn_edits``), ``repaired_sha256`` the
    digest of the repaired ``role:text`` lines.  Missing roles and texts are
    empty; rows without a key form one conversation.
    """
    name, arrow = _key_type(rows, key)
    schema = pa.schema([("id", arrow), *((c, pa.int64()) for c in COUNTS), ("repaired_sha256", pa.string()), ("audit", pa.string())])
    spark_schema = f"id {name}, " + ", ".join(f"{c} long" for c in COUNTS) + ", repaired_sha256 string, audit string"
    found = _twice(rows, key, turn, role, text).mapInArrow(_reader(_summary, _packed(schema)), spark_schema)
    return found.select(F.col("id").alias(key), *COUNTS, "audit", "repaired_sha256")


def repaired_turns(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations, one row per turn: ``key``, ``place`` from 0, ``edit``, ``role`` and ``text``.

    Order, faults and odd rows are treated as in ``audits``.
    """
    name, arrow = _key_type(rows, key)
    schema = pa.schema([("id", arrow), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    found = _twice(rows, key, turn, role, text).mapInArrow(_reader(_turns, _packed(schema)), f"id {name}, place long, edit string, role string, text string")
    return found.withColumnRenamed("id", key)
