"""How filters of a corpus interact: what each removes alone, after others, and in every order.

Documents are first counted by the set of filters that they fail, so a corpus
shrinks to a few cells per part.  A walk over all subsets of filters in Gray
code order then toggles one filter at a time.  Each cell carries the number of
active filters that it fails; the documents of a cell survive while that is
zero.  The survivors of every subset are stored, and any step of any order is
the difference of two of them.
"""

from __future__ import annotations

from itertools import permutations
from string import ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[ \t-\r]+"


def _text_failures(text: Column) -> list[Column]:
    """Too short, too repetitive, shouting, and markup-like: the filters that need nothing but the text."""
    words = F.array_remove(F.split(text, SPACES), "")
    n, kinds = F.size(words), F.size(F.array_distinct(words))
    return [
        n < 100,
        100 * kinds < 80 * n,
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.char_length(text),
        text.rlike("[#$%&*|]"),
    ]


def failure_cells(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Number of documents, good ones and toxic ones per ``part`` and ``mask`` of failed filters.

    The last filter fails a text that a smaller ``key`` has too.  Rows without
    a key come after all others, and rows with equal key and text don't make
    each other copies.  Null texts are empty, null parts the empty string.
    Copies of one text are counted before they meet, however many there are.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    bits = sum((F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(_text_failures(body))), F.lit(0))
    rows = docs.select(
        F.col(key).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        bits.alias("bits"), F.xxhash64(body).alias("h"), F.xxhash64(F.lit(1), body).alias("g"),
    )
    marks = labels.groupBy(F.col(key).alias("id")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    cell = ["part", "bits", "good", "toxic"]
    rows = rows.join(marks, "id", "left").fillna(False, ["good", "toxic"])
    rows = rows.groupBy("id", "h", "g", *cell).agg(F.count("*").alias("n"))
    order = F.struct(F.col("id").isNull().alias("last"), "id")
    copies = rows.groupBy("h", "g", *cell).agg(F.sum("n").alias("n"), F.min(F.struct(order.alias("order"), "n")).alias("first"))
    # A handful of rows per text: one for each part and label.
    least = copies.groupBy("h", "g").agg(F.min("first.order").alias("least"))
    copies = copies.join(least, ["h", "g"])
    kept = F.when(F.col("first.order") == F.col("least"), F.col("first.n")).otherwise(0)
    both = F.array(
        F.struct(F.col("bits").alias("mask"), kept.alias("n")),
        F.struct((F.col("bits") + 16).alias("mask"), (F.col("n") - kept).alias("n")),
    )
    found = copies.select("part", "good", "toxic", F.explode(both).alias("cell")).select("part", "good", "toxic", "cell.*")
    return found.groupBy("part", "mask").agg(
        F.sum("n").alias("docs"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
    )


def survivors(cells: np.ndarray) -> np.ndarray:
    """What each subset of filters leaves; ``cells`` has a row of counts for every mask of failed filters."""
    masks = np.arange(len(cells))
    failing = np.zeros(len(cells), np.int64)  # active filters that each cell fails
    left = cells.sum(0)
    states = np.empty_like(cells)
    states[0] = left
    active = 0
    for step in range(1, len(cells)):
        toggled = step & -step
        hit = (masks & toggled) > 0
        if active & toggled:
            failing[hit] -= 1
            left = left + cells[hit & (failing == 0)].sum(0)
        else:
            left = left - cells[hit & (failing == 0)].sum(0)
            failing[hit] += 1
        active ^= toggled
        states[active] = left
    return states


def _orders(filters: int):
    """A function from one part's cells to a row for every order of the filters and step in it."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        cells = np.zeros((1 << filters, 3), np.int64)
        np.add.at(cells, group["mask"].to_numpy(), group[["docs", "good", "toxic"]].to_numpy(np.int64))
        states = survivors(cells)
        masks = np.arange(len(cells))
        fails = [int(cells[(masks >> f) & 1 > 0, 0].sum()) for f in range(filters)]
        rows, total = [], [0] * filters
        for order in permutations(range(filters)):
            active = 0
            for step, f in enumerate(order, 1):
                lost = states[active] - states[active | 1 << f]
                active |= 1 << f
                total[f] += int(lost[0])
                name = "".join(ascii_uppercase[k] for k in order)
                rows.append([name, step, states[active, 0], lost[0], fails[f] - lost[0], cells[1 << f, 0], lost[1], lost[2], f])
        out = pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"])
        out["shapley"] = out["shapley"].map(dict(enumerate(total)))
        out.insert(0, "part", group["part"].iloc[0])
        return out

    return run


def interactions(cells: DataFrame, filters: int = 5) -> DataFrame:
    """One row per part, order of the ``filters`` and step: what that step keeps and removes.

    ``filter_order`` names filters by letter, the lowest bit of ``mask`` first.
    ``redundant`` counts documents that fail the step's filter but were gone
    before, ``unique_fails`` those that fail no other, and ``shapley`` what the
    filter removes over all orders.  A part has at most ``2**filters`` cells.
    """
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in counts)
    return cells.groupBy("part").applyInPandas(_orders(filters), schema)
