"""Substring-containment join as equi-joins.

``containment_join`` pairs each text row with every pattern row whose value
occurs in the text as an exact, case-sensitive substring.  A pattern that
occurs several times in one text still gives one pair; repeated rows on
either side each form their own pairs; a null pattern never matches and an
empty pattern matches every text.

A theta join on ``contains`` would be a nested loop costing texts x
patterns.  Instead the text is searched for the beginnings of patterns:

* The beginning of a pattern is its length rounded down to three significant
  bits, so patterns of any length have only a few sizes of beginnings.
* A text emits one row for each place where a beginning may stand.  Patterns
  that start with the anchor ``http`` are looked for only where the text has
  it.  A small table of hashed beginnings rules out most places before a row
  is made.
* The rows are joined to the beginnings, which know the lengths of their
  patterns.  The substrings of these lengths are joined to the patterns.

A substring counts only at its first place in the text, which gives one pair
without comparing the rows of a text.  The pattern side is broadcast only when
its row count is under a checked limit; otherwise both sides shuffle and
adaptive execution splits hot values (a busy repository) across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ANCHOR = "http"
# At most this many pattern rows are broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000
# Hashed beginnings fall into this many slots; half of them full rule out too little to be worth a test.
SLOTS = 4096
# Characters looked at first where there is no anchor.
HEAD = 8

_AT, _BEGINNING, _LENGTHS, _CAND = "__at", "__beginning", "__lengths", "__cand"


@dataclass(frozen=True)
class Beginnings:
    """Beginnings of one size: the slots of their first characters and of the whole beginnings."""

    size: int
    anchored: bool
    heads: tuple[int, ...]
    slots: tuple[int, ...]


@dataclass(frozen=True)
class PatternProfile:
    """What the search needs to know about the pattern side."""

    beginnings: tuple[Beginnings, ...]
    rows: int


def _beginning_size(length: Column) -> Column:
    """``length`` with all but its three leading binary digits set to zero."""
    low = F.greatest(F.length(F.bin(length)) - 3, F.lit(0))
    return F.call_function("shiftleft", F.call_function("shiftright", length, low), low)


def _slot(text: Column) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(SLOTS)).cast("int")


def _in_slots(text: Column, slots: tuple[int, ...]) -> Column:
    return _slot(text).isin(list(slots)) if len(slots) <= SLOTS // 2 else F.lit(True)


def profile_patterns(patterns: DataFrame, pattern_col: str) -> PatternProfile:
    """Sizes and slots of the patterns' beginnings, and the number of non-null rows.

    The result is bounded by the number of sizes (four for each doubling of
    the length) and slots, never by the number of patterns.
    """
    p = F.col(pattern_col)
    size = _beginning_size(F.length(p))
    stats = (
        patterns.filter(p.isNotNull())
        .groupBy(size.alias("size"), p.startswith(ANCHOR).alias("anchored"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.collect_set(_slot(p.substr(F.lit(1), F.least(size, F.lit(HEAD))))).alias("heads"),
            F.collect_set(_slot(p.substr(F.lit(1), size))).alias("slots"),
        )
        .collect()
    )
    found = [Beginnings(r["size"], r["anchored"], tuple(sorted(r["heads"])), tuple(sorted(r["slots"]))) for r in stats]
    return PatternProfile(tuple(sorted(found, key=lambda b: (b.size, b.anchored))), sum(r["rows"] for r in stats))


def _anchor_positions(text: Column) -> Column:
    """1-based positions of every occurrence of the anchor in the text."""
    n = F.floor((F.length(text) - F.length(F.replace(text, F.lit(ANCHOR), F.lit("")))) / len(ANCHOR))
    return F.when(
        n > 0,
        F.aggregate(
            F.sequence(F.lit(1), n.cast("int")),
            F.array().cast("array<int>"),
            lambda acc, _: F.array_append(
                acc,
                F.call_function(
                    "locate", F.lit(ANCHOR), text, F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0)) + 1
                ),
            ),
        ),
    ).otherwise(F.array().cast("array<int>"))


def _begun(text: Column, at: Column, b: Beginnings) -> Column:
    """The place and the beginning of size ``b.size`` there; null if no pattern begins so."""
    cut = text.substr(at, F.lit(b.size))
    fits = at + b.size - 1 <= F.length(text)
    return F.when(
        fits & (cut.startswith(ANCHOR) == b.anchored) & _in_slots(cut, b.slots),
        F.struct(at.alias(_AT), cut.alias(_BEGINNING)),
    )


def _unanchored(text: Column, b: Beginnings) -> Column:
    """What ``_begun`` finds at the places of ``text`` whose first characters begin a pattern."""
    last = F.length(text) - b.size + 1
    places = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    heads = F.filter(places, lambda at: _in_slots(text.substr(at, F.lit(min(HEAD, b.size))), b.heads))
    return F.transform(heads, lambda at: _begun(text, at, b))


def starts(text: Column, profile: PatternProfile) -> Column:
    """Places of ``text`` where a pattern may begin, as structs of position and beginning; null for a null text."""
    anchored = [b for b in profile.beginnings if b.anchored]
    parts = []
    if anchored:
        each = F.transform(_anchor_positions(text), lambda at: F.array(*[_begun(text, at, b) for b in anchored]))
        parts.append(F.flatten(each))
    for b in profile.beginnings:
        if b.size == 0:
            parts.append(F.array(F.struct(F.lit(1).alias(_AT), F.lit("").alias(_BEGINNING))))
        elif not b.anchored:
            parts.append(_unanchored(text, b))
    if not parts:
        return F.array().cast(f"array<struct<{_AT}:int,{_BEGINNING}:string>>")
    # A null text has no substrings, not even the empty one.
    return F.when(text.isNotNull(), F.filter(F.concat(*parts), lambda s: s.isNotNull()))


def _substrings(text: Column) -> Column:
    """Substrings with the length of a pattern that begins at ``_AT``, unless they stand earlier in the text too."""
    at = F.col(_AT)
    fitting = F.filter(_LENGTHS, lambda n: at + n - 1 <= F.length(text))
    cuts = F.transform(fitting, lambda n: text.substr(at, n))
    return F.filter(cuts, lambda cut: F.instr(text, cut) == at)


def _beginnings(patterns: DataFrame, pattern_col: str) -> DataFrame:
    """Each beginning with the lengths of its patterns, which are less than a quarter longer."""
    n = F.length(pattern_col)
    beginning = F.col(pattern_col).substr(F.lit(1), _beginning_size(n)).alias(_BEGINNING)
    return patterns.groupBy(beginning).agg(F.collect_set(n).alias(_LENGTHS))


def containment_join(
    texts: DataFrame,
    text_col: str,
    patterns: DataFrame,
    pattern_col: str,
    profile: PatternProfile | None = None,
    broadcast_row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Every (text row, pattern row) pair where the pattern occurs in the text.

    Output columns are the text columns followed by the pattern columns;
    column names of the two sides must not clash.
    """
    if profile is None:
        profile = profile_patterns(patterns, pattern_col)
    pats = patterns.filter(F.col(pattern_col).isNotNull())
    begun = _beginnings(pats, pattern_col)
    if profile.rows <= broadcast_row_limit:
        pats, begun = F.broadcast(pats), F.broadcast(begun)
    text = F.col(text_col)
    found = texts.select("*", F.inline(starts(text, profile))).join(begun, _BEGINNING)
    cut = found.select(*texts.columns, F.explode(_substrings(text)).alias(_CAND))
    return cut.join(pats, cut[_CAND] == pats[pattern_col], "inner").drop(_CAND)


def matching_text_values(
    texts: DataFrame,
    text_col: str,
    patterns: DataFrame,
    pattern_col: str,
    profile: PatternProfile | None = None,
    broadcast_row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Distinct text values that contain at least one pattern.

    Callers semi- or anti-join their rows to this on the text column, so
    identical texts are decided once and no row identifier is needed.
    """
    values = patterns.select(F.col(pattern_col).alias("__pattern")).distinct()
    distinct_texts = texts.select(text_col).distinct()
    pairs = containment_join(distinct_texts, text_col, values, "__pattern", profile, broadcast_row_limit)
    return pairs.select(text_col).distinct()


def count_containing(
    texts: DataFrame,
    text_col: str,
    keep: list[str],
    patterns: DataFrame,
    pattern_col: str,
    flag: str = "contains_pattern",
    profile: PatternProfile | None = None,
    broadcast_row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Number of text rows (``frequency``) per value of ``keep`` and ``flag``: does the text contain any pattern?

    With a broadcastable pattern side the substrings of each text are looked
    up in the broadcast pattern set and OR-ed back together by a digest of the
    text.  Equal texts are combined before the shuffle, and a task that runs
    again after a lost executor gives the same digests.  Otherwise the
    distinct matching texts are found with ``matching_text_values`` and
    joined back on the text.
    """
    if profile is None:
        profile = profile_patterns(patterns, pattern_col)
    if profile.rows > broadcast_row_limit:
        matched = matching_text_values(texts, text_col, patterns, pattern_col, profile, broadcast_row_limit)
        marked = texts.join(matched.withColumn("__hit", F.lit(True)), text_col, "left")
        hit = F.coalesce("__hit", F.lit(False)).alias(flag)
        return marked.groupBy(*keep, hit).agg(F.count(F.lit(1)).alias("frequency"))
    values = patterns.filter(F.col(pattern_col).isNotNull()).select(F.col(pattern_col).alias(_CAND)).distinct()
    begun = F.broadcast(_beginnings(values, _CAND))
    rows = texts.select(*keep, F.xxhash64(text_col).alias("__digest"), F.col(text_col).alias("__text"))
    found = rows.select("*", F.posexplode_outer(starts(F.col("__text"), profile)).alias("__start", "__found"))
    found = found.select("*", "__found.*").join(begun, _BEGINNING, "left")
    cut = found.select(*keep, "__digest", "__start", F.posexplode_outer(_substrings(F.col("__text"))).alias("__pos", _CAND))
    # True once for each text row.
    first = (F.coalesce("__start", F.lit(0)) == 0) & (F.coalesce("__pos", F.lit(0)) == 0)
    by_text = cut.join(F.broadcast(values.withColumn("__hit", F.lit(True))), _CAND, "left").groupBy(*keep, "__digest").agg(
        F.max(F.coalesce("__hit", F.lit(False))).alias(flag), F.count_if(first).alias("__rows")
    )
    return by_text.groupBy(*keep, flag).agg(F.sum("__rows").alias("frequency"))
