"""Rule-based quality filter: a table of thresholds compiled into one Spark projection.

Every measure and every rule is a built-in column expression, so the whole
filter is a narrow step of the scan: no user function, no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[ \t-\r]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "are", "with",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "ein", "eine", "einen", "dem", "für",
    "le", "la", "les", "de", "des", "et", "un", "une", "du", "que", "qui", "dans", "est",
    "el", "los", "las", "y", "en", "por", "con", "para", "del", "al",
)


class Rule(NamedTuple):
    """A document of at least ``from_words`` words passes if ``low <= measure <= high``."""

    name: str
    measure: str
    low: float
    high: float
    from_words: int = 0


RULES = (
    Rule("length", "n_words", 10, float("inf")),
    Rule("repeated_words", "repeat_ratio", 0, 0.2),
    Rule("word_length", "mean_word_chars", 2, 25),
    Rule("symbols", "symbol_ratio", 0, 0.2),
    Rule("shouting", "exclamation_ratio", 0, 0.5),
    Rule("stop_words", "stop_word_ratio", 0.01, 1, 100),
    Rule("repeated_lines", "dup_line_ratio", 0, 0.5, 20),
)


def _repeated_words(words: Column, count: Column) -> Column:
    """Words covered by windows of five words that occur twice or more in ``words``."""
    hashes = F.transform(
        F.sequence(F.lit(0), count - WINDOW), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])
    )

    def covered(h: Column) -> Column:
        ordered = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        twice = F.transform(
            F.array(ordered),
            lambda all_: F.filter(
                all_, lambda x, k: (x["h"] == F.get(all_, k + 1)["h"]) | (x["h"] == F.get(all_, k - 1)["h"])
            ),
        )[0]
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        widths = F.transform(
            F.array(starts),
            lambda s: F.transform(s, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - x, F.lit(WINDOW)))),
        )[0]
        return F.aggregate(widths, F.lit(0), lambda a, b: a + b)

    # Most texts repeat no window; counting distinct hashes settles them without a sort.
    found = F.transform(
        F.array(hashes), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))
    )[0]
    return F.when(count >= WINDOW, found).otherwise(F.lit(0)).cast("long")


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``quality`` of counts and ratios; a null text counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    words, lines = F.col("__words"), F.col("__lines")
    split = docs.withColumns({
        "__words": F.filter(F.split(body, SPACES), lambda w: w != ""),
        "__lines": F.filter(F.split(body, "\n"), lambda line: F.regexp_replace(line, SPACES, "") != ""),
    })
    n = F.size(words)
    # A generator keeps later filters above the counts, which are then worked out once.
    counts = split.withColumn("__counts", F.explode(F.array(F.struct(
        n.cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_words(words, n).alias("n_repeat_words"),
        F.regexp_count(body, F.lit("!")).cast("long").alias("n_exclamations"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
    ))))
    c = F.col("__counts")

    def per(a: str, b: str, name: str) -> Column:
        return (c[a] / F.greatest(c[b], F.lit(1))).alias(name)

    return counts.withColumn("quality", F.struct(
        *[c[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        per("word_chars", "n_words", "mean_word_chars"),
        per("n_symbols", "n_words", "symbol_ratio"),
        per("n_exclamations", "n_words", "exclamation_ratio"),
        per("n_stop_words", "n_words", "stop_word_ratio"),
        per("n_dup_lines", "n_lines", "dup_line_ratio"),
        per("n_repeat_words", "n_words", "repeat_ratio"),
    )).drop("__words", "__lines", "__counts")


def _passes(rule: Rule) -> Column:
    value = F.col(f"quality.{rule.measure}")
    ok = value >= rule.low
    if rule.high != float("inf"):
        ok = ok & (value <= rule.high)
    return ok | (F.col("quality.n_words") < rule.from_words)


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with ``quality`` and ``failed_rules``, the names of the rules that each document breaks.

    Empty and null texts break the length rule.  Existing columns named
    ``quality`` or ``failed_rules`` are replaced.
    """
    broken = F.array_compact(F.array(*[F.when(~_passes(r), F.lit(r.name)) for r in rules]))
    return measured(docs, text).withColumn("failed_rules", broken)


def kept_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The documents that break no rule, with their columns unchanged."""
    columns = docs.columns
    marked = docs.select(F.struct("*").alias("__row"), F.col(text).alias("text"))
    return judged(marked, rules).filter(F.size("failed_rules") == 0).select(*[F.col("__row")[c].alias(c) for c in columns])
