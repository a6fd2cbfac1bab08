"""Decoding of monitor messages ('surprise|users|count' or 'surprise|users')."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, point and exponent, white space around.
DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Non-finite spellings, any case, optional sign.
NON_FINITE = r"(?i)^\s*[+-]?(nan|inf|infinity)\s*$"
# An optionally signed integer, white space around.
INTEGER = r"^\s*[+-]?\d+\s*$"

_SPACE = r"^\s+|\s+$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, _SPACE, "")


def decode_float(text: Column) -> Column:
    """The float a field spells, or null when it is not a number."""
    stripped = F.lower(_strip(text))
    special = (
        F.when(stripped.contains("nan"), F.lit(float("nan")))
        .when(stripped.startswith("-"), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return (
        F.when(text.rlike(DECIMAL), _strip(text).try_cast("double"))
        .when(text.rlike(NON_FINITE), special)
    )


def decode_long(text: Column) -> Column:
    """The BIGINT a field spells, or null when it is not one (overflow included)."""
    return F.when(text.rlike(INTEGER), _strip(text).try_cast("long"))


def metric_fields(data: Column) -> Column:
    """The message split at every '|'."""
    return F.split(data, r"\|", -1)
