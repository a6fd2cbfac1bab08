"""Native column expressions over social posts."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags the skew monitor tracks by default.
TRACKED_TAGS = ["#coronavirus", "#covid19"]

# Reposts carry this marker, matched case-sensitively anywhere in the text.
REPOST_MARK = "RT @"

# A tag is whole when no ASCII letter, digit or underscore touches it.
_WORD = "a-z0-9_"


def _tag_body(tag: str) -> str:
    body = tag[1:] if tag.startswith("#") else tag
    if not body:
        raise ValueError("empty tag")
    return body.lower()


def tag_pattern(tags: list[str] | tuple[str, ...] = tuple(TRACKED_TAGS)) -> str:
    """Regular expression matching any of ``tags`` as a whole tag in lower-cased text."""
    alternatives = "|".join(re.escape(_tag_body(t)) for t in tags)
    return f"(^|[^{_WORD}])#({alternatives})($|[^{_WORD}])"


def has_tag(text: Column | str, tags: list[str] | tuple[str, ...] = tuple(TRACKED_TAGS)) -> Column:
    """The text carries one of ``tags`` as a whole tag, ignoring case."""
    t = F.col(text) if isinstance(text, str) else text
    return F.lower(t).rlike(tag_pattern(tags))


def is_repost(text: Column | str) -> Column:
    """'RT @' anywhere in the text, case-sensitive."""
    t = F.col(text) if isinstance(text, str) else text
    return t.contains(REPOST_MARK)


def author_id(user: Column | str = "user") -> Column:
    """The author's id text, null when missing or empty."""
    u = F.col(user) if isinstance(user, str) else user
    ident = u.getField("id_str")
    return F.when(ident != "", ident)


def sample_hash(user_id: Column | str, seed: int) -> Column:
    """Seeded hash that orders users for the bottom-k sample.

    md5 of '<seed>:<user_id>' as hex text: the same in Spark and in SQL
    engines, independent of arrival order and of partitioning.
    """
    u = F.col(user_id) if isinstance(user_id, str) else user_id
    return F.md5(F.concat(F.lit(f"{seed}:"), u))
