"""Native column expressions over crawler log text.

All of them are Catalyst expressions, so they run inside whole-stage
codegen; none goes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Levels the log grammar accepts, compared case-sensitively.
LOG_LEVELS = ["DEBUG", "INFO", "WARN", "ERROR"]

# Crawler stages the relational schema accepts.
LOG_STAGES = ["event_processing", "ght_data_retrieval", "api_client", "retriever", "ghtorrent", "geolocator"]

# Width limits of the relational schema, in characters, trailing spaces not counted.
TIMESTAMP_WIDTH = 25
DOWNLOADER_WIDTH = 15

# Line grammar: "<level>, <timestamp>, <downloader> -- <stage>.rb: <message>".
STAGE_MARK = ".rb: "
FIELD_SEP = ", "
STAGE_SEP = " -- "

API_STAGE = "api_client"
API_LEVELS = ["WARN", "INFO"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repo_key(message: Column | str) -> Column:
    """Repository key of a message.

    ``e`` is the message before its sixth '/' when it has six or more; else
    before its first '?'; else the message without its last character.  The
    key is ``e`` from the first 'http' onward, or '' when there is no 'http'
    or ``e`` ends before it.  Trailing prose is kept on purpose: the key is a
    textual cut, not a parsed URL.
    """
    m = _col(message)
    before_sixth = F.substring_index(m, "/", 6)
    # Failing both cuts, the message without its last character ('' for '').
    end = (
        F.when(before_sixth != m, before_sixth)
        .when(F.instr(m, "?") > 0, F.substring_index(m, "?", 1))
        .otherwise(m.substr(F.lit(1), F.greatest(F.length(m) - 1, F.lit(0))))
    )
    http = F.instr(m, "http")
    return F.when(m.isNull(), F.lit(None).cast("string")).when(http == 0, F.lit("")).otherwise(
        end.substr(http, F.greatest(F.length(end), F.lit(0)) + 1)
    )


def hour_of_day(timestamp: Column | str) -> Column:
    """Two characters right after the first 'T'; the first two without one."""
    ts = _col(timestamp)
    return ts.substr(F.instr(ts, "T") + 1, F.lit(2))


def log_date(timestamp: Column | str) -> Column:
    """First ten characters of the timestamp text, unparsed."""
    return _col(timestamp).substr(1, 10)


def access_key(message: Column | str) -> Column:
    """Eleven characters starting eight after the first 'Access'.

    Without 'Access' the position is 0, so characters 8 to 18 are taken:
    such junk keys rank like any other.
    """
    m = _col(message)
    return m.substr(F.instr(m, "Access") + 8, F.lit(11))


def request_url(message: Column | str) -> Column:
    """The text after the first 'URL: ' up to the next ', ' or the end; only for messages that hold 'URL: '."""
    m = _col(message)
    return F.substring_index(m.substr(F.instr(m, "URL: ") + 5, F.length(m)), ", ", 1)


def is_failed(message: Column | str, match: str = "contains") -> Column:
    """'Failed' anywhere in the message, or only at its start (``match='prefix'``)."""
    m = _col(message)
    if match == "contains":
        return m.contains("Failed")
    if match == "prefix":
        return m.startswith("Failed")
    raise ValueError(f"match must be 'contains' or 'prefix', not {match!r}")


def is_api_row(level: Column | str = "logging_level", stage: Column | str = "retrieval_stage") -> Column:
    """Successful or warned API calls: level WARN or INFO and stage api_client."""
    return _col(level).isin(API_LEVELS) & (_col(stage) == API_STAGE)
