"""Reports over the parsed crawler log and the repository watchlist.

Each function takes DataFrames and returns a DataFrame; nothing is
collected.  ``logs`` is the five-column log table (see
``crawlscope.sources.crawl_log.ingest_logs``); ``lines`` is the raw landed
table (value, file_name, line_no); ``watchlist`` has at least ``id`` and
``url`` as text.

Counting is always a hash aggregate with map-side partial aggregation, and
rankings are ``TakeOrderedAndProject``; both stay bounded when one key holds
a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlscope.functions.logtext import (
    access_key,
    hour_of_day,
    is_api_row,
    is_failed,
    log_date,
    repo_key,
)
from crawlscope.operators.containment import (
    containment_join,
    count_containing,
)
from crawlscope.operators.ranking import count_by, ranked_counts, top_k
from crawlscope.sources.crawl_log import parse_log_lines

REPOS_MARK = "repos/"
GEOLOCATOR = "geolocator"


def _n(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def api_rows(logs: DataFrame) -> DataFrame:
    """Successful or warned API calls."""
    return logs.filter(is_api_row())


def api_repo_rows(logs: DataFrame) -> DataFrame:
    """API rows that name a repository."""
    return api_rows(logs).filter(F.col("operation_part").contains(REPOS_MARK))


# --- simple counts ---------------------------------------------------------

def record_count(logs: DataFrame) -> DataFrame:
    """Rows of the parsed log, repeats counted."""
    return _n(logs)


def warning_count(logs: DataFrame) -> DataFrame:
    """Rows whose level is exactly WARN."""
    return _n(logs.filter(F.col("logging_level") == "WARN"))


def level_stage_counts(logs: DataFrame) -> DataFrame:
    """Rows per (level, stage): the basic traffic breakdown."""
    return count_by(logs, ["logging_level", "retrieval_stage"])


def hourly_counts(logs: DataFrame) -> DataFrame:
    """Rows per hour-of-day text, all dates pooled."""
    return count_by(logs, [hour_of_day("timestamp").alias("hour")])


def busiest_hour(logs: DataFrame) -> DataFrame:
    """The hour of day with the most rows."""
    return top_k(hourly_counts(logs), "hour", k=1)


def daily_downloader_counts(logs: DataFrame) -> DataFrame:
    """Rows per (date text, downloader)."""
    return count_by(logs, [log_date("timestamp").alias("date"), "downloader_id"])


# --- downloaders -------------------------------------------------------------

def _api_client(logs: DataFrame) -> DataFrame:
    return logs.filter(F.col("retrieval_stage") == "api_client")


def top_clients(logs: DataFrame, k: int = 10) -> DataFrame:
    """Downloaders with the most api_client rows, at any level."""
    return ranked_counts(_api_client(logs), F.col("downloader_id"), "downloader_id", k)


def top_failing_clients(logs: DataFrame, k: int = 10, match: str = "contains") -> DataFrame:
    """Downloaders with the most failed api_client rows."""
    failed = _api_client(logs).filter(is_failed("operation_part", match))
    return ranked_counts(failed, F.col("downloader_id"), "downloader_id", k)


def downloader_failure_rates(logs: DataFrame) -> DataFrame:
    """Per downloader: api_client rows, failed ones and the failure share."""
    return (
        _api_client(logs)
        .groupBy("downloader_id")
        .agg(
            F.count(F.lit(1)).alias("api_rows"),
            F.count(F.when(is_failed("operation_part"), 1)).alias("failed_rows"),
        )
        .withColumn("failure_rate", F.col("failed_rows").cast("double") / F.col("api_rows"))
    )


_TOTAL_MS = r"Total: (\d+) ms"
# Rank accuracy of the latency percentiles (relative rank error about 1/accuracy).
LATENCY_ACCURACY = 10_000


def request_latency_by_downloader(logs: DataFrame, accuracy: int = LATENCY_ACCURACY) -> DataFrame:
    """Per downloader: timed API requests and their 'Total: <n> ms' times.

    ``requests``, ``mean_ms`` and ``max_ms`` are exact; ``p50_ms`` and
    ``p95_ms`` come from a bounded percentile sketch, so a very busy
    downloader never has all its times gathered in one task.
    """
    ms = F.regexp_extract("operation_part", _TOTAL_MS, 1)
    timed = _api_client(logs).select("downloader_id", F.when(ms != "", ms.try_cast("long")).alias("_ms")).filter(
        F.col("_ms").isNotNull()
    )
    q = F.percentile_approx("_ms", [0.5, 0.95], accuracy)
    return timed.groupBy("downloader_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("_ms").alias("mean_ms"),
        F.max("_ms").alias("max_ms"),
        q[0].alias("p50_ms"),
        q[1].alias("p95_ms"),
    )


_LIMIT_NOTE = "Request limit reached"
_LIMIT = r"^Request limit reached for key (\S+), waiting (\d+) s"


def rate_limit_waits(logs: DataFrame) -> DataFrame:
    """Per downloader and date text: API rate-limit notes, seconds waited and keys hit.

    A note reads 'Request limit reached for key <key>, waiting <n> s';
    notes that do not follow that form still count, without a key or a wait.
    """
    notes = _api_client(logs).filter(F.col("operation_part").startswith(_LIMIT_NOTE))
    key = F.regexp_extract("operation_part", _LIMIT, 1)
    wait = F.regexp_extract("operation_part", _LIMIT, 2)
    return notes.groupBy("downloader_id", log_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("limit_notes"),
        F.coalesce(F.sum(F.when(wait != "", wait.try_cast("long"))), F.lit(0)).cast("long").alias("wait_seconds"),
        F.count_distinct(F.when(key != "", key)).alias("keys"),
    )


_STATUS = r"Status code: (\d+)"


def failure_status_codes(logs: DataFrame) -> DataFrame:
    """Failed api_client requests per downloader and HTTP status code ('Status code: <n>').

    Failed messages without a status code count under a null code.
    """
    code = F.regexp_extract("operation_part", _STATUS, 1)
    failed = _api_client(logs).filter(is_failed("operation_part"))
    return count_by(failed, ["downloader_id", F.when(code != "", code).alias("status_code")])


_CACHE_HIT = "Cache hit for "


def cache_hit_share(logs: DataFrame) -> DataFrame:
    """Per downloader and date text: api_client lines, cache hits among them and their share."""
    return (
        _api_client(logs)
        .groupBy("downloader_id", log_date("timestamp").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("api_lines"),
            F.count(F.when(F.col("operation_part").startswith(_CACHE_HIT), 1)).alias("cache_hits"),
        )
        .withColumn("hit_share", F.col("cache_hits").cast("double") / F.col("api_lines"))
    )


# --- repositories -------------------------------------------------------------

def repo_keys(logs: DataFrame) -> DataFrame:
    """The repository key of every log message, as a reusable column."""
    return logs.select("downloader_id", "operation_part", repo_key("operation_part").alias("repo_key"))


def distinct_repos(logs: DataFrame) -> DataFrame:
    """Distinct repository keys among API rows naming a repository."""
    return api_repo_rows(logs).agg(F.count_distinct(repo_key("operation_part")).alias("n"))


def approx_distinct_repos(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of ``distinct_repos`` (relative std. error ``rsd``).

    The sketch is a fixed-size aggregation buffer merged across tasks, so it
    needs no shuffle of the keys themselves.
    """
    return api_repo_rows(logs).agg(
        F.approx_count_distinct(repo_key("operation_part"), rsd).cast("double").alias("n")
    )


def client_repos(logs: DataFrame, downloader: str = "ghtorrent-22") -> DataFrame:
    """Distinct repository keys among one downloader's API rows naming a repository."""
    return distinct_repos(logs.filter(F.col("downloader_id") == downloader))


def top_repos(logs: DataFrame, k: int = 10) -> DataFrame:
    """Repositories most requested by API rows."""
    return ranked_counts(api_repo_rows(logs), repo_key("operation_part"), "repo", k)


def most_warned_repo(logs: DataFrame) -> DataFrame:
    """Repository key seen most often in warned api_client rows."""
    warned = logs.filter(
        (F.col("logging_level") == "WARN")
        & (F.col("retrieval_stage") == "api_client")
        & F.col("operation_part").contains(REPOS_MARK)
    )
    return ranked_counts(warned, repo_key("operation_part"), "repo", 1)


def repo_request_counts(logs: DataFrame) -> DataFrame:
    """Per repository key: api_client requests, failed ones and distinct downloaders."""
    rows = _api_client(logs).filter(F.col("operation_part").contains(REPOS_MARK))
    return (
        rows.groupBy(repo_key("operation_part").alias("repo"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(is_failed("operation_part"), 1)).alias("failed"),
            F.count_distinct("downloader_id").alias("downloaders"),
        )
    )


# --- access keys --------------------------------------------------------------

def _failed_outside_geolocator(logs: DataFrame, match: str) -> DataFrame:
    return logs.filter((F.col("retrieval_stage") != GEOLOCATOR) & is_failed("operation_part", match))


def failing_access_key_counts(logs: DataFrame, match: str = "contains") -> DataFrame:
    """Failed messages per access key outside the geolocator stage."""
    return count_by(_failed_outside_geolocator(logs, match), [access_key("operation_part").alias("access_key")])


def top_failing_access_keys(logs: DataFrame, k: int = 10, match: str = "contains") -> DataFrame:
    """Access keys with the most failed messages outside the geolocator stage."""
    return top_k(failing_access_key_counts(logs, match), "access_key", k=k)


def failing_access_key_trend(logs: DataFrame, match: str = "contains") -> DataFrame:
    """Failed messages per (date text, access key) outside the geolocator stage.

    Shows when a key starts failing; the date is the first ten characters of
    the timestamp, unparsed, as in ``daily_downloader_counts``.
    """
    return count_by(
        _failed_outside_geolocator(logs, match),
        [log_date("timestamp").alias("date"), access_key("operation_part").alias("access_key")],
    )


# --- raw lines ------------------------------------------------------------------

def duplicate_log_lines(lines: DataFrame) -> DataFrame:
    """Line values stored more than once, with copy and file counts."""
    return (
        lines.groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("file_name").alias("files"))
        .filter(F.col("copies") >= 2)
    )


_FILE_HOUR = r"^crawl/(\d{4}-\d{2}-\d{2})/(\d{2})/"
_LINE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"


def late_log_lines(lines: DataFrame) -> DataFrame:
    """Kept lines whose own time precedes the hour of the file that delivered them.

    Both times are zone-free (TIMESTAMP_NTZ): the file hour comes from the
    ``crawl/YYYY-MM-DD/HH/`` path and the line time from the first 19
    characters of its timestamp, the zone suffix ignored.
    """
    kept = parse_log_lines(lines.select("file_name", "line_no", "value")).filter(F.col("reject_reason").isNull())
    file_hour = F.concat(
        F.regexp_extract("file_name", _FILE_HOUR, 1), F.lit(" "),
        F.regexp_extract("file_name", _FILE_HOUR, 2), F.lit(":00:00"),
    ).try_cast("timestamp_ntz")
    head = F.col("timestamp").substr(1, 19)
    line_time = F.when(head.rlike(_LINE_TIME), F.replace(head, F.lit("T"), F.lit(" ")).try_cast("timestamp_ntz"))
    return (
        kept.filter(F.col("file_name").rlike(_FILE_HOUR))
        .select("file_name", "line_no", "timestamp", file_hour.alias("_fh"), line_time.alias("_lt"))
        .filter(F.col("_fh").isNotNull() & F.col("_lt").isNotNull() & (F.col("_lt") < F.col("_fh")))
        .select(
            "file_name", "line_no", "timestamp",
            F.timestamp_diff("SECOND", F.col("_lt"), F.col("_fh")).cast("long").alias("lateness_seconds"),
        )
    )


def late_lines_by_file_hour(lines: DataFrame) -> DataFrame:
    """Per landed file hour ('YYYY-MM-DD HH'): late lines and their largest lateness in seconds."""
    late = late_log_lines(lines)
    hour = F.concat(
        F.regexp_extract("file_name", _FILE_HOUR, 1), F.lit(" "), F.regexp_extract("file_name", _FILE_HOUR, 2)
    )
    return late.groupBy(hour.alias("file_hour")).agg(
        F.count(F.lit(1)).alias("late_lines"), F.max("lateness_seconds").alias("max_lateness_seconds")
    )


def line_time(timestamp: str) -> Column:
    """The time that the first 19 characters spell, its zone left aside; null if they don't."""
    head = F.col(timestamp).substr(1, 19)
    return F.when(head.rlike(_LINE_TIME), F.replace(head, F.lit("T"), F.lit(" ")).try_cast("timestamp_ntz"))


def downloader_activity_span(logs: DataFrame) -> DataFrame:
    """Per downloader and date text: first and last readable line time and the row count.

    The line time is the first 19 characters of the timestamp read as
    'YYYY-MM-DDTHH:MM:SS' (zone suffix ignored); rows whose time does not
    read still count in ``rows`` but not in the span.  A crawler that stalls
    shows a short span or a missing date.
    """
    at = line_time("timestamp")
    return logs.groupBy("downloader_id", log_date("timestamp").alias("date")).agg(
        F.min(at).alias("first_seen"), F.max(at).alias("last_seen"), F.count(F.lit(1)).alias("rows")
    )


# --- watchlist ----------------------------------------------------------------

def watchlist_count(watchlist: DataFrame) -> DataFrame:
    """Rows of the watchlist, repeats and nulls included."""
    return _n(watchlist)


def watchlist_duplicate_urls(watchlist: DataFrame) -> DataFrame:
    """Non-null URLs listed more than once, with row and distinct-id counts."""
    return (
        watchlist.filter(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids"))
        .filter(F.col("rows") >= 2)
    )


def watchlist_overlapping_urls(watchlist: DataFrame) -> DataFrame:
    """Ordered pairs of distinct URLs where the first occurs inside the second."""
    urls = watchlist.filter(F.col("url").isNotNull()).select("url").distinct()
    containers = urls.select(F.col("url").alias("containing_url"))
    pairs = containment_join(containers, "containing_url", urls, "url")
    return pairs.filter(F.col("url") != F.col("containing_url")).select("url", "containing_url")


def _watched_urls(watchlist: DataFrame) -> DataFrame:
    """Distinct non-null URLs with the number of watchlist rows holding each."""
    return watchlist.filter(F.col("url").isNotNull()).groupBy("url").agg(F.count(F.lit(1)).alias("watch_rows"))


def _api_hits(logs: DataFrame, watchlist: DataFrame) -> DataFrame:
    """(API row, distinct watched URL) pairs, with the URL's row multiplicity."""
    urls = _watched_urls(watchlist)
    texts = api_rows(logs).select("operation_part")
    return containment_join(texts, "operation_part", urls, "url")


def watchlist_hits(logs: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Number of (API row, watchlist row) pairs whose URL the message contains."""
    return _api_hits(logs, watchlist).agg(F.coalesce(F.sum("watch_rows"), F.lit(0)).cast("long").alias("n"))


def most_failed_watched_repo(logs: DataFrame, watchlist: DataFrame, match: str = "contains") -> DataFrame:
    """Watched URL with the most failed API pairs."""
    hits = _api_hits(logs, watchlist).filter(is_failed("operation_part", match))
    per_url = hits.groupBy("url").agg(F.sum("watch_rows").cast("long").alias("frequency"))
    return top_k(per_url, "url", k=1)


def watchlist_pairs(logs: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every (API row, watchlist row) pair whose URL occurs in the message."""
    texts = api_rows(logs).select("downloader_id", "timestamp", "operation_part")
    pats = watchlist.select("id", "url")
    return containment_join(texts, "operation_part", pats, "url").select(
        "downloader_id", "timestamp", "operation_part", "id", "url"
    )


def watched_repo_activity(logs: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per distinct watched URL: watch rows, API hits and failed hits (zeros kept)."""
    urls = _watched_urls(watchlist)
    hits = (
        containment_join(api_rows(logs).select("operation_part"), "operation_part", urls.select("url"), "url")
        .groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("api_hits"),
            F.count(F.when(is_failed("operation_part"), 1)).alias("failed_hits"),
        )
    )
    return urls.join(hits, "url", "left").select(
        "url",
        "watch_rows",
        F.coalesce("api_hits", F.lit(0)).alias("api_hits"),
        F.coalesce("failed_hits", F.lit(0)).alias("failed_hits"),
    )


def watchlist_hits_by_day(logs: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per (date text, distinct watched URL): API rows mentioning it and the failed ones."""
    texts = api_rows(logs).select(log_date("timestamp").alias("date"), "operation_part")
    urls = _watched_urls(watchlist).select("url")
    return (
        containment_join(texts, "operation_part", urls, "url")
        .groupBy("date", "url")
        .agg(
            F.count(F.lit(1)).alias("api_hits"),
            F.count(F.when(is_failed("operation_part"), 1)).alias("failed_hits"),
        )
    )


def unwatched_repos(logs: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Repository keys of API rows whose message contains no watched URL."""
    rows = api_repo_rows(logs).select("operation_part", repo_key("operation_part").alias("repo"))
    counts = count_containing(rows, "operation_part", ["repo"], watchlist, "url", flag="_watched")
    return counts.filter(~F.col("_watched")).select("repo", "frequency")
