"""DuckDB SQL stating the results of the crawler-log and watchlist reports.

Each constant states, in plain SQL over the landed tables ``crawl_log`` and
``repo_watchlist``, what the matching report returns.  The test suite runs
them in DuckDB and compares the results with the Spark jobs.  They are
written independently of the Spark code: splitting uses DuckDB's
``string_split`` and containment uses ``contains`` in a nested loop.
"""

from __future__ import annotations

# Parse every line into its pieces and counts of separators.
_PIECES = """
pieces AS (
  SELECT file_name, line_no, value,
         len(string_split(value, '.rb: ')) - 1 AS n_mark,
         split_part(value, '.rb: ', 1) AS head,
         substr(value, instr(value, '.rb: ') + 5) AS operation_part
  FROM crawl_log
),
fields AS (
  SELECT *, len(string_split(head, ', ')) - 1 AS n_field,
         split_part(head, ', ', 1) AS logging_level,
         split_part(head, ', ', 2) AS "timestamp",
         split_part(head, ', ', 3) AS rest
  FROM pieces
),
parsed AS (
  SELECT *, len(string_split(rest, ' -- ')) - 1 AS n_stage,
         split_part(rest, ' -- ', 1) AS downloader_id,
         split_part(rest, ' -- ', 2) AS retrieval_stage
  FROM fields
),
checked AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null line'
         WHEN n_mark = 0 THEN 'missing ''.rb: '' marker'
         WHEN n_mark > 1 THEN 'repeated ''.rb: '' marker'
         WHEN n_field <> 2 THEN 'wrong '', '' field count'
         WHEN n_stage <> 1 THEN 'missing or repeated '' -- '' separator'
         WHEN logging_level NOT IN ('DEBUG', 'INFO', 'WARN', 'ERROR') THEN 'unknown level'
    END AS reason,
    CASE WHEN retrieval_stage NOT IN ('event_processing', 'ght_data_retrieval', 'api_client',
                                      'retriever', 'ghtorrent', 'geolocator') THEN 'unknown stage'
         WHEN length(rtrim("timestamp", ' ')) > 25 THEN 'timestamp too long'
         WHEN length(rtrim(downloader_id, ' ')) > 15 THEN 'downloader id too long'
    END AS strict_reason
  FROM parsed
),
logs AS (
  SELECT logging_level, "timestamp", downloader_id, retrieval_stage, operation_part
  FROM checked WHERE reason IS NULL
),
api AS (
  SELECT * FROM logs WHERE logging_level IN ('WARN', 'INFO') AND retrieval_stage = 'api_client'
)
"""

# Repository key of a message column ``m`` (textual cut, not URL parsing).
def _repo_key(m: str) -> str:
    return f"""(CASE WHEN {m} IS NULL THEN NULL WHEN instr({m}, 'http') = 0 THEN '' ELSE substr(
  CASE WHEN len(string_split({m}, '/')) > 6 THEN array_to_string(string_split({m}, '/')[1:6], '/')
       WHEN instr({m}, '?') > 0 THEN split_part({m}, '?', 1)
       ELSE substr({m}, 1, greatest(length({m}) - 1, 0)) END,
  instr({m}, 'http')) END)"""


REPO_KEY = _repo_key("operation_part")
ACCESS_KEY = "substr(operation_part, instr(operation_part, 'Access') + 8, 11)"
HOUR = "substr(\"timestamp\", instr(\"timestamp\", 'T') + 1, 2)"


def _with(body: str) -> str:
    return "WITH " + _PIECES.strip() + "\n" + body


SCAN_LOG_TEXT_SQL = "SELECT value FROM crawl_log"

INGEST_LOGS_SQL = _with("SELECT * FROM logs")

INGEST_LOGS_STRICT_SQL = _with(
    "SELECT logging_level, \"timestamp\", downloader_id, retrieval_stage, operation_part "
    "FROM checked WHERE reason IS NULL AND strict_reason IS NULL"
)

REJECTED_LINES_SQL = _with("SELECT file_name, line_no, value, reason FROM checked WHERE reason IS NOT NULL")

RECORD_COUNT_SQL = _with("SELECT count(*) AS n FROM logs")

WARNING_COUNT_SQL = _with("SELECT count(*) AS n FROM logs WHERE logging_level = 'WARN'")

DISTINCT_REPOS_SQL = _with(f"SELECT count(DISTINCT {REPO_KEY}) AS n FROM api WHERE contains(operation_part, 'repos/')")

TOP_CLIENTS_SQL = _with(
    "SELECT downloader_id, count(*) AS frequency FROM logs WHERE retrieval_stage = 'api_client' "
    "GROUP BY downloader_id ORDER BY frequency DESC, downloader_id LIMIT 10"
)

TOP_FAILING_CLIENTS_SQL = _with(
    "SELECT downloader_id, count(*) AS frequency FROM logs WHERE retrieval_stage = 'api_client' "
    "AND contains(operation_part, 'Failed') GROUP BY downloader_id ORDER BY frequency DESC, downloader_id LIMIT 10"
)

TOP_FAILING_CLIENTS_PREFIX_SQL = _with(
    "SELECT downloader_id, count(*) AS frequency FROM logs WHERE retrieval_stage = 'api_client' "
    "AND starts_with(operation_part, 'Failed') GROUP BY downloader_id ORDER BY frequency DESC, downloader_id LIMIT 10"
)

HOURLY_COUNTS_SQL = _with(f"SELECT {HOUR} AS hour, count(*) AS frequency FROM logs GROUP BY 1")

BUSIEST_HOUR_SQL = _with(
    f"SELECT {HOUR} AS hour, count(*) AS frequency FROM logs GROUP BY 1 ORDER BY frequency DESC, hour LIMIT 1"
)

LEVEL_STAGE_COUNTS_SQL = _with(
    "SELECT logging_level, retrieval_stage, count(*) AS frequency FROM logs GROUP BY 1, 2"
)

DAILY_DOWNLOADER_COUNTS_SQL = _with(
    "SELECT substr(\"timestamp\", 1, 10) AS date, downloader_id, count(*) AS frequency FROM logs GROUP BY 1, 2"
)

DOWNLOADER_FAILURE_RATES_SQL = _with(
    "SELECT downloader_id, count(*) AS api_rows, "
    "count(*) FILTER (WHERE contains(operation_part, 'Failed')) AS failed_rows, "
    "CAST(count(*) FILTER (WHERE contains(operation_part, 'Failed')) AS DOUBLE) / count(*) AS failure_rate "
    "FROM logs WHERE retrieval_stage = 'api_client' GROUP BY downloader_id"
)

MOST_WARNED_REPO_SQL = _with(
    f"SELECT {REPO_KEY} AS repo, count(*) AS frequency FROM logs WHERE logging_level = 'WARN' "
    "AND retrieval_stage = 'api_client' AND contains(operation_part, 'repos/') "
    "GROUP BY 1 ORDER BY frequency DESC, repo LIMIT 1"
)

TOP_REPOS_SQL = _with(
    f"SELECT {REPO_KEY} AS repo, count(*) AS frequency FROM api WHERE contains(operation_part, 'repos/') "
    "GROUP BY 1 ORDER BY frequency DESC, repo LIMIT 10"
)

REPO_KEYS_SQL = _with(f"SELECT downloader_id, operation_part, {REPO_KEY} AS repo_key FROM logs")

REPO_REQUEST_COUNTS_SQL = _with(
    f"SELECT {REPO_KEY} AS repo, count(*) AS requests, "
    "count(*) FILTER (WHERE contains(operation_part, 'Failed')) AS failed, "
    "count(DISTINCT downloader_id) AS downloaders "
    "FROM logs WHERE retrieval_stage = 'api_client' AND contains(operation_part, 'repos/') GROUP BY 1"
)

FAILING_ACCESS_KEY_COUNTS_SQL = _with(
    f"SELECT {ACCESS_KEY} AS access_key, count(*) AS frequency FROM logs "
    "WHERE retrieval_stage <> 'geolocator' AND contains(operation_part, 'Failed') GROUP BY 1"
)

TOP_FAILING_ACCESS_KEYS_SQL = _with(
    f"SELECT {ACCESS_KEY} AS access_key, count(*) AS frequency FROM logs "
    "WHERE retrieval_stage <> 'geolocator' AND contains(operation_part, 'Failed') GROUP BY 1 "
    "ORDER BY frequency DESC, access_key LIMIT 10"
)

TOP_FAILING_ACCESS_KEYS_PREFIX_SQL = _with(
    f"SELECT {ACCESS_KEY} AS access_key, count(*) AS frequency FROM logs "
    "WHERE retrieval_stage <> 'geolocator' AND starts_with(operation_part, 'Failed') GROUP BY 1 "
    "ORDER BY frequency DESC, access_key LIMIT 10"
)


def client_repos_sql(downloader: str = "ghtorrent-22") -> str:
    """Distinct repository keys of one downloader's API rows naming a repository."""
    d = downloader.replace("'", "''")
    return _with(
        f"SELECT count(DISTINCT {REPO_KEY}) AS n FROM api "
        f"WHERE downloader_id = '{d}' AND contains(operation_part, 'repos/')"
    )


CLIENT_REPOS_SQL = client_repos_sql()

DUPLICATE_LOG_LINES_SQL = (
    "SELECT value, count(*) AS copies, count(DISTINCT file_name) AS files FROM crawl_log "
    "GROUP BY value HAVING count(*) >= 2"
)

LATE_LOG_LINES_SQL = _with(
    """SELECT file_name, line_no, "timestamp",
       CAST(epoch(fh) - epoch(lt) AS BIGINT) AS lateness_seconds
FROM (
  SELECT file_name, line_no, "timestamp",
         try_strptime(regexp_extract(file_name, '^crawl/(\\d{4}-\\d{2}-\\d{2})/(\\d{2})/', 1) || ' '
                      || regexp_extract(file_name, '^crawl/(\\d{4}-\\d{2}-\\d{2})/(\\d{2})/', 2),
                      '%Y-%m-%d %H') AS fh,
         CASE WHEN regexp_matches(substr("timestamp", 1, 19), '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}$')
              THEN try_strptime(substr("timestamp", 1, 19), '%Y-%m-%dT%H:%M:%S') END AS lt
  FROM checked
  WHERE reason IS NULL AND regexp_matches(file_name, '^crawl/\\d{4}-\\d{2}-\\d{2}/\\d{2}/')
) t
WHERE fh IS NOT NULL AND lt IS NOT NULL AND lt < fh"""
)

WATCHLIST_COUNT_SQL = "SELECT count(*) AS n FROM repo_watchlist"

SCAN_WATCHLIST_CSV_SQL = "SELECT * FROM repo_watchlist"

WATCHLIST_DUPLICATE_URLS_SQL = (
    "SELECT url, count(*) AS rows, count(DISTINCT id) AS ids FROM repo_watchlist "
    "WHERE url IS NOT NULL GROUP BY url HAVING count(*) >= 2"
)

WATCHLIST_OVERLAPPING_URLS_SQL = """
WITH u AS (SELECT DISTINCT url FROM repo_watchlist WHERE url IS NOT NULL)
SELECT a.url AS url, b.url AS containing_url FROM u a, u b
WHERE a.url <> b.url AND contains(b.url, a.url)
"""

# Pairs of API rows and watchlist rows, by a plain nested-loop substring test.
_PAIRS = """,
pairs AS (
  SELECT a.downloader_id, a."timestamp", a.operation_part, w.id, w.url
  FROM api a JOIN repo_watchlist w ON w.url IS NOT NULL AND contains(a.operation_part, w.url)
)
"""

WATCHLIST_HITS_SQL = "WITH " + _PIECES.strip() + _PAIRS + "SELECT count(*) AS n FROM pairs"

CONTAINMENT_JOIN_SQL = "WITH " + _PIECES.strip() + _PAIRS + "SELECT * FROM pairs"

MOST_FAILED_WATCHED_REPO_SQL = (
    "WITH " + _PIECES.strip() + _PAIRS
    + "SELECT url, count(*) AS frequency FROM pairs WHERE contains(operation_part, 'Failed') "
    "GROUP BY url ORDER BY frequency DESC, url LIMIT 1"
)

MOST_FAILED_WATCHED_REPO_PREFIX_SQL = (
    "WITH " + _PIECES.strip() + _PAIRS
    + "SELECT url, count(*) AS frequency FROM pairs WHERE starts_with(operation_part, 'Failed') "
    "GROUP BY url ORDER BY frequency DESC, url LIMIT 1"
)

WATCHED_REPO_ACTIVITY_SQL = (
    "WITH " + _PIECES.strip() + """,
urls AS (SELECT url, count(*) AS watch_rows FROM repo_watchlist WHERE url IS NOT NULL GROUP BY url),
hits AS (
  SELECT u.url, count(*) AS api_hits,
         count(*) FILTER (WHERE contains(a.operation_part, 'Failed')) AS failed_hits
  FROM api a JOIN urls u ON contains(a.operation_part, u.url) GROUP BY u.url
)
SELECT u.url, u.watch_rows, coalesce(h.api_hits, 0) AS api_hits, coalesce(h.failed_hits, 0) AS failed_hits
FROM urls u LEFT JOIN hits h ON u.url = h.url"""
)

UNWATCHED_REPOS_SQL = (
    "WITH " + _PIECES.strip() + f""",
repo_rows AS (SELECT * FROM api WHERE contains(operation_part, 'repos/'))
SELECT {REPO_KEY} AS repo, count(*) AS frequency FROM repo_rows r
WHERE NOT EXISTS (
  SELECT 1 FROM repo_watchlist w WHERE w.url IS NOT NULL AND contains(r.operation_part, w.url)
)
GROUP BY 1"""
)

LOAD_WATCHLIST_TYPED_SQL = """
SELECT id, url, owner_id, name, language,
       CASE WHEN regexp_matches(created_at, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')
            THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END AS created_at,
       forked_from,
       CASE deleted WHEN '1' THEN true WHEN '0' THEN false END AS deleted,
       updated_at
FROM repo_watchlist
"""

FAILING_ACCESS_KEY_TREND_SQL = _with(
    f"SELECT substr(\"timestamp\", 1, 10) AS date, {ACCESS_KEY} AS access_key, count(*) AS frequency FROM logs "
    "WHERE retrieval_stage <> 'geolocator' AND contains(operation_part, 'Failed') GROUP BY 1, 2"
)

WATCHLIST_HITS_BY_DAY_SQL = (
    "WITH " + _PIECES.strip() + """,
urls AS (SELECT DISTINCT url FROM repo_watchlist WHERE url IS NOT NULL)
SELECT substr(a."timestamp", 1, 10) AS date, u.url, count(*) AS api_hits,
       count(*) FILTER (WHERE contains(a.operation_part, 'Failed')) AS failed_hits
FROM api a JOIN urls u ON contains(a.operation_part, u.url)
GROUP BY 1, 2"""
)

LATE_LINES_BY_FILE_HOUR_SQL = (
    "WITH late AS (" + LATE_LOG_LINES_SQL + ") "
    "SELECT regexp_extract(file_name, '^crawl/(\\d{4}-\\d{2}-\\d{2})/(\\d{2})/', 1) || ' ' "
    "|| regexp_extract(file_name, '^crawl/(\\d{4}-\\d{2}-\\d{2})/(\\d{2})/', 2) AS file_hour, "
    "count(*) AS late_lines, max(lateness_seconds) AS max_lateness_seconds FROM late GROUP BY 1"
)

DOWNLOADER_ACTIVITY_SPAN_SQL = _with(
    """SELECT downloader_id, substr("timestamp", 1, 10) AS date,
       min(lt) AS first_seen, max(lt) AS last_seen, count(*) AS rows
FROM (
  SELECT downloader_id, "timestamp",
         CASE WHEN regexp_matches(substr("timestamp", 1, 19), '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}$')
              THEN try_strptime(substr("timestamp", 1, 19), '%Y-%m-%dT%H:%M:%S') END AS lt
  FROM logs
) t
GROUP BY 1, 2"""
)

RATE_LIMIT_WAITS_SQL = _with(
    """SELECT downloader_id, substr("timestamp", 1, 10) AS date, count(*) AS limit_notes,
       CAST(coalesce(sum(CAST(nullif(regexp_extract(operation_part,
            '^Request limit reached for key (\\S+), waiting (\\d+) s', 2), '') AS BIGINT)), 0) AS BIGINT) AS wait_seconds,
       count(DISTINCT nullif(regexp_extract(operation_part,
            '^Request limit reached for key (\\S+), waiting (\\d+) s', 1), '')) AS keys
FROM logs WHERE retrieval_stage = 'api_client' AND starts_with(operation_part, 'Request limit reached')
GROUP BY 1, 2"""
)

CACHE_HIT_SHARE_SQL = _with(
    """SELECT downloader_id, substr("timestamp", 1, 10) AS date, count(*) AS api_lines,
       count(*) FILTER (WHERE starts_with(operation_part, 'Cache hit for ')) AS cache_hits,
       CAST(count(*) FILTER (WHERE starts_with(operation_part, 'Cache hit for ')) AS DOUBLE) / count(*) AS hit_share
FROM logs WHERE retrieval_stage = 'api_client' GROUP BY 1, 2"""
)

FAILURE_STATUS_CODES_SQL = _with(
    """SELECT downloader_id, nullif(regexp_extract(operation_part, 'Status code: (\\d+)', 1), '') AS status_code,
       count(*) AS frequency
FROM logs WHERE retrieval_stage = 'api_client' AND contains(operation_part, 'Failed') GROUP BY 1, 2"""
)

REFETCH_LIST_SQL = _with("""
SELECT url, count(*) AS failures, min(second) AS first_failed_at, max(second) AS last_failed_at
FROM (
  SELECT *, max(CASE WHEN NOT failed THEN second END) OVER (PARTITION BY url) AS success
  FROM (
    SELECT split_part(substr(operation_part, instr(operation_part, 'URL: ') + 5), ', ', 1) AS url,
           contains(operation_part, 'Failed') AS failed,
           CASE WHEN regexp_matches(substr("timestamp", 1, 19), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$')
                THEN TRY_CAST(replace(substr("timestamp", 1, 19), 'T', ' ') AS TIMESTAMP) END AS second
    FROM logs WHERE retrieval_stage = 'api_client' AND contains(operation_part, 'URL: ')
  ) r WHERE second IS NOT NULL
) s WHERE failed AND (success IS NULL OR second > success)
GROUP BY url
""")

LANDED_FILE_AUDIT_SQL = _with("""
SELECT file_name, max(line_no) AS last_line,
       CAST(sum(CASE WHEN reason IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS kept,
       CAST(sum(CASE WHEN reason IS NULL THEN 0 ELSE 1 END) AS BIGINT) AS rejected,
       CAST(sum(copies - 1) AS BIGINT) AS extra_copies,
       CAST(greatest(max(line_no), 0) - sum(CASE WHEN line_no >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS missing
FROM (SELECT file_name, line_no, min(reason) AS reason, count(*) AS copies FROM checked GROUP BY file_name, line_no) l
GROUP BY file_name
""")
