"""DuckDB SQL stating the results of the post and monitor-channel reports.

Written independently of the Spark code, over the landed tables ``posts``
and ``metric_feed``.  Arrival order is a plain ``row_number`` over the whole
table here; the Spark jobs use range-bucketed prefix sums instead.
"""

from __future__ import annotations

TAG_REGEX = "(^|[^a-z0-9_])#(coronavirus|covid19)($|[^a-z0-9_])"

_KEPT = f"""kept AS (
  SELECT post_id, received_at, p."user".id_str AS user_id, text FROM posts p
  WHERE text IS NOT NULL AND NOT contains(text, 'RT @')
    AND regexp_matches(lower(text), '{TAG_REGEX}')
    AND p."user".id_str IS NOT NULL AND p."user".id_str <> ''
)"""

_COUNTS = ", counts AS (SELECT user_id, count(*) AS c FROM kept GROUP BY user_id)"


def _with(body: str) -> str:
    joiner = ",\n" if body.lstrip().startswith("ordered AS") else "\n"
    return "WITH " + _KEPT + _COUNTS + joiner + body


STREAM_USER_IDS_SQL = (
    'SELECT post_id, received_at, p."user".id_str AS user_id FROM posts p '
    'WHERE p."user".id_str IS NOT NULL AND p."user".id_str <> \'\''
)

TRACK_HASHTAGS_SQL = (
    f"SELECT post_id, received_at, text FROM posts WHERE text IS NOT NULL "
    f"AND regexp_matches(lower(text), '{TAG_REGEX}')"
)

DROP_REPOSTS_SQL = "SELECT post_id, received_at, text FROM posts WHERE text IS NOT NULL AND NOT contains(text, 'RT @')"

KEPT_POSTS_SQL = _with("SELECT * FROM kept")

STREAM_USER_COUNTS_SQL = _with("SELECT user_id, c AS count FROM counts")

HASHTAG_HITS_SQL = _with(
    "SELECT '#coronavirus' AS tag, count(*) FILTER (WHERE regexp_matches(lower(text), "
    "'(^|[^a-z0-9_])#coronavirus($|[^a-z0-9_])')) AS posts FROM kept "
    "UNION ALL SELECT '#covid19' AS tag, count(*) FILTER (WHERE regexp_matches(lower(text), "
    "'(^|[^a-z0-9_])#covid19($|[^a-z0-9_])')) AS posts FROM kept"
)

TOP_POSTING_USERS_SQL = _with("SELECT user_id, c AS posts FROM counts ORDER BY posts DESC, user_id LIMIT 10")

USER_SECOND_MOMENT_SQL = _with(
    "SELECT CAST(coalesce(sum(c * c), 0) AS BIGINT) AS second_moment, "
    "CAST(coalesce(sum(c), 0) AS BIGINT) AS stream_count, count(*) AS distinct_users FROM counts"
)

DUPLICATE_POSTS_SQL = (
    "SELECT post_id, count(*) AS deliveries, count(DISTINCT received_at) AS arrivals FROM posts "
    "GROUP BY post_id HAVING count(*) >= 2"
)


def sample_users_sql(k: int = 10000, seed: int = 42) -> str:
    """Bottom-k authors by md5('<seed>:<user_id>')."""
    return _with(f"SELECT user_id, c AS count FROM counts ORDER BY md5('{seed}:' || user_id), user_id LIMIT {k}")


def surprise_number_sql(k: int = 10000, seed: int = 42) -> str:
    """N * W / m over the bottom-k sample."""
    return _with(
        f"""SELECT CAST(sum(c) AS DOUBLE) * sum(CASE WHEN r <= {k} THEN 2 * c - 1 END)
         / count(*) FILTER (WHERE r <= {k}) AS surprise_number,
       count(*) FILTER (WHERE r <= {k}) AS num_unique_users,
       CAST(sum(c) AS BIGINT) AS stream_count
FROM (SELECT *, row_number() OVER (ORDER BY md5('{seed}:' || user_id), user_id) AS r FROM counts) ranked
HAVING count(*) > 0"""
    )


def stream_counters_sql(k: int = 10000) -> str:
    """Kept posts and min(D, k)."""
    return _with(
        f"SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS stream_count, "
        f"CAST(least(count(*), {k}) AS BIGINT) AS num_unique_users FROM counts"
    )


def surprise_series_sql(k: int = 10000) -> str:
    """Per kept post: position, author, min(D_i, k) and the closed form while D_i <= k."""
    return _with(
        f"""ordered AS (SELECT *, row_number() OVER (ORDER BY received_at, post_id) AS i FROM kept),
firsts AS (SELECT user_id, min(i) AS fi FROM ordered GROUP BY user_id),
seq AS (
  SELECT o.i, o.user_id, sum(CASE WHEN o.i = f.fi THEN 1 ELSE 0 END) OVER (ORDER BY o.i) AS d
  FROM ordered o JOIN firsts f USING (user_id)
)
SELECT CAST(i AS BIGINT) AS stream_count, user_id, CAST(least(d, {k}) AS BIGINT) AS num_unique_users,
       CASE WHEN d <= {k} THEN CAST(i AS DOUBLE) * (2 * CAST(i AS DOUBLE) - d) / d END AS surprise_number
FROM seq"""
    )


SAMPLE_USERS_SQL = sample_users_sql()
SURPRISE_NUMBER_SQL = surprise_number_sql()
STREAM_COUNTERS_SQL = stream_counters_sql()
SURPRISE_SERIES_SQL = surprise_series_sql()

# Decoded monitor points.
_DEC = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_NONFINITE = r"^\s*[+-]?(nan|inf|infinity)\s*$"
_INT = r"^\s*[+-]?\d+\s*$"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


DECODE_METRICS_SQL = f"""
WITH m AS (SELECT channel, received_at, string_split(data, '|') AS f FROM metric_feed WHERE kind = 'message'),
d AS (
  SELECT channel, received_at, len(f) AS n,
    CASE WHEN regexp_matches(f[1], '{_DEC}') THEN TRY_CAST({_strip('f[1]')} AS DOUBLE)
         WHEN regexp_matches(lower(f[1]), '{_NONFINITE}') THEN
           CASE WHEN contains(lower(f[1]), 'nan') THEN CAST('nan' AS DOUBLE)
                WHEN starts_with({_strip('f[1]')}, '-') THEN CAST('-inf' AS DOUBLE)
                ELSE CAST('inf' AS DOUBLE) END
    END AS s,
    CASE WHEN regexp_matches(f[2], '{_INT}') THEN TRY_CAST({_strip('f[2]')} AS BIGINT) END AS u,
    CASE WHEN len(f) = 3 AND regexp_matches(f[3], '{_INT}') THEN TRY_CAST({_strip('f[3]')} AS BIGINT) END AS c
  FROM m
)
SELECT channel, received_at, s AS surprise_number, u AS num_unique_users, c AS stream_count FROM d
WHERE n IN (2, 3) AND s IS NOT NULL AND u IS NOT NULL AND (n = 2 OR c IS NOT NULL)
"""

LATEST_METRICS_SQL = f"""
WITH points AS ({DECODE_METRICS_SQL})
SELECT channel, received_at, surprise_number, num_unique_users, stream_count FROM (
  SELECT *, row_number() OVER (PARTITION BY channel ORDER BY received_at DESC, stream_count DESC NULLS LAST,
                                surprise_number DESC, num_unique_users DESC) AS rn
  FROM points
) t WHERE rn <= 20
"""

POSTS_PER_HOUR_BY_TAG_SQL = _with(
    "SELECT tag, strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d %H') AS hour, count(*) AS posts FROM ("
    "SELECT '#coronavirus' AS tag, received_at FROM kept WHERE regexp_matches(lower(text), "
    "'(^|[^a-z0-9_])#coronavirus($|[^a-z0-9_])') "
    "UNION ALL SELECT '#covid19' AS tag, received_at FROM kept WHERE regexp_matches(lower(text), "
    "'(^|[^a-z0-9_])#covid19($|[^a-z0-9_])')) t GROUP BY 1, 2"
)
