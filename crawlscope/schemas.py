"""Explicit schemas of every table the package reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw crawler log as landed: one line per row with its file and position.
CRAWL_LOG = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

# The parsed log table: five text columns, nothing converted.
LOG_COLUMNS = ["logging_level", "timestamp", "downloader_id", "retrieval_stage", "operation_part"]
LOG = T.StructType([T.StructField(c, T.StringType()) for c in LOG_COLUMNS])

# Quarantine of refused lines.
REJECTED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# Watchlist export, every field as raw CSV text.
WATCHLIST_COLUMNS = [
    "id", "url", "owner_id", "name", "language", "created_at", "forked_from", "deleted", "updated_at",
]
WATCHLIST_RAW = T.StructType([T.StructField(c, T.StringType()) for c in WATCHLIST_COLUMNS])

# Watchlist with its declared types.
WATCHLIST_TYPED = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("owner_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("forked_from", T.StringType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("updated_at", T.StringType()),
])

# Landed social posts.
POST_USER = T.StructType([
    T.StructField("id_str", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("followers_count", T.LongType()),
])
POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user", POST_USER),
])

# Messages read from the monitor's pub/sub channels.
METRIC_FEED = T.StructType([
    T.StructField("received_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("data", T.StringType()),
])

# Posts that each monitor counted, in its own order.
MONITOR_INTAKE = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

# A decoded monitor point.
METRIC_POINT = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("surprise_number", T.DoubleType()),
    T.StructField("num_unique_users", T.LongType()),
    T.StructField("stream_count", T.LongType()),
])
