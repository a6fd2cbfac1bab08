"""crawlscope: crawler-log analytics and a post-stream skew monitor on Spark.

The package turns raw API-crawler log lines into a validated log table,
moves it between Parquet, relational databases and document stores,
answers traffic and failure reports (including a substring join against a
repository watchlist), and runs a Structured Streaming monitor that keeps a
bounded per-author sample of a post stream and publishes its running
"surprise number".

Every operator is a DataFrame transformation or a Spark job; nothing is
collected to the driver except small, size-checked metadata.
"""

__version__ = "0.1.0"
