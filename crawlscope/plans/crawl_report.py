"""All questions about the crawl, answered together from stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlscope.config import materialize
from crawlscope.functions.logtext import API_STAGE, access_key, hour_of_day, is_api_row, is_failed, repo_key
from crawlscope.plans.log_reports import GEOLOCATOR, REPOS_MARK, client_repos, watched_repo_activity

COUNTS = ("record_count", "warning_count")
DISTINCT = ("distinct_repos", "client_repos_full_scan")
#: How many rows each ranking gives.
RANKINGS = {"top_clients": 10, "top_failing_clients": 10, "busiest_hour": 1, "most_warned_repo": 1, "top_failing_access_keys": 10}


def _answers(logs: DataFrame, downloader: str) -> DataFrame:
    """Rows for each ``report`` and ``item`` that it counts, from one scan of the log."""
    message = F.col("operation_part")
    api, warned, client = is_api_row(), F.col("logging_level") == "WARN", F.col("retrieval_stage") == API_STAGE
    names_repo, failed = message.contains(REPOS_MARK), is_failed(message)
    asked = {
        "record_count": (F.lit(True), F.lit(None).cast("string")),
        "warning_count": (warned, F.lit(None).cast("string")),
        "distinct_repos": (api & names_repo, repo_key(message)),
        "client_repos_full_scan": (api & names_repo & (F.col("downloader_id") == downloader), repo_key(message)),
        "top_clients": (client, F.col("downloader_id")),
        "top_failing_clients": (client & failed, F.col("downloader_id")),
        "busiest_hour": (F.lit(True), hour_of_day("timestamp")),
        "most_warned_repo": (warned & client & names_repo, repo_key(message)),
        "top_failing_access_keys": ((F.col("retrieval_stage") != GEOLOCATOR) & failed, access_key(message)),
    }
    each = [F.when(holds, F.struct(F.lit(name).alias("report"), item.alias("item"))) for name, (holds, item) in asked.items()]
    # Nulls are dropped after the explode: array_compact would evaluate all of ``each`` without generated code.
    found = logs.select(F.explode(F.array(*each)).alias("answer")).filter("answer is not null").select("answer.*")
    return found.groupBy("report", "item").agg(F.count(F.lit(1)).alias("n"))


def _ranked(rows: DataFrame, limits: dict[str, int]) -> DataFrame:
    """The first rows of each report by ``n``, ties by ``item``."""
    order = Window.partitionBy("report").orderBy(F.col("n").desc(), "item")
    most = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
    ranked = rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= max(limits.values()))
    return ranked.filter(F.col("rank") <= most[F.col("report")])


def crawl_report(logs: DataFrame, watchlist: DataFrame, downloader: str = "ghtorrent-22") -> DataFrame:
    """One row per answer: ``report``, ``rank``, ``item`` and ``n``.

    Plain counts have one row without an item, also if they are 0; a ranking
    has as many rows as it found.  The log is scanned once for its own
    questions, once through the store's filter for the pruned lookup of one
    downloader, and once for the watchlist.  Counts and rankings share what
    each scan found, so it is kept in the checkpoint folder.
    """
    spark = logs.sparkSession
    answers = materialize(_answers(logs, downloader))
    plain = answers.filter(F.col("report").isin(*COUNTS, *DISTINCT))
    plain = plain.groupBy("report").agg(F.when(F.first("report").isin(*COUNTS), F.sum("n")).otherwise(F.count(F.lit(1))).alias("n"))
    pruned = client_repos(logs, downloader).select(F.lit("client_repos_pruned").alias("report"), "n")
    urls = materialize(watched_repo_activity(logs, watchlist))
    pairs = urls.agg(F.sum(F.col("watch_rows") * F.col("api_hits")).alias("n")).select(F.lit("watchlist_hits").alias("report"), "n")
    listed = watchlist.agg(F.count(F.lit(1)).alias("n")).select(F.lit("watchlist_count").alias("report"), "n")
    plain = plain.unionByName(pruned).unionByName(pairs).unionByName(listed)
    names = (*COUNTS, *DISTINCT, "client_repos_pruned", "watchlist_hits", "watchlist_count")
    every = spark.range(1).select(F.explode(F.array(*[F.lit(name) for name in names])).alias("report"))
    single = every.join(plain, "report", "left").select(
        "report", F.lit(1).alias("rank"), F.lit(None).cast("string").alias("item"), F.coalesce("n", F.lit(0)).alias("n")
    )
    failing = urls.select(F.lit("most_failed_watched_repo").alias("report"), F.col("url").alias("item"), (F.col("watch_rows") * F.col("failed_hits")).alias("n"))
    rankings = _ranked(answers.filter(F.col("report").isin(*RANKINGS)), RANKINGS).unionByName(
        _ranked(failing.filter("n > 0"), {"most_failed_watched_repo": 1})
    )
    both = single.unionByName(rankings.select("report", "rank", "item", "n"))
    return both.select("report", F.col("rank").cast("long").alias("rank"), "item", F.col("n").cast("long").alias("n"))
