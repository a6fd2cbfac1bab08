"""Reports for running the crawler: gaps to refetch, incomplete files, repeated requests, deleted repositories,
kinds of messages, fork families, monitor delay."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlscope.functions.logtext import API_STAGE, is_failed, request_url
from crawlscope.operators.asof import running_latest
from crawlscope.operators.containment import containment_join
from crawlscope.operators.families import families
from crawlscope.plans.log_reports import api_rows, line_time
from crawlscope.sources.crawl_log import parse_log_lines

# The common words of at most this many stages are sent to every task.
BUSY_STAGES = 100


def refetch_list(logs: DataFrame) -> DataFrame:
    """URLs whose requests all failed since their last success, with number, first and last time of these failures.

    A success in the same second closes a failure.  Requests without a
    readable time are skipped.  A busy URL shrinks to one row a second before
    it is shuffled.
    """
    message = F.col("operation_part")
    asked = logs.filter((F.col("retrieval_stage") == API_STAGE) & message.contains("URL: "))
    asked = asked.select(request_url(message).alias("url"), line_time("timestamp").alias("at"), is_failed(message).alias("failed"))
    seconds = asked.filter("at is not null").groupBy("url", "at").agg(F.count_if("failed").alias("failures"), F.bool_and("failed").alias("open"))
    success = seconds.filter("not open").groupBy("url").agg(F.max("at").alias("success"))
    later = seconds.filter("open").join(success, "url", "left").filter("success is null or at > success")
    return later.groupBy("url").agg(
        F.sum("failures").alias("failures"), F.min("at").alias("first_failed_at"), F.max("at").alias("last_failed_at")
    )


def landed_file_audit(lines: DataFrame) -> DataFrame:
    """Lines kept, refused, delivered again and missing in every landed file.

    Lines are told apart by file and number first, wherever they are stored;
    a file then adds up from counts, so one large file is no load for a task.
    """
    kept = F.col("reject_reason").isNull()
    each = parse_log_lines(lines).groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("copies"), F.first(kept).alias("kept"))
    last = F.max("line_no")
    return each.groupBy("file_name").agg(
        last.alias("last_line"), F.count_if("kept").alias("kept"), F.count_if(~F.col("kept")).alias("rejected"),
        F.sum(F.col("copies") - 1).alias("extra_copies"),
        (F.greatest(last, F.lit(0)) - F.count_if(F.col("line_no") >= 1)).alias("missing"),
    )


def fork_family_traffic(logs: DataFrame, watchlist: DataFrame) -> DataFrame:
    """API requests spent on each family of forks; a message counts once for a family, however many members it names.

    Repositories belong together if one is forked from the other or both from
    the same one, listed or not.  Families go by their smallest id and keep
    their row without any request.
    """
    parent = F.when(F.col("forked_from") != "", F.col("forked_from"))
    heads = families(watchlist.select("id", parent.alias("parent")), "id", "parent").withColumnRenamed("member", "id")
    listed = watchlist.groupBy("id").agg(F.collect_set("url").alias("urls")).join(heads, "id", "left")
    listed = listed.withColumn("head", F.coalesce("head", "id"))
    # The head may be a parent that is not listed itself.
    named = listed.groupBy("head").agg(F.min("id").alias("family"), F.count(F.lit(1)).alias("members"))
    urls = listed.join(named, "head").select("family", F.explode("urls").alias("url")).distinct()
    texts = api_rows(logs).groupBy("operation_part").agg(F.count(F.lit(1)).alias("n"))
    hits = containment_join(texts, "operation_part", urls, "url")
    hits = hits.select("family", F.xxhash64("operation_part").alias("message"), is_failed("operation_part").alias("failed"), "n").distinct()
    traffic = hits.groupBy("family").agg(F.sum("n").alias("api_hits"), F.sum(F.when(F.col("failed"), F.col("n")).otherwise(0)).alias("failed_hits"))
    zero = F.lit(0).cast("long")
    return named.join(traffic, "family", "left").select(
        "family", "members", F.coalesce("api_hits", zero).alias("api_hits"), F.coalesce("failed_hits", zero).alias("failed_hits")
    )


def monitor_lag(points: DataFrame, intake: DataFrame) -> DataFrame:
    """Delay between the newest post that a published point counts and the point's arrival, in microseconds."""
    posts = intake.select("channel", F.col("position").alias("stream_count"), F.col("received_at").alias("newest_post_at"))
    found = running_latest(points.select("channel", "received_at", "stream_count"), posts, "channel", "stream_count", "newest_post_at")
    return found.withColumn("lag_micros", F.unix_micros("received_at") - F.unix_micros("newest_post_at"))


def shared_cache_savings(logs: DataFrame, hours: int = 24) -> DataFrame:
    """Successful API requests per downloader, and those that a cache of ``hours`` would have answered.

    A request repeats another one for the same URL that is at least a second
    and at most ``hours`` older.  It is an own repeat if the downloader itself
    sent such a request, else a shared one.  Requests without a readable time
    are skipped.

    A busy URL is cut into spans of ``hours``.  Each span also knows every
    downloader's last request of the span before, so no task reads more of a
    URL than one span.
    """
    message, reach = F.col("operation_part"), hours * 3600
    asked = logs.filter((F.col("retrieval_stage") == API_STAGE) & message.contains("URL: ") & ~is_failed(message))
    # As if the clock were UTC, so that a session's summer time shortens no hour.
    second = F.unix_seconds(F.concat(line_time("timestamp").cast("string"), F.lit("Z")).cast("timestamp"))
    asked = asked.select("downloader_id", request_url(message).alias("url"), second.alias("at")).filter("at is not null")
    keys = ["url", "span", "downloader_id"]
    seconds = asked.groupBy("url", F.floor(F.col("at") / reach).alias("span"), "downloader_id", "at").agg(F.count(F.lit(1)).alias("n"))
    last = seconds.groupBy(*keys).agg(F.max("at").alias("at")).withColumns({"span": F.col("span") + 1, "n": F.lit(0).cast("long")})

    def latest_before(*by: str) -> Column:
        return F.max("at").over(Window.partitionBy(*by).orderBy("at").rangeBetween(Window.unboundedPreceding, -1))

    known = seconds.unionByName(last).withColumn("any", latest_before("url", "span")).withColumn("own", latest_before(*keys))
    own = F.coalesce(F.col("at") - F.col("own") <= reach, F.lit(False))
    shared = ~own & F.coalesce(F.col("at") - F.col("any") <= reach, F.lit(False))
    return known.filter("n > 0").groupBy("downloader_id").agg(
        F.sum("n").alias("requests"), F.sum(F.when(own, F.col("n")).otherwise(0)).alias("own_repeats"),
        F.sum(F.when(shared, F.col("n")).otherwise(0)).alias("shared_repeats"),
    )


def refresh_deleted_flags(watchlist: DataFrame, logs: DataFrame) -> DataFrame:
    """The typed watchlist with ``deleted`` as the API last answered for each URL.

    Status 404 says that a repository is gone, an answer without failure that
    it is there; in the same second, being there wins.  Other failures say
    nothing.  Repositories without an answer keep their flag.
    """
    message = F.col("operation_part")
    gone = message.contains("Status code: 404")
    answers = logs.filter((F.col("retrieval_stage") == API_STAGE) & message.contains("URL: ") & (gone | ~is_failed(message)))
    answers = answers.select(
        F.substring_index(request_url(message), "?", 1).alias("url"), F.struct(line_time("timestamp").alias("at"), (~gone).alias("present")).alias("answer")
    )
    latest = answers.filter("answer.at is not null").groupBy("url").agg(F.max("answer")["present"].alias("present"))
    joined = watchlist.join(latest, "url", "left")
    return joined.withColumn("deleted", F.coalesce(~F.col("present"), F.col("deleted"))).select(*watchlist.columns)


def message_templates(logs: DataFrame) -> DataFrame:
    """Kinds of messages of each stage, with their number, first and last time.

    A template is a message's words with every run of uncommon ones replaced
    by '*'.  A word is common if one in a hundred of the stage's rows contain
    it; so a stage has at most a hundred times as many common words as a
    message has on average.

    A busy stage is never brought together in one task: every task gets the
    common words of the ``BUSY_STAGES`` largest stages.  Each other stage has
    a smaller share of the rows than one in ``BUSY_STAGES``.
    """
    stage = F.col("retrieval_stage")
    largest = logs.groupBy(stage).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows")).limit(BUSY_STAGES).collect()
    if len(largest) < BUSY_STAGES:
        return _templates(logs, F.broadcast)
    busy = F.coalesce(stage.isin([r["retrieval_stage"] for r in largest if r["retrieval_stage"] is not None]), F.lit(False))
    return _templates(logs.filter(busy), F.broadcast).unionByName(_templates(logs.filter(~busy), lambda by_stage: by_stage))


def _templates(logs: DataFrame, share: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The templates of ``logs``; ``share`` says how tables with one row a stage reach the tasks."""
    words = F.filter(F.split("operation_part", r"[ \t\r\n]+"), lambda w: w != "")
    rows = logs.select("retrieval_stage", words.alias("words"), line_time("timestamp").alias("at"))
    sizes = logs.groupBy("retrieval_stage").agg(F.count(F.lit(1)).alias("rows"))
    held = rows.select("retrieval_stage", F.explode(F.array_distinct("words")).alias("word"))
    counts = held.groupBy("retrieval_stage", "word").agg(F.count(F.lit(1)).alias("n"))
    common = counts.join(share(sizes), "retrieval_stage").filter("n * 100 >= rows").groupBy("retrieval_stage").agg(F.collect_list("word").alias("common"))

    def template(masked: Column) -> Column:
        starred = F.transform(masked, lambda w, i: F.when(w.isNotNull(), w).when((i == 0) | F.get(masked, i - 1).isNotNull(), "*"))
        return F.array_join(F.array_compact(starred), " ")

    masked = F.transform("words", lambda w: F.when(F.array_contains(F.coalesce("common", F.array().cast("array<string>")), w), w))
    found = rows.join(share(common), "retrieval_stage", "left")
    # The array of one element gives the masked words a name, so they are computed once.
    found = found.select("retrieval_stage", F.transform(F.array(masked), template)[0].alias("template"), "at")
    return found.groupBy("retrieval_stage", "template").agg(
        F.count(F.lit(1)).alias("messages"), F.min("at").alias("first_seen"), F.max("at").alias("last_seen")
    )
