"""The live skew monitor, one message per post: every kept post is numbered once and announced on a channel.

Which authors are known is kept per author in Spark's state store, so a batch
touches only its own authors.  The counts reached so far are a row per batch.
Both are tied to the query's checkpoint: a restart goes on with the next
number, and a batch that runs again replaces its own messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlscope.config import materialize
from crawlscope.functions.metrics import decode_float, decode_long, metric_fields
from crawlscope.operators.sequence import FIRST_COPY, with_positions
from crawlscope.plans.post_reports import ARRIVAL_ORDER, DEFAULT_CAPACITY, kept_posts
from crawlscope.streaming.sinks import BATCH, read_batch, read_batches, write_batch

_TOTALS = "events BIGINT, authors BIGINT"
_MESSAGES = f"stream_count BIGINT, message STRING, {BATCH} BIGINT"


def _with_newcomers(kept: DataFrame) -> DataFrame:
    """Every kept post, and one more row, a ``newcomer``, for each author whom the stream has not had before.

    Both kinds of rows come from one shuffle by author: the arrival is a single
    column so that their plans are equal up to it.
    """
    posts = kept.select("user_id", F.struct(*ARRIVAL_ORDER).alias("arrival")).repartition("user_id")
    newcomers = posts.dropDuplicates(["user_id"])
    return posts.withColumn("newcomer", F.lit(False)).unionByName(newcomers.withColumn("newcomer", F.lit(True)))


def _mark_known(batch: DataFrame) -> DataFrame:
    """Tell the posts of authors who posted in an earlier batch from those of new ones."""
    known = ~F.max("newcomer").over(Window.partitionBy("user_id"))
    return batch.withColumn("known", known).filter("not newcomer").select("user_id", "arrival.*", "known")


def _announce(batch: DataFrame, batch_id: int, channel_path: str, totals_path: str, k: int, with_count: bool) -> None:
    """Number the posts of one micro-batch, in order of arrival, and write their messages."""
    spark = batch.sparkSession
    posts = materialize(batch)
    before = read_batch(spark, totals_path, batch_id - 1, _TOTALS) if batch_id else None
    events, authors = before.first() if before is not None else (0, 0)
    # An author is new at their first post here, unless known from earlier batches.
    first = posts.filter("not known").groupBy("user_id").agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("first"))
    marked = posts.join(first, "user_id", "left").withColumn("opens", F.coalesce(F.struct(*ARRIVAL_ORDER) == F.col("first"), F.lit(False)))
    fresh = F.when(F.col("opens") & F.col(FIRST_COPY), 1).otherwise(0)
    numbered = with_positions(marked, [*ARRIVAL_ORDER, "user_id"], {"new_authors": fresh})
    n, d = F.col("position") + events, F.col("new_authors") + authors
    surprise = n.cast("double") * (2 * n - d) / d
    fields = [surprise.cast("string"), F.least(d, F.lit(k)).cast("string"), *([n.cast("string")] if with_count else [])]
    messages = numbered.select(n.cast("long").alias("stream_count"), F.concat_ws("|", *fields).alias("message"))
    write_batch(messages, channel_path, batch_id)
    counted = posts.agg(F.count(F.lit(1)) + events).first()[0], first.count() + authors
    write_batch(spark.createDataFrame([counted], _TOTALS), totals_path, batch_id)


def start_live_channel(
    posts: DataFrame, channel_path: str, totals_path: str, checkpoint: str, k: int = DEFAULT_CAPACITY, with_count: bool = True, available_now: bool = True
) -> StreamingQuery:
    """Send 'surprise|users|count', or 'surprise|users', to ``channel_path`` for every kept post of the stream.

    Above ``k`` authors, ``users`` stays at ``k`` and the surprise number is
    the one that a sample of authors has on average.
    """
    writer = _with_newcomers(kept_posts(posts)).writeStream.foreachBatch(
        lambda df, batch_id: _announce(_mark_known(df), batch_id, channel_path, totals_path, k, with_count)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_live_channel(spark: SparkSession, channel_path: str) -> DataFrame:
    """The messages sent so far (stream_count, message)."""
    sent = read_batches(spark, channel_path, _MESSAGES)
    return spark.createDataFrame([], _MESSAGES).drop(BATCH) if sent is None else sent.drop(BATCH)


def decoded(messages: DataFrame) -> DataFrame:
    """Number, authors and surprise number of each message."""
    fields = metric_fields(F.col("message"))
    return messages.select("stream_count", decode_long(fields[1]).alias("num_unique_users"), decode_float(fields[0]).alias("surprise_number"))
