"""Author skew of the last hour of kept posts, renewed every five minutes.

Windows overlap, so each post counts in twelve of them, once for each author
even if it is delivered again.  No post is too late: its windows are
published anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlscope.plans.post_reports import kept_posts
from crawlscope.streaming.sinks import BATCH, read_batches, write_batch

LENGTH, STEP = "1 hour", "5 minutes"
_COUNTS = "window_end TIMESTAMP, user_id STRING, c BIGINT"
_POINTS = "window_end TIMESTAMP, posts BIGINT, users BIGINT, second_moment BIGINT, surprise_number DOUBLE"


def skew_points(counts: DataFrame) -> DataFrame:
    """Posts, authors, second moment and surprise number of each window, from its count ``c`` of each author."""
    sums = counts.groupBy("window_end").agg(
        F.sum("c").alias("posts"), F.count(F.lit(1)).alias("users"), F.sum(F.col("c") * F.col("c")).alias("second_moment")
    )
    posts = F.col("posts").cast("double")
    return sums.withColumn("surprise_number", posts * (2 * posts - F.col("users")) / F.col("users"))


def publish_step(changed: DataFrame, batch_id: int, counts_path: str, points_path: str) -> None:
    """Store the authors' counts that a batch changed and publish the windows that they belong to.

    Only counts of the time between the first and the last of these windows are read.
    """
    write_batch(changed, counts_path, batch_id)
    updates = read_batches(changed.sparkSession, counts_path, f"{_COUNTS}, {BATCH} BIGINT")
    windows = updates.filter(F.col(BATCH) == batch_id).select("window_end").distinct()
    first, last = windows.agg(F.min("window_end"), F.max("window_end")).first()
    if first is None:
        return
    # A batch that runs again must not see later ones.
    known = updates.filter(F.col("window_end").between(F.lit(first), F.lit(last)) & (F.col(BATCH) <= batch_id))
    latest = known.join(windows, "window_end", "left_semi").groupBy("window_end", "user_id").agg(F.max_by("c", BATCH).alias("c"))
    write_batch(skew_points(latest), points_path, batch_id)


def start_recent_skew(posts: DataFrame, counts_path: str, points_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Publish the skew of every window that a batch of the post stream touches."""
    kept = kept_posts(posts).select(F.window("received_at", LENGTH, STEP)["end"].alias("window_end"), "user_id", "post_id")
    counts = kept.dropDuplicates(["window_end", "user_id", "post_id"]).groupBy("window_end", "user_id").agg(F.count(F.lit(1)).alias("c"))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: publish_step(df, batch_id, counts_path, points_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_recent_skew(spark: SparkSession, points_path: str) -> DataFrame:
    """The last published point of every window."""
    points = read_batches(spark, points_path, f"{_POINTS}, {BATCH} BIGINT")
    if points is None:
        return spark.createDataFrame([], _POINTS)
    names = ("posts", "users", "second_moment", "surprise_number")
    return points.groupBy("window_end").agg(F.max_by(F.struct(*names), BATCH).alias("latest")).select("window_end", "latest.*")
