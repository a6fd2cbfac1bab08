"""Structured Streaming jobs over the landed post stream.

* ``start_user_ids`` projects author ids into an exactly-once file sink.
* ``start_user_counts`` keeps a running count per author in the state store.
* ``start_surprise_monitor`` is the live skew monitor.  Its state is the
  bottom-k author sample (at most ``k`` rows, complete counts) plus the event
  count; each batch merges its own per-author counts into the previous
  version, of which the last two are stored, and publishes
  'surprise|users|count'.
* ``start_ams_sketch`` keeps a fast-AMS (count-sketch) summary of per-author
  counts -- ``rows x buckets`` cells, independent of the number of authors --
  from which the second moment is estimated.
* ``start_distinct_users`` keeps a HyperLogLog++ buffer of author ids.

All queries use a checkpoint, so a restart resumes from the last committed
batch without losing or repeating posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlscope.functions.posts import author_id, sample_hash
from crawlscope.plans.post_reports import DEFAULT_CAPACITY, kept_posts
from crawlscope.operators.sampling import DEFAULT_SEED
from crawlscope.streaming.sinks import BATCH, read_batch, read_batches, write_batch

AMS_ROWS = 7
AMS_BUCKETS = 4096


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


# --- author ids -----------------------------------------------------------------

def start_user_ids(posts: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append (post_id, received_at, user_id) of posts with an author to a Parquet sink."""
    ids = posts.select("post_id", "received_at", author_id("user").alias("user_id")).filter(
        F.col("user_id").isNotNull()
    )
    writer = ids.writeStream.format("parquet").option("path", sink_path).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


# --- per-author counts ------------------------------------------------------------

def start_user_counts(posts: DataFrame, updates_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running kept-post count per author; each batch stores the authors it changed."""
    counts = kept_posts(posts).groupBy("user_id").agg(F.count(F.lit(1)).alias("count"))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, updates_path, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def read_user_counts(spark: SparkSession, updates_path: str) -> DataFrame:
    """Latest count of every author from the stored updates."""
    updates = read_batches(spark, updates_path, f"user_id STRING, count BIGINT, {BATCH} BIGINT")
    if updates is None:
        return spark.createDataFrame([], "user_id STRING, count BIGINT")
    return updates.groupBy("user_id").agg(F.max_by("count", BATCH).alias("count"))


# --- the skew monitor ---------------------------------------------------------------

SAMPLE_DDL = f"user_id STRING, h STRING, count BIGINT, {BATCH} BIGINT"
POINT_DDL = f"surprise_number DOUBLE, num_unique_users BIGINT, stream_count BIGINT, message STRING, {BATCH} BIGINT"
# A batch reads the sample of the one before and writes its own; older samples are overwritten.
STATE_SLOTS = 2
_SAMPLE_FIELDS = "user_id STRING, h STRING, count BIGINT"
_POINT_FIELDS = "surprise_number DOUBLE, num_unique_users BIGINT, stream_count BIGINT, message STRING"


def _previous(spark: SparkSession, points_path: str, batch_id: int) -> tuple[int | None, int]:
    """The batch before ``batch_id`` and its event count.

    Every batch writes a point, so the previous one is ``batch_id - 1`` and
    is read by partition pruning; a scan for the latest earlier batch is only
    the fallback (for instance after the query was started with a new
    checkpoint on an existing state folder).
    """
    if batch_id == 0:
        return None, 0
    last = read_batch(spark, points_path, batch_id - 1, _POINT_FIELDS)
    row = last.select("stream_count").first() if last is not None else None
    if row is not None:
        return batch_id - 1, row["stream_count"]
    points = read_batches(spark, points_path, POINT_DDL)
    if points is None:
        return None, 0
    row = points.filter(F.col(BATCH) < batch_id).orderBy(F.col(BATCH).desc()).select(BATCH, "stream_count").first()
    return (None, 0) if row is None else (row[BATCH], row["stream_count"])


def monitor_step(
    batch: DataFrame, batch_id: int, state_path: str, points_path: str, k: int, seed: int
) -> None:
    """Merge one micro-batch of kept posts into the bottom-k sample and publish a point.

    Samples alternate between two slots and points are keyed by ``batch_id``:
    a replayed batch overwrites its own and finds its predecessor's intact.  A batch without kept posts carries the
    previous state forward, so each batch finds its predecessor directly.
    """
    spark = batch.sparkSession
    counts = batch.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    added = int(counts.agg(F.coalesce(F.sum("c"), F.lit(0))).first()[0])
    prev_batch, prev_n = _previous(spark, points_path, batch_id)
    if prev_batch is None and not added:
        return
    cand = counts.select("user_id", sample_hash("user_id", seed).alias("h"), F.col("c").alias("count"))
    if prev_batch is not None:
        sample = read_batch(spark, state_path, prev_batch % STATE_SLOTS, _SAMPLE_FIELDS)
        size, cut = sample.agg(F.count(F.lit(1)), F.max("h")).first()
        if size >= k:
            # Only authors below the current cut can enter; earlier ones are all in the sample.
            cand = cand.filter(F.col("h") <= F.lit(cut))
        merged = sample.unionByName(cand).groupBy("user_id", "h").agg(F.sum("count").alias("count"))
    else:
        merged = cand
    write_batch(merged.orderBy("h", "user_id").limit(k), state_path, batch_id % STATE_SLOTS)
    total = prev_n + added
    stored = read_batch(spark, state_path, batch_id % STATE_SLOTS, _SAMPLE_FIELDS)
    point = stored.agg(
        F.count(F.lit(1)).alias("num_unique_users"), F.sum(2 * F.col("count") - 1).alias("_w")
    ).select(
        (F.lit(float(total)) * F.col("_w") / F.col("num_unique_users")).alias("surprise_number"),
        F.col("num_unique_users").cast("long").alias("num_unique_users"),
        F.lit(total).cast("long").alias("stream_count"),
    )
    message = F.concat_ws(
        "|", F.col("surprise_number").cast("string"), F.col("num_unique_users").cast("string"),
        F.col("stream_count").cast("string"),
    )
    write_batch(point.withColumn("message", message), points_path, batch_id)


def start_surprise_monitor(
    posts: DataFrame,
    state_path: str,
    points_path: str,
    checkpoint: str,
    k: int = DEFAULT_CAPACITY,
    seed: int = DEFAULT_SEED,
    available_now: bool = True,
) -> StreamingQuery:
    """The live monitor: kept posts to a published surprise point after every batch."""
    kept = kept_posts(posts).select("user_id")
    writer = kept.writeStream.foreachBatch(
        lambda df, batch_id: monitor_step(df, batch_id, state_path, points_path, k, seed)
    ).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_points(spark: SparkSession, points_path: str) -> DataFrame:
    """Every published point, with its batch id and message."""
    points = read_batches(spark, points_path, POINT_DDL)
    if points is None:
        return spark.createDataFrame([], POINT_DDL)
    return points


def read_latest_point(spark: SparkSession, points_path: str) -> DataFrame:
    """The monitor's current value: the point of the latest batch (no row before any post)."""
    points = read_points(spark, points_path)
    return (
        points.orderBy(F.col(BATCH).desc())
        .limit(1)
        .select("surprise_number", "num_unique_users", "stream_count")
    )


# --- second-moment sketch -------------------------------------------------------------

def ams_cells(kept: DataFrame, rows: int = AMS_ROWS, buckets: int = AMS_BUCKETS) -> DataFrame:
    """Per kept post, one (row, bucket, sign) cell per sketch row."""
    cells = []
    for j in range(rows):
        h = F.xxhash64(F.concat(F.lit(f"ams{j}:"), F.col("user_id")))
        cells.append(
            F.struct(
                F.lit(j).alias("j"),
                F.pmod(h, F.lit(buckets)).alias("bucket"),
                F.when(F.shiftright(h, 40).bitwiseAND(1) == 1, F.lit(-1)).otherwise(F.lit(1)).alias("sign"),
            )
        )
    return kept.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")


def ams_sketch(kept: DataFrame, rows: int = AMS_ROWS, buckets: int = AMS_BUCKETS) -> DataFrame:
    """Counter z and post count n of every (row, bucket) cell."""
    return ams_cells(kept, rows, buckets).groupBy("j", "bucket").agg(
        F.sum("sign").cast("long").alias("z"), F.count(F.lit(1)).alias("n")
    )


def ams_estimate(sketch: DataFrame) -> DataFrame:
    """Median over sketch rows of the sum of squared counters, and the exact post count."""
    per_row = sketch.groupBy("j").agg(
        F.sum(F.col("z").cast("double") * F.col("z")).alias("f2"), F.sum("n").alias("n")
    )
    return per_row.agg(
        F.median("f2").alias("estimate"), F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("stream_count")
    )


def start_ams_sketch(
    posts: DataFrame, sketch_path: str, checkpoint: str, rows: int = AMS_ROWS, buckets: int = AMS_BUCKETS,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the sketch of kept-post counts; each batch replaces the stored snapshot."""
    sketch = ams_sketch(kept_posts(posts), rows, buckets)
    writer = (
        sketch.writeStream.outputMode("complete")
        .foreachBatch(lambda df, batch_id: df.write.mode("overwrite").parquet(sketch_path))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def read_ams_estimate(spark: SparkSession, sketch_path: str) -> DataFrame:
    """The second-moment estimate of the stored sketch."""
    sketch = read_batches(spark, sketch_path, "j INT, bucket BIGINT, z BIGINT, n BIGINT")
    if sketch is None:
        return spark.createDataFrame([(0.0, 0)], "estimate DOUBLE, stream_count BIGINT")
    return ams_estimate(sketch)


# --- distinct authors -----------------------------------------------------------------

def start_distinct_users(
    posts: DataFrame, path: str, checkpoint: str, rsd: float = 0.01, available_now: bool = True
) -> StreamingQuery:
    """HyperLogLog++ estimate of distinct authors of kept posts, refreshed every batch."""
    est = kept_posts(posts).agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("distinct_users"))
    writer = (
        est.writeStream.outputMode("complete")
        .foreachBatch(lambda df, batch_id: df.write.mode("overwrite").parquet(path))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def read_distinct_users(spark: SparkSession, path: str) -> DataFrame:
    """The stored estimate (0 before any kept post)."""
    df = read_batches(spark, path, "distinct_users DOUBLE")
    if df is None:
        return spark.createDataFrame([(0.0,)], "distinct_users DOUBLE")
    return df
