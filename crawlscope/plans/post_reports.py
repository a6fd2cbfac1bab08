"""The skew monitor's batch reports over landed posts.

A *kept* post is a posts row (repeated deliveries included) whose text is
non-null, has no 'RT @', carries a tracked tag as a whole tag ignoring case,
and whose author id is non-empty.  The monitor counts kept posts per author,
keeps a bounded sample of authors (bottom-k by seeded hash, complete
counts) and publishes the "surprise number" ``N * W / m``, where ``N`` is the
number of kept posts, ``m`` the sample size and ``W`` the sum of ``2c - 1``
over the sampled authors' counts ``c``.  While every author fits in the
sample this is ``N * (2N - D) / D``; it is not the second moment of the
counts, which ``user_second_moment`` gives exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.config import materialize
from crawlscope.functions.posts import TRACKED_TAGS, author_id, has_tag, is_repost, sample_hash
from crawlscope.operators.ranking import top_k
from crawlscope.operators.sample_path import eviction_positions
from crawlscope.operators.sampling import DEFAULT_SEED, bottom_k, key_counts
from crawlscope.operators.sequence import FIRST_COPY, with_positions

DEFAULT_CAPACITY = 10_000
ARRIVAL_ORDER = ["received_at", "post_id"]


def user_ids(posts: DataFrame) -> DataFrame:
    """Delivered posts that have an author id."""
    return posts.select("post_id", "received_at", author_id("user").alias("user_id")).filter(
        F.col("user_id").isNotNull()
    )


def track_hashtags(posts: DataFrame, tags: list[str] | tuple[str, ...] = tuple(TRACKED_TAGS)) -> DataFrame:
    """Posts carrying one of ``tags`` as a whole tag, ignoring case."""
    return posts.filter(F.col("text").isNotNull() & has_tag("text", tags)).select("post_id", "received_at", "text")


def drop_reposts(posts: DataFrame) -> DataFrame:
    """Posts whose text is non-null and has no 'RT @'."""
    return posts.filter(F.col("text").isNotNull() & ~is_repost("text")).select("post_id", "received_at", "text")


def kept_posts(posts: DataFrame, tags: list[str] | tuple[str, ...] = tuple(TRACKED_TAGS)) -> DataFrame:
    """The posts the monitor counts."""
    uid = author_id("user")
    return posts.filter(
        F.col("text").isNotNull() & ~is_repost("text") & has_tag("text", tags) & uid.isNotNull()
    ).select("post_id", "received_at", uid.alias("user_id"), "text")


def user_counts(kept: DataFrame) -> DataFrame:
    """Kept posts per author."""
    return key_counts(kept, "user_id", "count")


def hashtag_hits(kept: DataFrame, tags: list[str] | tuple[str, ...] = tuple(TRACKED_TAGS)) -> DataFrame:
    """Kept posts per tracked tag; a post with both tags counts for both."""
    counts = kept.agg(*[F.count_if(has_tag("text", [t])).alias(f"t{i}") for i, t in enumerate(tags)])
    pairs = [F.struct(F.lit(t).alias("tag"), F.col(f"t{i}").alias("posts")) for i, t in enumerate(tags)]
    return counts.select(F.inline(F.array(*pairs)))


def posts_per_hour_by_tag(kept: DataFrame, tags: list[str] | tuple[str, ...] = tuple(TRACKED_TAGS)) -> DataFrame:
    """Kept posts per tracked tag and UTC arrival hour ('yyyy-MM-dd HH'); hours without posts are absent."""
    # UTC day and hour from epoch seconds: independent of the session time zone.
    secs = F.unix_seconds("received_at")
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    hour = F.concat(
        F.date_format(day, "yyyy-MM-dd"), F.lit(" "),
        F.lpad(F.floor(F.pmod(secs, F.lit(86400)) / 3600).cast("int").cast("string"), 2, "0"),
    )
    per_tag = F.array(*[F.when(has_tag("text", [t]), F.lit(t)) for t in tags])
    return (
        kept.select(hour.alias("hour"), F.explode(F.array_compact(per_tag)).alias("tag"))
        .groupBy("tag", "hour")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def top_posting_users(kept: DataFrame, k: int = 10) -> DataFrame:
    """Authors with the most kept posts."""
    return top_k(key_counts(kept, "user_id", "posts"), "user_id", "posts", k)


def user_second_moment(kept: DataFrame) -> DataFrame:
    """Exact sum of squared per-author counts, with the total and the author count."""
    return user_counts(kept).agg(
        F.coalesce(F.sum(F.col("count") * F.col("count")), F.lit(0)).cast("long").alias("second_moment"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("stream_count"),
        F.count(F.lit(1)).alias("distinct_users"),
    )


def duplicate_posts(posts: DataFrame) -> DataFrame:
    """Post ids delivered more than once, with delivery and arrival counts."""
    return (
        posts.groupBy("post_id")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.count_distinct("received_at").alias("arrivals"))
        .filter(F.col("deliveries") >= 2)
    )


def sample_users(kept: DataFrame, k: int = DEFAULT_CAPACITY, seed: int = DEFAULT_SEED) -> DataFrame:
    """At most ``k`` authors (smallest seeded hash) with complete kept-post counts."""
    return bottom_k(user_counts(kept), k, "user_id", seed).select("user_id", "count")


def _sample_stats(kept: DataFrame, k: int, seed: int) -> DataFrame:
    """One row: N, D, m and W of the bottom-k sample."""
    counts = user_counts(kept).withColumn("_h", sample_hash("user_id", seed))
    # Hash of the k-th sampled author: a scalar subquery over at most k rows.
    cut = counts.orderBy("_h").limit(k).agg(F.max("_h")).scalar()
    in_sample = F.col("_h") <= cut
    return counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("stream_count"),
        F.count(F.lit(1)).alias("distinct_users"),
        F.count_if(in_sample).alias("num_unique_users"),
        F.coalesce(F.sum(F.when(in_sample, 2 * F.col("count") - 1)), F.lit(0)).cast("long").alias("w"),
    )


def surprise_number(kept: DataFrame, k: int = DEFAULT_CAPACITY, seed: int = DEFAULT_SEED) -> DataFrame:
    """``N * W / m`` over the bottom-k sample; no row when nothing was kept."""
    stats = _sample_stats(kept, k, seed).filter(F.col("stream_count") > 0)
    return stats.select(
        (F.col("stream_count").cast("double") * F.col("w") / F.col("num_unique_users")).alias("surprise_number"),
        "num_unique_users",
        "stream_count",
    )


def stream_counters(kept: DataFrame, k: int = DEFAULT_CAPACITY) -> DataFrame:
    """Kept posts seen and sampled authors ``min(D, k)``; zeros when nothing was kept."""
    return user_counts(kept).agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("stream_count"),
        F.least(F.count(F.lit(1)), F.lit(k)).cast("long").alias("num_unique_users"),
    )


def surprise_series(
    kept: DataFrame,
    k: int = DEFAULT_CAPACITY,
    seed: int = DEFAULT_SEED,
    broadcast_limit: int = 1_000_000,
) -> DataFrame:
    """The surprise number after every kept post, in arrival order.

    Position ``i`` and distinct authors ``D_i`` come from range-bucketed
    prefix sums (no single-partition window); an author's first post is
    found with a per-author minimum, a combinable aggregate, so a very
    active author does not overload one task.

    ``W_i`` follows the bottom-k sample exactly: each author is sampled from
    their first post until evicted (see ``eviction_positions``), adding 1 on
    entry, 2 for each later post while sampled, and removing ``2c - 1`` on
    eviction.  While ``D_i <= k`` this gives ``i * (2i - D_i) / D_i``, and the
    last point equals ``surprise_number``.  Only authors that ever enter the
    sample -- about ``k * (1 + ln(D / k))`` of them -- are joined back to the
    posts, broadcast when their count is under ``broadcast_limit``.  When all
    authors fit in the sample nothing is ever evicted and the closed form is
    used directly.
    """
    firsts = kept.groupBy("user_id").agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("_f")).select(
        "user_id", F.col("_f.received_at").alias("received_at"), F.col("_f.post_id").alias("post_id"),
        F.lit(True).alias("_is_first"),
    )
    flagged = kept.select("post_id", "received_at", "user_id").join(
        firsts, ["user_id", "received_at", "post_id"], "left"
    )
    new_author = F.when(F.col("_is_first") & F.col(FIRST_COPY), 1).otherwise(0)
    positions = with_positions(
        flagged, ARRIVAL_ORDER, running={"_d": new_author}, position="_i", keep_values=True
    ).select("_i", "user_id", "_d", "_d_value")
    i = F.col("_i").cast("double")
    if firsts.count() <= k:
        # No author is ever evicted, so W_i = 2i - D_i exactly.
        d = F.col("_d")
        return positions.select(
            F.col("_i").cast("long").alias("stream_count"),
            "user_id",
            d.cast("long").alias("num_unique_users"),
            (i * (2 * i - d) / d).alias("surprise_number"),
        )
    # Positions feed three branches below; store them once.
    seq = materialize(positions)

    entries = seq.filter(F.col("_d_value") == 1).select(
        F.col("user_id").alias("key_id"), sample_hash("user_id", seed).alias("sort_key"), F.col("_i").alias("f")
    )
    entrants = eviction_positions(entries, k).filter(F.col("evict").isNull() | (F.col("evict") > F.col("f")))
    if entrants.count() <= broadcast_limit:
        entrants = F.broadcast(entrants)
    joined = seq.join(entrants, F.col("user_id") == F.col("key_id"), "left")
    sampled = F.col("f").isNotNull() & (F.col("evict").isNull() | (F.col("_i") < F.col("evict")))
    delta = F.when(sampled & (F.col("_i") == F.col("f")), 1).when(sampled, 2).otherwise(0)
    events = joined.select(
        F.col("_i").alias("_pos"), F.lit(1).alias("_event"), "user_id", "_d", delta.alias("_delta")
    )
    leaving = (
        joined.filter(sampled & F.col("evict").isNotNull())
        .groupBy("key_id", "evict")
        .agg(F.count(F.lit(1)).alias("_c"))
        .select(
            F.col("evict").alias("_pos"), F.lit(0).alias("_event"), F.lit(None).cast("string").alias("user_id"),
            F.lit(None).cast("long").alias("_d"), (1 - 2 * F.col("_c")).alias("_delta"),
        )
    )
    # Evictions sort before the arrival that causes them at the same position.
    path = with_positions(
        events.unionByName(leaving), ["_pos", "_event"], running={"_w": F.col("_delta")}, position="_o"
    ).filter(F.col("_event") == 1)
    pos = F.col("_pos").cast("double")
    m = F.least(F.col("_d"), F.lit(k))
    return path.select(
        F.col("_pos").cast("long").alias("stream_count"),
        "user_id",
        m.cast("long").alias("num_unique_users"),
        (pos * F.col("_w") / m).alias("surprise_number"),
    )


def encode_points(series: DataFrame, with_count: bool = True) -> DataFrame:
    """Pipe-separated monitor messages: 'surprise|users|count' or 'surprise|users'."""
    fields = [F.col("surprise_number").cast("string"), F.col("num_unique_users").cast("string")]
    if with_count:
        fields.append(F.col("stream_count").cast("string"))
    return series.select("stream_count", F.concat_ws("|", *fields).alias("message"))
