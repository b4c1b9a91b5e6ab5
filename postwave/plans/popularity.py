"""Topic popularity: dashboard numbers, daily trends, shares, engagement and top-k reports.

All of them read the current posts (one row per edit chain) and aggregate
with partial, map-side aggregation; per-topic windows run only over the
already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwave.functions.times import day_of_week, is_weekend
from postwave.operators.posts import filter_language
from postwave.operators.summary import share_of, sum_or_zero, top_k
from postwave.plans.silver import current_posts
from postwave.session import use_utc


def _engagement():
    return F.col("like_count") + F.col("retweet_count") + F.col("reply_count") + F.col("quote_count")


def topic_popularity(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Per topic: English current posts, likes, retweets, impressions, share and rank."""
    agg = filter_language(posts, lang).groupBy("topic").agg(
        F.count(F.lit(1)).alias("posts"),
        sum_or_zero("like_count").alias("likes"),
        sum_or_zero("retweet_count").alias("retweets"),
        sum_or_zero("impression_count").alias("impressions"),
    )
    # At most one row per topic here, so one window over the whole aggregate is tiny.
    w_all = Window.partitionBy(F.lit(1))
    ranked = Window.partitionBy(F.lit(1)).orderBy(F.col("posts").desc(), F.col("topic").asc())
    return agg.select(
        "topic", "posts", "likes", "retweets", "impressions",
        (F.col("posts") / F.sum("posts").over(w_all)).alias("share"),
        F.row_number().over(ranked).alias("rank"),
    )


def topic_popularity_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Which topic has the most current English posts, with likes, retweets, impressions and share."""
    return topic_popularity(current_posts(spark, root))


def topic_daily_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Current posts created each UTC day per topic, with engagement sums."""
    posts = current_posts(spark, root).where(F.col("created_at").isNotNull())
    return posts.groupBy("topic", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        sum_or_zero("like_count").alias("likes"),
        sum_or_zero("retweet_count").alias("retweets"),
        sum_or_zero("reply_count").alias("replies"),
        sum_or_zero("quote_count").alias("quotes"),
        sum_or_zero("impression_count").alias("impressions"),
    )


def topic_share_of_voice(spark: SparkSession, root: str) -> DataFrame:
    """Each topic's fraction of the day's current English posts, with its rank that day."""
    posts = filter_language(current_posts(spark, root), "en").where(F.col("created_at").isNotNull())
    daily = posts.groupBy(F.to_date("created_at").alias("day"), "topic").agg(F.count(F.lit(1)).alias("posts"))
    # One row per (day, topic): a day's partition holds at most one row per topic.
    w_day = Window.partitionBy("day")
    ranked = Window.partitionBy("day").orderBy(F.col("posts").desc(), F.col("topic").asc())
    return daily.select(
        "day", "topic", "posts",
        (F.col("posts") / F.sum("posts").over(w_day)).alias("share"),
        F.row_number().over(ranked).alias("rank"),
    )


def engagement_rate_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """Interactions per impression for each topic and language."""
    posts = current_posts(spark, root)
    agg = posts.groupBy("topic", "lang").agg(
        F.count(F.lit(1)).alias("posts"),
        (sum_or_zero("like_count") + sum_or_zero("retweet_count") + sum_or_zero("reply_count")
         + sum_or_zero("quote_count")).alias("interactions"),
        sum_or_zero("impression_count").alias("impressions"),
    )
    return agg.withColumn(
        "rate", F.when(F.col("impressions") != 0, F.col("interactions") / F.col("impressions"))
    )


def language_mix_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """Share of each language among a topic's current posts."""
    agg = current_posts(spark, root).groupBy("topic", "lang").agg(F.count(F.lit(1)).alias("posts"))
    return share_of(agg, "posts", ["topic"])


def posting_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Current posts by UTC weekday and hour for each topic."""
    posts = current_posts(spark, root).where(F.col("created_at").isNotNull())
    agg = posts.groupBy(
        "topic",
        day_of_week(F.col("created_at")).alias("day_of_week"),
        F.hour("created_at").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("posts"))
    return share_of(agg, "posts", ["topic"])


def top_posts_by_engagement(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` current posts per topic by likes + retweets + replies + quotes."""
    posts = current_posts(spark, root).withColumn("engagement", _engagement())
    ranked = top_k(posts, ["topic"], [F.col("engagement").desc_nulls_last(), F.col("pk_id").asc()], k)
    return ranked.select("topic", "rank", "pk_id", "id", "author_id", "engagement", "text")


def top_authors_by_topic(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` authors per topic by current posts, then likes."""
    posts = current_posts(spark, root).where(F.col("author_id").isNotNull())
    agg = posts.groupBy("topic", "author_id").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("like_count").alias("likes")
    )
    ranked = top_k(
        agg, ["topic"],
        [F.col("posts").desc(), F.col("likes").desc_nulls_last(), F.col("author_id").asc()], k,
    )
    return ranked.select("topic", "rank", "author_id", "posts", "likes")


def conversation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size, replies, authors, topics, time range and likes of each conversation."""
    posts = current_posts(spark, root).where(F.col("conversation_id").isNotNull())
    return posts.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("in_reply_to_user_id").alias("replies"),
        F.countDistinct("author_id").alias("authors"),
        F.countDistinct("topic").alias("topics"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.sum("like_count").alias("likes"),
    )


def _author_days(spark: SparkSession, root: str) -> DataFrame:
    return (
        current_posts(spark, root)
        .where(F.col("created_at").isNotNull() & F.col("author_id").isNotNull())
        .withColumn("day", F.to_date("created_at"))
    )


def daily_active_authors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct authors per topic and day, and posts per author."""
    agg = _author_days(spark, root).groupBy("topic", "day").agg(
        F.countDistinct("author_id").alias("authors"), F.count(F.lit(1)).alias("posts")
    )
    return agg.withColumn("posts_per_author", F.col("posts") / F.col("authors"))


def distinct_authors_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per topic and day."""
    return _author_days(spark, root).groupBy("topic", "day").agg(
        F.approx_count_distinct("author_id", rsd).cast("bigint").alias("authors")
    )


def engagement_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of likes and impressions per topic."""
    qs = [0.5, 0.9, 0.99]
    agg = current_posts(spark, root).groupBy("topic").agg(
        F.count(F.lit(1)).alias("posts"),
        F.percentile_approx("like_count", qs, accuracy).alias("_l"),
        F.percentile_approx("impression_count", qs, accuracy).alias("_i"),
    )
    return agg.select(
        "topic", "posts",
        *[F.col("_l")[i].cast("bigint").alias(f"likes_p{int(q * 100)}") for i, q in enumerate(qs)],
        *[F.col("_i")[i].cast("bigint").alias(f"impressions_p{int(q * 100)}") for i, q in enumerate(qs)],
    )


def time_features(spark: SparkSession, root: str) -> DataFrame:
    """UTC weekday (Sunday 1) and weekend flag of each current post."""
    posts = current_posts(spark, root)
    return posts.select(
        "pk_id", "created_at",
        day_of_week(F.col("created_at")).alias("day_of_week"),
        is_weekend(F.col("created_at")).alias("is_weekend"),
    )


def hourly_volume_spikes(spark: SparkSession, root: str, min_posts: int = 10, factor: float = 3.0) -> DataFrame:
    """Hours whose new current posts reach ``min_posts`` and ``factor`` times the trailing 24-hour mean.

    Hours without posts count as zero between the topic's first and last
    hour, so the trailing mean is the sum of the previous (up to) 24 hours
    over the number of those hours inside the topic's range.  A range frame
    over the hourly aggregate gives that sum without materialising empty hours.
    """
    posts = current_posts(spark, root).where(F.col("created_at").isNotNull())
    hourly = posts.groupBy("topic", F.date_trunc("hour", "created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("posts")
    )
    h = (F.unix_seconds(F.col("hour")) / 3600).cast("bigint")
    w_prev = Window.partitionBy("topic").orderBy(h).rangeBetween(-24, -1)
    w_topic = Window.partitionBy("topic")
    with_mean = hourly.select(
        "topic", "hour", "posts",
        F.coalesce(F.sum("posts").over(w_prev), F.lit(0)).alias("_prev"),
        F.least(F.lit(24), h - F.min(h).over(w_topic)).alias("_n"),
    ).withColumn("trailing_mean", F.when(F.col("_n") > 0, F.col("_prev") / F.col("_n")))
    return with_mean.where(
        F.col("trailing_mean").isNotNull()
        & (F.col("posts") >= min_posts)
        & (F.col("posts") >= F.lit(factor) * F.col("trailing_mean"))
    ).select("topic", "hour", "posts", "trailing_mean")
