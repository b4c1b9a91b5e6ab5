"""Text statistics over current posts: hashtags, mentions, repeated texts and bot-like authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.functions.text import clean_text, normalise, tagged_terms
from postwave.plans.silver import current_posts


def _with_norm(spark: SparkSession, root: str) -> DataFrame:
    return current_posts(spark, root).where(F.col("text").isNotNull()).withColumn(
        "norm", normalise(F.col("text"))
    )


def _tag_counts(posts: DataFrame, sigil: str) -> DataFrame:
    """One row per post and distinct tag, with the tag's uses in that post."""
    tags = tagged_terms(F.col("norm"), sigil)
    return posts.select("pk_id", "topic", "author_id", tags.alias("_tags")).select(
        "pk_id", "topic", "author_id", "_tags", F.explode(F.array_distinct("_tags")).alias("tag")
    ).withColumn("uses", F.size(F.filter("_tags", lambda x: x == F.col("tag")))).drop("_tags")


def hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and hashtag (case-insensitive): posts using it and total uses."""
    tags = _tag_counts(_with_norm(spark, root), "#")
    return tags.groupBy("topic", F.concat(F.lit("#"), F.col("tag")).alias("hashtag")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum("uses").cast("bigint").alias("uses")
    )


def mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per mentioned handle: posts, distinct authors and distinct topics mentioning it."""
    tags = _tag_counts(_with_norm(spark, root), "@")
    return tags.groupBy(F.col("tag").alias("handle")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.countDistinct("author_id").alias("authors"),
        F.countDistinct("topic").alias("topics"),
    )


def exact_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Normalised texts shared by at least two current posts."""
    posts = _with_norm(spark, root).withColumn("norm_text", clean_text(F.col("norm")))
    agg = posts.groupBy("norm_text").agg(
        F.count(F.lit(1)).alias("posts"),
        F.countDistinct("author_id").alias("authors"),
        F.countDistinct("topic").alias("topics"),
        F.min("pk_id").alias("first_pk_id"),
    )
    return agg.where(F.col("posts") >= 2)


def bot_activity_report(spark: SparkSession, root: str, min_posts: int = 20) -> DataFrame:
    """Prolific authors with how repetitive, link-heavy and low-engagement their posts are."""
    posts = current_posts(spark, root).where(F.col("author_id").isNotNull()).withColumn(
        "norm_text", F.when(F.col("text").isNotNull(), clean_text(normalise(F.col("text"))))
    )
    has_link = F.coalesce(
        F.col("text").contains("http://") | F.col("text").contains("https://"), F.lit(False)
    ).cast("int")
    agg = posts.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.countDistinct("norm_text").alias("distinct_texts"),
        F.sum(has_link).alias("_links"),
        F.avg("like_count").alias("mean_likes"),
        F.countDistinct("topic").alias("topics"),
    )
    return agg.where(F.col("posts") >= min_posts).select(
        "author_id", "posts", "distinct_texts",
        (F.lit(1.0) - F.col("distinct_texts") / F.col("posts")).alias("repeat_share"),
        (F.col("_links") / F.col("posts")).alias("link_share"),
        "mean_likes", "topics",
    )
