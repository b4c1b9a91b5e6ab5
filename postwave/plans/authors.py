"""Author profiles landed with the posts: current profile, change history and growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwave.functions.paths import stamp_time
from postwave.functions.times import parse_iso
from postwave.operators.joins import hot_keys, skew_safe_join
from postwave.plans.silver import current_posts
from postwave.session import read_table, use_utc

TRACKED = ["username", "name", "description", "location", "verified", "verified_type", "protected"]
COUNTS = ["followers_count", "following_count", "tweet_count", "listed_count"]


def landed_profiles(spark: SparkSession, root: str) -> DataFrame:
    """``landed_users`` with the landing ``stamp`` and the four counts lifted out."""
    users = read_table(spark, root, "landed_users")
    return users.select(
        "id", "username", "name", "created_at", "description", "location", "verified",
        "verified_type", "protected",
        *[F.col("public_metrics").getField(c).alias(c) for c in COUNTS],
        "source_file", stamp_time(F.col("source_file")).alias("stamp"),
    )


def _desc_nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), -c]


def landing_order() -> Column:
    """Order in which the rows of an author count, the one that holds first.

    The latest landing, then ``source_file``, then the largest follower and
    tweet counts, then the other columns ascending.
    """
    return F.struct(
        *_desc_nulls_last(F.unix_micros("stamp")),
        F.col("source_file"),
        *_desc_nulls_last(F.col("followers_count")),
        *_desc_nulls_last(F.col("tweet_count")),
        *[F.col(c) for c in ["username", "name", "created_at", "description", "location", "verified",
                             "verified_type", "protected", "following_count", "listed_count"]],
    )


def current_profiles_from(profiles: DataFrame) -> DataFrame:
    """One row per author id: the values of its latest landing.

    Ties go by :func:`landing_order`.  The pick is a ``min`` over an ordering
    struct, a partial aggregation, so an author on every page costs one row
    per task before the shuffle.
    """
    order = landing_order().alias("o")
    payload = F.struct(*[F.col(c) for c in ["username", "name", "description", "location", "verified",
                                            "protected", "created_at", *COUNTS]])
    agg = profiles.groupBy("id").agg(
        F.min(F.struct(order, payload.alias("v"))).alias("best"),
        F.min("stamp").alias("first_seen"),
        F.max("stamp").alias("last_seen"),
        F.countDistinct("source_file").alias("files"),
    )
    v = F.col("best.v")
    return agg.select(
        "id", v["username"].alias("username"), v["name"].alias("name"),
        v["description"].alias("description"), v["location"].alias("location"),
        v["verified"].alias("verified"), v["protected"].alias("protected"),
        parse_iso(v["created_at"]).alias("created_at"),
        *[v[c].alias(c) for c in COUNTS],
        "first_seen", "last_seen", "files",
    )


def current_author_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The current profile of every author seen in landed includes."""
    use_utc(spark)
    return current_profiles_from(landed_profiles(spark, root))


def author_profile_history(spark: SparkSession, root: str, bucket_seconds: int = 86_400) -> DataFrame:
    """A new profile version whenever a tracked value changes; counts are not tracked.

    Rows of an id are ordered by stamp, source file and the tracked values.
    The previous row of each row is found inside (id, day) partitions, and the
    first row of a day takes the last row of the id's nearest earlier day
    from a per-day aggregate, so a busy author never fills one task.
    """
    use_utc(spark)
    rows = landed_profiles(spark, root)
    t = F.unix_micros("stamp")
    rows = rows.withColumn("_t", t).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_seconds * 1_000_000)))
    order_cols = [F.col("_t"), F.col("source_file"), *[F.col(c).asc_nulls_first() for c in TRACKED]]
    vals = F.struct(*[F.col(c) for c in TRACKED])
    w = Window.partitionBy("id", "_b").orderBy(*order_cols)
    rows = rows.withColumn("_vals", vals).withColumn("_prev", F.lag("_vals").over(w)).withColumn(
        "_first_in_bucket", F.row_number().over(w) == 1
    )
    sort_key = F.struct(F.col("_t"), F.col("source_file"), *[F.col(c) for c in TRACKED])
    last = rows.groupBy("id", "_b").agg(F.max_by("_vals", sort_key).alias("_last"))
    wk = Window.partitionBy("id").orderBy("_b")
    carry = last.withColumn("_carry", F.lag("_last").over(wk)).drop("_last")
    rows = rows.join(carry, ["id", "_b"], "left").withColumn(
        "_prev", F.when(F.col("_first_in_bucket"), F.col("_carry")).otherwise(F.col("_prev"))
    )
    starts = rows.where(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.col("_vals")))
    # Of the versions starting at one stamp, the last one in row order stands.
    kept = starts.groupBy("id", "stamp").agg(
        F.max_by("_vals", F.struct(F.col("source_file"), *[F.col(c) for c in TRACKED])).alias("v")
    )
    wv = Window.partitionBy("id").orderBy("stamp")
    return kept.select(
        "id", *[F.col("v").getField(c).alias(c) for c in TRACKED],
        F.col("stamp").alias("valid_from"), F.lead("stamp").over(wv).alias("valid_to"),
    ).select("id", "username", "name", "description", "location", "verified", "verified_type", "protected",
             "valid_from", "valid_to")


def follower_growth(spark: SparkSession, root: str) -> DataFrame:
    """Follower change between an author's first and last landed profile."""
    use_utc(spark)
    rows = landed_profiles(spark, root)
    key = F.struct(F.col("stamp"), F.col("source_file"), F.col("followers_count"))
    agg = rows.groupBy("id").agg(
        F.min(key).alias("first"), F.max(key).alias("last"), F.countDistinct("stamp").alias("_stamps")
    ).where(F.col("_stamps") >= 2)
    days = (F.unix_micros("last.stamp") - F.unix_micros("first.stamp")) / F.lit(86_400 * 1_000_000)
    growth = F.col("last.followers_count") - F.col("first.followers_count")
    return agg.select(
        "id", F.col("first.followers_count").alias("first_followers"),
        F.col("last.followers_count").alias("last_followers"),
        growth.alias("growth"), days.alias("days"), (growth / days).alias("growth_per_day"),
    )


def posts_with_profiles(spark: SparkSession, root: str) -> DataFrame:
    posts = current_posts(spark, root).select("pk_id", "topic", "author_id")
    profiles = current_author_profiles(spark, root).select(
        F.col("id").alias("author_id"), "username", "followers_count", "verified", F.lit(True).alias("_profile")
    )
    # Busy accounts are found on the raw landed rows, one partial count, without
    # resolving current posts a second time.
    landed = read_table(spark, root, "landed_posts").select("author_id")
    return skew_safe_join(posts, profiles, "author_id", "left", hot=hot_keys(landed, "author_id", 0.001))


def posts_with_author_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every current post with its author's current username, followers and verification."""
    return posts_with_profiles(spark, root).select(
        "pk_id", "topic", "author_id", "username", "followers_count", "verified"
    )


def verified_share_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """Share of each topic's current posts written by verified authors."""
    rows = posts_with_profiles(spark, root)
    agg = rows.groupBy("topic").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("verified"), F.lit(1))).alias("verified_posts"),
        F.count(F.when(F.col("_profile").isNull(), F.lit(1))).alias("unknown_posts"),
    )
    return agg.withColumn("share", F.col("verified_posts") / F.col("posts"))
