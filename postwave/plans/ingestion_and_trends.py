"""Ingestion lag, keyphrase bursts and how authors spread over topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwave.functions.times import parse_iso
from postwave.operators.summary import top_k
from postwave.plans.keyphrases import keyword_table
from postwave.plans.silver import current_posts, keyed_versions, tagged_landed
from postwave.session import use_utc


def landing_delay_by_topic(spark: SparkSession, root: str, late_seconds: int = 3600) -> DataFrame:
    """Per topic and UTC day of creation: how long versions took to land the first time.

    A version's delay is its first landing stamp minus its creation time, in
    whole seconds.  Reports versions, the approximate median and 90th
    percentile, the maximum, and the share that landed later than
    ``late_seconds``.
    """
    use_utc(spark)
    v = keyed_versions(tagged_landed(spark, root)).withColumn("created_ts", parse_iso(F.col("created_at")))
    first = v.where(F.col("created_ts").isNotNull()).groupBy("topic", "pk_id", "vid").agg(
        F.min("stamp").alias("landed"), F.min("created_ts").alias("created_ts")
    )
    delay = F.floor((F.unix_micros("landed") - F.unix_micros("created_ts")) / F.lit(1_000_000)).cast("bigint")
    rows = first.select("topic", F.to_date("created_ts").alias("day"), delay.alias("d"))
    agg = rows.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("versions"),
        F.percentile_approx("d", [0.5, 0.9], 10_000).alias("_q"),
        F.max("d").alias("max_delay_seconds"),
        F.avg((F.col("d") > late_seconds).cast("double")).alias("late_share"),
    )
    return agg.select(
        "topic", "day", "versions",
        F.col("_q")[0].alias("median_delay_seconds"), F.col("_q")[1].alias("p90_delay_seconds"),
        "max_delay_seconds", "late_share",
    )


def keyword_bursts(spark: SparkSession, root: str, window_days: int = 7, factor: float = 3.0, min_posts: int = 5) -> DataFrame:
    """Keyphrases whose daily post count jumps to ``factor`` times their trailing mean.

    Counts are distinct current English posts per topic, UTC day and
    keyphrase.  The trailing mean covers the previous ``window_days`` days
    (days without the phrase count as zero, so a phrase's first busy day is
    a burst too) and is a range frame over the daily aggregate, so empty
    days are never materialised.
    """
    use_utc(spark)
    posts = current_posts(spark, root)
    kws = keyword_table(posts.where(F.col("created_at").isNotNull()))
    days = posts.select("pk_id", F.to_date("created_at").alias("day"))
    daily = kws.join(days, "pk_id").groupBy("topic", "entity", "day").agg(F.countDistinct("pk_id").alias("posts"))
    d = F.datediff(F.col("day"), F.lit("1970-01-01"))
    w = Window.partitionBy("topic", "entity").orderBy(d).rangeBetween(-window_days, -1)
    trail = daily.withColumn("trailing_mean", F.coalesce(F.sum("posts").over(w), F.lit(0)) / F.lit(float(window_days)))
    return trail.where(
        (F.col("posts") >= min_posts) & (F.col("posts") >= F.lit(factor) * F.col("trailing_mean"))
    ).select("topic", "day", "entity", "posts", "trailing_mean")


def author_topic_affinity(spark: SparkSession, root: str, min_posts: int = 5) -> DataFrame:
    """For authors with at least ``min_posts`` current posts: their main topic and how spread out they are.

    ``main_share`` is the share of the author's posts in their main topic
    (ties by topic name); ``entropy`` is the Shannon entropy, in bits, of
    the author's topic distribution.
    """
    posts = current_posts(spark, root).where(F.col("author_id").isNotNull())
    per = posts.groupBy("author_id", "topic").agg(F.count(F.lit(1)).alias("n"))
    totals = per.groupBy("author_id").agg(
        F.sum("n").alias("posts"), F.count(F.lit(1)).alias("topics")
    ).where(F.col("posts") >= min_posts)
    shares = per.join(totals, "author_id").withColumn("p", F.col("n") / F.col("posts"))
    spread = shares.groupBy("author_id").agg((-F.sum(F.col("p") * F.log2("p"))).alias("entropy"))
    main = top_k(shares, ["author_id"], [F.col("n").desc(), F.col("topic").asc()], 1).select(
        "author_id", F.col("topic").alias("main_topic"), F.col("p").alias("main_share")
    )
    return totals.join(main, "author_id").join(spread, "author_id").select(
        "author_id", "posts", "topics", "main_topic", "main_share", "entropy"
    )
