"""How topics change from day to day and win each other's authors from week to week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwave.functions.ids import valid_id
from postwave.functions.paths import stamp_time
from postwave.plans.silver import current_posts, keyed_versions, tagged_landed
from postwave.session import read_table, use_utc

CHANGES = ("added", "removed", "moved_in", "moved_out")


def _state_changes(versions: DataFrame, lang: str) -> DataFrame:
    """One row per post and day on which its current row changed: ``topic`` and ``likes`` then and before.

    ``topic`` is null while the post has another language.  Landings of a day
    shrink to one row per post before the shuffle; the running minimum over a
    post's days is its current row at each day's end.
    """
    first_wins = F.struct((-F.col("vid")).alias("v"), (-F.unix_micros("stamp")).alias("s"), "topic", "lang",
                          F.coalesce("public_metrics.like_count", F.lit(0)).alias("likes"))
    daily = versions.where("stamp is not null").groupBy("pk_id", F.to_date("stamp").alias("day")).agg(F.min(first_wins).alias("best"))
    days = Window.partitionBy("pk_id").orderBy("day")
    state = daily.withColumn("best", F.min("best").over(days.rowsBetween(Window.unboundedPreceding, 0)))
    counted = F.col("best.lang") == lang
    state = state.select("pk_id", "day", F.when(counted, F.col("best.topic")).alias("topic"), F.when(counted, F.col("best.likes")).otherwise(0).alias("likes"))
    before = state.withColumns({"old_topic": F.lag("topic").over(days), "old_likes": F.coalesce(F.lag("likes").over(days), F.lit(0))})
    return before.where("not topic <=> old_topic or likes <> old_likes")


def rebuild_dashboard_history(spark: SparkSession, root: str, lang: str = "en") -> DataFrame:
    """Posts and likes of each topic as known at the end of every day, and what changed since the day before.

    Only the changes of each day are aggregated; running sums over a topic's
    days give the totals, so no day is computed from all posts again.
    """
    use_utc(spark)
    changes = _state_changes(keyed_versions(tagged_landed(spark, root)), lang)
    old, new = F.col("old_topic"), F.col("topic")
    moved = old != new
    zero = F.lit(0)

    def side(topic, sign: int, likes: str, gone, switched):
        flags = {"added": gone if sign > 0 else zero, "removed": zero if sign > 0 else gone,
                 "moved_in": switched if sign > 0 else zero, "moved_out": zero if sign > 0 else switched}
        return F.struct(topic.alias("topic"), F.lit(sign).alias("posts"), (sign * F.col(likes)).alias("likes"),
                        *[flags[c].cast("int").alias(c) for c in CHANGES])

    switched = F.coalesce(moved, F.lit(False))
    sides = F.array(side(new, 1, "likes", old.isNull(), switched), side(old, -1, "old_likes", new.isNull(), switched))
    sums = changes.select("day", F.inline(sides)).where("topic is not null").groupBy("topic", "day").agg(
        *[F.sum(c).alias(c) for c in ("posts", "likes", *CHANGES)])

    landed = read_table(spark, root, "landed_posts").where(valid_id(F.col("id"))).select(F.to_date(stamp_time(F.col("source_file"))).alias("day"))
    span = landed.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    if span["first"] is None:
        return sums.select("day", "topic", "posts", "likes", *CHANGES)
    every_day = F.explode(F.sequence(F.lit(span["first"]), F.lit(span["last"]))).alias("day")
    dense = sums.select("topic").distinct().select("topic", every_day).join(sums, ["topic", "day"], "left").na.fill(0)
    days = Window.partitionBy("topic").orderBy("day")
    total = dense.withColumns({c: F.sum(c).over(days) for c in ("posts", "likes")})
    total = total.withColumn("_before", F.lag("posts", 1, 0).over(days)).where("posts > 0 or _before > 0")
    return total.select("day", "topic", "posts", "likes", *CHANGES)


def audience_migration(spark: SparkSession, root: str) -> DataFrame:
    """Authors by their main topic of one week and of the next; null stands for no posts that week."""
    posts = current_posts(spark, root).where("created_at is not null and author_id is not null")
    week = F.date_trunc("week", "created_at").cast("date").alias("week")
    counts = posts.groupBy("author_id", week, "topic").agg(F.count(F.lit(1)).alias("n"))
    main = counts.groupBy("author_id", "week").agg(F.min(F.struct((-F.col("n")).alias("n"), "topic"))["topic"].alias("topic"))
    # Each main topic counts as the goal of its own week and the origin of the next.
    nobody = F.lit(None).cast("string")
    ends = F.array(F.struct("week", nobody.alias("from_topic"), F.col("topic").alias("to_topic")),
                   F.struct(F.date_add("week", 7).alias("week"), F.col("topic").alias("from_topic"), nobody.alias("to_topic")))
    moves = main.select("author_id", F.inline(ends)).groupBy("author_id", "week").agg(F.max("from_topic").alias("from_topic"), F.max("to_topic").alias("to_topic"))
    found = moves.groupBy("week", "from_topic", "to_topic").agg(F.count(F.lit(1)).alias("authors"))
    # The week after the last has origins only.
    last = F.max(F.when(F.col("to_topic").isNotNull(), F.col("week"))).over(Window.partitionBy(F.lit(1)))
    found = found.withColumn("_last", last).where("week <= _last")
    all_from = F.sum("authors").over(Window.partitionBy("week", "from_topic"))
    return found.select("week", "from_topic", "to_topic", "authors", F.when(F.col("from_topic").isNotNull(), F.col("authors") / all_from).alias("share"))
