"""Training features of post versions as they were known when each was written.

A model that learns from an author's later followers looks better in training
than it can be in use, so each version gets the profile that had landed by its
own time, however many have landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.functions.times import day_of_week, is_weekend
from postwave.operators.joins import HOT_ROWS, skew_safe_join
from postwave.operators.sessions import latest_marker
from postwave.plans.authors import landed_profiles, landing_order
from postwave.plans.history import version_log
from postwave.plans.silver import tagged_landed
from postwave.session import use_utc

PROFILE = ["followers_count", "tweet_count", "verified"]


def profiles_by_landing(profiles: DataFrame) -> DataFrame:
    """The profile that holds for each author and landing time, under ``profile`` keys."""
    payload = F.struct(*PROFILE, F.col("stamp").alias("profile_stamp"))
    known = profiles.where(F.col("id").isNotNull() & F.col("stamp").isNotNull())
    best = known.groupBy(F.struct("id", "stamp").alias("profile")).agg(F.min(F.struct(landing_order().alias("o"), payload.alias("v"))).alias("best"))
    return best.select("profile", "best.v.*")


def as_of_profiles(rows: DataFrame, profiles: DataFrame, author: str = "author_id", at: str = "created_at", hot_rows: int = HOT_ROWS) -> DataFrame:
    """Add the author's profile of the latest landing at or before ``at``; nulls where none had landed.

    Landings and rows of an author are walked together in time order, day by
    day, so an author with a third of all rows never fills one task.
    """
    held = profiles_by_landing(profiles)
    landings = held.select(F.col("profile.id").alias("_who"), F.unix_micros("profile.stamp").alias("_t"), F.lit(0).alias("_kind"))
    wanted = rows.where(F.col(author).isNotNull() & F.col(at).isNotNull())
    known = wanted.withColumns({"_who": F.col(author), "_t": F.unix_micros(at), "_kind": F.lit(1)})
    # A landing at the very moment counts, so it sorts before the row.
    merged = known.unionByName(landings, allowMissingColumns=True)
    found = latest_marker(merged, ["_who"], "_t", F.col("_kind") == 0, F.col("_t"), tie=["_kind"], bucket_seconds=86_400, out="_landed")
    found = found.where("_kind = 1")
    profile = F.struct(F.col("_who").alias("id"), F.timestamp_micros("_landed").alias("stamp"))
    joined = skew_safe_join(found.where("_landed is not null").withColumn("profile", profile), held, "profile", "inner", hot_rows=hot_rows)
    without = found.where("_landed is null").select(rows.columns).unionByName(rows.where(F.col(author).isNull() | F.col(at).isNull()))
    return joined.select(*rows.columns, *PROFILE, "profile_stamp").unionByName(without, allowMissingColumns=True)


def build_point_in_time_features(spark: SparkSession, root: str) -> DataFrame:
    """Weekday, weekend flag and the author's profile of that moment for every post version."""
    use_utc(spark)
    versions = version_log(tagged_landed(spark, root)).select("pk_id", F.col("vid").alias("id"), F.col("created_ts").alias("created_at"), "author_id")
    return as_of_profiles(versions, landed_profiles(spark, root)).select(
        "pk_id", "id", "created_at", day_of_week(F.col("created_at")).alias("day_of_week"), is_weekend(F.col("created_at")).alias("is_weekend"),
        "author_id", *PROFILE, "profile_stamp")
