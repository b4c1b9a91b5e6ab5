"""Version history: every version of a post with its validity interval, and reports on it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwave.functions.times import day_of_week, is_weekend, parse_iso
from postwave.operators.changes import apply_changes_scd1, apply_changes_scd2
from postwave.operators.sessions import sessionize
from postwave.plans.silver import current_posts, keyed_versions, tagged_landed
from postwave.session import read_existing, scratch_dir, use_utc


def version_log(tagged: DataFrame) -> DataFrame:
    """One row per distinct (pk_id, id) with a parseable ``created_at``.

    A version landed more than once takes the values of its row with the
    latest stamp, then the topic that sorts first.
    """
    versions = keyed_versions(tagged).withColumn("created_ts", parse_iso(F.col("created_at")))
    versions = versions.where(F.col("created_ts").isNotNull())
    return apply_changes_scd1(versions, ["pk_id", "vid"], [F.col("stamp").desc_nulls_last(), F.col("topic").asc()])


def with_intervals(versions: DataFrame) -> DataFrame:
    """Validity intervals over a version log, ordered by creation time then id."""
    out = apply_changes_scd2(versions, ["pk_id"], "created_ts", tie_break=["vid"])
    return out.withColumn("is_current", F.col("valid_to").isNull())


def version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each post with ``[valid_from, valid_to)``; the last is current."""
    use_utc(spark)
    hist = with_intervals(version_log(tagged_landed(spark, root)))
    return hist.select(
        "pk_id", F.col("vid").alias("id"), "topic", "text", "lang",
        F.col("public_metrics.like_count").alias("like_count"),
        "valid_from", "valid_to", "is_current",
    )


def time_feature_rows(versions: DataFrame) -> DataFrame:
    hist = with_intervals(versions)
    return hist.select(
        "pk_id", F.col("vid").alias("id"), F.col("created_ts").alias("created_at"),
        day_of_week(F.col("created_ts")).alias("day_of_week"),
        is_weekend(F.col("created_ts")).alias("is_weekend"),
        "valid_from", "valid_to",
    )


VERSION_COLUMNS = ["pk_id", "vid", "created_ts", "stamp", "topic"]


def _latest_table_version(spark: SparkSession, out: str):
    """``(version, folder)`` of the newest published version, or None."""
    manifest = read_existing(spark.read.parquet, f"{out}/_manifest")
    row = None if manifest is None else manifest.orderBy(F.col("version").desc()).first()
    return None if row is None else (row.version, row.folder)


def _publish(spark: SparkSession, out: str, version: int, versions: DataFrame, features: DataFrame) -> DataFrame:
    """Write one immutable table version into a new folder, then record it in the manifest.

    Readers follow the manifest only, so an interrupted write is never seen,
    and no folder is ever written twice.
    """
    folder = f"{out}/v{version}-{uuid.uuid4().hex[:12]}"
    versions.write.parquet(f"{folder}/versions")
    features.write.parquet(f"{folder}/features")
    spark.createDataFrame([(version, folder)], "version INT, folder STRING").write.mode("append").parquet(f"{out}/_manifest")
    return read_time_feature_table(spark, out)


def read_time_feature_table(spark: SparkSession, out: str) -> DataFrame:
    """The current version of a time-feature table written by this module."""
    latest = _latest_table_version(spark, out)
    if latest is None:
        raise FileNotFoundError(f"no time-feature table under {out}")
    return spark.read.parquet(f"{latest[1]}/features")


def build_time_feature_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the time feature table (primary key ``pk_id, id``, time key ``created_at``).

    The table keeps its version log beside the features, so
    :func:`refresh_time_feature_table` can apply later landings without
    recomputing every chain.
    """
    use_utc(spark)
    out = out or scratch_dir(spark, "time_features")
    versions = version_log(tagged_landed(spark, root)).select(*VERSION_COLUMNS)
    latest = _latest_table_version(spark, out)
    version = (latest[0] if latest else 0) + 1
    return _publish(spark, out, version, versions, time_feature_rows(versions))


def refresh_time_feature_table(spark: SparkSession, out: str, tagged: DataFrame) -> DataFrame:
    """Apply newly landed (topic-tagged) rows to the table under ``out``.

    New versions join the log (a version landed again keeps its latest
    landing), and only the edit chains that received a version are
    recomputed, so a late version splits the interval it falls in while
    every other chain's rows are carried over unchanged.
    """
    use_utc(spark)
    latest = _latest_table_version(spark, out)
    if latest is None:
        raise FileNotFoundError(f"no time-feature table under {out}")
    version, folder = latest
    old_versions = spark.read.parquet(f"{folder}/versions")
    old_features = spark.read.parquet(f"{folder}/features")
    new_versions = version_log(tagged).select(*VERSION_COLUMNS)
    merged = apply_changes_scd1(
        old_versions.unionByName(new_versions), ["pk_id", "vid"],
        [F.col("stamp").desc_nulls_last(), F.col("topic").asc()],
    )
    touched = new_versions.select("pk_id").distinct()
    recomputed = time_feature_rows(merged.join(touched, "pk_id", "left_semi"))
    features = old_features.join(touched, "pk_id", "left_anti").unionByName(recomputed)
    return _publish(spark, out, version + 1, merged, features)


def edit_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Versions, edit duration and text or language changes of every edited post."""
    hist = version_history(spark, root)

    def changed(c: str):
        distinct = F.countDistinct(c) + F.max(F.col(c).isNull().cast("int"))
        return (distinct > 1).alias(f"{c}_changed")

    agg = hist.groupBy("pk_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("valid_from").alias("first_at"),
        F.max("valid_from").alias("last_at"),
        changed("text"), changed("lang"),
        F.max(F.when(F.col("is_current"), F.col("topic"))).alias("topic"),
    )
    secs = F.floor((F.unix_micros("last_at") - F.unix_micros("first_at")) / F.lit(1_000_000)).cast("bigint")
    return agg.where(F.col("versions") >= 2).select(
        "pk_id", "topic", "versions", "first_at", "last_at",
        secs.alias("seconds_to_last_edit"), "text_changed", "lang_changed",
    )


def late_version_report(spark: SparkSession, root: str) -> DataFrame:
    """Versions that landed after a newer version of the same post had already landed.

    The largest id among versions that landed strictly earlier is a running
    maximum over a window ordered by first landing, so no pairs of versions
    are ever formed.
    """
    use_utc(spark)
    versions = keyed_versions(tagged_landed(spark, root)).groupBy("pk_id", "vid").agg(
        F.min("stamp").alias("first_landed")
    )
    landed_us = F.unix_micros("first_landed")
    w = Window.partitionBy("pk_id").orderBy(landed_us).rangeBetween(Window.unboundedPreceding, -1)
    late = versions.withColumn("newer_id", F.max("vid").over(w)).where(F.col("newer_id") > F.col("vid"))
    newer = versions.select("pk_id", F.col("vid").alias("newer_id"), F.col("first_landed").alias("newer_landed"))
    return late.join(newer, ["pk_id", "newer_id"], "inner").select(
        "pk_id", F.col("vid").alias("id"), "first_landed", "newer_id", "newer_landed"
    )


def author_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Bursts of an author's current posts separated by more than ``gap_minutes``."""
    posts = current_posts(spark, root).where(F.col("created_at").isNotNull() & F.col("author_id").isNotNull())
    with_start = sessionize(posts, ["author_id"], "created_at", gap_minutes * 60, tie=["pk_id"])
    return with_start.groupBy("author_id", "session_start").agg(
        F.max("created_at").alias("session_end"),
        F.count(F.lit(1)).alias("posts"),
        F.countDistinct("topic").alias("topics"),
    )
