"""Landed posts with malformed ids or old-style times, repaired where their other fields allow it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.functions.ids import parse_id, valid_id
from postwave.functions.times import parse_iso
from postwave.operators.changes import apply_changes_scd1
from postwave.operators.posts import tag_topics_by_folder
from postwave.plans.silver import current_order, keyed_versions, quarantine, to_silver
from postwave.session import read_table, scratch_dir, use_utc

# For example "Tue Nov 03 14:22:05 +0000 2026".
OLD_TIME = r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4})\z"


def repaired_id(post_id: Column, history: Column) -> Column:
    """The id, or the largest valid entry of the edit history where it is malformed: a history ends with the version itself."""
    return F.when(valid_id(post_id), post_id).otherwise(
        F.coalesce(F.array_max(F.transform(history, parse_id)).cast("string"), post_id))


def repaired_time(created_at: Column) -> Column:
    """The time in ISO 8601 where it has the old form with an offset; else unchanged."""
    old = F.try_to_timestamp(F.regexp_extract(created_at, OLD_TIME, 1), F.lit("MMM dd HH:mm:ss Z yyyy"))
    return F.coalesce(F.when(created_at.rlike(OLD_TIME), F.date_format(old, "yyyy-MM-dd'T'HH:mm:ss'Z'")), created_at)


def repair(landed: DataFrame) -> DataFrame:
    """All landed rows with repaired ``id`` and ``created_at``; ``landed_id`` and ``landed_created_at`` keep the old values."""
    return landed.withColumns({"landed_id": F.col("id"), "landed_created_at": F.col("created_at")}).withColumns({
        "id": repaired_id(F.col("landed_id"), F.col("edit_history_tweet_ids")), "created_at": repaired_time(F.col("landed_created_at"))})


def repair_quarantined_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the repairs, what stays in quarantine and the repaired silver table under ``out``, a new folder; returns silver.

    ``repairs`` has the old and new values of each distinct repaired row.
    Where rows of one version tie, one landed with a valid id counts first.
    """
    use_utc(spark)
    out = out or scratch_dir(spark, "repair")
    rows = repair(read_table(spark, root, "landed_posts"))
    changed = ~F.col("id").eqNullSafe(F.col("landed_id")) | ~F.col("created_at").eqNullSafe(F.col("landed_created_at"))
    rows.where(changed).select("source_file", "landed_id", "id", "landed_created_at", "created_at").distinct().write.parquet(f"{out}/repairs")
    quarantine(rows).write.parquet(f"{out}/quarantine")
    versions = keyed_versions(tag_topics_by_folder(rows, read_table(spark, root, "search_topics")))
    order = [*current_order(), valid_id(F.col("landed_id")).desc(), F.col("landed_id").asc(), parse_iso(F.col("created_at")).desc_nulls_last()]
    to_silver(apply_changes_scd1(versions, ["pk_id"], order)).write.parquet(f"{out}/silver")
    return spark.read.parquet(f"{out}/silver")
