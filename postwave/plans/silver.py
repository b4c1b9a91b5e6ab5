"""Silver: landed rows tagged with their topic, keyed by edit chain, latest version per post."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.functions.ids import ID_PATTERN, edit_chain_key, parse_id
from postwave.functions.times import parse_iso
from postwave.operators.changes import apply_changes_scd1
from postwave.operators.posts import (
    exclude_reposts,
    flatten_posts,
    tag_topics_by_folder,
    with_post_keys,
)
from postwave.session import read_table, scratch_dir, use_utc

# Winner order inside an edit chain: the largest numeric id, then the latest
# landing stamp, then the topic that sorts first.
def current_order():
    return [F.col("vid").desc(), F.col("stamp").desc_nulls_last(), F.col("topic").asc()]


def tagged_landed(spark: SparkSession, root: str) -> DataFrame:
    """``landed_posts`` rows tagged with the topic label of their folder."""
    landed = read_table(spark, root, "landed_posts")
    topics = read_table(spark, root, "search_topics")
    return tag_topics_by_folder(landed, topics)


def keyed_versions(tagged: DataFrame) -> DataFrame:
    """Rows with a valid id, carrying ``vid``, ``pk_id`` and the landing ``stamp``."""
    return with_post_keys(tagged).where(F.col("vid").isNotNull())


def current_rows(tagged: DataFrame, keys: Sequence[str] = ("pk_id",)) -> DataFrame:
    """The winning landed row of every key, with all landed and derived columns."""
    return apply_changes_scd1(keyed_versions(tagged), keys, current_order())


def to_silver(rows: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Flatten winning rows into the silver columns (plus ``extra`` raw columns)."""
    return flatten_posts(rows, extra)


def current_posts_from(tagged: DataFrame, keys: Sequence[str] = ("pk_id",), extra: Sequence[str] = ()) -> DataFrame:
    return to_silver(current_rows(tagged, keys), extra)


def current_posts(spark: SparkSession, root: str, extra: Sequence[str] = ()) -> DataFrame:
    """Silver table of current posts, one row per edit chain."""
    use_utc(spark)
    return current_posts_from(tagged_landed(spark, root), extra=extra)


# ---- registered jobs -------------------------------------------------------

def current_posts_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """Current posts keyed by (topic, edit chain): a post landed under two topics stays current in both."""
    use_utc(spark)
    return current_posts_from(tagged_landed(spark, root), keys=("topic", "pk_id"))


def flatten_landed_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row, repeats kept, flattened into the silver columns."""
    use_utc(spark)
    return flatten_posts(tagged_landed(spark, root))


def edit_chain_keys(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct landed id text with its edit-chain key."""
    landed = read_table(spark, root, "landed_posts")
    keyed = landed.select(
        "id", edit_chain_key(F.col("edit_history_tweet_ids"), F.col("id")).alias("pk_id")
    )
    # Every row of one id carries the same history, so any row's key will do;
    # min() keeps the aggregate partial (map-side) and deterministic.
    return keyed.groupBy("id").agg(F.min("pk_id").alias("pk_id"))


def landed_without_reposts(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows minus reposts, every column unchanged."""
    return exclude_reposts(read_table(spark, root, "landed_posts"))


def invalid_reason(df: DataFrame):
    """The first failing validation check of a landed row, or null when it passes."""
    return (
        F.when(~F.coalesce(F.col("id").rlike(ID_PATTERN) & parse_id(F.col("id")).isNotNull(), F.lit(False)), F.lit("bad_id"))
        .when(parse_iso(F.col("created_at")).isNull(), F.lit("bad_created_at"))
        .when(F.col("text").isNull(), F.lit("no_text"))
    )


def quarantine(landed: DataFrame) -> DataFrame:
    """Landed rows failing validation, with the reason; repeats included."""
    return landed.select("source_file", "id", invalid_reason(landed).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def quarantine_invalid_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the quarantined rows to their own table (a new folder) and read it back."""
    use_utc(spark)
    out = out or f"{scratch_dir(spark, 'quarantine')}/table"
    quarantine(read_table(spark, root, "landed_posts")).write.parquet(out)
    return spark.read.parquet(out)

