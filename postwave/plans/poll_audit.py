"""Poll runs whose result pages broke or never came, and where to poll again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.functions.ids import parse_id
from postwave.operators.joins import skew_safe_join
from postwave.plans.pages import parsed_runs
from postwave.session import ensure_checkpoint_dir, read_table, use_utc


def audit_runs(pages: DataFrame) -> DataFrame:
    """One row per run of parsed ``pages`` that brought at least one post.

    Pages come newest first.  A run breaks at its first unreadable page behind
    one with posts, or after its last page if that names a next one.  Later
    polls only ask for newer posts, so those older than ``poll_before_id``,
    the oldest post before the break, would never come.
    """
    ids = F.transform("page.data", lambda raw: parse_id(F.from_json(raw, "id STRING")["id"]))
    rows = pages.select(
        F.struct("folder", "stamp").alias("run"), "page_no", "valid",
        (F.col("valid") & F.coalesce(F.size("page.data") > 0, F.lit(False))).alias("filled"),
        (F.col("valid") & F.col("page.meta.next_token").isNotNull()).alias("more"),
        F.when(F.col("valid"), ids).alias("ids")).checkpoint()
    runs = rows.groupBy("run").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(~F.col("valid")).alias("invalid_pages"),
        F.min(F.when(F.col("filled"), F.col("page_no"))).alias("first"), F.max("page_no").alias("last"))
    runs = runs.where(F.col("first").isNotNull())
    posts = rows.select("run", F.explode("ids").alias("id")).groupBy("run").agg(
        F.countDistinct("id").alias("posts"), F.max("id").alias("newest_id"), F.min("id").alias("oldest_id"))

    breaks = skew_safe_join(rows.drop("ids"), runs.select("run", "first", "last"), "run", "inner").groupBy("run").agg(
        F.min(F.when(~F.col("valid") & (F.col("page_no") > F.col("first")), F.col("page_no"))).alias("broken"),
        F.bool_or(F.col("more") & (F.col("page_no") == F.col("last"))).alias("unfinished"))
    breaks = breaks.where(F.col("broken").isNotNull() | F.col("unfinished"))
    seen = skew_safe_join(rows.where("valid"), breaks, "run", "inner").where(F.col("broken").isNull() | (F.col("page_no") < F.col("broken")))
    again = seen.groupBy("run").agg(F.min(F.array_min("ids")).alias("poll_before_id"), F.lit(False).alias("complete"))
    return runs.join(posts, "run", "left").join(again, "run", "left").select(
        "run.folder", "run.stamp", "pages", "invalid_pages", F.coalesce("posts", F.lit(0)).alias("posts"), "newest_id", "oldest_id",
        F.coalesce("complete", F.lit(True)).alias("complete"), "poll_before_id")


def audit_poll_runs(spark: SparkSession, root: str) -> DataFrame:
    """Check every stored poll run for missing pages."""
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    return audit_runs(parsed_runs(read_table(spark, root, "search_pages")))
