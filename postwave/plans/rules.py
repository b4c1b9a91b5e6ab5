"""Search-rule jobs: which topics a post matches, and how well folders match their own rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.functions.paths import folder_of
from postwave.operators.rules import match_topics, own_rule_match
from postwave.session import bounded_broadcast, read_table


def match_topic_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every (landed id, topic) whose rule the version's text matches."""
    landed = read_table(spark, root, "landed_posts").where(F.col("text").isNotNull())
    versions = landed.select("id", "text").distinct()
    matched = match_topics(versions, read_table(spark, root, "search_topics"))
    return matched.select("id", F.col("matched_topic").alias("topic")).distinct()


def rule_coverage_by_folder(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and language: distinct landed versions and the share matching the folder's own rule."""
    topics = read_table(spark, root, "search_topics")
    landed = read_table(spark, root, "landed_posts").where(F.col("text").isNotNull())
    versions = landed.groupBy(folder_of(F.col("source_file")).alias("folder"), "id").agg(
        F.min("text").alias("text"), F.min("lang").alias("lang")
    )
    labelled = versions.join(bounded_broadcast(topics.select("folder", "topic")), "folder")
    matched = own_rule_match(labelled, topics)
    agg = matched.groupBy("topic", "lang").agg(
        F.count(F.lit(1)).alias("versions"), F.count(F.when(F.col("matched"), F.lit(1))).alias("matched")
    )
    return agg.withColumn("coverage", F.col("matched") / F.col("versions"))
