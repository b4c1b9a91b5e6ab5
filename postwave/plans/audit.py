"""Landing audits: per-file checks, repeated deliveries and topic overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.functions.ids import valid_id
from postwave.functions.paths import folder_of, stamp_time
from postwave.functions.times import parse_iso
from postwave.plans.silver import keyed_versions, tagged_landed
from postwave.session import read_table, use_utc


def _distinct_rows(landed: DataFrame, keep: list[str]) -> DataFrame:
    """Collapse exact repeats: one row per distinct landed row, with its multiplicity ``_n``.

    Rows are compared through a SHA-256 digest of all their columns, so only
    the digest and the ``keep`` columns are shuffled, not the texts.
    """
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in landed.columns])), 256).alias("_digest")
    return landed.select(*keep, digest).groupBy(*keep, "_digest").agg(F.count(F.lit(1)).alias("_n"))


def landing_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: rows, distinct and malformed ids, bad times, repeats, time range, delay."""
    use_utc(spark)
    rows = _distinct_rows(read_table(spark, root, "landed_posts"), ["source_file", "id", "created_at"])
    created = parse_iso(F.col("created_at"))
    agg = rows.groupBy("source_file").agg(
        F.sum("_n").alias("rows"),
        F.countDistinct("id").alias("distinct_ids"),
        F.sum(F.when(~valid_id(F.col("id")), F.col("_n")).otherwise(0)).alias("bad_ids"),
        F.sum(F.when(created.isNull(), F.col("_n")).otherwise(0)).alias("bad_created"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeats"),
        F.min(created).alias("min_created"),
        F.max(created).alias("max_created"),
    )
    stamp = stamp_time(F.col("source_file"))
    delay = F.floor((F.unix_micros(stamp) - F.unix_micros("min_created")) / F.lit(1_000_000)).cast("bigint")
    return agg.select(
        "source_file", folder_of(F.col("source_file")).alias("folder"), stamp.alias("stamp"),
        F.col("rows").cast("bigint"), "distinct_ids", F.col("bad_ids").cast("bigint"),
        F.col("bad_created").cast("bigint"), F.col("repeats").cast("bigint"),
        "min_created", "max_created", delay.alias("max_delay_seconds"),
    )


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Post versions (by landed id text) delivered in more than one row."""
    use_utc(spark)
    landed = read_table(spark, root, "landed_posts")
    rows = _distinct_rows(landed.withColumn("_likes", F.col("public_metrics.like_count")), ["id", "source_file", "_likes"])
    likes = F.col("_likes")
    agg = rows.groupBy("id").agg(
        F.sum("_n").alias("rows"),
        F.countDistinct("source_file").alias("files"),
        F.countDistinct(folder_of(F.col("source_file"))).alias("folders"),
        (F.sum("_n") - F.count(F.lit(1))).alias("exact_repeats"),
        F.min(stamp_time(F.col("source_file"))).alias("first_landed"),
        F.max(stamp_time(F.col("source_file"))).alias("last_landed"),
        (F.max(likes) - F.min(likes)).alias("like_gain"),
    )
    return agg.where(F.col("rows") > 1).select(
        "id", F.col("rows").cast("bigint"), "files", "folders", F.col("exact_repeats").cast("bigint"),
        "first_landed", "last_landed", "like_gain",
    )


def topic_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Posts (edit chains) landed under the folders of two topics, with the Jaccard index.

    Each chain is reduced to the sorted set of its topics; chains are then
    counted per topic set.  That table has at most one row per combination
    of configured topics, so topic pairs are formed only over it, never over
    the posts.
    """
    use_utc(spark)
    chains = keyed_versions(tagged_landed(spark, root)).groupBy("pk_id").agg(
        F.array_sort(F.collect_set("topic")).alias("topics")
    )
    sets = chains.groupBy("topics").agg(F.count(F.lit(1)).alias("chains"))
    singles = sets.select(F.explode("topics").alias("topic"), "chains").groupBy("topic").agg(
        F.sum("chains").alias("n")
    )
    pairs = (
        sets.select(
            F.explode(
                F.flatten(F.transform("topics", lambda a: F.transform(
                    F.filter("topics", lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b"))
                )))
            ).alias("p"),
            "chains",
        )
        .groupBy(F.col("p.a").alias("topic_a"), F.col("p.b").alias("topic_b"))
        .agg(F.sum("chains").alias("shared"))
    )
    na = singles.select(F.col("topic").alias("topic_a"), F.col("n").alias("n_a"))
    nb = singles.select(F.col("topic").alias("topic_b"), F.col("n").alias("n_b"))
    return pairs.join(na, "topic_a").join(nb, "topic_b").select(
        "topic_a", "topic_b", F.col("shared").cast("bigint"),
        (F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("jaccard"),
    )
