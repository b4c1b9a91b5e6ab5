"""Hourly post counts per topic by event time, as a stateful stream.

Each landed row becomes two keyed events, its version id and its edit-chain
key, deduplicated per (topic, hour) with a watermark on the event hour and
counted.  The watermark bounds all state to the lateness allowance; a
version delivered again later, or replayed after a restart, is dropped by
the deduplication state kept in the checkpoint.  Counts are emitted in
update mode into a log keyed by batch, and the latest count per group wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postwave.functions.ids import edit_chain_key, parse_id
from postwave.functions.times import parse_iso
from postwave.streaming.landing import read_landing_stream


def hourly_distinct_counts(stream: DataFrame, lateness: str = "96 hours") -> DataFrame:
    """Streaming ``topic, hour, kind, n`` with ``kind`` in (``versions``, ``posts``)."""
    rows = stream.select(
        "topic",
        parse_id(F.col("id")).alias("vid"),
        edit_chain_key(F.col("edit_history_tweet_ids"), F.col("id")).alias("pk_id"),
        parse_iso(F.col("created_at")).alias("created_ts"),
    ).where(F.col("vid").isNotNull() & F.col("created_ts").isNotNull())
    events = rows.select(
        "topic",
        F.date_trunc("hour", "created_ts").alias("hour"),
        F.explode(F.array(
            F.struct(F.lit("versions").alias("kind"), F.col("vid").alias("key")),
            F.struct(F.lit("posts").alias("kind"), F.col("pk_id").alias("key")),
        )).alias("e"),
    ).select("topic", "hour", "e.kind", "e.key")
    # A row's hour can start up to an hour before the row's own time.
    distinct = events.withWatermark("hour", f"{lateness} 1 hour").dropDuplicates(["topic", "hour", "kind", "key"])
    return distinct.groupBy("topic", "hour", "kind").agg(F.count(F.lit(1)).alias("n"))


def start_hourly_counts(stream: DataFrame, out: str, trigger: dict | None = None, lateness: str = "96 hours") -> StreamingQuery:
    """Count a stream of landed, topic-tagged rows; each batch's updated counts land in ``out/counts_log/batch_id=N``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/counts_log/batch_id={batch_id}")

    writer = hourly_distinct_counts(stream, lateness).writeStream.outputMode("update").foreachBatch(each)
    return writer.option("checkpointLocation", f"{out}/_checkpoint").trigger(**(trigger or {"availableNow": True})).start()


def run_hourly_counts(
    spark: SparkSession,
    landing_root: str,
    topics: DataFrame,
    out: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    lateness: str = "96 hours",
) -> StreamingQuery:
    """Start the hourly counts over the landing folders."""
    stream = read_landing_stream(spark, landing_root, topics, max_files_per_trigger=max_files_per_trigger)
    return start_hourly_counts(stream, out, trigger, lateness)


def hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current ``topic, window_start, versions, posts`` from the count log."""
    log = spark.read.parquet(f"{out}/counts_log")
    latest = log.groupBy("topic", "hour", "kind").agg(F.max_by("n", "batch_id").alias("n"))
    wide = latest.groupBy("topic", "hour").agg(
        F.max(F.when(F.col("kind") == "versions", F.col("n"))).alias("versions"),
        F.max(F.when(F.col("kind") == "posts", F.col("n"))).alias("posts"),
    )
    return wide.select("topic", F.col("hour").alias("window_start"), "versions", "posts")
