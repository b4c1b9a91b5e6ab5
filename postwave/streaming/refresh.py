"""Jobs that keep tables current from the landed posts, reading only what landed since their last run.

Each job streams the table ``landed_posts`` under ``root`` into tables under
``out``, which also holds the stream's checkpoint: a later call with the same
``out`` reads only files added since, and a job that was stopped carries on.
Without ``out`` a job starts a new folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.functions.paths import folder_of
from postwave.plans.gold import load_models
from postwave.session import read_table, scratch_dir, use_utc
from postwave.streaming import counts, landing, pipeline

FILES_PER_TRIGGER = 1000


def _landed(spark: SparkSession, root: str, topics: DataFrame, files: int | None) -> DataFrame:
    return landing.read_landed_table_stream(spark, f"{root}/landed_posts.parquet", topics, max_files_per_trigger=files)


def _refresh(
    spark: SparkSession, root: str, out: str | None, gold: Collection[str], topic: str | None = None, custom_model: str | None = None
) -> pipeline.PipelineTables:
    """Apply everything landed since the last run to the tables under ``out``."""
    use_utc(spark)
    out = out or scratch_dir(spark, "tables")
    topics = read_table(spark, root, "search_topics")
    if topic is not None:
        topics = topics.where(F.col("topic") == topic)
        if topics.isEmpty():
            raise ValueError(f"unknown topic {topic!r}")
    models = load_models(spark, root) if "predictions" in gold else None
    stream = _landed(spark, root, topics, FILES_PER_TRIGGER)
    pipeline.start_pipeline(stream, topics, models, out, custom_model=custom_model, gold=gold).awaitTermination()
    return pipeline.PipelineTables(out)


def refresh_current_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep the silver table; returns the current posts."""
    return pipeline.current_silver(spark, _refresh(spark, root, out, gold=()))


def post_version_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep the silver table; returns every version of each post with its validity interval."""
    return pipeline.version_history(spark, _refresh(spark, root, out, gold=()))


def refresh_prediction_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep silver and the labels of routed English posts; returns the current labels."""
    return pipeline.current_predictions(spark, _refresh(spark, root, out, gold=("predictions",)))


def refresh_keyword_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep silver and the keyphrases of English posts; returns the current keyphrases."""
    return pipeline.current_keywords(spark, _refresh(spark, root, out, gold=("keywords",)))


def continuous_topic_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep silver and both gold tables with one stream; returns the current labels."""
    return pipeline.current_predictions(spark, _refresh(spark, root, out, gold=pipeline.GOLD))


def refresh_single_topic(
    spark: SparkSession, root: str, out: str | None = None, topic: str = "quarkdb", custom_model: str = "custom_quark"
) -> DataFrame:
    """Keep the three tables of one topic, every English post scored with one custom model; returns the labels."""
    return pipeline.current_predictions(spark, _refresh(spark, root, out, pipeline.GOLD, topic, custom_model))


def compact_silver_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Refresh the silver table, compact its log, and return the current posts read from the compacted log."""
    tables = _refresh(spark, root, out, gold=())
    pipeline.compact(spark, tables, gold=())
    return pipeline.current_silver(spark, tables)


def hourly_topic_counts_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep hourly counts of versions and posts per topic; returns the current counts.

    Everything landed since the last run is one micro-batch, because the
    files of a stored table need not be in landing order and the watermark
    moves between batches only.
    """
    use_utc(spark)
    out = out or scratch_dir(spark, "hourly")
    stream = _landed(spark, root, read_table(spark, root, "search_topics"), files=None)
    counts.start_hourly_counts(stream, out).awaitTermination()
    return counts.hourly_counts(spark, out)


def land_stored_posts(spark: SparkSession, root: str, landing_root: str) -> None:
    """Write the table ``landed_posts`` back out as JSON landing folders, the runs of a folder packed together."""
    landed = read_table(spark, root, "landed_posts")
    landed.withColumn("folder", folder_of(F.col("source_file"))).write.partitionBy("folder").json(f"{landing_root}/data")


def read_landing_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every post row of the landing folders once, through a checkpointed stream, with topic and landing time."""
    use_utc(spark)
    out = out or scratch_dir(spark, "landing-stream")
    land_stored_posts(spark, root, f"{out}/landing")
    stream = landing.read_landing_stream(spark, f"{out}/landing", read_table(spark, root, "search_topics"))
    writer = stream.drop("folder").writeStream.option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True)
    writer.format("parquet").start(f"{out}/rows").awaitTermination()
    return spark.read.parquet(f"{out}/rows")


def infer_landing_schema(spark: SparkSession, root: str) -> DataFrame:
    """The column types found in the posts' JSON form, where null fields are left out."""
    out = f"{scratch_dir(spark, 'landing-schema')}/posts"
    read_table(spark, root, "landed_posts").drop("source_file").write.json(out)
    return landing.infer_landing_schema(spark, out)
