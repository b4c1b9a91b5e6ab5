"""Remove authors from the landed posts and from every table built from them.

The table logs only ever grow, so a purge writes what remains as a new
snapshot and then one manifest row, which switches all tables at once.  A
purge stopped before that leaves every table as it was, and the next one
starts afresh.  The authors are recorded first: from then on the pipeline drops
their posts from each batch, whether the files are new or replayed.

Nothing is deleted from storage.  Once a purge is done, the landed table may be
replaced by :func:`remaining_landed`, and log folders and snapshots older than
the purge can go.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.operators.models import TermVoteModels
from postwave.plans.authors import current_profiles_from, landed_profiles
from postwave.plans.gold import load_models, routes
from postwave.plans.silver import keyed_versions
from postwave.session import read_existing, read_table, scratch_dir
from postwave.streaming import pipeline, refresh
from postwave.streaming.landing import tag_landed


def _not_purged(spark: SparkSession, tables: pipeline.PipelineTables, authors: DataFrame) -> DataFrame:
    """Those of ``authors`` that no finished purge has removed."""
    removed = read_existing(spark.read.parquet, tables.removed_authors)
    finished = read_existing(spark.read.schema(pipeline.MANIFEST_DDL).parquet, tables.manifest)
    if removed is None or finished is None:
        return authors
    return authors.join(removed.join(finished.select(F.col("purge")), "purge", "left_semi"), "author_id", "left_anti")


def purge_authors(
    spark: SparkSession,
    tables: pipeline.PipelineTables,
    landed: DataFrame,
    topics: DataFrame,
    authors: DataFrame,
    models: TermVoteModels | None,
    route_table: DataFrame | None,
    gold: Collection[str] = pipeline.GOLD,
) -> bool:
    """Remove all posts of ``authors`` (column ``author_id``); returns whether there was anything to do.

    ``landed`` holds every row the tables were built from.  Where a post also
    has versions by others, those are applied anew, so that the newest of them
    becomes current and gets its labels and keyphrases.  Authors stay removed.
    Run it while the pipeline is stopped or between its batches.
    """
    folder = f"{tables.snapshots}/{uuid.uuid4().hex[:12]}"
    new = _not_purged(spark, tables, authors.select("author_id").where("author_id is not null").distinct())
    new.write.parquet(f"{folder}/authors")
    new = spark.read.parquet(f"{folder}/authors")
    if new.isEmpty():
        return False
    new.withColumn("purge", F.lit(folder)).write.mode("append").parquet(tables.removed_authors)

    removed = spark.read.parquet(tables.removed_authors)
    pipeline.without_authors(landed, removed).write.parquet(f"{folder}/landed_posts")
    # The posts touched: all of their rows leave the logs, and what others wrote returns as one batch.
    versions = pipeline.version_log(spark, tables)
    gone = versions.join(new, "author_id", "left_semi").select("pk_id")
    tagged = keyed_versions(tag_landed(landed, topics))
    gone = gone.union(tagged.join(new, "author_id", "left_semi").select("pk_id")).distinct()
    gone.write.parquet(f"{folder}/touched")
    gone = spark.read.parquet(f"{folder}/touched")

    last = versions.agg(F.max("batch_id")).first()[0]
    batch_id = -1 if last is None else int(last)
    rest = pipeline.PipelineTables(f"{folder}/rest")
    others = keyed_versions(tag_landed(spark.read.parquet(f"{folder}/landed_posts"), topics)).join(gone, "pk_id", "left_semi")
    pipeline.process_batch(others.drop("pk_id", "vid"), batch_id, rest, models, route_table, gold=gold)

    def write(name: str, kept: DataFrame, added: str) -> None:
        kept.join(gone, "pk_id", "left_anti").unionByName(spark.read.parquet(added), allowMissingColumns=True).write.parquet(f"{folder}/{name}")

    write("versions", versions, rest.silver_log)
    write("silver", pipeline.current_silver_rows(spark, tables), rest.silver_log)
    # Of the posts that no purged author touched, these are the current rows.
    current = spark.read.parquet(f"{folder}/silver")
    for name in gold:
        write(name, pipeline.current_gold(spark, tables, name, current), {"predictions": rest.predictions_log, "keywords": rest.keywords_log}[name])
    pipeline.record_snapshot(spark, tables, batch_id, folder, purge=True)
    return True


def remaining_landed(spark: SparkSession, tables: pipeline.PipelineTables) -> DataFrame:
    """The landed posts as the latest purge left them."""
    return spark.read.parquet(f"{pipeline.latest_snapshot(spark, tables).purge}/landed_posts")


def purge_protected_authors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Refresh the tables under ``out``, remove authors whose current profile is protected, and return the current posts."""
    out = out or scratch_dir(spark, "tables")
    refresh.continuous_topic_refresh(spark, root, out)
    tables = pipeline.PipelineTables(out)
    protected = current_profiles_from(landed_profiles(spark, root)).where("protected").select(F.col("id").alias("author_id"))
    purge_authors(spark, tables, read_table(spark, root, "landed_posts"), read_table(spark, root, "search_topics"),
                  protected, load_models(spark, root), routes(spark, root))
    return pipeline.current_silver(spark, tables)
