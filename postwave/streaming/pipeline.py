"""Landing to gold, continuously: one streaming query keeps silver, predictions and keywords current.

Every micro-batch adds folders named by its batch id to the table logs:
the gold rows of the posts that are newest in the batch, then every version
of a post in the silver log.  A replayed batch rewrites exactly its own
folders (the pipeline's own output, from the same input files), which makes
a replay harmless, and because silver is written last, a stop between
writes leaves the batch's gold rows unreferenced until it is replayed.

Tables are resolved on read:

* current silver is the latest row per ``pk_id`` over the silver log (the
  newest compaction snapshot plus the batches after it), ``batch_id`` last
  in the order;
* current gold rows are the gold log rows whose ``(pk_id, batch_id)``
  equals a current silver row's, so an edit that changes the text or the
  language replaces or removes the post's gold rows;
* the version history is the whole silver log, which compaction leaves alone,
  or what the latest purge kept of it and the batches after that.

Posts of removed authors (:mod:`postwave.streaming.purge`) are dropped from every batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postwave.functions.text import normalise
from postwave.functions.times import parse_iso
from postwave.operators.changes import apply_changes_scd1
from postwave.operators.models import TermVoteModels
from postwave.operators.posts import SILVER_COLUMNS, filter_language
from postwave.plans.gold import score
from postwave.plans.history import with_intervals
from postwave.plans.keyphrases import keyword_table
from postwave.plans.silver import keyed_versions, to_silver
from postwave.session import bounded_broadcast, read_existing
from postwave.streaming.landing import read_landing_stream

GOLD = ("predictions", "keywords")

# Where landed rows name their page and place on it, these decide between landings of one moment.
PAGE_PLACE = ("page_id", "position")


def page_order(df: DataFrame) -> list[Column]:
    """The later place first, as far as ``df`` knows it."""
    return [F.col(c).desc_nulls_last() for c in PAGE_PLACE if c in df.columns]


def log_order(log: DataFrame) -> list[Column]:
    """Current-row order over the silver log; ``batch_id`` breaks ties between identical rows."""
    return [F.col("id").desc(), F.col("stamp").desc_nulls_last(), F.col("topic").asc(), *page_order(log), F.col("batch_id").desc()]


@dataclass(frozen=True)
class PipelineTables:
    """Folders of one pipeline under ``root``."""

    root: str

    @property
    def silver_log(self) -> str:
        return f"{self.root}/silver_log"

    @property
    def predictions_log(self) -> str:
        return f"{self.root}/predictions_log"

    @property
    def keywords_log(self) -> str:
        return f"{self.root}/keywords_log"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"

    @property
    def manifest(self) -> str:
        return f"{self.root}/snapshot_manifest"

    @property
    def removed_authors(self) -> str:
        return f"{self.root}/removed_authors"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def without_authors(rows: DataFrame, authors: DataFrame) -> DataFrame:
    """Rows whose ``author_id`` is not in ``authors``; rows without an author stay."""
    return rows.join(bounded_broadcast(authors.select("author_id").distinct()), "author_id", "left_anti").select(*rows.columns)


def batch_versions(batch: DataFrame) -> DataFrame:
    """Silver rows of each post version of the batch, from its latest landing, with that ``stamp``.

    A version landed both with and without a valid creation time keeps a row
    of each kind: the newest is current, and the history needs the time.
    """
    versions = keyed_versions(batch).withColumn("timed", parse_iso(F.col("created_at")).isNotNull())
    latest = [F.col("stamp").desc_nulls_last(), F.col("topic").asc(), *page_order(versions)]
    extra = ["stamp", *[c for c in PAGE_PLACE if c in versions.columns]]
    return to_silver(apply_changes_scd1(versions, ["pk_id", "vid", "timed"], latest), extra=extra)


def batch_winners(versions: DataFrame) -> DataFrame:
    """The current row of each post, as far as the batch knows."""
    latest = [F.col("id").desc(), F.col("stamp").desc_nulls_last(), F.col("topic").asc(), *page_order(versions)]
    return apply_changes_scd1(versions, ["pk_id"], latest)


def process_batch(
    batch: DataFrame,
    batch_id: int,
    tables: PipelineTables,
    models: TermVoteModels | None,
    route_table: DataFrame | None,
    custom_model: str | None = None,
    lang: str = "en",
    gold: Collection[str] = GOLD,
) -> None:
    """Apply one micro-batch: gold first, silver last, each into its own ``batch_id`` folder."""
    removed = read_existing(batch.sparkSession.read.parquet, tables.removed_authors)
    versions = batch_versions(batch if removed is None else without_authors(batch, removed)).persist()
    # Rows to score carry their normalised text once, for both models and keyphrases.
    english = filter_language(batch_winners(versions), lang).withColumn("_norm", normalise(F.col("text"))).persist()
    try:
        if "predictions" in gold:
            if custom_model is not None:
                preds = score(english, models, custom_model=custom_model, norm_col="_norm")
            else:
                preds = score(english.join(route_table, "topic", "inner"), models, norm_col="_norm")
            preds.write.mode("overwrite").parquet(f"{tables.predictions_log}/batch_id={batch_id}")
        if "keywords" in gold:
            keywords = keyword_table(english, lang, norm_col="_norm")
            keywords.write.mode("overwrite").parquet(f"{tables.keywords_log}/batch_id={batch_id}")
        versions.write.mode("overwrite").parquet(f"{tables.silver_log}/batch_id={batch_id}")
    finally:
        english.unpersist()
        versions.unpersist()


def start_pipeline(
    stream: DataFrame,
    topics: DataFrame,
    models: TermVoteModels | None,
    out: str,
    trigger: dict | None = None,
    custom_model: str | None = None,
    lang: str = "en",
    gold: Collection[str] = GOLD,
) -> StreamingQuery:
    """Keep the tables under ``out`` current from a stream of landed, topic-tagged rows.

    ``trigger`` is passed to ``DataStreamWriter.trigger``: ``{"availableNow": True}``
    (the default) processes everything landed so far and stops;
    ``{"processingTime": "1 minute"}`` keeps running.  With ``custom_model``
    every English post is scored with that one model (single-topic mode);
    otherwise each routed topic uses its own route model.  ``gold`` names the
    gold tables to keep; a folder must keep the same ones from its first run,
    since landed rows are read once.
    """
    tables = PipelineTables(out)
    route_table = None
    if custom_model is None:
        route_table = bounded_broadcast(topics.where(F.col("route").isNotNull()).select("topic", "route"))

    def each(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, tables, models, route_table, custom_model, lang, gold)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", tables.checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_pipeline(
    spark: SparkSession,
    landing_root: str,
    topics: DataFrame,
    models: TermVoteModels,
    out: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    custom_model: str | None = None,
    lang: str = "en",
) -> StreamingQuery:
    """Start the pipeline over the landing folders; see :func:`start_pipeline`."""
    stream = read_landing_stream(spark, landing_root, topics, max_files_per_trigger=max_files_per_trigger)
    return start_pipeline(stream, topics, models, out, trigger, custom_model, lang)


def create_tables(
    spark: SparkSession, tables: PipelineTables, models: TermVoteModels | None, topics: DataFrame, schema: str, gold: Collection[str] = GOLD
) -> None:
    """Start the table logs with an empty batch, so they can be read before anything has landed."""
    if read_existing(spark.read.parquet, tables.silver_log) is None:
        nothing = spark.createDataFrame([], f"{schema}, source_file STRING, topic STRING, stamp TIMESTAMP, folder STRING")
        process_batch(nothing, -1, tables, models, topics.where(F.col("route").isNotNull()).select("topic", "route"), gold=gold)


# ---- readers -------------------------------------------------------------------------

# ``purge`` and ``purge_batch_id`` name the latest purge, also in the rows of later compactions.
MANIFEST_DDL = "version INT, max_batch_id BIGINT, folder STRING, purge STRING, purge_batch_id BIGINT"


def latest_snapshot(spark: SparkSession, tables: PipelineTables) -> Row | None:
    """The newest row of the manifest."""
    manifest = read_existing(spark.read.schema(MANIFEST_DDL).parquet, tables.manifest)
    return None if manifest is None else manifest.orderBy(F.col("version").desc()).first()


def record_snapshot(spark: SparkSession, tables: PipelineTables, max_batch_id: int, folder: str, purge: bool = False) -> int:
    """Make a snapshot visible to readers; returns its version."""
    last = latest_snapshot(spark, tables)
    version = 1 if last is None else last.version + 1
    purged = (folder, max_batch_id) if purge else (None, None) if last is None else (last.purge, last.purge_batch_id)
    spark.createDataFrame([(version, max_batch_id, folder, *purged)], MANIFEST_DDL).coalesce(1).write.mode("append").parquet(tables.manifest)
    return version


def table_log(spark: SparkSession, tables: PipelineTables, path: str, name: str) -> DataFrame:
    """The rows of one table log that current reads must consider: the newest snapshot and later batches."""
    log = spark.read.parquet(path)
    snap = latest_snapshot(spark, tables)
    if snap is None:
        return log
    return spark.read.parquet(f"{snap.folder}/{name}").unionByName(log.where(F.col("batch_id") > snap.max_batch_id))


def version_log(spark: SparkSession, tables: PipelineTables) -> DataFrame:
    """Every silver row ever applied, but for those removed by a purge."""
    log = spark.read.parquet(tables.silver_log)
    snap = latest_snapshot(spark, tables)
    if snap is None or snap.purge is None:
        return log
    return spark.read.parquet(f"{snap.purge}/versions").unionByName(log.where(F.col("batch_id") > snap.purge_batch_id))


def current_silver_rows(spark: SparkSession, tables: PipelineTables) -> DataFrame:
    """Latest silver row per ``pk_id``, with ``stamp`` and ``batch_id``."""
    log = table_log(spark, tables, tables.silver_log, "silver")
    return apply_changes_scd1(log, ["pk_id"], log_order(log))


def current_silver(spark: SparkSession, tables: PipelineTables) -> DataFrame:
    return current_silver_rows(spark, tables).select(*SILVER_COLUMNS)


def version_history(spark: SparkSession, tables: PipelineTables) -> DataFrame:
    """Every version of each post with its validity interval, from all silver rows."""
    log = version_log(spark, tables).where(F.col("created_at").isNotNull())
    latest = [F.col("stamp").desc_nulls_last(), F.col("topic").asc(), *page_order(log), F.col("batch_id").desc()]
    versions = apply_changes_scd1(log, ["pk_id", "id"], latest)
    return with_intervals(versions.withColumnsRenamed({"id": "vid", "created_at": "created_ts"})).select(
        "pk_id", F.col("vid").alias("id"), "topic", "text", "lang", "like_count", "valid_from", "valid_to", "is_current"
    )


def current_gold(spark: SparkSession, tables: PipelineTables, name: str, silver: DataFrame | None = None) -> DataFrame:
    """The rows of one gold log that belong to current posts; ``silver`` may hold the current silver rows, if already found."""
    path = {"predictions": tables.predictions_log, "keywords": tables.keywords_log}[name]
    keys = (current_silver_rows(spark, tables) if silver is None else silver).select("pk_id", "batch_id")
    return table_log(spark, tables, path, name).join(keys, ["pk_id", "batch_id"], "left_semi")


def current_predictions(spark: SparkSession, tables: PipelineTables) -> DataFrame:
    return current_gold(spark, tables, "predictions").select(*SILVER_COLUMNS, "class_general_label", "class_custom")


def current_keywords(spark: SparkSession, tables: PipelineTables) -> DataFrame:
    return current_gold(spark, tables, "keywords").select("topic", "id", "pk_id", "text", "entity", "score")


def compact(spark: SparkSession, tables: PipelineTables, gold: Collection[str] = GOLD) -> int:
    """Write the current silver and gold rows as a new snapshot, then record it in the manifest.

    Readers switch to the snapshot only once its manifest row exists, so a
    compaction stopped at any point leaves the previous state readable, and
    batches after it keep applying on top.  Run it while the pipeline is
    stopped or between its batches.  Returns the new version.
    """
    max_batch = spark.read.parquet(tables.silver_log).agg(F.max("batch_id")).first()[0]
    if max_batch is None:
        snap = latest_snapshot(spark, tables)
        return 0 if snap is None else snap.version
    # Each compaction writes a new folder; only the manifest row makes it visible.
    folder = f"{tables.snapshots}/{uuid.uuid4().hex[:12]}"
    current_silver_rows(spark, tables).write.parquet(f"{folder}/silver")
    for name in gold:
        current_gold(spark, tables, name, spark.read.parquet(f"{folder}/silver")).write.parquet(f"{folder}/{name}")
    return record_snapshot(spark, tables, int(max_batch), folder)
