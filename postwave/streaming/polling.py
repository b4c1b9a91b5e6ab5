"""From stored search responses to gold in one job that can stop anywhere and be run again.

Each call takes the poll runs that began since the last one and goes through
three steps: land their posts, users and places; bring silver, predictions and
keywords up to date from the landing folders; then publish the folders' new
cursors and status.  The progress table has a row once the landing is whole
and another once the step is done.  A call that finds a whole landing carries
on from there; one that stopped while landing is landed again, which replaces
its own files, as no table has read them yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.plans.gold import load_models
from postwave.plans.pages import distinct_pages, new_cursors, poll_runs, run_status, with_runs
from postwave.session import bounded_broadcast, read_existing, read_table, scratch_dir, use_utc
from postwave.sources.landing import write_landing
from postwave.sources.pages import parse_pages, unpack_includes
from postwave.streaming import pipeline
from postwave.streaming.landing import LANDED_POST_DDL, read_landing_stream

# Landed posts name their page and place on it, which decide between repeats within a run.
POLLED_POST_DDL = f"{LANDED_POST_DDL}, page_id BIGINT, position INT"


def _last_step(spark: SparkSession, out: str) -> tuple[int, bool]:
    """Number of the latest step with a whole landing, and whether it is done; step 0 is the start."""
    progress = read_existing(spark.read.parquet, f"{out}/progress")
    row = None if progress is None else progress.orderBy(F.desc("step"), F.desc("done")).first()
    return (0, True) if row is None else (row.step, row.done)


def _record(spark: SparkSession, out: str, step: int, done: bool) -> None:
    spark.createDataFrame([(step, done)], "step INT, done BOOLEAN").coalesce(1).write.mode("append").parquet(f"{out}/progress")


def folder_states(spark: SparkSession, root: str, out: str, step: int | None = None) -> DataFrame:
    """``folder, max_id, last_run, status`` as of the last finished step; at first the stored cursors."""
    if step is None:
        last, done = _last_step(spark, out)
        step = last if done else last - 1
    if step > 0:
        return spark.read.parquet(f"{out}/steps/{step}")
    return read_table(spark, root, "poll_cursors").select("folder", "max_id", F.lit(None).cast("timestamp").alias("last_run"), F.lit(None).cast("string").alias("status"))


def land_new_runs(spark: SparkSession, pages: DataFrame, states: DataFrame, out: str, step: int) -> bool:
    """Land the poll runs that began after each folder's last one, and write the states after them; false when there are none."""
    last = bounded_broadcast(states.select("folder", "last_run"))
    runs_pages = with_runs(distinct_pages(pages)).join(last, "folder", "left").where("last_run is null or run_start > last_run").drop("last_run")
    runs_pages = kept = runs = parse_pages(runs_pages).persist()
    try:
        if runs_pages.isEmpty():
            return False
        kept, runs = poll_runs(pages, states, runs_pages)
        # Both are read several times below.
        kept, runs = kept.persist(), runs.persist()
        write_landing(kept, f"{out}/landing", "data", step)
        # A run's users and places land whole, also from its pages without a kept post.
        parsed = runs_pages.join(kept.select("folder", "run_start").distinct(), ["folder", "run_start"], "left_semi")
        for kind in ("users", "places"):
            write_landing(unpack_includes(parsed, kind, ["folder", "stamp"]).drop("position"), f"{out}/landing", kind, step)
        polled = runs.groupBy("folder").agg(F.max("run_start").alias("new_run")).join(run_status(runs).withColumnRenamed("status", "new_status"), "folder")
        after = states.drop("max_id").join(polled, "folder", "full").join(new_cursors(runs, states), "folder", "left")
        after.select("folder", "max_id", F.coalesce("new_run", "last_run").alias("last_run"), F.coalesce("new_status", "status").alias("status")) \
            .write.mode("overwrite").parquet(f"{out}/steps/{step}")
        return True
    finally:
        for held in (runs_pages, kept, runs):
            held.unpersist()


def refresh_tables(spark: SparkSession, root: str, out: str) -> pipeline.PipelineTables:
    """Apply what has landed since the last refresh to silver, predictions and keywords."""
    tables, topics, models = pipeline.PipelineTables(f"{out}/tables"), read_table(spark, root, "search_topics"), load_models(spark, root)
    pipeline.create_tables(spark, tables, models, topics, POLLED_POST_DDL)
    if read_existing(spark.read.text, f"{out}/landing/data") is not None:
        stream = read_landing_stream(spark, f"{out}/landing", topics, schema=POLLED_POST_DDL)
        pipeline.start_pipeline(stream, topics, models, tables.root).awaitTermination()
    return tables


def poll_to_gold(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the new poll runs of ``search_pages``, refresh all tables under ``out``, then advance the cursors; returns the labels.

    A page that is not valid JSON is set aside.  Pages may arrive in portions,
    as long as the pages of one run come together.  A further call over the
    same pages changes nothing.
    """
    use_utc(spark)
    out = out or scratch_dir(spark, "polling")
    step, done = _last_step(spark, out)
    if not done:
        refresh_tables(spark, root, out)
        _record(spark, out, step, done=True)
    if land_new_runs(spark, read_table(spark, root, "search_pages"), folder_states(spark, root, out, step), out, step + 1):
        _record(spark, out, step + 1, done=False)
        tables = refresh_tables(spark, root, out)
        _record(spark, out, step + 1, done=True)
    else:
        tables = refresh_tables(spark, root, out)
    return pipeline.current_predictions(spark, tables)
