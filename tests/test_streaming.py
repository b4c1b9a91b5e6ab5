"""Tables kept from a stream equal those computed at once, across restarts, crashes, replays and compaction."""

import os

import pytest
from pyspark.sql import functions as F

from postwave.functions.paths import stamp_text
from postwave.functions.times import parse_iso
from postwave.plans import gold, history, keyphrases, silver
from postwave.session import read_table
from postwave.streaming import pipeline, refresh


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture
def portions(spark, sf0001, tmp_path):
    """A folder of tables to which the landed posts are added in two portions, by landing time."""
    root = str(tmp_path / "tables")
    for name in ("search_topics", "model_terms"):
        read_table(spark, sf0001, name).write.parquet(f"{root}/{name}.parquet")
    landed = read_table(spark, sf0001, "landed_posts")
    stamps = sorted(r.s for r in landed.select(stamp_text(F.col("source_file")).alias("s")).distinct().collect())
    early = stamp_text(F.col("source_file")) < stamps[len(stamps) // 2]

    def add(part):
        landed.where(early if part == 0 else ~early).repartition(3).write.mode("append").parquet(f"{root}/landed_posts.parquet")

    return root, add


def test_tables_follow_new_files_across_a_crash_and_compaction(spark, portions, tmp_path, monkeypatch):
    root, add = portions
    out = str(tmp_path / "out")
    tables = pipeline.PipelineTables(out)
    add(0)
    monkeypatch.setattr(refresh, "FILES_PER_TRIGGER", 1)

    # The job stops in its second batch, when the predictions are written and the other tables are not.
    calls = []

    def stops(*args, **options):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped between table writes")
        return keyphrases.keyword_table(*args, **options)

    with monkeypatch.context() as patched:
        patched.setattr(pipeline, "keyword_table", stops)
        with pytest.raises(Exception, match="stopped between"):
            refresh.continuous_topic_refresh(spark, root, out)
    assert rows(refresh.continuous_topic_refresh(spark, root, out)) == rows(gold.current_predictions(spark, root))

    before = [rows(f(spark, tables)) for f in (pipeline.current_silver, pipeline.current_predictions, pipeline.current_keywords)]
    pipeline.compact(spark, tables)
    pipeline.current_silver_rows(spark, tables).limit(1).write.parquet(f"{tables.snapshots}/v99-interrupted/silver")
    assert before == [rows(f(spark, tables)) for f in (pipeline.current_silver, pipeline.current_predictions, pipeline.current_keywords)]

    add(1)
    batches = set(os.listdir(tables.silver_log))
    predictions = refresh.continuous_topic_refresh(spark, root, out)
    assert len({b for b in set(os.listdir(tables.silver_log)) - batches if b.startswith("batch_id=")}) == 3  # the three new files
    assert rows(predictions) == rows(gold.current_predictions(spark, root))
    assert rows(pipeline.current_silver(spark, tables)) == rows(silver.current_posts(spark, root))
    assert rows(pipeline.current_keywords(spark, tables)) == rows(keyphrases.current_keywords(spark, root))
    assert rows(pipeline.version_history(spark, tables)) == rows(history.version_history(spark, root))


def test_replaying_a_batch_changes_nothing(spark, sf0001, tmp_path):
    models, tables = gold.load_models(spark, sf0001), pipeline.PipelineTables(str(tmp_path))
    batch = silver.tagged_landed(spark, sf0001)
    for batch_id in (0, 0, 1):
        pipeline.process_batch(batch, batch_id, tables, models, gold.routes(spark, sf0001))
        assert rows(pipeline.current_predictions(spark, tables)) == rows(gold.current_predictions(spark, sf0001))


@pytest.mark.parametrize("job, whole", [
    (refresh.refresh_current_posts, silver.current_posts),
    (refresh.compact_silver_log, silver.current_posts),
    (refresh.refresh_prediction_table, gold.current_predictions),
    (refresh.refresh_keyword_table, keyphrases.current_keywords),
    (refresh.refresh_single_topic, gold.single_topic_predictions),
    (refresh.post_version_history, history.version_history),
])
def test_refreshed_tables_equal_whole_tables(spark, odd, job, whole):
    assert rows(job(spark, odd)) == rows(whole(spark, odd))


def test_unknown_topic_is_an_error(spark, sf0001):
    with pytest.raises(ValueError, match="unknown topic"):
        refresh.refresh_single_topic(spark, sf0001, topic="none")


def test_landing_stream_reads_every_row_once(spark, sf0001):
    got = refresh.read_landing_stream(spark, sf0001)
    assert rows(got.drop("stamp")) == rows(silver.tagged_landed(spark, sf0001).select(got.drop("stamp").columns))
    assert got.where("stamp is null").isEmpty()


def test_hourly_counts_equal_counts_over_the_table(spark, sf0001):
    versions = silver.keyed_versions(silver.tagged_landed(spark, sf0001)).withColumn("t", parse_iso(F.col("created_at")))
    expected = versions.where("t is not null").groupBy("topic", F.date_trunc("hour", "t").alias("window_start")).agg(
        F.countDistinct("vid").alias("versions"), F.countDistinct("pk_id").alias("posts"))
    assert rows(refresh.hourly_topic_counts_stream(spark, sf0001)) == rows(expected)


def test_inferred_schema(spark, sf0001):
    types = {r.field: r.data_type for r in refresh.infer_landing_schema(spark, sf0001).collect()}
    assert types["possibly_sensitive"] == "BOOLEAN"
    assert types["edit_history_tweet_ids"] == "ARRAY<STRING>"
    assert types["referenced_tweets"] == "ARRAY<STRUCT<id: STRING, type: STRING>>"
    assert types["created_at"] == "STRING" and "source_file" not in types
