"""A purge equals a build without the removed authors, survives stops, and holds when old files come again."""

import pytest
from pyspark.sql import functions as F

from postwave.operators.posts import tag_topics_by_folder
from postwave.plans import gold
from postwave.plans.authors import current_author_profiles
from postwave.plans.keyphrases import keyword_table
from postwave.plans.silver import current_posts, current_posts_from
from postwave.session import read_table
from postwave.streaming import pipeline, purge, refresh

NAMES = ("landed_posts", "landed_users", "search_topics", "model_terms")


def rows(df):
    return sorted(map(repr, df.collect()))


def all_tables(spark, tables):
    readers = (pipeline.current_silver, pipeline.current_predictions, pipeline.current_keywords, pipeline.version_history)
    return [rows(read(spark, tables)) for read in readers]


def kept_landed(spark, root):
    protected = current_author_profiles(spark, root).where("protected").select(F.col("id").alias("author_id"))
    return read_table(spark, root, "landed_posts").join(protected, "author_id", "left_anti")


@pytest.fixture
def mixed(spark, sf0001, tmp_path):
    """Tables in which some posts of protected authors also have an older version by someone else."""
    root = str(tmp_path / "in")
    for name in NAMES[1:]:
        read_table(spark, sf0001, name).write.parquet(f"{root}/{name}.parquet")
    landed = read_table(spark, sf0001, "landed_posts")
    # Made up for the test: every fifth edited post began under another author.
    other = F.when((F.size("edit_history_tweet_ids") == 1) & (F.crc32(F.col("id").cast("binary")) % 5 == 0), F.lit(None)).otherwise(F.col("author_id"))
    landed.withColumn("author_id", other).select(*landed.columns).repartition(4).write.parquet(f"{root}/landed_posts.parquet")
    return root


def test_equals_a_build_without_the_authors(spark, mixed, tmp_path, monkeypatch):
    out, clean = str(tmp_path / "out"), str(tmp_path / "clean")
    for name in NAMES[1:]:
        read_table(spark, mixed, name).write.parquet(f"{clean}/{name}.parquet")
    kept_landed(spark, mixed).select(*read_table(spark, mixed, "landed_posts").columns).write.parquet(f"{clean}/landed_posts.parquet")
    silver = current_posts(spark, clean)
    want = [rows(silver), rows(gold.current_predictions(spark, clean)), rows(keyword_table(silver)), rows(refresh.post_version_history(spark, clean))]

    refresh.continuous_topic_refresh(spark, mixed, out)
    tables = pipeline.PipelineTables(out)
    before = all_tables(spark, tables)
    assert before[0] != want[0]

    class Stopped(RuntimeError):
        pass

    def stop(*args, **options):
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(pipeline, "record_snapshot", stop)
        with pytest.raises(Stopped):
            purge.purge_protected_authors(spark, mixed, out)
    assert all_tables(spark, tables) == before

    assert rows(purge.purge_protected_authors(spark, mixed, out)) == want[0]
    assert all_tables(spark, tables) == want
    assert rows(purge.remaining_landed(spark, tables)) == rows(read_table(spark, clean, "landed_posts"))

    # Old files land again, and the tables are compacted.
    version = pipeline.latest_snapshot(spark, tables).version
    read_table(spark, mixed, "landed_posts").write.mode("append").parquet(f"{mixed}/landed_posts.parquet")
    assert rows(purge.purge_protected_authors(spark, mixed, out)) == want[0]
    assert pipeline.latest_snapshot(spark, tables).version == version
    pipeline.compact(spark, tables)
    assert all_tables(spark, tables) == want


def test_odd_rows(spark, odd):
    topics = read_table(spark, odd, "search_topics")
    assert rows(purge.purge_protected_authors(spark, odd)) == rows(current_posts_from(tag_topics_by_folder(kept_landed(spark, odd), topics)))


def test_a_purge_finds_the_current_rows_once(spark, sf0001, tmp_path, monkeypatch):
    out, calls = str(tmp_path / "out"), []
    refresh.continuous_topic_refresh(spark, sf0001, out)
    found = pipeline.current_silver_rows
    monkeypatch.setattr(pipeline, "current_silver_rows", lambda *args: calls.append(1) or found(*args))
    landed = read_table(spark, sf0001, "landed_posts")
    authors = landed.select("author_id").where("author_id is not null").limit(1)
    assert purge.purge_authors(spark, pipeline.PipelineTables(out), landed, read_table(spark, sf0001, "search_topics"),
                               authors, gold.load_models(spark, sf0001), gold.routes(spark, sf0001))
    assert len(calls) == 1
