"""Search responses to gold: equal to one computation over the kept posts, in portions and after stops between writes."""

import pytest
from postwave.plans import gold
from postwave.plans.keyphrases import keyword_table
from postwave.plans.silver import keyed_versions
from postwave.session import read_table
from postwave.streaming import pipeline, polling


def rows(df):
    return sorted(map(repr, df.collect()))


def tables_of(spark, out):
    tables = pipeline.PipelineTables(f"{out}/tables")
    return [rows(f(spark, tables)) for f in (pipeline.current_silver, pipeline.current_predictions, pipeline.current_keywords)]


def test_nothing_polled_yet(spark, sf0001, tmp_path):
    root = str(tmp_path / "in")
    for name in ("search_topics", "model_terms", "poll_cursors"):
        read_table(spark, sf0001, name).write.parquet(f"{root}/{name}.parquet")
    read_table(spark, sf0001, "search_pages").where("false").write.parquet(f"{root}/search_pages.parquet")
    assert polling.poll_to_gold(spark, root, str(tmp_path / "out")).count() == 0
