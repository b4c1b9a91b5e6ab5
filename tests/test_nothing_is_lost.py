"""Rows that odd names, late arrival or missing settings could lose. All posts are made up for the tests."""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from postwave.functions.ids import parse_id
from postwave.functions.times import parse_iso
from postwave.operators.models import predict_in_batches
from postwave.session import read_existing
from postwave.streaming.counts import hourly_counts, run_hourly_counts
from postwave.streaming.landing import read_landing_stream


def land(root, folder, stamp, *posts):
    path = root / "data" / folder
    path.mkdir(parents=True, exist_ok=True)
    (path / f"{stamp}.json").write_text("".join(json.dumps(p) + "\n" for p in posts))


def post(number, created):
    return {"id": str(number), "edit_history_tweet_ids": [str(number)], "created_at": created, "text": "x"}


def test_a_newline_makes_no_valid_id_or_time(spark):
    rows = spark.createDataFrame([("123\n", "2026-11-03T14:22:05Z\n"), ("123", "2026-11-03T14:22:05Z")], "id string, at string")
    assert [r[0] for r in rows.select(parse_id(F.col("id"))).collect()] == [None, 123]
    assert [r[0] is None for r in rows.select(parse_iso(F.col("at"))).collect()] == [True, False]


def test_folders_with_plus_and_space_are_read(spark, tmp_path):
    for folder in ("c++", "a b", "100%"):
        land(tmp_path, folder, "20261101_000000", post(1, "2026-11-01T00:00:00Z"))
    topics = spark.createDataFrame([("c++", "cpp"), ("a b", "ab"), ("100%", "all")], "folder string, topic string")
    query = read_landing_stream(spark, str(tmp_path), topics).writeStream.format("memory").queryName("plus").trigger(availableNow=True).start()
    query.awaitTermination()
    assert {r.topic for r in spark.table("plus").collect()} == {"cpp", "ab", "all"}


def test_posts_almost_96_hours_late_are_counted(spark, tmp_path):
    topics = spark.createDataFrame([("f", "f")], "folder string, topic string")
    out = str(tmp_path / "out")
    days = [("20261105_110000", post(1, "2026-11-05T10:12:00Z")), ("20261105_120000", post(2, "2026-11-05T10:13:00Z")),
            ("20261105_130000", post(3, "2026-11-01T10:30:00Z"))]
    for stamp, row in days:
        land(tmp_path, "f", stamp, row)
        run_hourly_counts(spark, str(tmp_path), topics, out).awaitTermination()
    assert {(str(r.window_start), r.posts) for r in hourly_counts(spark, out).collect()} == {("2026-11-05 10:00:00", 2), ("2026-11-01 10:00:00", 1)}


def test_unknown_models_use_the_default(spark):
    rows = spark.createDataFrame([("a", "known"), ("b", "new")], "prompt string, model string")
    found = predict_in_batches(rows, {"known": lambda p: ["k"] * len(p)}, "prompt", "model", "label", default=lambda p: ["other"] * len(p))
    assert {r.model: r.label for r in found.collect()} == {"known": "k", "new": "other"}


def test_only_a_missing_table_counts_as_missing(spark, tmp_path):
    assert read_existing(spark.read.parquet, str(tmp_path / "none")) is None
    with pytest.raises(AnalysisException):
        read_existing(lambda path: spark.range(1).select("absent"), "x")
