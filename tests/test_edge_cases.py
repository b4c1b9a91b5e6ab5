"""Edge cases of keyed change application, parsing and features, on small hand-built rows.

All rows here are made up for the tests.
"""

import datetime

from pyspark.sql import functions as F

from postwave.operators.posts import tag_topics_by_folder
from postwave.plans.history import time_feature_rows, version_log, with_intervals
from postwave.plans.silver import current_posts_from, quarantine
from postwave.streaming.landing import LANDED_POST_DDL

SCHEMA = LANDED_POST_DDL + ", source_file STRING"
TOPICS = [("alpha", "#alpha", "alpha", "en", None, True), ("beta", "beta", "beta", "en", "custom_b", True)]


def row(id_, history, stamp, folder="#alpha", text="t", lang="en", created="2026-11-03T14:22:05.123Z", likes=1):
    metrics = {"impression_count": 1, "like_count": likes, "quote_count": 0, "reply_count": 0, "retweet_count": 0}
    return (id_, text, lang, created, "a1", "c1", None, False, "everyone", history, metrics, None,
            f"landing/{folder}/data/{stamp}.json")


def current(spark, rows, keys=("pk_id",)):
    landed = spark.createDataFrame(rows, SCHEMA)
    topics = spark.createDataFrame(TOPICS, "topic STRING, folder STRING, rule STRING, lang STRING, route STRING, active BOOLEAN")
    return current_posts_from(tag_topics_by_folder(landed, topics), keys=keys)


def test_latest_version_wins_in_any_order(spark):
    rows = [row("3", ["1", "2", "3"], "20261101_000003"), row("1", ["1"], "20261101_000001"), row("2", ["1", "2"], "20261101_000002")]
    for perm in (rows, rows[::-1], [rows[1], rows[0], rows[2]]):
        got = current(spark, perm).collect()
        assert [(r.pk_id, r.id) for r in got] == [(1, 3)]


def test_ids_compare_as_numbers(spark):
    got = current(spark, [row("100", ["99", "100"], "20261101_000001"), row("99", ["99"], "20261101_000002")]).collect()
    assert [(r.pk_id, r.id) for r in got] == [(99, 100)]


def test_empty_or_null_history_and_bad_ids(spark):
    rows = [row("5", [], "20261101_000001"), row("6", None, "20261101_000001"), row("2.1E18", None, "20261101_000001"),
            row("7x", ["7"], "20261101_000001"), row("8", ["x", "8"], "20261101_000001")]
    got = sorted((r.pk_id, r.id) for r in current(spark, rows).collect())
    assert got == [(5, 5), (6, 6), (8, 8)]
    reasons = {r.id: r.reason for r in quarantine(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert reasons == {"2.1E18": "bad_id", "7x": "bad_id"}


def test_one_id_under_two_topics(spark):
    rows = [row("9", ["9"], "20261101_000001", folder="#alpha"), row("9", ["9"], "20261101_000001", folder="beta")]
    assert [r.topic for r in current(spark, rows).collect()] == ["alpha"]
    assert sorted(r.topic for r in current(spark, rows, keys=("topic", "pk_id")).collect()) == ["alpha", "beta"]


def test_later_landing_of_same_version_wins(spark):
    rows = [row("4", ["4"], "20261101_000001", likes=1), row("4", ["4"], "20261102_000001", likes=9)]
    assert [r.like_count for r in current(spark, rows).collect()] == [9]


def test_created_at_forms(spark):
    rows = [row("1", None, "20261101_000001", created="Tue Nov 03 14:22:05 +0000 2026"),
            row("2", None, "20261101_000001", created=None),
            row("3", None, "20261101_000001", created="2026-11-03T14:22:05Z")]
    got = {r.id: r.created_at for r in current(spark, rows).collect()}
    assert got == {1: None, 2: None, 3: datetime.datetime(2026, 11, 3, 14, 22, 5)}


def test_late_version_splits_interval(spark):
    rows = [row("1", ["1"], "20261101_000001", created="2026-11-03T10:00:00.000Z"),
            row("3", ["1", "3"], "20261101_000002", created="2026-11-03T12:00:00.000Z"),
            row("2", ["1", "2"], "20261105_000000", created="2026-11-03T11:00:00.000Z")]
    landed = spark.createDataFrame(rows, SCHEMA)
    topics = spark.createDataFrame(TOPICS, "topic STRING, folder STRING, rule STRING, lang STRING, route STRING, active BOOLEAN")
    hist = with_intervals(version_log(tag_topics_by_folder(landed, topics))).orderBy("vid").collect()
    hours = [(r.valid_from.hour, r.valid_to.hour if r.valid_to else None) for r in hist]
    assert hours == [(10, 11), (11, 12), (12, None)]


def test_weekday_and_weekend(spark):
    days = ["2026-11-07T10:00:00.000Z", "2026-11-08T10:00:00.000Z", "2026-11-09T10:00:00.000Z"]
    rows = [row(str(i + 1), None, "20261101_000001", created=d) for i, d in enumerate(days)]
    landed = spark.createDataFrame(rows, SCHEMA)
    topics = spark.createDataFrame(TOPICS, "topic STRING, folder STRING, rule STRING, lang STRING, route STRING, active BOOLEAN")
    got = sorted((r.id, r.day_of_week, r.is_weekend) for r in time_feature_rows(version_log(tag_topics_by_folder(landed, topics))).collect())
    assert got == [(1, 7, 1), (2, 1, 1), (3, 2, 0)]
    from postwave.functions.times import is_weekend

    assert spark.range(1).select(is_weekend(F.lit(None).cast("timestamp")).alias("w")).first().w == 0


def test_time_feature_table_refresh_matches_full_build(spark, sf0001, tmp_path):
    from postwave.functions.paths import stamp_text
    from postwave.plans.history import build_time_feature_table, refresh_time_feature_table
    from postwave.plans.silver import tagged_landed

    tagged = tagged_landed(spark, sf0001)
    stamps = sorted(r.s for r in tagged.select(stamp_text(F.col("source_file")).alias("s")).distinct().collect())
    cut = stamps[len(stamps) // 2]
    full = build_time_feature_table(spark, sf0001, str(tmp_path / "full"))
    expect = sorted(map(repr, full.collect()))
    out = str(tmp_path / "inc")

    early_root = tmp_path / "early"
    early_root.mkdir()
    landed = spark.read.parquet(f"{sf0001}/landed_posts.parquet")
    landed.where(stamp_text(F.col("source_file")) < cut).write.parquet(str(early_root / "landed_posts.parquet"))
    spark.read.parquet(f"{sf0001}/search_topics.parquet").write.parquet(str(early_root / "search_topics.parquet"))
    build_time_feature_table(spark, str(early_root), out)
    late = tagged.where(stamp_text(F.col("source_file")) >= cut)
    got = refresh_time_feature_table(spark, out, late)
    assert sorted(map(repr, got.collect())) == expect
