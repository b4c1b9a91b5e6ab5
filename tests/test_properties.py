"""Property tests: results do not depend on order, batching or call sizes."""

import struct

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postwave.functions.text import normalise
from postwave.operators.changes import apply_changes_scd1
from postwave.operators.keywords import format_keyword_string, parse_keyword_fragment, split_keyword_string
from postwave.operators.models import TermVoteModels, call_in_batches, vote_by_join

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@given(st.lists(st.text(max_size=5), max_size=5000), st.integers(min_value=1, max_value=3000))
@settings(max_examples=40, deadline=None)
def test_batched_calls_keep_order(prompts, max_batch):
    calls = []

    def fn(ps):
        calls.append(len(ps))
        return [f" <{p}>" for p in ps]

    assert call_in_batches(fn, prompts, max_batch) == [f"<{p}>" for p in prompts]
    assert all(0 < c <= max_batch for c in calls)


# Versions made up for the test: (pk_id, version id, landing stamp), in any order and batch split.
versions = st.lists(st.tuples(st.integers(1, 4), st.integers(1, 50), st.integers(0, 5)), min_size=1, max_size=30)


@SLOW
@given(versions, st.randoms(use_true_random=False), st.integers(1, 4))
def test_latest_version_ignores_order_and_batches(spark, rows, rnd, parts):
    order = [F.col("vid").desc(), F.col("stamp").desc(), F.col("batch").desc()]
    expect = {}
    for pk, vid, stamp in rows:
        if pk not in expect or (vid, stamp) > expect[pk]:
            expect[pk] = (vid, stamp)
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    batches = [shuffled[i::parts] for i in range(parts)]
    per_batch = []
    for b, chunk in enumerate(batches):
        if not chunk:
            continue
        df = spark.createDataFrame([(pk, v, s, b) for pk, v, s in chunk], "pk_id INT, vid INT, stamp INT, batch INT")
        per_batch.append(apply_changes_scd1(df, ["pk_id"], order))
    log = per_batch[0]
    for d in per_batch[1:]:
        log = log.unionByName(d)
    got = {r.pk_id: (r.vid, r.stamp) for r in apply_changes_scd1(log, ["pk_id"], order).collect()}
    assert got == expect


phrase = st.lists(st.text(alphabet="abcxyz0189_é", min_size=1, max_size=6), min_size=1, max_size=2).map(" ".join)


@SLOW
@given(st.lists(st.tuples(phrase, st.integers(1, 10_000)), min_size=1, max_size=5, unique_by=lambda t: t[0]))
def test_keyword_string_round_trip(spark, pairs):
    kws = [(i + 1, p, s / 10_000.0) for i, (p, s) in enumerate(pairs)]
    df = spark.createDataFrame([(1, [(r, p, float(s), str(s)) for r, p, s in kws])],
                               "pk_id INT, k ARRAY<STRUCT<rank: INT, entity: STRING, score: FLOAT, score_text: STRING>>")
    text = df.select("pk_id", format_keyword_string(F.col("k")).alias("s"))
    frags = split_keyword_string(text, "s").select("position", parse_keyword_fragment(F.col("fragment")).alias("kw"))
    got = sorted((r.position, r.kw.entity, round(r.kw.score, 4)) for r in frags.collect())
    assert got == [(r - 1, p, round(as_float32(s), 4)) for r, p, s in kws]


def as_float32(x):
    return struct.unpack("f", struct.pack("f", x))[0]


def test_join_vote_agrees_with_inline_vote(spark, sf001):
    terms = spark.read.parquet(f"{sf001}/model_terms.parquet")
    models = TermVoteModels.from_table(terms)
    base = spark.read.parquet(f"{sf001}/landed_posts.parquet").select("id", "text").distinct().select(
        F.col("id").alias("pk_id"), normalise(F.col("text")).alias("norm"), F.lit("general").alias("m")
    )
    inline = {r.pk_id: r.l for r in base.select("pk_id", models.vote_by_column("norm", "m").alias("l")).collect()}
    joined = {r.pk_id: r.l for r in vote_by_join(base, "norm", "m", terms, "l").collect()}
    assert inline == joined
