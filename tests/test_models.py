"""Term-vote classifiers: DataFrame, SQL and Python paths agree; batch-limited calls behave."""

import pytest
from pyspark.sql import functions as F

from postwave.operators.models import TermVoteModels, call_in_batches, predict_in_batches
from postwave.plans import gold
from tests import brute


def test_general_and_custom_labels_match_brute_force(spark, sf001):
    con, posts = brute.current_posts(sf001)
    lex = brute.lexicons(con)
    expect = {r.pk_id: brute.vote(lex, "general", r.text) for r in posts.itertuples()}
    got = {r.pk_id: r.class_general_label for r in gold.classify_general(spark, sf001).collect()}
    assert got == expect
    routes = dict(con.execute("SELECT topic, route FROM search_topics WHERE route IS NOT NULL").fetchall())
    expect_c = {
        r.pk_id: brute.vote(lex, routes[r.topic], None if r.text is None else r.text + " ->")
        for r in posts.itertuples() if r.topic in routes
    }
    got_c = {r.pk_id: r.class_custom for r in gold.classify_custom(spark, sf001).collect()}
    assert got_c == expect_c


def test_prediction_table_and_sql_and_batched_agree(spark, sf001):
    pred = {r.pk_id: (r.topic, r.class_general_label, r.class_custom) for r in gold.current_predictions(spark, sf001).collect()}
    via_sql = {r.pk_id: (r.topic, r.class_general_label, r.class_custom) for r in gold.score_posts_via_sql(spark, sf001).collect()}
    assert pred == via_sql and len(pred) > 0
    batched = {r.pk_id: r.class_custom for r in gold.batched_custom_classification(spark, sf001).collect()}
    custom = {r.pk_id: r.class_custom for r in gold.classify_custom(spark, sf001).collect()}
    assert batched == custom


def test_prediction_rows_are_routed_english_current_posts(spark, sf001):
    con, posts = brute.current_posts(sf001, "WHERE lang = 'en' AND topic IN (SELECT topic FROM search_topics WHERE route IS NOT NULL)")
    got = gold.current_predictions(spark, sf001)
    assert sorted(r.pk_id for r in got.select("pk_id").collect()) == sorted(posts.pk_id.tolist())
    assert "score" not in got.columns


@pytest.mark.parametrize("n,calls", [(0, 0), (1, 1), (2047, 1), (2048, 2), (4094, 2)])
def test_call_sizes(n, calls):
    seen = []

    def fn(prompts):
        seen.append(len(prompts))
        return [" x"] * len(prompts)

    out = call_in_batches(fn, ["p"] * n)
    assert len(seen) == calls and all(0 < s <= 2047 for s in seen)
    assert out == ["x"] * n


def test_nulls_skip_the_model_and_labels_are_trimmed():
    seen = []

    def fn(prompts):
        seen.extend(prompts)
        return [" " + p.upper() + "\n" for p in prompts]

    assert call_in_batches(fn, ["a", None, "b"]) == ["A", None, "B"]
    assert seen == ["a", "b"]


def test_wrong_result_count_fails():
    with pytest.raises(ValueError):
        call_in_batches(lambda ps: ps[:-1], ["a", "b"])


def test_sql_function_and_column_agree_on_odd_texts(spark):
    # Texts made up for the test: full-width letters, zero-width and no-break spaces.
    models = TermVoteModels.from_rows([("m", "a", "alpha"), ("m", "b", "beta"), ("m", "b", "alpha")])
    models.register(spark, prefix="t_")
    texts = ["ＡＬＰＨＡ beta", "alpha​beta", None, "nothing", "beta alpha alpha"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, text STRING")
    df.createOrReplaceTempView("t_texts")
    via_sql = {r.i: r.l for r in spark.sql("SELECT i, t_m(text) AS l FROM t_texts").collect()}
    via_df = {r.i: r.l for r in df.withColumn("_n", F.lower(F.expr("postwave_nfkc(text)"))).select("i", models.vote("_n", "m").alias("l")).collect()}
    py = {i: models.predict_one("m", t) for i, t in enumerate(texts)}
    assert via_sql == via_df == py
    assert py[0] == "b" and py[2] is None and py[3] == "other"


def test_predict_in_batches_keeps_alignment(spark):
    df = spark.range(5000).select(F.col("id"), F.when(F.col("id") % 7 == 0, None).otherwise(F.col("id").cast("string")).alias("p"), F.lit("m").alias("model"))
    out = predict_in_batches(df, {"m": lambda ps: [f"<{p}>" for p in ps]}, "p", "model", "label")
    bad = out.where(~F.coalesce(F.col("label") == F.concat(F.lit("<"), F.col("p"), F.lit(">")), F.col("p").isNull() & F.col("label").isNull()))
    assert bad.count() == 0
