"""Catalog sinks, named streams, unions, previews and generic model registration."""

from pyspark.sql import functions as F

from postwave.operators.lexicon import LexiconCompleter
from postwave.operators.models import register_model
from postwave.operators.posts import build_prompt, union_topics
from postwave.operators.summary import preview
from postwave.sources.tables import scan_table, stream_table, streaming_view, write_streaming_table


def test_streaming_table_is_created_and_fed(spark, tmp_path):
    src = str(tmp_path / "src")
    spark.range(5).withColumn("v", F.col("id") * 2).write.parquet(src)
    stream = spark.readStream.schema("id BIGINT, v BIGINT").parquet(src)
    streaming_view(stream, "pw_numbers")
    doubled = spark.sql("SELECT id, v * 10 AS w FROM pw_numbers")
    q = write_streaming_table(doubled, "pw_fed", str(tmp_path / "ck"), comment="numbers, it's fed", location=str(tmp_path / "tbl"))
    q.awaitTermination()
    assert sorted(r.w for r in scan_table(spark, "pw_fed").collect()) == [0, 20, 40, 60, 80]
    assert stream_table(spark, "pw_fed").isStreaming
    spark.sql("DROP TABLE pw_fed")


def test_union_by_name_keeps_duplicates_and_fills_gaps(spark):
    a = spark.createDataFrame([(1, "x")], "id INT, in_reply_to_user_id STRING")
    b = spark.createDataFrame([(1,), (1,)], "id INT")
    got = sorted(((r.id, r.in_reply_to_user_id) for r in union_topics([a, b]).collect()), key=repr)
    assert got == sorted([(1, None), (1, None), (1, "x")], key=repr)


def test_preview_and_prompt(spark):
    df = spark.range(100).select(F.col("id"), build_prompt(F.col("id").cast("string")).alias("p"))
    rows = preview(df, 3, [F.col("id").desc()]).collect()
    assert [r.id for r in rows] == [99, 98, 97] and rows[0].p == "99 ->"
    assert preview(df).count() == 10


def test_registered_model_is_callable_from_sql(spark):
    udf = register_model(spark, "pw_lex", LexiconCompleter({"alpha": ["a"], "beta": ["b"]}), max_batch=2)
    df = spark.createDataFrame([("alpha alpha",), ("beta",), (None,), ("gamma",), ("beta",)], "t STRING")
    df.createOrReplaceTempView("pw_texts")
    via_sql = [r.l for r in spark.sql("SELECT pw_lex(t) AS l FROM pw_texts").collect()]
    via_df = [r.l for r in df.select(udf("t").alias("l")).collect()]
    assert via_sql == via_df == ["a", "b", None, "other", "b"]
