"""Gold keyword table and keyphrase reports."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwave.functions.text import normalise
from postwave.operators import embedding_keywords
from postwave.operators.keywords import (
    KEYWORD_TOKEN_PATTERN,
    STOP_WORDS,
    extract_keywords,
    format_keyword_string,
    keywords_column,
    parse_keyword_fragment,
    split_keyword_string,
)
from postwave.operators.posts import filter_language
from postwave.operators.summary import top_k
from postwave.plans.silver import current_posts
from postwave.session import use_utc

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def keyword_table(posts: DataFrame, lang: str = "en", norm_col: str | None = None) -> DataFrame:
    """One row per current post in ``lang`` and keyphrase: topic, id, pk_id, text, entity, score."""
    kws = extract_keywords(filter_language(posts, lang), keep=("topic", "id", "pk_id", "text"), norm_col=norm_col)
    return kws.select("topic", "id", "pk_id", "text", "entity", "score")


def current_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The gold keyword table over the current posts."""
    return keyword_table(current_posts(spark, root))


def extract_post_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Top keyphrases of every current post, any language: pk_id, rank, entity, score."""
    return extract_keywords(current_posts(spark, root), keep=("pk_id",)).select("pk_id", "rank", "entity", "score")


def extract_keywords_by_embedding(
    spark: SparkSession, root: str, model: embedding_keywords.EmbeddingModel = embedding_keywords.trigram_counts,
    ngram: tuple[int, int] = (1, 2), top_n: int = 5,
) -> DataFrame:
    """Top keyphrases of every current English post, by how close ``model`` places phrase and text."""
    posts = filter_language(current_posts(spark, root), "en")
    return embedding_keywords.extract_keywords_by_embedding(posts, model, ngram=ngram, top_n=top_n)


def keyword_strings_of(posts: DataFrame) -> DataFrame:
    """The keyphrase string of each English post with at least one phrase."""
    normed = filter_language(posts, "en").select("pk_id", normalise(F.col("text")).alias("_norm"))
    kws = normed.select("pk_id", keywords_column("_norm").alias("k")).where(F.size("k") > 0)
    return kws.select("pk_id", format_keyword_string(F.col("k")).alias("keywords"))


def keyword_strings(spark: SparkSession, root: str) -> DataFrame:
    """Each current English post's keyphrases rendered as one string."""
    return keyword_strings_of(current_posts(spark, root))


def parse_keyword_strings(spark: SparkSession, root: str) -> DataFrame:
    """Keyword strings parsed back into one row per post and phrase."""
    frags = split_keyword_string(keyword_strings(spark, root), "keywords")
    parsed = frags.select("pk_id", "position", parse_keyword_fragment(F.col("fragment")).alias("kw"))
    return parsed.select("pk_id", "position", F.col("kw.entity").alias("entity"), F.col("kw.score").alias("score"))


def top_keywords_by_topic(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` keyphrases per topic by the number of current English posts carrying them."""
    kws = current_keywords(spark, root)
    agg = kws.groupBy("topic", "entity").agg(
        F.countDistinct("pk_id").alias("posts"), F.avg("score").alias("mean_score")
    )
    ranked = top_k(agg, ["topic"], [F.col("posts").desc(), F.col("entity").asc()], k)
    return ranked.select("topic", "rank", "entity", "posts", "mean_score")


def keyword_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per topic, UTC day and keyphrase: posts created that day carrying it, and their share."""
    use_utc(spark)
    posts = current_posts(spark, root)
    kws = keyword_table(posts.where(F.col("created_at").isNotNull())).join(
        posts.select("pk_id", F.to_date("created_at").alias("day")), "pk_id"
    )
    agg = kws.groupBy("topic", "day", "entity").agg(F.countDistinct("pk_id").alias("posts"))
    totals = kws.groupBy("topic", "day").agg(F.countDistinct("pk_id").alias("_t"))
    return agg.join(totals, ["topic", "day"]).select(
        "topic", "day", "entity", "posts", (F.col("posts") / F.col("_t")).alias("share")
    )


def keyword_cooccurrence(spark: SparkSession, root: str, min_posts: int = 3) -> DataFrame:
    """Keyphrase pairs carried by the same posts (at least ``min_posts``), with their lift.

    A post carries at most five keyphrases, so it yields at most ten pairs;
    pairs are formed from each post's own short list, never across posts.
    """
    kws = current_keywords(spark, root)
    per_post = kws.groupBy("topic", "pk_id").agg(F.array_sort(F.collect_set("entity")).alias("e"))
    pairs = per_post.select(
        "topic", "pk_id",
        F.explode(F.flatten(F.transform("e", lambda a: F.transform(
            F.filter("e", lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b"))
        )))).alias("p"),
    )
    agg = pairs.groupBy("topic", F.col("p.a").alias("entity_a"), F.col("p.b").alias("entity_b")).agg(
        F.count(F.lit(1)).alias("posts")
    ).where(F.col("posts") >= min_posts)
    n_topic = kws.groupBy("topic").agg(F.countDistinct("pk_id").alias("N"))
    n_entity = kws.groupBy("topic", "entity").agg(F.countDistinct("pk_id").alias("n"))
    na = n_entity.select("topic", F.col("entity").alias("entity_a"), F.col("n").alias("n_a"))
    nb = n_entity.select("topic", F.col("entity").alias("entity_b"), F.col("n").alias("n_b"))
    return (
        agg.join(n_topic, "topic").join(na, ["topic", "entity_a"]).join(nb, ["topic", "entity_b"])
        .select("topic", "entity_a", "entity_b", "posts",
                (F.col("posts") * F.col("N") / (F.col("n_a") * F.col("n_b"))).alias("lift"))
    )


# ---- approximate heavy hitters ---------------------------------------------------

def _misra_gries_merge(counts: pd.Series, k: int) -> pd.Series:
    """Keep the k largest counters, lowered by the (k+1)-th largest (mergeable summaries)."""
    if len(counts) <= k:
        return counts
    ordered = counts.sort_values(ascending=False)
    cut = ordered.iloc[k]
    kept = ordered.iloc[:k] - cut
    return kept[kept > 0]


def keyword_heavy_hitters_approx(spark: SparkSession, root: str, support: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Each topic's frequent keyphrases from a bounded-memory Misra-Gries pass.

    Every task keeps at most ``counters`` counters per topic while it reads
    its rows; the per-task summaries are then merged with the same rule.  An
    estimate is low by at most (rows of the topic) / (counters + 1).  Phrases
    whose estimate reaches 95% of the support threshold are reported, which
    returns every phrase at or above ``support`` and none far below it.
    """
    kws = current_keywords(spark, root).select("topic", "entity", "pk_id")

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: dict[str, pd.Series] = {}
        for pdf in batches:
            for topic, part in pdf.groupby("topic", sort=False):
                batch = part["entity"].value_counts()
                prev = state.get(topic)
                merged = batch if prev is None else prev.add(batch, fill_value=0)
                state[topic] = _misra_gries_merge(merged, counters)
        for topic, s in state.items():
            yield pd.DataFrame({"topic": topic, "entity": s.index.astype(str), "c": s.values.astype("int64")})

    partial = kws.select("topic", "entity").mapInPandas(summarise, "topic string, entity string, c long")
    summed = partial.groupBy("topic", "entity").agg(F.sum("c").alias("c"))
    # The (counters + 1)-th largest merged counter per topic; the rank filter
    # plans as a partial top-k, so no task gathers a topic's summaries.
    w = Window.partitionBy("topic").orderBy(F.col("c").desc(), F.col("entity").asc())
    top = summed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= counters + 1)
    cut = top.where(F.col("_r") == counters + 1).select("topic", F.col("c").alias("_cut"))
    est = summed.join(cut, "topic", "left").select(
        "topic", "entity", (F.col("c") - F.coalesce(F.col("_cut"), F.lit(0))).alias("posts")
    )
    n_topic = kws.groupBy("topic").agg(F.countDistinct("pk_id").alias("N"))
    return est.join(n_topic, "topic").where(F.col("posts") >= F.lit(support * 0.95) * F.col("N")).select(
        "topic", "entity", F.col("posts").cast("bigint")
    )


def distinctive_terms_by_topic(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per topic, the ``k`` tokens with the highest term frequency times ln(topics / topics containing it)."""
    posts = filter_language(current_posts(spark, root), "en")
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    toks = posts.select(
        "topic",
        F.explode(F.filter(
            F.regexp_extract_all(normalise(F.col("text")), F.lit(KEYWORD_TOKEN_PATTERN), 0),
            lambda x: ~F.array_contains(stop, x),
        )).alias("term"),
    )
    tf = toks.groupBy("topic", "term").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    # The number of topics is bounded by the topic configuration; read it as a scalar.
    n_topics = tf.select("topic").distinct().count()
    scored = tf.join(df, "term").withColumn("score", F.col("tf") * F.log(F.lit(float(n_topics)) / F.col("df")))
    ranked = top_k(scored, ["topic"], [F.col("score").desc(), F.col("term").asc()], k)
    return ranked.select("topic", "rank", "term", "tf", "df", "score")
