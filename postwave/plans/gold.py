"""Gold: model labels for current posts, the prediction table and reports on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.functions.text import normalise, register_text_functions
from postwave.operators.keywords import extract_keywords
from postwave.operators.models import TermVoteModels, predict_in_batches
from postwave.operators.posts import SILVER_COLUMNS, build_prompt, filter_language, tag_topics_by_folder
from postwave.operators.summary import preview, share_of
from postwave.plans.silver import current_posts, current_posts_from, tagged_landed
from postwave.session import bounded_broadcast, read_table, use_utc

GENERAL = "general"


def load_models(spark: SparkSession, root: str) -> TermVoteModels:
    return TermVoteModels.from_table(read_table(spark, root, "model_terms"))


def routes(spark: SparkSession, root: str) -> DataFrame:
    """``topic -> route`` for routed topics (a bounded configuration table)."""
    topics = read_table(spark, root, "search_topics")
    return bounded_broadcast(topics.where(F.col("route").isNotNull()).select("topic", "route"))


def with_routes(posts: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    return posts.join(routes(spark, root), "topic", "inner")


def score(
    posts: DataFrame,
    models: TermVoteModels,
    custom_model_col: str | None = "route",
    custom_model: str | None = None,
    norm_col: str | None = None,
) -> DataFrame:
    """Add ``class_general_label`` and ``class_custom`` to silver rows.

    The custom label comes from the model named in ``custom_model_col`` of
    each row (routing as data), or from the fixed ``custom_model``.
    Normalisation runs once per row and both labels reuse it; pass
    ``norm_col`` when the rows already carry normalised text.
    """
    normed = posts.withColumn("_norm", F.col(norm_col) if norm_col else normalise(F.col("text")))
    custom = (
        models.vote("_norm", custom_model) if custom_model is not None
        else models.vote_by_column("_norm", custom_model_col)
    )
    return normed.select(
        *SILVER_COLUMNS,
        models.vote("_norm", GENERAL).alias("class_general_label"),
        custom.alias("class_custom"),
    )


def prediction_table(posts: DataFrame, route_table: DataFrame, models: TermVoteModels, lang: str = "en") -> DataFrame:
    """Current posts of routed topics in ``lang``, with the general label and their topic's own label.

    Rows are filtered before scoring, so no model sees a row that is dropped.
    """
    routed = filter_language(posts, lang).join(route_table, "topic", "inner")
    return score(routed, models)


def current_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The gold prediction table over the current posts."""
    use_utc(spark)
    return prediction_table(current_posts(spark, root), routes(spark, root), load_models(spark, root))


def classify_general(spark: SparkSession, root: str) -> DataFrame:
    """General label of every current post, any language."""
    models = load_models(spark, root)
    posts = current_posts(spark, root).withColumn("_norm", normalise(F.col("text")))
    return posts.select("pk_id", models.vote("_norm", GENERAL).alias("class_general_label"))


def classify_custom(spark: SparkSession, root: str) -> DataFrame:
    """Route label of every current post of a routed topic, any language; the prompt is ``text + ' ->'``."""
    models = load_models(spark, root)
    posts = with_routes(current_posts(spark, root), spark, root)
    prompted = posts.withColumn("_norm", normalise(build_prompt(F.col("text"))))
    return prompted.select("pk_id", "topic", F.trim(models.vote_by_column("_norm", "route")).alias("class_custom"))


def batched_custom_classification(spark: SparkSession, root: str, max_batch: int = 2047) -> DataFrame:
    """Route labels through a completion-style model that takes at most ``max_batch`` prompts per call."""
    models = load_models(spark, root)
    posts = with_routes(current_posts(spark, root), spark, root).select(
        "pk_id", "topic", "route", build_prompt(F.col("text")).alias("prompt")
    )
    completers = {r: models.completer(r) for r in models.names}
    scored = predict_in_batches(posts, completers, "prompt", "route", "class_custom", max_batch, default=models.completer(""))
    return scored.select("pk_id", "topic", "class_custom")


def score_posts_via_sql(spark: SparkSession, root: str) -> DataFrame:
    """Register the models as SQL functions and score routed English posts in one SQL query."""
    use_utc(spark)
    models = load_models(spark, root)
    models.register(spark)
    current_posts(spark, root).createOrReplaceTempView("current_posts")
    read_table(spark, root, "search_topics").createOrReplaceTempView("search_topics")
    return spark.sql(
        f"""
        SELECT p.pk_id, p.topic,
               {GENERAL}(p.text) AS class_general_label,
               classify(t.route, p.text) AS class_custom
        FROM current_posts p
        JOIN search_topics t ON p.topic = t.topic
        WHERE p.lang = 'en' AND t.route IS NOT NULL
        """
    )


def preview_model_output(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` routed English current posts with the smallest ``pk_id``, with labels and keyphrases."""
    use_utc(spark)
    register_text_functions(spark)
    posts = filter_language(current_posts(spark, root), "en")
    routed = preview(with_routes(posts, spark, root), n, [F.col("pk_id").asc()])
    scored = score(routed, load_models(spark, root))
    kws = extract_keywords(scored, keep=("pk_id",)).groupBy("pk_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "entity"))), lambda k: k.getField("entity")), ", ").alias("keywords")
    )
    return scored.join(kws, "pk_id", "left").select(
        "pk_id", "text", "class_general_label", "class_custom", F.coalesce("keywords", F.lit("")).alias("keywords")
    )


def label_breakdown_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """Posts, likes and share per topic for each general and each custom label."""
    pred = current_predictions(spark, root)
    kinds = pred.select(
        "topic", "like_count",
        F.explode(F.array(
            F.struct(F.lit("general").alias("label_kind"), F.col("class_general_label").alias("label")),
            F.struct(F.lit("custom").alias("label_kind"), F.col("class_custom").alias("label")),
        )).alias("k"),
    ).select("topic", "like_count", "k.label_kind", "k.label")
    agg = kinds.groupBy("topic", "label_kind", "label").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("like_count").alias("likes")
    )
    return share_of(agg, "posts", ["topic", "label_kind"])


def label_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Cross-tabulation of general and custom labels per topic."""
    pred = current_predictions(spark, root)
    agg = pred.groupBy("topic", "class_general_label", "class_custom").agg(F.count(F.lit(1)).alias("posts"))
    totals = agg.groupBy("topic", "class_general_label").agg(F.sum("posts").alias("_t")).select(
        F.col("topic").alias("_topic"), F.col("class_general_label").alias("_general"), "_t"
    )
    # Null labels form their own groups, so the totals join is null-safe.
    cond = (F.col("topic") == F.col("_topic")) & F.col("class_general_label").eqNullSafe(F.col("_general"))
    return agg.join(totals, cond, "inner").select(
        "topic", "class_general_label", "class_custom", "posts",
        (F.col("posts") / F.col("_t")).alias("share_of_general"),
    )


def custom_label_daily_mix(spark: SparkSession, root: str) -> DataFrame:
    """Daily mix of custom labels per topic."""
    pred = current_predictions(spark, root).where(F.col("created_at").isNotNull())
    agg = pred.groupBy("topic", F.to_date("created_at").alias("day"), "class_custom").agg(
        F.count(F.lit(1)).alias("posts")
    )
    return share_of(agg, "posts", ["topic", "day"])


def single_topic_predictions(spark: SparkSession, root: str, topic: str = "quarkdb", custom_model: str = "custom_quark") -> DataFrame:
    """Silver and predictions for one topic folder, every English post scored with one custom model."""
    use_utc(spark)
    topics = read_table(spark, root, "search_topics").where(F.col("topic") == topic)
    folder = topics.select("folder").first()
    if folder is None:
        raise ValueError(f"unknown topic {topic!r}")
    landed = read_table(spark, root, "landed_posts").where(
        F.col("source_file").contains(f"/{folder.folder}/")
    )
    posts = current_posts_from(tag_topics_by_folder(landed, topics))
    return score(filter_language(posts, "en"), load_models(spark, root), custom_model=custom_model)


def label_drift_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekly mix of general and custom labels per topic, to see how the classifiers' output drifts.

    Weeks start on Monday (UTC).  ``share`` is the label's posts over the
    topic's prediction rows that week, for each label kind separately.
    """
    pred = current_predictions(spark, root).where(F.col("created_at").isNotNull())
    kinds = pred.select(
        "topic", F.date_trunc("week", "created_at").cast("date").alias("week"),
        F.explode(F.array(
            F.struct(F.lit("general").alias("label_kind"), F.col("class_general_label").alias("label")),
            F.struct(F.lit("custom").alias("label_kind"), F.col("class_custom").alias("label")),
        )).alias("k"),
    ).select("topic", "week", "k.label_kind", "k.label")
    agg = kinds.groupBy("topic", "week", "label_kind", "label").agg(F.count(F.lit(1)).alias("posts"))
    return share_of(agg, "posts", ["topic", "week", "label_kind"])
