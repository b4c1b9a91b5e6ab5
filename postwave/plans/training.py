"""Custom classifiers trained per route on labelled fine-tuning examples."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.operators.posts import filter_language
from postwave.operators.training import completion_label, fit_classifier, predict, prompt_text
from postwave.plans.gold import with_routes
from postwave.plans.silver import current_posts
from postwave.session import read_table, scratch_dir, use_utc

HOLD_OUT_EVERY = 5


def examples(spark: SparkSession, root: str) -> DataFrame:
    """Labelled examples with ``input`` text, ``label`` and the hold-out flag."""
    rows = read_table(spark, root, "labelled_posts")
    return rows.select(
        "example_id", "route",
        prompt_text(F.col("prompt")).alias("input"),
        completion_label(F.col("completion")).alias("label"),
        ((F.col("example_id") % HOLD_OUT_EVERY) == 0).alias("held_out"),
    )


def _route_names(df: DataFrame) -> list[str]:
    rows = df.select("route").distinct().collect()
    return sorted(r.route for r in rows if r.route is not None)


def train_routes(spark: SparkSession, root: str, out: str) -> tuple[dict[str, str], DataFrame]:
    """Fit and save one model per route under ``out/<route>`` (new folders); returns paths and the examples."""
    ex = examples(spark, root).persist()
    paths = {}
    for route in _route_names(ex):
        train = ex.where((F.col("route") == route) & ~F.col("held_out"))
        model = fit_classifier(train)
        path = f"{out}/{route}"
        model.write().save(path)
        paths[route] = path
    return paths, ex


def train_custom_classifier(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train each route's classifier, save it, reload it, and predict the held-out examples."""
    use_utc(spark)
    out = out or scratch_dir(spark, "models")
    paths, ex = train_routes(spark, root, out)
    parts = []
    for route, path in paths.items():
        held = ex.where((F.col("route") == route) & F.col("held_out")).select("example_id", "route", "label", "input")
        parts.append(predict(PipelineModel.load(path), held, "input", "predicted").drop("input"))
    if not parts:
        return ex.limit(0).select("example_id", "route", "label", F.lit(None).cast("string").alias("predicted"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def evaluate_predictions(pred: DataFrame) -> DataFrame:
    """Support, predicted, correct, precision, recall and F1 per route and label."""
    by_true = pred.groupBy("route", F.col("label").alias("l")).agg(
        F.count(F.lit(1)).alias("support"),
        F.count(F.when(F.col("label") == F.col("predicted"), F.lit(1))).alias("correct"),
    )
    by_pred = pred.groupBy("route", F.col("predicted").alias("l")).agg(F.count(F.lit(1)).alias("predicted"))
    joined = by_true.join(by_pred, ["route", "l"], "full_outer").select(
        "route", F.col("l").alias("label"),
        F.coalesce("support", F.lit(0)).alias("support"),
        F.coalesce("predicted", F.lit(0)).alias("predicted"),
        F.coalesce("correct", F.lit(0)).alias("correct"),
    )
    precision = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted"))
    recall = F.when(F.col("support") > 0, F.col("correct") / F.col("support"))
    out = joined.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(
        F.col("precision").isNotNull() & F.col("recall").isNotNull() & ((F.col("precision") + F.col("recall")) > 0),
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    )
    return out.withColumn("f1", f1).where(F.col("label").isNotNull())


def evaluate_custom_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Held-out precision, recall and F1 of the trained route classifiers."""
    return evaluate_predictions(train_custom_classifier(spark, root))


def score_with_trained_classifier(spark: SparkSession, root: str, models_dir: str | None = None) -> DataFrame:
    """Label routed English current posts with the classifier saved for their route."""
    use_utc(spark)
    if models_dir is None:
        models_dir = scratch_dir(spark, "models")
        paths, _ = train_routes(spark, root, models_dir)
    else:
        paths = {r: f"{models_dir}/{r}" for r in _route_names(read_table(spark, root, "search_topics").where(F.col("route").isNotNull()))}
    posts = with_routes(filter_language(current_posts(spark, root), "en"), spark, root).select("pk_id", "topic", "route", "text")
    parts = []
    for route, path in paths.items():
        part = posts.where(F.col("route") == route)
        parts.append(predict(PipelineModel.load(path), part, "text", "class_custom").select("pk_id", "topic", "class_custom"))
    unknown = posts.where(~F.col("route").isin(list(paths))).select("pk_id", "topic", F.lit(None).cast("string").alias("class_custom"))
    result = unknown
    for p in parts:
        result = result.unionByName(p)
    return result
