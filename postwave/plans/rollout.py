"""Retrained route classifiers go into production where they beat the present ones on held-out examples."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.functions.text import normalise
from postwave.operators.model_store import ModelStore
from postwave.operators.models import TermVoteModels
from postwave.operators.training import fit_classifier, predict
from postwave.plans.gold import current_predictions, load_models, with_routes
from postwave.plans.training import examples
from postwave.session import ensure_checkpoint_dir, read_existing, scratch_dir, use_utc


def predict_by_route(rows: DataFrame, store: ModelStore, versions: dict[str, int], text: str, out: str) -> DataFrame:
    """Set ``out`` to the label by the given version of each row's ``route``; rows of other routes keep theirs.

    ``versions`` has one entry per route, so the plan has one branch each.
    """
    result = rows.where(F.col("route").isNull() | ~F.col("route").isin(list(versions)))
    for route, version in sorted(versions.items()):
        part = rows.where(F.col("route") == route).drop(out)
        result = result.unionByName(predict(store.load(route, version), part, text, out))
    return result


def compare(store: ModelStore, labelled: DataFrame, models: TermVoteModels) -> tuple[DataFrame, dict[str, int]]:
    """Train and save a candidate per route; returns how both models do on the held-out examples, and the candidates.

    A route is judged by its version in production or, before the first
    promotion, by the term vote of its name.  Without training examples it has
    no candidate.
    """
    trainable = labelled.where("route is not null and label is not null and not held_out").select("route").distinct().collect()
    candidates = {r.route: store.save(r.route, fit_classifier(labelled.where((F.col("route") == r.route) & ~F.col("held_out")))) for r in trainable}
    held = labelled.where("held_out and route is not null").withColumn("_norm", normalise(F.col("input")))
    held = held.withColumn("production", models.vote_by_column("_norm", "route")).drop("_norm")
    held = predict_by_route(held, store, store.production(), "input", "production")
    held = predict_by_route(held.withColumn("candidate", F.lit(None).cast("string")), store, candidates, "input", "candidate")
    correct = held.groupBy("route").agg(
        F.count(F.lit(1)).alias("examples"),
        F.count_if(F.col("production") == F.col("label")).alias("production_correct"),
        F.count_if(F.col("candidate") == F.col("label")).alias("_correct"))
    has_candidate = F.col("route").isin(list(candidates))
    return correct.select(
        "route", "examples", "production_correct", F.when(has_candidate, F.col("_correct")).alias("candidate_correct"),
        (has_candidate & (F.col("_correct") > F.col("production_correct"))).alias("promoted")), candidates


def rescore(spark: SparkSession, root: str, store: ModelStore) -> DataFrame:
    """The prediction table with the custom labels of the versions in production."""
    ensure_checkpoint_dir(spark)
    labelled = current_predictions(spark, root)
    routed = with_routes(labelled, spark, root).checkpoint()
    return predict_by_route(routed, store, store.production(), "text", "class_custom").select(*labelled.columns)


def roll_out_route_classifiers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train a candidate for every route, promote those that do better, and rescore the current posts.

    Returns one row per route with held-out examples; on a tie the present
    model stays.  ``out`` keeps the models and, for each call, a new prediction
    table (:func:`rescored_predictions`).
    """
    use_utc(spark)
    out = out or scratch_dir(spark, "rollout")
    store, folder = ModelStore(spark, f"{out}/store"), f"{out}/runs/{uuid.uuid4().hex}"
    labelled = examples(spark, root).persist()
    try:
        compared, candidates = compare(store, labelled, load_models(spark, root))
        compared.write.parquet(f"{folder}/comparison")
    finally:
        labelled.unpersist()
    compared = spark.read.parquet(f"{folder}/comparison")
    for r in compared.where("promoted").select("route").collect():
        store.promote(r.route, candidates[r.route])
    rescore(spark, root, store).write.parquet(f"{folder}/predictions")
    spark.range(1).select(F.current_timestamp().alias("at"), F.lit(folder).alias("folder")).coalesce(1).write.mode("append").parquet(f"{out}/finished")
    return compared


def rescored_predictions(spark: SparkSession, out: str) -> DataFrame | None:
    """The prediction table of the last roll-out under ``out`` that was finished."""
    finished = read_existing(spark.read.parquet, f"{out}/finished")
    return None if finished is None else spark.read.parquet(f"{finished.agg(F.max_by('folder', 'at')).first()[0]}/predictions")
