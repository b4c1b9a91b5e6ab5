"""Route classifiers: accuracy floor on large routes, and a reloaded model predicts the same."""

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from postwave.operators.training import predict
from postwave.plans import training


def test_accuracy_floor_and_reload(spark, sf01, tmp_path):
    out = str(tmp_path / "models")
    pred = training.train_custom_classifier(spark, sf01, out).persist()
    ex = training.examples(spark, sf01)
    sizes = {r.route: r.n for r in ex.where(~F.col("held_out")).groupBy("route").agg(F.count("*").alias("n")).collect()}
    for r in pred.groupBy("route").agg(F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("acc")).collect():
        if sizes[r.route] >= 2000:
            assert r.acc >= 0.90
    train_labels = {(r.route, r.label) for r in ex.where(~F.col("held_out")).select("route", "label").distinct().collect()}
    assert all((r.route, r.predicted) in train_labels for r in pred.select("route", "predicted").distinct().collect())
    route = sorted(sizes)[0]
    held = ex.where((F.col("route") == route) & F.col("held_out")).select("example_id", "input")
    again = predict(PipelineModel.load(f"{out}/{route}"), held, "input", "p2").join(
        pred.where(F.col("route") == route).select("example_id", "predicted"), "example_id"
    )
    assert again.where(F.col("p2") != F.col("predicted")).count() == 0


def test_evaluation_is_consistent(spark, sf001):
    rows = training.evaluate_custom_classifier(spark, sf001).collect()
    for r in rows:
        assert r.correct <= min(r.support, r.predicted)
        if r.predicted:
            assert abs(r.precision - r.correct / r.predicted) < 1e-12
        if r.support:
            assert abs(r.recall - r.correct / r.support) < 1e-12
