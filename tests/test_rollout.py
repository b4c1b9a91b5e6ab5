"""Roll-out of route classifiers: promotion, ties, missing candidates, and the rescored table."""

import pytest
from pyspark.sql import functions as F

from postwave.operators.training import fit_classifier
from postwave.operators.model_store import ModelStore
from postwave.plans import gold, rollout
from postwave.session import read_table


@pytest.fixture
def root(spark, sf0001, tmp_path):
    """Real posts with made-up examples: one route to be learned, one that votes get right, one never trained."""
    root = str(tmp_path / "in")
    for name in ("landed_posts", "search_topics"):
        read_table(spark, sf0001, name).write.parquet(f"{root}/{name}.parquet")
    rows = [(i, route, f"{word} number{i} ->", f" {word}\n") for route, start in (("custom_quark", 0), ("custom_lake", 100))
            for i, word in enumerate(["praise", "Outage"] * 20, start)]
    rows += [(i, "untrained", "praise ->", " praise") for i in (200, 205)]
    spark.createDataFrame(rows, "example_id long, route string, prompt string, completion string").write.parquet(f"{root}/labelled_posts.parquet")
    terms = [("custom_lake", "praise", "praise"), ("custom_lake", "outage", "outage"), ("general", "news", "news")]
    spark.createDataFrame(terms, "model string, label string, term string").write.parquet(f"{root}/model_terms.parquet")
    return root


def test_promotes_only_what_is_better(spark, root, tmp_path):
    out = str(tmp_path / "out")
    assert rollout.rescored_predictions(spark, out) is None
    found = {r.route: tuple(r)[1:] for r in rollout.roll_out_route_classifiers(spark, root, out).collect()}
    assert found == {"custom_quark": (8, 0, 8, True), "custom_lake": (8, 8, 8, False), "untrained": (2, 0, None, False)}
    store = ModelStore(spark, f"{out}/store")
    assert store.production() == {"custom_quark": 1}

    before, after = gold.current_predictions(spark, root), rollout.rescored_predictions(spark, out)
    assert after.columns == before.columns
    same = [c for c in before.columns if c != "class_custom"]
    assert sorted(map(repr, after.select(same).collect())) == sorted(map(repr, before.select(same).collect()))
    routed = gold.with_routes(after, spark, root)
    old = before.select("pk_id", F.col("class_custom").alias("old"))
    assert routed.where("route <> 'custom_quark'").join(old, "pk_id").where("not class_custom <=> old").count() == 0
    assert {r[0] for r in routed.where("route = 'custom_quark' and text is not null").select("class_custom").distinct().collect()} <= {"praise", "outage"}

    # The promoted model now defends its place; an equal one doesn't replace it.
    again = {r.route: tuple(r)[1:] for r in rollout.roll_out_route_classifiers(spark, root, out).collect()}
    assert again["custom_quark"] == (8, 8, 8, False)
    assert store.production() == {"custom_quark": 1} and store.versions().where("name = 'custom_quark'").count() == 2


def test_store_goes_back_to_an_earlier_version(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path / "store"))
    # Made-up examples.
    train = spark.createDataFrame([("good day", "a"), ("bad night", "b")] * 5, "input string, label string")
    model = fit_classifier(train)
    assert [store.save("x", model), store.save("x", model), store.save("y", model)] == [1, 2, 1]
    for version in (1, 2, 1):
        store.promote("x", version)
        assert store.production() == {"x": version}
    with pytest.raises(ValueError):
        store.promote("y", 2)
