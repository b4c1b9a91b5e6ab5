"""Label reports, single-topic refresh, preview and page includes against direct computations."""

import json

import duckdb
from pyspark.sql import functions as F

from postwave.plans import gold, keyphrases, reference_sql, training
from tests import brute


def _pred(spark, root):
    return [r.asDict() for r in gold.current_predictions(spark, root).collect()]


def test_label_reports(spark, sf001):
    rows = _pred(spark, sf001)
    per_topic = {}
    for r in rows:
        per_topic[r["topic"]] = per_topic.get(r["topic"], 0) + 1
    breakdown = {}
    for r in rows:
        for kind, label in (("general", r["class_general_label"]), ("custom", r["class_custom"])):
            p, l = breakdown.get((r["topic"], kind, label), (0, 0))
            breakdown[(r["topic"], kind, label)] = (p + 1, l + (r["like_count"] or 0))
    got = {(r.topic, r.label_kind, r.label): (r.posts, r.likes, r.share) for r in gold.label_breakdown_by_topic(spark, sf001).collect()}
    assert set(got) == set(breakdown)
    for k, (p, l) in breakdown.items():
        assert got[k][0] == p and got[k][1] == l and abs(got[k][2] - p / per_topic[k[0]]) < 1e-12

    cross, by_general = {}, {}
    for r in rows:
        k = (r["topic"], r["class_general_label"], r["class_custom"])
        cross[k] = cross.get(k, 0) + 1
        by_general[k[:2]] = by_general.get(k[:2], 0) + 1
    got_a = {(r.topic, r.class_general_label, r.class_custom): (r.posts, r.share_of_general) for r in gold.label_agreement(spark, sf001).collect()}
    assert got_a == {k: (n, n / by_general[k[:2]]) for k, n in cross.items()}

    daily, day_tot = {}, {}
    for r in rows:
        if r["created_at"] is None:
            continue
        k = (r["topic"], r["created_at"].date(), r["class_custom"])
        daily[k] = daily.get(k, 0) + 1
        day_tot[k[:2]] = day_tot.get(k[:2], 0) + 1
    got_d = {(r.topic, r.day, r.class_custom): (r.posts, r.share) for r in gold.custom_label_daily_mix(spark, sf001).collect()}
    assert got_d == {k: (n, n / day_tot[k[:2]]) for k, n in daily.items()}


def test_single_topic_refresh(spark, sf001):
    con = duckdb.connect()
    folder = con.execute(f"SELECT folder FROM '{sf001}/search_topics.parquet' WHERE topic = 'quarkdb'").fetchone()[0]
    con2, _ = brute.current_posts(sf001)
    # Silver built from the folder's rows alone.
    lex = brute.lexicons(con2)
    con2.execute("CREATE OR REPLACE VIEW landed_posts AS SELECT * FROM '" + sf001 + "/landed_posts.parquet' WHERE source_file LIKE '%/" + folder + "/%'")
    one = con2.execute(f"WITH c AS ({reference_sql.statement('current_posts')}) SELECT pk_id, text FROM c WHERE lang = 'en'").fetchall()
    expect = {pk: (brute.vote(lex, "general", t), brute.vote(lex, "custom_quark", t)) for pk, t in one}
    got = {r.pk_id: (r.class_general_label, r.class_custom) for r in gold.single_topic_predictions(spark, sf001).collect()}
    assert got == expect and len(got) > 0


def test_preview(spark, sf001):
    pred = sorted(_pred(spark, sf001), key=lambda r: r["pk_id"])[:10]
    kw = {}
    for r in keyphrases.extract_post_keywords(spark, sf001).collect():
        kw.setdefault(r.pk_id, []).append((r.rank, r.entity))
    expect = [(r["pk_id"], r["text"], r["class_general_label"], r["class_custom"],
               ", ".join(e for _, e in sorted(kw.get(r["pk_id"], [])))) for r in pred]
    got = sorted(tuple(r) for r in gold.preview_model_output(spark, sf001).collect())
    assert got == expect


def test_scoring_with_trained_models(spark, sf001, tmp_path):
    out = str(tmp_path / "models")
    training.train_routes(spark, sf001, out)
    got = training.score_with_trained_classifier(spark, sf001, out).persist()
    pred = {r["pk_id"]: r["topic"] for r in _pred(spark, sf001)}
    assert {r.pk_id: r.topic for r in got.collect()} == pred
    labels = {r.label for r in training.examples(spark, sf001).select("label").distinct().collect()}
    assert {r.class_custom for r in got.where(F.col("class_custom").isNotNull()).collect()} <= labels
    again = training.score_with_trained_classifier(spark, sf001, out)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, got.collect()))


def test_label_drift_by_week(spark, sf001):
    import datetime

    rows = [r for r in _pred(spark, sf001) if r["created_at"] is not None]
    cnt, tot = {}, {}
    for r in rows:
        d = r["created_at"].date()
        week = d - datetime.timedelta(days=d.weekday())
        for kind, label in (("general", r["class_general_label"]), ("custom", r["class_custom"])):
            cnt[(r["topic"], week, kind, label)] = cnt.get((r["topic"], week, kind, label), 0) + 1
            tot[(r["topic"], week, kind)] = tot.get((r["topic"], week, kind), 0) + 1
    got = {(r.topic, r.week, r.label_kind, r.label): (r.posts, r.share) for r in gold.label_drift_by_week(spark, sf001).collect()}
    assert got == {k: (n, n / tot[k[:3]]) for k, n in cnt.items()}
