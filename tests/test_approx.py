"""Approximate jobs stay inside their stated error bounds."""

from pyspark.sql import functions as F

from postwave.plans import keyphrases, popularity


def test_distinct_authors_within_bounds(spark, sf001):
    exact = {(r.topic, r.day): r.authors for r in popularity.daily_active_authors(spark, sf001).collect()}
    approx = {(r.topic, r.day): r.authors for r in popularity.distinct_authors_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    errs = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert max(errs) <= 0.10 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_quantiles_within_rank_tolerance(spark, sf001):
    posts = popularity.current_posts(spark, sf001).select("topic", "like_count").collect()
    by_topic = {}
    for r in posts:
        if r.like_count is not None:
            by_topic.setdefault(r.topic, []).append(r.like_count)
    for r in popularity.engagement_quantiles_approx(spark, sf001).collect():
        vals = sorted(by_topic[r.topic])
        n = len(vals)
        for q, v in ((0.5, r.likes_p50), (0.9, r.likes_p90), (0.99, r.likes_p99)):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)


def test_heavy_hitters(spark, sf001):
    kws = keyphrases.current_keywords(spark, sf001)
    n = {r.topic: r.N for r in kws.groupBy("topic").agg(F.countDistinct("pk_id").alias("N")).collect()}
    freq = {(r.topic, r.entity): r.f for r in kws.groupBy("topic", "entity").agg(F.countDistinct("pk_id").alias("f")).collect()}
    got = {(r.topic, r.entity): r.posts for r in keyphrases.keyword_heavy_hitters_approx(spark, sf001).collect()}
    for (t, e), f in freq.items():
        if f >= 0.01 * n[t]:
            assert (t, e) in got
    for (t, e), est in got.items():
        assert freq[(t, e)] >= 0.009 * n[t]
        assert abs(est - freq[(t, e)]) <= 0.001 * n[t]
