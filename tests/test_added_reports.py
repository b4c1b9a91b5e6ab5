"""Ingestion lag, keyphrase bursts and author affinity against direct computations."""

import math

from pyspark.sql import functions as F

from postwave.plans import ingestion_and_trends as it
from postwave.plans import popularity
from tests import brute


def test_author_topic_affinity(spark, sf001):
    _, posts = brute.current_posts(sf001, "WHERE author_id IS NOT NULL")
    by = {}
    for r in posts.itertuples():
        by.setdefault(r.author_id, {}).setdefault(r.topic, 0)
        by[r.author_id][r.topic] += 1
    got = {r.author_id: r for r in it.author_topic_affinity(spark, sf001).collect()}
    expect = {a: t for a, t in by.items() if sum(t.values()) >= 5}
    assert set(got) == set(expect)
    for a, t in expect.items():
        n = sum(t.values())
        main = sorted(t.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        ent = -sum(c / n * math.log2(c / n) for c in t.values())
        g = got[a]
        assert (g.posts, g.topics, g.main_topic) == (n, len(t), main[0])
        assert abs(g.main_share - main[1] / n) < 1e-12 and abs(g.entropy - ent) < 1e-9


def test_landing_delay_counts_first_landings(spark, sf001):
    rows = it.landing_delay_by_topic(spark, sf001).collect()
    assert all(r.median_delay_seconds <= r.p90_delay_seconds <= r.max_delay_seconds for r in rows)
    assert all(0.0 <= r.late_share <= 1.0 for r in rows)
    hist = popularity.current_posts(spark, sf001)
    assert sum(r.versions for r in rows) >= hist.where(F.col("created_at").isNotNull()).count()


def test_keyword_bursts_are_above_trailing_mean(spark, sf001):
    rows = it.keyword_bursts(spark, sf001, min_posts=2).collect()
    assert all(r.posts >= 2 and r.posts >= 3 * r.trailing_mean for r in rows)
