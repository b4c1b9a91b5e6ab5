"""Hashtags, mentions, repeated texts and search rules against brute-force Python."""

import duckdb

from postwave.plans import rules, text_stats
from tests import brute


def test_hashtags_and_mentions(spark, sf001):
    _, posts = brute.current_posts(sf001, "WHERE text IS NOT NULL")
    tags, handles = {}, {}
    for r in posts.itertuples():
        found = brute.tags(r.text, "#")
        for t in set(found):
            k = (r.topic, "#" + t)
            p, u = tags.get(k, (0, 0))
            tags[k] = (p + 1, u + found.count(t))
        for h in set(brute.tags(r.text, "@")):
            handles.setdefault(h, []).append((r.author_id, r.topic))
    got = {(r.topic, r.hashtag): (r.posts, r.uses) for r in text_stats.hashtag_counts(spark, sf001).collect()}
    assert got == tags
    expect_h = {h: (len(v), len({a for a, _ in v if a is not None}), len({t for _, t in v})) for h, v in handles.items()}
    got_h = {r.handle: (r.posts, r.authors, r.topics) for r in text_stats.mention_counts(spark, sf001).collect()}
    assert got_h == expect_h


def test_exact_duplicate_texts(spark, odd):
    _, posts = brute.current_posts(odd, "WHERE text IS NOT NULL")
    groups = {}
    for r in posts.itertuples():
        groups.setdefault(brute.clean(r.text), []).append(r)
    expect = {
        k: (len(v), len({x.author_id for x in v if x.author_id is not None}), len({x.topic for x in v}), min(x.pk_id for x in v))
        for k, v in groups.items() if len(v) >= 2
    }
    got = {r.norm_text: (r.posts, r.authors, r.topics, r.first_pk_id) for r in text_stats.exact_duplicate_texts(spark, odd).collect()}
    assert got == expect


def test_match_topic_rules(spark, sf001):
    con = duckdb.connect()
    rules_ = con.execute(f"SELECT topic, rule FROM '{sf001}/search_topics.parquet'").fetchall()
    versions = con.execute(f"SELECT DISTINCT id, text FROM '{sf001}/landed_posts.parquet' WHERE text IS NOT NULL").fetchall()
    expect = sorted({(i, t) for i, text in versions for t, rule in rules_ if brute.rule_matches(rule, text)})
    got = sorted((r.id, r.topic) for r in rules.match_topic_rules(spark, sf001).collect())
    assert got == expect


def test_rule_coverage_counts_versions(spark, sf001):
    rows = rules.rule_coverage_by_folder(spark, sf001).collect()
    assert all(0 <= r.matched <= r.versions and abs(r.coverage - r.matched / r.versions) < 1e-12 for r in rows)
