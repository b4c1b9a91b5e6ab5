"""Keyphrase, author and bot reports against brute-force Python over the same inputs."""

import math

import duckdb

from postwave.plans import authors, keyphrases, text_stats
from tests import brute


def _keyword_rows(spark, root):
    return [(r.topic, r.pk_id, r.entity, float(r.score)) for r in keyphrases.current_keywords(spark, root).collect()]


def test_top_keywords_and_cooccurrence(spark, sf001):
    rows = _keyword_rows(spark, sf001)
    per = {}
    for t, p, e, s in rows:
        per.setdefault((t, e), []).append(s)
    ranked = {}
    for (t, e), scores in per.items():
        ranked.setdefault(t, []).append((-len(scores), e, sum(scores) / len(scores)))
    expect = {(t, i + 1): (e, -n, m) for t, lst in ranked.items() for i, (n, e, m) in enumerate(sorted(lst)[:10])}
    got = {(r.topic, r.rank): (r.entity, r.posts, r.mean_score) for r in keyphrases.top_keywords_by_topic(spark, sf001).collect()}
    assert set(got) == set(expect)
    for k, (e, n, m) in expect.items():
        assert got[k][0] == e and got[k][1] == n and abs(got[k][2] - m) < 1e-6

    posts = {}
    for t, p, e, _ in rows:
        posts.setdefault((t, p), set()).add(e)
    n_topic, n_ent, pairs = {}, {}, {}
    for (t, p), es in posts.items():
        n_topic[t] = n_topic.get(t, 0) + 1
        for e in es:
            n_ent[(t, e)] = n_ent.get((t, e), 0) + 1
        for a in es:
            for b in es:
                if a < b:
                    pairs[(t, a, b)] = pairs.get((t, a, b), 0) + 1
    expect_c = {k: (n, n * n_topic[k[0]] / (n_ent[(k[0], k[1])] * n_ent[(k[0], k[2])])) for k, n in pairs.items() if n >= 3}
    got_c = {(r.topic, r.entity_a, r.entity_b): (r.posts, r.lift) for r in keyphrases.keyword_cooccurrence(spark, sf001).collect()}
    assert set(got_c) == set(expect_c)
    assert all(got_c[k][0] == v[0] and abs(got_c[k][1] - v[1]) < 1e-9 for k, v in expect_c.items())


def test_keyword_daily_trend(spark, sf001):
    _, posts = brute.current_posts(sf001)
    day = {r.pk_id: r.created_at.date() for r in posts.itertuples() if r.created_at is not None}
    cnt, tot = {}, {}
    for t, p, e, _ in _keyword_rows(spark, sf001):
        if p in day:
            cnt.setdefault((t, day[p], e), set()).add(p)
            tot.setdefault((t, day[p]), set()).add(p)
    expect = {k: (len(v), len(v) / len(tot[(k[0], k[1])])) for k, v in cnt.items()}
    got = {(r.topic, r.day, r.entity): (r.posts, r.share) for r in keyphrases.keyword_daily_trend(spark, sf001).collect()}
    assert set(got) == set(expect)
    assert all(got[k][0] == v[0] and abs(got[k][1] - v[1]) < 1e-12 for k, v in expect.items())


def test_distinctive_terms(spark, sf001):
    _, posts = brute.current_posts(sf001, "WHERE lang = 'en'")
    tf = {}
    for r in posts.itertuples():
        if r.text is None:
            continue
        for tok in brute.regex.findall(brute.KW_TOKEN, brute.norm(r.text)):
            if tok not in brute.STOP:
                tf[(r.topic, tok)] = tf.get((r.topic, tok), 0) + 1
    topics = {t for t, _ in tf}
    df = {}
    for t, w in tf:
        df[w] = df.get(w, 0) + 1
    ranked = {}
    for (t, w), n in tf.items():
        ranked.setdefault(t, []).append((-(n * math.log(len(topics) / df[w])), w, n))
    got = {(r.topic, r.rank): (r.term, r.tf, r.df) for r in keyphrases.distinctive_terms_by_topic(spark, sf001).collect()}
    for t, lst in ranked.items():
        lst.sort()
        for i, (s, w, n) in enumerate(lst[:10]):
            g = got[(t, i + 1)]
            assert g[1] == tf[(t, g[0])] and abs(-s - tf[(t, g[0])] * math.log(len(topics) / df[g[0]])) < 1e-9


def test_bot_activity_report(spark, odd):
    _, posts = brute.current_posts(odd, "WHERE author_id IS NOT NULL")
    by = {}
    for r in posts.itertuples():
        by.setdefault(r.author_id, []).append(r)
    expect = {}
    for a, rs in by.items():
        if len(rs) < 20:
            continue
        texts = {brute.clean(r.text) for r in rs if r.text is not None}
        links = sum(1 for r in rs if r.text is not None and ("http://" in r.text or "https://" in r.text))
        likes = [r.like_count for r in rs if r.like_count is not None]
        expect[a] = (len(rs), len(texts), 1 - len(texts) / len(rs), links / len(rs), sum(likes) / len(likes) if likes else None, len({r.topic for r in rs}))
    got = {r.author_id: (r.posts, r.distinct_texts, r.repeat_share, r.link_share, r.mean_likes, r.topics) for r in text_stats.bot_activity_report(spark, odd).collect()}
    assert set(got) == set(expect)
    for a, e in expect.items():
        g = got[a]
        assert g[0] == e[0] and g[1] == e[1] and g[5] == e[5]
        assert abs(g[2] - e[2]) < 1e-12 and abs(g[3] - e[3]) < 1e-12 and abs(g[4] - e[4]) < 1e-9


def test_author_profile_history(spark, sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    users = con.execute(
        f"""SELECT id, source_file, username, name, description, location, verified, verified_type, protected,
                   strptime(regexp_extract(source_file, '(\\d{{8}}_\\d{{6}})', 1), '%Y%m%d_%H%M%S') AS stamp
            FROM '{sf001}/landed_users.parquet'"""
    ).fetchall()
    def tracked(u):
        return u[2:9]

    def key(u):
        return (u[9], u[1], *[(v is not None, v) for v in tracked(u)])

    by = {}
    for u in users:
        by.setdefault(u[0], []).append(u)
    expect = []
    for i, rs in by.items():
        rs.sort(key=key)
        starts, prev = [], None
        for u in rs:
            if prev is None or tracked(u) != tracked(prev):
                starts.append(u)
            prev = u
        kept = {}
        for u in starts:
            kept[u[9]] = u
        stamps = sorted(kept)
        for j, s in enumerate(stamps):
            u = kept[s]
            expect.append((i, *tracked(u), s, stamps[j + 1] if j + 1 < len(stamps) else None))
    got = [tuple(r) for r in authors.author_profile_history(spark, sf001).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, expect))
