"""Topics over time against plain Python."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from postwave.plans import over_time
from postwave.plans.popularity import topic_popularity_dashboard
from postwave.plans.silver import current_posts, keyed_versions, tagged_landed


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_dashboard_history(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    versions = keyed_versions(tagged_landed(spark, root)).select(
        "pk_id", "vid", "stamp", "topic", "lang", F.coalesce("public_metrics.like_count", F.lit(0)).alias("likes"), F.to_date("stamp").alias("day")).collect()
    day, last, before, want = min(r.day for r in versions), max(r.day for r in versions), {}, {}
    while day <= last:
        best = {}
        for r in versions:
            rank = (-r.vid, -r.stamp.timestamp(), r.topic)
            if r.day <= day and (r.pk_id not in best or rank < best[r.pk_id][0]):
                best[r.pk_id] = (rank, r)
        state = {k: (r.topic, r.likes) for k, (_, r) in best.items() if r.lang == "en"}
        for topic in {t for t, _ in [*state.values(), *before.values()]}:
            now, then = ({k for k, v in s.items() if v[0] == topic} for s in (state, before))
            want[day, topic] = (len(now), sum(state[k][1] for k in now), len(now - before.keys()), len(then - state.keys()),
                                len((now - then) & before.keys()), len((then - now) & state.keys()))
        before, day = state, day + timedelta(days=1)
    found = over_time.rebuild_dashboard_history(spark, root).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == want
    assert {r.topic: r.posts for r in found if r.day == last and r.posts} == {r.topic: r.posts for r in topic_popularity_dashboard(spark, root).collect()}


def test_audience_migration(spark, sf001):
    counts = {}
    for r in current_posts(spark, sf001).where("created_at is not null and author_id is not null").select("author_id", "topic", F.to_date("created_at").alias("day")).collect():
        counts.setdefault((r.author_id, r.day - timedelta(days=r.day.weekday())), Counter())[r.topic] += 1
    main = {k: min(c, key=lambda t: (-c[t], t)) for k, c in counts.items()}
    weeks = {w for _, w in main}
    want, week = Counter(), min(weeks)
    while week <= max(weeks):
        for author in {a for a, _ in main}:
            move = main.get((author, week - timedelta(days=7))), main.get((author, week))
            if move != (None, None):
                want[week, *move] += 1
        week += timedelta(days=7)
    found = over_time.audience_migration(spark, sf001).collect()
    assert {tuple(r)[:3]: r.authors for r in found} == want
    shares = Counter()
    for r in found:
        assert (r.share is None) == (r.from_topic is None)
        shares[r.week, r.from_topic] += r.share or 0
    assert all(abs(s - 1) < 1e-9 for (_, topic), s in shares.items() if topic is not None)
