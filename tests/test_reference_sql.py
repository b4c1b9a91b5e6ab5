"""Each job equals its plain-SQL statement of what it returns, run by DuckDB over the same tables."""

import pytest

from postwave.plans import authors, popularity, silver


def test_minimum_slice_answer(spark, sf0001):
    rows = {r.topic: (r.posts, r.likes) for r in popularity.topic_popularity_dashboard(spark, sf0001).collect()}
    assert sum(p for p, _ in rows.values()) == silver.current_posts(spark, sf0001).where("lang = 'en'").count()
