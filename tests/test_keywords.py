"""Keyphrase extraction against a brute-force extractor, and the string round trip."""

from postwave.operators.keywords import extract_keywords
from postwave.plans import keyphrases
from tests import brute


def test_extract_keywords_matches_brute_force(spark, sf001):
    _, posts = brute.current_posts(sf001)
    expect = sorted((r.pk_id, rank, p, round(s, 4)) for r in posts.itertuples() for rank, p, s in brute.keywords(r.text))
    got = sorted((r.pk_id, r.rank, r.entity, round(float(r.score), 4)) for r in keyphrases.extract_post_keywords(spark, sf001).collect())
    assert got == expect


def test_keyword_table_rows_are_english_current_posts(spark, sf001):
    _, posts = brute.current_posts(sf001, "WHERE lang = 'en'")
    expect = sorted((r.pk_id, p) for r in posts.itertuples() for _, p, _ in brute.keywords(r.text))
    got = sorted((r.pk_id, r.entity) for r in keyphrases.current_keywords(spark, sf001).collect())
    assert got == expect


def test_string_form_round_trips(spark, sf001):
    table = {(r.pk_id, r.entity): round(float(r.score), 4) for r in keyphrases.current_keywords(spark, sf001).collect()}
    strings = keyphrases.keyword_strings(spark, sf001).collect()
    assert all("[" not in r.keywords and "]" not in r.keywords for r in strings)
    parsed = keyphrases.parse_keyword_strings(spark, sf001).collect()
    assert {(r.pk_id, r.entity): round(float(r.score), 4) for r in parsed} == table
    ranks = {(r.pk_id, r.rank - 1): r.entity for r in keyphrases.extract_post_keywords(spark, sf001).collect()}
    assert all(ranks[(r.pk_id, r.position)] == r.entity for r in parsed)


def test_scores_print_in_shortest_form():
    assert brute.keywords("data data") == [(1, "data", 1.0), (2, "data data", 1.0)]


def test_very_long_and_empty_texts(spark):
    # 60,000 different words and one that returns after each of them.
    long = " ".join(f"w{i} spark" for i in range(60_000))
    posts = spark.createDataFrame([(1, long), (2, ""), (3, None), (4, "the of")], "pk_id long, text string")
    found = extract_keywords(posts).collect()
    assert {r.pk_id for r in found} == {1} and found[0].entity == "spark" and len(found) == 5
