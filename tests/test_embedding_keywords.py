"""Embedding-ranked keyphrases against a plain computation, with the default and with other models."""

import re
import unicodedata
from collections import Counter

import pytest

from postwave.operators.embedding_keywords import extract_keywords_by_embedding
from postwave.operators.keywords import STOP_WORDS
from postwave.plans import keyphrases, silver


def plain(text, vector, ngram, top_n):
    norm = unicodedata.normalize("NFKC", text).lower()
    tokens = [t for t in re.findall(r"\w{2,}", norm) if t not in STOP_WORDS]
    phrases = {" ".join(tokens[i : i + n]) for n in range(ngram[0], ngram[1] + 1) for i in range(len(tokens) - n + 1)}

    def cosine(a, b):
        size = sum(v * v for v in a.values()) * sum(v * v for v in b.values())
        return sum(v * b[k] for k, v in a.items()) / size**0.5 if size else 0

    ranked = sorted((-round(cosine(vector(p), vector(norm)), 4), p) for p in phrases)[:top_n]
    return [(i + 1, p, pytest.approx(-s, abs=2e-4)) for i, (s, p) in enumerate(ranked)]


def trigrams(s):
    return Counter(s[i : i + 3] for i in range(len(s) - 2))


def letters(s):
    return Counter(c for c in s if c in "abcdefghijklmnopqrstuvwxyz")


def letter_model(texts):
    """A dense model made up for the test: how often each letter occurs."""
    return [[t.count(c) for c in "abcdefghijklmnopqrstuvwxyz"] for t in texts]


TEXTS = ["The new QuarkDB release is out: quarkdb release notes!", "a of the", "ok", "Ｆｕｌｌ width café, 100% naïve \U0001F600", None, "", "ab ab ab cd"]


@pytest.mark.parametrize(("model", "vector", "ngram", "top_n"), [(None, trigrams, (1, 2), 5), (letter_model, letters, (1, 3), 4), (letter_model, letters, (2, 2), 50)])
def test_phrases_and_scores(spark, model, vector, ngram, top_n):
    posts = spark.createDataFrame(list(enumerate(TEXTS)), "pk_id long, text string")
    options = {"ngram": ngram, "top_n": top_n, "batch_size": 3} | ({"model": model} if model else {})
    found = {}
    for r in extract_keywords_by_embedding(posts, **options).orderBy("pk_id", "rank").collect():
        found.setdefault(r["pk_id"], []).append((r["rank"], r["entity"], r["score"]))
    assert found == {i: want for i, t in enumerate(TEXTS) if t and (want := plain(t, vector, ngram, top_n))}


def test_every_english_post_with_a_candidate(spark, sf0001):
    texts = {r["pk_id"]: r["text"] for r in silver.current_posts(spark, sf0001).where("lang = 'en' and text is not null").collect()}
    found = {}
    for r in keyphrases.extract_keywords_by_embedding(spark, sf0001).orderBy("pk_id", "rank").collect():
        found.setdefault(r["pk_id"], []).append((r["rank"], r["score"]))
    want = {i: [(r, s) for r, _, s in p] for i, t in texts.items() if (p := plain(t, trigrams, (1, 2), 5))}
    assert found == want


def test_a_model_that_loses_strings_fails(spark):
    posts = spark.createDataFrame([(1, "some words here")], "pk_id long, text string")
    with pytest.raises(Exception, match="vectors for"):
        extract_keywords_by_embedding(posts, lambda texts: [[1.0]]).collect()
