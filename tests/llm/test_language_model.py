"""The interpolated language model against plain counts, and on texts it has not seen."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from postwave.llm.language_model import STEPS, learn_weights, score_texts


def chained_texts(rng, n):
    """Made-up texts in which each word mostly decides the next."""
    texts = []
    for _ in range(n):
        words = [rng.randrange(50)]
        for _ in range(rng.randint(1, 60)):
            words.append((words[-1] * 7 + 1) % 50 if rng.random() < 0.8 else rng.randrange(50))
        texts.append(" ".join(f"W{w}" for w in words))
    return texts


def test_scores_against_plain_counts(spark):
    rng = random.Random(9)
    texts = [*chained_texts(rng, 600), None, "", " \n", "never seen", "w1", "w1"]
    rows = [(i, t, i % 5 != 0 if i % 11 else None, 1.0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score double")
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for r, t in zip(rows, tokens, strict=True) if r[2] for w in t)
    total, kinds = sum(counts.values()), len(counts)
    for order in (2, 3):
        found = {r["doc_id"]: r for r in score_texts(docs, "learn", order=order).collect()}
        assert len(found) == len(texts)
        for i, t in enumerate(tokens):
            r = found[i]
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(t), sum(counts[w] > 0 for w in t), total)
            assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in t))
            assert r["score"] < 0
        unseen = [found[i] for i in range(600) if not rows[i][2]]
        # One next word has four fifths of the probability, so most of a word's surprise goes.
        assert sum(r["score"] for r in unseen) > 0.5 * sum(r["base_score"] for r in unseen)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", False), (2, None, None)], "doc_id long, text string, learn boolean")
    assert {(r["n_known"], r["train_tokens"], r["score"], r["base_score"]) for r in score_texts(docs, "learn").collect()} == {(0, 0, 0.0, 0.0)}
    assert score_texts(docs.where("false"), "learn").count() == 0


def test_weights_reach_the_highest_likelihood():
    rng = np.random.default_rng(2)
    level = rng.integers(0, 60, (2, 500))
    n = rng.integers(1, 2000, 500)
    cell = (5 << 9 | level[0]) << 15 | (3 << 9 | level[1])
    one, two = np.where(level > 0, np.exp2((1 - level) / STEPS), 0)

    def likelihood(a, b):
        return float(n @ np.log(b * two + (1 - b) * (a * one + (1 - a) / 1001)))

    weights = learn_weights(cell, n, 2, 1000)
    best = max(likelihood(a, b) for a in np.linspace(0.01, 0.99, 50) for b in np.linspace(0.01, 0.99, 50))
    assert likelihood(weights[0, 5], weights[1, 3]) >= best - 1e-4 * abs(best)
