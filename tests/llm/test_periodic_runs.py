"""Runs against a brute-force search of all stretches and periods."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postwave.llm.periodic_runs import CommonExtensions, find_runs, strongest_run


def all_runs(words, least, repeats):
    """Every period in turn: maximal stretches that agree with themselves one period on, by smallest period."""
    found = {}
    for p in range(1, len(words) // repeats + 1):
        s = 0
        while s + p < len(words):
            e = s
            while e + p < len(words) and words[e] == words[e + p]:
                e += 1
            if e > s and e + p - s >= max(least, repeats * p):
                found.setdefault((s, e + p - s), p)
            s = max(e, s) + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def collapse(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    """Random words over small and large vocabularies, with repeated stretches inside one another, and odd rows."""
    rng = random.Random(11)
    texts = []
    for i in range(150):
        vocabulary = [f"w{k}" for k in range(rng.choice([1, 2, 3, 50]))]
        words = rng.choices(vocabulary, k=rng.choice([5, 40, 90]))
        for _ in range(i % 4):
            piece = rng.choices([*vocabulary, "x", "y"], k=rng.randint(1, 25))
            words += piece * rng.randint(2, 6) + piece[: rng.randint(0, len(piece))]
        texts.append("  ".join(words))
    return [*texts, None, "", " \n", "one", "a b " * 30, "A a " * 30 + "\n", "a " * 2000]


@pytest.mark.parametrize(("least", "repeats"), [(24, 3), (5, 2)])
def test_runs_equal_all_stretches(spark, least, repeats):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int").coalesce(2)
    found = {r["doc_id"]: r for r in find_runs(docs, least=least, repeats=repeats).withColumn("best", strongest_run(F.col("runs"))).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        want = all_runs(words, least, repeats)
        assert [tuple(r) for r in found[i]["runs"]] == want
        assert found[i]["n_words"] == len(words) and found[i]["collapsed"] == collapse(words, want)
        best = max(want, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert (found[i]["best"] and tuple(found[i]["best"])) == best


def test_empty_table_has_no_runs(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_common_extensions_of_all_places():
    rng = np.random.default_rng(3)
    word = np.append(np.repeat(rng.integers(0, 2, 60), rng.integers(1, 5, 60)), 9)
    extend = CommonExtensions(word)
    i, j = (x.ravel() for x in np.meshgrid(np.arange(len(word)), np.arange(len(word))))
    i, j = i[i != j], j[i != j]
    want = [next(t for t in range(len(word)) if max(a, b) + t == len(word) or word[a + t] != word[b + t]) for a, b in zip(i, j, strict=True)]
    assert extend(i, j).tolist() == want
