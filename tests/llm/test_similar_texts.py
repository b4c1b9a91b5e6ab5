"""The similarity join against comparing all pairs."""

import random

from postwave.llm.similar_texts import keep_one_of_each, similar_groups


def made_up_texts():
    """Random words with exact copies, near copies, a shared passage and odd rows."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    texts = []
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.choice([3, 20, 120, 400]))
        if i % 4 == 0:
            words += passage
        texts.append(" ".join(words))
        for _ in range(i % 5):
            near = list(words)
            for _ in range(rng.randint(0, 4)):
                near[rng.randrange(len(near))] = rng.choice(vocabulary)
            texts.append(" ".join(near).upper())
    return [*texts, None, "", " \n\t", "one", "One", "two words", texts[0], texts[0] + "\n"]


def shingle_sets(texts, n):
    for text in texts:
        words = (text or "").lower().split()
        yield {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected_groups(texts, n, percent):
    sets = list(shingle_sets(texts, n))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_groups_equal_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for n, percent in ((4, 85), (5, 80)):
        found = {r[0]: (r[1], r[2]) for r in similar_groups(docs, words=n, percent=percent).collect()}
        assert found == expected_groups(texts, n, percent)


def test_one_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(50))
    rows = [(3, long, 1), (2, long + " more", 2), (2, long + " more", 2), (7, None, 3), (8, "", 4), (None, "a null id", 5), (9, "alone", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shingles int")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["shingles"] for r in kept.collect()) == [2, 3, 4, 5, 6]
    assert keep_one_of_each(docs.where("false")).count() == 0
