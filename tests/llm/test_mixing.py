"""Learning domains from a sample costs the same however many parts the texts come in."""

from postwave.llm import mixing


def test_the_classifier_learns_from_few_parts(spark, monkeypatch):
    parts = []

    class Counted(mixing.LogisticRegression):
        def fit(self, dataset, params=None):
            parts.append(dataset.rdd.getNumPartitions())
            return super().fit(dataset, params)

    monkeypatch.setattr(mixing, "LogisticRegression", Counted)
    docs = spark.createDataFrame([(i, "red apple" if i % 2 else "blue sky") for i in range(60)], "doc_id long, text string").repartition(40)
    labels = spark.createDataFrame([(i, "fruit" if i % 2 else "air") for i in range(60)], "doc_id long, domain string")
    found = mixing.learn_domains(docs, labels)
    assert parts[0] <= mixing.SAMPLE_PARTS
    count, share = found.probabilities(["apple red red", None, "unknown words", "sky"])
    assert count.tolist() == [3, 0, 2, 1] and share[0, 1] > 0.9 and share[3, 0] > 0.9
