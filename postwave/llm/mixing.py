"""Mixing documents so that their domains get given shares of all tokens.

A classifier learned from a labelled table gives each document a probability
for each domain.  Every document then gets a rate, the expected number of
times it is used.  The rates solve a nonnegative least-squares problem: the
expected tokens of each domain should equal its target.  It is solved by
projected gradient steps, each one pass over a narrow table that returns one
number per domain.  A rate follows from the document's probabilities and the
few gradients so far, so no state is kept between passes.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.llm.words import slices
from postwave.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The classifier learns from at most this many labelled documents.
SAMPLE_TEXTS = 4_000
SAMPLE_PARTS = 8
VOCABULARY = 20_000


@dataclass
class DomainClassifier:
    """Logistic regression on which words occur in a text."""

    domains: list[str]
    weights: dict[str, np.ndarray]
    intercept: np.ndarray

    @cached_property
    def _number(self) -> dict[str, int]:
        return {word: i for i, word in enumerate(self.weights)}

    @cached_property
    def _table(self) -> np.ndarray:
        return np.array(list(self.weights.values()))

    def probabilities(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Word count of each text, and its probability for each domain."""
        count, held = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        known: list[int] = []
        for i, text in enumerate(texts):
            words = (text or "").split()
            count[i], before = len(words), len(known)
            known.extend(self._number[word] for word in self._number.keys() & set(words))
            held[i] = len(known) - before
        score = np.tile(self.intercept, (len(texts), 1))
        if known:
            row, weights = np.repeat(np.arange(len(texts)), held), self._table[known]
            score += np.stack([np.bincount(row, w, len(texts)) for w in weights.T], axis=1)
        if not self.domains:
            return count, score
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return count, score / score.sum(axis=1, keepdims=True)


def learn_domains(docs: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", domain: str = "domain",
                  sample_texts: int = SAMPLE_TEXTS) -> DomainClassifier:
    """Fit the classifier on at most ``sample_texts`` labelled ids, chosen by hash.

    ``labelled`` has a row per id with its domain; nulls and texts without
    words are left out, and an id with several labels counts for each.  With
    nothing to learn from, the classifier knows no domains.
    """
    ids = labelled.select(F.col(doc_id).alias("id"), F.col(domain).alias("domain")).dropna()
    sample = ids.orderBy(F.xxhash64("id", "domain"), "id", "domain").limit(sample_texts)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where(F.col("text").rlike(r"\S")).join(F.broadcast(sample), "id").checkpoint()
    # The sample is small, but comes in as many parts as all texts; each of the many passes would visit them all.
    rows = rows.coalesce(SAMPLE_PARTS).checkpoint()
    learned = rows.count()
    if learned == 0:
        return DomainClassifier([], {}, np.zeros(0))
    index = StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc").fit(rows)
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\s+", toLowercase=False).transform(index.transform(rows))
    counter = CountVectorizer(inputCol="tokens", outputCol="features", binary=True, minDF=3 if learned >= 30 else 1, vocabSize=VOCABULARY).fit(tokens)
    model = LogisticRegression(family="multinomial", regParam=0.002, maxIter=60).fit(counter.transform(tokens))
    weights = model.coefficientMatrix.toArray().T
    return DomainClassifier(index.labels, dict(zip(counter.vocabulary, weights, strict=True)), model.interceptVector.toArray())


def _least(share: np.ndarray, kept: int | None) -> np.ndarray:
    """The lowest rate of each document: one if the kept domain is its likeliest, else zero."""
    return np.zeros(len(share)) if kept is None else (share.argmax(axis=1) == kept).astype(np.float64)


def _rates(share: np.ndarray, steps: list[np.ndarray], kept: int | None = None) -> np.ndarray:
    """Rates after all gradient steps, from one, never below the lowest."""
    rate, least = np.ones(len(share)), _least(share, kept)
    for step in steps:
        rate = np.maximum(least, rate - share @ step)
    return rate


def _shares(batch: pa.RecordBatch, domains: int) -> np.ndarray:
    return batch.column("shares").flatten().to_numpy().reshape(len(batch), domains)


@dataclass
class Mixture:
    """A classifier and the gradient steps that turn its probabilities into rates."""

    classifier: DomainClassifier
    steps: list[np.ndarray]
    # Number of the domain whose documents are all used.
    kept: int | None = None
    # Share of all tokens that each domain gets at these rates.
    reached: dict[str, float] = field(default_factory=dict)

    def sample(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """The documents with all columns, each as many times as its rate says.

        The fraction of a rate is decided by the text's checksum, so a repeated
        run takes the same documents.
        """
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, text):
                    texts = part.column(text).to_pylist()
                    rate = _rates(self.classifier.probabilities(texts)[1], self.steps, self.kept)
                    yield part.take(pa.array(np.repeat(np.arange(len(part)), copies(rate, _draws(texts)))))

        return docs.mapInArrow(run, docs.schema)


def _draws(texts: list[str | None]) -> np.ndarray:
    return np.array([zlib.crc32((t or "").encode("utf-8", "surrogatepass")) for t in texts], np.int64)


def copies(rate: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Whole numbers whose expectation is the rate, for draws below 2**32; a rate within a hundredth of a whole number is that."""
    near = np.abs(rate - np.round(rate)) < 0.01
    rate = np.where(near, np.round(rate), rate)
    return (np.floor(rate) + (draw / 2**32 < rate % 1)).astype(np.int64)


def fit_mixture(docs: DataFrame, classifier: DomainClassifier, weights: dict[str, float], doc_id: str = "doc_id", text: str = "text",
                total_tokens: float | None = None, tolerance: float = 1e-3, max_steps: int = 200,
                keep: str | None = None, strict: bool = True) -> tuple[Mixture, DataFrame]:
    """Rates for all documents whose expected tokens per domain match ``weights``.

    Returns the mixture and one row per document: its id, ``n_tokens``,
    ``shares`` (in the order of the classifier's domains), ``rate`` and
    ``copies``.  Without ``total_tokens`` the mix is the largest that repeats no
    domain.  With ``keep``, the mix has all tokens of that domain, each document
    for which it is the likeliest is used at least once, and the other weights
    are upper bounds: scarce domains are not repeated, and what the kept
    documents themselves hold of a domain always stays.  Null and empty texts
    have no tokens and no effect on the fit.
    A classifier without domains leaves all rates at one.
    When the targets are not met within ``tolerance`` after ``max_steps``
    steps, for instance because no document has the domain, ``strict`` raises
    ``ValueError``; otherwise the last rates hold, and ``reached`` of the
    mixture tells what they give.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    domains = len(classifier.domains)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    id_type = dict(rows.dtypes)["id"]

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").to_pylist()
                count, share = classifier.probabilities(texts)
                yield pa.record_batch({"id": part.column("id"), "n_tokens": count, "draw": _draws(texts),
                                       "shares": pa.array(list(share), pa.list_(pa.float64()))})

    scored = rows.mapInArrow(classify, f"id {id_type}, n_tokens long, draw long, shares array<double>").checkpoint()
    # The scores are far smaller than the texts, so a pass over them needs no more tasks than can run at once.
    narrow = scored.coalesce(max(8, docs.sparkSession.sparkContext.defaultParallelism))

    kept = classifier.domains.index(keep) if keep else None

    def expected(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each domain at the rates after ``steps``, and at the lowest rates."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, least = np.zeros(domains), np.zeros(domains)
            for batch in batches:
                share, count = _shares(batch, domains), batch.column("n_tokens").to_numpy()
                total += (_rates(share, steps, kept) * count) @ share
                least += (_least(share, kept) * count) @ share
            yield pa.record_batch({"domain": np.arange(domains), "tokens": total, "least": least})

        sums = narrow.mapInArrow(run, "domain long, tokens double, least double").groupBy("domain").agg(F.sum("tokens"), F.sum("least")).collect()
        found = np.array(sorted(map(tuple, sums))) if sums else np.zeros((domains, 3))
        return found[:, 1], found[:, 2]

    mass, least = expected([])
    wanted = np.array([weights.get(d, 0.0) for d in classifier.domains])
    wanted = wanted / max(wanted.sum(), 1e-300)
    if total_tokens is None:
        full = wanted > 0 if kept is None else np.arange(domains) == kept
        total_tokens = min((mass[full] / wanted[full]).tolist(), default=0.0)
    target = wanted * total_tokens
    bounded = np.full(domains, kept is not None)
    if kept is not None:
        bounded[kept] = False
        # Repeating the kept documents alone must be within the bounds, so that rates always exist.
        target = np.maximum(target, np.where(bounded, least * max(1.0, target[kept] / max(1.0, least[kept])), 0))

    def miss(tokens: np.ndarray) -> np.ndarray:
        return np.where(bounded, np.maximum(0, tokens - target), tokens - target)

    steps: list[np.ndarray] = []
    tokens = mass
    error = miss(mass)
    while np.abs(error).max(initial=0) > tolerance * max(1.0, total_tokens):
        if len(steps) == max_steps and not strict:
            break
        if len(steps) == max_steps:
            raise ValueError(f"domains miss their targets by {dict(zip(classifier.domains, error, strict=True))} tokens")
        steps.append(error / np.maximum(mass, 1))
        tokens = expected(steps)[0]
        error = miss(tokens)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rate = _rates(_shares(batch, domains), steps, kept)
            use = copies(rate, batch.column("draw").to_numpy())
            yield pa.record_batch({"id": batch.column("id"), "n_tokens": batch.column("n_tokens"), "shares": batch.column("shares"),
                                   "rate": rate, "copies": use})

    result = scored.mapInArrow(decide, f"id {id_type}, n_tokens long, shares array<double>, rate double, copies long")
    reached = dict(zip(classifier.domains, (tokens / max(1.0, tokens.sum())).tolist(), strict=True))
    return Mixture(classifier, steps, kept, reached), result.withColumnRenamed("id", doc_id)
