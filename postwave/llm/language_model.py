"""Scoring texts with an n-gram language model by deleted interpolation.

The probability of a word mixes its relative frequencies after the last
words, after fewer of them, and on its own.  How much each length counts
depends on how often its context was seen: contexts fall into buckets by the
power of two of their frequency.  The weights of the buckets are learned by
expectation-maximisation on held-out texts, whose own counts are taken off the
counts of the corpus.

All n-grams of all texts count, so the model grows with the corpus.  No task
holds it whole: blocks of texts ask for the totals of the n-grams they hold.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.llm.corpus_totals import QUESTIONS, answer, answers_of_block, block_count, distinct_keys, parts_of, questions
from postwave.llm.words import mix, slices, word_hashes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Words in the longest n-gram.
ORDER = 2
# One block in so many is held out to learn the weights.
HELD_OUT = 8
BUCKETS = 64
PASSES = 60
# Held-out words are tallied by bucket and frequency, frequencies to an eighth of a power of two.
STEPS = 8
END = np.uint64(1)
END_GRAM = mix(np.array([END]))


def ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """For each word and text end: its text, its place there, and the keys of the n-grams that end at it.

    An n-gram may begin with the end of the text before.  The lowest two bits
    of a key tell the number of words; it is zero where a text has too few.
    """
    words, row = word_hashes(texts)
    token = np.full(len(words) + len(texts), END)
    token[np.arange(len(words)) + row] = words
    count = np.bincount(row, minlength=len(texts)) + 1
    row = np.repeat(np.arange(len(texts)), count)
    place = np.arange(len(token)) - np.repeat(np.cumsum(count) - count, count)
    gram, keys = mix(token), []
    for n in range(1, order + 1):
        if n > 1:
            before = np.append(END_GRAM, gram[:-1]) if n == 2 else np.append(np.uint64(0), gram[:-1])
            gram = mix(before * np.uint64(0x100000001B3) + token)
        keys.append(np.where(place >= n - 2, (gram & ~np.uint64(3)) | np.uint64(n), np.uint64(0)))
    return row, place, keys


def _ask(parts: int, order: int):
    """The distinct n-grams of a block, each with its count in the texts to learn from."""
    def run(table: pa.Table) -> pa.Table:
        known, learned = [], []
        for part in parts_of(table, lambda b: slices(b, "text")):
            row, _, keys = ngrams(part.column("text"), order)
            learn = part.column("learn").to_numpy(zero_copy_only=False).astype(bool)[row]
            known.extend(distinct_keys(k) for k in keys)
            learned.extend(k[learn] for k in keys)
        keys = distinct_keys(np.concatenate(known))
        counts = np.bincount(np.searchsorted(keys, np.concatenate(learned)), minlength=len(keys))
        return questions(table["block"][0].as_py(), keys, counts, parts)
    return run


def _sums(keys: np.ndarray, totals: np.ndarray) -> dict[str, np.ndarray]:
    """Tokens and distinct words among a part's n-grams."""
    single = totals[(keys & np.uint64(3)) == 1]
    return {"tokens": single.sum().astype(np.int64), "words": np.count_nonzero(single) + np.zeros((), np.int64)}


class _Block:
    """The n-gram totals that a block was sent, for looking up its own texts."""

    def __init__(self, texts: pa.Table, answers: pa.Table, order: int) -> None:
        self.order = order
        self.parts = [(part, *ngrams(part.column("text"), order)) for part in parts_of(texts, lambda b: slices(b, "text"))]
        self.keys = distinct_keys(np.concatenate([distinct_keys(k) for _, _, _, keys in self.parts for k in keys]))
        self.totals = answers_of_block(answers).astype(np.int64)
        self.tokens = int(answers["tokens"].to_numpy().sum())
        self.words = int(answers["words"].to_numpy().sum())
        self.totals[self.keys == 0] = 0

    def delete_own(self) -> None:
        """Take the block's own texts off all counts."""
        for part, row, _, keys in self.parts:
            learn = part.column("learn").to_numpy(zero_copy_only=False).astype(bool)[row]
            for k in keys:
                np.subtract.at(self.totals, np.searchsorted(self.keys, k[learn & (k > 0)]), 1)
            self.tokens -= int(learn.sum())

    def estimates(self, place: np.ndarray, keys: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
        """For each length of n-gram: the counts, the relative frequencies, and the buckets of the contexts."""
        counts = [self.totals[np.searchsorted(self.keys, k)] for k in keys]
        end = np.searchsorted(self.keys, (END_GRAM[0] & ~np.uint64(3)) | np.uint64(1))
        shares, buckets = [], []
        for n, count in enumerate(counts, 1):
            if n == 1:
                context = np.full(len(count), self.tokens)
            else:
                context = np.append(0, counts[n - 2][:-1])
                context[place == 0] = self.totals[end] if n == 2 else 0
            shares.append(count / np.maximum(context, 1))
            buckets.append(np.frexp(context.astype(np.float64))[1])
        return counts, shares, buckets


def _tally(order: int):
    """Held-out words by bucket and rounded frequency of each length."""
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if len(texts) == 0 or texts["block"][0].as_py() % HELD_OUT:
            return pa.table({"cell": np.zeros(0, np.int64), "n": np.zeros(0, np.int64), "words": np.zeros(0, np.int64)})
        block = _Block(texts, answers, order)
        block.delete_own()
        cells = []
        for part, row, place, keys in block.parts:
            learn = part.column("learn").to_numpy(zero_copy_only=False).astype(bool)[row]
            cell = np.zeros(len(row), np.int64)
            _, shares, buckets = block.estimates(place, keys)
            for share, bucket in zip(shares, buckets, strict=True):
                # Zero for a word never seen there.
                level = np.where(share > 0, 1 - np.round(STEPS * np.log2(np.where(share > 0, share, 1))), 0).astype(np.int64)
                cell = (cell << 15) | (bucket << 9) | np.minimum(level, 511)
            cells.append(cell[learn])
        cell, n = np.unique(np.concatenate(cells), return_counts=True)
        return pa.table({"cell": cell, "n": n, "words": np.full(len(cell), block.words)})
    return run


def learn_weights(cell: np.ndarray, n: np.ndarray, order: int, words: int) -> np.ndarray:
    """Weight of each length of n-gram against all shorter ones, for each context bucket.

    Expectation-maximisation over the tallied words: how much of each word's
    probability comes from each length, and how much was left to it.
    """
    shares, buckets = [], []
    for k in reversed(range(order)):
        code = (cell >> (15 * k)) & 0x7FFF
        level = code & 511
        shares.append(np.where(level > 0, np.exp2((1 - level) / STEPS), 0))
        buckets.append(code >> 9)
    weights = np.full((order, BUCKETS), 0.5)
    for _ in range(PASSES):
        used = [np.where(b > 0, w[b], 0) for w, b in zip(weights, buckets, strict=True)]
        below = [np.full(len(cell), 1 / (words + 1))]
        for w, share in zip(used, shares, strict=True):
            below.append(w * share + (1 - w) * below[-1])
        left = n / below[-1]
        for k in reversed(range(order)):
            own = np.bincount(buckets[k], left * used[k] * shares[k], BUCKETS)
            reached = np.bincount(buckets[k], left * below[k + 1], BUCKETS)
            left = left * (1 - used[k])
            weights[k] = (own + 1) / (reached + 2)
    return weights


def _learn(order: int):
    def run(cells: pa.Table) -> pa.Table:
        weights = learn_weights(cells["cell"].to_numpy(), cells["n"].to_numpy(), order, cells["words"][0].as_py())
        return pa.table({"weights": pa.array([weights.ravel().tolist()], pa.list_(pa.float64()))})
    return run


def _score(order: int):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        found = []
        if len(texts):
            given = answers["weights"][0].as_py()
            weights = np.array(given).reshape(order, BUCKETS) if given else np.full((order, BUCKETS), 0.5)
            block = _Block(texts, answers, order)
            for part, row, place, keys in block.parts:
                counts, shares, buckets = block.estimates(place, keys)
                chance = np.full(len(row), 1 / (block.words + 1))
                for w, share, bucket in zip(weights, shares, buckets, strict=True):
                    w = np.where(bucket > 0, w[bucket], 0)
                    chance = w * share + (1 - w) * chance
                base = (counts[0] + 1) / (block.tokens + block.words + 1)
                found.append(pa.table({
                    "id": part.column("id"), "n_tokens": np.bincount(row), "n_known": np.bincount(row, counts[0] > 0).astype(np.int64),
                    "train_tokens": np.full(len(part), block.tokens), "base_score": np.bincount(row, np.log10(base)),
                    "score": np.bincount(row, np.log10(chance))}))
        return pa.concat_tables(found) if found else None
    return run


def score_texts(docs: DataFrame, learn: str, doc_id: str = "doc_id", text: str = "text", order: int = ORDER) -> DataFrame:
    """One row per document row: its id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from the rows where the boolean column ``learn`` is true
    and scores all rows.  Tokens are words divided by ASCII white space, A-Z as
    a-z, and one end for each text; null and empty texts have just the end.
    ``n_known`` counts tokens seen in texts to learn from, which hold
    ``train_tokens`` tokens in all.  ``score`` is the log10 probability of the
    text, ``base_score`` the one of single words with one added to each count.
    With nothing to learn from, all words are equally likely.
    """
    if not 2 <= order <= 3:
        raise ValueError("order must be 2 or 3")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = block_count(size)
    rows = docs.select(
        F.pmod(F.xxhash64(F.col(doc_id), F.col(text)), F.lit(blocks)).alias("block"), F.col(doc_id).alias("id"), F.col(text).alias("text"),
        F.coalesce(F.col(learn), F.lit(False)).alias("learn"))
    asked = rows.groupBy("block").applyInArrow(_ask(blocks, order), QUESTIONS)
    answers = answer(asked, _sums, ", tokens long, words long")
    cells = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_tally(order), "cell long, n long, words long")
    weights = cells.groupBy("cell").agg(F.sum("n").alias("n"), F.max("words").alias("words")).groupBy().applyInArrow(_learn(order), "weights array<double>")
    schema = f"id {dict(rows.dtypes)['id']}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    weighted = answers.withColumn("weights", weights.scalar())
    found = rows.groupBy("block").cogroup(weighted.groupBy("block")).applyInArrow(_score(order), schema)
    return found.withColumnRenamed("id", doc_id)
