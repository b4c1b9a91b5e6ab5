"""Stretches of text that repeat themselves, found exactly.

A run is a stretch of consecutive words that agree with the words one period
further on, several times over, and that no neighbouring word extends.  For
each period the words are looked at on a grid as wide as the shortest run
allows, so a text of n words needs about n log n looks.  Where a few words on
the grid agree with those one period on, the stretch is extended both ways by
common-extension queries.  These sort only the suffixes at a difference cover:
any two places are at most a few words before two places of the cover at once,
whose common extension is a range minimum over the sorted suffixes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwave.llm.words import mix, slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each difference modulo 13 is one between two of these numbers.
MODULUS, COVER = 13, (0, 1, 3, 9)
# Queries answered at once.
QUERIES = 1_000_000


def _dense(order: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """Ranks from one on, given the sorted order and where a new value begins in it."""
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(fresh)
    return rank


class CommonExtensions:
    """How far the words from two places on agree.

    ``word`` holds numbers; its last one must occur once, and so must one
    between any two texts that lie in it.
    """

    def __init__(self, word: np.ndarray) -> None:
        self.word = np.append(word, np.full(MODULUS, -1))
        n = len(word)
        counts = [len(range(c, n, MODULUS)) for c in COVER]
        place = np.concatenate([np.arange(c, n, MODULUS) for c in COVER])
        self.base = np.full(MODULUS, -1)
        self.base[list(COVER)] = np.cumsum(counts) - counts
        ends = np.repeat(np.cumsum(counts), counts)
        number = np.arange(len(place))
        # How far two places must move for both to be in the cover.
        sampled = np.isin(np.arange(2 * MODULUS) % MODULUS, COVER)
        self.shift = np.array([[next(d for d in range(MODULUS) if sampled[a + d] and sampled[b + d]) for b in range(MODULUS)] for a in range(MODULUS)])

        # Order by the first words, several of them packed into one number, then by twice as many each time.
        bits = int(word.max() + 2).bit_length()
        packed = []
        for first in range(0, MODULUS, 62 // bits):
            key = np.zeros(len(place), np.int64)
            for t in range(first, min(MODULUS, first + 62 // bits)):
                key = (key << bits) | (self.word[place + t] + 1)
            packed.append(key)
        order = np.lexsort(packed[::-1])
        fresh = np.ones(len(place), bool)
        fresh[1:] = np.any([k[order[1:]] != k[order[:-1]] for k in packed], axis=0)
        levels = [_dense(order, fresh)]
        step = 1
        while levels[-1].max() < len(place):
            rank = levels[-1]
            later = np.where(number + step < ends, rank[np.minimum(number + step, len(place) - 1)], 0)
            key = rank * (len(place) + 1) + later
            order = np.argsort(key)
            fresh[1:] = key[order[1:]] != key[order[:-1]]
            levels.append(_dense(order, fresh))
            step *= 2
        self.rank = levels[-1] - 1

        # Common extension of neighbours in the order, by halving steps and then word by word.
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(a), np.int64)
        for k in range(len(levels) - 2, -1, -1):
            equal = levels[k][a] == levels[k][b]
            a[equal] += 1 << k
            b[equal] += 1 << k
            shared[equal] += MODULUS << k
        a, b, equal = place[a], place[b], np.ones(len(a), bool)
        for t in range(MODULUS):
            equal &= self.word[a + t] == self.word[b + t]
            shared += equal
        self.least = np.zeros((max(1, len(shared).bit_length()), len(shared)), np.int64)
        self.least[0] = shared
        for k in range(1, len(self.least)):
            width = len(shared) - (1 << k) + 1
            self.least[k, :width] = np.minimum(self.least[k - 1, :width], self.least[k - 1, 1 << (k - 1) :][:width])

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of words that agree from ``i`` and ``j`` on; the two must differ."""
        shift = self.shift[i % MODULUS, j % MODULUS]
        out = np.zeros(len(i), np.int64)
        going = np.ones(len(i), bool)
        for t in range(int(shift.max(initial=0))):
            asked = np.flatnonzero(going & (t < shift))
            equal = self.word[i[asked] + t] == self.word[j[asked] + t]
            out[asked] += equal
            going[asked[~equal]] = False
        on = np.flatnonzero(going)
        a, b = (self.rank[self.base[x % MODULUS] + x // MODULUS] for x in (i[on] + shift[on], j[on] + shift[on]))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        out[on] += np.minimum(self.least[level, low], self.least[level, high - (1 << level)])
        return out


def repeating_places(word: np.ndarray, length: np.ndarray, least: int, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods, at least one of each run, where a few words agree with those one period on.

    The texts lie in ``word`` by falling ``length``, each followed by a
    number of its own.
    """
    window = max(1, min(4, least // 4))
    marks = np.zeros(max(0, len(word) - window + 1), np.uint64)
    for t in range(window):
        marks = mix(marks + word[t : t + len(marks)].astype(np.uint64) + np.uint64(1))
    reach = np.cumsum(length + 1)
    places, periods = [], []
    for period in range(1, int(length.max(initial=0)) // repeats + 1):
        shortest = max(least, repeats * period)
        texts = int(np.searchsorted(-length, -shortest, "right"))
        if texts == 0:
            break
        grid = shortest - period - window + 1
        end = min(len(marks), int(reach[texts - 1]))
        hit = np.flatnonzero(marks[: end - period : grid] == marks[period:end:grid])
        if len(hit):
            places.append(hit * grid)
            periods.append(np.full(len(hit), period))
    return (np.concatenate(places), np.concatenate(periods)) if places else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def runs_of_texts(word: np.ndarray, length: np.ndarray, least: int = 24, repeats: int = 3) -> np.ndarray:
    """All runs as rows ``text, start, length, period``, by text, start and period.

    ``word`` holds the numbered words of all texts one after another, and
    ``length`` the number of words in each.
    """
    found = np.zeros((0, 4), np.int64)
    order = np.argsort(-length, kind="stable")
    order = order[length[order] >= least]
    if len(order) == 0:
        return found

    def laid_out(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words of some texts, each with a number of its own behind it, and where each text begins."""
        begin = np.cumsum(length[texts] + 1) - length[texts] - 1
        text = np.repeat(np.arange(len(texts)), length[texts] + 1)
        at = np.arange(len(text)) - begin[text]
        source = (np.cumsum(length) - length)[texts][text] + at
        apart = at == length[texts][text]
        return np.where(apart, word.max() + 1 + text, word[np.minimum(source, len(word) - 1)]), begin

    laid, begin = laid_out(order)
    place, period = repeating_places(laid, length[order], least, repeats)
    if len(place) == 0:
        return found
    # Only texts that may hold a run are sorted.
    text = np.searchsorted(begin, place, "right") - 1
    held, text_of = np.unique(text, return_inverse=True)
    texts = order[held]
    offset = place - begin[text]
    laid, begin = laid_out(texts)
    first = np.append(laid.max() + 1, laid)
    ahead, back = CommonExtensions(first), CommonExtensions(first[::-1])
    for at in range(0, len(place), QUERIES):
        part = slice(at, at + QUERIES)
        i = begin[text_of[part]] + offset[part] + 1
        j = i + period[part]
        start = i - back(len(first) - i, len(first) - j)
        size = j + ahead(i, j) - start
        whole = size >= np.maximum(least, repeats * period[part])
        rows = np.stack([texts[text_of[part]], start - 1 - begin[text_of[part]], size, period[part]], axis=1)[whole]
        found = np.concatenate([found, rows])
        # A stretch also repeats at multiples of its period; the smallest counts.
        found = found[np.lexsort((found[:, 3], found[:, 2], found[:, 1], found[:, 0]))]
        found = found[np.append(True, (found[1:, :3] != found[:-1, :3]).any(axis=1))] if len(found) else found
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def _search(texts: pa.Array, least: int, repeats: int) -> dict[str, pa.Array]:
    """Word counts, runs and collapsed texts."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words, row = lists.flatten(), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(words), 0)
    words, row = words.filter(real), row.filter(real).to_numpy().astype(np.int64)
    length = np.bincount(row, minlength=len(texts))
    number = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    runs = runs_of_texts(number, length, least, repeats) if len(number) else np.zeros((0, 4), np.int64)

    begin = np.cumsum(length) - length
    start = begin[runs[:, 0]] + runs[:, 1]
    change = np.zeros(len(number) + 1, np.int64)
    np.add.at(change, start + runs[:, 3], 1)
    np.add.at(change, start + runs[:, 2], -1)
    kept = np.cumsum(change)[:-1] == 0

    def offsets(owner: np.ndarray) -> pa.Array:
        return pa.array(np.append(0, np.cumsum(np.bincount(owner, minlength=len(texts)))).astype(np.int32))

    return {
        "n_words": pa.array(length.astype(np.int64)),
        "runs": pa.ListArray.from_arrays(offsets(runs[:, 0]), pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])),
        "collapsed": pc.binary_join(pa.ListArray.from_arrays(offsets(row[kept]), words.filter(pa.array(kept))), " ")}


def find_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 24, repeats: int = 3) -> DataFrame:
    """One row per document row: its id, ``n_words``, ``runs`` and ``collapsed``.

    Words are divided by ASCII white space and compared exactly.  ``runs``
    lists start (word number from zero), length and smallest period of every
    run of at least ``least`` words and ``repeats`` periods, by start and then
    period.  ``collapsed`` is the text with one period of each run left, its
    words joined by single spaces.  Null texts and texts without words have no
    runs and collapse to an empty text.  Other columns are left out.
    """
    if repeats < 2 or least < 2:
        raise ValueError("a run needs two words and two periods at least")
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.record_batch({"id": part.column("id")} | _search(part.column("text"), least, repeats))

    out = f"id {dict(rows.dtypes)['id']}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(run, out).withColumnRenamed("id", doc_id)


def strongest_run(runs: Column) -> Column:
    """The run with most periods for its length; the first of equals, null without runs."""
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    return F.aggregate(runs, none, lambda best, r: F.when(
        best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best))
