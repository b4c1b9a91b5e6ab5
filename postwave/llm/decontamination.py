"""Finding test questions inside training texts.

Test items are cut into parts and indexed by BM25 impact: for each word the
parts that hold it, in blocks that know their highest impact.  Impacts are
divided by the part's score for itself, so one threshold fits parts of any
length.  Each passage of each training text is a query.  Summed block maxima,
first of wide and then of narrow blocks, rule out almost all passages in bulk;
the rest walk the posting lists in WAND order and yield every part above the
threshold.  A hit counts once the item's
question, and its answer if it has one, overlap the text around the passage.

The index is split into shards of bounded size.  Every text meets every shard,
and nothing about the texts is shuffled or collected.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.llm.words import distinct, shingles, slices, word_hashes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

K1, B = 1.2, 0.75
# Words in one indexed part, and half the length of a queried passage.
PART = 48
# Items in one shard of the index, which each task holds in memory.
SHARD_ITEMS = 5_000
# Blocks of the first and of the second look at a passage.
BLOCKS = (32, 128)
OVERLAP_WORDS = 5


@dataclass
class Index:
    """One shard: sorted words, their postings, block maxima of both widths, and the items' words."""

    words: np.ndarray
    start: np.ndarray
    part: np.ndarray
    impact: np.ndarray
    wide: np.ndarray
    block_max: np.ndarray
    width: int
    item_of: np.ndarray
    # Words in one shingle of each item: fewer than usual for a short question.
    span: np.ndarray
    questions: list[np.ndarray]
    answers: list[np.ndarray]


def build_index(questions: pa.Array, answers: pa.Array) -> Index | None:
    """Index one shard of items; ``None`` when they hold no words."""
    word, item = word_hashes(questions, letters_only=True)
    if len(word) == 0:
        return None
    first = np.flatnonzero(np.append(True, item[1:] != item[:-1]))
    place = np.arange(len(item)) - np.repeat(first, np.diff(first, append=len(item)))
    length = np.bincount(item)[item]
    # The last part takes in what would be a short rest.
    piece = np.minimum(place // PART, np.maximum(0, length // PART - 1))
    _, part = np.unique(np.stack([item, piece]), axis=1, return_inverse=True)
    pairs, count = np.unique(np.stack([word, part.astype(np.uint64)]), axis=1, return_counts=True)
    words, at = np.unique(pairs[0], return_inverse=True)
    part = pairs[1].astype(np.int64)
    parts = part.max() + 1
    size = np.zeros(parts)
    np.add.at(size, part, count)
    held_by = np.bincount(at)
    rarity = np.log1p((parts - held_by + 0.5) / (held_by + 0.5))
    impact = rarity[at] * count * (K1 + 1) / (count + K1 * (1 - B + B * size[part] / size.mean()))
    own = np.zeros(parts)
    np.add.at(own, part, impact)
    impact = impact / own[part]
    maxima = []
    for blocks in BLOCKS:
        width = -(-parts // blocks)
        maxima.append(np.zeros((len(words), blocks), np.float32))
        np.maximum.at(maxima[-1], (at, part // width), impact.astype(np.float32))
    item_of = np.zeros(parts, np.int64)
    item_of[np.unique(np.stack([item, piece]), axis=1, return_inverse=True)[1]] = item

    def by_item(found: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
        hashes, rows = distinct(*found)
        return np.split(hashes, np.cumsum(np.bincount(rows, minlength=len(questions)))[:-1])

    return Index(words, np.searchsorted(at, np.arange(len(words) + 1)), part, impact, *maxima, width, item_of,
                 np.minimum(OVERLAP_WORDS, np.bincount(item, minlength=len(questions))),
                 by_item(shingles(word, item, OVERLAP_WORDS)), by_item(word_hashes(answers, letters_only=True)))


def search(index: Index, words: np.ndarray, live: np.ndarray, threshold: float) -> list[tuple[int, float]]:
    """Parts that reach ``threshold`` for the distinct ``words`` (numbers in the index), by block-max WAND.

    Lists are kept in order of their current part.  The first part at which
    the lists' highest impacts could add up to the threshold is the pivot;
    if the maxima of its block can't, the block is skipped, else the part is
    scored.  ``live`` tells which blocks can hold a result at all.
    """
    top = index.block_max[words].max(axis=1)
    lists = [[int(index.start[w]), int(index.start[w + 1]), float(m), int(w)] for w, m in zip(words, top, strict=True)]
    found = []
    while lists:
        lists.sort(key=lambda c: index.part[c[0]])
        bound, pivot = 0.0, None
        for c in lists:
            bound += c[2]
            if bound >= threshold - 1e-6:
                pivot = int(index.part[c[0]])
                break
        if pivot is None:
            break
        block = pivot // index.width
        ahead = [c for c in lists if index.part[c[0]] <= pivot]
        if live[block] and sum(float(index.block_max[c[3], block]) for c in lists) >= threshold - 1e-6:
            score, target = 0.0, pivot + 1
            for c in ahead:
                c[0] += int(np.searchsorted(index.part[c[0] : c[1]], pivot))
                if c[0] < c[1] and index.part[c[0]] == pivot:
                    score += float(index.impact[c[0]])
            if score >= threshold:
                found.append((pivot, score))
        else:
            target = (block + 1) * index.width
        for c in ahead:
            c[0] += int(np.searchsorted(index.part[c[0] : c[1]], target))
        lists = [c for c in lists if c[0] < c[1]]
    return found


def _share(wanted: np.ndarray, there: np.ndarray) -> float:
    return float(np.isin(wanted, there).mean()) if len(wanted) else 1.0


def match_texts(index: Index, texts: pa.Array, threshold: float, question: float, answer: float) -> list[tuple[int, int, float, float, float]]:
    """Hits as ``(row, item, score, question overlap, answer overlap)``, the best one for each row and item."""
    word, row = word_hashes(texts, letters_only=True)
    if len(word) == 0:
        return []
    at = np.minimum(np.searchsorted(index.words, word), len(index.words) - 1)
    known = np.flatnonzero(index.words[at] == word)
    begin = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    end = np.append(begin[1:], len(row))
    # A passage starts every PART words of a text and has twice as many.
    halves = -(-(end - begin) // PART)
    passage = np.repeat(np.cumsum(halves) - halves, end - begin) + (np.arange(len(row)) - np.repeat(begin, end - begin)) // PART
    opening = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
    later = known[passage[known] > (np.cumsum(halves) - halves)[np.searchsorted(begin, known, "right") - 1]]
    asked, of = distinct(np.append(at[known], at[later]).astype(np.uint64), np.append(passage[known], passage[later] - 1))
    asked = asked.astype(np.int64)
    for table in (index.wide, index.block_max):
        if len(asked) == 0:
            return []
        first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        bound = np.add.reduceat(table[asked], first, axis=0) >= threshold - 1e-4
        live = bound.any(axis=1)
        kept = np.repeat(live, np.diff(first, append=len(of)))
        asked, of, bound = asked[kept], of[kept], bound[live]
    if len(asked) == 0:
        return []
    best: dict[tuple[int, int], tuple[float, float, float]] = {}
    cuts = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
    for i, (c, d) in enumerate(zip(cuts, np.append(cuts[1:], len(of)), strict=True)):
        a = int(opening[of[c]])
        r = int(row[a])
        text = int(np.searchsorted(begin, a, "right")) - 1
        low, high = int(begin[text]), int(end[text])
        b = min(high, a + 2 * PART)
        for part, score in search(index, asked[c:d], bound[i], threshold):
            item = int(index.item_of[part])
            if (r, item) in best and best[r, item][0] >= score:
                continue
            reach = len(index.questions[item]) + len(index.answers[item]) + 2 * PART
            around = word[max(low, a - reach) : min(high, b + reach)]
            near = shingles(around, np.zeros(len(around), np.int64), int(index.span[item]))[0]
            q, s = _share(index.questions[item], near), _share(index.answers[item], around)
            if q >= question and s >= answer:
                best[r, item] = (score, q, s)
    return [(r, i, *v) for (r, i), v in sorted(best.items())]


class Decontamination:
    """An index over test items, for finding them in texts or dropping the texts that hold one.

    ``items`` has one row per item: an id, a question, and maybe an answer.
    Null questions and those without letters or digits match nothing; a null
    or empty answer asks for no overlap.  ``threshold`` is the least BM25
    score of a passage relative to the item part's score for itself;
    ``question`` and ``answer`` are the least shares of the question's
    five-word shingles (a shorter question is one shingle) and of the answer's words near the passage.
    """

    def __init__(self, items: DataFrame, item_id: str = "item_id", question: str = "text", answer: str | None = None,
                 threshold: float = 0.6, min_question: float = 0.5, min_answer: float = 0.5) -> None:
        self.limits = (threshold, min_question, min_answer)
        self.id_type = dict(items.dtypes)[item_id]
        asked = items.select(F.col(item_id).alias("item_id"), F.col(question).alias("question"),
                             (F.col(answer) if answer else F.lit(None).cast("string")).alias("answer")).where("question is not null")
        shards = 1 + asked.count() // SHARD_ITEMS
        shard = F.pmod(F.xxhash64("question", "answer"), F.lit(shards))
        self.shards = []
        for k in range(shards):
            rows = asked.where(shard == k).toArrow().combine_chunks()
            columns = [rows[c].combine_chunks() if len(rows) else pa.array([], pa.string()) for c in ("question", "answer")]
            index = build_index(*[c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns])
            if index:
                self.shards.append((items.sparkSession.sparkContext.broadcast(vars(index)), rows["item_id"].to_pylist()))

    def matches(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """``doc_id, item_id, score, question_overlap, answer_overlap``, one row per document row and item found in it.

        Documents without test items, without text or without words give no row.
        """
        rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
        schema = f"id {dict(rows.dtypes)['id']}, item_id {self.id_type}, score double, question_overlap double, answer_overlap double"
        found = [rows.mapInArrow(_find(index, names, self.limits), schema) for index, names in self.shards]
        if not found:
            return docs.sparkSession.createDataFrame([], schema).withColumnRenamed("id", doc_id)
        out = found[0]
        for more in found[1:]:
            out = out.unionByName(more)
        return out.withColumnRenamed("id", doc_id)

    def clean(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """The documents that hold no test item, with all columns as they were."""
        for index, _ in self.shards:
            docs = docs.mapInArrow(_drop(index, text, self.limits), docs.schema)
        return docs


def _find(shared, names: list, limits: tuple[float, float, float]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(**shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                hits = match_texts(index, part.column("text"), *limits)
                if hits:
                    row, item, score, question, answer = zip(*hits, strict=True)
                    yield pa.record_batch({
                        "id": part.column("id").take(pa.array(row)), "item_id": [names[i] for i in item], "score": score,
                        "question_overlap": question, "answer_overlap": answer})
    return run


def _drop(shared, text: str, limits: tuple[float, float, float]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(**shared.value)
        for batch in batches:
            for part in slices(batch, text):
                keep = np.ones(len(part), bool)
                keep[[hit[0] for hit in match_texts(index, part.column(text), *limits)]] = False
                yield part.filter(pa.array(keep))
    return run
