"""Aligning the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text into pieces of bytes.  Two tokens are linked where
their bytes overlap, and where both tokenizers end a token, the text falls
into groups that match as a whole.  All texts of a slice are walked at once:
one vector holds, for each text, its place in both token lists.  Every step
links the two current tokens and moves on in the list whose token ends first,
in both where they end together, which is a cut.  Finished texts leave the
vector.
"""

from __future__ import annotations

import hashlib
import json
import re
import secrets
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.llm.corpus_totals import answer, answers_of_block, distinct_keys, pack, pack_sorted, questions, unpack, unpack_sorted
from postwave.llm.words import slices
from postwave.session import scratch_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How byte-level vocabularies cut a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts of more characters can hold runs too long for the faster library.
LONG_TEXT = 100_000
SLICE = 8_000_000


@dataclass
class Loaded:
    """A tokenizer in a task: token ids of texts, and the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    pieces: list[bytes]


class ByteLevelBpe:
    """A byte-level vocabulary in a ``tokenizers`` JSON file; texts are encoded behind a space."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self.source = file.read()

    def load(self) -> Loaded:
        import tiktoken
        from tokenizers import Tokenizer

        model = json.loads(self.source)
        special = {t["id"] for t in model["added_tokens"]}
        # Bytes that print stand for themselves, the others for the characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        pieces = [b""] * (1 + max(model["model"]["vocab"].values()))
        for token, number in model["model"]["vocab"].items():
            pieces[number] = token.encode() if number in special else bytes(byte_of[c] for c in token)
        ranks = {piece: i for i, piece in enumerate(pieces) if i not in special}
        fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        exact = Tokenizer.from_str(self.source)
        exact.encode_special_tokens = True

        def encode(texts: list[str]) -> list[list[int]]:
            return [fast.encode_ordinary(" " + t) if len(t) < LONG_TEXT else exact.encode(" " + t, add_special_tokens=False).ids for t in texts]

        return Loaded(encode, pieces)


class SentencePieces:
    """A ``sentencepiece`` model with byte fallback, which puts a space before each text itself."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self.source = file.read()

    def load(self) -> Loaded:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=self.source)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        pieces = [bytes([int(n[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", n) else n.replace("▁", " ").encode() for n in names]
        return Loaded(lambda texts: model.encode(texts, num_threads=1), pieces)


@dataclass
class Tokens:
    """The tokens of one tokenizer for all texts of a slice: ids, where each ends in bytes, and how many each text has."""

    ids: np.ndarray
    end: np.ndarray
    count: np.ndarray


def tokenize(texts: list[str | None], *tokenizers: Loaded) -> list[Tokens]:
    """Tokens of each tokenizer; a text has none unless all give back its bytes behind a space."""
    given = [i for i, t in enumerate(texts) if t]
    asked = [texts[i] for i in given]
    whole = [b" " + t.encode() for t in asked]
    found, same = [], np.ones(len(asked), bool)
    for t in tokenizers:
        ids = t.encode(asked)
        same &= np.array([b"".join(map(t.pieces.__getitem__, x)) == w for x, w in zip(ids, whole, strict=True)], bool)
        found.append([np.array(x, np.int32) for x in ids])
    out = []
    for t, lists in zip(tokenizers, found, strict=True):
        count = np.zeros(len(texts), np.int64)
        count[given] = [len(x) if s else 0 for x, s in zip(lists, same, strict=True)]
        ids = np.concatenate([np.zeros(0, np.int32), *[x for x, s in zip(lists, same, strict=True) if s]])
        out.append(Tokens(ids, np.cumsum(np.array([len(p) for p in t.pieces])[ids]), count))
    return out


def lockstep(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All links, text by text: the token numbers in ``a`` and ``b``, whether both end there, and the text."""
    stop_a, stop_b = np.cumsum(a.count), np.cumsum(b.count)
    room = a.count + b.count
    link_a, link_b = np.full(room.sum(), -1, np.int32), np.zeros(room.sum(), np.int32)
    cut = np.zeros(room.sum(), bool)
    live = np.flatnonzero(a.count)
    i, j, stop, at = (stop_a - a.count)[live], (stop_b - b.count)[live], stop_a[live], (np.cumsum(room) - room)[live]
    while len(i):
        end_a, end_b = a.end[i], b.end[j]
        link_a[at], link_b[at], cut[at] = i, j, end_a == end_b
        i = i + (end_a <= end_b)
        j = j + (end_b <= end_a)
        at = at + 1
        going = i < stop
        if not going.all():
            i, j, stop, at = i[going], j[going], stop[going], at[going]
    used = link_a >= 0
    return link_a[used], link_b[used], cut[used], np.repeat(np.arange(len(room)), room)[used]


def _group_text(a: Tokens, b: Tokens, link_a: np.ndarray, link_b: np.ndarray, cut: np.ndarray, names: list[bytes], size: int) -> Iterator[bytes]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
    last_a, last_b = link_a[cut], link_b[cut]
    ends_a, ends_b = np.zeros(len(a.ids), bool), np.zeros(len(b.ids), bool)
    ends_a[last_a] = ends_b[last_b] = True
    group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
    # A token comes after all tokens of earlier groups, one of b also after those of a in its group.
    out = np.zeros(len(a.ids) + len(b.ids), np.int32)
    out[np.arange(len(a.ids)) + np.append(0, last_b + 1)[group_a]] = a.ids + size * ends_a
    out[np.arange(len(b.ids)) + (last_a + 1)[group_b] if len(b.ids) else []] = b.ids + size * 2 * ends_b
    begin = 0
    for end in np.cumsum(a.count + b.count):
        yield b"".join(map(names.__getitem__, out[begin:end].tolist()))[:-1]
        begin = end


def align_tokens(docs: DataFrame, a: ByteLevelBpe | SentencePieces, b: ByteLevelBpe | SentencePieces, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document row: its id and ``groups``, an array of the ids ``a`` and ``b`` that cover the same bytes.

    Texts that are null, empty or not given back byte for byte by both
    tokenizers have no groups.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = [t.load() for t in (a, b)]
        for batch in batches:
            for part in slices(batch, "text"):
                tokens = tokenize(part.column("text").to_pylist(), *loaded)
                link_a, link_b, cut, row = lockstep(*tokens)
                ids = [pa.ListArray.from_arrays(pa.array(np.append(0, last[cut] + 1).astype(np.int32)), pa.array(t.ids)) for t, last in zip(tokens, (link_a, link_b), strict=True)]
                ends = np.cumsum(np.bincount(row[cut], minlength=len(part)))
                groups = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.StructArray.from_arrays(ids, ["a", "b"]))
                yield pa.record_batch({"id": part.column("id"), "groups": groups})

    out = f"id {dict(rows.dtypes)['id']}, groups array<struct<a: array<int>, b: array<int>>>"
    return rows.mapInArrow(run, out).withColumnRenamed("id", doc_id)


def _pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Keys of id pairs; those of one ``b`` lie together, and different ones far apart."""
    return ((b.astype(np.uint64) * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF)) << np.uint64(32)) | a.astype(np.uint64)


def _align(tokenizers: tuple) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text its numbers, the digest of its groups, and its pairs as places among the slice's; these stand in the first row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = [t.load() for t in tokenizers]
        size = max(len(t.pieces) for t in loaded)
        names = [b"%d%c" % (i, c) for c in b",|;" for i in range(size)]
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                a, b = tokenize(part.column("text").to_pylist(), *loaded)
                link_a, link_b, cut, row = lockstep(a, b)
                keys = _pair_keys(a.ids[link_a], b.ids[link_b])
                known = distinct_keys(keys)
                # Each pair once for each text, with its number of links there.
                pairs = np.sort(row * max(1, len(known)) + np.searchsorted(known, keys))
                first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])) if len(pairs) else np.zeros(0, np.int64)
                times = np.diff(first, append=len(pairs))
                owner, place = np.divmod(pairs[first], max(1, len(known)))
                cuts = np.searchsorted(owner, np.arange(1, len(part)))
                digests = [hashlib.sha256(g).hexdigest() if g else "" for g in _group_text(a, b, link_a, link_b, cut, names, size)]
                later = [None] * (len(part) - 1)
                yield pa.record_batch({
                    "block": np.full(len(part), secrets.randbits(62)), "id": part.column("id"), "n_a": a.count, "n_b": b.count,
                    "n_groups": np.bincount(row[cut], minlength=len(part)), "n_links": np.bincount(row, minlength=len(part)),
                    "groups_sha256": pa.array(digests, pa.string()),
                    "pairs": pa.array([pack_sorted(p.astype(np.uint64)) for p in np.split(place, cuts)], pa.binary()),
                    "times": pa.array([pack(t) for t in np.split(times, cuts)], pa.binary()),
                    "keys": pa.array([pack_sorted(known), *later], pa.binary()),
                    "counts": pa.array([pack(np.bincount(place, times, len(known))), *later], pa.binary())})
    return run


def _ask(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from questions(row["block"], unpack_sorted(row["keys"]), unpack(row["counts"]), parts).to_batches()
    return run


def _best(keys: np.ndarray, totals: np.ndarray) -> dict[str, np.ndarray]:
    """Whether a pair's total is the highest of its ``b``."""
    if len(keys) == 0:
        return {"best": totals}
    group = keys >> np.uint64(32)
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    highest = np.repeat(np.maximum.reduceat(totals, first), np.diff(first, append=len(keys)))
    return {"best": (totals == highest).astype(np.uint64)}


def _sum_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
    totals, best = (answers_of_block(answers, c).astype(np.int64) for c in ("totals", "best"))
    sums = []
    for pairs, times in zip(texts["pairs"].to_pylist(), texts["times"].to_pylist(), strict=True):
        at, n = unpack_sorted(pairs).astype(np.int64), unpack(times).astype(np.int64)
        sums.append((int(n @ best[at]), int(n @ totals[at])))
    kept = texts.select(["id", "n_a", "n_b", "n_groups", "n_links"])
    for k, name in enumerate(("n_best", "count_sum")):
        kept = kept.append_column(name, pa.array([s[k] for s in sums], pa.int64()))
    return kept.append_column("groups_sha256", texts["groups_sha256"])


def alignment_strength(docs: DataFrame, a: ByteLevelBpe | SentencePieces, b: ByteLevelBpe | SentencePieces, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How each document's tokens align, measured by how often the corpus links the same ids.

    One row per document row: its id, the numbers of tokens ``n_a`` and
    ``n_b``, of groups ``n_groups`` and of links ``n_links``; ``n_best`` counts
    the links whose id pair is linked most often among all pairs of its ``b``
    id, ties included, and ``count_sum`` adds up the corpus-wide counts over
    the links.  ``groups_sha256`` is a digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``.  Texts without groups in :func:`align_tokens` have
    zeros and an empty digest.

    Texts are tokenized once; what the sums need is kept as a table in the
    session's shared checkpoint folder.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    id_type = dict(rows.dtypes)["id"]
    numbers = "n_a long, n_b long, n_groups long, n_links long"
    path = f"{scratch_dir(spark, 'alignment')}/texts"
    rows.mapInArrow(_align((a, b)), f"block long, id {id_type}, {numbers}, groups_sha256 string, "
                    "pairs binary, times binary, keys binary, counts binary").write.parquet(path)
    texts = spark.read.parquet(path)
    blocks = texts.where("keys is not null").select("block", "keys", "counts")
    asked = blocks.mapInArrow(_ask(max(1, blocks.count())), "block long, part long, keys binary, counts binary")
    answers = answer(asked, _best, ", best binary")
    found = texts.drop("keys", "counts").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _sum_up, f"id {id_type}, {numbers}, n_best long, count_sum long, groups_sha256 string")
    return found.withColumnRenamed("id", doc_id)
