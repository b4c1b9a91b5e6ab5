"""Token alignment against comparing all tokens of each text."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from postwave.llm.corpus_totals import answer, answers_of_block, questions
from postwave.llm.token_alignment import ByteLevelBpe, SentencePieces, align_tokens, alignment_strength


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder with vocabulary files")
    return ByteLevelBpe(f"{folder}/byte_bpe_50k.json"), SentencePieces(f"{folder}/piece_bpe_32k.model")


def made_up_texts():
    rng = random.Random(5)
    words = ["naïve", "reparto", "überlegen", "don't", "x=1;", "日本語", "🙂", "tokenization", "<|endoftext|>", "</s>", "  ", "\n", "a", "2027"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    return [*texts, None, "", " ", "▁", "é", texts[0], "z" * 3000, " " * 150_000]


def overlaps(a, b):
    """All pairs of numbered pieces that share a byte."""
    spans = []
    for pieces in (a, b):
        at, ends = 0, []
        for p in pieces:
            ends.append((at, at + len(p)))
            at += len(p)
        spans.append(ends)
    return [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]


def test_alignment_equals_all_overlaps(spark, tokenizers):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, block string").repartition(3)
    groups = {r["doc_id"]: [(list(g["a"]), list(g["b"])) for g in r["groups"]] for r in align_tokens(docs, *tokenizers).collect()}
    found = {r["doc_id"]: r for r in alignment_strength(docs, *tokenizers).collect()}
    assert len(found) == len(groups) == len(texts)
    loaded = [t.load() for t in tokenizers]
    links = {}
    for i, text in enumerate(texts):
        ids = [t.encode([text])[0] if text else [] for t in loaded]
        pieces = [[t.pieces[k] for k in x] for t, x in zip(loaded, ids, strict=True)]
        if text and any(b"".join(p) != b" " + text.encode() for p in pieces):
            ids = pieces = [[], []]
        # Each group covers the same bytes, and no group could be cut further.
        assert [k for g in groups[i] for k in g[0]] == list(ids[0]) and [k for g in groups[i] for k in g[1]] == list(ids[1])
        ends = [{len(b"".join(p[: k + 1])) for k in range(len(p))} if len(text or "") < 10_000 else set() for p in pieces]
        if len(text or "") < 10_000:
            assert len(groups[i]) == len(ends[0] & ends[1])
            links[i] = [(ids[0][x], ids[1][y]) for x, y in overlaps(*pieces)]
        else:
            links[i] = None
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups[i])
        assert found[i]["groups_sha256"] == (hashlib.sha256(written.encode()).hexdigest() if written else "")
        assert (found[i]["n_a"], found[i]["n_b"], found[i]["n_groups"]) == (len(ids[0]), len(ids[1]), len(groups[i]))
    # The long text holds nothing but spaces, whose ids no other text may share for exact counts.
    long = next(i for i, x in links.items() if x is None)
    spaces = {k for g in groups[long] for k in g[1]}
    count = Counter(p for x in links.values() if x for p in x)
    highest = Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    for i, x in links.items():
        if x is not None and not spaces & {b for _, b in x}:
            assert (found[i]["n_links"], found[i]["count_sum"]) == (len(x), sum(count[p] for p in x))
            assert found[i]["n_best"] == sum(count[p] == highest[p[1]] for p in x)


def test_empty_table_aligns_to_nothing(spark, tokenizers):
    none = spark.createDataFrame([], "doc_id string, text string")
    assert alignment_strength(none, *tokenizers).count() == align_tokens(none, *tokenizers).count() == 0


def test_one_part_answers_all_keys(spark):
    keys, counts = np.array([1, 5, 1 << 63], np.uint64), np.array([2, 0, 3])
    asked = [questions(block, keys, counts, 1) for block in (7, 8)]
    table = spark.createDataFrame(pa.concat_tables(asked))
    found = answer(table).toArrow()
    assert sorted(found["block"].to_pylist()) == [7, 8]
    assert answers_of_block(found.slice(0, 1)).tolist() == [4, 0, 6]
