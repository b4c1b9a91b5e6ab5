"""Keyphrases ranked by how close an embedding model places phrase and text.

Candidates are found by Spark SQL.  The model is any callable that takes a
list of strings and returns one vector for each: an array, or a mapping from
dimensions to values where most are zero.  It runs inside tasks, a bounded
number of strings at a time.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from postwave.functions.text import KEYWORD_TOKEN_PATTERN, normalise
from postwave.operators.keywords import STOP_WORDS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Vector = Sequence[float] | np.ndarray | Mapping[object, float]
EmbeddingModel = Callable[[list[str]], Sequence[Vector]]
# Strings handed to the model at once.
BATCH_SIZE = 1024


def trigram_counts(texts: list[str]) -> list[Vector]:
    """The default model: how often each sequence of three characters occurs."""
    return [Counter(t[i : i + 3] for i in range(len(t) - 2)) for t in texts]


def cosine(a: Vector, b: Vector) -> float:
    """The cosine between two vectors of the same kind; 0 when one of them is empty or zero."""
    if isinstance(a, Mapping):
        if len(a) > len(b):
            a, b = b, a
        dot = sum(v * b.get(k, 0) for k, v in a.items())
        size = sum(v * v for v in a.values()) * sum(v * v for v in b.values())
    else:
        a, b = np.asarray(a, float), np.asarray(b, float)
        dot, size = float(a @ b), float(a @ a) * float(b @ b)
    return dot / size**0.5 if size > 0 else 0.0


def candidate_phrases(norm: Column, ngram: tuple[int, int]) -> Column:
    """Distinct runs of neighbouring tokens, stop words removed, of a normalised text."""
    kept = F.filter(F.regexp_extract_all(norm, F.lit(KEYWORD_TOKEN_PATTERN), F.lit(0)), lambda t: ~t.isin(STOP_WORDS))

    def runs_of(tokens: Column, n: int) -> Column:
        starts = F.slice(tokens, 1, F.greatest(F.size(tokens) - (n - 1), F.lit(0)))
        return F.transform(starts, lambda _, i: F.array_join(F.slice(tokens, i + 1, n), " "))

    def runs(tokens: Column) -> Column:
        return F.array_distinct(F.concat(*[runs_of(tokens, n) for n in range(ngram[0], ngram[1] + 1)]))

    return F.element_at(F.transform(F.array(kept), runs), 1)


def _add_scores(model: EmbeddingModel, batch_size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Append the cosine of each phrase with its text."""
    def closeness(rows: list[tuple[str, list[str]]]) -> list[list[float]]:
        # A string that several posts hold is embedded once.
        asked = list(dict.fromkeys(s for text, phrases in rows for s in (text, *phrases)))
        vectors = [v for i in range(0, len(asked), batch_size) for v in model(asked[i : i + batch_size])]
        if len(vectors) != len(asked):
            raise ValueError(f"the model gave {len(vectors)} vectors for {len(asked)} strings")
        vector = dict(zip(asked, vectors, strict=True))
        return [[cosine(vector[text], vector[p]) for p in phrases] for text, phrases in rows]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(batch.column("_norm").to_pylist(), batch.column("_phrases").to_pylist(), strict=True))
            scores, waiting, strings = [], [], 0
            for row in rows:
                waiting.append(row)
                strings += 1 + len(row[1])
                if strings >= batch_size:
                    scores += closeness(waiting)
                    waiting, strings = [], 0
            scores += closeness(waiting)
            yield batch.append_column("_scores", pa.array(scores, pa.list_(pa.float64())))
    return run


def extract_keywords_by_embedding(
    df: DataFrame,
    model: EmbeddingModel = trigram_counts,
    text: str = "text",
    keep: tuple[str, ...] = ("pk_id",),
    ngram: tuple[int, int] = (1, 2),
    top_n: int = 5,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """One row per input row and keyphrase: the ``keep`` columns, ``rank``, ``entity`` and ``score``.

    Candidates are the distinct runs of ``ngram[0]`` to ``ngram[1]`` tokens
    that are neighbours once stop words are gone.  ``score`` is the cosine
    between the model's vectors of the phrase and of the whole normalised
    text, to four places; equal scores rank by phrase.  Rows without text or
    without a candidate give no row.
    """
    if not 1 <= ngram[0] <= ngram[1]:
        raise ValueError("ngram must name a shortest and a longest phrase of one word or more")
    normed = df.select(*keep, normalise(F.col(text)).alias("_norm"))
    found = normed.select("*", candidate_phrases(F.col("_norm"), ngram).alias("_phrases")).where(F.size("_phrases") > 0)
    scored = found.mapInArrow(_add_scores(model, batch_size), StructType([*found.schema.fields, StructField("_scores", ArrayType(DoubleType()))]))
    ranked = F.array_sort(F.zip_with("_scores", "_phrases", lambda s, p: F.struct((-F.round(s, 4)).alias("s"), p.alias("p"))))
    best = scored.select(*keep, F.posexplode(F.slice(ranked, 1, top_n)).alias("_at", "_best"))
    return best.select(*keep, (F.col("_at") + 1).alias("rank"), F.col("_best.p").alias("entity"), F.abs("_best.s").cast("float").alias("score"))
