"""Language identification by character language models.

One interpolated Kneser-Ney model per language predicts each character from
the three before it.  Spark counts the n-grams of a bounded sample of labelled
texts; the models are then evaluated for every n-gram seen in any language and
stored as sorted arrays of keys with a row of probabilities each.  A text gets
the language with the lowest cross-entropy per character.  Texts that fit no
language nearly as well as labelled texts do are rejected.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.llm.words import slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDER = 4
DISCOUNT = 0.75
# The models learn from about this many labelled texts, as many of each language as possible.
SAMPLE_TEXTS = 3_000
UNDETERMINED = "und"


def letter_table() -> np.ndarray:
    """For each 16-bit code its letter, or zero for what is no letter."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(1 << 16)], np.uint16)


def grams(texts: list[str | None], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last four letters at every letter and word end, packed into 64 bits, and the text of each.

    Texts are lower-cased; runs of other characters count as one space (zero),
    and so does what stands before a text.  Letters beyond 16 bits share a code.
    """
    lowered = [(t or "").lower() for t in texts]
    code = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = table[np.minimum(code, (1 << 16) - 1)]
    high = np.flatnonzero(code >= 1 << 16)
    if len(high):
        kinds, at = np.unique(code[high], return_inverse=True)
        letter[high] = np.array([0xFFFF if chr(c).isalpha() else 0 for c in kinds], np.uint16)[at]
    code = letter.astype(np.uint64)
    row = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    if len(code) == 0:
        return code, row
    fresh = np.append(True, row[1:] != row[:-1])
    keep = (code > 0) | ~(np.append(True, code[:-1] == 0) | fresh)
    code, row = code[keep], row[keep]
    key = code.copy()
    for back in range(1, ORDER):
        if len(code) > back:
            same = row[back:] == row[:-back]
            key[back:] |= np.where(same, code[:-back], np.uint64(0)) << np.uint64(16 * back)
    return key, row


@dataclass
class LanguageModels:
    """Probabilities of all known n-grams, by length, for all languages."""

    languages: list[str]
    floor: float
    keys: dict[int, np.ndarray] = field(default_factory=dict)
    values: dict[int, np.ndarray] = field(default_factory=dict)
    contexts: dict[int, np.ndarray] = field(default_factory=dict)
    back_off: dict[int, np.ndarray] = field(default_factory=dict)
    # Highest cross-entropy per language that still counts as the language.
    limits: np.ndarray | None = None

    def probabilities(self, key: np.ndarray, order: int = ORDER) -> np.ndarray:
        """One row per key and one column per language, by the ``order`` last letters."""
        if order == 0:
            return np.full((len(key), len(self.languages)), self.floor, np.float32)
        known = self.keys[order]
        at = np.minimum(np.searchsorted(known, key), len(known) - 1)
        out = self.values[order][at]
        new = np.flatnonzero(known[at] != key)
        if len(new):
            out[new] = self._weights(key[new] >> np.uint64(16), order) * self.probabilities(_last(key[new], order - 1), order - 1)
        return out

    def _weights(self, context: np.ndarray, order: int) -> np.ndarray:
        known = self.contexts[order]
        at = np.minimum(np.searchsorted(known, context), len(known) - 1)
        return np.where((known[at] == context)[:, None], self.back_off[order][at], np.float32(1))

    def entropies(self, texts: list[str | None], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mean bits per letter for every text and language, and the number of letters."""
        key, row = grams(texts, table)
        count = np.bincount(row, minlength=len(texts))
        letters = np.bincount(row[key & np.uint64(0xFFFF) > 0], minlength=len(texts))
        out = np.zeros((len(texts), len(self.languages)))
        if len(key):
            full = np.flatnonzero(count)
            bits = -np.log2(self.probabilities(key))
            out[full] = np.add.reduceat(bits, (np.cumsum(count) - count)[full], axis=0, dtype=np.float64) / count[full][:, None]
        return out, letters


def _last(key: np.ndarray, order: int) -> np.ndarray:
    return key & np.uint64((1 << 16 * order) - 1)


def fit(languages: list[str], language: np.ndarray, key: np.ndarray, count: np.ndarray) -> LanguageModels:
    """Interpolated Kneser-Ney models from n-gram counts.

    Below the full length an n-gram counts once for each letter that precedes
    it.  What discounting takes from the seen letters of a context goes to the
    next shorter context.
    """
    # The shortest context leaves its discount to all 16-bit letters alike.
    model = LanguageModels(languages, 2.0**-16)
    levels = {ORDER: (language, key, count.astype(np.float64))}
    for order in range(ORDER - 1, 0, -1):
        lang, longer, _ = levels[order + 1]
        pairs, n = np.unique(np.stack([lang.astype(np.uint64), _last(longer, order)]), axis=1, return_counts=True)
        levels[order] = (pairs[0].astype(np.int64), pairs[1], n.astype(np.float64))
    for order in range(1, ORDER + 1):
        lang, gram, n = levels[order]
        known, at = np.unique(gram, return_inverse=True)
        context, of = np.unique(gram >> np.uint64(16), return_inverse=True)
        total, kinds = (np.zeros((len(context), len(languages))) for _ in range(2))
        np.add.at(total, (of, lang), n)
        np.add.at(kinds, (of, lang), 1)
        weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
        model.contexts[order], model.back_off[order] = context, weight.astype(np.float32)
        shorter = model.probabilities(_last(known, order - 1), order - 1)
        value = weight[np.searchsorted(context, known >> np.uint64(16))] * shorter
        value[at, lang] += (n - DISCOUNT) / total[of, lang]
        model.keys[order], model.values[order] = known, value.astype(np.float32)
    return model


def _count_grams(languages: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = letter_table()
        place = {name: i for i, name in enumerate(languages)}
        for batch in batches:
            for part in slices(batch, "text"):
                key, row = grams(part.column("text").to_pylist(), table)
                language = np.array([place[x] for x in part.column("lang").to_pylist()])[row]
                for i in np.unique(language):
                    found, n = np.unique(key[language == i], return_counts=True)
                    yield pa.record_batch({"lang": np.full(len(found), i), "gram": found.view(np.int64), "n": n})
    return run


def _sample(rows: DataFrame, sample_texts: int) -> tuple[list[str], DataFrame]:
    """The languages, and about ``sample_texts`` rows divided evenly among them, with ``held`` for a fifth.

    What a rare language can't fill goes to the others.  Each language has at
    least one text for the counts and, if it has another part, one held back.
    """
    bucket = F.pmod(F.xxhash64("text", "lang"), F.lit(1_000_000))
    held = F.pmod(F.xxhash64("lang", "text"), F.lit(5)) == 0
    found = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.min(F.when(~held, bucket)).alias("counted"), F.min(F.when(held, bucket)).alias("held"))
    bounds, left = [], sample_texts
    sizes = sorted(found.collect(), key=lambda r: (r["n"], r["lang"]))
    for i, r in enumerate(sizes):
        take = min(r["n"], max(0, left) // (len(sizes) - i))
        left -= take
        share = -(-take * 1_000_000 // r["n"])
        bounds.append((r["lang"], r["counted"] is None, *[max(share, 1 + (r[part] or 0)) for part in ("counted", "held")]))
    if not bounds:
        return [], rows
    limits = rows.sparkSession.createDataFrame(bounds, "lang string, only_held boolean, counted_below long, held_below long")
    joined = rows.join(F.broadcast(limits), "lang").where(bucket < F.when(held, F.col("held_below")).otherwise(F.col("counted_below")))
    return sorted(b[0] for b in bounds), joined.select("text", "lang", (held & ~F.col("only_held")).alias("held"))


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_texts: int = SAMPLE_TEXTS,
          tolerance: float = 2.0) -> LanguageModels:
    """Fit the models and the rejection limits on labelled texts.

    Null labels and texts without letters are left out.  About ``sample_texts``
    texts, chosen by their hash and divided evenly among the languages, are
    used: four fifths for the counts, the rest for the limits.  A text is rejected when it needs over ``tolerance`` times the
    bits per letter of the 99th percentile of held-back texts of its language.
    Without labelled texts the models know no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna().where(F.col("text").rlike(r"\p{L}"))
    languages, sample = _sample(rows, sample_texts)
    if not languages:
        return LanguageModels([], 2.0**-16, limits=np.zeros(0))
    counts = sample.where("not held").mapInArrow(_count_grams(languages), "lang long, gram long, n long")
    table = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).orderBy("lang", "gram").toArrow()
    if len(table) == 0:
        raise ValueError("the labelled texts hold no letters")
    model = fit(languages, table["lang"].to_numpy(), table["gram"].to_numpy().view(np.uint64), table["n"].to_numpy())

    scored = sample.where("held").mapInArrow(_judge(model), "lang string, lang_pred string, score double, bits double, letters long")
    high = scored.where("lang = lang_pred").groupBy("lang").agg(F.percentile_approx("bits", 0.99).alias("p")).collect()
    limits = {r["lang"]: r["p"] * tolerance for r in high}
    usual = max(limits.values(), default=np.inf)
    model.limits = np.array([limits.get(x, usual) for x in languages])
    return model


def judge(model: LanguageModels, texts: pa.Array, table: np.ndarray) -> dict[str, np.ndarray]:
    """Language, confidence, bits per letter and letter count of each text."""
    if not model.languages:
        nothing = np.zeros(len(texts))
        return {"lang_pred": np.full(len(texts), UNDETERMINED, object), "score": nothing, "bits": nothing, "letters": nothing.astype(np.int64), "best": nothing}
    bits, letters = model.entropies(texts.to_pylist(), table)
    best = bits.argmin(axis=1)
    lowest = bits[np.arange(len(best)), best]
    # Each further bit per letter halves a language's share, as one letter's evidence would.
    share = 1 / np.exp2(4 * (lowest[:, None] - bits)).sum(axis=1)
    name = np.array([*model.languages, UNDETERMINED], object)
    return {"lang_pred": name[np.where(letters > 0, best, len(model.languages))], "score": np.where(letters > 0, share, 0.0),
            "bits": lowest, "letters": letters, "best": best}


def _judge(model: LanguageModels, keep: tuple[str, ...] = ("lang",)) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = letter_table()
        for batch in batches:
            for part in slices(batch, "text"):
                found = judge(model, part.column("text"), table)
                yield pa.record_batch({k: part.column(k) for k in keep} | {
                    "lang_pred": pa.array(found["lang_pred"], pa.string()), "score": found["score"], "bits": found["bits"], "letters": found["letters"]})
    return run


def identify(docs: DataFrame, model: LanguageModels, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred``, ``score``, ``bits`` and ``letters``.

    ``score`` is the share of the chosen language among all.  Null texts and
    texts without a letter get ``und`` and score zero, and so do all texts
    when the models know no language; ``letters`` is then zero.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    out = f"id {dict(rows.dtypes)['id']}, lang_pred string, score double, bits double, letters long"
    return rows.mapInArrow(_judge(model, ("id",)), out).withColumnRenamed("id", doc_id)


def keep_identified(docs: DataFrame, model: LanguageModels, text: str = "text") -> DataFrame:
    """The documents, all columns as they were, without those that the models reject; models without a language reject none."""
    if not model.languages:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = letter_table()
        for batch in batches:
            for part in slices(batch, text):
                found = judge(model, part.column(text), table)
                fits = (found["letters"] > 0) & (found["bits"] <= model.limits[found["best"]])
                yield part.filter(pa.array(fits))

    return docs.mapInArrow(run, docs.schema)
