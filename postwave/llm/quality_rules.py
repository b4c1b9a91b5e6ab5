"""Rule-based text quality: a threshold table compiled into one projection.

Every measure is a SQL expression over the whole text, so a job reads the text
once, shuffles nothing and runs no user functions.  The work per text is
linear but for one sort of its words' positions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwave.llm.expressions import SEPARATORS, bind, words

# Characters that mark markup or template debris.
SYMBOLS = "[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with is in it for on as was this "
    "der die das und ist nicht mit von zu ein eine sich den auf "
    "le la les et des du de que qui dans pour un une est "
    "el los las y en por con para del se una su"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes when ``low <= numerator / denominator <= high`` (an open side is null).

    ``numerator`` and ``denominator`` name measures of :func:`measures`; a
    zero denominator passes.
    """

    name: str
    numerator: str
    denominator: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols_per_word", "n_symbols", "n_words", None, 0.25),
    Rule("stop_words", "n_stop_words", "n_words", 0.02, None),
    Rule("repeated_lines", "n_dup_lines", "n_lines", None, 0.8),
)


def _repeated_words(w: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    Each window becomes one long: its hash above, its position in the low
    bits.  Sorting these puts windows of equal hash side by side; only those
    are then compared as text, so the count is exact.
    """
    n, zero, three = F.size(w), F.lit(0).cast("long"), F.lit(3).cast("long")

    def twins(rows: Column, same: Callable[[Column, Column], Column], part: Callable[[Column], Column] = lambda x: x) -> Column:
        """``part`` of those rows of a sorted array that equal the one after or before them."""
        after = F.filter(rows, lambda x, k: same(x, F.get(rows, k + 1)))
        before = F.filter(rows, lambda x, k: same(x, F.get(rows, k - 1)))
        return bind(after, lambda first: F.when(
            F.size(first) > 0, F.array_union(F.transform(first, part), F.transform(before, part))))

    def windows(room: Column) -> Column:
        """``room`` is a power of two above every position."""
        hashes = F.slice(F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))), F.lit(1), n - 2)
        keys = F.transform(hashes, lambda h, i: F.shiftright(h, 1).bitwiseAND(-room).bitwiseOR(i))
        return bind(F.sort_array(keys), lambda s: twins(s, lambda a, b: a.bitwiseXOR(b) < room))

    def text_of(key: Column, room: Column) -> Column:
        place = key.bitwiseAND(room - 1).cast("int")
        return F.struct(F.concat_ws(" ", F.get(w, place), F.get(w, place + 1), F.get(w, place + 2)).alias("window"), place.alias("place"))

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, k: F.coalesce(F.least(three, F.get(places, k + 1) - p), three))
        return F.aggregate(gaps, zero, lambda a, g: a + g)

    def exact(close: Column, room: Column) -> Column:
        texts = F.sort_array(F.transform(close, lambda key: text_of(key, room)))
        places = bind(texts, lambda t: twins(t, lambda a, b: a["window"] == b["window"], lambda x: x["place"]))
        return bind(F.sort_array(places), covered)

    room = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(n.cast("long"))))
    counted = bind(room, lambda r: bind(windows(r), lambda close: exact(close, r)))
    return F.coalesce(F.when(n > 3, counted), zero)


def measures(text: Column) -> Column:
    """A struct of counts over one whole text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    has_word = f"[^{SEPARATORS}]"
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(has_word))
    stop = [F.lit(form) for form in dict.fromkeys(f for w in STOP_WORDS for f in (w, w.capitalize(), w.upper()))]
    return bind(words(text), lambda w: bind(lines, lambda ln: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(ln) - F.size(F.array_distinct(ln))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).alias("n_repeat_words"),
        F.size(ln).cast("long").alias("n_lines"),
        F.size(F.filter(w, lambda x: x.isin(*stop))).cast("long").alias("n_stop_words"),
    )))


def _outside(numerator: Column, denominator: Column, rule: Rule) -> Column:
    low = numerator < rule.low * denominator if rule.low is not None else F.lit(False)
    high = numerator > rule.high * denominator if rule.high is not None else F.lit(False)
    return (denominator > 0) & (low | high)


def judge_quality(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES,
                  min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Add the measures of each text, ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed`` holds for texts under ``min_words`` words or with more
    than ``max_repeat_percent`` percent of words in repeated three-word
    windows.  ``kept`` holds when that is false and no rule fails.  Null and
    empty texts have zero counts and fail; rows are never merged or dropped,
    and columns of ``docs`` named like a result are replaced.
    """
    m = F.col("_measures")
    failed = F.array(*[F.when(_outside(m[r.numerator], m[r.denominator], r), F.lit(r.name)) for r in rules])
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words"]
    judged = docs.withColumn("_measures", measures(F.col(text))).withColumns(
        {n: m[n] for n in names}
        | {"base_failed": (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"]),
           "failed_rules": F.array_compact(failed)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop("_measures")
