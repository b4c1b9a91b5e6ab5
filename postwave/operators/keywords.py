"""Keyphrase extraction and the string form of keyphrase lists.

A text's candidates are its own tokens and pairs of adjacent tokens (after
stop-word removal).  A candidate's score is the cosine between its
token-count vector and the text's, rounded to four places; the top five by
score, then phrase, are kept.  The whole extractor is one SQL expression of
higher-order functions, so it runs JVM-side per row with no shuffle; only
NFKC normalisation is a Python helper.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwave.functions.text import KEYWORD_TOKEN_PATTERN, normalise
from postwave.operators.models import sql_string

# English stop words removed before forming candidates.
STOP_WORDS = (
    "a an and are as at be but by for from has have how i if in into is it its of on or our "
    "so than that the their this to was we were what why with you your"
).split()

KEYWORD_SCHEMA = "array<struct<rank:int,entity:string,score:float,score_text:string>>"
FRAGMENT_SCHEMA = "entity STRING, score FLOAT"


def _let(value_sql: str, var: str, body_sql: str) -> str:
    """Bind ``var`` to ``value_sql`` once for ``body_sql`` (a single-element transform)."""
    return f"element_at(transform(array({value_sql}), {var} -> {body_sql}), 1)"


def keyword_sql(norm_expr: str, top_n: int = 5) -> str:
    """SQL expression: ranked keyphrases of normalised text ``norm_expr``."""
    stop = "(" + ", ".join(sql_string(w) for w in STOP_WORDS) + ")"
    toks = (
        f"filter(regexp_extract_all({norm_expr}, {sql_string(KEYWORD_TOKEN_PATTERN)}, 0), "
        f"x -> x NOT IN {stop})"
    )
    # Tokens are counted as runs of the sorted tokens: "first" holds where each run starts and "runs"
    # its length; "counts" brings the lengths back to the order of the text.
    phrases = (
        "array_sort(concat("
        "zip_with(first, runs, (i, n) -> named_struct('s', -round(n / nrm, 4), 'p', sorted[i].w)), "
        "transform(slice(tk, 2, size(tk)), (b, i) -> named_struct("
        "'s', -round(CASE WHEN tk[i] = b THEN counts[i] / nrm ELSE (counts[i] + counts[i + 1]) / (sqrt(2D) * nrm) END, 4), "
        "'p', concat(tk[i], ' ', b)))"
        "))"
    )
    # Repeats of a phrase are neighbours after sorting.
    best = (
        f"transform(slice(filter(found, (k, i) -> NOT get(found, i - 1) <=> k), 1, {top_n}), (k, i) -> named_struct("
        "'rank', i + 1, 'entity', k.p, 'score', CAST(-k.s AS FLOAT), 'score_text', CAST(-k.s AS STRING)))"
    )
    steps = [
        ("array_sort(transform(tk, (x, i) -> named_struct('w', x, 'i', i)))", "sorted"),
        ("filter(transform(sorted, (x, i) -> i), i -> NOT get(sorted, i - 1).w <=> sorted[i].w)", "first"),
        ("zip_with(first, slice(first, 2, size(first)), (i, j) -> coalesce(j, size(sorted)) - i)", "runs"),
        ("transform(array_sort(zip_with(sorted, flatten(transform(runs, n -> array_repeat(n, n))), "
         "(x, n) -> named_struct('i', x.i, 'n', n))), x -> x.n)", "counts"),
        ("sqrt(aggregate(runs, 0D, (a, x) -> a + double(x) * x))", "nrm"),
        (phrases, "found"),
    ]
    body = best
    for value, name in reversed(steps):
        body = _let(value, name, body)
    return f"CASE WHEN {norm_expr} IS NULL THEN NULL ELSE {_let(toks, 'tk', body)} END"


def keywords_column(norm: str, top_n: int = 5) -> Column:
    """Ranked keyphrases of the normalised-text column ``norm`` (empty array when none)."""
    return F.expr(keyword_sql(f"`{norm}`", top_n))


def extract_keywords(
    df: DataFrame, text: str = "text", keep: tuple[str, ...] = ("pk_id",), top_n: int = 5, norm_col: str | None = None
) -> DataFrame:
    """One row per input row and keyphrase: ``keep`` columns, ``rank``, ``entity``, ``score``.

    Rows without a candidate give no row.  Normalisation, extraction and
    the explode happen in one projection so the UDF runs once per row.
    """
    norm = df.select(*keep, (F.col(norm_col) if norm_col else normalise(F.col(text))).alias("_norm"))
    return norm.select(*keep, F.inline(keywords_column("_norm", top_n))).drop("score_text")


def format_keyword_string(kws: Column) -> Column:
    """Render ranked keyphrases as ``{'entity': 'a b', 'score': 0.5}, {...}``, square brackets removed."""
    rendered = F.array_join(
        F.transform(
            kws,
            lambda k: F.concat(
                F.lit("{'entity': '"), k.getField("entity"), F.lit("', 'score': "), k.getField("score_text"), F.lit("}")
            ),
        ),
        ", ",
    )
    return F.regexp_replace(rendered, r"[\[\]]", "")


def split_keyword_string(df: DataFrame, col: str, keep: tuple[str, ...] = ("pk_id",)) -> DataFrame:
    """Cut a keyword string at each ``},`` into fragments, one row each, with ``position`` from 0."""
    return df.select(*keep, F.posexplode(F.split(F.col(col), "},")).alias("position", "fragment"))


def parse_keyword_fragment(fragment: Column) -> Column:
    """Restore a fragment's closing brace and read ``entity`` and ``score`` (single quotes allowed).

    A malformed fragment gives null fields rather than an error.
    """
    closed = F.when(F.rtrim(fragment).endswith("}"), fragment).otherwise(F.concat(fragment, F.lit("}")))
    return F.from_json(closed, FRAGMENT_SCHEMA, {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
