"""Text classifiers callable from DataFrames and by name from SQL.

The offline classifier is a term vote: the text is NFKC-normalised and
lower-cased, tokens are maximal runs of letters and digits, and every token
equal to one of a label's terms gives that label one vote.  Most votes wins,
ties go to the label that sorts first, no votes give ``other`` and null text
gives null.

Lexicons are small, bounded model artefacts.  They are loaded once on the
driver (behind a size check) and compiled into a literal map inside a SQL
expression, so scoring runs JVM-side with no Python round trip; the same
expression backs both the DataFrame columns and the SQL functions.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from postwave.functions.text import WORD_PATTERN, normalise_sql, register_text_functions
from postwave.operators.lexicon import NO_VOTES, LexiconCompleter
from postwave.operators.lexicon import vote as lexicon_vote
from postwave.session import CONFIG_ROW_LIMIT

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_PROMPTS_PER_CALL = 2047


def sql_string(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _regex_sql(pattern: str) -> str:
    return sql_string(pattern)


class TermVoteModels:
    """A set of named term-vote classifiers (``general``, one per route, ...)."""

    def __init__(self, lexicons: dict[str, dict[str, list[str]]]):
        self.lexicons = {m: {t: sorted(set(ls)) for t, ls in terms.items()} for m, terms in lexicons.items()}

    @classmethod
    def from_rows(cls, rows: Iterable[tuple[str, str, str]]) -> "TermVoteModels":
        lex: dict[str, dict[str, list[str]]] = {}
        for model, label, term in rows:
            lex.setdefault(model, {}).setdefault(term, []).append(label)
        return cls(lex)

    @classmethod
    def from_table(cls, terms: DataFrame, max_rows: int = CONFIG_ROW_LIMIT) -> "TermVoteModels":
        """Load ``(model, label, term)`` rows; refuses lexicons above ``max_rows``."""
        rows = terms.select("model", "label", "term").distinct().limit(max_rows + 1).collect()
        if len(rows) > max_rows:
            raise ValueError(f"lexicon has more than {max_rows} terms; score it with vote_by_join")
        return cls.from_rows((r.model, r.label, r.term) for r in rows)

    @property
    def names(self) -> list[str]:
        return sorted(self.lexicons)

    def labels(self, model: str) -> list[str]:
        return sorted({label for ls in self.lexicons[model].values() for label in ls})

    # ---- JVM-side scoring --------------------------------------------------

    def _map_sql(self) -> str:
        keys, values = [], []
        for model in self.names:
            for term, labels in sorted(self.lexicons[model].items()):
                keys.append(sql_string(f"{model} {term}"))
                values.append("array(" + ", ".join(sql_string(label) for label in labels) + ")")
        if not keys:
            return "map_from_arrays(array(), array())"
        return f"map_from_arrays(array({', '.join(keys)}), array({', '.join(values)}))"

    def vote_sql(self, norm_expr: str, model_expr: str) -> str:
        """SQL expression voting over already normalised text ``norm_expr`` with model ``model_expr``."""
        tokens = f"regexp_extract_all({norm_expr}, {_regex_sql(WORD_PATTERN)}, 0)"
        terms = sorted({term for lexicon in self.lexicons.values() for term in lexicon})
        if terms:
            # Few words are terms: a set finds them at once, while a map is searched from its start.
            tokens = f"filter({tokens}, t -> t IN ({', '.join(map(sql_string, terms))}))"
        votes = (
            f"flatten(transform({tokens}, t -> coalesce(try_element_at({self._map_sql()}, "
            f"concat({model_expr}, ' ', t)), array())))"
        )
        pick = (
            "coalesce(array_min(transform(array_distinct(v), l -> named_struct("
            "'n', -size(filter(v, x -> x = l)), 'label', l))).label, "
            f"{sql_string(NO_VOTES)})"
        )
        return f"CASE WHEN {norm_expr} IS NULL THEN NULL ELSE element_at(transform(array({votes}), v -> {pick}), 1) END"

    def vote(self, norm: str, model: str) -> Column:
        """Column labelling the normalised-text column ``norm`` with the model named ``model``."""
        return F.expr(self.vote_sql(f"`{norm}`", sql_string(model)))

    def vote_by_column(self, norm: str, model_col: str) -> Column:
        """Label with the model named in column ``model_col`` of each row."""
        return F.expr(self.vote_sql(f"`{norm}`", f"`{model_col}`"))

    def register(self, spark: SparkSession, prefix: str = "") -> list[str]:
        """Register every model as a SQL function ``<prefix><model>(text)``, plus
        ``<prefix>classify(model, text)``.  Returns the registered names."""
        register_text_functions(spark)
        names = []
        for model in self.names:
            fname = f"{prefix}{model}"
            body = self.vote_sql(normalise_sql("text"), sql_string(model))
            spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {fname}(text STRING) RETURNS STRING RETURN {body}")
            names.append(fname)
        body = self.vote_sql(normalise_sql("text"), "model")
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {prefix}classify(model STRING, text STRING) "
            f"RETURNS STRING RETURN {body}"
        )
        names.append(f"{prefix}classify")
        return names

    # ---- Python-side scoring, for batch-limited model calls ----------------

    def predict_one(self, model: str, text: str | None) -> str | None:
        return lexicon_vote(self.lexicons.get(model, {}), text)

    def completer(self, model: str) -> Callable[[list[str]], list[str]]:
        """A completion-style callable: prompts in, one label token (with a leading space) per prompt out."""
        return LexiconCompleter(self.lexicons.get(model, {}))


def vote_by_join(posts: DataFrame, norm: str, model_col: str, terms: DataFrame, out: str, key: str = "pk_id") -> DataFrame:
    """Term vote as a distributed join, for lexicons too large to inline.

    Tokens are exploded, matched to ``(model, label, term)`` rows with an
    equi-join, votes are counted per (key, label) and the winner picked per
    key; rows without votes get ``other`` and null text gets null.
    """
    toks = posts.select(key, model_col, F.explode(F.regexp_extract_all(F.col(norm), F.lit(WORD_PATTERN), 0)).alias("term"))
    lex = terms.select(F.col("model").alias(model_col), "label", "term")
    votes = toks.join(lex, [model_col, "term"]).groupBy(key, "label").agg(F.count(F.lit(1)).alias("n"))
    best = votes.groupBy(key).agg(F.min(F.struct((-F.col("n")).alias("n"), F.col("label"))).alias("b")).select(
        key, F.col("b.label").alias(out)
    )
    return posts.join(best, key, "left").withColumn(
        out, F.when(F.col(norm).isNull(), F.lit(None)).otherwise(F.coalesce(F.col(out), F.lit(NO_VOTES)))
    )


# ---- batch-limited model calls ---------------------------------------------------


def call_in_batches(fn: Callable[[list[str]], list[str]], prompts: Sequence[str | None], max_batch: int = MAX_PROMPTS_PER_CALL) -> list[str | None]:
    """Call ``fn`` on the non-null prompts in chunks of at most ``max_batch``.

    Never makes an empty call; null prompts are not sent and get null.  A call
    returning a different number of results than it was given fails.
    Results are trimmed of outer white space and stay aligned with inputs.
    """
    out: list[str | None] = [None] * len(prompts)
    idx = [i for i, p in enumerate(prompts) if p is not None]
    for start in range(0, len(idx), max_batch):
        chunk = idx[start:start + max_batch]
        result = fn([prompts[i] for i in chunk])
        if len(result) != len(chunk):
            raise ValueError(f"model returned {len(result)} labels for {len(chunk)} prompts")
        for i, r in zip(chunk, result):
            out[i] = None if r is None else r.strip()
    return out


def predict_in_batches(
    df: DataFrame,
    completers: dict[str, Callable[[list[str]], list[str]]],
    prompt: str,
    model_col: str,
    out: str,
    max_batch: int = MAX_PROMPTS_PER_CALL,
    default: Callable[[list[str]], list[str]] | None = None,
) -> DataFrame:
    """Score ``prompt`` with the completer named in ``model_col``, at most ``max_batch`` prompts per call.

    Names without a completer go to ``default``; without one they are an error.

    Runs as ``mapInPandas``: each Arrow batch is split by model, and each
    model's prompts go out in chunks.  No group of rows is ever gathered
    into one task, so a hot route costs no more than a cold one.
    """
    schema = StructType(list(df.schema.fields) + [StructField(out, StringType(), True)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            labels = pd.Series([None] * len(pdf), index=pdf.index, dtype=object)
            for model, part in pdf.groupby(model_col, sort=False, dropna=True):
                prompts = [None if pd.isna(p) else p for p in part[prompt].tolist()]
                labels.loc[part.index] = call_in_batches(completers.get(model) or default or completers[model], prompts, max_batch)
            yield pdf.assign(**{out: labels})

    return df.mapInPandas(run, schema)


def register_model(
    spark: SparkSession,
    name: str,
    complete: Callable[[list[str]], list[str]],
    max_batch: int = MAX_PROMPTS_PER_CALL,
):
    """Make a completion-style model callable from DataFrames and by ``name`` from SQL.

    The model takes a list of prompts and returns one label per prompt; it
    is called inside an iterator pandas UDF, loaded once per task, with at
    most ``max_batch`` prompts per call and never with an empty list.  Null
    prompts give null.  Returns the UDF for DataFrame use.
    """

    @F.pandas_udf(StringType())
    def model_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for prompts in batches:
            values = [None if pd.isna(p) else p for p in prompts.tolist()]
            yield pd.Series(call_in_batches(complete, values, max_batch), index=prompts.index, dtype=object)

    spark.udf.register(name, model_udf)
    return model_udf
