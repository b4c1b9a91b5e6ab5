"""Topic search rules: assign posts to every topic whose rule their text matches.

A rule is alternatives separated by ``OR`` (in capitals); an alternative is
terms separated by spaces that must all match.  A term is a word, a
``#tag`` (an equal word directly after ``#``) or a ``"quoted phrase"`` (its
words consecutively).  Rules are configuration: Spark SQL splits them into
term rows, and those few rows are compiled into one boolean expression per
topic that is evaluated per post, so matching needs no join with the rules.
"""

from __future__ import annotations

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwave.functions.text import normalise
from postwave.session import CONFIG_ROW_LIMIT

RULE_WORD = r"[\p{L}\p{N}_]+"


def rule_terms(topics: DataFrame) -> DataFrame:
    """Split each topic's rule into ``(topic, alt, kind, value)`` rows, terms normalised."""
    found = F.regexp_extract_all(F.col("rule"), F.lit(r'"[^"]*"|\S+'), F.lit(0))
    # An OR inside a quoted phrase is one of its words.
    numbered = F.transform(F.col("_terms"), lambda t, i: F.struct(
        F.size(F.filter(F.slice("_terms", F.lit(1), i + 1), lambda x: x == "OR")).alias("alt"), t.alias("raw")))
    terms = topics.select("topic", found.alias("_terms")).select("topic", F.inline(numbered)).where("raw <> 'OR'")
    kind = F.when(F.col("raw").startswith('"'), F.lit("phrase")).when(F.col("raw").startswith("#"), F.lit("tag")).otherwise(F.lit("word"))
    body = F.when(kind == "phrase", F.expr("substr(raw, 2, length(raw) - 2)")).when(kind == "tag", F.expr("substr(raw, 2)")).otherwise(F.col("raw"))
    return terms.select("topic", "alt", kind.alias("kind"), normalise(body).alias("value"))


def _term_match(kind: str, value: str) -> Column:
    words = F.col("_words")
    if kind == "word":
        return F.array_contains(words, F.lit(value))
    if kind == "tag":
        return F.array_contains(F.col("_tags"), F.lit(value))
    phrase_words = regex.findall(RULE_WORD, value)
    if not phrase_words:
        return F.lit(False)
    return F.col("_joined").contains(" " + " ".join(phrase_words) + " ")


def compile_rules(topics: DataFrame) -> dict[str, Column]:
    """``topic -> boolean Column`` over the helper columns added by :func:`with_rule_inputs`."""
    rows = rule_terms(topics).limit(CONFIG_ROW_LIMIT + 1).collect()
    if len(rows) > CONFIG_ROW_LIMIT:
        raise ValueError("too many rule terms to compile")
    alts: dict[str, dict[int, list[Column]]] = {}
    for r in rows:
        alts.setdefault(r.topic, {}).setdefault(r.alt, []).append(_term_match(r.kind, r.value or ""))
    compiled = {}
    for topic, by_alt in alts.items():
        expr = F.lit(False)
        for terms in by_alt.values():
            conj = F.lit(True)
            for t in terms:
                conj = conj & t
            expr = expr | conj
        compiled[topic] = expr
    return compiled


def with_rule_inputs(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the normalised words, tags and space-joined words a rule is matched against."""
    norm = normalise(F.col(text))
    return (
        df.withColumn("_norm", norm)
        .withColumn("_words", F.regexp_extract_all(F.col("_norm"), F.lit(RULE_WORD), 0))
        .withColumn("_tags", F.regexp_extract_all(F.col("_norm"), F.lit("#(" + RULE_WORD + ")"), 1))
        .withColumn("_joined", F.concat(F.lit(" "), F.array_join(F.col("_words"), " "), F.lit(" ")))
    )


def match_topics(df: DataFrame, topics: DataFrame, text: str = "text") -> DataFrame:
    """One row per input row and matching topic (``matched_topic``); rows matching none drop out."""
    compiled = compile_rules(topics)
    prepared = with_rule_inputs(df, text)
    matches = F.filter(
        F.array(*[F.when(expr, F.lit(topic)) for topic, expr in sorted(compiled.items())]), lambda x: x.isNotNull()
    ) if compiled else F.array().cast("array<string>")
    return prepared.select(*df.columns, F.explode(matches).alias("matched_topic"))


def own_rule_match(df: DataFrame, topics: DataFrame, topic_col: str = "topic", text: str = "text") -> DataFrame:
    """Add ``matched``: whether each row's text matches the rule of its own topic."""
    compiled = compile_rules(topics)
    prepared = with_rule_inputs(df, text)
    expr = F.lit(False)
    for topic, e in compiled.items():
        expr = F.when(F.col(topic_col) == F.lit(topic), e).otherwise(expr)
    return prepared.select(*df.columns, F.coalesce(expr, F.lit(False)).alias("matched"))
