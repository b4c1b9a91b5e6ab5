"""Chat formatting: turns of a conversation become one training string with a loss mask.

A message looks like ``<|im_start|>role\\ntext<|im_end|>\\n``.  Adjacent turns
of one role share a message, their texts divided by ``<|im_turn|>``.  Control
strings that occur inside a text are escaped, so the original turns can be
read back from the formatted string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, TURN, BREAK = "<|im_start|>", "<|im_end|>\n", "<|im_turn|>", "<|im_break|>"


def escape(text: Column) -> Column:
    """Put one more backslash into each ``<|``, ``<\\|``, ``<\\\\|`` ..., so that none reads as a control string."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit(BREAK))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit(BREAK), F.lit("\n")))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: its key, ``segments`` and ``formatted``.

    ``segments`` is an array of ``struct<text, loss>`` in order; ``loss`` is
    true for exactly the texts of ``learn_role``.  ``formatted`` joins their
    texts.  Turns are ordered by number, then role and text; repeated turns
    all stay; null roles and texts count as empty; a null key is a
    conversation of its own.  One conversation must fit one row.
    """
    rows = turns.select(
        F.col(conversation), F.struct(
            F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text")).alias("_t"))
    sorted_turns = rows.groupBy(conversation).agg(F.sort_array(F.collect_list("_t")).alias("_turns"))
    t = F.col("_turns")

    def segment(value: Column, loss: Column | bool = False) -> Column:
        return F.struct(value.alias("text"), (F.lit(loss) if isinstance(loss, bool) else loss).alias("loss"))

    def segments(x: Column, i: Column) -> Column:
        """What stands before the turn's text, then the text."""
        head = F.concat(F.lit(START), _escape_role(x["role"]), F.lit("\n"))
        before = F.when(i == 0, head).when(F.get(t, i - 1)["role"] == x["role"], F.lit(TURN)).otherwise(F.concat(F.lit(END), head))
        return F.array(segment(before), segment(escape(x["text"]), x["role"] == learn_role))

    pieces = F.concat(F.flatten(F.transform(t, segments)), F.array(segment(F.lit(END))))
    return sorted_turns.select(conversation, pieces.alias("segments")).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string, as an array of ``struct<role, text>``."""
    end, turn = r"<\|im_end\|>\n", r"<\|im_turn\|>"

    def message(m: Column) -> Column:
        cut = F.instr(m, "\n")
        role = _unescape_role(F.substring(m, F.lit(len(START) + 1), cut - len(START) - 1))
        texts = F.split(F.substring(m, cut + 1, F.length(m)), turn)
        return F.transform(texts, lambda x: F.struct(role.alias("role"), unescape(x).alias("text")))

    messages = F.filter(F.split(formatted, end), lambda m: m != "")
    return F.flatten(F.transform(messages, message))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def turn_text(turns: Column) -> Column:
    """Role and text of each turn on lines of their own, for comparing conversations."""
    return F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
