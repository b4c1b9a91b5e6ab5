"""Post-level projections and filters: topic tagging, flattening, language and reposts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwave.functions.ids import edit_chain_key, parse_id
from postwave.functions.paths import folder_of, stamp_time
from postwave.functions.times import parse_iso
from postwave.session import bounded_broadcast

# The silver column set, in table order.
SILVER_COLUMNS = [
    "topic", "author_id", "conversation_id", "created_at", "id",
    "in_reply_to_user_id", "lang", "possibly_sensitive", "impression_count",
    "like_count", "quote_count", "reply_count", "retweet_count",
    "reply_settings", "text", "pk_id",
]
METRICS = ["impression_count", "like_count", "quote_count", "reply_count", "retweet_count"]


def tag_topic(df: DataFrame, label: str) -> DataFrame:
    """Keep every column and add a constant topic label."""
    return df.withColumn("topic", F.lit(label))


def tag_topics_by_folder(landed: DataFrame, topics: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Tag each landed row with the topic whose folder holds its file.

    ``topics`` is the topic configuration (``topic``, ``folder``); rows whose
    folder has no topic are dropped.  The configuration is broadcast only
    behind a row-count check.
    """
    folders = bounded_broadcast(topics.select("folder", "topic"))
    return landed.withColumn("folder", folder_of(F.col(path_col))).join(folders, "folder", "inner")


def with_post_keys(df: DataFrame) -> DataFrame:
    """Add the numeric version id ``vid``, the edit-chain key ``pk_id`` and the landing ``stamp``."""
    return (
        df.withColumn("vid", parse_id(F.col("id")))
        .withColumn("pk_id", edit_chain_key(F.col("edit_history_tweet_ids"), F.col("id")))
        .withColumn("stamp", stamp_time(F.col("source_file")))
    )


def _column_or_null(df: DataFrame, name: str, dtype: str) -> Column:
    if name in df.columns:
        return F.col(name)
    return F.lit(None).cast(dtype).alias(name)


def flatten_posts(raw: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Project raw post rows onto the silver columns.

    Metrics are lifted out of ``public_metrics`` (null when the struct is
    null), ``created_at`` becomes a UTC timestamp, ``id`` a bigint and
    ``pk_id`` the edit-chain key.  A folder whose files lack
    ``in_reply_to_user_id`` gives null in that column.
    """
    cols = {
        "topic": F.col("topic"),
        "author_id": F.col("author_id"),
        "conversation_id": F.col("conversation_id"),
        "created_at": parse_iso(F.col("created_at")),
        "id": parse_id(F.col("id")),
        "in_reply_to_user_id": _column_or_null(raw, "in_reply_to_user_id", "string"),
        "lang": F.col("lang"),
        "possibly_sensitive": F.col("possibly_sensitive"),
    }
    for m in METRICS:
        cols[m] = F.col("public_metrics").getField(m)
    cols["reply_settings"] = F.col("reply_settings")
    cols["text"] = F.col("text")
    cols["pk_id"] = edit_chain_key(F.col("edit_history_tweet_ids"), F.col("id"))
    return raw.select([c.alias(n) for n, c in cols.items()] + [F.col(c) for c in extra])


def union_topics(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack per-topic frames by column name, duplicates kept; a column one frame lacks is null."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def build_prompt(text: Column, suffix: str = " ->") -> Column:
    """The completion prompt of a text: the text followed by the separator."""
    return F.concat(text, F.lit(suffix))


def filter_language(df: DataFrame, lang: str = "en") -> DataFrame:
    """Exact language match; a null language is dropped."""
    return df.where(F.col("lang") == F.lit(lang))


def filter_topic(df: DataFrame, topic: str, lang: str = "en") -> DataFrame:
    """Topic and language conjunction that selects one scoring branch."""
    return df.where((F.col("topic") == F.lit(topic)) & (F.col("lang") == F.lit(lang)))


def is_repost(refs: Column) -> Column:
    """True when the references hold an entry whose type is exactly ``retweeted``."""
    return F.coalesce(F.exists(refs, lambda r: r.getField("type") == F.lit("retweeted")), F.lit(False))


def exclude_reposts(raw: DataFrame, refs: str = "referenced_tweets") -> DataFrame:
    """Drop reposts; every other row passes unchanged, repeats included."""
    return raw.where(~is_repost(F.col(refs)))


def reference_id(refs: Column, kinds: Iterable[str]) -> Column:
    """Numeric id of the first reference of the given kinds, or null."""
    kinds = list(kinds)
    picked = F.filter(refs, lambda r: r.getField("type").isin(kinds))
    return parse_id(F.get(picked, 0).getField("id"))


def reference_ids(refs: Column, kinds: Iterable[str]) -> Column:
    """Numeric ids of every reference of the given kinds."""
    kinds = list(kinds)
    picked = F.filter(refs, lambda r: r.getField("type").isin(kinds))
    return F.filter(F.transform(picked, lambda r: parse_id(r.getField("id"))), lambda x: x.isNotNull())
