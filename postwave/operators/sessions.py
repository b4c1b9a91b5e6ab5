"""Ordered-within-key operators that stay skew-safe.

A window partitioned by a hot key (one account, one folder) would put all of
its rows into one task.  These helpers partition by (key, time bucket)
instead and carry the little state a row needs from earlier buckets through
a per-bucket aggregate, which has one row per key and bucket whatever the
data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(t: Column, bucket_seconds: int) -> Column:
    return F.floor(t / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def previous_time(
    df: DataFrame, keys: Sequence[str], t: str, tie: Sequence[str] = (), bucket_seconds: int = 3600, out: str = "_prev_t"
) -> DataFrame:
    """Add the time ``t`` (microseconds) of the previous row of the same key.

    Rows are ordered by ``t`` then ``tie``.  The first row of a bucket takes
    the last time of the nearest earlier non-empty bucket of its key.
    """
    keys = list(keys)
    b = "_bucket"
    df = df.withColumn(b, _bucket(F.col(t), bucket_seconds))
    w = Window.partitionBy(*keys, b).orderBy(F.col(t), *[F.col(c) for c in tie])
    df = df.withColumn(out, F.lag(F.col(t)).over(w))
    last = df.groupBy(*keys, b).agg(F.max(t).alias("_bucket_last"))
    wk = Window.partitionBy(*keys).orderBy(b)
    last = last.withColumn("_carry", F.lag("_bucket_last").over(wk)).drop("_bucket_last")
    return (
        df.join(last, keys + [b], "left")
        .withColumn(out, F.coalesce(F.col(out), F.col("_carry")))
        .drop("_carry")
    )


def latest_marker(
    df: DataFrame,
    keys: Sequence[str],
    t: str,
    marker: Column,
    value: Column,
    tie: Sequence[str] = (),
    bucket_seconds: int = 3600,
    out: str = "_marker",
) -> DataFrame:
    """Add, per row, ``value`` of the latest marked row at or before it in its key.

    Ordering is by ``t`` (microseconds) then ``tie``; ``value`` must grow in
    that order (for instance the marked row's own time), so the latest marked
    row is the one with the largest value.  Null when no marked row precedes.
    """
    keys = list(keys)
    b = "_bucket"
    df = df.withColumn(b, _bucket(F.col(t), bucket_seconds)).withColumn("_mv", F.when(marker, value))
    w = Window.partitionBy(*keys, b).orderBy(F.col(t), *[F.col(c) for c in tie]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    df = df.withColumn(out, F.max("_mv").over(w))
    per_bucket = df.groupBy(*keys, b).agg(F.max("_mv").alias("_bucket_mv"))
    wk = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("_carry", F.max("_bucket_mv").over(wk)).drop("_bucket_mv")
    return (
        df.join(carry, keys + [b], "left")
        .withColumn(out, F.coalesce(F.col(out), F.col("_carry")))
        .drop("_carry", "_mv", b)
    )


def sessionize(
    df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int, tie: Sequence[str] = (), bucket_seconds: int = 3600
) -> DataFrame:
    """Add ``session_start``: the time of the first row of each row's session.

    A session starts at a key's first row and at every row more than
    ``gap_seconds`` after the previous row; a gap of exactly ``gap_seconds``
    continues the session.
    """
    t = "_t"
    df = df.withColumn(t, F.unix_micros(F.col(ts)))
    df = previous_time(df, keys, t, tie, bucket_seconds, out="_prev_t").drop("_bucket")
    start = F.col("_prev_t").isNull() | ((F.col(t) - F.col("_prev_t")) > F.lit(gap_seconds * 1_000_000))
    df = latest_marker(df, keys, t, start, F.col(t), tie, bucket_seconds, out="_start")
    return df.withColumn("session_start", F.timestamp_micros(F.col("_start"))).drop(t, "_prev_t", "_start")
