"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One task joins this many rows of a key with ease; only larger keys can be hot.
HOT_ROWS = 100_000


def hot_keys(df: DataFrame, key: str, fraction: float) -> DataFrame:
    """Keys holding more than ``fraction`` of ``df``'s rows.

    At most ``1 / fraction`` keys can qualify, so the result has a proven
    size bound and may be broadcast.  Counting is a partial aggregation.
    """
    total = df.count()
    threshold = max(1, int(total * fraction))
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > threshold).select(key)


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "left",
    fraction: float = 0.001,
    hot: DataFrame | None = None,
    rows: int | None = None,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Join ``left`` to ``right`` (unique on ``key``) without one task taking a hot key's rows.

    A key is hot with more than ``hot_rows`` rows and more than ``fraction``
    of all.  Rows of ``left`` with a hot key meet a broadcast copy of the
    matching ``right`` rows (at most ``1 / fraction`` of them, one per key);
    all other rows take the ordinary shuffled join.  The union is the plain
    join.  ``hot`` may name the hot keys from a cheaper source than ``left``,
    and ``rows`` the rows of ``left`` where they are known; both change only
    the balance, never the result.
    """
    if hot is None:
        total = left.count() if rows is None else rows
        if total <= hot_rows:
            return left.join(right, key, how)
        counts = left.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        hot = counts.where(F.col("_n") > max(hot_rows, int(total * fraction))).select(key)
    hot = F.broadcast(hot)
    right_hot = F.broadcast(right.join(hot, key, "left_semi"))
    left_hot = left.join(hot, key, "left_semi")
    left_cold = left.join(hot, key, "left_anti")
    return left_cold.join(right, key, how).unionByName(left_hot.join(right_hot, key, how))
