"""Generic summaries: shares of a total, top-k per group and trailing averages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_of(df: DataFrame, value: str, by: Sequence[str], name: str = "share") -> DataFrame:
    """Add ``value / sum(value)`` within the groups ``by`` of an aggregated frame.

    The totals are a second, partial aggregation joined back on ``by``, so no
    single task ever holds a whole group of detail rows.
    """
    totals = df.groupBy(*by).agg(F.sum(value).alias("_total"))
    return (
        df.join(totals, list(by), "inner")
        .withColumn(name, F.col(value) / F.col("_total"))
        .drop("_total")
    )


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order).

    ``row_number() <= k`` plans as a partial ``WindowGroupLimit`` before the
    shuffle, so each task ships at most ``k`` rows per group.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def sum_or_zero(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def preview(df: DataFrame, n: int = 10, order_by: Sequence[Column] | None = None) -> DataFrame:
    """``n`` rows to look at: the first ``n`` under ``order_by`` (a top-k, map-side), else any ``n``."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
