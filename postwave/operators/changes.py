"""Keyed change application: latest row per key (type 1) and validity intervals (type 2)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def apply_changes_scd1(changes: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the whole row that sorts first under ``order``.

    ``order`` lists sort expressions such as ``F.col("vid").desc()``; the
    latest sequence value should sort first.  The plan is a shuffle on the
    keys with a partial per-key limit before it (``WindowGroupLimit``), so
    repeated versions are dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return changes.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def apply_changes_scd2(
    versions: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    tie_break: Sequence[str] = (),
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Give every version a half-open validity interval ``[valid_from, valid_to)``.

    Versions of a key are ordered by ``sequence_by`` then ``tie_break``;
    ``valid_to`` is the next version's sequence value and null for the last.
    Equal sequence values give zero-length intervals, and a version that
    arrives late splits the interval it falls in because the intervals are
    recomputed over the full version log.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(sequence_by), *[F.col(c) for c in tie_break])
    return versions.withColumn(valid_from, F.col(sequence_by)).withColumn(
        valid_to, F.lead(F.col(sequence_by)).over(w)
    )
