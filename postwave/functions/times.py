"""Post times: ISO 8601 text in UTC, parsed strictly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted form, e.g. 2026-11-03T14:22:05.123Z (fraction optional).
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"


def parse_iso(c: Column) -> Column:
    """ISO 8601 UTC text as a timestamp; any other form, or an impossible date, is null."""
    return F.when(c.rlike(ISO_PATTERN), F.try_to_timestamp(c))


def day_of_week(ts: Column) -> Column:
    """UTC weekday, Sunday 1 through Saturday 7."""
    return F.dayofweek(ts)


def is_weekend(ts: Column) -> Column:
    """1 for Saturday and Sunday, else 0 (also for a null time)."""
    return F.when(F.dayofweek(ts).isin(1, 7), F.lit(1)).otherwise(F.lit(0))
