"""Landing paths: ``landing/<folder>/<data|includes>/<yyyyMMdd_HHmmss>.json``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDER_PATTERN = r"([^/]+)/(?:data|includes)/[^/]+$"
STAMP_PATTERN = r"(\d{8}_\d{6})[^/]*$"


def folder_of(path: Column) -> Column:
    """The topic folder segment of a landing path."""
    return F.regexp_extract(path, FOLDER_PATTERN, 1)


def stamp_text(path: Column) -> Column:
    """The ``yyyyMMdd_HHmmss`` landing stamp of a path, as text."""
    return F.nullif(F.regexp_extract(path, STAMP_PATTERN, 1), F.lit(""))


def stamp_time(path: Column) -> Column:
    """The landing stamp of a path as a UTC timestamp."""
    return stamp_to_time(stamp_text(path))


def stamp_to_time(stamp: Column) -> Column:
    """Read ``yyyyMMdd_HHmmss`` text as a UTC timestamp."""
    return F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyyMMdd_HHmmssX"))


def time_to_stamp(ts: Column, grain: str = "second") -> Column:
    """Format a run time as ``yyyyMMdd`` (day) or ``yyyyMMdd_HHmmss`` (second), UTC."""
    fmt = {"day": "yyyyMMdd", "second": "yyyyMMdd_HHmmss"}[grain]
    return F.date_format(ts, fmt)
