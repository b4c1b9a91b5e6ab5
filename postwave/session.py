"""Session helpers: time zone, table loading, scratch space and bounded broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Configuration tables (topics, cursors, model lexicons) are small by design;
# anything larger than this is joined without a broadcast hint.
CONFIG_ROW_LIMIT = 100_000


def use_utc(spark: SparkSession) -> None:
    """All day, hour and weekday arithmetic in the jobs is defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_existing(load: Callable[[str], DataFrame], path: str) -> DataFrame | None:
    """What ``load`` reads from ``path``, or None when nothing was written there yet; other errors stay errors."""
    try:
        return load(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def bounded_broadcast(df: DataFrame, max_rows: int = CONFIG_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven to be at most ``max_rows``.

    Larger inputs are returned unchanged so the planner falls back to a
    shuffled join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
            "spark.checkpoint.dir", None
        )
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="postwave-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when unset."""
    return _checkpoint_root(spark)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the session's shared checkpoint folder."""
    root = _checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = f"{root}/postwave/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
