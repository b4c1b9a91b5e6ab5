"""Landing raw JSON per topic folder and poll run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _with_place(df: DataFrame, kind: str) -> Column:
    """The raw JSON objects with their run's landing path, and their page and position where ``df`` has them."""
    path = F.concat(F.lit("landing/"), "folder", F.lit(f"/{kind}/"), "stamp", F.lit(".json"))
    place = F.to_json(F.struct(path.alias("source_file"), *[c for c in ("page_id", "position") if c in df.columns]))
    return (F.when(F.col("raw").rlike(r'^\{\s*"'), F.concat(F.regexp_replace(place, r"\}$", ","), F.expr("substring(raw, 2)")))
            .when(F.col("raw").rlike(r"^\{\s*\}$"), place).otherwise(F.col("raw")))


def write_landing(df: DataFrame, root: str, kind: str, step: int | None = None) -> None:
    """Land raw JSON text under ``<root>/<kind>/folder=<folder>/run=<stamp>/``.

    ``df`` carries ``folder``, ``stamp`` and the JSON column ``raw``.  Writing
    uses dynamic partition overwrite, so landing the same run again replaces
    its own files and nothing else; a run with no rows writes no files.

    With ``step``, all runs of a step share the files under
    ``folder=<folder>/step=<step>/``, as many small runs would mean as many
    small files.  Each object then names its run's path in ``source_file``.
    """
    if step is None:
        rows, part = df.select("folder", F.col("stamp").alias("run"), "raw"), "run"
    else:
        rows, part = df.select("folder", F.lit(step).alias("step"), _with_place(df, kind).alias("raw")), "step"
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("folder", part).text(f"{root}/{kind}"))
