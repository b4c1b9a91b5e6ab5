"""Saved classifiers by name and version, one version of each name being in production.

Two small tables under the store's folder are only appended to: ``versions``
names the folder of each saved version, ``production`` records each promotion.
The latest promotion of a name holds, so going back is one more promotion.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.session import read_existing


@dataclass(frozen=True)
class ModelStore:
    """The store under ``root``; one job at a time may write to it."""

    spark: SparkSession
    root: str

    def _table(self, name: str, ddl: str) -> DataFrame:
        found = read_existing(self.spark.read.schema(ddl).parquet, f"{self.root}/{name}")
        return self.spark.createDataFrame([], ddl) if found is None else found

    def versions(self) -> DataFrame:
        return self._table("versions", "name STRING, version INT, path STRING")

    def promotions(self) -> DataFrame:
        return self._table("production", "name STRING, version INT, number INT")

    def _append(self, table: str, like: DataFrame, row: tuple) -> None:
        self.spark.createDataFrame([row], like.schema).coalesce(1).write.mode("append").parquet(f"{self.root}/{table}")

    def save(self, name: str, model: PipelineModel) -> int:
        """Save ``model`` as the next version of ``name``; it is listed only once it is complete."""
        path, known = f"{self.root}/models/{uuid.uuid4().hex}", self.versions()
        version = (known.where(F.col("name") == name).agg(F.max("version")).first()[0] or 0) + 1
        model.write().save(path)
        self._append("versions", known, (name, version, path))
        return version

    def promote(self, name: str, version: int) -> None:
        """Put a saved version into production in place of the present one."""
        if self.versions().where((F.col("name") == name) & (F.col("version") == version)).isEmpty():
            raise ValueError(f"{name!r} has no version {version}")
        marks = self.promotions()
        self._append("production", marks, (name, version, (marks.agg(F.max("number")).first()[0] or 0) + 1))

    def load(self, name: str, version: int) -> PipelineModel:
        return PipelineModel.load(self.versions().where((F.col("name") == name) & (F.col("version") == version)).first().path)

    def production(self) -> dict[str, int]:
        """The version in production of every name that has one."""
        latest = self.promotions().groupBy("name").agg(F.max_by("version", "number").alias("version"))
        return {r["name"]: r.version for r in latest.collect()}
