"""Catalog tables and views: batch and incremental reads, streaming sinks, named streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postwave.operators.models import sql_string


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Batch scan of a catalog table."""
    return spark.read.table(name)


def stream_table(spark: SparkSession, name: str) -> DataFrame:
    """Incremental read of an append-only catalog table."""
    return spark.readStream.table(name)


def streaming_view(df: DataFrame, name: str) -> DataFrame:
    """Name a (streaming or batch) DataFrame so SQL can refer to it."""
    df.createOrReplaceTempView(name)
    return df


def write_streaming_table(
    df: DataFrame,
    name: str,
    checkpoint: str,
    comment: str | None = None,
    location: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Create the Parquet table ``name`` if absent, then keep it fed from the stream ``df``."""
    spark = df.sparkSession
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    ddl = f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet"
    if comment:
        ddl += f" COMMENT {sql_string(comment)}"
    if location:
        ddl += f" LOCATION {sql_string(location)}"
    spark.sql(ddl)
    writer = df.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return writer.toTable(name)
