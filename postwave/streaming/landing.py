"""The landing zone as a file stream with a fixed schema.

Layout: ``<root>/data/<folder>/<yyyyMMdd_HHmmss>.json`` (one file per poll
run, one JSON object per line), or the partitioned form
``<root>/data/folder=<folder>/run=<yyyyMMdd_HHmmss>/part-*`` that a Spark
writer produces.  Files of many small runs can be packed into
``<root>/data/folder=<folder>/part-*``, where each row names its landing path
in ``source_file``.  Author and place objects sit beside it under
``<root>/users`` and ``<root>/places``.

The stream lists ``<root>/data`` recursively without partition inference and
takes folder and stamp from each file's path, so listing stays a few calls
per folder however many runs have landed, no schema is inferred per batch,
and each file is read exactly once per checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postwave.functions.paths import stamp_time
from postwave.operators.posts import tag_topics_by_folder
from postwave.session import bounded_broadcast

LANDED_POST_DDL = (
    "id STRING, text STRING, lang STRING, created_at STRING, author_id STRING, conversation_id STRING, "
    "in_reply_to_user_id STRING, possibly_sensitive BOOLEAN, reply_settings STRING, "
    "edit_history_tweet_ids ARRAY<STRING>, "
    "public_metrics STRUCT<impression_count: BIGINT, like_count: BIGINT, quote_count: BIGINT, "
    "reply_count: BIGINT, retweet_count: BIGINT>, "
    "referenced_tweets ARRAY<STRUCT<type: STRING, id: STRING>>"
)
FOLDER_PATTERN = r"/data/(?:folder=)?([^/]+)/"
RUN_PATTERN = r"/data/[^/]+/(?:run=)?(\d{8}_\d{6})"


def landed_columns(schema: str | StructType = LANDED_POST_DDL) -> list[str]:
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return [f.name for f in st.fields]


LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
SPARK_DEFAULT_LISTING_PARALLELISM = "10000"


def tune_file_listing(spark: SparkSession) -> None:
    """Bound the tasks Spark uses to look up each micro-batch's files.

    A micro-batch names its files explicitly, and past a few dozen paths
    Spark looks them up with a distributed job of up to 10,000 tasks, one
    per file; with small landing files that job costs more than the batch.
    Twice the default parallelism keeps the lookup distributed but batched.
    A value the session already sets is left alone.
    """
    if spark.conf.get(LISTING_PARALLELISM, SPARK_DEFAULT_LISTING_PARALLELISM) == SPARK_DEFAULT_LISTING_PARALLELISM:
        spark.conf.set(LISTING_PARALLELISM, str(max(8, 2 * spark.sparkContext.defaultParallelism)))


def _percent_decode(path: Column) -> Column:
    """Decode percent escapes only; a plus sign in a path is no space."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_landing_stream(
    spark: SparkSession,
    root: str,
    topics: DataFrame,
    schema: str = LANDED_POST_DDL,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream landed post rows with ``source_file``, ``topic`` and the landing ``stamp``.

    Rows whose folder has no topic are dropped.  ``source_file`` is written
    as ``landing/<folder>/data/<stamp>.json``.
    """
    tune_file_listing(spark)
    reader = spark.readStream.schema(f"{schema}, source_file STRING").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.json(f"{root}/data")
    # File paths arrive URL-encoded; partition folders are escaped once more by the writer.
    path = _percent_decode(F.col("_metadata.file_path"))
    path = F.when(path.contains("/folder="), _percent_decode(path)).otherwise(path)
    located = raw.select(
        "*",
        F.regexp_extract(path, FOLDER_PATTERN, 1).alias("folder"),
        F.regexp_extract(path, RUN_PATTERN, 1).alias("run"),
    )
    labels = bounded_broadcast(topics.select("folder", "topic"))
    tagged = located.join(labels, "folder", "inner")
    own_path = F.concat(F.lit("landing/"), F.col("folder"), F.lit("/data/"), F.col("run"), F.lit(".json"))
    source_file = F.coalesce("source_file", own_path)
    return tagged.select(
        *landed_columns(schema), source_file.alias("source_file"), "topic", stamp_time(source_file).alias("stamp"), "folder"
    )


def read_landed_table_stream(
    spark: SparkSession,
    path: str,
    topics: DataFrame,
    schema: str = LANDED_POST_DDL,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a Parquet table of landed rows, with the columns of :func:`read_landing_stream`.

    The table keeps the landing path of each row in ``source_file``.  Files
    added to the table are read by the next trigger, each of them once.
    """
    reader = spark.readStream.schema(f"{schema}, source_file STRING")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A pattern, as a file stream takes a table that is a single file only by pattern.
    return tag_landed(reader.parquet(f"{path[:-1]}[{path[-1]}]"), topics, schema)


def tag_landed(rows: DataFrame, topics: DataFrame, schema: str = LANDED_POST_DDL) -> DataFrame:
    """Rows of a landed table with the columns of :func:`read_landing_stream`."""
    return tag_topics_by_folder(rows, topics).select(
        *landed_columns(schema), "source_file", "topic", stamp_time(F.col("source_file")).alias("stamp"), "folder")


def _ddl(dt) -> str:
    from pyspark.sql import types as T

    if isinstance(dt, T.StructType):
        return "STRUCT<" + ", ".join(f"{f.name}: {_ddl(f.dataType)}" for f in dt.fields) + ">"
    if isinstance(dt, T.ArrayType):
        return f"ARRAY<{_ddl(dt.elementType)}>"
    if isinstance(dt, T.MapType):
        return f"MAP<{_ddl(dt.keyType)}, {_ddl(dt.valueType)}>"
    return dt.simpleString().upper()


def infer_landing_schema(spark: SparkSession, path: str, base: StructType | None = None) -> DataFrame:
    """Infer the top-level field types of landed JSON files under ``path``, over a ``base`` schema.

    Fields of ``base`` keep their type, and are listed even when no file has
    them.  Returns ``ordinal, field, data_type`` in alphabetical field order.
    """
    inferred = spark.read.option("recursiveFileLookup", "true").json(path).schema
    types = {f.name: f.dataType for f in inferred.fields}
    if base is not None:
        types.update({f.name: f.dataType for f in base.fields})
    rows = [(i + 1, name, _ddl(types[name])) for i, name in enumerate(sorted(types))]
    return spark.createDataFrame(rows, "ordinal INT, field STRING, data_type STRING")
