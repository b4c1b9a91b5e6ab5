"""Reports on the stored search responses themselves: places of posts, and fields that the landing schema can't hold."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, LongType, StringType, StructType

from postwave.functions.ids import edit_chain_key
from postwave.operators.posts import is_repost
from postwave.session import bounded_broadcast, read_table, scratch_dir, use_utc
from postwave.sources.pages import parse_pages
from postwave.streaming.landing import LANDED_POST_DDL

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PLACED_POST = "author_id STRING, id STRING, edit_history_tweet_ids ARRAY<STRING>, referenced_tweets ARRAY<STRUCT<type: STRING, id: STRING>>, geo STRUCT<place_id: STRING>"


def placed_posts(pages: DataFrame, topics: DataFrame) -> DataFrame:
    """``topic, pk_id, author_id, place_id, country_code`` of each post element with a place, reposts left out.

    The place object is looked up among those sent with the same page, the
    first one where several have the id.
    """
    parsed = parse_pages(pages).where("valid").join(bounded_broadcast(topics.select("folder", "topic")), "folder")
    places = F.transform(F.col("page.includes.places"), lambda p: F.from_json(p, "id STRING, country_code STRING"))
    elements = parsed.select("topic", places.alias("places"), F.explode("page.data").alias("raw")).withColumn("p", F.from_json("raw", PLACED_POST))
    posts = elements.where(F.col("p.geo.place_id").isNotNull() & ~is_repost(F.col("p.referenced_tweets")))
    found = posts.select(
        "topic", edit_chain_key(F.col("p.edit_history_tweet_ids"), F.col("p.id")).alias("pk_id"), "p.author_id", "p.geo.place_id",
        F.expr("get(filter(places, x -> x.id = p.geo.place_id), 0).country_code").alias("country_code"))
    return found.where("pk_id is not null")


def topic_geography(spark: SparkSession, root: str) -> DataFrame:
    """Posts, authors and places per topic and country, and the country's share of the topic's placed posts.

    Pages stored twice, repeated posts and edits count once.  A post whose
    versions name two countries counts in both.
    """
    found = placed_posts(read_table(spark, root, "search_pages"), read_table(spark, root, "search_topics")).distinct()
    by_country = found.groupBy("topic", "country_code").agg(
        F.countDistinct("pk_id").alias("posts"), F.countDistinct("author_id").alias("authors"), F.countDistinct("place_id").alias("places"))
    totals = found.groupBy("topic").agg(F.countDistinct("pk_id").alias("all_posts"))
    return by_country.join(totals, "topic").select("topic", "country_code", "posts", "authors", "places", (F.col("posts") / F.col("all_posts")).alias("share"))


def json_type(value: object) -> str:
    """``object``, ``array``, ``string``, ``boolean`` or ``number``."""
    for kind, name in ((dict, "object"), (list, "array"), (str, "string"), (bool, "boolean")):
        if isinstance(value, kind):
            return name
    return "number"


def drifts(value: object, expected: DataType | None, path: str = "") -> Iterator[tuple[str, object]]:
    """The top-most parts of a JSON value that a column of type ``expected`` can't hold; ``None`` expects nothing."""
    if value is None:
        return
    if isinstance(expected, StructType) and isinstance(value, dict):
        fields = {f.name: f.dataType for f in expected.fields}
        for name, part in value.items():
            yield from drifts(part, fields.get(name), f"{path}.{name}" if path else name)
    elif isinstance(expected, ArrayType) and isinstance(value, list):
        for part in value:
            yield from drifts(part, expected.elementType, f"{path}[]")
    else:
        fits = {StringType: str, BooleanType: bool, LongType: int}.get(type(expected))
        if fits is None or not isinstance(value, fits) or (fits is int and isinstance(value, bool)):
            yield path, value


def drifting_values(pages: DataFrame, schema: StructType) -> DataFrame:
    """Every value of the pages' posts that ``schema`` can't hold: ``page_id, fetched_at, position, path, json_type, value``.

    ``value`` is JSON text.  Pages that aren't valid JSON are left out.
    """
    valid = parse_pages(pages).where(F.col("valid") & F.col("page.data").isNotNull()).select("page_id", "fetched_at", "body")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at, body in enumerate(batch.column("body").to_pylist()):
                for position, post in enumerate(json.loads(body, strict=False)["data"]):
                    rows += [(at, position, path, json_type(v), json.dumps(v, ensure_ascii=False)) for path, v in drifts(post, schema)]
            at, position, path, kind, value = zip(*rows, strict=True) if rows else [()] * 5
            row = pa.array(at, pa.int64())
            yield pa.record_batch({
                "page_id": batch.column("page_id").take(row), "fetched_at": batch.column("fetched_at").take(row), "position": pa.array(position, pa.int32()),
                "path": pa.array(path, pa.string()), "json_type": pa.array(kind, pa.string()), "value": pa.array(value, pa.string())})

    types = dict(valid.dtypes)
    return valid.mapInArrow(run, f"page_id {types['page_id']}, fetched_at {types['fetched_at']}, position int, path string, json_type string, value string")


def report_schema_drift(spark: SparkSession, root: str, out: str | None = None, schema: StructType | None = None) -> DataFrame:
    """New fields and changed types in what the search service sends, with how many posts hold them and since when.

    The values themselves are kept in a new table at ``out``.
    """
    use_utc(spark)
    out = out or f"{scratch_dir(spark, 'schema-drift')}/values"
    drifting_values(read_table(spark, root, "search_pages"), schema or StructType.fromDDL(LANDED_POST_DDL)).write.parquet(out)
    # A post counts once however many such values it holds; counting by post first spreads a field that all posts have.
    by_post = spark.read.parquet(out).groupBy("path", "json_type", "page_id", "position").agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    return by_post.groupBy("path", "json_type").agg(
        F.count(F.lit(1)).alias("posts"), F.min("first").alias("first_fetched_at"), F.max("last").alias("last_fetched_at"))
