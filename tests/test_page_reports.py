"""Schema drift against a plain walk over the pages, and on made-up fields."""

import json
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql.types import StructType

from postwave.plans.page_reports import drifting_values, drifts, json_type, report_schema_drift


@pytest.fixture
def schema(spark):
    return StructType.fromDDL("id STRING, n BIGINT, ok BOOLEAN, s STRUCT<a: STRING, b: BIGINT>, refs ARRAY<STRUCT<id: STRING>>, tags ARRAY<STRING>")


@pytest.mark.parametrize(("post", "want"), [
    ({"id": "1", "n": 5, "ok": True, "s": {"a": "x", "b": None}, "refs": [{"id": "2"}], "tags": []}, []),
    ({"id": 1, "n": 5.0, "ok": 0, "s": [], "refs": {}, "tags": "x"}, [("id", "number"), ("n", "number"), ("ok", "number"), ("s", "array"), ("refs", "object"), ("tags", "string")]),
    ({"ID": "x", "n": True, "new": {"deep": 1}, "none": None}, [("ID", "string"), ("n", "boolean"), ("new", "object")]),
    ({"s": {"c": 1, "b": "7"}, "refs": [{"id": 3}, {"id": "4", "kind": []}, "x", None], "tags": ["a", 1]},
     [("s.c", "number"), ("s.b", "string"), ("refs[].id", "number"), ("refs[].kind", "array"), ("refs[]", "string"), ("tags[]", "number")]),
])
def test_top_most_drifting_values(schema, post, want):
    assert [(path, json_type(v)) for path, v in drifts(post, schema)] == want


def test_values_are_kept(spark, schema):
    body = json.dumps({"data": [{"id": "1"}, {"id": "2", "mood": "glad é"}, {"id": "3", "tags": [1, 2]}]})
    rows = [(7, body), (8, body[:-4]), (9, '{"meta": {"result_count": 0}}'), (10, '{"data": null}')]
    pages = spark.createDataFrame(rows, "page_id long, body string").selectExpr("*", "timestamp '2026-11-01' as fetched_at")
    found = [tuple(r) for r in drifting_values(pages, schema).select("page_id", "position", "path", "json_type", "value").collect()]
    assert sorted(found) == [(7, 1, "mood", "string", '"glad é"'), (7, 2, "tags[]", "number", "1"), (7, 2, "tags[]", "number", "2")]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_report_counts_posts(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    known = {"id", "text", "lang", "created_at", "author_id", "conversation_id", "in_reply_to_user_id", "possibly_sensitive", "reply_settings",
             "edit_history_tweet_ids", "public_metrics", "referenced_tweets"}
    want = defaultdict(int)
    for (body,) in duckdb.sql(f"select body from '{root}/search_pages.parquet' where json_valid(body)").fetchall():
        for post in json.loads(body).get("data") or []:
            for name in {n for n, v in post.items() if n not in known and v is not None}:
                want[name, json_type(post[name])] += 1
            want["public_metrics.bookmark_count", "number"] += (post.get("public_metrics") or {}).get("bookmark_count") is not None
    found = {(r["path"], r["json_type"]): r["posts"] for r in report_schema_drift(spark, root).collect()}
    assert found == {k: n for k, n in want.items() if n}
