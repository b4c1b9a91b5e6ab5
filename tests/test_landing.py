"""Schema inference over landed JSON files, with and without a base schema."""

import json

from pyspark.sql.types import LongType, StructField, StructType

from postwave.streaming.landing import infer_landing_schema


def test_infer_with_base(spark, tmp_path):
    # Rows made up for the test; one file lacks a field, one omits a null.
    d = tmp_path / "data" / "f"
    d.mkdir(parents=True)
    (d / "20261101_000000.json").write_text(json.dumps({"id": "1", "public_metrics": {"like_count": 3}, "possibly_sensitive": False}) + "\n")
    (d / "20261101_001500.json").write_text(json.dumps({"id": "2", "edit_history_tweet_ids": ["2"]}) + "\n")
    plain = {r.field: (r.ordinal, r.data_type) for r in infer_landing_schema(spark, str(tmp_path / "data")).collect()}
    assert plain == {
        "edit_history_tweet_ids": (1, "ARRAY<STRING>"), "id": (2, "STRING"),
        "possibly_sensitive": (3, "BOOLEAN"), "public_metrics": (4, "STRUCT<like_count: BIGINT>"),
    }
    base = StructType([StructField("id", LongType()), StructField("zeta", LongType())])
    based = {r.field: r.data_type for r in infer_landing_schema(spark, str(tmp_path / "data"), base).collect()}
    assert based["id"] == "BIGINT" and based["zeta"] == "BIGINT" and len(based) == 5
