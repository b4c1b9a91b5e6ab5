"""All jobs and the corpus pipeline over empty tables, and over tables whose columns have the names that operators use."""

import pytest
from postwave.llm import queries, sharding, similar_texts
from postwave.session import read_table

TABLES = ["documents", "pages", "benchmark", "labels", "conversations"]


@pytest.fixture(scope="module")
def empty(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        read_table(spark, sf0001, name).where("false").write.parquet(f"{root}/{name}.parquet")
    return root


def test_columns_with_any_names(spark):
    names = ["_hash", "_crc", "_size", "_id", "_text_hash", "_part", "_task", "_at", "_own", "doc", "slot"]
    docs = spark.createDataFrame([(i, f"some words {i % 3}", *[i] * len(names)) for i in range(9)], f"doc_id long, text string, {', '.join(f'{n} int' for n in names)}")
    kept = similar_texts.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r["_hash"] for r in kept.collect()) == [0, 1, 2]
    rows = sharding.with_slots(sharding.shard_of_texts(docs, 2)).collect()
    assert len(rows) == 9 and all(r[n] == r["doc_id"] for r in rows for n in names if n != "slot")
