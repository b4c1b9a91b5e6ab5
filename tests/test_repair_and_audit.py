"""Repaired posts and the audit of poll runs against plain Python."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from postwave.operators.rules import rule_terms
from postwave.plans import repair
from postwave.plans.silver import current_posts
from postwave.session import read_table


def test_repairs_of_single_rows(spark):
    # Made-up ids and times.
    rows = [("12", ["3"], "2026-11-03T14:22:05.123Z"), ("2.1E18", ["7", "x", "30"], "Tue Nov 03 14:22:05 +0130 2026"),
            ("9x", ["y"], "Nov 03 2026"), (None, None, None), ("5x", ["5"], "Tue Nov 33 14:22:05 +0000 2026")]
    df = spark.createDataFrame(rows, "id string, edit_history_tweet_ids array<string>, created_at string")
    found = [(r.id, r.created_at) for r in repair.repair(df).collect()]
    assert found == [("12", rows[0][2]), ("30", "2026-11-03T12:52:05Z"), ("9x", rows[2][2]), (None, None), ("5", rows[4][2])]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_repaired_silver(spark, request, tmp_path, dataset):
    root, out = request.getfixturevalue(dataset), str(tmp_path / "out")
    found = repair.repair_quarantined_posts(spark, root, out)
    before = current_posts(spark, root)
    assert found.columns == before.columns and found.count() == found.select("pk_id").distinct().count()
    # Posts without a repaired row are as before.
    touched = repair.repair(read_table(spark, root, "landed_posts")).where("not id <=> landed_id or not created_at <=> landed_created_at")
    keys = touched.select(F.expr("coalesce(array_min(transform(edit_history_tweet_ids, x -> try_cast(x as bigint))), try_cast(id as bigint))").alias("pk_id"))
    same = [sorted(map(repr, df.join(keys, "pk_id", "left_anti").collect())) for df in (found, before)]
    assert same[0] == same[1]
    assert before.join(found, "pk_id", "left_anti").count() == 0
    assert spark.read.parquet(f"{out}/repairs").where("id <> landed_id").count() > 0
    assert spark.read.parquet(f"{out}/quarantine").where("id rlike '^[0-9]{1,18}$' and reason = 'bad_id'").count() == 0


def audited(rows):
    """Expected audit of ``(folder, stamp, page_no, valid, body)`` rows."""
    runs, out = {}, {}
    for folder, stamp, number, valid, body in rows:
        runs.setdefault((folder, stamp), []).append((number, valid, json.loads(body) if valid else {}))
    for run, found in runs.items():
        ids = [(n, int(p["id"])) for n, v, b in found for p in b.get("data") or [] if p.get("id", "").isdigit()]
        filled = [n for n, v, b in found if b.get("data")]
        if not filled:
            continue
        broken = min((n for n, v, _ in found if not v and n > min(filled)), default=None)
        last = max(n for n, _, _ in found)
        cut = broken is not None or any(n == last and b.get("meta", {}).get("next_token") is not None for n, v, b in found)
        numbers = {i for _, i in ids}
        before = [i for n, i in ids if broken is None or n < broken]
        out[run] = (len(found), sum(not v for _, v, _ in found), len(numbers), max(numbers, default=None), min(numbers, default=None),
                    not cut, min(before, default=None) if cut else None)
    return out


def test_or_inside_a_phrase_is_a_word(spark):
    topics = spark.createDataFrame([("t", '"now OR never" x OR #y')], "topic string, rule string")
    assert sorted(tuple(r)[1:] for r in rule_terms(topics).collect()) == [(0, "phrase", "now or never"), (0, "word", "x"), (1, "tag", "y")]
