"""Profiles as of a moment against a plain lookup, with one account that holds most rows."""

import datetime
import random

from postwave.plans.point_in_time import as_of_profiles

COLUMNS = ["username", "name", "created_at", "description", "location", "verified_type"]
START = datetime.datetime(2026, 11, 1, tzinfo=datetime.timezone.utc)


def test_each_row_gets_the_profile_of_its_time(spark):
    rng = random.Random(3)

    def moment():
        return START + datetime.timedelta(hours=rng.randrange(24 * 20))

    def author():
        return "busy" if rng.random() < 0.6 else f"a{rng.randrange(12)}"

    # Made-up profiles; two of one author and landing differ in followers only, and the larger count holds.
    landed = [(author(), moment(), rng.choice([None, rng.randrange(1000)])) for _ in range(150)] + [(None, moment(), 5), ("a1", None, 7)]
    profiles = spark.createDataFrame(
        [(i, t, "f", n, 1, True, False, 1, 1, *["x"] * 6) for i, t, n in landed],
        "id string, stamp timestamp, source_file string, followers_count long, tweet_count long, verified boolean, protected boolean, "
        "following_count long, listed_count long, " + ", ".join(f"{c} string" for c in COLUMNS))
    rows = [(k, author(), moment()) for k in range(600)] + [(900, None, moment()), (901, "busy", None), (902, "nobody", moment())]
    table = spark.createDataFrame(rows, "k long, author_id string, created_at timestamp")
    for hot_rows in (10, 100_000):
        found = {r["k"]: (r["profile_stamp"] and r["profile_stamp"].timestamp(), r["followers_count"]) for r in as_of_profiles(table, profiles, hot_rows=hot_rows).collect()}
        assert len(found) == len(rows)
        for k, who, at in rows:
            known = [(t, -1 if n is None else n) for i, t, n in landed if who and at and t and i == who and t <= at]
            stamp, followers = max(known, default=(None, -1))
            assert found[k] == (stamp and stamp.timestamp(), None if followers == -1 else followers)
