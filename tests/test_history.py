"""What was known before each rating: equal to looking through all events, on a log made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from reelhouse.operators.history import rating_history

START = datetime(2020, 1, 1)


def test_equals_looking_through_all_events(spark):
    rng = random.Random(4)
    hours = lambda: START + timedelta(hours=rng.randrange(24 * 9))
    rows = list({(rng.choice([1, 2, 3, None]), rng.choice([1, 1, 1, 2]), rng.choice([0.5, 3.0, 4.5]), hours()) for _ in range(300)})
    rows = [(*r, rng.choice([r[3], r[3] + timedelta(days=3), hours(), None])) for r in rows]  # some arrive before they were given
    schema = "user_id long, movie_id long, rating float, rated_at timestamp, loaded_at timestamp"
    got = {tuple(r)[:4]: tuple(r)[4:] for r in rating_history(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == len(rows)
    for row in rows:
        known = [o for o in rows if o is not row and o[4] is not None and o[4] < row[3]]
        want = []
        for c in (0, 1):
            stars = [o[2] for o in known if row[c] is not None and o[c] == row[c]]
            want += [len(stars), sum(stars) / len(stars) if stars else None]
        assert got[row[:4]] == tuple(want)


def test_events_travel_once_to_their_user(spark):
    events = spark.createDataFrame([(1, 1, 3.0, START, START)], "user_id long, movie_id long, rating float, rated_at timestamp, loaded_at timestamp")
    plan = rating_history(events)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(user_id") == 1, plan
