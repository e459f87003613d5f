"""The busiest 24 hours of each movie: equal to trying every start, on ratings made up for the test."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta

from reelhouse.operators.bursts import rating_bursts

START = datetime(1969, 12, 30)
DAY = timedelta(days=1)


def test_equals_trying_every_start(spark):
    rng = random.Random(3)
    rows = [(m, rng.choice([0.5, 3.0, 5.0]), START + timedelta(hours=rng.randrange(24 * 6))) for m in (1, 1, 1, 2, 3) for _ in range(25)]
    rows += [(4, 4.0, START), (5, 4.0, START), (5, 2.0, START + DAY)]
    found = rating_bursts(spark.createDataFrame(rows, "movie_id long, rating float, rated_at timestamp"))
    got = {r.movie_id: tuple(r)[1:] for r in found.collect()}
    mean = lambda stars: sum(stars) / len(stars) if stars else None
    for movie in range(1, 6):
        own = [(t, r) for m, r, t in rows if m == movie]
        start = min(own, key=lambda s: (-sum(s[0] <= t < s[0] + DAY for t, _ in own), s[0]))[0]
        within, others = ([r for t, r in own if (start <= t < start + DAY) == inside] for inside in (True, False))
        assert got[movie] == (start, len(within), mean(within), len(others), mean(others))


def test_counts_run_on_instead_of_starting_again_for_each_rating(spark):
    ratings = spark.createDataFrame([(1, 4.0, START)], "movie_id long, rating float, rated_at timestamp")
    plan = rating_bursts(ratings)._jdf.queryExecution().optimizedPlan().toString()
    frames = re.findall(r"specifiedwindowframe\((\w+), ([^)]*)\)", plan)
    assert frames and all(begin.startswith("unboundedpreceding") for _, begin in frames), frames
