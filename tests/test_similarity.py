"""Similar movies: equal to a correlation of every pair in plain Python, however ratings are cut into blocks."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta
from math import sqrt

import pytest

from reelhouse.operators import similarity as sim

LOG = "user_id bigint, movie_id bigint, rating float, rated_at timestamp"
START = datetime(2020, 1, 1)


def made_up_log():
    rng = random.Random(2)
    rows = [(u, m, rng.choice([0.5, 3.0, 4.5, 5.0]), START + timedelta(days=rng.randrange(9))) for u in range(40) for m in range(12) if rng.random() < 0.7]
    rows += [(1, m, float(1 + m % 5), START) for m in range(100, 400)]  # one user with very many ratings
    rows += [(2, m, float(1 + m % 3), START) for m in range(100, 400)]
    rows += [(u, 50, 4.0, START) for u in range(40)]  # always the same rating
    odd = [(3, 5, None, START), (3, 5, 7.0, START + timedelta(99)), (3, 5, 3.25, START + timedelta(99)), (3, 5, 5.0, None), (3, 999, 4.0, START)]
    return rows + rows[:50] + odd


def plain(rows, min_common):
    latest = {}
    for u, m, r, t in rows:
        if r is not None and 0.5 <= r <= 5 and r * 2 % 1 == 0 and t is not None and m != 999:
            latest[u, m] = max(latest.get((u, m), (t, 0)), (t, r))
    movies = {}
    for (u, m), (_, r) in latest.items():
        movies.setdefault(m, {})[u] = r
    found = {}
    for a in movies:
        for b in movies:
            common = sorted(movies[a].keys() & movies[b].keys()) if a != b else []
            x, y = [movies[a][u] for u in common], [movies[b][u] for u in common]
            if len(common) >= min_common and len(set(x)) > 1 and len(set(y)) > 1:
                mx, my = sum(x) / len(x), sum(y) / len(y)
                cov = sum((p - mx) * (q - my) for p, q in zip(x, y))
                value = cov / sqrt(sum((p - mx) ** 2 for p in x) * sum((q - my) ** 2 for q in y))
                found.setdefault(a, []).append((-round(value, 12), -len(common), b))
    return {(a, k + 1): (b, n) for a, rows in found.items() for k, (_, n, b) in enumerate(sorted(rows)[:5])}


@pytest.mark.parametrize("block", [256, 7])
def test_equals_every_pair(spark, block):
    rows = made_up_log()
    catalog = spark.range(500).withColumnRenamed("id", "movie_id")
    current = sim.current_ratings(spark.createDataFrame(rows, LOG).repartition(3), catalog)
    got = sim.similar_movies(current, n=5, min_common=2, block=block).collect()
    assert {(r.movie_id, r.rank): (r.similar_movie_id, -r.common_users) for r in got} == plain(rows, 2)
    assert all(-1 <= r.similarity <= 1 for r in got) and max(r.similarity for r in got) == 1


def test_single_pairs_are_never_shuffled(spark):
    current = spark.createDataFrame([(1, m, 4.0) for m in range(3)], "user_id long, movie_id long, rating float")
    plan = sim.similar_movies(current)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("count(1)", plan.index("WindowGroupLimit")) :]
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", below)
    assert keys and all(k.count("#") == 1 for k in keys), plan
