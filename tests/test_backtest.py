"""Backtest: the most-rated list equals one built per user in plain Python, and later rows change neither list."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from reelhouse.plans import curation, model
from reelhouse.sources import tables

CUTOFF = "2020-01-01T00:00:00Z"


def plain_hits(log, training, n):
    known, later = {}, {}
    for r in log:
        if r.known:
            known.setdefault(r.user_id, set()).add(r.movie_id)
        if r.later:
            later.setdefault(r.user_id, set()).add(r.movie_id)
    counts = Counter(r.movie_id for r in training)
    popular = sorted(counts, key=lambda m: (-counts[m], m))
    out = {}
    for user in {r.user_id for r in training}:
        open_movies = [m for m in popular if m not in known[user]]
        tests = later.get(user, set()) & set(open_movies)
        if tests:
            out[user] = (len(tests), len(tests & set(open_movies[:n])))
    return out


def test_hits_equal_plain_lists(spark, mid_dir, scratch_dir):
    log = tables.ratings(spark, mid_dir)
    cutoff = F.lit(CUTOFF).cast("timestamp")
    arrived = log.filter(F.col("loaded_at") < cutoff)
    training = curation.curate(arrived, tables.movies(spark, mid_dir)).dense.filter("rating is not null").collect()
    later = (F.col("rated_at") >= cutoff) & F.col("rating").isNotNull()
    rows = log.select("user_id", "movie_id", (F.col("loaded_at") < cutoff).alias("known"), later.alias("later")).collect()
    for n in (5, 1000):
        got = model.backtest_recommendations(spark, mid_dir, n=n, rank=4, iterations=2, out_dir=f"{scratch_dir}/{n}").collect()
        assert {r.user_id: (r.test_movies, r.popular_hits) for r in got} == plain_hits(rows, training, n)
        assert len(got) > 0 and all(r.model_hits <= min(n, r.test_movies) for r in got)
        if n == 1000:
            assert all(r.model_hits == r.test_movies for r in got)
        rates = spark.read.parquet(f"{scratch_dir}/{n}/hit_rates").first()
        tests = sum(r.test_movies for r in got)
        assert rates.popular == sum(r.popular_hits for r in got) / tests and rates.model == sum(r.model_hits for r in got) / tests
