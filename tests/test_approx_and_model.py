"""Sketch error bounds against exact answers, and the fitted model's quality and laws."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reelhouse.operators import model as mdl
from reelhouse.operators import scoring as sc
from reelhouse.plans import approx, curation, model
from reelhouse.plans.model import holdout_metrics
from reelhouse.sources import tables


def test_top_of_a_skewed_log_with_fewer_movies_tracked(spark, scratch_dir):
    hot = [(1,)] * 3000 + [(2,)] * 700 + [(None,)] * 900
    tail = [(1000 + i % 4000,) for i in range(8000)]
    spark.createDataFrame(hot + tail, "movie_id bigint").repartition(9).write.parquet(f"{scratch_dir}/ratings.parquet")
    got = approx.approx_top_movies(spark, scratch_dir, k=2, tracked=90).collect()
    assert [(r.rank, r.movie_id) for r in got] == [(1, 1), (2, 2)]
    assert all(abs(r.est_count - true) <= 3.5 / 128 * 11700 for r, true in zip(got, (3000, 700)))


def test_approx_top_movies_within_error_bounds(spark, mid_dir):
    k = 50
    got = approx.approx_top_movies(spark, mid_dir, k=k).collect()
    exact = {r.movie_id: r["count"] for r in tables.ratings(spark, mid_dir).groupBy("movie_id").count().collect()}
    n = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[k - 1]
    assert len(got) <= k
    assert [r.rank for r in got] == sorted(r.rank for r in got)
    reported = {r.movie_id for r in got}
    for r in got:
        assert abs(r.est_count - exact[r.movie_id]) <= 0.001 * n
        assert exact[r.movie_id] >= kth - 0.002 * n
    for movie, count in exact.items():
        if count > kth + 0.002 * n:
            assert movie in reported


def test_approx_distinct_raters_within_bounds(spark, mid_dir):
    est = {r.movie_id: r.est_raters for r in approx.approx_distinct_raters_per_movie(spark, mid_dir).collect()}
    exact = {
        r.movie_id: r.n
        for r in tables.ratings(spark, mid_dir)
        .groupBy("movie_id")
        .agg(F.countDistinct("user_id").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    close = sum(abs(est[m] - exact[m]) <= max(0.05 * exact[m], 2) for m in exact)
    assert close >= 0.99 * len(exact)
    assert all(abs(est[m] - exact[m]) <= 0.15 * exact[m] for m in exact)
    assert min(est.values()) >= 1


def test_fitted_factors_and_holdout_quality(spark, mid_dir):
    factors = model.fit_factors(spark, mid_dir).collect()
    assert factors and all(len(r.features) == 100 for r in factors)
    assert all(math.isfinite(x) for r in factors for x in r.features)
    m = model.fitted_holdout_metrics(spark, mid_dir).first()
    split = model.curated_split(spark, mid_dir)
    assert m.scored + m.unscored == split.filter("is_test").count()
    assert m.r2 > 0
    assert m.rmse > 0


def test_recommendations_for_active_users_laws(spark, mid_dir):
    recs = model.recommend_for_active_users(spark, mid_dir).collect()
    rated = {
        (r.user_id, r.movie_id)
        for r in tables.ratings(spark, mid_dir).select("user_id", "movie_id").distinct().collect()
    }
    by_user = {}
    for r in recs:
        assert (r.user_id, r.movie_id) not in rated
        assert math.isfinite(r.score)
        by_user.setdefault(r.user_id, []).append(r)
    assert by_user
    top_ids = {r.movie_id for r in curation.top_movies(spark, mid_dir).collect()}
    for user, items in by_user.items():
        items.sort(key=lambda r: r.rank)
        assert [r.rank for r in items] == list(range(1, len(items) + 1))
        scores = [r.score for r in items]
        assert scores == sorted(scores, reverse=True)
        assert all(r.movie_id in top_ids for r in items)
    factors = model.fit_factors(spark, mid_dir).collect()
    factored_users = {r.id for r in factors if r.kind == "user"}
    factored_movies = {r.id for r in factors if r.kind == "movie"} & top_ids
    active = {r.user_id for r in curation.active_users(spark, mid_dir).collect()}
    for user in active & factored_users:
        candidates = {m for m in factored_movies if (user, m) not in rated}
        assert len(by_user.get(user, [])) == min(20, len(candidates))


def test_recommendations_for_profiles_laws(spark, mid_dir):
    out = model.recommend_for_profiles(spark, mid_dir).collect()
    assert out
    profiles = tables.profiles(spark, mid_dir).collect()
    listed = {(p.user_id, p.title) for p in profiles}
    ranked = {}
    for r in out:
        assert (r.user_id, r.title) not in listed
        assert math.isfinite(r.score)
        ranked[(r.user_id, r.list, r.rank)] = r.score
    for (user, lst, rank), score in ranked.items():
        if lst == "top" and (user, "bottom", rank) in ranked:
            assert score >= ranked[(user, "bottom", rank)]


def test_ids_beyond_32_bits_are_encoded_for_the_fit(spark):
    big = 1 << 40
    rows = [(big + u, big + m, float((u * m) % 5 + 1)) for u in range(12) for m in range(8)]
    train = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    factors = mdl.fit_factors(train, rank=3, iterations=5)
    users = {r.id for r in factors.users.collect()}
    movies = {r.id for r in factors.movies.collect()}
    assert users == {big + u for u in range(12)}
    assert movies == {big + m for m in range(8)}


def test_pairs_without_factors_score_null_and_leave_metrics(spark):
    pairs = spark.createDataFrame([(1, 10, 3.0), (1, 11, 4.0), (2, 10, 5.0)], "user_id bigint, movie_id bigint, rating double")
    users = spark.createDataFrame([(1, [1.0, 1.0])], "id bigint, features array<float>")
    movies = spark.createDataFrame([(10, [1.0, 2.0])], "id bigint, features array<float>")
    scored = {(r.user_id, r.movie_id): r.score for r in sc.score_with_factors(pairs, users, movies).collect()}
    assert scored == {(1, 10): 3.0, (1, 11): None, (2, 10): None}
    m = holdout_metrics(pairs, mdl.Factors(users, movies, None, None, None)).first()
    assert (m.scored, m.unscored, m.rmse) == (1, 2, 0.0)


def test_recommendations_go_on_when_curated_movies_share_a_title(spark, mid_dir, scratch_dir):
    top = curation.top_movies(spark, mid_dir).orderBy("movie_id").limit(2).collect()
    same = F.when(F.col("movie_id") == top[1].movie_id, F.lit(top[0].title)).otherwise(F.col("title"))
    tables.movies(spark, mid_dir).withColumn("title", same).write.parquet(f"{scratch_dir}/tables/movies.parquet")
    tables.ratings(spark, mid_dir).write.parquet(f"{scratch_dir}/tables/ratings.parquet")
    tables.profiles(spark, mid_dir).write.parquet(f"{scratch_dir}/tables/profiles.parquet")
    out = f"{scratch_dir}/out"
    found = model.recommend_for_profiles(spark, f"{scratch_dir}/tables", n=3, rank=4, iterations=3, out_dir=out)
    shared = spark.read.parquet(f"{out}/shared_titles").collect()
    assert [(r.title, sorted(r.movie_ids)) for r in shared] == [(top[0].title, [top[0].movie_id, top[1].movie_id])]
    valid = spark.read.parquet(f"{out}/profile_status").filter("status = 'valid'").select("user_id")
    assert valid.count() > 0 and found.select("user_id").distinct().exceptAll(valid).count() == 0
    lists = {tuple(r) for r in found.groupBy("user_id", "list").count().select("list", "count").collect()}
    assert lists == {("top", 3), ("bottom", 3)}
    metrics = spark.read.parquet(f"{out}/holdout_metrics").first()
    assert metrics.scored > 0 and metrics.rmse > 0
    assert "title" in spark.read.parquet(f"{out}/unmatched_titles").columns
    assert "movie_id" in spark.read.parquet(f"{out}/candidates_without_factors").columns


def test_pruned_ranking_equals_scoring_every_pair():
    rng = np.random.default_rng(3)
    ids = rng.permutation(5000) * 7
    vectors = np.round(rng.normal(size=(5000, 4)), 1) * rng.pareto(2, size=(5000, 1)).round(1)
    users = np.round(rng.normal(size=(40, 4)), 1)
    own = [rng.choice(ids, size=k * 10, replace=False).tolist() or None for k in range(40)]
    batch = pa.RecordBatch.from_pydict({"user_id": list(range(40)), "features": users.tolist(), "own": own})
    got = next(mdl.unrated_ranker(ids, vectors, 20, block=64)([batch])).to_pylist()
    for user in range(40):
        scores = vectors @ users[user]
        free = np.flatnonzero(~np.isin(ids, own[user] or []))
        best = sorted(free, key=lambda i: (-scores[i], ids[i]))[:20]
        mine = [r for r in got if r["user_id"] == user]
        assert [r["rank"] for r in mine] == list(range(1, 21))
        assert np.allclose([r["score"] for r in mine], scores[best]) and not {r["movie_id"] for r in mine} & set(own[user] or [])


def test_large_catalogs_rank_alike(spark, monkeypatch):
    rows = [(u, m, float((u * m) % 9 + 1) / 2) for u in range(30) for m in range(40) if (u + m) % 3]
    train = spark.createDataFrame(rows, "user_id long, movie_id long, rating float")
    factors = mdl.fit_factors(train, rank=3, iterations=2)
    sent = {(r.user_id, r.rank): r.score for r in mdl.recommend_unrated(factors, train, train, 5).collect()}
    monkeypatch.setattr(mdl, "SENT_MOVIES", 10)
    blocks = {(r.user_id, r.rank): r.score for r in mdl.recommend_unrated(factors, train, train, 5).collect()}
    assert len(sent) == 150 and sent.keys() == blocks.keys()
    assert all(abs(sent[k] - blocks[k]) < 1e-4 for k in sent)
