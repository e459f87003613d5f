"""Laws of the curation jobs that hold whatever the open choices are."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelhouse.operators import curation as cur
from reelhouse.operators.relational import frequent_keys
from reelhouse.plans import curation


def _ratings(spark, rows):
    return spark.createDataFrame(
        rows, "user_id bigint, movie_id bigint, rating float, rated_at timestamp, loaded_at timestamp"
    )


def test_newest_rows_cut_by_time_nulls_oldest(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [(1, 1, 4.0, t + dt.timedelta(days=i), t) for i in range(6)]
    rows += [(2, 1, 3.0, None, t), (2, 1, 3.0, None, t)]
    df = _ratings(spark, rows)
    kept = cur.newest_rows(df, 4).collect()
    assert len(kept) == 4
    assert min(r.rated_at for r in kept) == t + dt.timedelta(days=2)
    everything = cur.newest_rows(df, 100).collect()
    assert len(everything) == 8
    with_nulls = cur.newest_rows(df, 7).collect()
    assert sum(r.rated_at is None for r in with_nulls) == 1


def test_refresh_keeps_old_stats_without_curated_rows(spark):
    base = spark.createDataFrame(
        [(1, 10, 3.0), (2, 5, 4.0), (3, 7, None)], "user_id bigint, ratings_count bigint, ratings_avg double"
    )
    curated = spark.createDataFrame(
        [(1, 9, None), (1, 9, None), (3, 9, 2.0)], "user_id bigint, movie_id bigint, rating float"
    )
    got = {r.user_id: (r.ratings_count, r.ratings_avg) for r in cur.refresh_stats(base, curated, "user_id").collect()}
    assert got == {1: (2, None), 2: (5, 4.0), 3: (1, 2.0)}


def test_top_movies_ties_go_to_lower_id(spark):
    t = dt.datetime(2020, 1, 1)
    ratings = _ratings(
        spark,
        [(u, m, 4.0, t, t) for m in (5, 3, 9) for u in range(3)] + [(1, 7, None, t, t)],
    )
    movies = spark.createDataFrame(
        [(3, "C (2018)", "Action", None), (5, "E (2018)", "Drama", None), (9, "I (2018)", "drama", None),
         (7, "G (2019)", "Action", None), (11, "K (2019)", "Action", None), (12, "L (2014)", "Action", None)],
        "movie_id bigint, title string, genres string, movie_year int",
    )
    top = cur.top_movies(ratings, movies, k=2)
    assert sorted(r.movie_id for r in top.collect()) == [3, 5]
    one_null = cur.top_movies(ratings, movies, k=10).filter(F.col("movie_id") == 7).first()
    assert one_null.ratings_count == 1 and one_null.ratings_avg is None


def test_dense_ratings_newest_is_subset_and_refresh_with_cap(spark, mid_dir):
    dense = curation.dense_ratings(spark, mid_dir)
    capped = curation.dense_ratings_newest(spark, mid_dir, newest=200)
    assert capped.count() == 200
    assert capped.exceptAll(dense).count() == 0
    oldest_kept = capped.agg(F.min("rated_at")).first()[0]
    dropped = dense.exceptAll(capped)
    assert dropped.filter(F.col("rated_at") > oldest_kept).count() == 0

    top = curation.top_movies(spark, mid_dir)
    refreshed = curation.refresh_movie_stats(spark, mid_dir, newest=200)
    assert refreshed.count() == top.count()
    joined = refreshed.alias("r").join(top.alias("t"), "movie_id")
    assert joined.filter(F.col("r.ratings_count") > F.col("t.ratings_count")).count() == 0
    users = curation.refresh_user_stats(spark, mid_dir, newest=200)
    assert users.count() == curation.active_users(spark, mid_dir).count()
    assert sorted(curation.refresh_user_stats(spark, mid_dir).collect()) == sorted(
        curation.active_users(spark, mid_dir).collect()
    )


def test_seed_movies_count_at_each_rank_is_fixed(spark, mid_dir):
    seeds = curation.seed_movies(spark, mid_dir, k=50).orderBy("rank").collect()
    counts = sorted(
        (r.ratings_count for r in curation.refresh_movie_stats(spark, mid_dir).collect()), reverse=True
    )
    assert [r.rank for r in seeds] == list(range(1, len(seeds) + 1))
    assert [r.ratings_count for r in seeds] == counts[: len(seeds)]


def test_capped_popular_count_law(spark, mid_dir):
    for more_than, k in [(30, 3), (30, 1000), (1000, 100)]:
        popular = sorted(
            r.ratings_count for r in curation.genre_popular_movies(spark, mid_dir, more_than).collect()
        )
        got = curation.capped_popular_rating_count(spark, mid_dir, more_than, k).first().ratings
        if len(popular) <= k:
            assert got == sum(popular)
        else:
            assert sum(popular[:k]) <= got <= sum(popular[-k:])


def test_curated_summary_laws(spark, mid_dir):
    s = curation.curated_summary(spark, mid_dir).first()
    assert s.ratings == curation.dense_ratings(spark, mid_dir).count()
    assert s.users == curation.active_users(spark, mid_dir).count()
    assert s.movies <= 500
    assert abs(s.density - s.ratings / (s.movies * s.users)) < 1e-12


def test_hot_movie_does_not_change_counts(spark):
    """One movie holding most rows: counts stay exact through partial aggregation."""
    t = dt.datetime(2021, 1, 1)
    rows = [(u, 1, 4.0, t, t) for u in range(3000)] + [(u, 2, 3.0, t, t) for u in range(30)]
    ratings = _ratings(spark, rows).repartition(7)
    movies = spark.createDataFrame(
        [(1, "Hot (2020)", "Action", None), (2, "Cold (2020)", "Action", None)],
        "movie_id bigint, title string, genres string, movie_year int",
    )
    top = cur.top_movies(ratings, movies, k=5)
    assert {r.movie_id: r.ratings_count for r in top.collect()} == {1: 3000, 2: 30}
    users = cur.active_users(ratings, top, more_than=0)
    assert users.count() == 3000
    assert cur.dense_ratings(ratings, top, users).count() == 3030


def test_newest_rows_cut_inside_a_busy_day(spark):
    day = dt.datetime(2021, 3, 1)
    rows = [(u, 1, 4.0, day + dt.timedelta(minutes=u), day) for u in range(50)]
    rows += [(u, 2, 3.0, day - dt.timedelta(days=3), day) for u in range(20)]
    rows += [(u, 3, 2.0, day + dt.timedelta(days=1), day) for u in range(5)]
    rows += [(u, 4, 1.0, None, day) for u in range(5)]
    df = _ratings(spark, rows)
    for newest in (3, 5, 30, 55, 75, 79, 80, 200):
        kept = cur.newest_rows(df, newest).collect()
        assert len(kept) == min(newest, len(rows))
        times = sorted((r[3] for r in rows if r[3] is not None), reverse=True)
        non_null = [r.rated_at for r in kept if r.rated_at is not None]
        assert sorted(non_null, reverse=True) == times[: len(non_null)]
        if any(r.rated_at is None for r in kept):
            assert len(non_null) == len(times)


def test_count_equal_to_threshold_is_excluded(spark):
    t = dt.datetime(2021, 1, 1)
    rows = [(u, 1, 4.0, t, t) for u in range(3)] + [(u, 2, 4.0, t, t) for u in range(4)]
    got = {r.movie_id for r in frequent_keys(_ratings(spark, rows), "movie_id", 3).collect()}
    assert got == {2}
