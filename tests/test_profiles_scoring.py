"""Profiles, splitting, id encoding, stand-in scores, ranked lists and the report."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql import functions as F

from reelhouse.functions.formatting import report_line, two_decimals
from reelhouse.operators import profiles as prof
from reelhouse.operators import scoring as sc
from reelhouse.operators.relational import dense_index
from reelhouse.plans import curation, scoring

PROFILE_SCHEMA = "user_id bigint, title string, rating double"


def _profile(uid, ratings):
    return [(uid, f"T{i}", r) for i, r in enumerate(ratings)]


def test_validation_rules_in_order(spark):
    rows = (
        _profile(1, [4.0] * 9)
        + _profile(2, [0.5, 5.0] + [3.0] * 8)
        + _profile(3, [5.5] + [3.0] * 9)
        + _profile(4, [3.25] + [3.0] * 9)
        + _profile(5, [5.5] + [3.0] * 8)
        + _profile(6, [5.5, 3.25] + [3.0] * 8)
        + _profile(7, [3.0] * 10 + [None] * 5)
    )
    df = spark.createDataFrame(rows, PROFILE_SCHEMA)
    got = {r.user_id: (r.listed, r.rated_count, r.status) for r in prof.validate_profiles(df).collect()}
    assert got == {
        1: (9, 9, "too_few"),
        2: (10, 10, "valid"),
        3: (10, 10, "out_of_range"),
        4: (10, 10, "off_step"),
        5: (9, 9, "too_few"),
        6: (10, 10, "out_of_range"),
        7: (15, 10, "valid"),
    }
    assert {status for _, _, status in got.values()} == set(prof.PROFILE_STATUSES)


def test_candidates_listed_versus_rated(spark):
    profiles = spark.createDataFrame(
        [(1, "A", 4.0), (1, "B", None), (2, "Z", 3.0)], PROFILE_SCHEMA
    )
    curated = spark.createDataFrame(
        [(10, "A"), (11, "B"), (12, "C"), (13, "A")], "movie_id bigint, title string"
    )
    listed = {(r.user_id, r.movie_id) for r in prof.candidate_pairs(profiles, curated, "listed").collect()}
    rated = {(r.user_id, r.movie_id) for r in prof.candidate_pairs(profiles, curated, "rated").collect()}
    assert listed == {(1, 12), (2, 10), (2, 11), (2, 12), (2, 13)}
    assert rated == listed | {(1, 11)}


def test_resolution_exact_and_unmatched(spark):
    profiles = spark.createDataFrame(
        [(1, "A (2016)", 4.0), (1, "a (2016)", 3.0), (1, "B", None), (1, " C ", 2.5)], PROFILE_SCHEMA
    )
    movies = spark.createDataFrame(
        [(1, "A (2016)"), (2, "A (2016)"), (3, "B"), (4, "C")], "movie_id bigint, title string"
    )
    resolved = sorted((r.movie_id, r.rating) for r in prof.resolve_titles(profiles, movies).collect())
    assert resolved == [(1, 4.0), (2, 4.0)]
    unmatched = sorted(r.title for r in prof.unmatched_titles(profiles, movies).collect())
    assert unmatched == [" C ", "a (2016)"]
    cov = prof.profile_coverage(profiles, movies).first()
    assert (cov.listed, cov.rated, cov.matched, cov.unmatched, cov.near_misses) == (4, 3, 1, 2, 2)


def test_split_is_reproducible_and_layout_free(spark, mid_dir):
    from reelhouse.sources import tables

    r = tables.ratings(spark, mid_dir)
    a = sc.train_test_split(r, 0.2, 42)
    b = sc.train_test_split(r.repartition(7), 0.2, 42)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = r.count()
    assert a.count() == n
    assert a.drop("is_test").exceptAll(r).count() == 0 and r.exceptAll(a.drop("is_test")).count() == 0
    share = a.filter("is_test").count() / n
    assert abs(share - 0.2) <= 3 * math.sqrt(0.16 / n) + 0.001


def test_repeated_rows_draw_independently(spark):
    rows = [(1, 1, 4.0)] * 2000
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating float")
    split = sc.train_test_split(df, 0.2, 7)
    share = split.filter("is_test").count() / 2000
    assert 0.15 < share < 0.25


def test_dense_index_is_a_bijection(spark):
    ids = spark.createDataFrame([(1 << 40,), (5,), (5,), (1 << 33,), (-3,)], "id bigint")
    keys = {r.id: r.k for r in dense_index(ids, "id", "k").collect()}
    assert sorted(keys.values()) == [0, 1, 2, 3]
    assert set(keys) == {1 << 40, 5, 1 << 33, -3}


def test_encode_ids_laws(spark, mid_dir):
    enc = scoring.encode_ids(spark, mid_dir)
    for kind, col in [("user", "user_id"), ("movie", "movie_id")]:
        part = enc.filter(F.col("kind") == kind)
        n = part.count()
        distinct_ids = scoring.tables.ratings(spark, mid_dir).select(col).distinct().count()
        assert n == distinct_ids
        stats = part.agg(F.min("dense_key"), F.max("dense_key"), F.countDistinct("dense_key")).first()
        assert tuple(stats) == (0, n - 1, n)


def test_error_metrics_exact_on_planted_scores(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0)], "rating double, score double")
    m = sc.error_metrics(df).first()
    assert m.n == 3 and m.rmse == 0.0 and m.r2 == 1.0
    flat = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "rating double, score double")
    assert sc.error_metrics(flat).first().r2 is None


def test_rank_laws(spark, mid_dir):
    ranked = scoring.rank_recommendations(spark, mid_dir)
    cands = scoring.score_candidates(spark, mid_dir)
    per_user = {r.user_id: r.n for r in cands.groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    lists = ranked.groupBy("user_id", "list").agg(F.count("*").alias("n"), F.max("rank").alias("m")).collect()
    for r in lists:
        assert r.n == min(20, per_user[r.user_id]) == r.m
    rows = ranked.collect()
    by = {}
    for r in rows:
        by.setdefault((r.user_id, r.list), []).append(r)
    for (user, lst), items in by.items():
        items.sort(key=lambda x: x.rank)
        scores = [x.score for x in items]
        assert scores == sorted(scores, reverse=(lst == "top"))
        best = sorted((c.score for c in cands.filter(F.col("user_id") == user).collect()), reverse=(lst == "top"))
        assert scores == best[: len(scores)]
    profiles = scoring.tables.profiles(spark, mid_dir)
    clash = ranked.join(profiles, ["user_id", "title"], "left_semi")
    assert clash.count() == 0


def test_report_line_rounding_and_widths(spark):
    long_title = "X" * 48
    df = spark.createDataFrame(
        [("Short", 4.125, 12, 3.5), (long_title, 2.675, 7, None), ("Neg", -4.125, 1, 0.005)],
        "title string, score double, n bigint, avg double",
    )
    lines = [r[0] for r in df.select(report_line(F.col("title"), F.col("score"), F.col("n"), F.col("avg"))).collect()]
    assert lines[0] == f"{'Short':<40}  {'4.13':<20} {'12':<20} {'3.50':<20}"
    assert lines[1] == f"{long_title}  {'2.67':<20} {'7':<20} {'':<20}"
    assert lines[2] == f"{'Neg':<40}  {'-4.13':<20} {'1':<20} {'0.01':<20}"


def test_two_decimals_round_the_exact_value(spark):
    rng = random.Random(8)
    values = [rng.uniform(-9, 9) for _ in range(500)] + [k / 1000 * s for k in range(5, 3000, 10) for s in (1, -1)]
    values += [rng.uniform(0, 2.0 ** rng.randrange(-20, 62)) for _ in range(500)] + [0.0, 0.995, 0.005, 0.0049999, 7.995, 2.0**53 + 2, 5e-324]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for v, text in df.select("v", two_decimals(F.col("v"))).collect():
        assert text == str(Decimal(v).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=60))), v
    odd = spark.createDataFrame([(float("nan"),), (None,), (float("-inf"),)], "v double")
    assert [r[0] for r in odd.select(two_decimals(F.col("v"))).collect()] == [None, None, "-Infinity"]


def test_report_matches_ranked_rows(spark, mid_dir):
    report = scoring.recommendation_report(spark, mid_dir)
    ranked = scoring.rank_recommendations(spark, mid_dir)
    assert report.count() == ranked.count()
    assert report.select("user_id", "list", "rank").distinct().count() == report.count()
    assert curation.top_movies(spark, mid_dir).count() > 0


def test_hot_copies_expand_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(sc, "COPIES_PER_TASK", 100)
    hot = [(7, 7, 3.5)] * 1050
    cold = [(i, 1, 4.0) for i in range(40)]
    df = spark.createDataFrame(hot + cold, "user_id bigint, movie_id bigint, rating float")
    split = sc.train_test_split(df, 0.2, 11)
    assert split.count() == 1090
    assert split.drop("is_test").exceptAll(df).count() == 0
    assert df.exceptAll(split.drop("is_test")).count() == 0
    hot_share = split.filter("user_id = 7 and movie_id = 7 and is_test").count() / 1050
    assert 0.15 < hot_share < 0.25
    monkeypatch.setattr(sc, "COPIES_PER_TASK", 1 << 16)
    again = sc.train_test_split(df, 0.2, 11)
    assert again.exceptAll(split).count() == 0 and split.exceptAll(again).count() == 0


def test_status_report_names_what_cannot_be_used(spark):
    movies = spark.createDataFrame([(1, "Kept"), (2, "Plain"), (3, "Unrated"), (4, "Kept")], "movie_id long, title string")
    curated = movies.filter("movie_id <> 2")
    filler = [(8, f"Zz{i:02}", 3.0) for i in range(9)]
    rows = [(7, "Plain", 4.0), (7, "kept", 3.0), (7, "Kept", None), (7, "Gone", None), (8, "Plain", 4.0), *filler]
    report = prof.status_report(spark.createDataFrame(rows, PROFILE_SCHEMA), movies, curated, curated)
    got = {r.user_id: tuple(r)[1:] for r in report.collect()}
    assert got == {
        7: ("too_few", ["kept"], ["Plain"], None),
        8: ("valid", [title for _, title, _ in filler], ["Plain"], [1, 3, 4]),
    }


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_candidate_lists_are_made_after_all_joins(spark):
    """A join above the lists would move every user's whole list."""
    profiles = spark.createDataFrame([(1, "A", 4.0), (1, "B", None), (2, "A", 3.0)], "user_id long, title string, rating double")
    movies = spark.createDataFrame([(10, "A"), (11, "B"), (12, "C")], "movie_id long, title string")
    users = spark.createDataFrame([(1, "x"), (3, "y")], "user_id long, more string")
    found = prof.open_movies(profiles, movies, users=users)
    assert [(r.user_id, [m.movie_id for m in r.movies], r.more) for r in found.collect()] == [(1, [12], "x")]
    plan = _optimized(found)
    assert 0 < plan.index("scalar-subquery") < plan.index("Join")


def test_status_report_makes_its_lists_after_all_joins(spark):
    profiles = spark.createDataFrame([(1, f"T{i}", 4.0) for i in range(10)] + [(2, "C", 3.0)], "user_id long, title string, rating double")
    movies = spark.createDataFrame([(10, "T1"), (11, "T2"), (12, "C")], "movie_id long, title string")
    report = prof.status_report(profiles, movies, movies.filter("movie_id <> 11"), movies.filter("movie_id = 12"))
    assert {r.user_id: (r.status, r.uncurated_titles, r.unscored_candidates) for r in report.collect()} == {1: ("valid", ["T2"], [12]), 2: ("too_few", [], None)}
    plan = _optimized(report)
    assert 0 < plan.index("scalar-subquery") < plan.index("Join")
