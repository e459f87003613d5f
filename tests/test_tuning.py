"""Cross-validation of the factorization."""

from __future__ import annotations

import numpy as np
import pytest

from reelhouse.operators import model as factorization
from reelhouse.operators.model import cross_validate
from reelhouse.plans import model


def test_best_setting_is_chosen_and_fitted(spark, data_root, scratch_dir):
    tables_dir = f"{data_root}/sf0.1"
    tried = model.tune_factors(spark, tables_dir, ranks=(2, 8), penalties=(0.1, 5.0), iterations=8, out_dir=scratch_dir + "/out").collect()
    rows = model._curated(spark, tables_dir).dense.filter("rating is not null")
    spread, count = rows.selectExpr("stddev_pop(rating)", "count(1)").first()
    assert {(r["rank"], r.penalty) for r in tried} == {(2, 0.1), (2, 5.0), (8, 0.1), (8, 5.0)}
    assert len({(r.scored, r.unscored) for r in tried}) == 1 and tried[0].scored + tried[0].unscored == count
    best = min(tried, key=lambda r: (r.rmse, r["rank"], r.penalty))
    assert [r for r in tried if r.best] == [best] and best.penalty == 0.1 and best.rmse < spread
    factors = spark.read.parquet(scratch_dir + "/out/factors")
    assert factors.filter("kind = 'user'").count() == rows.select("user_id").distinct().count()
    assert {r[0] for r in factors.selectExpr("size(features)").distinct().collect()} == {best["rank"]}


def test_rows_that_no_fold_can_score(spark):
    schema = "user_id long, movie_id long, rating float"
    one = spark.createDataFrame([(1, 1, 4.0), (1, 1, 3.0), (1, 1, None)], schema)
    assert [tuple(r) for r in cross_validate(one, [(2, 0.1)]).collect()] == [(2, 0.1, 0, 2, None, False)]
    assert [tuple(r) for r in cross_validate(one.filter("false"), [(2, 0.1)]).collect()] == [(2, 0.1, 0, 0, None, False)]


def made_up_ratings(spark):
    """Ratings from hidden tastes, made up for these tests: 60 users, 20 movies, and one movie that only one user rated."""
    rows = spark.range(1200).selectExpr("id % 60 as user_id", "id div 60 as movie_id").filter("pmod(hash(user_id, movie_id), 3) > 0")
    rows = rows.selectExpr("user_id", "movie_id", "cast(3 + sin(user_id) * cos(movie_id) * 2 as float) as rating")
    return rows.union(spark.createDataFrame([(0, 99, 4.0)], rows.schema)).checkpoint()


def test_more_settings_take_no_more_jobs(spark):
    rows, jobs = made_up_ratings(spark), []
    for settings in ([(2, 0.1)], [(2, 0.1), (2, 0.2), (3, 0.1), (3, 0.2)]):
        group = f"tuning {len(settings)}"
        spark.sparkContext.setJobGroup(group, group)
        cross_validate(rows, settings, iterations=2).collect()
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[1] <= jobs[0] + 2


def test_large_catalogs_are_measured_alike(spark, monkeypatch):
    rows, settings = made_up_ratings(spark), [(2, 0.01), (2, 1.0)]
    together = cross_validate(rows, settings, iterations=10).collect()
    monkeypatch.setattr(factorization, "TUNED_MOVIES", 0)
    for one, other in zip(together, cross_validate(rows, settings, iterations=10).collect()):
        assert (one.scored, one.unscored, one.best) == (other.scored, other.unscored, other.best) and one.unscored == 1
        assert one.rmse == pytest.approx(other.rmse, rel=0.1, abs=0.02)
