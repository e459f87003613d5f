"""Model jobs: fit factors on the curated set, evaluate, recommend, and the full flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.factors import dot
from reelhouse.operators import backtest as bt
from reelhouse.operators import model as mdl
from reelhouse.operators import profiles as prof
from reelhouse.operators import scoring as sc
from reelhouse.operators.catalog import duplicate_titles
from reelhouse.plans.curation import _curated, curate
from reelhouse.plans.scoring import ranked_lists
from reelhouse.session import new_run_dir, record_run, shared_dir
from reelhouse.sources import tables

RANK = 100
ITERATIONS = 30
REG = 0.1


def split_rows(rows: DataFrame, seed: int = 42) -> DataFrame:
    """Rows with their 80/20 draw, null ratings removed, checkpointed for the fit."""
    shared_dir(rows.sparkSession)
    return sc.train_test_split(rows, 0.2, seed).filter(F.col("rating").isNotNull()).checkpoint()


def curated_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """The curated ratings with their 80/20 draw, null ratings removed."""
    return split_rows(_curated(spark, tables_dir).dense, seed)


def _fit(split: DataFrame, rank: int, iterations: int, reg: float, seed: int) -> mdl.Factors:
    train = split.filter(~F.col("is_test")).select("user_id", "movie_id", "rating")
    return mdl.fit_factors(train, rank=rank, iterations=iterations, reg=reg, seed=seed)


def holdout_metrics(test: DataFrame, factors: mdl.Factors) -> DataFrame:
    """scored / unscored counts, RMSE and R squared over test rows with both factors."""
    scored = sc.score_with_factors(
        test.select("user_id", "movie_id", "rating"), factors.users, factors.movies
    )
    has_score = F.col("score").isNotNull()
    label = F.when(has_score, F.col("rating").cast("double"))
    e = label - F.col("score")
    agg = scored.agg(
        F.count("score").alias("scored"),
        F.count_if(~has_score).alias("unscored"),
        F.avg(e * e).alias("mse"),
        F.var_pop(label).alias("var"),
    )
    return agg.select(
        "scored",
        "unscored",
        F.sqrt("mse").alias("rmse"),
        F.when(F.col("var") > 0, F.lit(1.0) - F.col("mse") / F.col("var")).alias("r2"),
    )


def fit_factors(
    spark: SparkSession,
    tables_dir: str,
    rank: int = RANK,
    iterations: int = ITERATIONS,
    reg: float = REG,
    seed: int = 42,
) -> DataFrame:
    split = curated_split(spark, tables_dir, seed)
    return _fit(split, rank, iterations, reg, seed).table()


def fitted_holdout_metrics(
    spark: SparkSession,
    tables_dir: str,
    rank: int = RANK,
    iterations: int = ITERATIONS,
    reg: float = REG,
    seed: int = 42,
) -> DataFrame:
    split = curated_split(spark, tables_dir, seed)
    factors = _fit(split, rank, iterations, reg, seed)
    return holdout_metrics(split.filter(F.col("is_test")), factors)


def tune_factors(
    spark: SparkSession,
    tables_dir: str,
    ranks: tuple[int, ...] = (10, 100),
    penalties: tuple[float, ...] = (0.05, 0.1, 0.2),
    folds: int = 3,
    iterations: int = ITERATIONS,
    seed: int = 42,
    out_dir: str | None = None,
) -> DataFrame:
    """Choose rank and regularization by cross-validation on the curated ratings.

    Writes what was measured for each setting, and user and movie factors fit on all rows
    with the best one (the first one if no row could be scored).
    """
    target = out_dir or new_run_dir(spark, "tune_factors", tables_dir)
    shared_dir(spark)
    rows = _curated(spark, tables_dir).dense.filter(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating").checkpoint()
    settings = [(rank, penalty) for rank in sorted(ranks) for penalty in sorted(penalties)]
    mdl.cross_validate(rows, settings, folds, iterations, seed).write.parquet(f"{target}/settings")
    tried = spark.read.parquet(f"{target}/settings")
    best = tried.orderBy(F.desc("best"), "rank", "penalty").first()
    mdl.fit_factors(rows, best["rank"], iterations, best["penalty"], seed).table().write.partitionBy("kind").parquet(f"{target}/factors")
    record_run(spark, "tune_factors", tables_dir, target)
    return tried


def recommend_for_active_users(
    spark: SparkSession,
    tables_dir: str,
    n: int = 20,
    rank: int = RANK,
    iterations: int = ITERATIONS,
    reg: float = REG,
    seed: int = 42,
) -> DataFrame:
    """Top ``n`` unrated curated movies for every active user with factors."""
    c = _curated(spark, tables_dir, checkpoint=True)
    split = split_rows(c.dense, seed)
    factors = _fit(split, rank, iterations, reg, seed)
    return mdl.recommend_unrated(factors, c.users, c.dense, n)


def recommend_for_profiles(
    spark: SparkSession,
    tables_dir: str,
    n: int = 20,
    rank: int = RANK,
    iterations: int = ITERATIONS,
    reg: float = REG,
    seed: int = 42,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate profiles, learn from curated plus profile ratings, rank for valid users.

    Writes below ``out_dir``: the validation status per profile user, rated
    titles missing from the curated movies, titles shared by several curated
    movies with their ids, the hold-out RMSE and R squared, and candidates
    without factors. A profile entry whose title several movies share counts for
    each of them.
    """
    target = out_dir or new_run_dir(spark, "recommend_for_profiles", tables_dir)
    c = _curated(spark, tables_dir, checkpoint=True)
    curated_movies = c.movies.checkpoint()
    curated_movies.write.parquet(f"{target}/curated_movies")
    duplicate_titles(curated_movies).write.parquet(f"{target}/shared_titles")

    profiles = tables.profiles(spark, tables_dir)
    status = prof.validate_profiles(profiles)
    status.write.parquet(f"{target}/profile_status")
    valid = spark.read.parquet(f"{target}/profile_status").filter(F.col("status") == "valid")
    valid_profiles = profiles.join(valid.select("user_id"), "user_id", "left_semi")
    prof.unmatched_titles(valid_profiles, curated_movies).write.parquet(f"{target}/unmatched_titles")
    resolved = prof.resolve_titles(valid_profiles, curated_movies)
    rows = prof.append_ratings(c.dense, resolved)
    split = split_rows(rows, seed)
    factors = _fit(split, rank, iterations, reg, seed)
    holdout_metrics(split.filter(F.col("is_test")), factors).write.parquet(f"{target}/holdout_metrics")

    details = curated_movies.select("movie_id", "title", "ratings_count")
    vectors = factors.movies.withColumnRenamed("id", "movie_id")
    details.join(vectors, "movie_id", "left_anti").write.parquet(f"{target}/movies_without_factors")
    unknown = spark.read.parquet(f"{target}/movies_without_factors")
    prof.candidate_pairs(valid_profiles, unknown).write.parquet(f"{target}/candidates_without_factors")
    scored_movies = details.join(vectors.withColumnRenamed("features", "vector"), "movie_id")
    users = prof.open_movies(valid_profiles, scored_movies, users=factors.users.withColumnRenamed("id", "user_id"))
    ranked_lists(users, lambda m: dot(F.col("features"), m["vector"]), curated_movies, n).write.parquet(f"{target}/recommendations")
    record_run(spark, "recommend_for_profiles", tables_dir, target)
    return spark.read.parquet(f"{target}/recommendations")


def profile_status_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **fit) -> DataFrame:
    """For support staff: each profile's status, its unusable titles and its candidates without factors.

    Runs ``recommend_for_profiles`` (``fit`` goes to it) and reports on the tables it wrote.
    """
    target = out_dir or new_run_dir(spark, "profile_status_report", tables_dir)
    recommend_for_profiles(spark, tables_dir, out_dir=target, **fit)
    curated = spark.read.parquet(f"{target}/curated_movies")
    unscored = spark.read.parquet(f"{target}/movies_without_factors")
    return prof.status_report(tables.profiles(spark, tables_dir), tables.movies(spark, tables_dir), curated, unscored)


def backtest_recommendations(
    spark: SparkSession,
    tables_dir: str,
    cutoff: str = "2020-01-01T00:00:00Z",
    n: int = 20,
    rank: int = RANK,
    iterations: int = ITERATIONS,
    reg: float = REG,
    seed: int = 42,
    out_dir: str | None = None,
) -> DataFrame:
    """Recommend from what had arrived before ``cutoff`` and count what users rated afterwards.

    Curation, fit and both lists see only rows loaded before the cutoff. One row
    per user with a later rating of a movie that could have been recommended.
    The rows and the overall hit rate of both lists are written below ``out_dir``.
    """
    target = out_dir or new_run_dir(spark, "backtest_recommendations", tables_dir)
    shared_dir(spark)
    log, moment = tables.ratings(spark, tables_dir), F.lit(cutoff).cast("timestamp")
    arrived = log.filter(F.col("loaded_at") < moment)
    curated = curate(arrived, tables.movies(spark, tables_dir), checkpoint=True)
    training = curated.dense.filter(F.col("rating").isNotNull()).checkpoint()
    known = arrived.join(curated.top.select("movie_id"), "movie_id", "left_semi").select("user_id", "movie_id").distinct()
    known = known.join(curated.users.select("user_id"), "user_id", "left_semi").checkpoint()
    tests = bt.later_ratings(log, training, known, moment).checkpoint()
    factors = mdl.fit_factors(training, rank=rank, iterations=iterations, reg=reg, seed=seed)
    recommended = mdl.recommend_unrated(factors, tests, known, n)
    bt.count_hits(bt.popular_places(training, known, tests), recommended, n).write.parquet(f"{target}/hits")
    hits = spark.read.parquet(f"{target}/hits")
    bt.hit_rates(hits).write.parquet(f"{target}/hit_rates")
    record_run(spark, "backtest_recommendations", tables_dir, target)
    return hits
