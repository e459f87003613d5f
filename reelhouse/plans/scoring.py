"""Scoring jobs with stand-in factors: split, ids, scores, metrics, ranked lists, report.

The stand-in factors are fixed rank-3 vectors computed from the ids, so every
score here is exact and checkable; the fitted factors of ``plans.model`` go
through the same ranking and metrics code.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.factors import stand_in_score
from reelhouse.functions.formatting import report_line
from reelhouse.operators import profiles as prof
from reelhouse.operators import scoring as sc
from reelhouse.operators.relational import dense_index
from reelhouse.plans.curation import _curated
from reelhouse.sources import tables


def train_test_split(
    spark: SparkSession, tables_dir: str, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    return sc.train_test_split(tables.ratings(spark, tables_dir), test_fraction, seed)


def encode_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 32-bit keys for user and movie ids, numbered per kind from 0."""
    r = tables.ratings(spark, tables_dir)
    users = dense_index(r, "user_id").select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"), "dense_key"
    )
    items = dense_index(r, "movie_id").select(
        F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), "dense_key"
    )
    return users.unionByName(items)


def score_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = tables.ratings(spark, tables_dir)
    return r.select(
        "user_id",
        "movie_id",
        "rating",
        stand_in_score(F.col("user_id"), F.col("movie_id")).alias("score"),
    )


def score_error_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = score_ratings(spark, tables_dir).filter(F.col("rating").isNotNull())
    return sc.error_metrics(scored).select(F.col("n").alias("rows"), "rmse", "r2")


def score_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    top = _curated(spark, tables_dir).top
    pairs = prof.candidate_pairs(tables.profiles(spark, tables_dir), top)
    return pairs.select(
        "user_id", "movie_id", stand_in_score(F.col("user_id"), F.col("movie_id")).alias("score")
    )


def ranked_lists(users: DataFrame, score: Callable[[Column], Column], curated_movies: DataFrame, n: int = 20) -> DataFrame:
    """The best and worst ``n`` of each user's ``movies``, then their title, count and average.

    The details come from the curated movies, at most ``k`` rows, which the planner broadcasts.
    """
    details = curated_movies.select("movie_id", "title", "ratings_count", "ratings_avg")
    listed = sc.best_and_worst(users, score, n).join(details, "movie_id")
    return listed.select("user_id", "list", "rank", "movie_id", "title", "score", "ratings_count", "ratings_avg")


def rank_recommendations(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    curated = _curated(spark, tables_dir).movies
    users = prof.open_movies(tables.profiles(spark, tables_dir), curated.select("movie_id", "title", "ratings_count"))
    return ranked_lists(users, lambda m: stand_in_score(F.col("user_id"), m["movie_id"]), curated, n)


def report_lines(ranked: DataFrame) -> DataFrame:
    return ranked.select(
        "user_id",
        "list",
        "rank",
        "movie_id",
        report_line(
            F.col("title"), F.col("score"), F.col("ratings_count"), F.col("ratings_avg")
        ).alias("line"),
    )


def recommendation_report(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return report_lines(rank_recommendations(spark, tables_dir, n))
