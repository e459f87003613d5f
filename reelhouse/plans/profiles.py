"""Profile jobs: validation, title resolution, coverage, candidates, appended ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.factors import stand_in_movie_vector
from reelhouse.operators import profiles as prof
from reelhouse.operators.fold_in import fold_in_users
from reelhouse.operators.suggestions import suggest_titles
from reelhouse.plans.curation import _curated
from reelhouse.sources import tables


def validate_profiles(spark: SparkSession, tables_dir: str, min_rated: int = 10) -> DataFrame:
    return prof.validate_profiles(tables.profiles(spark, tables_dir), min_rated)


def resolve_profile_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.resolve_titles(tables.profiles(spark, tables_dir), tables.movies(spark, tables_dir))


def unmatched_profile_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.unmatched_titles(tables.profiles(spark, tables_dir), tables.movies(spark, tables_dir))


def profile_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.profile_coverage(tables.profiles(spark, tables_dir), tables.movies(spark, tables_dir))


def profile_candidates(spark: SparkSession, tables_dir: str, exclude: str = "listed") -> DataFrame:
    top = _curated(spark, tables_dir).top
    return prof.candidate_pairs(tables.profiles(spark, tables_dir), top, exclude)


def valid_profile_ratings(profiles: DataFrame, movies: DataFrame) -> DataFrame:
    """Resolved rating rows of the users whose profile is valid."""
    valid = prof.validate_profiles(profiles).filter(F.col("status") == "valid").select("user_id")
    return prof.resolve_titles(profiles, movies).join(valid, "user_id", "left_semi")


def append_profile_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles = tables.profiles(spark, tables_dir)
    movies = tables.movies(spark, tables_dir)
    return prof.append_ratings(
        tables.ratings(spark, tables_dir), valid_profile_ratings(profiles, movies)
    )


def suggest_profile_titles(spark: SparkSession, tables_dir: str, k: int = 3, max_share: float = 0.2) -> DataFrame:
    """The closest catalog titles for every rated profile title that the catalog doesn't hold."""
    movies = tables.movies(spark, tables_dir)
    return suggest_titles(prof.unmatched_titles(tables.profiles(spark, tables_dir), movies), movies, k, max_share)


def fold_in_profiles(spark: SparkSession, tables_dir: str, reg: float = 0.1) -> DataFrame:
    """Factor vectors of valid profile users against the stand-in movie factors, one row per component."""
    rows = valid_profile_ratings(tables.profiles(spark, tables_dir), tables.movies(spark, tables_dir))
    rows = rows.withColumn("features", stand_in_movie_vector(F.col("movie_id")))
    vectors = fold_in_users(rows, "features", rank=3, reg=reg)
    return vectors.select("user_id", F.posexplode("features").alias("at", "value")).select(
        "user_id", (F.col("at") + 1).alias("dim"), "value"
    )
