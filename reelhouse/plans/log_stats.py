"""Whole-log statistics: counts, per-movie and per-user stats, off-scale rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.ratings import SCALE_HI, SCALE_LO, SCALE_STEP, in_range, on_step
from reelhouse.operators import bursts
from reelhouse.operators import curation as cur
from reelhouse.operators import history
from reelhouse.operators import similarity as sim
from reelhouse.operators.relational import group_count, rating_stats
from reelhouse.sources import tables
from reelhouse.streaming.ratings import checked_events


def count_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the log, repeats, null ratings and unknown movies included."""
    return tables.ratings(spark, tables_dir).agg(F.count(F.lit(1)).alias("ratings"))


def max_user_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest user id, from which a free id for a new user is picked."""
    return tables.ratings(spark, tables_dir).agg(F.max("user_id").alias("max_user_id"))


def ratings_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_count(tables.ratings(spark, tables_dir), "movie_id")


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_stats(tables.ratings(spark, tables_dir), "movie_id")


def user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_stats(tables.ratings(spark, tables_dir), "user_id")


def off_scale_ratings(
    spark: SparkSession,
    tables_dir: str,
    lo: float = SCALE_LO,
    hi: float = SCALE_HI,
    step: float = SCALE_STEP,
) -> DataFrame:
    """Non-null ratings outside ``[lo, hi]`` or off the ``step`` grid, flagged."""
    r = tables.ratings(spark, tables_dir)
    flagged = r.filter(F.col("rating").isNotNull()).select(
        *r.columns,
        in_range(F.col("rating"), lo, hi).alias("in_range"),
        on_step(F.col("rating"), step).alias("on_step"),
    )
    return flagged.filter(~F.col("in_range") | ~F.col("on_step"))


def popular_movie_ratings(spark: SparkSession, tables_dir: str, more_than: int = 100) -> DataFrame:
    return cur.popular_movie_ratings(tables.ratings(spark, tables_dir), more_than)


def similar_movies(spark: SparkSession, tables_dir: str, n: int = 20, min_common: int = 20) -> DataFrame:
    """The ``n`` movies that the same users rate most alike, for each movie."""
    current = sim.current_ratings(tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir))
    return sim.similar_movies(current, n, min_common)


def rating_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movie's busiest 24 hours beside its other ratings, to spot rating campaigns."""
    events = checked_events(tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir))
    return bursts.rating_bursts(events.filter("reason is null"))


def rating_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training table without hindsight: each rating beside what the log held when it was given."""
    events = checked_events(tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir))
    return history.rating_history(events.filter("reason is null").drop("reason"))
