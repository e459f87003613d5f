"""Curation of the rating log into a dense training set.

The cut follows one lineage: per-movie stats, the k most rated recent movies,
the users active on them, the ratings of both, and refreshed stats. The top
movies come out of a ``LIMIT k``, which Catalyst's statistics bound to ``k``
rows, so the planner broadcasts them while ``k`` rows fit under the broadcast
threshold and falls back to a shuffle join beyond it. Every other side is
left to the planner and adaptive execution, which measure it at run time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import genre_match
from reelhouse.operators.catalog import (
    ACTION_EXCLUDE,
    ACTION_INCLUDE,
    CURATION_EXCLUDE,
    backfill_year,
    genre_movies,
)
from reelhouse.operators.relational import (
    frequent_keys,
    global_position,
    group_count,
    number_rows,
    rating_stats,
    update_from,
)

def genre_popular_movies(
    ratings: DataFrame,
    movies: DataFrame,
    more_than: int = 1000,
    include: Iterable[str] = ACTION_INCLUDE,
    exclude: Iterable[str] = ACTION_EXCLUDE,
) -> DataFrame:
    """Rating count of each in-genre movie with more than ``more_than`` rows.

    Counts are aggregated before the join, so the join sees one row per movie.
    """
    in_genre = genre_movies(movies, include, exclude).select("movie_id")
    return frequent_keys(ratings, "movie_id", more_than).join(in_genre, "movie_id", "left_semi")


def genre_rating_count(
    ratings: DataFrame,
    movies: DataFrame,
    include: Iterable[str] = ACTION_INCLUDE,
    exclude: Iterable[str] = ACTION_EXCLUDE,
) -> DataFrame:
    in_genre = genre_movies(movies, include, exclude).select("movie_id")
    per_movie = group_count(ratings, "movie_id").join(in_genre, "movie_id", "left_semi")
    return per_movie.agg(F.coalesce(F.sum("ratings_count"), F.lit(0)).cast("long").alias("ratings"))


def genre_ratings(
    ratings: DataFrame,
    movies: DataFrame,
    include: Iterable[str] = ACTION_INCLUDE,
    exclude: Iterable[str] = ACTION_EXCLUDE,
) -> DataFrame:
    in_genre = genre_movies(movies, include, exclude).select("movie_id")
    return ratings.join(in_genre, "movie_id", "left_semi").select(*ratings.columns)


def capped_popular_rating_count(
    ratings: DataFrame, movies: DataFrame, more_than: int = 1000, k: int = 100
) -> DataFrame:
    """Rating rows of up to ``k`` popular in-genre movies (the lowest ids are taken)."""
    chosen = genre_popular_movies(ratings, movies, more_than).orderBy("movie_id").limit(k)
    return chosen.agg(F.coalesce(F.sum("ratings_count"), F.lit(0)).cast("long").alias("ratings"))


def popular_titles(ratings: DataFrame, movies: DataFrame, more_than: int = 1000) -> DataFrame:
    popular = genre_popular_movies(ratings, movies, more_than)
    return (
        popular.join(movies.select("movie_id", "title"), "movie_id")
        .select("movie_id", "title", "ratings_count")
        .orderBy(F.desc("ratings_count"), "movie_id")
    )


def popular_movie_ratings(ratings: DataFrame, more_than: int = 100) -> DataFrame:
    """Rating rows of movies with more than ``more_than`` rows in the whole log."""
    popular = frequent_keys(ratings, "movie_id", more_than).select("movie_id")
    return ratings.join(popular, "movie_id", "left_semi").select(*ratings.columns)


def recent_popular_rating_count(
    ratings: DataFrame, movies: DataFrame, more_than: int = 100, after: int = 2015
) -> DataFrame:
    recent = backfill_year(movies).filter(F.col("movie_year") > after).select("movie_id")
    counts = frequent_keys(ratings, "movie_id", more_than).join(recent, "movie_id", "left_semi")
    return counts.agg(F.coalesce(F.sum("ratings_count"), F.lit(0)).cast("long").alias("ratings"))


def top_movies(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = 500,
    after: int = 2015,
    exclude: Iterable[str] = CURATION_EXCLUDE,
) -> DataFrame:
    """The ``k`` most rated recent movies outside the excluded genres.

    Ties at the cut go to the lower movie id, so the pick is reproducible. Stats
    are aggregated over the whole log first (partial aggregation absorbs hot
    movies), then joined to the eligible catalog, then cut with a top-k.
    """
    eligible = (
        backfill_year(movies)
        .filter((F.col("movie_year") > after) & genre_match("genres", (), exclude))
        .select("movie_id", "title", "genres")
    )
    stats = rating_stats(ratings, "movie_id")
    return (
        stats.join(eligible, "movie_id")
        .orderBy(F.desc("ratings_count"), F.asc("movie_id"))
        .limit(k)
        .select("movie_id", "title", "genres", "ratings_count", "ratings_avg")
    )


def on_top_movies(ratings: DataFrame, top: DataFrame) -> DataFrame:
    """Rating rows whose movie is a top movie."""
    return ratings.join(top.select("movie_id"), "movie_id", "left_semi").select(*ratings.columns)


def active_among(on_top: DataFrame, more_than: int = 20) -> DataFrame:
    """Users with more than ``more_than`` of the given top-movie rows, with stats there."""
    return (
        rating_stats(on_top, "user_id")
        .filter(F.col("ratings_count") > more_than)
        .select("user_id", "ratings_count", "ratings_avg")
    )


def active_users(ratings: DataFrame, top: DataFrame, more_than: int = 20) -> DataFrame:
    """Users with more than ``more_than`` rows among the top movies, with stats there."""
    return active_among(on_top_movies(ratings, top), more_than)


def dense_among(on_top: DataFrame, users: DataFrame) -> DataFrame:
    """Top-movie rows of active users, in one pass (not iterated to a core)."""
    return on_top.join(users.select("user_id"), "user_id", "left_semi").select(*on_top.columns)


def dense_ratings(ratings: DataFrame, top: DataFrame, users: DataFrame) -> DataFrame:
    """Rows of top movies by active users, in one pass (not iterated to a core)."""
    return dense_among(on_top_movies(ratings, top), users)


def newest_rows(df: DataFrame, newest: int, time_col: str = "rated_at") -> DataFrame:
    """At most ``newest`` rows, none older than a dropped row; null times are oldest.

    Rows are counted per day of ``time_col`` (one row per calendar day, the
    null times as the oldest day), and the day where the running count from
    the newest day reaches ``newest`` is the cutoff: older rows can never be
    kept and are filtered out. The rest is numbered by a distributed sort
    (ties broken by the other columns, so the cut is reproducible) and cut at
    ``newest``; no task ever gathers the partitions' candidates.
    """
    day = F.floor(F.unix_seconds(F.col(time_col)) / 86400)
    oldest = F.lit(-(1 << 62))
    day_key = F.coalesce(day, oldest)
    per_day = df.groupBy(day_key.alias("__day")).agg(F.count(F.lit(1)).alias("__n"))
    running = per_day.select(
        "__day", F.sum("__n").over(Window.orderBy(F.desc("__day"))).alias("__upto")
    )
    cutoff = running.filter(F.col("__upto") >= newest).agg(F.max("__day")).first()[0]
    if cutoff is None:
        return df
    candidates = df.filter(day_key >= F.lit(cutoff))
    others = [F.col(c).asc_nulls_last() for c in df.columns if c != time_col]
    numbered = global_position(candidates, [F.col(time_col).desc_nulls_last(), *others], "__pos")
    return numbered.filter(F.col("__pos") < newest).drop("__pos")


def refresh_stats(base: DataFrame, curated: DataFrame, key: str) -> DataFrame:
    """Recompute count and mean over curated rows; keys with none keep old values."""
    fresh = rating_stats(curated, key)
    return update_from(base, fresh, key, ["ratings_count", "ratings_avg"])


def seed_movies(refreshed: DataFrame, k: int = 50) -> DataFrame:
    top = refreshed.orderBy(F.desc("ratings_count"), F.asc("movie_id")).limit(k)
    ranked = number_rows(top, [F.desc("ratings_count"), F.asc("movie_id")])
    return ranked.select(
        F.col("rank").cast("int"), "movie_id", "title", "genres", "ratings_count", "ratings_avg"
    )


def user_activity(users: DataFrame) -> DataFrame:
    """Curated rows per user: all rows of an active user among the top movies are curated."""
    return users.filter(F.col("user_id").isNotNull()).select("user_id", "ratings_count")


def curated_summary(dense: DataFrame) -> DataFrame:
    s = dense.agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("movie_id").alias("movies"),
        F.countDistinct("user_id").alias("users"),
    )
    return s.select(
        "ratings",
        "movies",
        "users",
        F.when(
            F.col("ratings") > 0,
            F.col("ratings").cast("double") / (F.col("movies") * F.col("users")).cast("double"),
        ).alias("density"),
    )
