"""Preference profiles: validation, title resolution, coverage and candidates.

A profile is ``(user_id, title, rating)``, one row per listed title, with a null
rating for a title the user has not seen. Titles resolve to movies by exact
comparison: case, white space and Unicode form all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.ratings import SCALE_HI, SCALE_LO, SCALE_STEP, in_range, on_step
from reelhouse.functions.text import normalized_title

PROFILE_STATUSES = ("too_few", "out_of_range", "off_step", "valid")


def validate_profiles(
    profiles: DataFrame,
    min_rated: int = 10,
    lo: float = SCALE_LO,
    hi: float = SCALE_HI,
    step: float = SCALE_STEP,
) -> DataFrame:
    """The first rule each user's ratings break, or 'valid'.

    Rules in order: fewer than ``min_rated`` ratings; a rating outside
    ``[lo, hi]``; a rating off the ``step`` grid. Null ratings never break a
    range or step rule, and titles count whether or not the catalog has them.
    One aggregation per user, with no join.
    """
    r = F.col("rating")
    stats = profiles.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count(r).alias("rated_count"),
        F.coalesce(F.bool_or(r.isNotNull() & ~in_range(r, lo, hi)), F.lit(False)).alias("bad_range"),
        F.coalesce(F.bool_or(r.isNotNull() & ~on_step(r, step)), F.lit(False)).alias("bad_step"),
    )
    status = (
        F.when(F.col("rated_count") < min_rated, F.lit("too_few"))
        .when(F.col("bad_range"), F.lit("out_of_range"))
        .when(F.col("bad_step"), F.lit("off_step"))
        .otherwise(F.lit("valid"))
    )
    return stats.select("user_id", "listed", "rated_count", status.alias("status"))


def rated_entries(profiles: DataFrame) -> DataFrame:
    return profiles.filter(F.col("rating").isNotNull())


def resolve_titles(profiles: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating rows from rated entries whose title some movie holds exactly.

    A title held by several movies yields one row per movie.
    """
    return (
        rated_entries(profiles)
        .join(movies.select("movie_id", "title"), "title")
        .select("user_id", "movie_id", F.col("rating").cast("float").alias("rating"))
    )


def unmatched_titles(profiles: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated entries whose title no movie holds; unrated entries are never looked up."""
    return (
        rated_entries(profiles)
        .join(movies.select("title"), "title", "left_anti")
        .select("user_id", "title", "rating")
    )


def profile_coverage(profiles: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user: listed, rated, matched exactly, unmatched and near misses.

    A near miss is an unmatched rated title that equals a catalog title once
    both are trimmed and lower-cased. Both lookups are semi-joins against the
    distinct catalog titles, marked rather than filtered so that one pass per
    user counts everything.
    """
    exact = movies.select("title").distinct().withColumn("__exact", F.lit(True))
    near = (
        movies.select(normalized_title("title").alias("__norm"))
        .distinct()
        .withColumn("__near", F.lit(True))
    )
    flagged = (
        profiles.join(exact, "title", "left")
        .withColumn("__norm", normalized_title("title"))
        .join(near, "__norm", "left")
    )
    rated = F.col("rating").isNotNull()
    matched = rated & F.col("__exact").isNotNull()
    unmatched = rated & F.col("__exact").isNull()
    per_user = flagged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(rated).alias("rated"),
        F.count_if(matched).alias("matched"),
        F.count_if(unmatched).alias("unmatched"),
        F.count_if(unmatched & F.col("__near").isNotNull()).alias("near_misses"),
    )
    return per_user


def open_movies(profiles: DataFrame, curated: DataFrame, exclude: str = "listed", users: DataFrame | None = None) -> DataFrame:
    """``user_id, movies``: each profile user with the curated rows whose title the profile does not hold.

    With ``users``, one row per user, only users found there stay, and its other columns follow.
    They are joined before the lists are made: a list is many times as large as the
    rest of its row, and a later join would shuffle or broadcast them all.

    ``exclude='listed'`` leaves out every listed title, rated or not; ``'rated'``
    only rated ones. The curated movies are a top-k, so their list has at most ``k``
    entries. It is built once as a scalar subquery and filtered inside each
    user's row, so users and movies are never joined.
    """
    if exclude not in ("listed", "rated"):
        raise ValueError("exclude must be 'listed' or 'rated'")
    own = F.col("title") if exclude == "listed" else F.when(F.col("rating").isNotNull(), F.col("title"))
    asked = profiles.groupBy("user_id").agg(F.collect_set(own).alias("own"))
    more = [] if users is None else [c for c in users.columns if c != "user_id"]
    asked = asked if users is None else asked.join(users, "user_id")
    curated_list = curated.select(F.collect_list(F.struct(*curated.columns)).alias("movies"))
    offered = asked.select("user_id", "own", *more, curated_list.scalar().alias("offered"))
    unlisted = F.filter("offered", lambda m: ~F.array_contains("own", m["title"]))
    return offered.select("user_id", unlisted.alias("movies"), *more)


def candidate_pairs(profiles: DataFrame, curated: DataFrame, exclude: str = "listed") -> DataFrame:
    """``open_movies`` with one row per user and movie."""
    movies = open_movies(profiles, curated.select("movie_id", "title"), exclude)
    return movies.select("user_id", F.explode("movies.movie_id").alias("movie_id"))


def status_report(profiles: DataFrame, movies: DataFrame, curated: DataFrame, unscored: DataFrame) -> DataFrame:
    """Per profile user: validation status, and what of the profile and the candidates can't be used.

    ``unmatched_titles`` are rated titles that no movie holds, ``uncurated_titles``
    those that only movies outside ``curated`` hold. ``unscored_candidates`` are the ids of
    ``unscored`` movies that could be recommended to the user but for their
    missing factors; null unless the profile is valid.
    """
    catalog = movies.select("title").distinct().withColumn("in_catalog", F.lit(True))
    chosen = curated.select("title").distinct().withColumn("in_curated", F.lit(True))
    known = profiles.join(catalog, "title", "left").join(chosen, "title", "left")
    rated, title = F.col("rating").isNotNull(), F.col("title")
    titles = known.groupBy("user_id").agg(
        F.array_sort(F.collect_set(F.when(rated & F.col("in_catalog").isNull(), title))).alias("unmatched_titles"),
        F.array_sort(F.collect_set(F.when(rated & F.col("in_catalog").isNotNull() & F.col("in_curated").isNull(), title))).alias("uncurated_titles"),
    )
    known_users = validate_profiles(profiles).select("user_id", "status").join(titles, "user_id")
    joined = open_movies(profiles, unscored.select("movie_id", "title"), users=known_users)
    ids = F.when(F.col("status") == "valid", F.array_sort("movies.movie_id"))
    return joined.select("user_id", "status", "unmatched_titles", "uncurated_titles", ids.alias("unscored_candidates"))


def append_ratings(ratings: DataFrame, extra: DataFrame) -> DataFrame:
    """The log's ``(user_id, movie_id, rating)`` rows followed by ``extra``, nothing merged."""
    cols = ["user_id", "movie_id", "rating"]
    return ratings.select(*cols).unionByName(
        extra.select(
            F.col("user_id").cast("long"),
            F.col("movie_id").cast("long"),
            F.col("rating").cast("float"),
        )
    )
