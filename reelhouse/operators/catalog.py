"""Catalog operators: years from titles, genre and title filters, duplicate titles."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import genre_match, second_bracket, title_year_parts

# Genre terms of the curated action selection and of the training-set cut.
ACTION_INCLUDE = ("Action",)
ACTION_EXCLUDE = ("Comedy", "Animation")
CURATION_EXCLUDE = ("Documentary", "Animation")


def title_years(movies: DataFrame) -> DataFrame:
    """Per movie: where the first parenthesis pair sits and the year it holds."""
    parts = title_year_parts("title")
    return movies.select(
        "movie_id",
        parts["open_pos"].alias("open_pos"),
        parts["close_pos"].alias("close_pos"),
        parts["year_text"].alias("year_text"),
        parts["title_year"].alias("title_year"),
    )


def backfill_year(movies: DataFrame, skip_ids: Iterable[int] = ()) -> DataFrame:
    """Set movie_year from the title wherever the title holds '('.

    Such rows take the title's year even when it is null; rows without '(' and
    skipped ids keep their loaded year. A projection, so no join is needed and
    applying it twice gives the same catalog.
    """
    skip = list(skip_ids)
    update = F.col("title").contains("(")
    if skip:
        update = update & ~F.col("movie_id").isin(skip)
    year = title_year_parts("title")["title_year"]
    return movies.select(
        "movie_id",
        "title",
        "genres",
        F.when(update, year).otherwise(F.col("movie_year")).cast("int").alias("movie_year"),
    )


def genre_movies(
    movies: DataFrame,
    include: Iterable[str] = ACTION_INCLUDE,
    exclude: Iterable[str] = ACTION_EXCLUDE,
) -> DataFrame:
    return movies.filter(genre_match("genres", include, exclude))


def titles_containing(movies: DataFrame, text: str = "(") -> DataFrame:
    """Movies whose title holds ``text`` as a literal, case-sensitive substring."""
    return movies.filter(F.col("title").contains(F.lit(text)))


def recent_movies(movies: DataFrame, after: int = 2015) -> DataFrame:
    """Movies whose backfilled year is strictly after ``after``; null years drop out."""
    return backfill_year(movies).filter(F.col("movie_year") > F.lit(after))


def second_bracket_text(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", second_bracket("title").alias("bracket_text"))


def duplicate_titles(movies: DataFrame, key: str = "title") -> DataFrame:
    """Titles held by two or more movies, with the movies' ids in ascending order.

    Titles are counted first (partial aggregation, no lists); ids are gathered
    only for the titles that repeat, so unique titles never build a list.
    """
    repeated = movies.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    ids = (
        movies.join(repeated.select(key), key, "left_semi")
        .groupBy(key)
        .agg(F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
    )
    return ids.select(key, F.size("movie_ids").cast("long").alias("movies"), "movie_ids")
