"""Catalog entries that list the same movie twice, merged into one."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.shipping import ship_with_tasks

ship_with_tasks(__name__)


def plain_title(title: str | None) -> str | None:
    """A title composed (NFC), in lower case and with single spaces; None if nothing is left."""
    return " ".join(unicodedata.normalize("NFC", title or "").lower().split()) or None


@F.pandas_udf(T.StringType())
def plain_titles(titles: pd.Series) -> pd.Series:
    """Spark has no function for Unicode composition, hence this helper."""
    return titles.map(plain_title)


def merged_ids(movies: DataFrame) -> DataFrame:
    """The catalog with ``kept_id``: the lowest id among the entries of equal plain title.

    Entries without a title stand alone.
    """
    named = movies.withColumn("plain", plain_titles("title"))
    lowest = named.filter("plain is not null").groupBy("plain").agg(F.min("movie_id").alias("lowest"))
    return named.join(lowest, "plain", "left").withColumn("kept_id", F.coalesce("lowest", "movie_id")).drop("plain", "lowest")


def merge_catalog(entries: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per movie of ``merged_ids``'s result, with the rating count and mean over all its ids.

    Ratings are summed per id before they meet the catalog.
    """
    stars = F.col("rating").cast("double")
    sums = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.count("rating").alias("rated"), F.sum(stars).alias("stars"))
    per_movie = entries.select("movie_id", "kept_id").distinct().join(sums, "movie_id").groupBy("kept_id")
    per_movie = per_movie.agg(F.sum("n").alias("n"), (F.sum("stars") / F.nullif(F.sum("rated"), F.lit(0))).alias("ratings_avg"))

    def first(column: str) -> Column:
        return F.min(F.when(F.col(column).isNotNull(), F.struct("movie_id", column)))[column].alias(column)

    merged = entries.groupBy("kept_id").agg(
        F.min(F.struct("movie_id", "title"))["title"].alias("title"),
        F.array_sort(F.collect_set("title")).alias("titles"),
        first("genres"),
        first("movie_year"),
        F.array_sort(F.collect_set("movie_id")).alias("merged_ids"),
    )
    return merged.join(per_movie, "kept_id", "left").select(
        F.col("kept_id").alias("movie_id"), "title", "titles", "genres", "movie_year", "merged_ids", F.coalesce("n", F.lit(0)).alias("ratings_count"), "ratings_avg"
    )


def move_ratings(ratings: DataFrame, entries: DataFrame) -> DataFrame:
    """The log with the ids of merged entries replaced by the one that stays; nothing else changes."""
    moved = entries.filter("movie_id <> kept_id").select("movie_id", "kept_id").distinct()
    joined = ratings.join(moved, "movie_id", "left").withColumn("movie_id", F.coalesce("kept_id", "movie_id"))
    return joined.select(*ratings.columns)
