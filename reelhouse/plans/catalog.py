"""Catalog jobs: title years, bracket tags, genre and title filters, duplicates and their merge."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import catalog as cat
from reelhouse.operators import merging
from reelhouse.session import new_run_dir, record_run
from reelhouse.sources import tables


def title_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.title_years(tables.movies(spark, tables_dir))


def second_bracket_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.second_bracket_text(tables.movies(spark, tables_dir))


def duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.duplicate_titles(tables.movies(spark, tables_dir))


def titles_with_paren(spark: SparkSession, tables_dir: str, text: str = "(") -> DataFrame:
    return cat.titles_containing(tables.movies(spark, tables_dir), text)


def genre_movies(
    spark: SparkSession,
    tables_dir: str,
    include: Iterable[str] = cat.ACTION_INCLUDE,
    exclude: Iterable[str] = cat.ACTION_EXCLUDE,
) -> DataFrame:
    return cat.genre_movies(tables.movies(spark, tables_dir), include, exclude)


def recent_movies(spark: SparkSession, tables_dir: str, after: int = 2015) -> DataFrame:
    return cat.recent_movies(tables.movies(spark, tables_dir), after).select(
        "movie_id", "title", "movie_year"
    )


def recent_movie_count(spark: SparkSession, tables_dir: str, after: int = 2015) -> DataFrame:
    return cat.recent_movies(tables.movies(spark, tables_dir), after).agg(
        F.count(F.lit(1)).alias("movies")
    )


def backfill_movie_year(
    spark: SparkSession,
    tables_dir: str,
    skip_ids: Iterable[int] = (),
    out_dir: str | None = None,
) -> DataFrame:
    """Write the catalog with years backfilled from titles and return it.

    The catalog is written to this run's folder and the run is recorded, so it
    becomes the current catalog in place of an earlier run's; the input table
    is never modified and nothing stored is deleted.
    """
    target = out_dir or new_run_dir(spark, "backfill_movie_year", tables_dir)
    updated = cat.backfill_year(tables.movies(spark, tables_dir), skip_ids)
    updated.write.parquet(f"{target}/movies")
    record_run(spark, "backfill_movie_year", tables_dir, target)
    return spark.read.parquet(f"{target}/movies")


def merge_duplicate_movies(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge entries whose titles differ only in case, spacing or Unicode composition.

    Writes the merged catalog and the rating log with the ids that stay, and returns the catalog.
    """
    target = out_dir or new_run_dir(spark, "merge_duplicate_movies", tables_dir)
    ratings = tables.ratings(spark, tables_dir)
    merging.merged_ids(tables.movies(spark, tables_dir)).write.parquet(f"{target}/entries")
    entries = spark.read.parquet(f"{target}/entries")
    merging.merge_catalog(entries, ratings).write.parquet(f"{target}/movies")
    merging.move_ratings(ratings, entries).write.parquet(f"{target}/ratings")
    record_run(spark, "merge_duplicate_movies", tables_dir, target)
    return spark.read.parquet(f"{target}/movies")
