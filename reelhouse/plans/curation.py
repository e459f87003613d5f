"""Curation jobs: genre questions, the top-movie / active-user cut and its exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import catalog as cat
from reelhouse.operators import curation as cur
from reelhouse.session import new_run_dir, record_run, shared_dir
from reelhouse.sources import csv_export, tables


@dataclass
class Curated:
    """One lineage of the training-set cut; each member is a lazy DataFrame."""

    top: DataFrame
    users: DataFrame
    dense: DataFrame
    cut: DataFrame
    movies: DataFrame
    user_stats: DataFrame


def curate(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = 500,
    after: int = 2015,
    more_than: int = 20,
    newest: int | None = None,
    checkpoint: bool = False,
) -> Curated:
    """Top movies, active users, curated rows (optionally capped), refreshed stats.

    With ``checkpoint`` the top movies, their rating rows, the active users and
    the curated rows are each checkpointed to the shared folder as soon as
    they are known, for jobs that read them several times: the full log is
    then scanned twice (per-movie counts, top-movie rows) instead of three
    times. Otherwise everything stays one lazy plan.
    """

    def keep(df: DataFrame) -> DataFrame:
        return df.checkpoint() if checkpoint else df

    if checkpoint:
        shared_dir(ratings.sparkSession)
    top = keep(cur.top_movies(ratings, movies, k=k, after=after))
    on_top = keep(cur.on_top_movies(ratings, top))
    users = keep(cur.active_among(on_top, more_than))
    dense = keep(cur.dense_among(on_top, users))
    cut = keep(cur.newest_rows(dense, newest)) if newest is not None else dense
    return Curated(
        top=top,
        users=users,
        dense=dense,
        cut=cut,
        movies=cur.refresh_stats(top, cut, "movie_id"),
        user_stats=cur.refresh_stats(users, cut, "user_id"),
    )


def _curated(spark: SparkSession, tables_dir: str, **params) -> Curated:
    return curate(tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir), **params)


def genre_rating_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cur.genre_rating_count(tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir))


def genre_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cur.genre_ratings(tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir))


def genre_popular_movies(spark: SparkSession, tables_dir: str, more_than: int = 1000) -> DataFrame:
    return cur.genre_popular_movies(
        tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir), more_than
    )


def capped_popular_rating_count(
    spark: SparkSession, tables_dir: str, more_than: int = 1000, k: int = 100
) -> DataFrame:
    return cur.capped_popular_rating_count(
        tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir), more_than, k
    )


def popular_titles(spark: SparkSession, tables_dir: str, more_than: int = 1000) -> DataFrame:
    return cur.popular_titles(
        tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir), more_than
    )


def recent_popular_rating_count(
    spark: SparkSession, tables_dir: str, more_than: int = 100, after: int = 2015
) -> DataFrame:
    return cur.recent_popular_rating_count(
        tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir), more_than, after
    )


def top_movies(spark: SparkSession, tables_dir: str, k: int = 500, after: int = 2015) -> DataFrame:
    return _curated(spark, tables_dir, k=k, after=after).top


def active_users(spark: SparkSession, tables_dir: str, more_than: int = 20) -> DataFrame:
    return _curated(spark, tables_dir, more_than=more_than).users


def dense_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _curated(spark, tables_dir).dense


def dense_ratings_newest(spark: SparkSession, tables_dir: str, newest: int = 100_000) -> DataFrame:
    return _curated(spark, tables_dir, newest=newest, checkpoint=True).cut


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cur.user_activity(_curated(spark, tables_dir).users)


def refresh_movie_stats(
    spark: SparkSession, tables_dir: str, newest: int | None = None
) -> DataFrame:
    return _curated(spark, tables_dir, newest=newest, checkpoint=True).movies


def refresh_user_stats(
    spark: SparkSession, tables_dir: str, newest: int | None = None
) -> DataFrame:
    return _curated(spark, tables_dir, newest=newest, checkpoint=True).user_stats


def seed_movies(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return cur.seed_movies(_curated(spark, tables_dir, checkpoint=True).movies, k)


def curated_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cur.curated_summary(_curated(spark, tables_dir).dense)


def curated_title_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles held by two or more curated movies, with their ids.

    Profile entries find their movie by title, so one entry then rates several
    movies; this lists what to fix in the catalog.
    """
    return cat.duplicate_titles(_curated(spark, tables_dir).top.select("movie_id", "title"))


def export_curated_csv(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write movies.csv and ratings.csv of the curated set, verify them, return the lines."""
    target = out_dir or new_run_dir(spark, "export_curated_csv", tables_dir)
    c = _curated(spark, tables_dir, checkpoint=True)
    lines = csv_export.export_curated(c.movies, c.dense, target)
    record_run(spark, "export_curated_csv", tables_dir, target)
    return lines


def curate_training_set(
    spark: SparkSession,
    tables_dir: str,
    k: int = 500,
    after: int = 2015,
    more_than: int = 20,
    out_dir: str | None = None,
) -> DataFrame:
    """Cut the log and write the curated catalog, movies, users, ratings and CSV exports.

    Each output is written whole into this run's folder; once all are written
    the run is recorded and replaces the previous run as the current output.
    The top movies, users and curated ratings are written and read back in
    turn, so the cut is computed once and the lineage stays short.
    """
    target = out_dir or new_run_dir(spark, "curate_training_set", tables_dir)
    shared_dir(spark)
    ratings = tables.ratings(spark, tables_dir)
    movies = tables.movies(spark, tables_dir)
    cat.backfill_year(movies).write.parquet(f"{target}/catalog")
    c = curate(ratings, movies, k=k, after=after, more_than=more_than)
    c.top.write.parquet(f"{target}/top_movies")
    top = spark.read.parquet(f"{target}/top_movies")
    on_top = cur.on_top_movies(ratings, top).checkpoint()
    cur.active_among(on_top, more_than).write.parquet(f"{target}/active_users")
    users = spark.read.parquet(f"{target}/active_users")
    cur.dense_among(on_top, users).write.parquet(f"{target}/ratings")
    dense = spark.read.parquet(f"{target}/ratings")
    cur.refresh_stats(top, dense, "movie_id").write.parquet(f"{target}/movies")
    cur.refresh_stats(users, dense, "user_id").write.parquet(f"{target}/users")
    csv_export.export_curated(spark.read.parquet(f"{target}/movies"), dense, f"{target}/csv")
    record_run(spark, "curate_training_set", tables_dir, target)
    return dense
