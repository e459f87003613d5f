"""The streaming jobs wired to a tables folder: the log and captures read as streams.

State, checkpoints and the kept tables live in the job's folder below the
shared folder, so calling a job again resumes its stream instead of starting
over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.session import job_dir
from reelhouse.sources import tables
from reelhouse.streaming import pages, ratings

# Part of every stream's folder name. A change to a stream's plan that its
# checkpointed state cannot follow must come with a new value, so that the job
# starts a fresh checkpoint instead of failing on the old one.
STATE_VERSION = "v4"

# Files per micro-batch: a first run over a long history is processed in
# bounded batches instead of one batch holding everything.
MAX_FILES_PER_TRIGGER = 1000


def _work(spark: SparkSession, job: str, tables_dir: str) -> str:
    return f"{job_dir(spark, job, tables_dir)}/{STATE_VERSION}"


def stream_movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.stream_movie_rating_stats(
        spark,
        tables.table_path(tables_dir, "ratings"),
        _work(spark, "stream_movie_rating_stats", tables_dir),
        MAX_FILES_PER_TRIGGER,
    )


def stream_user_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.stream_user_rating_counts(
        spark,
        tables.table_path(tables_dir, "ratings"),
        _work(spark, "stream_user_rating_counts", tables_dir),
        MAX_FILES_PER_TRIGGER,
    )


def stream_daily_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.stream_daily_rating_counts(
        spark,
        tables.table_path(tables_dir, "ratings"),
        _work(spark, "stream_daily_rating_counts", tables_dir),
        MAX_FILES_PER_TRIGGER,
    )


def stream_rating_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.stream_rating_quarantine(
        spark,
        tables.table_path(tables_dir, "ratings"),
        tables.movies(spark, tables_dir),
        _work(spark, "stream_rating_quarantine", tables_dir),
        MAX_FILES_PER_TRIGGER,
    )


def ingest_rating_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.ingest_rating_log(
        spark,
        tables.table_path(tables_dir, "ratings"),
        tables.movies(spark, tables_dir),
        _work(spark, "ingest_rating_log", tables_dir),
        MAX_FILES_PER_TRIGGER,
    )


def stream_current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.stream_current_ratings(
        spark,
        tables.table_path(tables_dir, "ratings"),
        tables.movies(spark, tables_dir),
        _work(spark, "stream_current_ratings", tables_dir),
        MAX_FILES_PER_TRIGGER,
    )


def stream_page_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.stream_page_nodes(
        spark,
        tables.table_path(tables_dir, "page_captures"),
        _work(spark, "stream_page_nodes", tables_dir),
        MAX_FILES_PER_TRIGGER,
    )
