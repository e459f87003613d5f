"""Load jobs: exported CSV lines to typed rows, and the log bucketed by user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators.catalog import duplicate_titles
from reelhouse.session import new_run_dir, record_run
from reelhouse.sources import bucketed, csv_lines, tables


def _write_split(spark: SparkSession, tagged: DataFrame, target: str, kind: str) -> csv_lines.Parsed:
    """Write the tagged lines once, then split the written table into rows and quarantine."""
    tagged.write.parquet(f"{target}/tagged_lines")
    return csv_lines.Parsed.split(
        spark.read.parquet(f"{target}/tagged_lines"), csv_lines.ROW_COLUMNS[kind]
    )


def load_movie_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse movie export lines; write rows, the quarantine and titles held twice."""
    target = out_dir or new_run_dir(spark, "load_movie_export", tables_dir)
    tagged = csv_lines.tag_movie_lines(tables.csv_lines(spark, tables_dir))
    parsed = _write_split(spark, tagged, target, "movies")
    parsed.rows.write.parquet(f"{target}/movies")
    parsed.quarantine.write.parquet(f"{target}/quarantine")
    rows = spark.read.parquet(f"{target}/movies")
    duplicate_titles(rows).write.parquet(f"{target}/duplicate_titles")
    record_run(spark, "load_movie_export", tables_dir, target)
    return rows


def load_rating_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse rating export lines; write rows and the quarantine."""
    target = out_dir or new_run_dir(spark, "load_rating_export", tables_dir)
    tagged = csv_lines.tag_rating_lines(tables.csv_lines(spark, tables_dir))
    parsed = _write_split(spark, tagged, target, "ratings")
    parsed.rows.write.parquet(f"{target}/ratings")
    parsed.quarantine.write.parquet(f"{target}/quarantine")
    record_run(spark, "load_rating_export", tables_dir, target)
    return spark.read.parquet(f"{target}/ratings")


def bucket_ratings_by_user(
    spark: SparkSession,
    tables_dir: str,
    buckets: int = 64,
    table: str = "ratings_by_user",
    out_dir: str | None = None,
) -> DataFrame:
    target = out_dir or new_run_dir(spark, "bucket_ratings_by_user", tables_dir)
    result = bucketed.write_bucketed(
        tables.ratings(spark, tables_dir), table, "user_id", buckets, f"{target}/{table}"
    )
    record_run(spark, "bucket_ratings_by_user", tables_dir, target)
    return result
