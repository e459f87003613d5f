"""Headerless CSV export of the curated movies and ratings, verified by reading back.

Lines are rendered with Spark expressions, numbered by their place in the file
order (a range-partitioned sort, never one task), and written as text so that
part files follow the order. The written files are then parsed with Spark's
CSV reader and compared with the input as multisets, by row count and a sum
of row hashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.formatting import csv_line, plain_number
from reelhouse.operators.relational import global_position

MOVIES_CSV_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("ratings_count", T.LongType()),
        T.StructField("ratings_avg", T.DoubleType()),
    ]
)

RATINGS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("epoch_seconds", T.LongType()),
    ]
)


def movie_lines(movies: DataFrame) -> DataFrame:
    """movies.csv lines, most rated first (ties by id, for a stable file)."""
    lined = movies.select(
        "ratings_count",
        "movie_id",
        csv_line(
            F.col("movie_id"),
            F.col("title"),
            F.col("genres"),
            F.col("ratings_count"),
            plain_number(F.col("ratings_avg")),
        ).alias("line"),
    )
    order = [F.desc("ratings_count"), F.asc("movie_id"), F.asc("line")]
    return global_position(lined, order, "line_no", start=1).select(
        F.lit("movies.csv").alias("file_name"), F.col("line_no").cast("int"), "line"
    )


def rating_lines(ratings: DataFrame) -> DataFrame:
    """ratings.csv lines by rating time, null times last.

    The secondary keys spread rows that share a time (or have none) over
    several range partitions instead of piling them into one.
    """
    lined = ratings.select(
        "rated_at",
        "user_id",
        "movie_id",
        csv_line(
            F.col("user_id"),
            F.col("movie_id"),
            plain_number(F.col("rating")),
            F.unix_seconds(F.col("rated_at")),
        ).alias("line"),
    )
    order = [
        F.col("rated_at").asc_nulls_last(),
        F.asc("user_id"),
        F.asc("movie_id"),
        F.asc("line"),
    ]
    return global_position(lined, order, "line_no", start=1).select(
        F.lit("ratings.csv").alias("file_name"), F.col("line_no").cast("int"), "line"
    )


# The reader maps a bare empty field to this marker's null and a quoted empty
# field to ''; the marker itself is a control character no exported value holds.
NULL_MARK = "\u0001"


def read_csv(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless CSV written by this module (quotes doubled, fields untrimmed).

    A bare empty field reads as null and a quoted empty field as the empty
    string, as they were written.
    """
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", NULL_MARK)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def fingerprint(df: DataFrame) -> tuple:
    """Row count and the sum of 64-bit row hashes: equal for equal multisets.

    Two single-row aggregations, no shuffle; unequal multisets collide with
    probability about 2**-64.
    """
    h = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(h), F.lit(0).cast("decimal(38,0)"))).first()
    return tuple(row)


def _assert_same(expected: DataFrame, actual: DataFrame, what: str) -> None:
    if fingerprint(expected) != fingerprint(actual):
        raise ValueError(f"{what} does not read back equal to its input")


def export_curated(movies: DataFrame, ratings: DataFrame, target: str) -> DataFrame:
    """Write ``movies.csv`` and ``ratings.csv`` below ``target``; return their lines.

    Each CSV is a folder of part files whose name order is the line order. Both
    are read back and must equal their input. ``target`` must not hold them
    yet: nothing already stored is replaced.
    """
    spark = movies.sparkSession
    m_lines = movie_lines(movies)
    r_lines = rating_lines(ratings)
    m_lines.select("line").coalesce(1).write.text(f"{target}/movies.csv")
    r_lines.select("line").write.text(f"{target}/ratings.csv")

    _assert_same(
        movies.select(*MOVIES_CSV_SCHEMA.fieldNames()),
        read_csv(spark, f"{target}/movies.csv", MOVIES_CSV_SCHEMA),
        "movies.csv",
    )
    _assert_same(
        ratings.select(
            "user_id", "movie_id", "rating", F.unix_seconds("rated_at").alias("epoch_seconds")
        ),
        read_csv(spark, f"{target}/ratings.csv", RATINGS_CSV_SCHEMA),
        "ratings.csv",
    )
    return m_lines.unionByName(r_lines)
