"""Approximate jobs for very large logs: top movies and distinct raters per movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.relational import number_rows
from reelhouse.sources import tables


def approx_top_movies(spark: SparkSession, tables_dir: str, k: int = 500, tracked: int = 10_000) -> DataFrame:
    """The ``k`` movies with the largest estimated counts, ranked from 1.

    Every task keeps a frequent-items sketch of at most ``tracked`` movies, however many
    there are. With 10,000 of them an estimate is within 0.00022 N of the true count
    (3.5 / 16,384), so no movie clearly above the k-th count is missed.
    """
    movies = tables.ratings(spark, tables_dir).filter(F.col("movie_id").isNotNull())
    top = movies.agg(F.expr(f"approx_top_k(movie_id, {int(k)}, {int(tracked)})").alias("top")).select(F.inline("top"))
    ranked = number_rows(top, [F.desc("count"), F.asc("item")])
    return ranked.select(F.col("rank").cast("int"), F.col("item").alias("movie_id"), F.col("count").alias("est_count"))


def approx_distinct_raters_per_movie(
    spark: SparkSession, tables_dir: str, log2_buckets: int = 14
) -> DataFrame:
    """HyperLogLog estimate of distinct users per movie (relative error about 1% for 2^14 buckets).

    Sketches are merged map-side, so a hot movie costs one sketch per task; that
    of a movie with few raters takes a few hundred bytes.
    """
    r = tables.ratings(spark, tables_dir)
    return r.groupBy("movie_id").agg(
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_buckets)), F.lit(1)).cast("long").alias("est_raters")
    )
