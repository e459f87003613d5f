"""Replay a past date: which recommended movies did users go on to rate?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.relational import group_count, number_rows


def later_ratings(log: DataFrame, training: DataFrame, known: DataFrame, cutoff: Column) -> DataFrame:
    """``user_id, movie_id``: training movies that a training user first rated from ``cutoff`` on.

    ``known`` holds the user and movie of every row that had arrived by then.
    """
    rated = log.filter((F.col("rated_at") >= cutoff) & F.col("rating").isNotNull()).select("user_id", "movie_id")
    rated = rated.join(training.select("movie_id").distinct(), "movie_id", "left_semi")
    rated = rated.join(training.select("user_id").distinct(), "user_id", "left_semi").distinct()
    return rated.join(known, ["user_id", "movie_id"], "left_anti")


def popular_places(training: DataFrame, known: DataFrame, tests: DataFrame) -> DataFrame:
    """``tests`` with each movie's ``place`` in the user's own most-rated list.

    That list holds the training movies the user has no known row for. A movie's
    place in it is its place among all of them less the known ones
    ahead of it, so no list is ever built per user.
    """
    counts = group_count(training, "movie_id", "n")
    overall = number_rows(counts, [F.desc("n"), F.asc("movie_id")], "overall").select("movie_id", "overall")
    ahead = known.join(overall, "movie_id").groupBy("user_id").agg(F.collect_set("overall").alias("taken"))
    placed = tests.join(overall, "movie_id").join(ahead, "user_id", "left")
    before = F.size(F.filter(F.coalesce("taken", F.array().cast("array<int>")), lambda t: t < F.col("overall")))
    return placed.select("user_id", "movie_id", (F.col("overall") - before).alias("place"))


def count_hits(places: DataFrame, recommended: DataFrame, n: int) -> DataFrame:
    """Per user: test movies, those in the first ``n`` popular places, and those in ``recommended``."""
    marked = places.join(recommended.select("user_id", "movie_id", F.lit(True).alias("hit")), ["user_id", "movie_id"], "left")
    return marked.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("test_movies"), F.count_if(F.col("place") <= n).alias("popular_hits"), F.count("hit").alias("model_hits")
    )


def hit_rates(hits: DataFrame) -> DataFrame:
    """Share of all test movies that each list held; null without any."""
    total = F.sum("test_movies")
    return hits.agg(*[F.try_divide(F.sum(f"{name}_hits"), total).alias(name) for name in ("popular", "model")])
