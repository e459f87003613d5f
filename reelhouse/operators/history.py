"""What the log already held about a rating's user and movie when the rating was given."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

YEAR = 365 * 86_400 * 1_000_000


def _moments(events: DataFrame, key: str) -> DataFrame:
    """Two rows per event: its arrival, which counts from then on, and with the ``event``, the time it was given."""
    arrival = F.struct(F.unix_micros("loaded_at").alias("at"), F.lit(1).alias("n"), F.col("stars"), F.lit(None).cast(events.select(F.struct("*")).schema[0].dataType).alias("event"))
    given = F.struct(F.unix_micros("rated_at").alias("at"), F.lit(0).alias("n"), F.lit(0).cast("long").alias("stars"), F.struct(*events.columns).alias("event"))
    return events.select(key, F.inline(F.array(arrival, given))).filter("at is not null")


def _with_history(moments: DataFrame, keys: list[str], name: str, earlier: DataFrame | None = None) -> DataFrame:
    """The events with the count and mean of what had arrived before among the rows of the same ``keys``.

    ``earlier`` holds, by ``keys``, counts and half stars to add.
    """
    # An arrival at the very time of a rating comes after it.
    so_far = Window.partitionBy(*keys).orderBy("at", F.col("event").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = moments.select(*keys, "event", F.sum("n").over(so_far).alias("n"), F.sum("stars").over(so_far).alias("stars")).filter("event is not null")
    n, stars = F.col("n"), F.col("stars")
    if earlier is not None:
        found = found.join(earlier, keys)
        n, stars = n + F.col("earlier_n"), stars + F.col("earlier_stars")
    # An event can have arrived before its own rating time, by a wrong clock; it still isn't known to itself.
    own = F.coalesce(F.col("event.loaded_at") < F.col("event.rated_at"), F.lit(False)).cast("long")
    found = found.select("event.*", (n - own).alias(f"{name}_ratings"), (stars - own * F.col("event.stars")).alias("__known"))
    mean = F.when(F.col(f"{name}_ratings") > 0, F.col("__known") / 2 / F.col(f"{name}_ratings"))
    return found.withColumn(f"{name}_avg", mean).drop("__known")


def rating_history(events: DataFrame) -> DataFrame:
    """Each event with the count and mean of its user's and its movie's known ratings.

    ``events`` are valid ratings in half steps, each once. Known are the other events that
    had arrived (``loaded_at``) strictly before the rating was given (``rated_at``).
    An event without a user has no history of its user.

    Events travel once to their user and once to their movie, where one pass in order of
    time counts what had arrived. A movie can hold a large share of the log, so its events are spread
    over years, with the totals of earlier years added.
    """
    rows = events.select("user_id", "movie_id", "rating", "rated_at", "loaded_at", (F.col("rating") * 2).cast("long").alias("stars"))
    nobody: list[Column] = [F.lit(0).cast("long").alias("user_ratings"), F.lit(None).cast("double").alias("user_avg")]
    users = _with_history(_moments(rows.filter("user_id is not null").repartition("user_id"), "user_id"), ["user_id"], "user")
    users = users.union(rows.filter("user_id is null").select("*", *nobody))

    year = F.floor(F.col("at") / YEAR).alias("year")
    totals = _moments(rows, "movie_id").groupBy("movie_id", year).agg(F.sum("n").alias("n"), F.sum("stars").alias("stars"))
    before = Window.partitionBy("movie_id").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select("movie_id", "year", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"earlier_{c}") for c in ("n", "stars")])
    found = _with_history(_moments(users, "movie_id").withColumn("year", year), ["movie_id", "year"], "movie", earlier)
    return found.select("user_id", "movie_id", "rating", "rated_at", "user_ratings", "user_avg", "movie_ratings", "movie_avg")
