"""The busiest 24 hours of each movie."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400 * 1_000_000


def rating_bursts(events: DataFrame) -> DataFrame:
    """Each movie's 24 hours with the most ratings, beside its other ratings.

    ``events`` are valid ratings. A burst starts at one of them; of equally large ones the
    earliest is taken. Ratings at the same moment are summed first. The rest is
    counted day by day, each day with the one after it, which is as far as its bursts
    reach, so a movie with very many ratings is spread over its days. Both days run
    on the same clock: a burst holds its whole day, less what came before it, and what the
    next day has before that time. One running sum gives it for every start.
    """
    stars = (F.col("rating") * 2).cast("long")
    moments = events.groupBy("movie_id", F.unix_micros("rated_at").alias("at")).agg(F.count(F.lit(1)).alias("n"), F.sum(stars).alias("stars"))
    own_day = F.floor(F.col("at") / DAY)
    places = F.array(F.struct(own_day.alias("day"), F.lit(True).alias("own")), F.struct((own_day - 1).alias("day"), F.lit(False).alias("own")))
    placed = moments.withColumn("clock", F.pmod("at", F.lit(DAY))).select("*", F.inline(places))
    clock = Window.partitionBy("movie_id", "day").orderBy("clock")
    whole = clock.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = clock.rangeBetween(Window.unboundedPreceding, -1)

    def burst(count: str) -> Column:
        own = F.when(F.col("own"), F.col(count))
        moved = F.when(F.col("own"), -F.col(count)).otherwise(F.col(count))
        return F.sum(own).over(whole) + F.coalesce(F.sum(moved).over(before), F.lit(0))

    starts = placed.select("*", burst("n").alias("burst_n"), burst("stars").alias("burst_stars")).filter("own")
    largest = F.max(F.struct("burst_n", (-F.col("at")).alias("sooner"), "burst_stars"))
    found = starts.groupBy("movie_id").agg(largest.alias("b"), F.sum("n").alias("n"), F.sum("stars").alias("stars"))
    others = F.col("n") - F.col("b.burst_n")
    return found.select(
        "movie_id",
        F.timestamp_micros(-F.col("b.sooner")).alias("burst_start"),
        F.col("b.burst_n").alias("burst_ratings"),
        (F.col("b.burst_stars") / 2 / F.col("b.burst_n")).alias("burst_avg"),
        others.alias("other_ratings"),
        F.when(others > 0, (F.col("stars") - F.col("b.burst_stars")) / 2 / others).alias("other_avg"),
    )
