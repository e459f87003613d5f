"""Movies rated alike by the same users: current ratings, co-rating sums, ranked neighbours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.ratings import reject_reason
from reelhouse.operators.relational import frequent_keys, top_n_per_group

# Other ratings of the same user that travel with a rating in one row.
BLOCK = 256


def valid_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Log rows on the star scale, with a time, of a movie in the catalog."""
    passed = reject_reason(F.col("rating"), F.col("rated_at"), F.lit(True)).isNull()
    return ratings.filter(passed).join(movies.select("movie_id"), "movie_id", "left_semi")


def newest_first_key(rating: str = "rating", rated_at: str = "rated_at") -> Column:
    """Time and half stars in one long: its maximum is the latest rating, the higher one of two at the same time."""
    return F.unix_micros(rated_at) * 16 + (F.col(rating) * 2).cast("long")


def rating_of_key(latest: DataFrame) -> DataFrame:
    """``user_id, movie_id, key`` with the key read back as rating and time."""
    return latest.select(
        "user_id",
        "movie_id",
        (F.expr("key & 15") / 2).cast("float").alias("rating"),
        F.timestamp_micros(F.shiftright("key", 4)).alias("rated_at"),
    )


def current_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per user and movie: the valid rating given last, the highest of equally late ones."""
    latest = valid_ratings(ratings, movies).groupBy("user_id", "movie_id").agg(F.max(newest_first_key()).alias("key"))
    return rating_of_key(latest)


def co_rating_sums(current: DataFrame, movies: DataFrame, block: int = BLOCK) -> DataFrame:
    """Sums over the users who rated both, for each pair of ``movies`` with a common user.

    ``n`` users, and sums of half stars: ``x``, ``y``, their squares and their
    product, all exact integers. Each pair is there once; ``a`` has the lower ``ratings_count``.
    For every rating, the user's ratings of more popular movies travel along as arrays, so a pair
    takes some bytes instead of a row, and is summed where all its users meet. The
    most popular movies have the fewest partners there, which keeps tasks even.
    """
    rated = current.join(movies.select("movie_id", "ratings_count"), "movie_id")
    rated = rated.select("user_id", "ratings_count", "movie_id", (F.col("rating") * 2).cast("tinyint").alias("stars")).repartition("user_id")
    lists = rated.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("ratings_count", "movie_id", "stars"))).alias("items"))
    lists = lists.filter(F.size("items") > 1).select(F.col("items.movie_id").alias("movies"), F.col("items.stars").alias("stars"))
    each = lists.select("movies", "stars", F.posexplode("movies").alias("at", "a")).filter(F.col("at") < F.size("movies") - 1)
    each = each.select("*", F.explode(F.sequence(F.col("at") + 2, F.size("movies"), F.lit(block))).alias("start"))
    partners = [F.slice(c, F.col("start"), F.lit(block)).alias(c) for c in ("movies", "stars")]
    each = each.select("a", F.col("stars")[F.col("at")].alias("r"), *partners).repartition("a")
    pairs = each.select("a", "r", F.inline(F.arrays_zip("movies", "stars")).alias("b", "s"))
    x, y = F.col("r").cast("int"), F.col("s").cast("int")
    return pairs.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("x"),
        F.sum(y).alias("y"),
        F.sum(x * x).alias("xx"),
        F.sum(y * y).alias("yy"),
        F.sum(x * y).alias("xy"),
    )


def similar_movies(current: DataFrame, n: int = 20, min_common: int = 20, block: int = BLOCK) -> DataFrame:
    """Each movie's ``n`` neighbours by Pearson correlation over the users who rated both.

    Pairs with fewer than ``min_common`` common users, or where one movie got the
    same rating from all of them, are left out. Equal similarities (to 12
    decimals) go to more common users, then to the lower id.
    """
    sums = co_rating_sums(current, frequent_keys(current, "movie_id", min_common - 1), block).filter(F.col("n") >= min_common)

    def spread(product: str, one: str, two: str) -> Column:
        big = [F.col(c).cast("decimal(19,0)") for c in ("n", product, one, two)]
        return (big[0] * big[1] - big[2] * big[3]).cast("double")

    spreads = sums.select("a", "b", "n", spread("xy", "x", "y").alias("c"), spread("xx", "x", "x").alias("vx"), spread("yy", "y", "y").alias("vy"))
    # The root of a ratio of squares is exactly 1 for ratings in perfect step.
    value = F.signum("c") * F.sqrt(F.col("c") * F.col("c") / (F.col("vx") * F.col("vy")))
    both = F.explode(F.array(F.struct(F.col("a").alias("m"), F.col("b").alias("s")), F.struct(F.col("b").alias("m"), F.col("a").alias("s"))))
    found = spreads.filter("vx > 0 and vy > 0").select(both.alias("p"), value.alias("similarity"), F.col("n").alias("common_users"))
    found = found.select(F.col("p.m").alias("movie_id"), F.col("p.s").alias("similar_movie_id"), "similarity", "common_users")
    ranked = top_n_per_group(found, "movie_id", [F.desc(F.round("similarity", 12)), F.desc("common_users"), F.asc("similar_movie_id")], n)
    return ranked.select("movie_id", F.col("rank").cast("int"), "similar_movie_id", "similarity", "common_users")
