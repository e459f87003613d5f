"""Splitting, scoring with factor tables, error metrics and ranked lists."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.factors import dot

_UNIT = float(1 << 53)


# Copies of one row expanded by one task; a row repeated more often is cut
# into chunks of this size that are spread over tasks first.
COPIES_PER_TASK = 1 << 16


def train_test_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Mark each row ``is_test`` with probability ``test_fraction``, reproducibly.

    The draw is a hash of the seed, the row's values and its occurrence number
    among identical rows, so it does not depend on file layout or partitioning,
    and exact repeats still draw independently. Identical rows are collapsed to
    one row with a count before the numbering (partial aggregation keeps a
    heavily repeated row cheap) and expanded again afterwards; a row with more
    than ``COPIES_PER_TASK`` copies is expanded in chunks spread over tasks.
    """
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    copies = F.col("__copies")
    few = grouped.filter(copies <= COPIES_PER_TASK).select(
        *cols, F.explode(F.sequence(F.lit(1).cast("long"), copies)).alias("__occ")
    )
    chunks = grouped.filter(copies > COPIES_PER_TASK).select(
        *cols,
        copies,
        F.explode(
            F.sequence(F.lit(0).cast("long"), ((copies - 1) / COPIES_PER_TASK).cast("long"))
        ).alias("__chunk"),
    )
    spread = chunks.repartition("__chunk", *cols).select(
        *cols,
        F.explode(
            F.sequence(
                F.col("__chunk") * COPIES_PER_TASK + 1,
                F.least(copies, (F.col("__chunk") + 1) * COPIES_PER_TASK),
            )
        ).alias("__occ"),
    )
    expanded = few.unionByName(spread)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.col("__occ"))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)
    return expanded.select(*cols, (u < F.lit(test_fraction)).alias("is_test"))


def attach_factors(
    pairs: DataFrame,
    user_factors: DataFrame,
    movie_factors: DataFrame,
    user_col: str = "user_id",
    movie_col: str = "movie_id",
    how: str = "left",
) -> DataFrame:
    """Join factor tables ``(id, features)`` onto pairs as ``__uf`` and ``__mf``."""
    uf = user_factors.select(F.col("id").alias(user_col), F.col("features").alias("__uf"))
    mf = movie_factors.select(F.col("id").alias(movie_col), F.col("features").alias("__mf"))
    return pairs.join(uf, user_col, how).join(mf, movie_col, how)


def score_with_factors(
    pairs: DataFrame,
    user_factors: DataFrame,
    movie_factors: DataFrame,
    user_col: str = "user_id",
    movie_col: str = "movie_id",
) -> DataFrame:
    """Add ``score``, the dot product of the pair's factors; null where one is missing."""
    joined = attach_factors(pairs, user_factors, movie_factors, user_col, movie_col)
    score = F.when(
        F.col("__uf").isNotNull() & F.col("__mf").isNotNull(), dot(F.col("__uf"), F.col("__mf"))
    )
    return joined.select(*pairs.columns, score.alias("score"))


def error_metrics(scored: DataFrame, label: str = "rating", score: str = "score") -> DataFrame:
    """n, RMSE and R squared (1 - MSE / population variance) in one aggregation."""
    e = F.col(label).cast("double") - F.col(score)
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.var_pop(F.col(label).cast("double")).alias("var"),
    )
    return agg.select(
        "n",
        F.sqrt("mse").alias("rmse"),
        F.when(F.col("var") > 0, F.lit(1.0) - F.col("mse") / F.col("var")).alias("r2"),
    )


def best_and_worst(users: DataFrame, score: Callable[[Column], Column], n: int = 20) -> DataFrame:
    """Per user, 'top' (highest scores) and 'bottom' (lowest) lists of up to ``n`` movies each.

    ``users`` has the user's candidates in ``movies``, an array of structs with ``movie_id`` and
    ``ratings_count``; ``score`` gives one candidate's score. Both lists are chosen inside
    the user's row, independently, so they may share movies, and only their rows
    leave it. Among equal scores the more rated movie comes first, then the lower id.
    """

    def first(direction: int) -> Column:
        scored = F.transform(
            F.col("scored"),
            lambda m: F.struct((m["score"] * direction).alias("order"), (-m["ratings_count"]).alias("less_rated"), m["movie_id"].alias("movie_id"), m["score"].alias("score")),
        )
        return F.slice(F.array_sort(scored), 1, n)

    scores = F.transform("movies", lambda m: F.struct(m["movie_id"].alias("movie_id"), m["ratings_count"].alias("ratings_count"), score(m).alias("score")))
    both = F.array(F.struct(F.lit("top").alias("list"), first(-1).alias("rows")), F.struct(F.lit("bottom").alias("list"), first(1).alias("rows")))
    lists = users.withColumn("scored", scores).select("user_id", F.explode(both).alias("l"))
    rows = lists.select("user_id", F.col("l.list").alias("list"), F.posexplode("l.rows").alias("at", "m"))
    return rows.select("user_id", "list", (F.col("at") + 1).alias("rank"), F.col("m.movie_id").alias("movie_id"), F.col("m.score").alias("score"))
