"""User factors against fixed movie factors: one small least-squares problem per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold_in_users(ratings: DataFrame, movie_vector: str, rank: int, reg: float = 0.1) -> DataFrame:
    """``user_id, features``: the vector that fits each user's ratings best, movies held fixed.

    It minimizes the squared errors over the user's rows plus ``reg`` times its
    own squared length. Every row adds its products to ``rank * (rank + 3) / 2``
    sums per user, which Spark adds up before the shuffle, so a user with very many
    ratings costs no more than others. The sums are then solved by a Cholesky
    factorization in column expressions, meant for small ranks. ``reg`` must be
    positive; it makes the answer unique.
    """
    if reg <= 0:
        raise ValueError("reg must be positive")
    m = [F.col(movie_vector)[i].cast("double") for i in range(rank)]
    rated = ratings.filter(F.col("rating").isNotNull())
    sums = [F.sum(m[i] * m[j]).alias(f"a{i}_{j}") for i in range(rank) for j in range(i + 1)]
    sums += [F.sum(m[i] * F.col("rating").cast("double")).alias(f"b{i}") for i in range(rank)]
    solved = rated.groupBy("user_id").agg(*sums)

    for j in range(rank):  # lower triangle l with l * transpose(l) = sums + reg
        own = F.col(f"a{j}_{j}") + F.lit(reg)
        for k in range(j):
            own = own - F.col(f"l{j}_{k}") * F.col(f"l{j}_{k}")
        solved = solved.withColumn(f"l{j}_{j}", F.sqrt(own))
        below = {}
        for i in range(j + 1, rank):
            value = F.col(f"a{i}_{j}")
            for k in range(j):
                value = value - F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}")
            below[f"l{i}_{j}"] = value / F.col(f"l{j}_{j}")
        solved = solved.withColumns(below) if below else solved
    for i in range(rank):  # forwards through l, then backwards through its transpose
        value = F.col(f"b{i}")
        for k in range(i):
            value = value - F.col(f"l{i}_{k}") * F.col(f"y{k}")
        solved = solved.withColumn(f"y{i}", value / F.col(f"l{i}_{i}"))
    for i in reversed(range(rank)):
        value = F.col(f"y{i}")
        for k in range(i + 1, rank):
            value = value - F.col(f"l{k}_{i}") * F.col(f"u{k}")
        solved = solved.withColumn(f"u{i}", value / F.col(f"l{i}_{i}"))
    return solved.select("user_id", F.array(*[F.col(f"u{i}") for i in range(rank)]).alias("features"))
