"""Factor vectors as array columns and their dot product, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Dot product of two numeric arrays of equal length, as double."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, v: acc + v,
    )


def stand_in_user_vector(user_id: Column) -> Column:
    """Fixed rank-3 user factors built from the id: (1, u mod 3 - 1, u mod 2)."""
    u = user_id
    return F.array(F.lit(1.0), (u % 3 - 1).cast("double"), (u % 2).cast("double"))


def stand_in_movie_vector(movie_id: Column) -> Column:
    """Fixed rank-3 movie factors built from the id: ((5 + m mod 3)/2, (m mod 5 - 2)/2, 0.5)."""
    m = movie_id
    return F.array(
        ((m % 3) + 5).cast("double") / 2,
        ((m % 5) - 2).cast("double") / 2,
        F.lit(0.5),
    )


def stand_in_score(user_id: Column, movie_id: Column) -> Column:
    return dot(stand_in_user_vector(user_id), stand_in_movie_vector(movie_id))
