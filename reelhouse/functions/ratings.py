"""Rating rules: the star scale, its half steps, and reasons to reject a row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating scale: 0.5 to 5 stars in half steps.
SCALE_LO = 0.5
SCALE_HI = 5.0
SCALE_STEP = 0.5

# Reasons a delivered rating row is rejected, in the order they are tested.
REJECT_REASONS = ("null_rating", "out_of_range", "off_step", "null_time", "unknown_movie")


def in_range(rating: Column, lo: float = SCALE_LO, hi: float = SCALE_HI) -> Column:
    return (rating >= F.lit(lo)) & (rating <= F.lit(hi))


def on_step(rating: Column, step: float = SCALE_STEP) -> Column:
    """True when the value is an exact multiple of ``step``."""
    return (rating % F.lit(step)) == 0


def reject_reason(rating: Column, rated_at: Column, movie_known: Column) -> Column:
    """First failing rule of a delivered row, or null when the row is valid."""
    return (
        F.when(rating.isNull(), F.lit("null_rating"))
        .when(~in_range(rating), F.lit("out_of_range"))
        .when(~on_step(rating), F.lit("off_step"))
        .when(rated_at.isNull(), F.lit("null_time"))
        .when(~movie_known, F.lit("unknown_movie"))
    )
