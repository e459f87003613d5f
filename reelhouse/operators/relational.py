"""Generic relational building blocks over DataFrames.

Aggregations are written before joins wherever the join only needs the
aggregate: partial (map-side) aggregation then collapses hot keys before any
shuffle, so a movie holding a large share of the log costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import shared_dir


def rating_stats(ratings: DataFrame, key: str, rating: str = "rating") -> DataFrame:
    """Row count and mean non-null rating per key.

    Every row counts, null ratings included; the mean is over non-null values
    and is null when a key has none.
    """
    return ratings.groupBy(key).agg(
        F.count(F.lit(1)).alias("ratings_count"),
        F.avg(F.col(rating).cast("double")).alias("ratings_avg"),
    )


def group_count(df: DataFrame, key: str, name: str = "ratings_count") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def frequent_keys(df: DataFrame, key: str, more_than: int) -> DataFrame:
    """Keys with strictly more than ``more_than`` rows, with their counts."""
    return group_count(df, key).filter(F.col("ratings_count") > F.lit(more_than))


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: str | Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Overwrite ``columns`` of target rows that match a source row.

    Matched rows take the source values even when they are null; unmatched rows
    keep theirs. Source keys must be unique. The result is a new DataFrame with
    the target's columns in the target's order.
    """
    keys = [on] if isinstance(on, str) else list(on)
    marker = "__matched"
    src = source.select(
        *keys,
        *[F.col(c).alias(f"__new_{c}") for c in columns],
        F.lit(True).alias(marker),
    )
    joined = target.join(src, keys, "left")
    out = []
    for c in target.columns:
        if c in columns:
            out.append(
                F.when(F.col(marker), F.col(f"__new_{c}"))
                .otherwise(F.col(c))
                .cast(target.schema[c].dataType)
                .alias(c)
            )
        else:
            out.append(F.col(c))
    return joined.select(*out)


def top_n_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1.

    The filter on ``row_number`` lets Spark plan a per-group limit before the
    window, so only ``n`` rows per group and task reach the sort.
    """
    keys = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number a result already cut to a bounded size (a top-k) from 1 in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def global_position(df: DataFrame, order: Sequence[Column], name: str, start: int = 0) -> DataFrame:
    """Number rows by their place in ``order`` without gathering them in one task.

    The sort range-partitions the rows; the sorted result is checkpointed to the
    shared folder so that both passes below see the same rows in the same
    places. Each partition's offset is the row count of the partitions before it
    (one small row per partition, broadcast), and rows are numbered within their
    partition. The result keeps the sorted partitioning, so writing it keeps
    the order across part files.
    """
    shared_dir(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__row", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = sorted_rows.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__offset"),
    )
    local = F.col("__row") - F.shiftleft(F.col("__part").cast("long"), 33)
    return sorted_rows.join(F.broadcast(offsets), "__part").select(
        *df.columns, (F.col("__offset") + local + F.lit(start)).alias(name)
    )


def dense_index(keys: DataFrame, key: str, name: str = "dense_key") -> DataFrame:
    """Number the distinct values of ``key`` from 0 to n-1 as a 32-bit key."""
    distinct = keys.select(key).distinct()
    numbered = global_position(distinct, [F.col(key).asc()], name)
    return numbered.select(key, F.col(name).cast("int").alias(name))
