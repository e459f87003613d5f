"""Intermediate tables in the shared folder, and groups connected by links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import fresh_dir, shared_dir

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    This cuts the lineage, so that later steps neither repeat the work nor
    lose it with an executor. What was shuffled for the table is dropped as soon as
    it is written; otherwise the shuffles of all steps would fill the disks together.
    """
    spark = df.sparkSession
    path = fresh_dir(f"{shared_dir(spark)}/reelhouse/llm/{name}")
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def connected_groups(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node`` and ``root``.

    Links are long pairs in any direction, repeats and self-links allowed;
    links with a null end join nothing. Alternates two steps until
    nothing changes: every node's larger neighbours are tied to its smallest
    one, then every node's smaller neighbours are. The number of steps
    grows with the logarithm of the longest path, and no group is ever held in
    one task.
    """
    ends = links.select(F.col(a).cast("long").alias("u"), F.col(b).cast("long").alias("v")).filter("u <> v")
    edges = stored(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    mark = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
        edges = stored(small.select("e.*").filter("u <> v").distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(edges.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct()


def light(table: DataFrame, rows: int = 200_000) -> DataFrame:
    """A stored table, marked for broadcasting if it has at most ``rows`` narrow rows.

    A larger one is left to the planner, which joins it by shuffling and splits
    skewed partitions.
    """
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table
