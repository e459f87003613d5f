"""Intermediate tables: what was shuffled for them doesn't stay on disk."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from reelhouse.llm.stored import stored


def test_shuffled_rows_go_once_the_table_is_written(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: {name for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name and name.endswith(".data")}
    before = shuffles()
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count()  # kept, so that it isn't collected as garbage
    table = stored(counts, "counts")
    until = time.time() + 20
    while (left := shuffles() - before) and time.time() < until:
        time.sleep(0.2)
    assert not left
    assert table.count() == 100
