"""A table bucketed and sorted by a key, for keyed joins and aggregates without exchange.

Bucketing hashes rows into a fixed number of files per write task by the key
and sorts each bucket by it. Later joins and aggregations on that key (with
the same bucket count on both sides) read the buckets as partitions and skip
the shuffle. The table is external: its files live at the given location in
the shared folder, registered in the session catalog under ``name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_bucketed(df: DataFrame, name: str, key: str, buckets: int, location: str) -> DataFrame:
    """Write ``df`` at ``location`` bucketed and sorted by ``key``; register it as ``name``.

    Rows are dealt out by the same hash that picks the bucket, so each bucket is
    one sorted file. An earlier external table of the
    same name is unregistered first (its files stay where they are); a
    managed table of that name is refused, since dropping it would delete
    its data.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"table {name!r} exists and is managed; it is not replaced")
        spark.sql(f"DROP TABLE `{name}`")
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", location).saveAsTable(name)
    return spark.table(name)
