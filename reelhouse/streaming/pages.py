"""Parse page captures into element rows as they arrive.

Parsing is stateless, so the stream appends straight to a Parquet file sink,
whose commit log (with the query checkpoint) gives exactly-once output: a
restarted query neither loses nor repeats a page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators.html import html_nodes
from reelhouse.sources.tables import PAGE_CAPTURES_SCHEMA
from reelhouse.streaming.batches import stream_parquet


def stream_page_nodes(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    captures = stream_parquet(spark, source, PAGE_CAPTURES_SCHEMA, max_files_per_trigger)
    query = (
        html_nodes(captures)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{work_dir}/checkpoints/page_nodes")
        .option("path", f"{work_dir}/page_nodes")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{work_dir}/page_nodes")
