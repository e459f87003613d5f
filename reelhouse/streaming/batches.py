"""Stream sources, and tables that each micro-batch adds rows to.

Batches only ever append. A batch that Spark replays after a failure adds the same
rows again, so every table is read in a way that repeats cannot change: by the
newest value of each key, by a maximum, or after leaving out rows it already holds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_rows(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows written so far; none if nothing was ever written. Any other read error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet folder (or a single Parquet file) read as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    target = path.rstrip("/")
    if any(f.rstrip("/").endswith(target) for f in read_rows(spark, target, schema).inputFiles()):
        folder, name = target.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_to_end(updates: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None]) -> None:
    """Run a streaming query over everything available now, then stop.

    The checkpoint records offsets and state, so running again after a stop
    resumes where the last finished batch ended.
    """
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def newest_values(updates: DataFrame, checkpoint: str, path: str, keys: Sequence[str]) -> DataFrame:
    """Run a streaming aggregation to its end and return the latest value of every key.

    In update mode each batch brings the new values of the keys it touched. They
    are appended with the batch's number, and the highest number wins.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    run_to_end(updates, checkpoint, append)
    columns = updates.columns
    schema = T.StructType([*updates.schema.fields, T.StructField("batch_id", T.LongType())])
    values = F.struct(*[c for c in columns if c not in keys])
    latest = read_rows(updates.sparkSession, path, schema).groupBy(*keys).agg(F.max_by(values, "batch_id").alias("newest"))
    return latest.select(*keys, "newest.*").select(*columns)
