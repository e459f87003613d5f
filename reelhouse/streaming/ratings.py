"""Structured Streaming jobs over the arriving rating log.

Every job reads the log as a file stream and resumes from its checkpoint. Counts
per movie, user and day are kept in the state store (partial aggregation first, so a hot
movie or user costs one row per task and batch); no watermark is set, as late rows
count too. Events and current ratings need no state: each batch is reduced to
its own rows and merged into a stored table. Each job returns the table as it
stands after the available input, and a rerun yields the same one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.ratings import reject_reason
from reelhouse.operators.similarity import newest_first_key, rating_of_key, valid_ratings
from reelhouse.sources.tables import RATINGS_SCHEMA
from reelhouse.streaming.batches import newest_values, read_rows, run_to_end, stream_parquet

_DAY_MICROS = 86_400 * 1_000_000
EVENT_KEY = ["user_id", "movie_id", "rating", "rated_at"]
EVENT_COLUMNS = [*EVENT_KEY, "loaded_at", "reason"]
EVENT_SCHEMA = "user_id bigint, movie_id bigint, rating float, rated_at timestamp, loaded_at timestamp, reason string"

# Days of rating time that share a folder of the events table.
SPAN_DAYS = 30


def movie_stats_stream(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings_count"),
        F.avg(F.col("rating").cast("double")).alias("ratings_avg"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def stream_movie_rating_stats(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per movie: row count, mean non-null rating and latest arrival, kept current."""
    updates = movie_stats_stream(stream_parquet(spark, source, RATINGS_SCHEMA, max_files_per_trigger))
    return newest_values(updates, f"{work_dir}/checkpoints/movie_stats", f"{work_dir}/movie_stats", ["movie_id"])


def user_counts_stream(ratings: DataFrame) -> DataFrame:
    """Row count, distinct movies and latest rating time per user, in one aggregation.

    All rows contribute to the count and the time; a deduplicated copy of the
    stream (state: one row per user and movie) contributes to the distinct count.
    """
    rows = ratings.select(
        "user_id", F.lit(1).alias("row"), F.lit(0).alias("first_seen"), "rated_at"
    )
    firsts = ratings.dropDuplicates(["user_id", "movie_id"]).select(
        "user_id",
        F.lit(0).alias("row"),
        F.lit(1).alias("first_seen"),
        F.lit(None).cast("timestamp").alias("rated_at"),
    )
    return rows.unionByName(firsts).groupBy("user_id").agg(
        F.sum("row").cast("long").alias("ratings_count"),
        F.sum("first_seen").cast("long").alias("distinct_movies"),
        F.max("rated_at").alias("last_rated_at"),
    )


def stream_user_rating_counts(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    updates = user_counts_stream(stream_parquet(spark, source, RATINGS_SCHEMA, max_files_per_trigger))
    return newest_values(updates, f"{work_dir}/checkpoints/user_counts", f"{work_dir}/user_counts", ["user_id"])


def daily_counts_stream(ratings: DataFrame) -> DataFrame:
    """Ratings per UTC day of rating time, and those that arrived over a day late.

    The day is computed from epoch microseconds, so it does not depend on the
    session time zone; a row is late when it arrived more than 24 hours after
    its day ended.
    """
    micros = F.unix_micros("rated_at")
    day_index = F.floor(micros / _DAY_MICROS)
    late = F.unix_micros("loaded_at") > (day_index + 2) * _DAY_MICROS
    return (
        ratings.filter(F.col("rated_at").isNotNull())
        .select(F.date_from_unix_date(day_index.cast("int")).alias("day"), late.alias("late"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("ratings"), F.count_if("late").alias("late_ratings"))
    )


def stream_daily_rating_counts(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    updates = daily_counts_stream(stream_parquet(spark, source, RATINGS_SCHEMA, max_files_per_trigger))
    return newest_values(updates, f"{work_dir}/checkpoints/daily_counts", f"{work_dir}/daily_counts", ["day"])


def checked_events(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per event (deliveries equal in user, movie, rating and time), earliest arrival.

    ``reason`` is the first rule that the event breaks, null when it is valid.
    Nulls compare equal.
    """
    known = movies.select("movie_id").distinct().withColumn("known", F.lit(True))
    events = ratings.groupBy(*EVENT_KEY).agg(F.min("loaded_at").alias("loaded_at")).join(known, "movie_id", "left")
    reason = reject_reason(F.col("rating"), F.col("rated_at"), F.col("known").isNotNull())
    return events.withColumn("reason", reason).select(*EVENT_COLUMNS)


def _same_event(a: str, b: str) -> Column:
    same = F.lit(True)
    for c in EVENT_KEY:
        same = same & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return same


def merged_events(
    spark: SparkSession,
    source: str,
    movies: DataFrame,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    invalid_only: bool = False,
) -> DataFrame:
    """All events of the log so far, each once, with its earliest arrival.

    The events table has a folder for each outcome and span of rating time. A
    batch reads only the spans it has ratings from and appends the events that they
    lack, so history is neither grouped again nor rewritten, and a replayed batch
    finds nothing to add. An event delivered again with an earlier arrival is
    noted in a small table of its own, which is applied on reading.
    """
    path, earlier_path = f"{work_dir}/events", f"{work_dir}/earlier_arrivals"
    stored_schema = f"{EVENT_SCHEMA}, outcome string, span long"
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    span = F.coalesce(F.floor(F.unix_micros("rated_at") / (SPAN_DAYS * _DAY_MICROS)), F.lit(-(10**6))).cast("long")

    def merge(batch: DataFrame, batch_id: int) -> None:
        events = checked_events(batch, movies)
        if invalid_only:
            events = events.filter("reason is not null")
        events = events.withColumn("outcome", outcome).withColumn("span", span).persist()
        spans = [r.span for r in events.select("span").distinct().collect()]
        stored = read_rows(batch.sparkSession, path, stored_schema).filter(F.col("span").isin(spans)).alias("old")
        new = events.alias("new").join(stored, _same_event("new", "old"), "left_anti")
        sooner = events.alias("new").join(stored, _same_event("new", "old") & (F.col("new.loaded_at") < F.col("old.loaded_at")))
        sooner.select("new.*").select(*EVENT_COLUMNS).write.mode("append").parquet(earlier_path)
        new.hint("rebalance", "outcome", "span").write.mode("append").partitionBy("outcome", "span").parquet(path)
        events.unpersist()

    stream = stream_parquet(spark, source, RATINGS_SCHEMA, max_files_per_trigger)
    run_to_end(stream, f"{work_dir}/checkpoints/events", merge)
    events = read_rows(spark, path, stored_schema).select(*EVENT_COLUMNS)
    sooner = read_rows(spark, earlier_path, EVENT_SCHEMA)
    if sooner.isEmpty():
        return events
    first = sooner.groupBy(*EVENT_KEY).agg(F.min("loaded_at").alias("first")).alias("sooner")
    moved = events.alias("all").join(first, _same_event("all", "sooner"), "left")
    return moved.select(*[F.least("all.loaded_at", "first").alias(c) if c == "loaded_at" else f"all.{c}" for c in EVENT_COLUMNS])


def stream_rating_quarantine(
    spark: SparkSession,
    source: str,
    movies: DataFrame,
    work_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Invalid events with their first failing rule, each once."""
    return merged_events(spark, source, movies, work_dir, max_files_per_trigger, invalid_only=True)


def ingest_rating_log(
    spark: SparkSession,
    source: str,
    movies: DataFrame,
    work_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The clean rating table, one row per valid event.

    Invalid events lie in the same table's ``outcome=quarantine`` folders with their reason.
    """
    events = merged_events(spark, source, movies, work_dir, max_files_per_trigger)
    return events.filter("reason is null").drop("reason")


def stream_current_ratings(
    spark: SparkSession,
    source: str,
    movies: DataFrame,
    work_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each user's valid rating of each movie given last, whenever it arrived.

    A batch adds its own latest rating per user and movie to the table. Time and stars are
    one number there, whose maximum is the current rating, so neither order of
    arrival nor a replay changes the result.
    """
    path = f"{work_dir}/current_ratings"
    key = F.max(newest_first_key()).alias("key")

    def add(batch: DataFrame, batch_id: int) -> None:
        latest = valid_ratings(batch, movies).groupBy("user_id", "movie_id").agg(key)
        latest.write.mode("append").parquet(path)

    run_to_end(stream_parquet(spark, source, RATINGS_SCHEMA, max_files_per_trigger), f"{work_dir}/checkpoints/current_ratings", add)
    rows = read_rows(spark, path, "user_id bigint, movie_id bigint, key bigint")
    return rating_of_key(rows.groupBy("user_id", "movie_id").agg(F.max("key").alias("key")))
