"""Streaming jobs: the final tables equal batch answers, however the log is cut and resumed."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from reelhouse.functions.ratings import REJECT_REASONS
from reelhouse.operators.relational import rating_stats
from reelhouse.operators.similarity import current_ratings
from reelhouse.sources import tables
from reelhouse.streaming import batches
from reelhouse.streaming import ratings as rs


def _same(a, b):
    assert a.exceptAll(b).count() == 0, a.exceptAll(b).limit(5).collect()
    assert b.exceptAll(a).count() == 0, b.exceptAll(a).limit(5).collect()


def _chunks(log, parts=3):
    """The log cut into ``parts`` pieces in arrival order."""
    numbered = log.withColumn(
        "__piece", F.ntile(parts).over(Window.orderBy("loaded_at", "user_id", "movie_id"))
    )
    return [numbered.filter(F.col("__piece") == i + 1).drop("__piece") for i in range(parts)]


def _batch_events(log, movies):
    known = movies.select("movie_id").distinct().withColumn("k", F.lit(True))
    from reelhouse.functions.ratings import reject_reason

    checked = log.join(known, "movie_id", "left").withColumn(
        "reason", reject_reason(F.col("rating"), F.col("rated_at"), F.col("k").isNotNull())
    )
    return checked.groupBy(*rs.EVENT_KEY, "reason").agg(F.min("loaded_at").alias("loaded_at")).select(
        *rs.EVENT_COLUMNS
    )


def test_streams_resume_to_batch_answers(spark, small_dir, scratch_dir):
    log = tables.ratings(spark, small_dir)
    movies = tables.movies(spark, small_dir)
    source = f"{scratch_dir}/log"
    pieces = _chunks(log)
    for i, piece in enumerate(pieces[:2]):
        piece.write.mode("append").parquet(source)

    work = f"{scratch_dir}/work"
    rs.stream_movie_rating_stats(spark, source, work, max_files_per_trigger=1)
    rs.stream_user_rating_counts(spark, source, work, max_files_per_trigger=1)
    rs.stream_daily_rating_counts(spark, source, work, max_files_per_trigger=1)
    rs.ingest_rating_log(spark, source, movies, work, max_files_per_trigger=1)
    rs.stream_rating_quarantine(spark, source, movies, f"{work}/bad", max_files_per_trigger=1)
    rs.stream_current_ratings(spark, source, movies, work, max_files_per_trigger=1)

    pieces[2].write.mode("append").parquet(source)
    movie_stats = rs.stream_movie_rating_stats(spark, source, work, max_files_per_trigger=1)
    user_counts = rs.stream_user_rating_counts(spark, source, work, max_files_per_trigger=1)
    daily = rs.stream_daily_rating_counts(spark, source, work, max_files_per_trigger=1)
    clean = rs.ingest_rating_log(spark, source, movies, work, max_files_per_trigger=1)
    quarantine = rs.stream_rating_quarantine(spark, source, movies, f"{work}/bad", max_files_per_trigger=1)
    current = rs.stream_current_ratings(spark, source, movies, work, max_files_per_trigger=1)
    _same(current, current_ratings(log, movies))
    assert current.count() == clean.select("user_id", "movie_id").distinct().count()

    expected_movies = rating_stats(log, "movie_id").join(
        log.groupBy("movie_id").agg(F.max("loaded_at").alias("last_loaded_at")), "movie_id"
    )
    _same(movie_stats, expected_movies.select(*movie_stats.columns))

    expected_users = log.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings_count"),
        F.countDistinct("movie_id").alias("distinct_movies"),
        F.max("rated_at").alias("last_rated_at"),
    )
    _same(user_counts, expected_users)

    day = F.to_date(F.col("rated_at"))
    late = F.col("loaded_at") > F.date_add(day, 2).cast("timestamp")
    expected_daily = (
        log.filter(F.col("rated_at").isNotNull())
        .groupBy(day.alias("day"))
        .agg(F.count(F.lit(1)).alias("ratings"), F.count_if(late).alias("late_ratings"))
    )
    _same(daily, expected_daily)

    events = _batch_events(log, movies)
    _same(clean, events.filter(F.col("reason").isNull()).drop("reason"))
    _same(quarantine, events.filter(F.col("reason").isNotNull()))
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= set(REJECT_REASONS)
    assert clean.count() + quarantine.count() == events.count()


def test_rerun_without_new_input_changes_nothing(spark, small_dir, scratch_dir):
    source = tables.table_path(small_dir, "ratings")
    work = f"{scratch_dir}/work"
    first = rs.stream_movie_rating_stats(spark, source, work).collect()
    again = rs.stream_movie_rating_stats(spark, source, work).collect()
    assert sorted(first) == sorted(again)


def _files(folder):
    return {p for p in Path(folder).rglob("part-*")}


def test_one_new_file_leaves_history_and_a_replay_adds_nothing(spark, scratch_dir):
    movies = spark.createDataFrame([(1,), (2,)], "movie_id long")
    schema, source, work = "user_id long, movie_id long, rating float, rated_at timestamp, loaded_at timestamp", f"{scratch_dir}/log", f"{scratch_dir}/work"

    def day(n):
        return dt.datetime(2020, 1, 1) + dt.timedelta(days=n)

    def deliver(*rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)

    def events():
        return {tuple(r) for r in rs.merged_events(spark, source, movies, work, 1).collect()}

    old = [(1, 1, 4.0, day(0), day(5)), (2, 1, None, day(400), day(401)), (3, 9, 4.0, None, day(9)), (4, 2, 5.0, day(401), day(402))]
    deliver(*old)
    reasons = [None, "null_rating", "null_time", None]
    assert events() == {(*row, reason) for row, reason in zip(old, reasons)}
    before = _files(f"{work}/events")

    deliver(old[1], (1, 1, 4.0, day(0), day(2)), (5, 2, 3.0, day(402), day(403)))  # a repeat, an earlier arrival, a new event
    want = {(1, 1, 4.0, day(0), day(2), None), *[(*row, reason) for row, reason in zip(old[1:], reasons[1:])], (5, 2, 3.0, day(402), day(403), None)}
    assert events() == want
    after = _files(f"{work}/events")
    assert before < after and len(after) == len(before) + 1

    # Without its checkpoint the stream replays every batch into the same table.
    Path(f"{work}/checkpoints").rename(f"{scratch_dir}/old_checkpoints")
    assert events() == want and _files(f"{work}/events") == after


def test_late_and_repeated_batches_keep_the_newest_rating(spark, scratch_dir):
    movies = spark.createDataFrame([(1,)], "movie_id long")
    schema, source = "user_id long, movie_id long, rating float, rated_at timestamp, loaded_at timestamp", f"{scratch_dir}/log"
    times = [dt.datetime(1969, 5, 1), dt.datetime(2020, 5, 2), dt.datetime(2020, 5, 1)]
    for rating, at in zip([2.0, 4.5, 5.0, 3.0, 9.0], [*times, times[1], times[1]]):
        spark.createDataFrame([(1, 1, rating, at, times[1])], schema).write.mode("append").parquet(source)
    got = rs.stream_current_ratings(spark, source, movies, f"{scratch_dir}/work", 1).collect()
    assert [tuple(r) for r in got] == [(1, 1, 4.5, times[1])]


def test_a_damaged_table_is_an_error_and_a_missing_one_is_empty(spark, scratch_dir):
    assert batches.read_rows(spark, f"{scratch_dir}/none", "k long").count() == 0
    Path(f"{scratch_dir}/bad").mkdir()
    Path(f"{scratch_dir}/bad/part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet|file"):
        batches.read_rows(spark, f"{scratch_dir}/bad", "k long").count()
