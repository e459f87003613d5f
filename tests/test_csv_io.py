"""CSV export round trips, line parsing with quarantine, and the bucketed layout."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from reelhouse.plans import curation, loads
from reelhouse.sources import csv_export, csv_lines, tables
from reelhouse.sources.bucketed import write_bucketed

LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line string"


def test_export_round_trip_with_awkward_titles(spark, scratch_dir):
    movies = spark.createDataFrame(
        [
            (1, 'A, "B" (2016)', "Action|Drama", 10, 3.3333333333333335),
            (2, "Plain (2017) ", "", 10, 4.5),
            (3, "Line\nbreak\r (2018)", None, 3, None),
            (4, "Tiny avg", "x", 2, 1.0e-5),
        ],
        "movie_id bigint, title string, genres string, ratings_count bigint, ratings_avg double",
    )
    t = dt.datetime(2020, 5, 1, 12, 0, 0)
    ratings = spark.createDataFrame(
        [(1, 1, 4.5, t, t), (1, 1, 4.5, t, t), (2, 2, 4.2, None, t), (3, 1, 0.5, t - dt.timedelta(days=1), t)],
        "user_id bigint, movie_id bigint, rating float, rated_at timestamp, loaded_at timestamp",
    )
    lines = csv_export.export_curated(movies, ratings, scratch_dir).collect()
    movie_lines = sorted((r.line_no, r.line) for r in lines if r.file_name == "movies.csv")
    rating_lines = sorted((r.line_no, r.line) for r in lines if r.file_name == "ratings.csv")
    assert [n for n, _ in movie_lines] == [1, 2, 3, 4]
    assert movie_lines[0][1] == '1,"A, ""B"" (2016)",Action|Drama,10,3.3333333333333335'
    assert movie_lines[1][1] == '2,Plain (2017) ,"",10,4.5'
    assert movie_lines[3][1] == "4,Tiny avg,x,2,0.00001"
    assert [n for n, _ in rating_lines] == [1, 2, 3, 4]
    assert rating_lines[0][1].startswith("3,1,0.5,")
    assert rating_lines[-1][1] == "2,2,4.2,"
    back = csv_export.read_csv(spark, f"{scratch_dir}/movies.csv", csv_export.MOVIES_CSV_SCHEMA)
    assert sorted(back.collect()) == sorted(movies.collect())


def test_export_job_lines_match_inputs(spark, mid_dir):
    out = curation.export_curated_csv(spark, mid_dir)
    movies = out.filter(F.col("file_name") == "movies.csv")
    ratings = out.filter(F.col("file_name") == "ratings.csv")
    assert movies.count() == curation.refresh_movie_stats(spark, mid_dir).count()
    assert ratings.count() == curation.dense_ratings(spark, mid_dir).count()
    nos = [r.line_no for r in ratings.orderBy("line_no").collect()]
    assert nos == list(range(1, len(nos) + 1))


def test_movie_lines_parse_and_quarantine(spark):
    # Made-up export lines covering the odd shapes a received file can have.
    raw = [
        (1, "movies-00001.csv", 1, '\ufeff7,"Name, The (1999)",Drama,12,4.25'),
        (2, "movies-00001.csv", 2, '8,"Say ""Hi"" (2001)",,3,2.5\r'),
        (3, "movies-00001.csv", 3, ""),
        (4, "movies-00001.csv", 4, "9,Four fields,Drama,3"),
        (5, "movies-00001.csv", 5, "x9,Bad id,Drama,3,2.0"),
        (6, "movies-00001.csv", 6, "10,Bad avg,Drama,3,2,5"),
        (7, "movies-00001.csv", 7, '11,"open quote,Drama,3,2.0'),
        (8, "movies-00001.csv", 8, "12, Spaced title ,Drama,3,NaN"),
        (9, "ratings-00001.csv", 1, "1,2,3.5,100"),
    ]
    parsed = csv_lines.parse_movie_lines(spark.createDataFrame(raw, LINES_SCHEMA))
    rows = {r.line_no: r for r in parsed.rows.collect()}
    assert set(rows) == {1, 2}
    assert (rows[1].movie_id, rows[1].title, rows[1].genres, rows[1].ratings_count) == (7, "Name, The (1999)", "Drama", 12)
    assert rows[2].title == 'Say "Hi" (2001)' and rows[2].genres == ""
    q = {r.line_no: r.reason for r in parsed.quarantine.collect()}
    assert q == {3: "blank", 4: "field_count", 5: "bad_number", 6: "field_count", 7: "malformed_quotes", 8: "bad_number"}


def test_rating_lines_parse_and_quarantine(spark):
    # Made-up rating export lines, good and broken.
    raw = [
        (1, "ratings-00001.csv", 1, "userId,movieId,rating,timestamp"),
        (2, "ratings-00001.csv", 2, "1,2,3.5,1325830928"),
        (3, "ratings-00001.csv", 3, "1,2,3.5"),
        (4, "ratings-00001.csv", 4, "1,2,NaN,1325830928"),
        (5, "ratings-00001.csv", 5, "1,,3,1378529624"),
        (6, "ratings-00001.csv", 6, "38,94"),
        (7, "ratings-00001.csv", 7, "158,216,1,5,1525083910"),
        (8, "ratings-00001.csv", 8, "1,2,3.5,1325830928\r"),
        (9, "ratings-00001.csv", 9, "   "),
        (10, "ratings-00001.csv", 10, "4,5,1e3,1"),
    ]
    parsed = csv_lines.parse_rating_lines(spark.createDataFrame(raw, LINES_SCHEMA))
    rows = {r.line_no: r for r in parsed.rows.collect()}
    assert set(rows) == {2, 3, 8}
    assert rows[3].rated_at is None
    assert rows[2].rated_at == dt.datetime(2012, 1, 6, 6, 22, 8)
    q = {r.line_no: r.reason for r in parsed.quarantine.collect()}
    assert q == {1: "bad_number", 4: "bad_number", 5: "bad_number", 6: "field_count", 7: "field_count",
                 9: "blank", 10: "bad_number"}


def test_loaded_lines_cover_input(spark, mid_dir):
    lines = tables.csv_lines(spark, mid_dir)
    m = csv_lines.parse_movie_lines(lines)
    r = csv_lines.parse_rating_lines(lines)
    n_movies = lines.filter(F.col("file_name").startswith("movies-")).count()
    n_ratings = lines.filter(F.col("file_name").startswith("ratings-")).count()
    assert m.rows.count() + m.quarantine.count() == n_movies
    assert r.rows.count() + r.quarantine.count() == n_ratings
    assert loads.load_movie_export(spark, mid_dir).count() == m.rows.count()


def test_exported_titles_read_back_by_line_loader(spark, mid_dir):
    out = curation.export_curated_csv(spark, mid_dir).filter(F.col("file_name") == "movies.csv")
    as_lines = out.select(
        F.col("line_no").cast("long").alias("line_id"),
        F.lit("movies-00000.csv").alias("file_name"),
        "line_no",
        "line",
    )
    parsed = csv_lines.parse_movie_lines(as_lines)
    assert parsed.quarantine.count() == 0
    titles = sorted(r.title for r in parsed.rows.collect())
    assert titles == sorted(r.title for r in curation.refresh_movie_stats(spark, mid_dir).collect())


def test_bucketed_table_groups_without_exchange(spark, mid_dir, scratch_dir):
    r = tables.ratings(spark, mid_dir)
    t = write_bucketed(r, "ratings_by_user_test", "user_id", 16, f"{scratch_dir}/bucketed")
    assert t.exceptAll(r).count() == 0 and r.exceptAll(t).count() == 0
    plan = t.groupBy("user_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    per_bucket = t.select("user_id", F.spark_partition_id().alias("p")).distinct()
    assert per_bucket.groupBy("user_id").count().filter("count > 1").count() == 0


def test_fingerprint_tells_multisets_apart(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k bigint, v string")
    same = spark.createDataFrame([(2, None), (1, "x"), (1, "x")], "k bigint, v string")
    fewer = spark.createDataFrame([(1, "x"), (2, None)], "k bigint, v string")
    other = spark.createDataFrame([(1, "x"), (1, "y"), (2, None)], "k bigint, v string")
    assert csv_export.fingerprint(a) == csv_export.fingerprint(same)
    assert csv_export.fingerprint(a) != csv_export.fingerprint(fewer)
    assert csv_export.fingerprint(a) != csv_export.fingerprint(other)


def test_long_quoted_title_and_sorted_buckets(spark, scratch_dir):
    title = "x" * 100_000
    lines = spark.createDataFrame([(1, "movies-1.csv", 1, f'7,"{title}, ""The""",Drama,3,4.5')], "line_id long, file_name string, line_no int, line string")
    assert csv_lines.tag_movie_lines(lines).first().title == f'{title}, "The"'
    rows = spark.range(4000).selectExpr("id % 997 as user_id", "id as movie_id").repartition(4)
    write_bucketed(rows, "sorted_buckets", "user_id", 4, f"{scratch_dir}/buckets")
    files = sorted(Path(f"{scratch_dir}/buckets").glob("part-*.parquet"))
    assert len(files) == 4
    for file in files:
        ids = [r.user_id for r in spark.read.parquet(str(file)).collect()]
        assert ids == sorted(ids)


def test_lines_of_very_many_fields_are_quarantined(spark):
    text = {1: "," * 100_000, 2: "1,2," + '"a""b",' * 50_000, 3: '"' * 100_001, 4: "7,8,4.5"}
    lines = spark.createDataFrame([("ratings-1.csv", i, i, t) for i, t in text.items()], "file_name string, line_no int, line_id long, line string")
    parsed = csv_lines.parse_rating_lines(lines)
    assert {r.line_no: r.reason for r in parsed.quarantine.collect()} == {1: "field_count", 2: "field_count", 3: "malformed_quotes"}
    assert [r.line_no for r in parsed.rows.collect()] == [4]
