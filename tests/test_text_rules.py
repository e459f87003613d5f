"""Title, genre and rating rules on small hand-made rows, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.ratings import reject_reason
from reelhouse.functions.text import genre_match, normalized_title, second_bracket, title_year_parts
from reelhouse.operators.catalog import backfill_year, duplicate_titles


def _years(spark, titles):
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    parts = title_year_parts("title")
    rows = df.select("title", *[v.alias(k) for k, v in parts.items()]).collect()
    return {r["title"]: r for r in rows}


def test_year_from_first_parenthesis(spark):
    r = _years(
        spark,
        ["A (2016)", "A ( 2016 )", "A", "A (B) (2016)", "A (2016", "1) A (2016)", "A ()", "A (2007-)",
         "A (2016.0)", "A (+2016)", "A (99999999999)", "A (٢٠١٦)"],
    )
    assert r["A (2016)"]["title_year"] == 2016
    assert r["A (2016)"]["open_pos"] == 3 and r["A (2016)"]["close_pos"] == 8
    assert r["A ( 2016 )"]["title_year"] == 2016
    assert r["A"]["title_year"] is None and r["A"]["open_pos"] == 0
    assert r["A (B) (2016)"]["year_text"] == "B" and r["A (B) (2016)"]["title_year"] is None
    assert r["A (2016"]["year_text"] is None and r["A (2016"]["title_year"] is None
    assert r["1) A (2016)"]["year_text"] is None
    assert r["A ()"]["year_text"] == "" and r["A ()"]["title_year"] == 0
    assert r["A (2007-)"]["title_year"] is None
    assert r["A (2016.0)"]["title_year"] is None
    assert r["A (+2016)"]["title_year"] == 2016
    assert r["A (99999999999)"]["title_year"] is None
    # Arabic-Indic digits are not ASCII digits.
    assert r["A (٢٠١٦)"]["title_year"] is None


def test_second_bracket(spark):
    df = spark.createDataFrame(
        [("A [x] [y] (2016)",), ("A [x]",), ("A",), ("A [x] [ y ]",), ("A [x] [y",), ("[a][b][c]",)],
        "title string",
    )
    got = dict(df.select("title", second_bracket("title").alias("b")).collect())
    assert got == {
        "A [x] [y] (2016)": "y",
        "A [x]": None,
        "A": None,
        "A [x] [ y ]": " y ",
        "A [x] [y": None,
        "[a][b][c]": "b",
    }


def test_genre_terms_ignore_case_and_null_never_matches(spark):
    df = spark.createDataFrame(
        [(1, "action"), (2, None), (3, "Action|Comedy"), (4, "ACTIONS|drama"), (5, "a%b"), (6, "Drama")],
        "id int, genres string",
    )
    inc = {r.id for r in df.filter(genre_match("genres", ["Action"], ["Comedy", "Animation"])).collect()}
    assert inc == {1, 4}
    exc_only = {r.id for r in df.filter(genre_match("genres", [], ["Comedy"])).collect()}
    assert exc_only == {1, 4, 5, 6}
    literal = {r.id for r in df.filter(genre_match("genres", ["%"], [])).collect()}
    assert literal == {5}


def test_backfill_overwrites_only_titles_with_parenthesis(spark):
    movies = spark.createDataFrame(
        [(1, "A (2016)", "x", 1999), (2, "B", "x", 2001), (3, "C (Alias) (2017)", "x", 2017),
         (4, "D", "x", None), (5, "E (2010)", "x", None)],
        "movie_id bigint, title string, genres string, movie_year int",
    )
    once = backfill_year(movies, skip_ids=[5])
    got = {r.movie_id: r.movie_year for r in once.collect()}
    assert got == {1: 2016, 2: 2001, 3: None, 4: None, 5: None}
    twice = backfill_year(once, skip_ids=[5])
    assert sorted(twice.collect()) == sorted(once.collect())


def test_duplicate_titles_compare_exactly(spark):
    movies = spark.createDataFrame(
        [(3, "Amélie"), (1, "Amélie"), (2, "Amélie"), (4, "amélie"), (5, "Amélie ")],
        "movie_id bigint, title string",
    )
    rows = duplicate_titles(movies).collect()
    assert [(r.title, r.movies, r.movie_ids) for r in rows] == [("Amélie", 2, [1, 3])]


def test_near_title_normalization(spark):
    df = spark.createDataFrame([("  The Film (2016) ",), ("THE FILM (2016)",)], "t string")
    assert {r[0] for r in df.select(normalized_title("t")).collect()} == {"the film (2016)"}


@pytest.mark.parametrize(
    "rating, rated_at, known, reason",
    [
        (None, None, False, "null_rating"),
        (5.5, None, False, "out_of_range"),
        (0.0, "2020-01-01", True, "out_of_range"),
        (3.25, None, False, "off_step"),
        (4.0, None, True, "null_time"),
        (4.0, "2020-01-01", False, "unknown_movie"),
        (0.5, "2020-01-01", True, None),
        (5.0, "2020-01-01", True, None),
    ],
)
def test_reject_reason_order(spark, rating, rated_at, known, reason):
    df = spark.createDataFrame(
        [(rating, rated_at, known)], "rating float, rated_at string, known boolean"
    ).select(
        reject_reason(F.col("rating"), F.col("rated_at").cast("timestamp"), F.col("known")).alias("r")
    )
    assert df.first()["r"] == reason


def test_number_before_a_newline_is_no_year(spark):
    df = spark.createDataFrame([("Name (2016\n)",), ("Name (2016)",)], "title string")
    assert [r[0] for r in df.select(title_year_parts("title")["title_year"]).collect()] == [None, 2016]
