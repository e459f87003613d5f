"""Merged catalog entries and their ratings, on a catalog made up for the test."""

from __future__ import annotations

from reelhouse.plans import catalog

MOVIES = [
    (7, "Amélie (2001)", None, 2001),
    (3, "AMÉLIE  (2001) ", None, None),
    (9, "amélie (2001)", "Drama", 1999),
    (4, "Amelie (2001)", "Comedy", 2001),
    (5, None, "Drama", 2000),
    (6, "  ", None, None),
    (8, "", None, None),
]
RATINGS = [(1, 3, 4.0), (1, 7, 2.0), (1, 7, 2.0), (2, 9, None), (2, 4, 5.0), (3, 999, 1.0), (3, None, 1.0), (4, 8, None)]


def test_entries_and_their_ratings_are_merged(spark, scratch_dir):
    tables, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"
    spark.createDataFrame(MOVIES, "movie_id long, title string, genres string, movie_year int").write.parquet(f"{tables}/movies.parquet")
    spark.createDataFrame(RATINGS, "user_id long, movie_id long, rating float").write.parquet(f"{tables}/ratings.parquet")
    rows = {r.movie_id: tuple(r)[1:] for r in catalog.merge_duplicate_movies(spark, tables, out).collect()}
    assert rows[3] == (MOVIES[1][1], sorted([MOVIES[0][1], MOVIES[1][1], MOVIES[2][1]]), "Drama", 2001, [3, 7, 9], 4, 8 / 3)
    assert rows[4] == ("Amelie (2001)", ["Amelie (2001)"], "Comedy", 2001, [4], 1, 5.0)
    assert rows[5] == (None, [], "Drama", 2000, [5], 0, None)
    assert rows[8][4:] == ([8], 1, None) and rows.keys() == {3, 4, 5, 6, 8}
    log = sorted(map(tuple, spark.read.parquet(f"{out}/ratings").collect()), key=str)
    assert log == sorted([(u, {7: 3, 9: 3}.get(m, m), r) for u, m, r in RATINGS], key=str)
