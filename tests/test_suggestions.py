"""Title suggestions: equal to measuring every catalog title; some titles are misspelled on purpose for the test."""

from __future__ import annotations

import random

import pytest

from reelhouse.operators import profiles as prof
from reelhouse.operators.suggestions import suggest_titles, title_bitmaps
from reelhouse.sources import tables


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain(entries, catalog, k, share):
    out = []
    for user, title in entries:
        a, near = title.strip().lower(), []
        for t in set(catalog):
            b = t.strip().lower()
            most = int(share * max(len(a), len(b)) + 1e-9)
            if abs(len(a) - len(b)) <= most and (d := edits(a, b)) <= most:
                near.append((d, t))
        out += [(user, title, i + 1, t, d) for i, (d, t) in enumerate(sorted(near)[:k])]
    return sorted(out)


def misspelled(rng, title):
    for _ in range(rng.randint(0, 1 + len(title) // 4)):
        at = rng.randrange(len(title) + 1)
        title = title[:at] + rng.choice(["", "x", "é", "20"]) + title[at + rng.randint(0, 1) :]
    return title


@pytest.mark.parametrize("share", [0.2, 0.1, 0.25])
def test_equals_measuring_every_title(spark, share):
    rng = random.Random(8)
    words = ["The", "Night", "of", "Été", "字幕", "Robot", "II", "a"]
    catalog = [f"{' '.join(rng.choices(words, k=rng.randint(1, 5)))} ({rng.randint(2014, 2018)})" for _ in range(70)]
    catalog += ["", " ", "A", "b", "Up", "up ", "Ran", "Jaws", "It's", "L" * 130, catalog[0], catalog[1].upper()]
    entries = [(i, misspelled(rng, rng.choice(catalog))) for i in range(80)] + [(900, ""), (901, "a"), (902, "C"), (903, "UP"), (904, "L" * 115)]
    movies = spark.createDataFrame([(i, t) for i, t in enumerate(catalog)], "movie_id long, title string")
    asked = spark.createDataFrame(entries, "user_id long, title string")
    got = sorted(tuple(r) for r in suggest_titles(asked, movies, 3, share).collect())
    want = plain(entries, catalog, 3, share)
    assert got == want
    assert len(want) > 30
    with pytest.raises(ValueError, match="max_share"):
        suggest_titles(asked, movies, max_share=0.5)


def test_an_edit_changes_four_bits_at_most(spark):
    rng = random.Random(5)
    pairs = [(t, misspelled(rng, t)) for t in ["The Night of Été (2016)", "字幕 Robot II (2014)", "aaaa bbbb"] * 30]
    pairs = [p for p in pairs if len(p[1]) > 1]
    titles = spark.createDataFrame([(t,) for p in pairs for t in p], "title string").distinct()
    bits = {r[0]: r[2:] for r in title_bitmaps(titles, "title", "b").collect()}
    for a, b in pairs:
        assert sum(((x ^ y) & (1 << 64) - 1).bit_count() for x, y in zip(bits[a], bits[b])) <= 4 * edits(a, b)
    assert len({bits[a] for a, _ in pairs}) == 3


def test_stored_tables(spark, small_dir):
    movies = tables.movies(spark, small_dir)
    entries = prof.unmatched_titles(tables.profiles(spark, small_dir), movies)
    got = sorted(tuple(r) for r in suggest_titles(entries, movies).collect())
    rows = [(r.user_id, r.title) for r in entries.collect()]
    assert got == plain(rows, [r.title for r in movies.collect()], 3, 0.2)
