"""Repeated lines: against a comparison of all pairs, over rows made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np

from reelhouse.llm.lines import PARTS, TAG, _packed, drop_repeated_lines


def words(line):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), line))


def test_keeps_one_line_of_each_group(spark):
    rng = random.Random(8)
    fresh = lambda n=12: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    repeated, long = [fresh() for _ in range(20)], fresh(150).split()
    docs = []
    for i in range(120):
        changed = list(long)
        changed[rng.randrange(150)] = f"v{i}"
        line = rng.choice(repeated)
        docs.append((i, "\n".join([fresh(), line.upper() + "!", "Short line.", "", " ".join(changed)]), "en"))
    docs += [(200, None, "x"), (201, "", "x"), docs[0], docs[0]]
    df = spark.createDataFrame(docs, "doc_id long, text string, name string").repartition(4)
    got = {r.doc_id: r for r in drop_repeated_lines(df).collect()}
    assert got[200].text is None
    assert (got[201].text, got[201].n_lines) == ("", 1)
    assert drop_repeated_lines(df).count() == len(docs)
    seen = set()
    for i, text, _ in docs[:120]:
        own, left = text.split("\n"), got[i].text.split("\n")
        key = tuple(words(own[1]))
        want = [own[0]] + [own[1]] * (key not in seen) + own[2:4] + own[4:] * (i == 0)
        seen.add(key)
        assert left == want
        assert got[i].n_dropped == 5 - len(want)
    assert drop_repeated_lines(df.filter("false")).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_finds_every_pair_at_the_threshold(spark):
    rng = random.Random(5)
    word = lambda: f"w{int(rng.paretovariate(0.4)) % 50000}"
    docs, similar = [], set()
    for i in range(0, 1200, 2):
        size = rng.choice([5, 6, 7, 8, 9, 10, 12, 15, 20, 31, 60])
        line = [word() for _ in range(size)]
        other = list(line)
        for k in range(size // 5):  # evenly spread, so that few runs of words stay whole
            at = min(len(other) - 1, 5 * k + 2)
            other[at : at + 1] = rng.choice([[f"x{i}n{k}"], [f"x{i}n{k}"], [], [other[at], f"x{i}n{k}"]])
        docs += [(i, " ".join(line)), (i + 1, " ".join(other))]
        if len(other) >= 5 and 5 * distance(line, other) <= max(len(line), len(other)):
            similar.add(i + 1)
    got = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(4)).filter("n_dropped > 0")
    assert len(similar) > 400
    assert similar <= {r.doc_id for r in got.collect()}


def test_a_key_and_its_line_travel_as_one_number():
    rng = np.random.default_rng(2)
    keys, tags = rng.integers(0, 1 << 64, 5000, np.uint64), rng.integers(0, 1 << TAG, 5000, np.uint64)
    packed = _packed([keys[:10], keys[10:]], [tags[:10], tags[10:]]).to_pydict()
    got = {(part, pair % (1 << TAG), (pair % (1 << 64)) >> TAG) for part, pairs in zip(packed["part"], packed["pairs"], strict=True) for pair in pairs}
    rest = 64 - TAG
    assert got == {(k >> (64 - PARTS), t, (k >> (64 - PARTS - rest)) % (1 << rest)) for k, t in zip(keys.tolist(), tags.tolist(), strict=True)}
